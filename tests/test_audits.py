from collections import Counter

import pytest

from bazaar.plans import audits as A
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (A.audit_primary_keys_job, A.AUDIT_PRIMARY_KEYS_SQL),
    (A.audit_padding_job, A.AUDIT_PADDING_SQL),
    (A.audit_line_amounts_job, A.AUDIT_LINE_AMOUNTS_SQL),
    (A.audit_orphan_interactions_job, A.AUDIT_ORPHAN_INTERACTIONS_SQL),
    (A.audit_orphan_purchases_job, A.AUDIT_ORPHAN_PURCHASES_SQL),
    (A.audit_orphan_reviews_job, A.AUDIT_ORPHAN_REVIEWS_SQL),
    (A.audit_purchase_before_signup_job, A.AUDIT_PURCHASE_BEFORE_SIGNUP_SQL),
    (A.audit_review_before_purchase_job, A.AUDIT_REVIEW_BEFORE_PURCHASE_SQL),
    (A.audit_device_domain_job, A.AUDIT_DEVICE_DOMAIN_SQL),
    (A.audit_interaction_domain_job, A.AUDIT_INTERACTION_DOMAIN_SQL),
    (A.audit_age_range_job, A.AUDIT_AGE_RANGE_SQL),
    (A.audit_rating_range_job, A.AUDIT_RATING_RANGE_SQL),
    (A.audit_unchecked_references_job, A.AUDIT_UNCHECKED_REFERENCES_SQL),
    (A.audit_overlong_text_job, A.AUDIT_OVERLONG_TEXT_SQL),
    (A.audit_unparsed_dates_job, A.AUDIT_UNPARSED_DATES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    src = data_dir(folder)
    assert_same_rows(job(spark, src), sql, src)


def test_unparsed_dates_are_present_and_unparseable(spark):
    rows = A.audit_unparsed_dates_job(spark, data_dir("sf0.1")).collect()
    values = {r.date_added.strip() for r in rows}
    assert {"TBD", "unknown", "N/A", "2023/05/07", "31-02-2023"} <= values
    assert not any(v[:4].isdigit() and v[4:5] == "-" and v[:10].count("-") == 2 and v[5:7] <= "12" and v[8:10] <= "28"
                   for v in values)


def test_bronze_quality_report_counts_equal_the_audits(spark, scratch_dir):
    src = data_dir("odd")
    report = {(r.check_name, r.table_name, r.column_name): r.violations
              for r in A.bronze_quality_report_job(spark, src, scratch_dir).collect()}
    assert len(report) == 38
    con = duck(src)
    for check, table, column, sql in [
            ("line_amount", "purchase_info", "total_amount", A.AUDIT_LINE_AMOUNTS_SQL), ("age_range", "user_info", "age", A.AUDIT_AGE_RANGE_SQL),
            ("rating_range", "review_info", "rating", A.AUDIT_RATING_RANGE_SQL),
            ("device_domain", "session_info", "device_type", A.AUDIT_DEVICE_DOMAIN_SQL),
            ("interaction_domain", "interaction_info", "interaction_type", A.AUDIT_INTERACTION_DOMAIN_SQL)]:
        assert report[(check, table, column)] == len(con.execute(sql).fetchall())
    keys = Counter(r[0] for r in con.execute(A.AUDIT_PRIMARY_KEYS_SQL).fetchall())
    padded = Counter((r[0], r[1]) for r in con.execute(A.AUDIT_PADDING_SQL).fetchall())
    for (check, table, column), violations in report.items():
        if check in ("primary_key", "padding"):
            assert violations == (keys[table] if check == "primary_key" else padded[table, column])
    orphans = dict(con.execute(A.AUDIT_ORPHAN_INTERACTIONS_SQL).fetchall())
    assert report[("orphan", "interaction_info", "session_id")] == orphans["session_info"]

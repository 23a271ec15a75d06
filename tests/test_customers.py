import pytest

from bazaar.plans import customers as C
from bazaar.sources.raw import RawTables
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (C.age_segments_job, C.AGE_SEGMENTS_SQL),
    (C.customer_lifetime_value_job, C.CUSTOMER_LIFETIME_VALUE_SQL),
    (C.revenue_per_user_job, C.REVENUE_PER_USER_SQL),
    (C.loyalty_tier_revenue_job, C.LOYALTY_TIER_REVENUE_SQL),
    (C.customer_cohorts_job, C.CUSTOMER_COHORTS_SQL),
    (C.loyalty_upgrade_audience_job, C.LOYALTY_UPGRADE_AUDIENCE_SQL),
    (C.days_to_first_purchase_job, C.DAYS_TO_FIRST_PURCHASE_SQL),
    (C.segment_revenue_cube_job, C.SEGMENT_REVENUE_CUBE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    src = data_dir(folder)
    assert_same_rows(job(spark, src), sql, src)


def test_age_segments_has_all_bands(spark):
    rows = C.age_segments_job(spark, data_dir("sf0.001")).collect()
    assert sorted(r.age_band for r in rows) == sorted(C.AGE_BANDS)


def test_slices_add_up_to_the_whole(spark):
    raw = RawTables(spark, data_dir("sf0.01"))
    for measure in (C.customer_lifetime_value, C.revenue_per_user):
        whole = {r.age_band: r.revenue for r in measure(raw.users, raw.purchases).collect()}
        slices = measure(raw.users, raw.purchases, by=("gender", "loyalty_tier")).groupBy("age_band").sum("revenue").collect()
        assert {r[0]: r[1] for r in slices} == whole

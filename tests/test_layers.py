import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from bazaar.plans import runs as P
from bazaar.plans import silver as S
from bazaar.schemas import ALL_TABLES, BY_NAME
from bazaar.sources import bronze as B
from bazaar.sources.raw import raw_table
from bazaar.sources.retention import superseded_table_versions
from bazaar.sources.storage import Lake
from tests.conftest import assert_same_rows, data_dir, duck

TS = dt.datetime(2026, 1, 2, 3, 4, 5)
TS_SQL = "2026-01-02 03:04:05"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", [s.name for s in ALL_TABLES])
def test_bronze_acceptance_matches_reference_sql(spark, folder, table):
    src = data_dir(folder)
    got = B.bronze_accepted(raw_table(spark, src, table), BY_NAME[table], TS)
    assert_same_rows(got, B.accepted_rows_sql(BY_NAME[table], TS_SQL), src)


def test_load_counts_add_up_and_quarantine_has_reasons(spark, scratch_dir):
    src = data_dir("odd")
    lake = Lake(spark, scratch_dir)
    raw = raw_table(spark, src, "user_info")
    result = B.load_bronze_table(raw, BY_NAME["user_info"], lake, TS)
    distinct_rows = duck(src).execute("SELECT count(*) FROM (SELECT DISTINCT upper(user_id), age, gender, country, "
                                      "city, signup_date, income_level, preferred_category, loyalty_tier "
                                      "FROM user_info)").fetchone()[0]
    assert result.rows_read == raw.count()
    assert result.rows_loaded + result.rows_rejected == distinct_rows
    assert result.rows_rejected > 0
    reasons = {r.reject_reason for r in B.read_quarantine(lake, "user_info").collect()}
    assert reasons == {B.CONFLICT_REASON}
    assert B.read_bronze(lake, "user_info").count() == result.rows_loaded


def test_failed_load_keeps_previous_table(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    good = raw_table(spark, data_dir("sf0.01"), "user_info")
    B.load_bronze_table(good, BY_NAME["user_info"], lake, TS)
    before = lake.current_version("bronze", "user_info")
    with pytest.raises(B.LoadRejected):
        B.load_bronze_table(raw_table(spark, data_dir("odd"), "user_info"), BY_NAME["user_info"], lake, TS,
                            max_rejects=0)
    assert lake.current_version("bronze", "user_info") == before


def test_load_all_reports_every_table_and_reruns_identically(spark, scratch_dir):
    src = data_dir("sf0.001")
    first = {r.table_name: r for r in B.load_bronze_all_job(spark, src, scratch_dir, TS).collect()}
    second = {r.table_name: r for r in B.load_bronze_all_job(spark, src, scratch_dir, TS).collect()}
    assert set(first) == {s.name for s in ALL_TABLES}
    for name, r in first.items():
        assert r.status == "SUCCEEDED"
        assert (r.rows_read, r.rows_loaded, r.rows_rejected) == (second[name].rows_read, second[name].rows_loaded,
                                                                 second[name].rows_rejected)


def test_silver_keeps_bronze_row_counts(spark, scratch_dir):
    counts = {r.table_name: r.rows_written for r in S.load_silver_all_job(spark, data_dir("odd"), scratch_dir, TS).collect()}
    lake = Lake(spark, scratch_dir)
    for spec in ALL_TABLES:
        assert counts[spec.name] == B.read_bronze(lake, spec.name).count()


def test_provision_keeps_tables_unless_reset(spark, scratch_dir):
    first = {(r.layer, r.table_name): r.status for r in P.provision_layers(spark, scratch_dir).collect()}
    assert first[("bronze", "user_info")] == "created"
    again = {(r.layer, r.table_name): r.status for r in P.provision_layers(spark, scratch_dir).collect()}
    assert again[("silver", "review_info")] == "kept"
    reset = {(r.layer, r.table_name): r.status for r in P.provision_layers(spark, scratch_dir, reset=True).collect()}
    assert reset[("silver", "review_info")] == "reset"
    assert Lake(spark, scratch_dir).read("silver", "session_info").schema["is_converted"].dataType.simpleString() == "int"


def test_provision_job_checks_the_landing_folder(spark, scratch_dir):
    spark.conf.set("bazaar.lake.root", scratch_dir)
    try:
        rows = P.provision_layers_job(spark, data_dir("sf0.001")).collect()
    finally:
        spark.conf.unset("bazaar.lake.root")
    bronze = {r.table_name: r for r in rows if r.layer == "bronze"}
    assert all(r.source_schema_ok for r in bronze.values())
    assert bronze["interaction_info"].source_rows == spark.read.parquet(
        f"{data_dir('sf0.001')}/interaction_info.parquet").count()


def test_silver_job_writes_the_cleansed_table(spark, scratch_dir):
    src = data_dir("sf0.01")
    written = S.write_silver_table(spark, src, "session_info", scratch_dir, TS)
    assert Lake(spark, scratch_dir).exists("silver", "session_info")
    expected = S.silver_sessions(B.bronze_accepted(raw_table(spark, src, "session_info"), BY_NAME["session_info"], TS))
    assert sorted(map(tuple, written.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert written.schema["is_converted"].dataType.simpleString() == "int"


def test_scan_table_reads_the_current_version(spark, scratch_dir):
    from bazaar.sources.storage import scan_table

    lake = Lake(spark, scratch_dir)
    lake.write(spark.createDataFrame([(1,)], "n int"), "reports", "demo", "v1")
    lake.write(spark.createDataFrame([(2,)], "n int"), "reports", "demo", "v2")
    assert [r.n for r in scan_table(spark, "reports", "demo", scratch_dir).collect()] == [2]


def test_a_missing_table_is_reported_and_an_empty_one_loads(spark, scratch_dir):
    from bazaar.plans.silver import load_silver_all_job
    from bazaar.sources.bronze import load_bronze_all_job, read_bronze
    from bazaar.sources.storage import Lake

    source, root = f"{scratch_dir}/landing", f"{scratch_dir}/lake"
    for name in ("user_info", "product_info", "session_info", "interaction_info", "purchase_info"):
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        (table.limit(0) if name == "purchase_info" else table).write.parquet(f"{source}/{name}.parquet")
    report = {r.table_name: r for r in load_bronze_all_job(spark, source, root).collect()}
    assert {n: r.status for n, r in report.items() if r.status != "SUCCEEDED"} == {"review_info": "FAILED"}
    assert report["purchase_info"].rows_loaded == 0 and read_bronze(Lake(spark, root), "purchase_info").count() == 0
    with pytest.raises(RuntimeError):
        load_silver_all_job(spark, source, root)


def test_a_single_load_stores_its_report_and_scans_show_accepted_rows(spark, scratch_dir):
    from bazaar.sources.storage import scan_table

    loaded = B.load_bronze_users_job(spark, data_dir("odd"), scratch_dir, TS)
    report = Lake(spark, scratch_dir).read("reports", "bronze_load_user_info").first()
    assert report.rows_rejected > 0 and report.rows_loaded == loaded.count()
    scanned = scan_table(spark, "bronze", "user_info", scratch_dir)
    assert scanned.columns == BY_NAME["user_info"].column_names and scanned.count() == report.rows_loaded


def test_a_resumed_run_returns_to_its_own_tables(spark, scratch_dir):
    refresh = lambda folder, ts: sorted(map(tuple, P.medallion_refresh(spark, data_dir(folder), scratch_dir, ts).collect()))
    first = refresh("sf0.001", TS)
    gold = Lake(spark, scratch_dir).current_version("gold", "behavior")
    assert refresh("odd", TS + dt.timedelta(hours=1)) != first
    assert refresh("sf0.001", TS) == first
    assert Lake(spark, scratch_dir).current_version("gold", "behavior") == gold


def test_superseded_versions_can_be_removed(spark, scratch_dir):
    src = data_dir("sf0.001")
    loads = [{r.table_name: r.rows_loaded for r in B.load_bronze_all_job(spark, src, scratch_dir, ts).collect()} for ts in (TS, TS + dt.timedelta(days=1))]
    B.load_bronze(spark, {"user_info": lambda: raw_table(spark, f"{src}/missing", "user_info")}, Lake(spark, scratch_dir), TS)
    old = superseded_table_versions(Lake(spark, scratch_dir)).collect()
    assert {r.table_name: r.rows for r in old} == loads[0] and all(r.load_ts == TS for r in old)
    lake = Lake(spark, scratch_dir)
    assert not {r.location for r in old} & {lake.current_path("bronze", s.name) for s in ALL_TABLES}
    P.medallion_refresh(spark, src, scratch_dir, TS + dt.timedelta(days=2))
    P.medallion_refresh(spark, src, scratch_dir, TS + dt.timedelta(days=3))
    assert len(superseded_table_versions(Lake(spark, scratch_dir)).collect()) == 12  # A recent run may resume.
    assert len(superseded_table_versions(Lake(spark, scratch_dir), resumable_days=0).collect()) == 18


def test_a_load_moves_its_rows_once(spark):
    staged = B.stage_bronze(raw_table(spark, data_dir("sf0.001"), "interaction_info"), BY_NAME["interaction_info"], TS)
    assert staged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_a_load_moves_only_rows_of_repeated_keys(spark, scratch_dir, monkeypatch):
    spec, key = BY_NAME["user_info"], "{:08X}-0000-0000-0000-000000000000".format
    # Made-up accounts: 1 comes twice, 2 with two ages, once in lower case, and two have no proper key.
    rows = [(key(i), 30) for i in range(500, 0, -1)] + [(key(1), 30), (key(2).lower(), 31), (None, 40), (None, 40), ("x", 40)]
    raw = spark.createDataFrame(rows, "user_id string, age smallint").coalesce(1)
    raw = raw.select(*[(F.col(c) if c in raw.columns else F.lit(None)).cast(t).alias(c) for c, t in spec.columns])
    found = []
    for name, most in (("apart", 100), ("together", 0)):
        monkeypatch.setattr(B, "MOST_REPEATED_KEYS", most)
        lake = Lake(spark, f"{scratch_dir}/{name}")
        result = B.load_bronze_table(raw, spec, lake, TS)
        assert (result.rows_read, result.rows_loaded, result.rows_rejected) == (505, 499, 4)
        found.append([r.user_id for r in B.read_bronze(lake, "user_info").collect()])
        assert {(r.reject_reason, r.rows) for r in B.read_quarantine(lake, "user_info").collect()} == {
            (B.CONFLICT_REASON, 1), ("user_id is not a GUID", 2), ("user_id is not a GUID", 1)}
    assert sorted(found[0]) == sorted(found[1])
    assert [u for u in found[0] if u != key(1)] == [key(i) for i in range(500, 2, -1)]

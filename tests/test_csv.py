import pytest

from bazaar.schemas import ALL_TABLES, BY_NAME
from bazaar.sources import bronze as B
from bazaar.sources.csv import ingest_csv, write_csv
from bazaar.sources.raw import raw_table
from bazaar.sources.storage import Lake
from tests.conftest import data_dir


@pytest.mark.parametrize("table", [s.name for s in ALL_TABLES])
def test_csv_round_trip_in_the_table_dialect(spark, scratch_dir, table):
    spec = BY_NAME[table]
    src = spark.read.parquet(f"{data_dir('sf0.01')}/{table}.parquet")
    path = f"{scratch_dir}/{table}"
    write_csv(src, path, quoted=spec.quoted)
    back = ingest_csv(spark, path, spec)
    assert back.filter("_conversion_errors IS NOT NULL OR _malformed IS NOT NULL").count() == 0
    cols = spec.column_names
    assert sorted(map(tuple, back.select(*cols).collect()), key=str) == sorted(map(tuple, src.select(*cols).collect()),
                                                                                 key=str)


def test_quoted_text_with_newlines_commas_and_quotes_is_one_row(spark, scratch_dir):
    path = f"{scratch_dir}/reviews.csv"
    # A made-up review export: free text with a comma, a doubled quote and a line break.
    with open(path, "w", encoding="utf-8") as f:
        f.write("review_id,user_id,product_id,purchase_id,rating,title,review_text,review_date\n")
        f.write('00000000-0000-0000-0000-000000000001,,,,4,Good,"Fast, ""light""\nsecond line",'
                '2023-01-15 00:00:01\n')
    rows = ingest_csv(spark, path, BY_NAME["review_info"]).collect()
    assert len(rows) == 1
    assert rows[0].review_text == 'Fast, "light"\nsecond line'


def test_unconvertible_values_are_rejected_by_the_load(spark, scratch_dir):
    path = f"{scratch_dir}/purchases.csv"
    # Made-up order lines: the second has a quantity that is not a number.
    with open(path, "w", encoding="utf-8") as f:
        f.write("purchase_id,order_id,user_id,product_id,session_id,interaction_id,quantity,unit_price,"
                "total_amount,order_date\n")
        f.write("00000000-0000-0000-0000-000000000001,,,,,,2,10.00,20.00,2023-01-15\n")
        f.write("00000000-0000-0000-0000-000000000002,,,,,,two,10.00,20.00,2023-01-15\n")
    raw = ingest_csv(spark, path, BY_NAME["purchase_info"])
    staged = B.stage_bronze(raw, BY_NAME["purchase_info"], B.default_load_ts()).collect()
    status = {r.purchase_id[-1]: (r._status, r._reason) for r in staged}
    assert status["1"] == ("accepted", None)
    assert status["2"][0] == "rejected" and "quantity" in status["2"][1]


def test_a_folder_of_csv_exports_loads_like_parquet(spark, scratch_dir):
    source, load_ts = data_dir("sf0.001"), B.default_load_ts()
    for spec in ALL_TABLES:
        write_csv(spark.read.parquet(f"{source}/{spec.name}.parquet"), f"{scratch_dir}/exports/{spec.csv_file}", quoted=spec.quoted)
    report = B.load_bronze_csv(spark, f"{scratch_dir}/exports", f"{scratch_dir}/lake", load_ts).collect()
    assert {r.status for r in report} == {"SUCCEEDED"} and len(report) == len(ALL_TABLES)
    lake = Lake(spark, f"{scratch_dir}/lake")
    for spec in ALL_TABLES:
        want = B.bronze_accepted(raw_table(spark, source, spec.name), spec, load_ts)
        assert sorted(map(tuple, B.read_bronze(lake, spec.name).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)

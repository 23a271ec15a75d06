"""Silver cleansing: one row out per Bronze row, built-in expressions only.

Each job is a single projection (no filter, join, shuffle or Python), so a Silver
rebuild is a scan-project-write that runs at the speed of the Parquet reader and writer.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions import conversion_flag, country_name, parse_catalog_date, sentence_case, strip_spaces
from bazaar.schemas import ALL_TABLES, BY_NAME
from bazaar.sources.bronze import bronze_accepted, default_load_ts, new_version, read_bronze
from bazaar.sources.raw import raw_table
from bazaar.sources.storage import Lake


def silver_interactions(df: DataFrame) -> DataFrame:
    """Trim the interaction type; its case is kept."""
    return df.withColumn("interaction_type", strip_spaces("interaction_type"))


def silver_products(df: DataFrame) -> DataFrame:
    """Trim five text columns, turn the 0.0 rating sentinel into NULL and parse the
    mixed-format catalog date into a date."""
    out = df.withColumns({c: strip_spaces(c) for c in
                          ("product_name", "product_description", "category", "sub_category", "brand")})
    return (out.withColumn("rating_avg", F.nullif(F.col("rating_avg"), F.lit(0).cast("decimal(2,1)")))
            .withColumn("date_added", parse_catalog_date("date_added")))


def silver_purchases(df: DataFrame) -> DataFrame:
    """Order lines pass unchanged, including lines the amount audit flags."""
    return df.select(*BY_NAME["purchase_info"].column_names)


def silver_reviews(df: DataFrame) -> DataFrame:
    """Trim title and text."""
    return df.withColumns({"title": strip_spaces("title"), "review_text": strip_spaces("review_text")})


def silver_sessions(df: DataFrame) -> DataFrame:
    """Sentence-case device and referrer; the text flag becomes 1, 0 or NULL."""
    return df.withColumns({"device_type": sentence_case("device_type"),
                           "referrer_source": sentence_case("referrer_source"),
                           "is_converted": conversion_flag("is_converted")})


def silver_users(df: DataFrame) -> DataFrame:
    """Trim gender, city, income level and preferred category; expand two-letter
    country codes; sentence-case the loyalty tier."""
    out = df.withColumns({c: strip_spaces(c) for c in ("gender", "city", "income_level", "preferred_category")})
    return out.withColumns({"country": country_name("country"), "loyalty_tier": sentence_case("loyalty_tier")})


SILVER_JOBS = {
    "user_info": silver_users,
    "product_info": silver_products,
    "session_info": silver_sessions,
    "interaction_info": silver_interactions,
    "purchase_info": silver_purchases,
    "review_info": silver_reviews,
}


def silver_schema(spec) -> T.StructType:
    """Silver keeps Bronze's columns; the conversion flag becomes an int and the catalog
    date a date."""
    changed = {"is_converted": T.IntegerType(), "date_added": T.DateType()}
    return T.StructType([T.StructField(c, changed.get(c, t), True) for c, t in spec.columns])


def silver_from_raw(spark: SparkSession, source_dir: str, table: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Silver rows computed straight from a landing folder (Bronze acceptance applied in
    the same plan, nothing written)."""
    return SILVER_JOBS[table](bronze_accepted(raw_table(spark, source_dir, table), BY_NAME[table], load_ts))


def write_silver_table(spark: SparkSession, source_dir: str, table: str, root: str | None = None,
                       load_ts: dt.datetime | None = None) -> DataFrame:
    """Cleanse one raw table (Bronze acceptance with ``load_ts``, then the Silver rules),
    write it as the new current Silver table and return what was written."""
    lake = Lake(spark, root)
    load_ts = load_ts or default_load_ts()
    lake.write(silver_from_raw(spark, source_dir, table, load_ts), "silver", table, new_version(load_ts))
    return lake.read("silver", table)


def silver_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_silver_table(spark, source_dir, "user_info")


def silver_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_silver_table(spark, source_dir, "product_info")


def silver_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_silver_table(spark, source_dir, "session_info")


def silver_interactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_silver_table(spark, source_dir, "interaction_info")


def silver_purchases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_silver_table(spark, source_dir, "purchase_info")


def silver_reviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_silver_table(spark, source_dir, "review_info")


def read_silver(lake: Lake, table: str) -> DataFrame:
    return lake.read("silver", table)


def load_silver(spark: SparkSession, lake: Lake, load_ts: dt.datetime | None = None, parallel: int = 6) -> DataFrame:
    """Rebuild all six Silver tables from the current Bronze tables, as concurrent jobs.

    Returns ``table_name`` and ``rows_written``. The tables that were rebuilt become
    current together; if any table failed, the error is raised after that commit, so the
    rebuilt tables stay valid and a rerun rebuilds all six."""

    def one(spec) -> tuple[str, str, int]:
        version = new_version(load_ts or dt.datetime.now())
        path = lake.version_path("silver", spec.name, version)
        SILVER_JOBS[spec.name](read_bronze(lake, spec.name)).write.mode("errorifexists").parquet(path)
        return spec.name, version, spark.read.parquet(path).count()

    for spec in ALL_TABLES:
        lake.current_path("bronze", spec.name)
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {spec.name: pool.submit(one, spec) for spec in ALL_TABLES}
    done, errors = [], []
    for name, future in futures.items():
        try:
            done.append(future.result())
        except Exception as exc:
            errors.append((name, exc))
    if done:
        lake.commit_many([("silver", name, version) for name, version, _ in done])
    if errors:
        name, exc = errors[0]
        raise RuntimeError(f"silver load of {name} failed: {exc}") from exc
    order = {s.name: i for i, s in enumerate(ALL_TABLES)}
    rows = sorted(((name, rows) for name, _, rows in done), key=lambda r: order[r[0]])
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def load_silver_all_job(spark: SparkSession, source_dir: str, root: str | None = None,
                        load_ts: dt.datetime | None = None) -> DataFrame:
    """Load Bronze from ``source_dir``, then rebuild all six Silver tables from it."""
    from bazaar.sources.bronze import load_bronze_all_job

    lake = Lake(spark, root)
    failed = [r["table_name"] for r in load_bronze_all_job(spark, source_dir, lake.root, load_ts).filter("status = 'FAILED'").collect()]
    if failed:
        raise RuntimeError(f"bronze load failed for {', '.join(failed)}; silver is unchanged")
    return load_silver(spark, lake, load_ts)

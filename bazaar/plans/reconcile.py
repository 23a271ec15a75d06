"""Gold reconciliation: grain, row count, revenue and sessionless purchases.

Each check is a one-row (or few-row) aggregate. The sign-off report evaluates all four
over a Gold table that is computed once: callers pass a materialised Gold (a written
version, or a checkpointed frame) so the four checks do not rebuild the joins four times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.plans.dashboard import combine_single_rows
from bazaar.plans.gold import gold_behavior, silver_frames
from bazaar.schemas import BY_NAME
from bazaar.sources.bronze import accepted_events, bronze_accepted, default_load_ts, new_version
from bazaar.sources.raw import raw_table
from bazaar.sources.storage import Lake


def _status(ok: F.Column) -> F.Column:
    return F.when(ok, F.lit("PASSED")).otherwise(F.lit("FAILED"))


def recon_grain(gold: DataFrame) -> DataFrame:
    """Interaction ids that occur in more than one Gold row."""
    return (gold.filter(F.col("interaction_id").isNotNull()).groupBy("interaction_id")
            .agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 1))


def recon_row_count(bronze_interactions: DataFrame, gold: DataFrame) -> DataFrame:
    b = bronze_interactions.agg(F.count(F.lit(1)).alias("raw_bronze_rows"))
    g = gold.agg(F.count(F.lit(1)).alias("final_gold_rows"))
    return combine_single_rows(b, g).withColumn(
        "data_retention_status", _status(F.col("raw_bronze_rows") == F.col("final_gold_rows")))


def recon_revenue(bronze_purchases: DataFrame, gold: DataFrame) -> DataFrame:
    """Exact decimal comparison; two NULL sums fail."""
    b = bronze_purchases.agg(F.sum("total_amount").cast("decimal(20,2)").alias("source_purchase_total"))
    g = gold.agg(F.sum("purchase_amount").cast("decimal(20,2)").alias("gold_consolidated_total"))
    same = F.coalesce(F.col("source_purchase_total") == F.col("gold_consolidated_total"), F.lit(False))
    return combine_single_rows(b, g).withColumn("revenue_sync_status", _status(same))


def recon_sessionless_purchases(gold: DataFrame) -> DataFrame:
    return gold.agg(F.count_if(F.col("purchase_id").isNotNull() & F.col("session_id").isNull())
                    .alias("corrupted_purchase_rows"))


def gold_signoff(bronze_interactions: DataFrame, bronze_purchases: DataFrame, gold: DataFrame) -> DataFrame:
    """The four checks as (check_name, expected, actual, status) text rows."""
    grain = recon_grain(gold).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("grain").alias("check_name"), F.lit("0").alias("expected"), F.col("n").cast("string").alias("actual"))
    rows = recon_row_count(bronze_interactions, gold).select(
        F.lit("row_count").alias("check_name"), F.col("raw_bronze_rows").cast("string").alias("expected"),
        F.col("final_gold_rows").cast("string").alias("actual"))
    money = recon_revenue(bronze_purchases, gold).select(
        F.lit("revenue").alias("check_name"),
        F.coalesce(F.col("source_purchase_total").cast("string"), F.lit("")).alias("expected"),
        F.coalesce(F.col("gold_consolidated_total").cast("string"), F.lit("")).alias("actual"),
        F.col("revenue_sync_status").alias("status"))
    sessionless = recon_sessionless_purchases(gold).select(
        F.lit("sessionless_purchases").alias("check_name"), F.lit("0").alias("expected"),
        F.col("corrupted_purchase_rows").cast("string").alias("actual"))
    others = grain.unionByName(rows).unionByName(sessionless).withColumn(
        "status", _status(F.col("expected") == F.col("actual")))
    return others.unionByName(money).select("check_name", "expected", "actual", "status")


# ---------------------------------------------------------------- jobs over a landing folder

def _gold_inputs(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None, few_columns: bool = True):
    load_ts = load_ts or default_load_ts()
    silver = silver_frames(spark, source_dir, load_ts)
    gold = gold_behavior(silver, few_columns)
    bronze_i = accepted_events(spark, source_dir, load_ts)
    bronze_p = bronze_accepted(raw_table(spark, source_dir, "purchase_info"), BY_NAME["purchase_info"], load_ts)
    return bronze_i, bronze_p, gold


def recon_grain_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return recon_grain(_gold_inputs(spark, source_dir)[2])


def recon_row_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    bronze_i, _, gold = _gold_inputs(spark, source_dir)
    return recon_row_count(bronze_i, gold)


def recon_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, bronze_p, gold = _gold_inputs(spark, source_dir)
    return recon_revenue(bronze_p, gold)


def recon_sessionless_purchases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return recon_sessionless_purchases(_gold_inputs(spark, source_dir)[2])


def gold_signoff_report_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Materialise Gold once, evaluate the four checks over it and store the report."""
    lake = Lake(spark, root)
    load_ts = default_load_ts()
    bronze_i, bronze_p, gold = _gold_inputs(spark, source_dir, load_ts, few_columns=False)
    gold_path = lake.write(gold, "gold", "behavior", new_version(load_ts))
    stored_gold = spark.read.parquet(gold_path)
    lake.write(gold_signoff(bronze_i, bronze_p, stored_gold).coalesce(1), "reports", "gold_signoff", new_version(load_ts))
    return lake.read("reports", "gold_signoff")

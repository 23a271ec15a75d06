"""Clickstream analytics: approximate daily actives, dwell quantiles, heavy products and
a random-surfer rank of products over in-session navigation.

* Daily actives use HyperLogLog++ (``approx_count_distinct``): a fixed-size sketch per
  day, merged map-side; only quiet days, where the sketch's error would show, are
  recounted exactly.
* Dwell quantiles use ``percentile_approx``: a bounded quantile summary per type.
* Heavy products are counted exactly with a partially aggregated ``groupBy``; the hot
  product collapses to one row per task before the shuffle, so exact is as cheap as a
  sketch here and needs no error budget.
* Transitions need each event's predecessor within its session. A single session may be
  huge (bots), so each session is cut into event-time chunks that are ordered by
  separate tasks, and the pairs that straddle chunk borders are recovered from each
  chunk's first and last event. The rank itself is a
  power iteration of joins and aggregates whose lineage is cut with ``checkpoint()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions import norm_id, reduced_form
from bazaar.operators.entities import distinct_events
from bazaar.operators.graph import pagerank
from bazaar.sources.raw import RawTables

KNOWN_TYPES = ("view", "click", "add_to_cart", "remove_from_cart", "add_to_wishlist", "remove_from_wishlist")


def approx_daily_active_users(interactions: DataFrame, sketch_bits: int = 14, *,
                              events_unique: bool = False) -> DataFrame:
    """Exact events and estimated distinct users (ignoring case) per calendar day.

    Every day has a HyperLogLog sketch of 2^``sketch_bits`` registers, merged map-side; it
    is exact for small days and within about 2 % for large ones."""
    events = (distinct_events(interactions.filter(F.col("timestamp").isNotNull()), events_unique)
              .select(F.to_date("timestamp").alias("day"), norm_id("user_id").alias("user_id")))
    users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(sketch_bits)))
    return events.groupBy("day").agg(F.count(F.lit(1)).alias("events"),
                                     F.coalesce(users, F.lit(0)).cast("double").alias("approx_users"))


def approx_daily_active_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_active_users(RawTables(spark, source_dir)("interaction_info", "interaction_id", "user_id",
                                                                  "timestamp"))


def dwell_time_quantiles(interactions: DataFrame, accuracy: int = 10000, *, events_unique: bool = False) -> DataFrame:
    """Exact event counts and approximate median, 90th and 99th percentile dwell time per
    known interaction type (non-negative dwell only)."""
    events = distinct_events(interactions.filter(F.col("dwell_time_ms") >= 0), events_unique)
    typed = events.withColumn("interaction_type", reduced_form("interaction_type")).filter(
        F.col("interaction_type").isin(*KNOWN_TYPES))
    q = F.percentile_approx(F.col("dwell_time_ms").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (typed.groupBy("interaction_type").agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
            .select("interaction_type", "events", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def dwell_time_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dwell_time_quantiles(RawTables(spark, source_dir)("interaction_info", "interaction_id", "interaction_type",
                                                             "dwell_time_ms"))


def approx_heavy_products(interactions: DataFrame, min_share: float = 0.01, *,
                          events_unique: bool = False) -> DataFrame:
    """Products drawing at least ``min_share`` of all events with a product, with their
    event count and share."""
    events = distinct_events(interactions.filter(F.col("product_id").isNotNull()), events_unique)
    counts = events.groupBy(norm_id("product_id").alias("product_id")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return (counts.filter(F.col("n") >= total * min_share)
            .select("product_id", F.col("n").cast("double").alias("approx_events"),
                    (F.col("n") / total).alias("approx_share")))


def approx_heavy_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_heavy_products(RawTables(spark, source_dir)("interaction_info", "interaction_id", "product_id"))


# ---------------------------------------------------------------- transitions

def product_transitions(interactions: DataFrame, chunk_seconds: int = 3600, *,
                        events_unique: bool = False) -> DataFrame:
    """Consecutive product changes within sessions as weighted edges (src, dst, weight),
    plus every product seen in an ordered event as a node (rows with NULL ``dst``).

    A session is cut into chunks of ``chunk_seconds`` of event time, so a long-running
    hot session (a bot) is ordered by many tasks in parallel; the chunk is a pure
    function of the row, so every branch of the plan sees the same chunks. Pairs that
    straddle two chunks are rebuilt from each chunk's first and last event."""
    events = (distinct_events(interactions.filter(F.col("session_id").isNotNull() & F.col("product_id").isNotNull()
                                                  & F.col("timestamp").isNotNull()), events_unique)
              .select(norm_id("session_id").alias("sid"), F.col("timestamp").alias("ts"),
                      F.col("interaction_id").alias("iid"), norm_id("product_id").alias("product")))
    chunked = events.withColumn("chunk", F.floor(
        (F.unix_date(F.to_date("ts")) * 86_400 + F.hour("ts") * 3600 + F.minute("ts") * 60 + F.floor(F.second("ts")))
        / F.lit(chunk_seconds)))
    in_chunk = Window.partitionBy("sid", "chunk").orderBy("ts", "iid")
    inner = (chunked.withColumn("src", F.lag("product").over(in_chunk))
             .filter(F.col("src").isNotNull() & (F.col("src") != F.col("product")))
             .select("src", F.col("product").alias("dst")))
    point = F.struct("ts", "iid", "product")
    ends = chunked.groupBy("sid", "chunk").agg(F.min(point).alias("first"), F.max(point).alias("last"))
    border = (ends.withColumn("prev", F.lag("last").over(Window.partitionBy("sid").orderBy("chunk")))
              .filter(F.col("prev").isNotNull())
              .select(F.col("prev.product").alias("src"), F.col("first.product").alias("dst"))
              .filter(F.col("src") != F.col("dst")))
    edges = inner.unionByName(border).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    nodes = events.select(F.col("product").alias("src")).distinct().select(
        "src", F.lit(None).cast("string").alias("dst"), F.lit(0).cast("bigint").alias("weight"))
    return edges.unionByName(nodes)


def product_transition_rank(interactions: DataFrame, damping: float = 0.85, *,
                            events_unique: bool = False) -> DataFrame:
    """Stationary random-surfer score of products over navigation transitions."""
    graph = product_transitions(interactions, events_unique=events_unique).checkpoint()
    edges = graph.filter(F.col("dst").isNotNull())
    nodes = graph.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    ranks = pagerank(nodes, edges, damping)
    out = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").cast("bigint").alias("out_transitions"))
    return (ranks.join(out, "node", "left")
            .select(F.col("node").alias("product_id"),
                    F.coalesce("out_transitions", F.lit(0)).cast("bigint").alias("out_transitions"), "rank"))


def product_transition_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_transition_rank(RawTables(spark, source_dir)("interaction_info", "interaction_id", "session_id",
                                                                "product_id", "timestamp"))

"""Credit revenue to the traffic sources that brought each buyer in.

Every order line looks back over the buyer's visits of the last days. Both sides are
reduced to days first: visits per account, day and channel, order lines per account and
day. So an account with a flood of visits or lines costs at most one row per channel for
each day of the window, and never all its pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions import norm_id
from bazaar.sources.raw import RawTables


def _day(c: str) -> F.Column:
    return F.unix_date(F.col(c).cast("date"))


def touches_per_day(sessions: DataFrame) -> DataFrame:
    """Visits per account, day and channel, with the earliest and latest as (start, id)."""
    visit = F.struct(F.col("start_time").alias("at"), norm_id("session_id").alias("id"))
    return (sessions.filter("user_id IS NOT NULL AND start_time IS NOT NULL")
            .groupBy(norm_id("user_id").alias("user_id"), _day("start_time").alias("day"),
                     F.coalesce(F.lower(F.trim("referrer_source")), F.lit("unknown")).alias("channel"))
            .agg(F.count(F.lit(1)).alias("touches"), F.min(visit).alias("first"), F.max(visit).alias("last")))


def channel_attribution(purchases: DataFrame, sessions: DataFrame, window_days: int = 30) -> DataFrame:
    """Lines and credited revenue per channel.

    A line's amount goes to the buyer's earliest visit within ``window_days`` days up to the
    order date, to the latest one, and in equal parts to all of them. Lines without such a
    visit go to the channel ``none``, so each revenue column adds up to all revenue."""
    bought = (purchases.groupBy(norm_id("user_id").alias("user_id"), _day("order_date").alias("order_day"))
              .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue")))
    # A window touches two stretches of its own length, so equality on the stretch finds all its days.
    stretch = window_days + 1
    looking_back = (bought.filter("user_id IS NOT NULL AND order_day IS NOT NULL")
                    .select("user_id", "order_day", F.explode(F.array(F.floor(F.col("order_day") / stretch),
                                                                      F.floor(F.col("order_day") / stretch) - 1)).alias("stretch")))
    touched = (looking_back.join(touches_per_day(sessions).withColumn("stretch", F.floor(F.col("day") / stretch)), ["user_id", "stretch"])
               .filter(F.col("day").between(F.col("order_day") - window_days, F.col("order_day")))
               .groupBy("user_id", "order_day", "channel")
               .agg(F.sum("touches").alias("touches"), F.min("first").alias("first"), F.max("last").alias("last")))
    own = Window.partitionBy("user_id", "order_day")
    credited = (bought.join(touched, ["user_id", "order_day"], "left")
                .select(F.coalesce("channel", F.lit("none")).alias("channel"), "lines", "revenue",
                        F.col("first").eqNullSafe(F.min("first").over(own)).alias("is_first"),
                        F.col("last").eqNullSafe(F.max("last").over(own)).alias("is_last"),
                        F.coalesce(F.col("touches") / F.sum("touches").over(own), F.lit(1.0)).alias("share")))
    money = lambda c: F.sum(F.when(F.col(c), F.col("revenue")).otherwise(0)).cast("decimal(20,2)")
    return credited.groupBy("channel").agg(
        F.sum("lines").alias("lines"), money("is_first").alias("first_touch_revenue"), money("is_last").alias("last_touch_revenue"),
        F.sum(F.col("revenue").cast("double") * F.col("share")).alias("linear_revenue"))


CHANNEL_ATTRIBUTION_SQL = """
WITH line AS (SELECT row_number() OVER () AS line, upper(user_id) AS user_id, order_date, coalesce(total_amount, 0) AS amount
              FROM purchase_info),
touch AS (
  SELECT l.line, l.amount, coalesce(lower(trim(s.referrer_source, ' ')), 'unknown') AS channel,
         row_number() OVER (PARTITION BY l.line ORDER BY s.start_time, upper(s.session_id)) AS nth,
         count(*) OVER (PARTITION BY l.line) AS touches
  FROM line l JOIN session_info s ON upper(s.user_id) = l.user_id
   AND s.start_time::DATE BETWEEN l.order_date - 30 AND l.order_date
)
SELECT channel, count(DISTINCT line) AS lines, coalesce(sum(amount) FILTER (WHERE nth = 1), 0) AS first_touch_revenue,
       coalesce(sum(amount) FILTER (WHERE nth = touches), 0) AS last_touch_revenue,
       sum(amount::DOUBLE / touches) AS linear_revenue
FROM touch GROUP BY 1
UNION ALL
SELECT 'none', count(*), sum(amount), sum(amount), sum(amount)::DOUBLE
FROM line WHERE line NOT IN (SELECT line FROM touch) HAVING count(*) > 0
"""


def channel_attribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return channel_attribution(raw("purchase_info", "user_id", "order_date", "total_amount"),
                               raw("session_info", "session_id", "user_id", "start_time", "referrer_source"))

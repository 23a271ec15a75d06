"""Customer value and funnel losses, compared across all segments at once.

Facts are aggregated per account or visit before they meet the attributes, and again per
combination of attributes before these are laid out as one row per dimension, so every
dimension costs a few rows and not another pass over the facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions import age_band, country_name, norm_id, reduced_form, sentence_case, strip_spaces
from bazaar.operators.entities import resolve_accounts
from bazaar.plans.customers import _SPEND_SQL, ACCOUNTS_SQL, AGE_BAND_SQL, spend_per_user
from bazaar.plans.funnel import FUNNEL_STAGES
from bazaar.plans.profiles import COUNTRY_SQL
from bazaar.sources.raw import RawTables

VALUE_DIMENSIONS = ("age_band", "country", "loyalty_tier", "gender", "income_level", "preferred_category")
FUNNEL_DIMENSIONS = ("device_type", "referrer_source", "country", "loyalty_tier")


def _segment(cleansed: Column) -> Column:
    return F.coalesce(F.upper(cleansed), F.lit("unknown"))


def by_dimension(rows: DataFrame, dimensions: tuple[str, ...], measures: tuple[str, ...]) -> DataFrame:
    """Sums of the ``measures`` for each value of each of the ``dimensions``, as rows of
    ``dimension`` and ``segment``."""
    combined = rows.groupBy(*dimensions).agg(*[F.sum(m).alias(m) for m in measures])
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in dimensions])
    return combined.select(F.inline(pairs), *measures).groupBy("dimension", "segment").agg(*[F.sum(m).alias(m) for m in measures])


def customer_value_by_segment(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Accounts, buyers, revenue, revenue per account (``arpu``) and per buyer (``clv``) of
    every segment, ranked by ``clv`` within its dimension.

    Values are cleansed and upper-cased; missing ones, and those of accounts whose rows
    differ, are ``unknown``. Every dimension adds up to the same totals."""
    accounts = resolve_accounts(users, ("age", "country", "loyalty_tier", "gender", "income_level", "preferred_category")).select(
        "user_id", age_band("age").alias("age_band"), _segment(country_name("country")).alias("country"),
        *[_segment(strip_spaces(c)).alias(c) for c in VALUE_DIMENSIONS[2:]])
    spent = accounts.join(spend_per_user(purchases), "user_id", "left").select(
        *VALUE_DIMENSIONS, F.lit(1).alias("users"), (F.coalesce("lines", F.lit(0)) > 0).cast("int").alias("buyers"),
        F.coalesce("revenue", F.lit(0)).alias("revenue"))
    rate = lambda n: F.try_divide(F.col("revenue").cast("double"), F.col(n).cast("double"))
    return (by_dimension(spent, VALUE_DIMENSIONS, ("users", "buyers", "revenue"))
            .withColumn("revenue", F.col("revenue").cast("decimal(20,2)"))
            .withColumn("arpu", rate("users")).withColumn("clv", rate("buyers"))
            .withColumn("clv_rank", F.row_number().over(Window.partitionBy("dimension").orderBy(F.col("clv").desc_nulls_last(), "segment"))))


CUSTOMER_VALUE_BY_SEGMENT_SQL = "WITH " + ACCOUNTS_SQL + "," + _SPEND_SQL + f""",
favourite AS (SELECT user_id, CASE WHEN count(*) = 1 THEN max(preferred_category) END AS preferred_category FROM acc_rows GROUP BY 1),
a AS (SELECT {AGE_BAND_SQL} AS age_band, {COUNTRY_SQL} AS country, trim(loyalty_tier, ' ') AS loyalty_tier, trim(gender, ' ') AS gender,
             trim(income_level, ' ') AS income_level, trim(preferred_category, ' ') AS preferred_category, s.user_id AS buyer,
             coalesce(s.revenue, 0) AS revenue
      FROM acc JOIN favourite USING (user_id) LEFT JOIN spend s USING (user_id)),
d AS (SELECT 'age_band' AS dimension, age_band AS segment, buyer, revenue FROM a
      """ + "".join(f"UNION ALL SELECT '{d}', coalesce(upper({d}), 'unknown'), buyer, revenue FROM a\n      " for d in VALUE_DIMENSIONS[1:]) + """),
g AS (SELECT dimension, segment, count(*) AS users, count(buyer) AS buyers, sum(revenue) AS revenue FROM d GROUP BY 1, 2)
SELECT *, revenue::DOUBLE / users AS arpu, revenue::DOUBLE / nullif(buyers, 0) AS clv,
       row_number() OVER (PARTITION BY dimension ORDER BY revenue::DOUBLE / nullif(buyers, 0) DESC NULLS LAST, segment) AS clv_rank
FROM g
"""


def customer_value_by_segment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return customer_value_by_segment(raw.users, raw("purchase_info", "user_id", "order_id", "total_amount"))


def funnel_by_segment(interactions: DataFrame, purchases: DataFrame, sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Visits that reach each stage, and carts left without a purchase, for each device,
    traffic source, country and loyalty tier.

    Country and tier come from the account that the visit names. Missing values, visits
    without a row of their own and accounts whose rows differ are ``unknown``. If a visit's
    rows differ, the smallest row counts. Re-delivered events change nothing, as a visit
    counts once per stage."""
    kind = reduced_form("interaction_type")
    # Visits with only other kinds of events belong to a segment too, with zero counts.
    stages = (interactions.select("session_id", F.when(kind.isin(*FUNNEL_STAGES[:3]), kind).alias("stage"))
              .unionByName(purchases.select("session_id", F.lit("purchase").alias("stage"))))
    reached = (stages.filter("session_id IS NOT NULL").groupBy(norm_id("session_id").alias("session_id"))
               .agg(*[F.coalesce(F.max((F.col("stage") == s).cast("int")), F.lit(0)).alias(f"{s}_sessions") for s in FUNNEL_STAGES]))
    counted = reached.withColumnRenamed("add_to_cart_sessions", "cart_sessions").withColumn(
        "abandoned_sessions", F.col("cart_sessions") * (1 - F.col("purchase_sessions")))
    measures = tuple(c for c in counted.columns if c != "session_id")
    visits = (sessions.groupBy(norm_id("session_id").alias("session_id"))
              .agg(F.min(F.struct("device_type", "referrer_source", norm_id("user_id").alias("user_id"))).alias("visit")).select("session_id", "visit.*"))
    per_account = (counted.join(visits, "session_id", "left")
                   .groupBy("user_id", _segment(sentence_case("device_type")).alias("device_type"),
                            _segment(sentence_case("referrer_source")).alias("referrer_source"))
                   .agg(*[F.sum(m).alias(m) for m in measures]))
    accounts = resolve_accounts(users, ("country", "loyalty_tier"))
    rows = per_account.join(accounts, "user_id", "left").select(
        "device_type", "referrer_source", _segment(country_name("country")).alias("country"),
        _segment(sentence_case("loyalty_tier")).alias("loyalty_tier"), *measures)
    return by_dimension(rows, FUNNEL_DIMENSIONS, measures).withColumn(
        "abandonment_rate", F.try_divide(F.col("abandoned_sessions").cast("double"), F.col("cart_sessions").cast("double")))


FUNNEL_BY_SEGMENT_SQL = "WITH " + ACCOUNTS_SQL + f""",
e AS (SELECT upper(session_id) AS sid, lower(rtrim(interaction_type, ' ')) AS stage FROM interaction_info
      UNION ALL SELECT upper(session_id), 'purchase line' FROM purchase_info),
r AS (SELECT sid, bool_or(coalesce(stage = 'view', false)) AS viewed, bool_or(coalesce(stage = 'click', false)) AS clicked,
             bool_or(coalesce(stage = 'add_to_cart', false)) AS carted, bool_or(coalesce(stage = 'purchase line', false)) AS bought
      FROM e WHERE sid IS NOT NULL GROUP BY 1),
v AS (SELECT DISTINCT upper(session_id) AS sid, device_type, referrer_source, upper(user_id) AS user_id FROM session_info),
a AS (SELECT r.*, trim(device_type, ' ') AS device_type, trim(referrer_source, ' ') AS referrer_source, {COUNTRY_SQL} AS country,
             trim(loyalty_tier, ' ') AS loyalty_tier
      FROM r LEFT JOIN v USING (sid) LEFT JOIN acc USING (user_id)),
d AS (""" + " UNION ALL ".join(f"SELECT '{d}' AS dimension, coalesce(upper({d}), 'unknown') AS segment, * FROM a\n      " for d in FUNNEL_DIMENSIONS) + """)
SELECT dimension, segment, count(*) FILTER (WHERE viewed) AS view_sessions, count(*) FILTER (WHERE clicked) AS click_sessions,
       count(*) FILTER (WHERE carted) AS cart_sessions, count(*) FILTER (WHERE bought) AS purchase_sessions,
       count(*) FILTER (WHERE carted AND NOT bought) AS abandoned_sessions,
       (count(*) FILTER (WHERE carted AND NOT bought))::DOUBLE / nullif(count(*) FILTER (WHERE carted), 0) AS abandonment_rate
FROM d GROUP BY 1, 2
"""


def funnel_by_segment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return funnel_by_segment(raw("interaction_info", "session_id", "interaction_type"), raw("purchase_info", "session_id"),
                             raw("session_info", "session_id", "user_id", "device_type", "referrer_source"), raw.users)

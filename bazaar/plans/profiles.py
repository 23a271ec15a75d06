"""One wide row per account over all six tables.

Every table is first reduced to one row per account. These rows meet in a single
aggregation instead of a chain of joins: each fills its own columns and leaves the others
NULL, and the largest value of a column is the one that was filled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions import COUNTRY_CODES, country_name, loyalty_tier, norm_id
from bazaar.operators.entities import resolve_accounts
from bazaar.plans.customers import ACCOUNTS_SQL, TIER_SQL
from bazaar.plans.revenue import line_categories
from bazaar.sources.raw import RawTables


def _per_account(df: DataFrame, *columns: F.Column) -> DataFrame:
    return df.filter("user_id IS NOT NULL").groupBy(norm_id("user_id").alias("user_id")).agg(*columns)


def customer_360(users: DataFrame, products: DataFrame, sessions: DataFrame, interactions: DataFrame, purchases: DataFrame,
                 reviews: DataFrame) -> DataFrame:
    """Profile, visits, events, orders and reviews of each account (ids ignoring case).

    Accounts without activity keep zero counts; activity of unknown accounts is left out.
    The profile is NULL if the account's rows differ. A re-delivered event counts once: it
    is an exact copy, so it meets its original within the account, and the clickstream is
    shuffled only once."""
    profile = resolve_accounts(users, ("signup_date", "country", "loyalty_tier")).select(
        "user_id", F.lit(True).alias("known"), "signup_date", country_name("country").alias("country"),
        loyalty_tier("loyalty_tier").alias("loyalty_tier"))
    events = interactions.select("user_id", norm_id("interaction_id").alias("interaction_id"))
    spent = (line_categories(purchases, products, "user_id").groupBy(norm_id("user_id").alias("user_id"), "category")
             .agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("spent")))
    parts = [
        profile,
        _per_account(sessions, F.count(F.lit(1)).alias("sessions"), F.max("start_time").alias("last_session")),
        _per_account(events, F.count_distinct("interaction_id").alias("events")),
        _per_account(purchases, F.count_distinct(norm_id("order_id")).alias("orders"), F.sum("total_amount").alias("revenue"),
                     F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")),
        _per_account(reviews, F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating")),
        _per_account(spent.filter("category IS NOT NULL"), F.min_by("category", F.struct(-F.col("spent"), "category")).alias("top_category")),
    ]
    tagged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    wide = tagged.groupBy("user_id").agg(*[F.max(c).alias(c) for c in tagged.columns if c != "user_id"]).filter("known")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return wide.select("user_id", "signup_date", "country", "loyalty_tier", count("sessions"), "last_session", count("events"),
                       count("orders"), F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
                       "first_order_date", "last_order_date", count("reviews"), "mean_rating", "top_category")


COUNTRY_SQL = ("coalesce(CASE upper(trim(country, ' ')) " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in COUNTRY_CODES.items())
               + " END, trim(country, ' '))")

CUSTOMER_360_SQL = "WITH " + ACCOUNTS_SQL + f""",
s AS (SELECT upper(user_id) AS user_id, count(*) AS sessions, max(start_time) AS last_session FROM session_info GROUP BY 1),
i AS (SELECT upper(user_id) AS user_id, count(DISTINCT upper(interaction_id)) AS events FROM interaction_info GROUP BY 1),
b AS (SELECT upper(user_id) AS user_id, count(DISTINCT upper(order_id)) AS orders, sum(total_amount) AS revenue,
             min(order_date) AS first_order_date, max(order_date) AS last_order_date FROM purchase_info GROUP BY 1),
r AS (SELECT upper(user_id) AS user_id, count(*) AS reviews, avg(rating) AS mean_rating FROM review_info GROUP BY 1),
c AS (SELECT upper(l.user_id) AS user_id, upper(trim(p.category, ' ')) AS category, sum(coalesce(l.total_amount, 0)) AS spent
      FROM purchase_info l JOIN product_info p ON upper(p.product_id) = upper(l.product_id) WHERE p.category IS NOT NULL GROUP BY 1, 2),
t AS (SELECT user_id, category AS top_category FROM c QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY spent DESC, category) = 1)
SELECT user_id, signup_date, {COUNTRY_SQL} AS country, {TIER_SQL} AS loyalty_tier, coalesce(sessions, 0) AS sessions, last_session,
       coalesce(events, 0) AS events, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue, first_order_date, last_order_date,
       coalesce(reviews, 0) AS reviews, mean_rating, top_category
FROM acc LEFT JOIN s USING (user_id) LEFT JOIN i USING (user_id) LEFT JOIN b USING (user_id) LEFT JOIN r USING (user_id) LEFT JOIN t USING (user_id)
"""


def customer_360_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return customer_360(raw.users, raw("product_info", "product_id", "category"), raw("session_info", "user_id", "start_time"),
                        raw("interaction_info", "interaction_id", "user_id"),
                        raw("purchase_info", "user_id", "order_id", "product_id", "quantity", "total_amount", "order_date"),
                        raw("review_info", "user_id", "rating"))

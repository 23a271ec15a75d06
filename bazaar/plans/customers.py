"""Customer metrics: age bands, lifetime value, ARPU, loyalty tiers, cohorts, audiences.

Accounts are resolved once per job with :func:`resolve_accounts` (one row per id,
ignoring case; an id whose rows differ keeps NULL attributes). Order lines are
pre-aggregated per buyer (and month where needed) before they meet the accounts, so the
join shuffles one row per buyer rather than one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions import AGE_BANDS, age_band, country_name, loyalty_tier, norm_id
from bazaar.operators.entities import consistent_accounts, resolve_accounts
from bazaar.sources.raw import RawTables


def _money(c) -> F.Column:
    return F.coalesce(F.sum(c).cast("decimal(20,2)"), F.lit(0).cast("decimal(20,2)"))


def spend_per_user(purchases: DataFrame) -> DataFrame:
    """Per buyer id (upper-cased): ``lines``, ``revenue`` (NULL when all totals are NULL)
    and ``orders`` (distinct non-NULL order ids)."""
    return (purchases.filter(F.col("user_id").isNotNull())
            .groupBy(norm_id("user_id").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
                 F.count_distinct(norm_id("order_id")).alias("orders")))


def _band_spine(accounts: DataFrame) -> DataFrame:
    """The eight band labels, derived from the accounts frame so the plan stays rooted in
    the input tables."""
    labels = F.array(*[F.lit(b) for b in AGE_BANDS])
    return accounts.agg(F.count(F.lit(1)).alias("_all")).select(F.explode(labels).alias("age_band"), "_all")


# SQL building block: one row per account id with its attributes when consistent.
ACCOUNTS_SQL = """
acc_rows AS (
  SELECT DISTINCT upper(user_id) AS user_id, age, gender, country, city, signup_date, income_level,
         preferred_category, loyalty_tier FROM user_info
), acc AS (
  SELECT user_id, count(*) = 1 AS consistent,
         CASE WHEN count(*) = 1 THEN max(age) END AS age,
         CASE WHEN count(*) = 1 THEN max(gender) END AS gender,
         CASE WHEN count(*) = 1 THEN max(country) END AS country,
         CASE WHEN count(*) = 1 THEN max(signup_date) END AS signup_date,
         CASE WHEN count(*) = 1 THEN max(income_level) END AS income_level,
         CASE WHEN count(*) = 1 THEN max(loyalty_tier) END AS loyalty_tier
  FROM acc_rows GROUP BY user_id
)"""

AGE_BAND_SQL = """CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN 'under 18' WHEN age <= 24 THEN '18-24'
  WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54'
  WHEN age <= 64 THEN '55-64' ELSE '65+' END"""

TIER_SQL = """upper(substr(trim(loyalty_tier, ' '), 1, 1)) || lower(substr(trim(loyalty_tier, ' '), 2))"""


# ---------------------------------------------------------------- age_segments

def age_segments(users: DataFrame) -> DataFrame:
    """Accounts per age band; all eight bands are present, empty ones with 0."""
    accounts = resolve_accounts(users, ("age",)).select(age_band("age").alias("age_band"))
    counts = accounts.groupBy("age_band").agg(F.count(F.lit(1)).alias("users"))
    return (_band_spine(accounts).join(counts, "age_band", "left")
            .select("age_band",
                    F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
                    F.try_divide(F.coalesce("users", F.lit(0)).cast("double"),
                                 F.nullif(F.col("_all"), F.lit(0)).cast("double")).alias("share")))


AGE_SEGMENTS_SQL = "WITH " + ACCOUNTS_SQL + f""",
bands(age_band) AS (VALUES ('under 18'), ('18-24'), ('25-34'), ('35-44'), ('45-54'), ('55-64'), ('65+'), ('unknown')),
c AS (SELECT {AGE_BAND_SQL} AS age_band, count(*) AS users FROM acc GROUP BY 1)
SELECT b.age_band, coalesce(c.users, 0) AS users,
       coalesce(c.users, 0)::DOUBLE / nullif((SELECT count(*) FROM acc), 0) AS share
FROM bands b LEFT JOIN c USING (age_band)
"""


def age_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return age_segments(RawTables(spark, source_dir).users)


# ---------------------------------------------------------------- customer_lifetime_value

def _banded_spend(users: DataFrame, purchases: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Accounts with their age band, the attributes ``by`` and their spend, if any."""
    accounts = resolve_accounts(users, ("age", *by)).select("user_id", *by, age_band("age").alias("age_band"))
    return accounts.join(spend_per_user(purchases), "user_id", "left")


def customer_lifetime_value(users: DataFrame, purchases: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Revenue to date per buying customer in each age band, ranked by that value. Account
    attributes in ``by`` (such as country) slice the result; each slice has its own ranks."""
    buyers = _banded_spend(users, purchases, by).filter(F.col("lines") > 0)
    per_band = buyers.groupBy(*by, "age_band").agg(F.count(F.lit(1)).alias("customers"),
                                              _money("revenue").alias("revenue"))
    clv = F.try_divide(F.col("revenue").cast("double"), F.col("customers").cast("double"))
    return (per_band.withColumn("clv", clv)
            .withColumn("clv_rank", F.row_number().over(Window.partitionBy(*by).orderBy(F.col("clv").desc(), "age_band"))))


_SPEND_SQL = """
spend AS (
  SELECT upper(user_id) AS user_id, count(*) AS lines, sum(total_amount) AS revenue,
         count(DISTINCT upper(order_id)) AS orders
  FROM purchase_info WHERE user_id IS NOT NULL GROUP BY 1
)"""

CUSTOMER_LIFETIME_VALUE_SQL = "WITH " + ACCOUNTS_SQL + "," + _SPEND_SQL + f""",
b AS (
  SELECT {AGE_BAND_SQL} AS age_band, count(*) AS customers, coalesce(sum(s.revenue), 0) AS revenue
  FROM acc JOIN spend s USING (user_id) GROUP BY 1
)
SELECT age_band, customers, revenue, revenue::DOUBLE / customers AS clv,
       row_number() OVER (ORDER BY revenue::DOUBLE / customers DESC, age_band) AS clv_rank
FROM b
"""


def customer_lifetime_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return customer_lifetime_value(raw.users, raw("purchase_info", "user_id", "order_id", "total_amount"))


# ---------------------------------------------------------------- revenue_per_user

def revenue_per_user(users: DataFrame, purchases: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """ARPU per age band: revenue over all accounts in the band, buyers or not. Account
    attributes in ``by`` slice the result."""
    per_band = _banded_spend(users, purchases, by).groupBy(*by, "age_band").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("lines") > 0).alias("buyers"),
        _money("revenue").alias("revenue"))
    return per_band.withColumn("arpu", F.try_divide(F.col("revenue").cast("double"), F.col("users").cast("double")))


REVENUE_PER_USER_SQL = "WITH " + ACCOUNTS_SQL + "," + _SPEND_SQL + f"""
SELECT {AGE_BAND_SQL} AS age_band, count(*) AS users, count(s.user_id) AS buyers,
       coalesce(sum(s.revenue), 0) AS revenue, coalesce(sum(s.revenue), 0)::DOUBLE / count(*) AS arpu
FROM acc LEFT JOIN spend s USING (user_id) GROUP BY 1
"""


def revenue_per_user_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return revenue_per_user(raw.users, raw("purchase_info", "user_id", "order_id", "total_amount"))


# ---------------------------------------------------------------- loyalty_tier_revenue

def loyalty_tier_revenue(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Accounts, customers, revenue, revenue share and spend per customer by tier."""
    accounts = resolve_accounts(users, ("loyalty_tier",)).select("user_id", loyalty_tier("loyalty_tier").alias("loyalty_tier"))
    per_tier = (accounts.join(spend_per_user(purchases), "user_id", "left")
                .groupBy("loyalty_tier")
                .agg(F.count(F.lit(1)).alias("accounts"),
                     F.count_if(F.col("lines") > 0).alias("customers"),
                     _money("revenue").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy(F.lit(1)))
    return per_tier.select(
        "loyalty_tier", "accounts", "customers", "revenue",
        F.try_divide(F.col("revenue").cast("double"), F.nullif(total, F.lit(0)).cast("double")).alias("revenue_share"),
        F.try_divide(F.col("revenue").cast("double"), F.nullif(F.col("customers"), F.lit(0)).cast("double"))
        .alias("spend_per_customer"))


LOYALTY_TIER_REVENUE_SQL = "WITH " + ACCOUNTS_SQL + "," + _SPEND_SQL + f""",
t AS (
  SELECT {TIER_SQL} AS loyalty_tier, count(*) AS accounts, count(s.user_id) AS customers,
         coalesce(sum(s.revenue), 0) AS revenue
  FROM acc LEFT JOIN spend s USING (user_id) GROUP BY 1
)
SELECT loyalty_tier, accounts, customers, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS revenue_share,
       revenue::DOUBLE / nullif(customers, 0) AS spend_per_customer
FROM t
"""


def loyalty_tier_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return loyalty_tier_revenue(raw.users, raw("purchase_info", "user_id", "order_id", "total_amount"))


# ---------------------------------------------------------------- customer_cohorts

def _month_index(c: str) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def customer_cohorts(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Cohort size, active buyers and revenue by signup month and months since signup."""
    accounts = (consistent_accounts(users, ("signup_date",))
                .filter(F.col("signup_date").isNotNull())
                .select("user_id", F.trunc("signup_date", "month").alias("cohort_month")))
    monthly = (purchases.filter(F.col("order_date").isNotNull() & F.col("user_id").isNotNull())
               .groupBy(norm_id("user_id").alias("user_id"), F.trunc("order_date", "month").alias("order_month"))
               .agg(F.sum("total_amount").cast("decimal(20,2)").alias("revenue")))
    sizes = accounts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (monthly.join(accounts, "user_id", "inner")
              .withColumn("months_since_signup", (_month_index("order_month") - _month_index("cohort_month")).cast("int"))
              .groupBy("cohort_month", "months_since_signup")
              .agg(F.count(F.lit(1)).alias("active_buyers"), _money("revenue").alias("revenue")))
    return active.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "months_since_signup", "cohort_size", "active_buyers", "revenue")


CUSTOMER_COHORTS_SQL = "WITH " + ACCOUNTS_SQL + """,
a AS (SELECT user_id, date_trunc('month', signup_date)::DATE AS cohort_month FROM acc
      WHERE consistent AND signup_date IS NOT NULL),
l AS (SELECT upper(user_id) AS user_id, order_date, total_amount FROM purchase_info WHERE order_date IS NOT NULL)
SELECT a.cohort_month,
       ((year(l.order_date) * 12 + month(l.order_date)) - (year(a.cohort_month) * 12 + month(a.cohort_month)))::INTEGER
         AS months_since_signup,
       (SELECT count(*) FROM a a2 WHERE a2.cohort_month = a.cohort_month) AS cohort_size,
       count(DISTINCT a.user_id) AS active_buyers, coalesce(sum(l.total_amount), 0) AS revenue
FROM l JOIN a USING (user_id) GROUP BY 1, 2
"""


def customer_cohorts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return customer_cohorts(raw.users, raw("purchase_info", "user_id", "order_date", "total_amount"))


# ---------------------------------------------------------------- loyalty_upgrade_audience

def loyalty_upgrade_audience(users: DataFrame, purchases: DataFrame, tier: str = "Bronze",
                             ages: tuple[int, int] = (35, 44)) -> DataFrame:
    """Accounts of ``tier`` (trimmed, any case) aged within ``ages``, with spend to date."""
    accounts = (consistent_accounts(users, ("age", "loyalty_tier"))
                .filter((F.upper(F.trim("loyalty_tier")) == tier.upper()) & F.col("age").between(*ages)))
    return (accounts.join(spend_per_user(purchases), "user_id", "left")
            .select("user_id", "age",
                    F.coalesce("revenue", F.lit(0).cast("decimal(20,2)")).alias("spend_to_date"),
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))


LOYALTY_UPGRADE_AUDIENCE_SQL = "WITH " + ACCOUNTS_SQL + "," + _SPEND_SQL + """
SELECT acc.user_id, acc.age, coalesce(s.revenue, 0) AS spend_to_date, coalesce(s.orders, 0) AS orders
FROM acc LEFT JOIN spend s USING (user_id)
WHERE acc.consistent AND upper(trim(acc.loyalty_tier, ' ')) = 'BRONZE' AND acc.age BETWEEN 35 AND 44
"""


def loyalty_upgrade_audience_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return loyalty_upgrade_audience(raw.users, raw("purchase_info", "user_id", "order_id", "total_amount"))


# ---------------------------------------------------------------- days_to_first_purchase

def days_to_first_purchase(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Signup date, first order date and the days between, per buying account."""
    accounts = consistent_accounts(users, ("signup_date",)).filter(F.col("signup_date").isNotNull())
    first = (purchases.filter(F.col("order_date").isNotNull() & F.col("user_id").isNotNull())
             .groupBy(norm_id("user_id").alias("user_id"))
             .agg(F.min("order_date").alias("first_order_date")))
    return (accounts.join(first, "user_id", "inner")
            .select("user_id", "signup_date", "first_order_date",
                    F.datediff("first_order_date", "signup_date").alias("days_to_first_purchase")))


DAYS_TO_FIRST_PURCHASE_SQL = "WITH " + ACCOUNTS_SQL + """
SELECT acc.user_id, acc.signup_date, min(p.order_date) AS first_order_date,
       (min(p.order_date) - acc.signup_date)::INTEGER AS days_to_first_purchase
FROM acc JOIN purchase_info p ON upper(p.user_id) = acc.user_id
WHERE acc.consistent AND acc.signup_date IS NOT NULL AND p.order_date IS NOT NULL
GROUP BY acc.user_id, acc.signup_date
"""


def days_to_first_purchase_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return days_to_first_purchase(raw.users, raw("purchase_info", "user_id", "order_date"))


# ---------------------------------------------------------------- segment_revenue_cube

def segment_revenue_cube(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Customers and revenue by country, loyalty tier and age band, with every subtotal
    and the grand total.

    ``grouping_level`` has bit 1 set when country is totalled, 2 for tier and 4 for age
    band, so a subtotal's NULL is told apart from a NULL value. Country follows the
    Silver rule (trimmed, codes expanded) and is upper-cased; tier is sentence-cased.
    Accounts whose rows differ have all three attributes NULL. The cube runs over one
    row per account (with its spend), not over order lines."""
    accounts = resolve_accounts(users, ("age", "country", "loyalty_tier")).select(
        "user_id", F.upper(country_name("country")).alias("country"),
        loyalty_tier("loyalty_tier").alias("loyalty_tier"),
        F.when(F.col("consistent"), age_band("age")).alias("age_band"))
    rows = accounts.join(spend_per_user(purchases), "user_id", "left")
    level = (F.grouping("country").cast("int") + F.grouping("loyalty_tier").cast("int") * 2
             + F.grouping("age_band").cast("int") * 4)
    return (rows.cube("country", "loyalty_tier", "age_band")
            .agg(level.alias("grouping_level"),
                 F.count_if(F.col("lines") > 0).alias("customers"),
                 _money("revenue").alias("revenue")))


SEGMENT_REVENUE_CUBE_SQL = "WITH " + ACCOUNTS_SQL + "," + _SPEND_SQL + f""",
r AS (
  SELECT upper(coalesce(CASE upper(trim(country, ' '))
           WHEN 'AE' THEN 'United Arab Emirates' WHEN 'AU' THEN 'Australia' WHEN 'BR' THEN 'Brazil'
           WHEN 'CA' THEN 'Canada' WHEN 'CH' THEN 'Switzerland' WHEN 'DE' THEN 'Germany' WHEN 'DK' THEN 'Denmark'
           WHEN 'ES' THEN 'Spain' WHEN 'FR' THEN 'France' WHEN 'GB' THEN 'United Kingdom' WHEN 'IN' THEN 'India'
           WHEN 'IT' THEN 'Italy' WHEN 'JP' THEN 'Japan' WHEN 'KR' THEN 'South Korea' WHEN 'MX' THEN 'Mexico'
           WHEN 'NL' THEN 'Netherlands' WHEN 'NO' THEN 'Norway' WHEN 'SE' THEN 'Sweden' WHEN 'SG' THEN 'Singapore'
           WHEN 'US' THEN 'United States' END, trim(country, ' '))) AS country,
         {TIER_SQL} AS loyalty_tier, CASE WHEN consistent THEN {AGE_BAND_SQL} END AS age_band, s.lines, s.revenue
  FROM acc LEFT JOIN spend s USING (user_id)
)
SELECT country, loyalty_tier, age_band,
       (grouping(country) + 2 * grouping(loyalty_tier) + 4 * grouping(age_band))::INTEGER AS grouping_level,
       count(*) FILTER (WHERE lines > 0) AS customers, coalesce(sum(revenue), 0) AS revenue
FROM r GROUP BY CUBE (country, loyalty_tier, age_band)
"""


def segment_revenue_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return segment_revenue_cube(raw.users, raw("purchase_info", "user_id", "order_id", "total_amount"))


# ---------------------------------------------------------------- time to next purchase

def time_to_next_purchase(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """How long customers of each signup month take to buy again, by the Kaplan-Meier
    estimate, so that those who haven't bought again yet count too.

    Each day with a purchase starts a wait until the account's next one; the last wait
    stays open until the latest order date of all. Waits are counted per cohort and length
    before the estimate runs over them, so its windows hold one row per length in days."""
    cohorts = (consistent_accounts(users, ("signup_date",)).filter("signup_date IS NOT NULL")
               .select("user_id", F.trunc("signup_date", "month").alias("cohort_month")))
    days = purchases.filter("user_id IS NOT NULL AND order_date IS NOT NULL").select(norm_id("user_id").alias("user_id"), "order_date").distinct()
    latest = purchases.agg(F.max("order_date").alias("latest"))
    following = F.lead("order_date").over(Window.partitionBy("user_id").orderBy("order_date"))
    waits = (days.withColumn("next", following).join(F.broadcast(latest)).join(cohorts, "user_id")
             .groupBy("cohort_month", F.date_diff(F.coalesce("next", "latest"), "order_date").alias("days"))
             .agg(F.count(F.lit(1)).alias("waits"), F.count("next").alias("repurchased")))
    lasting = Window.partitionBy("cohort_month").orderBy(F.col("days").desc())
    shorter = Window.partitionBy("cohort_month").orderBy("days")
    ended = waits.withColumn("at_risk", F.sum("waits").over(lasting)).filter("repurchased > 0")
    # A sum of logarithms is the product; once nobody waits any more, the share stays 0.
    share = F.when(F.max(F.col("repurchased") == F.col("at_risk")).over(shorter), 0.0).otherwise(
        F.exp(F.sum(F.log(1 - F.col("repurchased") / F.col("at_risk"))).over(shorter)))
    return ended.select("cohort_month", "days", "at_risk", "repurchased", share.alias("waiting_share"))


TIME_TO_NEXT_PURCHASE_SQL = "WITH " + ACCOUNTS_SQL + """,
d AS (SELECT DISTINCT upper(user_id) AS user_id, order_date FROM purchase_info WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
w AS (
  SELECT date_trunc('month', signup_date)::DATE AS cohort_month,
         coalesce(lead(order_date) OVER (PARTITION BY user_id ORDER BY order_date), (SELECT max(order_date) FROM purchase_info)) - order_date AS days,
         lead(order_date) OVER (PARTITION BY user_id ORDER BY order_date) IS NOT NULL AS ended
  FROM d JOIN acc USING (user_id) WHERE consistent AND signup_date IS NOT NULL
),
e AS (
  SELECT cohort_month, days, count(*) FILTER (WHERE ended) AS repurchased,
         (SELECT count(*) FROM w x WHERE x.cohort_month = w.cohort_month AND x.days >= w.days) AS at_risk
  FROM w GROUP BY cohort_month, days HAVING count(*) FILTER (WHERE ended) > 0
)
SELECT cohort_month, days::INTEGER AS days, at_risk, repurchased,
       (SELECT product(1 - y.repurchased::DOUBLE / y.at_risk) FROM e y WHERE y.cohort_month = e.cohort_month AND y.days <= e.days) AS waiting_share
FROM e
"""


def time_to_next_purchase_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return time_to_next_purchase(raw.users, raw("purchase_info", "user_id", "order_date"))

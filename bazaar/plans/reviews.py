"""Review metrics: the satisfaction summary, key influencers and the rating regression.

Ratings are always averaged at review grain (never over a joined table where a review
repeats). The regression is fitted from sufficient statistics: Spark aggregates the
count and rating sum of every (tier, age band) cell, and the normal equations of the
one-hot design are assembled from those cells. The driver receives one row per cell,
bounded by the number of category levels, never the reviews themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions import age_band, category_key, loyalty_tier, norm_id, strip_spaces
from bazaar.operators.entities import consistent_accounts
from bazaar.sources.raw import RawTables


# ---------------------------------------------------------------- review_summary

def review_summary(reviews: DataFrame, by: list[str | F.Column] | None = None) -> DataFrame:
    """Review count, mean rating and the rating distribution over review rows, overall
    or per ``by`` grouping."""
    r = F.col("rating")
    return reviews.groupBy(*(by or [])).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(r).alias("rated_reviews"),
        F.avg(r.cast("double")).alias("mean_rating"),
        F.count_if((r < 1) | (r > 5)).alias("out_of_range"),
        *[F.count_if(r == s).alias(f"stars_{s}") for s in range(1, 6)])


REVIEW_SUMMARY_SQL = """
SELECT count(*) AS reviews, count(rating) AS rated_reviews, avg(rating::DOUBLE) AS mean_rating,
       count(*) FILTER (WHERE rating < 1 OR rating > 5) AS out_of_range,
       count(*) FILTER (WHERE rating = 1) AS stars_1, count(*) FILTER (WHERE rating = 2) AS stars_2,
       count(*) FILTER (WHERE rating = 3) AS stars_3, count(*) FILTER (WHERE rating = 4) AS stars_4,
       count(*) FILTER (WHERE rating = 5) AS stars_5
FROM review_info
"""


def review_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_summary(RawTables(spark, source_dir)("review_info", "rating"))


# ---------------------------------------------------------------- key influencers

INFLUENCER_FACTORS = ("loyalty_tier", "age_band", "gender", "income_level", "category")


def rating_key_influencers(reviews: DataFrame, users: DataFrame, products: DataFrame,
                           min_rows: int = 30) -> DataFrame:
    """For each reviewer or product trait value with at least ``min_rows`` reviews: the
    mean rating with it, the mean over all other reviews, their difference and the
    value's rank within its factor."""
    rated = (reviews.filter(F.col("rating").isNotNull())
             .groupBy(norm_id("user_id").alias("user_id"), norm_id("product_id").alias("product_id"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("bigint")).alias("s")))
    accounts = consistent_accounts(users, ("age", "gender", "income_level", "loyalty_tier")).select(
        "user_id", loyalty_tier("loyalty_tier").alias("loyalty_tier"), age_band("age").alias("age_band"),
        strip_spaces("gender").alias("gender"), strip_spaces("income_level").alias("income_level"))
    catalog = products.select(norm_id("product_id").alias("product_id"), category_key("category").alias("category"))
    traits = rated.join(accounts, "user_id", "left").join(catalog, "product_id", "left")
    long = traits.unpivot(["n", "s"], list(INFLUENCER_FACTORS), "factor", "factor_value")
    per_value = long.groupBy("factor", "factor_value").agg(F.sum("n").alias("reviews"), F.sum("s").alias("s"))
    in_factor = Window.partitionBy("factor")
    total_n, total_s = F.sum("reviews").over(in_factor), F.sum("s").over(in_factor)
    stats = per_value.select(
        "factor", "factor_value", "reviews",
        (F.col("s") / F.col("reviews")).alias("mean_with"),
        F.try_divide((total_s - F.col("s")).cast("double"), F.nullif(total_n - F.col("reviews"), F.lit(0)).cast("double"))
        .alias("mean_without"))
    kept = (stats.filter(F.col("factor_value").isNotNull() & (F.col("reviews") >= min_rows))
            .withColumn("difference", F.col("mean_with") - F.col("mean_without")))
    rank = F.row_number().over(Window.partitionBy("factor").orderBy(F.col("difference").desc_nulls_last(), "factor_value"))
    return kept.withColumn("rank", rank)


RATING_KEY_INFLUENCERS_SQL = """
WITH ar AS (SELECT DISTINCT upper(user_id) AS user_id, age, gender, country, city, signup_date, income_level,
                   preferred_category, loyalty_tier FROM user_info),
acc AS (SELECT user_id, max(age) AS age, max(gender) AS gender, max(income_level) AS income_level,
               max(loyalty_tier) AS loyalty_tier FROM ar GROUP BY user_id HAVING count(*) = 1),
t AS (
  SELECT r.rating::DOUBLE AS rating,
         CASE WHEN a.user_id IS NOT NULL THEN upper(substr(trim(a.loyalty_tier, ' '), 1, 1))
              || lower(substr(trim(a.loyalty_tier, ' '), 2)) END AS loyalty_tier,
         CASE WHEN a.user_id IS NULL THEN NULL WHEN a.age IS NULL THEN 'unknown' WHEN a.age < 18 THEN 'under 18'
              WHEN a.age <= 24 THEN '18-24' WHEN a.age <= 34 THEN '25-34' WHEN a.age <= 44 THEN '35-44'
              WHEN a.age <= 54 THEN '45-54' WHEN a.age <= 64 THEN '55-64' ELSE '65+' END AS age_band,
         trim(a.gender, ' ') AS gender, trim(a.income_level, ' ') AS income_level,
         upper(trim(p.category, ' ')) AS category
  FROM review_info r LEFT JOIN acc a ON a.user_id = upper(r.user_id)
  LEFT JOIN product_info p ON upper(p.product_id) = upper(r.product_id)
  WHERE r.rating IS NOT NULL
),
l AS (
  SELECT 'loyalty_tier' AS factor, loyalty_tier AS v, rating FROM t UNION ALL
  SELECT 'age_band', age_band, rating FROM t UNION ALL
  SELECT 'gender', gender, rating FROM t UNION ALL
  SELECT 'income_level', income_level, rating FROM t UNION ALL
  SELECT 'category', category, rating FROM t
),
tot AS (SELECT count(*) AS n, sum(rating) AS s FROM t),
g AS (SELECT factor, v, count(*) AS n, sum(rating) AS s FROM l WHERE v IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 30),
d AS (SELECT g.factor, g.v AS factor_value, g.n AS reviews, g.s / g.n AS mean_with,
             (tot.s - g.s) / nullif(tot.n - g.n, 0) AS mean_without FROM g, tot)
SELECT *, mean_with - mean_without AS difference,
       row_number() OVER (PARTITION BY factor ORDER BY mean_with - mean_without DESC NULLS LAST, factor_value) AS rank
FROM d
"""


def rating_key_influencers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return rating_key_influencers(raw("review_info", "user_id", "product_id", "rating"), raw.users,
                                  raw("product_info", "product_id", "category"))


# ---------------------------------------------------------------- rating_driver_model

BASELINE_TIER = "Bronze"
BASELINE_BAND = "25-34"


def rating_cells(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Count and rating sums per (tier, age band) over in-range reviews of consistent
    accounts: the sufficient statistics of the one-hot least-squares fit."""
    accounts = consistent_accounts(users, ("age", "loyalty_tier")).select(
        "user_id", F.coalesce(loyalty_tier("loyalty_tier"), F.lit("unknown")).alias("tier"),
        age_band("age").alias("band"))
    rated = (reviews.filter(F.col("rating").between(1, 5))
             .groupBy(norm_id("user_id").alias("user_id"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("s")))
    return (rated.join(accounts, "user_id", "inner").groupBy("tier", "band")
            .agg(F.sum("n").alias("n"), F.sum("s").alias("s")))


def fit_rating_driver_model(cells: list[tuple[str, str, int, float]]) -> list[tuple[str, int, float]]:
    """Solve the normal equations of rating ~ intercept + tier + band from cell sums.

    Raises ``ValueError`` when the least-squares solution is not unique."""
    tiers = sorted({t for t, _, n, _ in cells if n and t != BASELINE_TIER})
    bands = sorted({b for _, b, n, _ in cells if n and b != BASELINE_BAND})
    terms = ["intercept"] + [f"tier={t}" for t in tiers] + [f"age_band={b}" for b in bands]
    index = {t: i for i, t in enumerate(terms)}
    p = len(terms)
    xtx, xty = np.zeros((p, p)), np.zeros(p)
    counts = np.zeros(p, dtype=np.int64)
    for tier, band, n, s in cells:
        cols = [0]
        if f"tier={tier}" in index:
            cols.append(index[f"tier={tier}"])
        if f"age_band={band}" in index:
            cols.append(index[f"age_band={band}"])
        for i in cols:
            counts[i] += n
            xty[i] += s
            for j in cols:
                xtx[i, j] += n
    if p == 0 or counts[0] == 0 or np.linalg.matrix_rank(xtx) < p:
        raise ValueError("rating model is not identifiable: the least-squares fit is not unique")
    beta = np.linalg.solve(xtx, xty)
    return [(t, int(counts[index[t]]), float(beta[index[t]])) for t in terms]


def rating_driver_model(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Ordinary least squares of rating on loyalty tier (baseline Bronze) and age band
    (baseline 25-34): one row per term with its row count and coefficient."""
    spark = reviews.sparkSession
    cells = [(r["tier"], r["band"], int(r["n"]), float(r["s"])) for r in rating_cells(reviews, users).collect()]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("rows", T.LongType()),
                           T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(fit_rating_driver_model(cells), schema)


def rating_driver_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return rating_driver_model(raw("review_info", "user_id", "rating"), raw.users)


# ---------------------------------------------------------------- review terms

def review_term_ratings(reviews: DataFrame, min_reviews: int = 30) -> DataFrame:
    """Mean rating of the reviews with and without each term found in ``min_reviews`` or
    more rated reviews.

    Terms are the runs of letters of any script in title and text, in lower case. A term
    counts once per review, so a review sends each of its terms to the aggregation once,
    and frequent terms are summed before the shuffle."""
    letters = lambda c: F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(r"(\p{L}+)"))
    terms = F.array_distinct(F.transform(F.concat(letters("title"), letters("review_text")), F.lower))
    rated = reviews.filter("rating IS NOT NULL").withColumn("rating", F.col("rating").cast("bigint"))
    overall = rated.agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    found = (rated.select(F.explode(terms).alias("term"), "rating").groupBy("term")
             .agg(F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("with")).filter(F.col("reviews") >= min_reviews))
    without = F.try_divide((F.col("total") - F.col("with")).cast("double"), F.nullif(F.col("n") - F.col("reviews"), F.lit(0)).cast("double"))
    # One row of totals joins all terms.
    return (found.join(F.broadcast(overall))
            .select("term", "reviews", (F.col("with") / F.col("reviews")).alias("mean_with"), without.alias("mean_without"))
            .withColumn("difference", F.col("mean_with") - F.col("mean_without")))


REVIEW_TERM_RATINGS_SQL = r"""
WITH rated AS (SELECT row_number() OVER () AS review, rating::DOUBLE AS rating, title, review_text FROM review_info WHERE rating IS NOT NULL),
term AS (
  SELECT DISTINCT review, rating, lower(unnest(list_concat(regexp_extract_all(coalesce(title, ''), '\p{L}+'),
                                                           regexp_extract_all(coalesce(review_text, ''), '\p{L}+')))) AS term
  FROM rated
), total AS (SELECT count(*) AS n, sum(rating) AS s FROM rated)
SELECT term, count(*) AS reviews, avg(rating) AS mean_with, (any_value(s) - sum(rating)) / nullif(any_value(n) - count(*), 0) AS mean_without,
       avg(rating) - (any_value(s) - sum(rating)) / nullif(any_value(n) - count(*), 0) AS difference
FROM term, total GROUP BY term HAVING count(*) >= 30
"""


def review_term_ratings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_term_ratings(RawTables(spark, source_dir)("review_info", "rating", "title", "review_text"))

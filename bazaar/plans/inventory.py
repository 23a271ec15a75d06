"""Inventory metrics: stock by category, days of cover, stockout risk and restock lists.

Order lines are reduced to one row per product (units sold in the period, revenue)
before meeting the catalog, so the join is product-to-product regardless of how many
lines a best seller has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions import category_key, norm_id
from bazaar.operators.ranking import top_k_per_group
from bazaar.sources.raw import RawTables

# Days of cover below which a product is at critical stockout risk.
CRITICAL_DAYS = 7


# ---------------------------------------------------------------- inventory_levels

def inventory_levels(products: DataFrame) -> DataFrame:
    """Products, units in stock and in/out/unknown stock counts per category."""
    q = F.col("stock_quantity")
    return (products.groupBy(category_key("category").alias("category"))
            .agg(F.count(F.lit(1)).alias("products"),
                 F.coalesce(F.sum(q), F.lit(0)).cast("bigint").alias("units_in_stock"),
                 F.count_if(q > 0).alias("in_stock_products"),
                 F.count_if(q <= 0).alias("out_of_stock_products"),
                 F.count_if(q.isNull()).alias("unknown_stock_products"))
            .withColumn("in_stock_share", F.try_divide(F.col("in_stock_products").cast("double"),
                                                       F.col("products").cast("double"))))


INVENTORY_LEVELS_SQL = """
SELECT upper(trim(category, ' ')) AS category, count(*) AS products, coalesce(sum(stock_quantity), 0) AS units_in_stock,
       count(*) FILTER (WHERE stock_quantity > 0) AS in_stock_products,
       count(*) FILTER (WHERE stock_quantity <= 0) AS out_of_stock_products,
       count(*) FILTER (WHERE stock_quantity IS NULL) AS unknown_stock_products,
       (count(*) FILTER (WHERE stock_quantity > 0))::DOUBLE / count(*) AS in_stock_share
FROM product_info GROUP BY 1
"""


def inventory_levels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory_levels(RawTables(spark, source_dir)("product_info", "category", "stock_quantity"))


# ---------------------------------------------------------------- days of cover

def sales_period(purchases: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and last non-NULL order date: a one-row aggregate."""
    row = purchases.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).first()
    return row["lo"], row["hi"]


def inventory_days_of_cover(products: DataFrame, purchases: DataFrame, start: dt.date | None = None,
                            end: dt.date | None = None, threshold: float = CRITICAL_DAYS) -> DataFrame:
    """Stock over mean daily units sold in [start, end] per catalog product.

    No stock is 0 days; unknown stock, or stock without sales, is NULL. ``critical``
    marks cover below ``threshold`` days. The period defaults to the first through the
    last order date."""
    if start is None or end is None:
        lo, hi = sales_period(purchases)
        start, end = start or lo, end or hi
    if start is None or end is None:
        period_days = None
        in_period = F.lit(False)
    else:
        period_days = (end - start).days + 1
        in_period = F.col("order_date").between(F.lit(start), F.lit(end))
    sold = (purchases.filter(in_period & (F.col("quantity") > 0))
            .groupBy(norm_id("product_id").alias("product_id"))
            .agg(F.sum("quantity").cast("bigint").alias("units_sold")))
    catalog = products.select(norm_id("product_id").alias("product_id"), category_key("category").alias("category"),
                              "stock_quantity")
    joined = catalog.join(sold, "product_id", "left").withColumn(
        "units_sold", F.coalesce("units_sold", F.lit(0)).cast("bigint"))
    rate = F.try_divide(F.col("units_sold").cast("double"), F.lit(period_days).cast("double"))
    stock = F.col("stock_quantity")
    cover = (F.when(stock.isNull(), F.lit(None).cast("double"))
             .when(stock <= 0, F.lit(0.0))
             .when(F.col("units_sold") == 0, F.lit(None).cast("double"))
             .otherwise(F.try_divide(stock.cast("double"), F.col("daily_rate"))))
    return (joined.withColumn("daily_rate", rate)
            .withColumn("days_of_cover", cover)
            .withColumn("critical", F.coalesce(F.col("days_of_cover") < F.lit(float(threshold)), F.lit(False)))
            .select("product_id", "category", "stock_quantity", "units_sold", "daily_rate", "days_of_cover", "critical"))


INVENTORY_DAYS_OF_COVER_SQL = """
WITH per AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM purchase_info),
s AS (SELECT upper(product_id) AS pid, sum(quantity) AS units FROM purchase_info, per
      WHERE quantity > 0 AND order_date BETWEEN per.lo AND per.hi GROUP BY 1),
j AS (SELECT upper(p.product_id) AS product_id, upper(trim(p.category, ' ')) AS category, p.stock_quantity,
             coalesce(s.units, 0) AS units_sold, coalesce(s.units, 0)::DOUBLE / ((per.hi - per.lo) + 1) AS daily_rate
      FROM product_info p CROSS JOIN per LEFT JOIN s ON s.pid = upper(p.product_id)),
c AS (SELECT *, CASE WHEN stock_quantity IS NULL THEN NULL WHEN stock_quantity <= 0 THEN 0.0
                     WHEN units_sold = 0 THEN NULL ELSE stock_quantity / daily_rate END AS days_of_cover FROM j)
SELECT product_id, category, stock_quantity, units_sold, daily_rate, days_of_cover,
       coalesce(days_of_cover < 7, false) AS critical
FROM c
"""


def inventory_days_of_cover_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return inventory_days_of_cover(raw("product_info", "product_id", "category", "stock_quantity"),
                                   raw("purchase_info", "product_id", "quantity", "order_date"))


# ---------------------------------------------------------------- stockout risk

def stockout_risk_by_category(cover: DataFrame) -> DataFrame:
    """Products, critical products, products of unknown cover and the critical share of
    each category's catalog."""
    return (cover.groupBy("category")
            .agg(F.count(F.lit(1)).alias("products"), F.count_if("critical").alias("critical_products"),
                 F.count_if(F.col("days_of_cover").isNull()).alias("unknown_cover_products"))
            .withColumn("critical_share", F.try_divide(F.col("critical_products").cast("double"),
                                                       F.col("products").cast("double"))))


STOCKOUT_RISK_BY_CATEGORY_SQL = "WITH cover AS (" + INVENTORY_DAYS_OF_COVER_SQL + """)
SELECT category, count(*) AS products, count(*) FILTER (WHERE critical) AS critical_products,
       count(*) FILTER (WHERE days_of_cover IS NULL) AS unknown_cover_products,
       (count(*) FILTER (WHERE critical))::DOUBLE / count(*) AS critical_share
FROM cover GROUP BY 1
"""


def stockout_risk_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stockout_risk_by_category(inventory_days_of_cover_job(spark, source_dir))


# ---------------------------------------------------------------- restock priority

def restock_priority(cover: DataFrame, purchases: DataFrame, k: int = 5) -> DataFrame:
    """The top ``k`` critical products of each category by the revenue of all their
    order lines; ties by product id."""
    revenue = (purchases.groupBy(norm_id("product_id").alias("product_id"))
               .agg(F.sum("total_amount").cast("decimal(20,2)").alias("revenue")))
    candidates = (cover.filter("critical").join(revenue, "product_id", "left")
                  .withColumn("revenue", F.coalesce("revenue", F.lit(0).cast("decimal(20,2)"))))
    ranked = top_k_per_group(candidates, ["category"], [F.col("revenue").desc(), F.col("product_id")], "product_id",
                             k, rank_col="priority")
    return ranked.select("category", "priority", "product_id", "stock_quantity",
                                                        "days_of_cover", "revenue")


RESTOCK_PRIORITY_SQL = "WITH cover AS (" + INVENTORY_DAYS_OF_COVER_SQL + """),
rev AS (SELECT upper(product_id) AS pid, sum(total_amount) AS revenue FROM purchase_info GROUP BY 1),
r AS (SELECT c.category, c.product_id, c.stock_quantity, c.days_of_cover, coalesce(rev.revenue, 0) AS revenue,
             row_number() OVER (PARTITION BY c.category ORDER BY coalesce(rev.revenue, 0) DESC, c.product_id) AS priority
      FROM cover c LEFT JOIN rev ON rev.pid = c.product_id WHERE c.critical)
SELECT category, priority, product_id, stock_quantity, days_of_cover, revenue FROM r WHERE priority <= 5
"""


def restock_priority_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    purchases = raw("purchase_info", "product_id", "quantity", "order_date", "total_amount")
    cover = inventory_days_of_cover(raw("product_info", "product_id", "category", "stock_quantity"), purchases)
    return restock_priority(cover, purchases)

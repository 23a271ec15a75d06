"""Market-basket analytics: product pairs bought together and co-purchase components.

Pairs are counted by joining orders with themselves on their identifier, after dropping
products that too few orders hold. Components link each product of an order to the
order's smallest product (a star), so an order of size L adds L - 1 edges rather than
L² / 2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions import norm_id
from bazaar.operators.graph import connected_components
from bazaar.sources.raw import RawTables


def order_baskets(purchases: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id), both upper-cased and non-NULL."""
    return (purchases.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
            .select(norm_id("order_id").alias("order_id"), norm_id("product_id").alias("product_id")).distinct())


def basket_pairs(purchases: DataFrame, min_orders: int = 2) -> DataFrame:
    """Unordered pairs of different products sharing at least ``min_orders`` orders, with
    the pair's order count, support and confidence from the first product."""
    baskets = order_baskets(purchases)
    frequent = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders")).filter(F.col("_orders") >= min_orders)
    lines = baskets.join(frequent.select("product_id"), "product_id")
    a, b = lines.alias("a"), lines.alias("b")
    kept = (a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.product_id") < F.col("b.product_id")))
            .groupBy(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"))
            .agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= min_orders))
    per_product = baskets.groupBy(F.col("product_id").alias("product_a")).agg(F.count(F.lit(1)).alias("_orders_a"))
    total = purchases.filter(F.col("order_id").isNotNull()).agg(F.count_distinct(norm_id("order_id"))).scalar()
    return (kept.join(per_product, "product_a")
            .select("product_a", "product_b", F.col("orders").cast("bigint").alias("orders"),
                    (F.col("orders") / total).alias("support"),
                    (F.col("orders") / F.col("_orders_a")).alias("confidence_a_to_b")))


BASKET_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT upper(order_id) AS o, upper(product_id) AS p FROM purchase_info
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
pairs AS (SELECT x.p AS product_a, y.p AS product_b, count(*) AS orders FROM b x JOIN b y ON x.o = y.o AND x.p < y.p
          GROUP BY 1, 2 HAVING count(*) >= 2),
pa AS (SELECT p, count(*) AS n FROM b GROUP BY p)
SELECT product_a, product_b, orders,
       orders::DOUBLE / (SELECT count(DISTINCT upper(order_id)) FROM purchase_info WHERE order_id IS NOT NULL) AS support,
       orders::DOUBLE / pa.n AS confidence_a_to_b
FROM pairs JOIN pa ON pa.p = pairs.product_a
"""


def basket_pairs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return basket_pairs(RawTables(spark, source_dir)("purchase_info", "order_id", "product_id"))


def co_purchase_components(purchases: DataFrame) -> DataFrame:
    """Each bought product with the smallest product id of its connected component in
    the bought-together graph, and the component's size."""
    baskets = order_baskets(purchases)
    hubs = baskets.groupBy("order_id").agg(F.min("product_id").alias("hub"))
    edges = baskets.join(hubs, "order_id").select(F.col("product_id").alias("a"), F.col("hub").alias("b"))
    nodes = baskets.select(F.col("product_id").alias("node")).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("product_id"),
                                                  F.col("component").alias("component_id"), "component_size")


def co_purchase_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return co_purchase_components(RawTables(spark, source_dir)("purchase_info", "order_id", "product_id"))

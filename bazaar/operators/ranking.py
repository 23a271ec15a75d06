"""Top-k per group without sending a whole group to one task.

A window partitioned by the group key sorts each group in a single task, so a category
holding a third of the catalog would be ranked by one core. ``top_k_per_group`` ranks in
two phases: first within (group, salt) buckets, where the salt is a hash of a unique
column, keeping at most ``k`` rows per bucket; then within the group over the at most
``k * buckets`` survivors. The global top ``k`` of a group is always among the union of
its buckets' top ``k``, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], unique: str, k: int,
                    rank_col: str = "rank", buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k within each ``group`` by ``order`` (which must end in a unique
    tie-break so ranks are deterministic)."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(unique)), F.lit(buckets)))
    local = (salted.withColumn("_local", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order)))
             .filter(F.col("_local") <= k).drop("_local", "_salt"))
    ranked = local.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.filter(F.col(rank_col) <= k)

"""Cut a corpus into shards of near equal bytes with a k-d tree over its metadata.

Equal texts form one unit and stay in one shard. Units are first summed in the cells of a
grid over the metadata, finer where much text lies; the number of cells depends on the
number of shards, not of documents. The tree then splits every leaf of cells at its
weighted median along the dimension in which the leaf is widest."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.common import broadcast_small, join_groups, numbered, read_documents, stored

#: Steps of each dimension, and how many cells of even weight a shard is made of at least.
STEPS, CELLS_PER_SHARD, LEVELS_PER_PLAN = 256, 64, 4


def weighted_cells(units: DataFrame, dims: list[str], shards: int) -> DataFrame:
    """``units`` with their ``cell``: the steps in all ``dims`` and a part of that place.

    A place that holds more than its share is dealt into parts by the units' hash, so no
    cell outweighs the others unless a single unit does."""
    steps = units.withColumns({d: F.least(F.floor(F.col(d) * STEPS), F.lit(STEPS - 1)).cast("int") for d in dims})
    total = F.sum("place_weight").over(Window.partitionBy(F.lit(0)))
    places = (steps.groupBy(*dims).agg(F.sum("weight").alias("place_weight"))
              .select(*dims, F.ceil(F.col("place_weight") * CELLS_PER_SHARD * shards / total).alias("parts")))
    # There are at most STEPS^2 places.
    return steps.join(F.broadcast(places), dims).withColumn(
        "cell", F.struct(*dims, F.pmod(F.col("unit"), F.col("parts")).alias("part"))).drop(*dims, "parts")


def split_leaves(cells: DataFrame, dims: list[str]) -> DataFrame:
    """Split every leaf of ``cells`` that still holds two shards or more. The goal for the
    left part is its number of shards' share of the leaf's weight.

    Cells that fill much of a shard, such as one text with very many copies, go left first,
    so that light ones are left to meet the goal."""
    leaf = Window.partitionBy("leaf")
    spans = [(F.max(f"cell.{d}").over(leaf) - F.min(f"cell.{d}").over(leaf)).alias(f"{d}_span") for d in dims]
    widest = F.greatest(*[f"{d}_span" for d in dims], F.lit(0))
    along = F.coalesce(*[F.when(F.col(f"{d}_span") == widest, F.col(f"cell.{d}")) for d in dims])
    before = F.sum("weight").over(leaf.orderBy(F.col("weight") * 8 * F.col("shards") <= F.col("leaf_weight"), "along", "cell")) - F.col("weight")
    half = F.floor(F.col("shards") / 2)
    left = F.col("before") + F.col("weight") / 2 <= F.col("leaf_weight") * half / F.col("shards")
    return (cells.select("*", *spans, F.sum("weight").over(leaf).alias("leaf_weight")).withColumn("along", along)
            .withColumn("before", before).withColumn("left", left)
            .select("cell", "weight",
                    F.when((F.col("shards") > 1) & ~F.col("left"), F.col("leaf") + half).otherwise(F.col("leaf")).alias("leaf"),
                    F.when(F.col("shards") == 1, F.lit(1)).when(F.col("left"), half).otherwise(F.col("shards") - half)
                    .cast("long").alias("shards")))


def kd_tree_leaves(units: DataFrame, dims: list[str], shards: int) -> DataFrame:
    """Assign every row of ``units`` (``unit`` hash, ``weight``, two numeric ``dims`` from 0
    to 1 without nulls) to a ``shard`` from 0 to ``shards`` - 1, and keep other columns.

    Leaf weights are near equal up to one cell or unit per level. An empty table gives an
    empty result."""
    placed = stored(weighted_cells(units, dims, shards))
    tree = placed.groupBy("cell").agg(F.sum("weight").alias("weight")).select(
        "cell", "weight", F.lit(0).cast("long").alias("leaf"), F.lit(shards).cast("long").alias("shards"))
    for level in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        tree = split_leaves(tree, dims)
        if (level + 1) % LEVELS_PER_PLAN == 0:
            tree = stored(tree)
    leaves = tree.select("cell", F.col("leaf").cast("int").alias("shard"))
    return placed.join(broadcast_small(stored(leaves)), "cell").drop("cell")


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30) -> DataFrame:
    """Place every document in a shard and a slot of it.

    A document weighs its UTF-8 bytes plus 1 (null text: 1). Equal texts stay together.
    The metadata dimensions are the text's length (in doublings) and the place of its
    first copy in id order. Without ``shards`` there are as many as ``target_bytes``
    needs. Rows that repeat an id are separate documents.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and
    ``grown_shard``, which is null because leaves move when their number changes."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"),
                              F.xxhash64(text, F.crc32(text)).alias("unit")))
    span = rows.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.sum("size").alias("bytes")).first()
    shards = shards or max(1, math.ceil((span["bytes"] or 0) / target_bytes))
    low, width = span["low"] or 0, max(1, (span["high"] or 0) - (span["low"] or 0))
    units = rows.groupBy("unit").agg(
        F.count(F.lit(1)).alias("members"), F.sum("size").alias("weight"), (F.log2(F.max("size")) / 32).alias("length"),
        ((F.coalesce(F.min("doc_id"), F.lit(low)) - low) / width).alias("place"))
    leaves = stored(kd_tree_leaves(units, ["length", "place"], shards).select("unit", "members", "shard"))
    placed = stored(join_groups(rows, leaves, ["unit"]).drop("unit"))
    return numbered(placed, "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def shard_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixteen shards of all documents, near equal in bytes."""
    return shard_documents(read_documents(spark, source_dir), shards=16)

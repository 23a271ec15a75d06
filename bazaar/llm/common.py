"""Helpers shared by the corpus jobs: words, stored intermediate tables, numbering."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def words(text: Column | str) -> Column:
    """The maximal runs of characters other than ASCII white space; null text has none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def in_slices(batches: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in smaller pieces, so that a worker holds few results at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors see, from ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return folder.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new table in the shared folder and read it from there, so
    that later steps neither compute it again nor depend on the executors that made it."""
    path = f"{shared_folder(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df``, a stored table of narrow rows, with a hint to broadcast it if it has at
    most ``most_rows`` rows. So texts that it is joined with stay where they are; a larger
    table is left to a shuffled join."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Join ``rows`` with ``groups``, a stored table of one row for each of their ``keys``
    with its number of ``members``.

    Rows of a group that holds over a thousandth of them stay where they are: there can be
    at most a thousand such groups, which are broadcast. So no task gets a hot group."""
    hot = F.col("members") * 1000 > rows.count()
    large = F.broadcast(groups.filter(hot))
    return (rows.join(large, keys)
            .unionByName(rows.join(large.select(*keys), keys, "left_anti").join(groups.filter(~hot), keys)).drop("members"))


def numbered(df: DataFrame, group: str, order: str, output: str, rows_per_block: int = 100_000) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps.

    A group is first dealt into blocks by a hash of ``order``; the blocks are numbered by
    independent tasks and shifted by the sizes of the blocks before them, so no task ever
    sorts a whole group. ``df`` must give the same rows when it is read twice."""
    blocks = max(1, df.count() // rows_per_block)
    df = df.withColumn("_block", F.pmod(F.xxhash64(order), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_rows"))
              .select(group, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(group, "_block").orderBy(order)
    return (df.withColumn("_row", F.row_number().over(within)).join(starts, [group, "_block"])
            .withColumn(output, F.col("_start") + F.col("_row") - 1).drop("_block", "_row", "_start"))

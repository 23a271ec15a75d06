"""Turn raw documents into sharded training data.

Every stage takes (spark, docs, source_dir) and works on all documents that the stage
before it kept. ``run`` writes each result to the shared folder and reads it again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from bazaar.llm.common import broadcast_small, free_name, read_documents, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that aren't toxic, by a model of the labelled ones."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    score = free_name(docs, "toxicity")
    scored = docs.withColumn(score, toxicity.toxic_spans(F.col("text"), model)["score"])
    return scored.filter(F.col(score) < toxicity.THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates. Rows with a null id stay; of rows
    that repeat an id, one stays."""
    copies = broadcast_small(stored(near_duplicates.near_duplicates(docs).filter("NOT kept").select("doc_id")))
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    if docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").isEmpty():
        return kept
    return kept.filter("doc_id IS NULL").unionByName(kept.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a benchmark item, whole or edited."""
    found = decontamination.contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return docs.join(broadcast_small(stored(found.select("doc_id").distinct())), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; rows that repeat an id are drawn alike."""
    own, copies, copy = (free_name(docs, name) for name in ("own_id", "copies", "copy"))
    taken = broadcast_small(stored(mixing.mix_sources(docs).groupBy(F.col("doc_id").alias(own))
                                   .agg(F.max("copies").alias(copies)).filter(F.col(copies) > 0)))
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col(own)))
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies).cast("int")))).select(*docs.columns))


def shard(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.shard_documents(docs, shards=16)


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates), ("decontamination", drop_contaminated),
          ("mixing", mix), ("sharding", shard)]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``."""
    docs = read_documents(spark, source_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir))
    return docs

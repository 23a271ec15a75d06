"""The corpus pipeline on small tables, with made-up rows whose fate is known."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bazaar.llm.common import stored
from tests.conftest import data_dir

SOURCE = "sf0.01"


@pytest.fixture(scope="module")
def docs(spark):
    """All documents; 20 again under new ids (from 1,000,000), test items inside invented prose
    (from 2,000,000), a null and an empty text (3,000,000 and 3,000,001). Three more columns
    have names that the stages could use themselves."""
    rows = spark.read.parquet(f"{data_dir(SOURCE)}/documents.parquet")
    copies = rows.filter("length(text) > 500").orderBy("doc_id").limit(20).withColumn("doc_id", F.col("doc_id") + 1_000_000)
    items = spark.read.parquet(f"{data_dir(SOURCE)}/benchmark.parquet").select(
        (F.col("item_id") + 2_000_000).alias("doc_id"), F.concat(F.lit("ba ko lu "), "text", F.lit(" sen tiré")).alias("text"))
    odd = spark.createDataFrame([(3_000_000, None), (3_000_001, "")], "doc_id long, text string")
    every = rows.unionByName(copies).unionByName(items.unionByName(odd), allowMissingColumns=True)
    return stored(every.withColumns({"_copies": F.lit(1), "toxicity": F.lit("own"), "copies": F.lit(2)}))


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_stages_remove_what_they_should(spark, docs):
    source, kept = data_dir(SOURCE), {"start": ids(docs)}
    result = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stored(stage(spark, result, source))
        assert result.columns == docs.columns, name
        kept[name] = ids(result)
    assert result.filter("toxicity != 'own' OR _copies != 1 OR copies != 2").isEmpty()
    toxic = ids(spark.read.parquet(f"{source}/labels.parquet").filter("toxic = 1"))
    # So few toxic documents teach only part of the words.
    assert len(toxic & kept["toxicity"]) < 0.4 * len(toxic)
    assert len(kept["toxicity"]) > 0.9 * (len(kept["start"]) - len(toxic))
    assert not [i for i in kept["near_duplicates"] if 1_000_000 <= i < 2_000_000 and i - 1_000_000 in kept["toxicity"]]
    assert not [i for i in kept["decontamination"] if 2_000_000 <= i < 3_000_000]
    assert {3_000_000, 3_000_001} <= kept["decontamination"]
    shards = stored(corpus_pipeline.shard(spark, result, source))
    assert shards.count() == result.count() and shards.filter("shard IS NULL").isEmpty()


def test_empty_documents_give_empty_stages(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), data_dir(SOURCE)).isEmpty(), name

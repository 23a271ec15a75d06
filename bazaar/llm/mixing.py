"""Mix the sources of a corpus to target weights by Pareto order sampling.

Every source gets a target number of words. A document first gets the whole copies that
its source's target allows for certain; the rest of the target is drawn without
replacement: documents are ranked by random odds divided by inclusion odds, and the
ranking is cut where the source's words reach the rest. Longer documents are likelier
drawn, as they teach more about long context; the sources keep their shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.common import read_documents, stored, words

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
MAX_REPEATS = 2.0
#: Words at which a document is halfway to full preference, and how far preference moves its chance.
HALFWAY, PREFERENCE = 500.0, 0.8


def preference(size: Column) -> Column:
    """From 0 for an empty document to nearly 1 for a very long one."""
    return size / (size + HALFWAY)


def source_targets(sizes: DataFrame, weights: tuple = SOURCE_WEIGHTS, share: float = MIX_SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Target words of each source, from rows (``source``, ``size``).

    Sources in code point order, null last, take the ``weights`` in turn. Together they
    get ``share`` times all words. No source gets more than ``max_repeats`` times its own
    words; what it can't use goes to the others by weight. Filling the sources in order
    of capacity by weight gives that result in one pass: a source is full if its part of
    what the sources before it leave exceeds its capacity. One row per source, so the
    unpartitioned windows sort a small table.

    Returns ``source_id``, ``source``, ``source_size``, ``target``, ``documents`` and
    ``preference``, the mean over the source's words."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy(F.col("capacity") / F.col("weight"), "source_id")
    weight_of = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                             (F.col("source_id") % len(weights) + 1).cast("int"))
    filled = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"),
                                            F.sum(F.col("size") * preference(F.col("size"))).alias("preferred"))
              .withColumn("preference", F.coalesce(F.try_divide("preferred", "source_size"), F.lit(0.0)))
              .withColumn("source_id", F.row_number().over(by_name) - 1)
              .withColumn("weight", weight_of)
              .withColumn("capacity", F.col("source_size") * F.lit(float(max_repeats)))
              .withColumn("total", F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share)))
              .withColumn("before", F.coalesce(F.sum("capacity").over(
                  by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", (F.col("total") - F.col("before")) / F.col("open")))
    full = F.col("level") * F.col("weight") >= F.col("capacity")
    level = F.max(F.when(~full, F.col("level"))).over(Window.partitionBy())
    return filled.select("source_id", "source", "source_size", "documents", "preference",
                         F.when(full, F.col("capacity")).otherwise(level * F.col("weight")).alias("target"))


def pareto_mix(sizes: DataFrame, targets: DataFrame, seed: int = 7, rows_per_block: int = 50_000) -> DataFrame:
    """Choose how often the mix takes each document.

    ``sizes`` has ``doc_id``, ``source``, ``size`` and must read the same twice;
    ``targets`` is what ``source_targets`` returns. The source's target
    divided by its words is the mean number of copies: the whole part is certain for every
    document, the fraction is the mean inclusion probability. A document's own probability
    is above or below it as its preference is above or below the source's, so the expected
    words stay the same. The ranking is cut before the
    document that would exceed the target; then the one document left whose size best
    fits the gap is added if it brings the source nearer to its target.

    Random numbers are hashes of the id, so reruns agree, and rows that repeat an id are
    taken or left together. Documents without words take no part. A source is ranked in
    blocks, so no task sorts a whole source.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``."""
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = lambda p: F.greatest(p, F.lit(1e-12)) / F.greatest(1 - p, F.lit(1e-12))
    chance = F.col("_mean") + PREFERENCE * F.least(F.col("_mean"), 1 - F.col("_mean")) * (preference(F.col("size")) - F.col("preference"))
    # The random number that gives a document of mean probability this rank: nearly uniform, so blocks are even.
    evened = F.col("_rank") * odds(F.col("_mean"))
    drawn = (sizes.join(F.broadcast(targets) if targets.count() <= 100_000 else targets,
                        sizes["source"].eqNullSafe(targets["source"]))
             .select("doc_id", "size", "source_id", "source_size", "target", "documents", "preference",
                     expected.alias("_expected"), uniform.alias("_u"))
             .withColumn("certain", F.floor(F.col("_expected") + 1e-12))
             .withColumn("_mean", F.greatest(F.col("_expected") - F.col("certain"), F.lit(0.0)))
             .withColumn("_rest", F.col("target") - F.col("certain") * F.col("source_size"))
             .withColumn("_rank", odds(F.col("_u")) / odds(chance))
             .withColumn("_block", F.floor(evened / (1 + evened) * F.ceil(F.col("documents") / rows_per_block))))
    before = Window.partitionBy("source_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (drawn.groupBy("source_id", "_block").agg(F.sum("size").alias("_words"))
              .select("source_id", "_block", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_start")))
    so_far = Window.partitionBy("source_id", "_block").orderBy("_rank", "doc_id")
    ranked = stored(drawn.withColumn("_sum", F.sum("size").over(so_far)).join(starts, ["source_id", "_block"])
                    .withColumn("chosen", F.col("_start") + F.col("_sum") <= F.col("_rest"))
                    .drop("_start", "_sum", "_block", "_u", "_mean", "documents", "preference"))
    gaps = (ranked.groupBy("source_id")
            .agg((F.max("_rest") - F.coalesce(F.sum(F.when(F.col("chosen"), F.col("size"))), F.lit(0))).alias("_gap")))
    misfit = F.abs(F.col("_gap") - F.col("size"))
    last = (ranked.filter(~F.col("chosen") & (F.col("size") > 0)).join(gaps, "source_id").filter(misfit < F.col("_gap"))
            .groupBy("source_id").agg(F.min(F.struct(misfit, F.col("_rank"), F.xxhash64("doc_id").alias("key"))).alias("_last"))
            .select("source_id", F.col("_last.key").alias("_last")))
    drawn_too = F.col("chosen") | F.coalesce(F.xxhash64("doc_id") == F.col("_last"), F.lit(False))
    copies = F.when(F.col("size") > 0, F.col("certain") + drawn_too.cast("long")).otherwise(F.lit(0)).cast("long")
    return (ranked.join(last, "source_id", "left")
            .select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).alias("taken")))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words, of each document."""
    return docs.select("doc_id", "source", F.size(words("text")).cast("long").alias("size"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """How many words the mix takes from each document of ``docs``."""
    sizes = stored(document_sizes(docs))
    return pareto_mix(sizes, stored(source_targets(sizes)))


def mix_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target."""
    return mix_sources(read_documents(spark, source_dir))

"""Group documents whose SimHash fingerprints differ in at most two bits.

A 64-bit fingerprint is cut into two halves, so that one half of a linked pair differs by
at most one bit. Each half is indexed 32 times, every time without another of its bits:
two fingerprints with such a half in common share one of these variants. An equality join
on the variants finds all candidates, and the bits that differ are then counted."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from bazaar.llm.common import broadcast_small, join_groups, read_documents, stored
from bazaar.operators.graph import connected_components

BITS, HALF, MOST_BITS = 64, 32, 2
LOW_HALF = (1 << HALF) - 1
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text: a bit is 1 if it is set in over half of the shingles' hashes.

    Words are separated by ASCII white space and compared with A-Z in lower case. A text
    with fewer words than a shingle has its whole sequence as one; without words the
    fingerprint is 0. Shingles are hashed in blocks, so a very long text needs little memory."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    last, ones = len(words) - size + 1, np.zeros(BITS, np.int64)
    for start in range(0, last, BLOCK):
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(start, min(start + BLOCK, last))]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each text as a signed number."""
    @pandas_udf("long")
    def sign(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return sign(text)


def linked_fingerprints(prints: DataFrame, crowded: int = 1000) -> DataFrame:
    """Links (``a``, ``b``) that connect all of ``prints`` (unique ``print``, with a
    ``node`` that names it) that differ in at most two bits.

    Fingerprints that share a variant are compared with each other while there are at most
    ``crowded`` of them. Those in fuller buckets are indexed once more, by all ways to
    leave out two of the 64 bits. Fingerprints that agree then are linked for certain, so
    each needs a link to the first of them only, and no bucket makes all its pairs."""
    index = (prints.select("node", "print", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("bit"))
             .withColumn("half", F.expr(f"print & IF(bit < {HALF}, {LOW_HALF}L, {~LOW_HALF}L) & ~shiftleft(1L, bit)")))
    shared = index.groupBy("bit", "half").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    buckets = stored(index.join(broadcast_small(stored(shared)), ["bit", "half"]))

    few = buckets.filter(F.col("members") <= crowded)
    other = few.select("bit", "half", F.col("node").alias("b"), F.col("print").alias("other"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= MOST_BITS
    links = few.join(other, ["bit", "half"]).filter((F.col("node") < F.col("b")) & near).select(F.col("node").alias("a"), "b")

    full = buckets.filter(F.col("members") > crowded).select("node", "print").distinct()
    alike = (full.select("node", "print", F.explode(F.sequence(F.lit(1), F.lit(BITS - 1))).alias("i"))
             .select("node", "print", "i", F.explode(F.sequence(F.lit(0), F.col("i") - 1)).alias("j"))
             .withColumn("rest", F.expr("print & ~shiftleft(1L, i) & ~shiftleft(1L, j)")))
    firsts = alike.groupBy("i", "j", "rest").agg(F.min("node").alias("a"), F.count(F.lit(1)).alias("members")).filter("members > 1")
    certain = alike.join(firsts, ["i", "j", "rest"]).filter("node != a").select("a", F.col("node").alias("b"))
    return links.unionByName(certain).distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of each row.

    Documents whose fingerprints differ in at most two bits are linked, those without
    words (fingerprint 0) too; a component is named by its smallest id. Rows that repeat an
    id are separate documents. A null id never names a component: one that has no other id
    has a null name. An empty table gives an empty result."""
    signed = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("print")))
    groups = stored(signed.groupBy("print").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("members")))
    # A repeated id may name two fingerprints; both are then one node, and their documents one component.
    links = stored(linked_fingerprints(groups.filter("node IS NOT NULL").select("node", "print")))
    ends = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node")))
    labels = broadcast_small(stored(connected_components(ends, links)))
    named = stored(groups.join(labels, "node", "left").select("print", "members", F.coalesce("component", "node").alias("component_id")))
    return (join_groups(signed, named, ["print"])
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def simhash_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of all documents by the SimHash of their 3-word shingles."""
    return simhash_groups(read_documents(spark, source_dir), shingle_words=3)

"""Group near-duplicate documents by MinHash with one permutation.

Every shingle is hashed once; its high bits choose a bin of the signature and the bin
keeps its smallest hash. Empty bins borrow from filled ones by a fixed sequence of
hashed draws (optimal densification). Documents that agree on a whole band share a
bucket, and a bucket first compares its members with up to three hubs only.

This links most groups whole. Where a bucket still holds several components, its members
are dealt into smaller buckets by more and more of the signature: small ones compare their
members across components, and full ones compare them with a hub of their own. A document
is in a fixed number of buckets, so pairs grow with the documents and not with the square
of a group, also if thousands of texts share a template but aren't alike enough. Links are
confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.common import broadcast_small, in_slices, read_documents, stored
from bazaar.llm.hashing import STEP, mixed, word_hashes, word_ngrams
from bazaar.operators.graph import connected_components

BINS, ROWS_PER_BAND = 128, 4
#: Rows of the signature that a smaller bucket's members agree on, and how many members may compare all their pairs.
DEPTHS, FEW = (4, 6, 8, 12, 16, 24, 32), 32


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the word shingles of a text.

    Words are separated by ASCII white space and compared with A-Z in lower case. A text
    with fewer words than a shingle has its whole sequence as one; without words the set
    is empty."""
    words = word_hashes(text)[0]
    return np.unique(word_ngrams(words, min(size, len(words)))) if len(words) else words


def signature(hashes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Smallest hash of each bin of a sorted, non-empty set; empty bins copy the first
    filled bin of their row of ``draws``, and the last filled one if none is."""
    first = np.searchsorted(hashes, np.arange(BINS, dtype=np.uint64) << np.uint64(57))
    filled = np.diff(np.append(first, len(hashes))) > 0
    source = np.arange(BINS)
    if not filled.all():
        hit = filled[draws]
        choice = np.where(hit.any(1), draws[source, hit.argmax(1)], np.flatnonzero(filled)[-1])
        source = np.where(filled, source, choice)
    return hashes[first[source]]


def band_keys(rows: np.ndarray, depths: tuple[int, ...]) -> np.ndarray:
    """Hashes of the first rows of each band, one line per depth. A band that is deeper
    than its own rows goes on with those of the next bands."""
    bands = np.arange(0, BINS, ROWS_PER_BAND)
    keys, found = mixed(np.arange(1, len(bands) + 1, dtype=np.uint64)), []
    for i in range(max(depths)):
        keys = mixed(keys * np.uint64(STEP) + rows[(bands + i) % BINS])
        if i + 1 in depths:
            found.append(keys)
    return np.array(found)


def document_signatures(docs: DataFrame, shingle_words: int, depths: tuple[int, ...] = (ROWS_PER_BAND,)) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit ``set_key`` and the ``bands`` of each row, for
    all ``depths`` in turn."""
    schema = (f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, "
              "set_key struct<a: long, b: long>, bands array<long>")

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        draws = np.random.default_rng(5).integers(0, BINS, (BINS, 512))
        for batch in in_slices(batches):
            found = []
            for text in batch["text"]:
                own = shingle_set(text, shingle_words)
                if not len(own):
                    found.append((0, None, []))
                    continue
                keys = band_keys(signature(own, draws), depths).ravel()
                key = np.array([own.sum(), mixed(own).sum()]).view(np.int64).tolist()
                found.append((len(own), {"a": key[0], "b": key[1]}, keys.view(np.int64)))
            result = pd.DataFrame(found, columns=["n_shingles", "set_key", "bands"])
            result.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield result

    return docs.select("doc_id", "text").mapInPandas(sign, schema)


def star_candidates(signed: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) that link each bucket's members to its hubs.

    The hubs are the member that shares most buckets with others, which is near the
    middle of its group, and the members with the smallest and largest id. Buckets are
    never gathered: hubs are found by partial aggregation and joined back."""
    rows = signed.select("doc_id", F.explode("bands").alias("bucket"))
    shared = stored(rows.join(rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).filter("members > 1"), "bucket"))
    central = shared.groupBy("doc_id").agg(F.sum("members").alias("central"))
    hubs = (shared.join(central, "doc_id").groupBy("bucket")
            .agg(F.max(F.struct("central", (-F.col("doc_id")).alias("id"))).alias("hub"), F.min("doc_id").alias("least"),
                 F.max("doc_id").alias("most"))
            .select("bucket", F.explode(F.array_distinct(F.array(-F.col("hub.id"), "least", "most"))).alias("hub")))
    return (shared.join(hubs, "bucket").filter("doc_id != hub")
            .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct())


def unsettled(signed: DataFrame, components: DataFrame) -> DataFrame:
    """``doc_id`` of the documents that share a bucket with one of another component."""
    rows = signed.select(F.col("doc_id").alias("node"), F.explode("bands").alias("bucket")).join(components, "node")
    split = rows.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a != b")
    return rows.join(split, "bucket", "left_semi").select(F.col("node").alias("doc_id")).distinct()


def remaining_pairs(docs: DataFrame, compared: DataFrame, components: DataFrame, shingle_words: int, least_percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of ``docs`` that share a bucket, but neither a component of
    ``components`` (``node``, ``component``) nor a row of ``compared``.

    Buckets of up to ``FEW`` members give all such pairs, fuller ones those with the member
    of smallest id; deeper buckets then part their members further. Sets whose sizes rule
    out that they are alike are skipped."""
    rows = stored(document_signatures(docs, shingle_words, DEPTHS).select(F.col("doc_id").alias("node"), "n_shingles", F.explode("bands").alias("bucket"))
                  .join(broadcast_small(components), "node"))
    mixed_buckets = (rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.min("node").alias("hub"),
                                                F.min("component").alias("low"), F.max("component").alias("high"))
                     .filter("low != high").select("bucket", "members", "hub"))
    split = stored(rows.join(mixed_buckets, "bucket"))
    other = split.filter((F.col("members") <= FEW) | (F.col("node") == F.col("hub"))).select(
        "bucket", F.col("node").alias("other"), F.col("component").alias("part"), F.col("n_shingles").alias("n_other"))
    fits = least_percent * F.greatest("n_shingles", "n_other") <= 100 * F.least("n_shingles", "n_other")
    return (split.join(other, "bucket").filter((F.col("component") != F.col("part")) & fits)
            .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
            .join(compared, ["a", "b"], "left_anti"))


def confirmed_links(docs: DataFrame, pairs: DataFrame, shingle_words: int, least_percent: int) -> DataFrame:
    """The ``pairs`` whose full shingle sets are at least ``least_percent`` % alike."""
    ids = broadcast_small(stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            yield pd.DataFrame({"doc_id": batch["doc_id"], "own": [shingle_set(t, shingle_words).tobytes() for t in batch["text"]]})

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= least_percent * (len(both) - common))
            yield batch.loc[keep, ["a", "b"]]

    kind = dict(docs.dtypes)["doc_id"]
    full = stored(docs.join(ids, "doc_id", "left_semi").select("doc_id", "text").mapInPandas(sets, f"doc_id {kind}, own binary"))
    return (pairs.join(full.select(F.col("doc_id").alias("a"), F.col("own").alias("x")), "a")
            .join(full.select(F.col("doc_id").alias("b"), F.col("own").alias("y")), "b")
            .select("a", "b", "x", "y").mapInPandas(alike, f"a {kind}, b {kind}"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, least_percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of each document.

    Documents are linked if their shingle sets are at least ``least_percent`` % alike; a
    component is named by its smallest id, and that document is kept. Equal sets are
    compared once, through their first document. Documents without words link with
    nothing. Rows that repeat an id count as one document, with its largest set; rows
    with a null id are left out."""
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    signed = stored(document_signatures(docs, shingle_words))
    worded = signed.filter("n_shingles > 0")
    firsts = stored(worded.groupBy("n_shingles", "set_key").agg(F.min("doc_id").alias("first")))
    unique = stored(worded.join(firsts.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
                    .dropDuplicates(["doc_id"]))
    nodes = firsts.select(F.col("first").alias("node"))
    pairs = stored(star_candidates(unique))
    links = stored(confirmed_links(docs, pairs, shingle_words, least_percent))
    labels = stored(connected_components(nodes, links))
    open_ids = broadcast_small(stored(unsettled(unique, labels)))
    rest = stored(remaining_pairs(docs.join(open_ids, "doc_id", "left_semi"), pairs, labels, shingle_words, least_percent))
    if not rest.isEmpty():
        more = confirmed_links(docs, rest, shingle_words, least_percent)
        labels = connected_components(nodes, stored(links.unionByName(more)))
    # Sets get their component first: documents then meet a hot group of copies in one join only.
    components = firsts.join(labels.withColumnRenamed("node", "first"), "first").drop("first")
    return (signed.join(components, ["n_shingles", "set_key"], "left")
            .groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"),
                                   F.coalesce(F.min("component"), F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, 85 % alike."""
    return near_duplicates(read_documents(spark, source_dir), shingle_words=3, least_percent=85)

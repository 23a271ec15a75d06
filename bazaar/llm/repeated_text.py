"""Remove long byte strings that a corpus already holds, by suffix arrays.

A match of ``length`` bytes always holds the same fingerprint: the smallest hash of the
shorter strings in it. So documents first give fingerprints with a hash of the bytes around
them. Equal surroundings are settled at once; where surroundings differ, as at the edges
of shared passages, they are cut out and dealt into shards by fingerprint, and each
shard's suffix array finds what they share."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.common import read_documents, stored
from bazaar.llm.suffix_array import Runs, common_prefixes, suffix_array

CORE = 32


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def fingerprints(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of ``text``, the hashes of their surroundings, and their positions.

    Of the ``CORE``-byte strings in each window of ``length`` bytes the one with the
    smallest hash is taken, the last of equals. The surroundings reach as far as a window
    that holds the fingerprint can."""
    span = length - CORE + 1
    if len(text) < length:
        empty = np.zeros(0, np.uint64)
        return empty, empty, np.zeros(0, np.int64)
    runs, at = Runs(text), np.arange(len(text) - CORE + 1)
    cores = runs.hash(at, at + CORE)
    low = np.uint64(0xFFFFFFFF)
    least, width = (cores & ~low) | (low - at.astype(np.uint64)), 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if span > width:
        least = np.minimum(least[:width - span], least[span - width:])
    found = (low - (least & low)).astype(np.int64)
    found = found[np.flatnonzero(np.diff(found, prepend=-1))]
    start, end = np.maximum(found - span + 1, 0), np.minimum(found + length, len(text))
    around = runs.hash(start, end) + (end - start).astype(np.uint64) * np.uint64(1000003) + (found - start).astype(np.uint64)
    return cores[found], around, found


def shared_starts(parts: list[bytes], docs: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, position) of every string of ``length`` bytes in ``parts`` that also
    starts earlier, in a smaller document or before it in the same one.

    ``parts`` are pieces of documents; ``offsets`` says where they start. Bytes are moved
    up by one to keep 0 for the end, and 254 and 255, which UTF-8 never uses, part them."""
    text = np.frombuffer(b"\xfe".join(parts) + b"\xff", np.uint8) + np.uint8(1)
    text[-1] = 0
    sizes = np.array([len(p) + 1 for p in parts])
    begin = np.cumsum(sizes) - sizes
    order = suffix_array(text)
    prefixes = common_prefixes(text, order, length)[order]
    part = np.repeat(np.arange(len(parts)), sizes)[order]
    inside = order - begin[part]
    whole = sizes[part] - 1 - inside >= length
    group = np.cumsum(prefixes < length)[whole]
    doc, place = docs[part][whole], (offsets[part] + inside)[whole]
    by = np.lexsort((place, doc, group))
    group, doc, place = group[by], doc[by], place[by]
    first = np.flatnonzero(np.diff(group, prepend=-1))
    first = np.repeat(first, np.diff(first, append=len(group)))
    later = (doc != doc[first]) | (place != place[first])
    return doc[later], place[later]


def _merged(docs: np.ndarray, start: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    """Unions of overlapping or touching runs (``doc_id``, ``start``, ``end``)."""
    if not len(docs):
        return pd.DataFrame({"doc_id": docs, "start": start, "end": end})
    by = np.lexsort((start, docs))
    docs, start, end = docs[by], start[by], end[by]
    reach = pd.Series(end).groupby(docs).cummax().to_numpy()
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (start[1:] > reach[:-1])
    first = np.flatnonzero(new)
    return pd.DataFrame({"doc_id": docs[first], "start": start[first], "end": reach[np.append(first[1:], len(docs)) - 1]})


def repeated_runs(docs: DataFrame, length: int = 100, cores_per_shard: int = 4000,
                  most_per_core: int = 20_000) -> DataFrame:
    """Runs (``doc_id``, ``start``, ``end``) covered by strings that also start earlier; a
    run may end past its text. ``docs`` has one row per ``doc_id``, a long."""
    span = length - CORE + 1

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(doc, *fingerprints(raw, length)) for doc, raw in zip(batch["doc_id"], map(_bytes, batch["text"]))]
            sizes = [len(f[1]) for f in found]
            rows = pd.DataFrame({"core": np.concatenate([f[1] for f in found]).view(np.int64), "around": np.concatenate([f[2] for f in found]).view(np.int64),
                                 "doc_id": np.repeat([f[0] for f in found], sizes), "at": np.concatenate([f[3] for f in found])})
            # Equal surroundings within a batch need no shuffle: only the first can be new.
            rows = rows.sort_values(["doc_id", "at"])
            rows["later"] = rows.duplicated(["core", "around"])
            yield rows

    seen = stored(docs.select("doc_id", "text").mapInPandas(
        scan, "core long, around long, doc_id long, at long, later boolean"))
    firsts = seen.filter("NOT later")
    common = firsts.groupBy("core").agg(F.count(F.lit(1)).alias("uses")).filter("uses > 1").select("core")
    met = stored(firsts.join(common, "core").select("core", "around", "doc_id", "at"))
    origins = stored(met.groupBy("core", "around").agg(F.min(F.struct("doc_id", "at")).alias("origin")))
    settled = (met.join(origins, ["core", "around"]).filter((F.col("doc_id") != F.col("origin.doc_id")) | (F.col("at") != F.col("origin.at")))
               .select("doc_id", "at").unionByName(seen.filter("later").select("doc_id", "at"))
               .select("doc_id", F.greatest(F.col("at") - (span - 1), F.lit(0)).alias("start"),
                       (F.col("at") + length).alias("end")))

    kinds = origins.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
    open_cores = stored(origins.join(kinds, "core").select("core", "kinds", "origin.doc_id", "origin.at"))
    places = open_cores.groupBy("doc_id").agg(F.collect_list(F.struct("core", "kinds", "at")).alias("places"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(p["core"], p["kinds"], doc, start, raw[start:p["at"] + length])
                    for doc, raw, own in zip(batch["doc_id"], (t.encode("utf-8", "replace") for t in batch["text"]), batch["places"])
                    for p in own for start in [max(p["at"] - span + 1, 0)]]
            yield pd.DataFrame(rows, columns=["core", "kinds", "doc_id", "start", "part"])

    parts = stored(docs.join(places, "doc_id").select("doc_id", "text", "places")
                   .mapInPandas(cut, "core long, kinds long, doc_id long, start long, part binary"))

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        found, start = shared_starts(shard["part"].tolist(), shard["doc_id"].to_numpy(), shard["start"].to_numpy(), length)
        return _merged(found, start, start + length)

    shards = max(1, parts.count() // cores_per_shard)
    run = "doc_id long, start long, end long"
    matched = (parts.filter(F.col("kinds") <= most_per_core)
               .groupBy(F.pmod(F.xxhash64("core"), F.lit(shards))).applyInPandas(compare, run))

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, start, part in zip(batch["doc_id"], batch["start"], batch["part"]):
                at = np.arange(len(part) - length + 1)
                yield pd.DataFrame({"string": Runs(np.frombuffer(part, np.uint8)).hash(at, at + length).view(np.int64), "doc_id": doc, "start": start + at})

    # Surroundings of a core that would overfill a shard are compared string by string, in partial aggregates.
    strings = stored(parts.filter(F.col("kinds") > most_per_core).mapInPandas(spell, "string long, doc_id long, start long"))
    earliest = strings.groupBy("string").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    spelled = (strings.join(earliest, "string").filter(F.struct("doc_id", "start") > F.col("first"))
               .select("doc_id", "start", (F.col("start") + length).alias("end")))
    return settled.unionByName(matched).unionByName(spelled)


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and the ``kept``
    bytes of each document, without what ``length`` bytes or more repeat from before.

    Texts are UTF-8; null counts as empty. Matches never cross documents and are judged on
    the whole input. Rows that repeat an id count as one document, with the text that
    sorts last; rows with a null id are left out."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL")
    if not docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        docs = stored(docs.groupBy("doc_id").agg(F.max("text").alias("text")))
    runs = repeated_runs(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"]):
                raw, spans = (text or "").encode("utf-8", "replace"), []
                for start, end in sorted((r["start"], min(r["end"], len(raw))) for r in (runs if runs is not None else [])):
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([start, end])
                edges = [0, *(x for s in spans for x in s), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc, len(raw), len(raw) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return docs.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def without_repeats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 100 or more seen before."""
    return without_repeats(read_documents(spark, source_dir)).drop("kept")

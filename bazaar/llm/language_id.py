"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of its letter n-grams, hashed into a fixed
number of columns. Each language is described by several centroids, found by spherical
k-means over labelled texts; a text gets the language of the centroid with the highest
cosine, and is marked as rejected if it lies further away than the texts that the
centroid was made of."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.common import broadcast_small, read_documents, stored

COLUMNS = 4096
NO_LANGUAGE = "und"


def ngram_counts(text: str) -> np.ndarray | None:
    """Counts of the 1- to 3-grams of letters and word ends; None without a letter.

    Runs of ASCII characters that aren't letters count as one word end."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    space = (codes < 97) | (codes > 122) & (codes < 170)
    keep = ~space
    keep[0] = True
    keep[1:] |= ~space[:-1]
    codes = np.where(space, np.uint32(32), codes)[keep]
    if len(codes) < 2 or not any(map(str.isalpha, text)):
        return None
    a = codes * np.uint32(2654435761)
    b = a[:-1] * np.uint32(31) + codes[1:] * np.uint32(2246822519)
    c = b[:-1] * np.uint32(31) + codes[2:] * np.uint32(3266489917)
    return np.bincount(np.concatenate([a, b, c]) >> np.uint32(20), minlength=COLUMNS).astype(np.float32)


@dataclass
class LanguageModel:
    """Centroids (one per row), their languages, the IDF weights and the lowest cosine
    at which each centroid accepts a text."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    accepts: np.ndarray


def _normalised(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.sqrt(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _clusters(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; seeds are the first row and then the row least like the seeds."""
    seeds = [0]
    while len(seeds) < min(k, len(rows)):
        seeds.append(int((rows @ rows[seeds].T).max(1).argmin()))
    centres = rows[seeds]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(1)
        centres = np.stack([rows[nearest == i].sum(0) if (nearest == i).any() else centres[i] for i in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def fit_languages(labelled: DataFrame, sample_rows: int = 4000, centroids: int = 4) -> LanguageModel:
    """Fit on ``labelled`` (``doc_id``, ``text``, ``lang``).

    The classifier is fitted on about ``sample_rows`` texts, spread evenly over the
    languages by a hash of the id; the driver receives their n-gram vectors. Texts nearer
    to the mean of another language count as mislabelled and are left out. Rows with
    null language or without a letter teach nothing; without any other row the model is
    empty and every text is undetermined."""
    labelled = labelled.select("doc_id", "text", "lang").filter("lang IS NOT NULL AND text IS NOT NULL")
    per_language = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    share = F.lit(float(sample_rows)) / F.count(F.lit(1)).over(Window.partitionBy()) / F.col("rows")
    shares = broadcast_small(stored(per_language.select("lang", share.alias("share"))))
    chosen = (labelled.join(shares, "lang")
              .filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share") * (1 << 30)))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(i, lang, v.astype(np.uint32).tobytes()) for i, lang, text in
                     zip(batch["doc_id"], batch["lang"], batch["text"]) if (v := ngram_counts(text)) is not None]
            yield pd.DataFrame(found, columns=["doc_id", "lang", "counts"])

    rows = chosen.select("doc_id", "lang", "text").mapInPandas(vectors, "doc_id long, lang string, counts binary").toPandas()
    if rows.empty:
        return LanguageModel(np.ones(COLUMNS), np.zeros((0, COLUMNS)), [], np.zeros(0))
    rows = rows.sort_values(["lang", "doc_id"])
    counts = np.stack([np.frombuffer(x, np.uint32) for x in rows["counts"]]).astype(np.float32)
    idf = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
    unit, label, names, centres, accepts = _normalised(counts, idf), rows["lang"].to_numpy(), [], [], []
    languages = sorted(set(label))
    means = np.concatenate([_clusters(unit[label == lang], 1) for lang in languages])
    nearest = np.array(languages, object)[(unit @ means.T).argmax(1)]
    for lang in languages:
        own = unit[(label == lang) & (nearest == lang)]
        own = own if len(own) else unit[label == lang]
        found = _clusters(own, centroids)
        cosine = own @ found.T
        names += [lang] * len(found)
        centres.append(found)
        accepts += [np.quantile(x, 0.001) if len(x := cosine[cosine.argmax(1) == i, i]) else 1.0 for i in range(len(found))]
    return LanguageModel(idf, np.concatenate(centres).astype(np.float32), names, np.array(accepts))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` of every whole text.

    ``score`` is the cosine with the nearest centroid. Texts that are null or have no
    letter get ``und``, score 0, and are rejected. Every row is classified by itself, so
    repeated rows get equal results."""
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double, rejected boolean"

    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = (model.centroids * model.idf).T
        for batch in batches:
            found = []
            for text in batch["text"]:
                counts = ngram_counts(text) if text and len(model.languages) else None
                if counts is None:
                    found.append((NO_LANGUAGE, 0.0, True))
                    continue
                used = np.flatnonzero(counts)
                root = np.sqrt(counts[used])
                cosine = root @ weights[used] / max(1e-9, np.linalg.norm(root * model.idf[used]))
                best = int(cosine.argmax())
                found.append((model.languages[best], float(min(1.0, max(0.0, cosine[best]))), bool(cosine[best] < model.accepts[best])))
            result = pd.DataFrame(found, columns=["lang_pred", "score", "rejected"])
            result.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield result

    return docs.select("doc_id", "text").mapInPandas(classify, schema)


def identify_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language from a model that has seen three quarters of
    the documents; ``held_out`` marks the others."""
    docs = read_documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")

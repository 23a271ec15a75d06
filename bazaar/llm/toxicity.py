"""Find toxic spans with a linear-chain conditional random field.

The chain has two states, clean and toxic. A word's evidence is the summed weight of its
features: the whole word and its first letters, so that new endings of known stems are
caught. Forward-backward marginals give each word's probability of being toxic; a
document scores as its likeliest word."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.common import broadcast_small, read_documents, stored

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6, 7)
THRESHOLD = 0.3
LEAST_SURPRISE = 11.0


def features(word: str) -> list[str]:
    """The whole word, marked, and its longer prefixes."""
    return [f"={word}", *(word[:n] for n in PREFIXES if len(word) >= n)]


@dataclass
class SpanModel:
    """Feature weights, their bias, and log weights of the moves between the states
    (from, to); state 1 is toxic."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray


def marginals(evidence: list[np.ndarray], moves: np.ndarray) -> list[np.ndarray]:
    """P(toxic) of every word of every sequence, given the log evidence for toxic.

    Forward and backward messages are kept as the ratio of toxic to clean, and all
    sequences of a batch advance together, longest first."""
    order = sorted(range(len(evidence)), key=lambda i: -len(evidence[i]))
    lengths = np.array([len(evidence[i]) for i in order], np.int64)
    if not len(lengths) or not lengths[0]:
        return [np.zeros(0) for _ in evidence]
    (cc, ct), (tc, tt) = np.exp(moves)
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    starts = np.concatenate([[0], np.cumsum(active)])
    flat = np.empty(starts[-1])
    for row, i in enumerate(order):
        flat[starts[:lengths[row]] + row] = evidence[i]
    odds = np.exp(np.clip(flat, -50, 50))
    forward, backward = np.empty_like(odds), np.ones_like(odds)
    forward[:active[0]] = odds[:active[0]] * ct / cc
    for t in range(1, lengths[0]):
        before = forward[starts[t - 1]:starts[t - 1] + active[t]]
        forward[starts[t]:starts[t + 1]] = odds[starts[t]:starts[t + 1]] * (ct + before * tt) / (cc + before * tc)
    for t in range(lengths[0] - 2, -1, -1):
        after = backward[starts[t + 1]:starts[t + 2]] * odds[starts[t + 1]:starts[t + 2]]
        backward[starts[t]:starts[t] + active[t + 1]] = (tc + after * tt) / (cc + after * ct)
    ratio = forward * backward
    toxic = ratio / (1 + ratio)
    found: list = [None] * len(evidence)
    for row, i in enumerate(order):
        found[i] = toxic[starts[:lengths[row]] + row]
    return found


def _surprise(hits: int, others: int, rows: int, other_rows: int) -> float:
    """Log-likelihood gain of giving a feature its own rate of toxic documents; 0 if most
    documents that have it aren't toxic."""
    n, rate = hits + others, rows / (rows + other_rows)
    if hits / n <= max(rate, 0.6):
        return 0.0
    return hits * np.log(hits / n / rate) + (others * np.log(others / n / (1 - rate)) if others else 0.0)


def _kind(feature: str) -> str | int:
    """Words, or prefixes of one length."""
    return "=" if feature[0] == "=" else len(feature)


def _document_counts(documents: list[set[str]], wanted: set[str] | None = None) -> Counter:
    """In how many documents, given by their words, each feature occurs: the ``wanted``
    ones, or all that occur in more than one."""
    counts = Counter(f for words in documents for f in {f for w in words for f in features(w) if wanted is None or f in wanted})
    return counts if wanted is not None else Counter({f: n for f, n in counts.items() if n > 1})


def _beyond_chance(toxic: list[set[str]], clean: list[set[str]], most_decoys: int = 5) -> set[str]:
    """Features that mark the ``toxic`` documents more than any feature marks decoys.

    Decoys are groups of as many clean documents as there are toxic ones. The level is
    found for words and for each prefix length by itself, so it suits every sample size."""
    size = min(len(toxic), len(clean) // 2)
    groups = min(most_decoys, len(clean) // 2 // size) if size else 0
    real, decoys = _document_counts(toxic), [_document_counts(clean[i * size:(i + 1) * size]) for i in range(groups)]
    others = clean[groups * size:]
    rest, level = _document_counts(others, set().union(*decoys)), {}
    for decoy in decoys:
        for f, n in decoy.items():
            level[_kind(f)] = max(level.get(_kind(f), LEAST_SURPRISE), _surprise(n, rest[f], size, len(others)))
    rest = _document_counts(clean, set(real))
    return {f for f, n in real.items() if _surprise(n, rest[f], len(toxic), len(clean)) > level.get(_kind(f), LEAST_SURPRISE)}


def informative_features(toxic: list[set[str]], clean: list[set[str]]) -> set[str]:
    """Features that mark toxic documents beyond chance, from the words of each document.

    They are found in rounds. Each looks only at the toxic documents that no feature so far
    explains, so the insults of a small language stand out once the common ones are known."""
    found, more = set(), {""}
    while more and len(toxic) > 1:
        more = _beyond_chance(toxic, clean)
        found |= more
        toxic = [words for words in toxic if not any(f in more for w in words for f in features(w))]
    return found


def _distinct(texts: list[list[str]]) -> list[int]:
    """Rows whose texts aren't near copies of earlier ones.

    Copies would make any of their rare words look informative. Near copies share most
    runs of three words, and so nearly always one of the four smallest by hash."""
    seen: set = set()
    kept = []
    for row, words in enumerate(texts):
        runs = np.array([zlib.crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2))], np.uint64)
        marks = {(k, int((runs * np.uint64(k) % np.uint64(4294967291)).min())) for k in (1, 40503, 69069, 1664525)}
        if not marks & seen:
            kept.append(row)
        seen |= marks
    return kept


def fit_spans(texts: list[str], toxic: np.ndarray, rounds: int = 30) -> SpanModel:
    """Fit the field on documents with a label each.

    Words are labelled first: in a toxic document, the words whose features occur almost
    only in toxic documents; in a clean one, none. The field's weights then maximise the
    likelihood of these labels by gradient ascent, with expectations from
    forward-backward. Words without an informative feature share the bias."""
    texts = [WORD.findall(t.lower()) for t in texts]
    rows = _distinct(texts)
    texts, toxic = [texts[i] for i in rows], toxic[rows]
    marks = informative_features([set(w) for w, t in zip(texts, toxic) if t], [set(w) for w, t in zip(texts, toxic) if not t])
    clean = np.flatnonzero(~toxic)[:max(50, int(toxic.sum()))]
    used = np.sort(np.concatenate([np.flatnonzero(toxic), clean]))
    texts, toxic = [texts[i] for i in used], toxic[used]
    index = {f: i for i, f in enumerate(sorted(marks))}
    hits = [[[index[f] for f in features(w) if f in index] for w in words] for words in texts]
    labels = [np.array([bool(t and h) for h in own], bool) for own, t in zip(hits, toxic)]
    doc_of = np.concatenate([np.full(len(h), i) for i, h in enumerate(hits)] or [np.zeros(0)]).astype(np.int64)
    word_of = np.array([k for k, h in enumerate(h for own in hits for h in own) for _ in h], np.int64)
    feature_of = np.array([f for own in hits for h in own for f in h], np.int64)
    truth = np.concatenate(labels) if labels else np.zeros(0, bool)
    weights, bias, moves = np.zeros(len(index)), -8.0, np.zeros((2, 2))
    cuts = np.cumsum([len(h) for h in hits])[:-1]
    speed_w, speed_b = np.full(len(index), 1e-6), 1e-6
    inner = np.flatnonzero(doc_of[1:] == doc_of[:-1]) if len(doc_of) else np.zeros(0, np.int64)
    if not len(truth) or not truth.any():
        return SpanModel({}, -12.0, moves)
    seen = truth[inner], truth[inner + 1]
    moves = np.log(np.array([[np.sum((seen[0] == a) & (seen[1] == b)) + 1.0 for b in (0, 1)] for a in (0, 1)]))
    moves -= np.log(np.exp(moves).sum(1, keepdims=True))
    moves -= np.log(np.bincount(truth, minlength=2) / len(truth))
    for _ in range(rounds):
        evidence = np.full(len(truth), bias)
        np.add.at(evidence, word_of, weights[feature_of])
        error = truth - np.concatenate(marginals(np.split(evidence, cuts), moves))
        slope = np.bincount(feature_of, error[word_of], len(index)) - 0.02 * weights
        speed_w += slope ** 2
        speed_b += error.sum() ** 2
        weights += slope / np.sqrt(speed_w)
        bias += error.sum() / np.sqrt(speed_b)
    return SpanModel(dict(zip(index, weights)), bias, moves)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> SpanModel:
    """Fit on about ``sample_rows`` labelled documents, a quarter of them toxic if there
    are as many, drawn by a hash of the id; the driver receives their texts.

    Rows of ``labels`` (``doc_id``, ``toxic``) with a null label teach nothing. Without a
    toxic document the model finds nothing toxic."""
    known = labels.select("doc_id", "toxic").filter("toxic IS NOT NULL").dropDuplicates(["doc_id"])
    per_label = known.groupBy("toxic").agg(F.count(F.lit(1)).alias("rows"))
    chosen = (known.join(per_label, "toxic")
              .filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < (1 << 30) * sample_rows
                      * F.when(F.col("toxic") == 1, 0.25).otherwise(0.75) / F.col("rows")))
    rows = docs.select("doc_id", "text").filter("text IS NOT NULL").join(broadcast_small(stored(chosen)), "doc_id").toPandas().sort_values(["doc_id", "text"])
    return fit_spans(rows["text"].tolist(), rows["toxic"].to_numpy() == 1)


def toxic_spans(text: Column, model: SpanModel) -> Column:
    """Struct of ``score`` and ``spans`` of a whole text.

    ``spans`` lists start, end (in characters) and probability of the words that are
    likelier toxic than not. A document scores its likeliest word, so length alone makes
    nothing toxic. Texts without an informative word, null and empty ones too, score what
    the field gives a single such word. Every row is scored by itself."""
    base = float(marginals([np.array([model.bias])], model.moves)[0][0])
    gate = {f.lstrip("=")[:PREFIXES[0]] for f in model.weights}

    @F.pandas_udf("score double, spans array<struct<start: int, end: int, p: double>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            scores, spans = np.full(len(texts), base), [[] for _ in range(len(texts))]
            rows, evidence = [], []
            for row, own in enumerate(texts):
                words = WORD.findall(own.lower()) if own else []
                weights = {w: sum(model.weights.get(f, 0.0) for f in features(w)) for w in set(words) if w[:PREFIXES[0]] in gate}
                if any(weights.values()):
                    rows.append(row)
                    evidence.append(model.bias + np.array([weights.get(w, 0.0) for w in words]))
            for row, p in zip(rows, marginals(evidence, model.moves)):
                scores[row] = max(base, p.max())
                places = [m.span() for m in WORD.finditer(texts.iat[row].lower())] if p.max() > 0.5 else []
                spans[row] = [(*places[i], float(p[i])) for i in np.flatnonzero(p > 0.5)]
            yield pd.DataFrame({"score": scores, "spans": spans})

    return score(text)


def score_toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a model that has seen the labels of three quarters of
    the documents; ``held_out`` marks the others."""
    docs, labels = read_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs, labels.filter(~held_out))
    found = docs.select("doc_id", toxic_spans(F.col("text"), model).alias("found")).select("doc_id", "found.*")
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")

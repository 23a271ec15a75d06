"""Score texts by a subword lattice: the probability of a text is the sum over all ways
to cut its words into pieces of an existing vocabulary.

The vocabulary's own scores rank its pieces; passes of expectation over all distinct words
of the training texts turn them into probabilities. A log-space forward recursion over the
lattice then gives each word's marginal probability. Words of the training texts also have
a path of their own, weighted by their count less a discount; the discounts are what the
pieces share. Each distinct word is scored once; documents are scored in chunks of bounded
size that meet their own words only."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.common import read_documents, stored
from bazaar.llm.hashing import CODES, STEP, mixed

GATE = np.uint64((1 << 21) - 1)
DISCOUNT = 0.6


@dataclass
class Pieces:
    """Sorted hashes of the pieces, their log probabilities and the longest one's bytes.
    A leading space marks pieces that begin a word."""

    hashes: np.ndarray
    logp: np.ndarray
    longest: int


def read_pieces(model_file: str) -> Pieces:
    """The pieces of a SentencePiece model. Its scores give their order; as a start, a
    piece's probability falls with its rank. All single bytes are pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = {model.id_to_piece(i).replace("▁", " ").encode(): model.get_score(i) for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    lowest = min(texts.values())
    for b in range(256):
        texts.setdefault(bytes([b]), lowest)
    ranked = sorted(texts, key=lambda x: (-texts[x], x))
    hashes = np.array([_hash(x) for x in ranked], np.uint64)
    order = np.argsort(hashes)
    weight = 1.0 / (10.0 + np.arange(len(ranked)))
    return Pieces(hashes[order], np.log(weight / weight.sum())[order], max(map(len, ranked)))


def _hash(piece: bytes) -> np.uint64:
    total = 0
    for b in piece:
        total = (total * STEP + int(CODES[b])) % (1 << 64)
    return mixed(np.array([total], np.uint64))[0]


class Lattice:
    """All pieces that fit into a batch of words, ordered by where they end."""

    def __init__(self, words: list[bytes], pieces: Pieces):
        lengths = np.array([len(w) + 1 for w in words], np.int64)
        raw = np.frombuffer(b" " + b" ".join(words), np.uint8)
        self.first = np.cumsum(lengths) - lengths + np.arange(len(words))
        self.last = self.first + lengths
        starts = np.repeat(self.first, lengths) + _ramp(lengths)
        at, room = np.arange(len(raw)), np.repeat(lengths, lengths) - _ramp(lengths)
        gate = np.zeros(int(GATE) + 1, bool)
        gate[pieces.hashes & GATE] = True
        rolled, found = np.zeros(len(raw), np.uint64), []
        for size in range(1, pieces.longest + 1):
            fits = room >= size
            at, room, starts, rolled = at[fits], room[fits], starts[fits], rolled[fits]
            if not len(at):
                break
            rolled = rolled * np.uint64(STEP) + CODES[raw[at + size - 1]]
            h = mixed(rolled)
            hit = np.flatnonzero(gate[h & GATE])
            piece = np.minimum(np.searchsorted(pieces.hashes, h[hit]), len(pieces.hashes) - 1)
            true = pieces.hashes[piece] == h[hit]
            found.append((starts[hit[true]], np.full(int(true.sum()), size), piece[true]))
        self.start, size, self.piece = (np.concatenate(x) for x in zip(*found))
        self.end = self.start + size
        depth = self.end - self.first[np.searchsorted(self.first, self.start, side="right") - 1]
        order = np.lexsort((self.end, depth))
        self.start, self.end, self.piece = self.start[order], self.end[order], self.piece[order]
        self.steps = np.flatnonzero(np.diff(depth[order], prepend=0, append=-1))
        self.logp = pieces.logp[self.piece]

    def forward(self) -> np.ndarray:
        """Log marginal probability of each word."""
        self.alpha = np.zeros(int(self.last[-1]) + 1)
        for a, b in zip(self.steps[:-1], self.steps[1:]):
            paths = self.alpha[self.start[a:b]] + self.logp[a:b]
            ends = self.end[a:b]
            cuts = np.flatnonzero(np.diff(ends, prepend=-1))
            most = np.maximum.reduceat(paths, cuts)
            spread = np.exp(paths - np.repeat(most, np.diff(cuts, append=len(paths))))
            self.alpha[ends[cuts]] = most + np.log(np.add.reduceat(spread, cuts))
        return self.alpha[self.last]

    def expected(self, counts: np.ndarray, size: int) -> np.ndarray:
        """Expected uses of each piece if word i occurs ``counts[i]`` times."""
        self.forward()
        uses = np.zeros(len(self.alpha))
        uses[self.last] = counts
        result = np.zeros(size)
        for a, b in zip(self.steps[-2::-1], self.steps[:0:-1]):
            start, end = self.start[a:b], self.end[a:b]
            flow = uses[end] * np.exp(self.alpha[start] + self.logp[a:b] - self.alpha[end])
            np.add.at(uses, start, flow)
            np.add.at(result, self.piece[a:b], flow)
        return result


def _ramp(lengths: np.ndarray) -> np.ndarray:
    """0 to n - 1 for each n of ``lengths``, one after the other."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def _slices(words: list[bytes], most_bytes: int = 1 << 19) -> Iterator[slice]:
    """Slices of ``words`` of about ``most_bytes`` each."""
    sizes, at = np.cumsum([len(w) + 1 for w in words]), 0
    while at < len(words):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most_bytes)))
        yield slice(at, end)
        at = end


def fitted(vocabulary: DataFrame, pieces: Pieces, passes: int = 2) -> Pieces:
    """Piece probabilities that fit the distinct training words.

    The pieces must explain words that training didn't see, so every word counts once.
    Every pass adds up the expected uses of the pieces over all rows of ``vocabulary``
    (``word``, ``count``); the driver receives one number per piece."""
    for _ in range(passes):
        def expect(batches: Iterator[pd.DataFrame], pieces=pieces) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(pieces.hashes))
            for batch in batches:
                words = batch["word"].tolist()
                for part in _slices(words):
                    total += Lattice(words[part], pieces).expected(np.ones(part.stop - part.start), len(total))
            used = np.flatnonzero(total)
            yield pd.DataFrame({"piece": used, "uses": total[used]})

        rows = (vocabulary.filter("count > 0").select("word").mapInPandas(expect, "piece long, uses double")
                .groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas())
        uses = np.full(len(pieces.hashes), 0.01)
        uses[rows["piece"].to_numpy(int)] += rows["uses"].to_numpy()
        pieces = Pieces(pieces.hashes, np.log(uses / uses.sum()), pieces.longest)
    return pieces


def score_texts(docs: DataFrame, training: str, model_file: str, chunk_bytes: int = 12 << 20) -> DataFrame:
    """Log10 probabilities of every whole text, learnt from the rows where the SQL
    condition ``training`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (single words, add one half) and ``score``
    (the lattice). Null and empty texts are an end alone. Repeated rows are scored each."""
    chunks = F.ceil(F.sum(F.octet_length("text")) / chunk_bytes)
    chunks = max(1, docs.agg(chunks.alias("n")).first()["n"] or 1)
    doc_type = dict(docs.dtypes)["doc_id"]
    dealt = docs.select("doc_id", "text", F.expr(training).alias("train"),
                        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(chunks)).alias("chunk"))

    def gather(chunk: pd.DataFrame) -> pd.DataFrame:
        seen: Counter = Counter()
        for text in chunk["text"][chunk["train"]]:
            seen.update(tokens(text))
        for text in chunk["text"][~chunk["train"]]:
            for word in tokens(text):
                seen[word] += 0
        return pd.DataFrame({"chunk": chunk["chunk"].iat[0], "word": list(seen), "count": list(seen.values())})

    used = stored(dealt.groupBy("chunk").applyInPandas(gather, "chunk long, word binary, count long"))
    vocabulary = stored(used.groupBy("word").agg(F.sum("count").alias("count")))
    total = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count(F.when(F.col("count") > 0, 1)).alias("v")).first()
    texts = dealt.filter("train").count()
    n, v = total["n"] + texts, total["v"] + (texts > 0)
    pieces = fitted(vocabulary, read_pieces(model_file))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = batch["word"].tolist()
            batch["lattice"] = np.concatenate([Lattice(words[part], pieces).forward() for part in _slices(words)] or [np.zeros(0)])
            yield batch

    weighed = vocabulary.mapInPandas(weigh, "word binary, count long, lattice double")
    base = lambda count: np.log10((count + 0.5) / (n + 0.5 * (v + 1)))

    def joint(count, new):
        """Log10 of a token's own path and, with natural log probability ``new``, its pieces'."""
        own = np.maximum(count - DISCOUNT, 0.0) + (DISCOUNT * v + (v == 0)) * np.exp(new)
        pieces_alone = np.log(DISCOUNT * v + (v == 0)) + new
        return np.where(own > 1e-300, np.log(np.maximum(own, 1e-300)), pieces_alone) / np.log(10) - np.log10(max(n, 1))

    def score(chunk: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        row_of = dict(zip(words["word"], range(len(words))))
        count, lattice = words["count"].to_numpy(), words["lattice"].to_numpy()
        single, whole, end = base(count), joint(count, lattice), joint(texts, -np.log(v + 1))
        found = []
        for text in chunk["text"]:
            own = np.fromiter(map(row_of.__getitem__, tokens(text)), np.int64)
            found.append((len(own) + 1, int((count[own] > 0).sum()) + (texts > 0), n, single[own].sum() + base(texts),
                          whole[own].sum() + end))
        result = pd.DataFrame(found, columns=["n_tokens", "n_known", "train_tokens", "base_score", "score"])
        result.insert(0, "doc_id", chunk["doc_id"].to_numpy())
        return result

    meeting = used.select("chunk", "word").join(weighed, "word")
    return dealt.groupBy("chunk").cogroup(meeting.groupBy("chunk")).applyInPandas(
        score, f"doc_id {doc_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_texts_job(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Score all documents with a model of four fifths of them; ``held_out`` marks the
    others. The vocabulary is ``model_file``, by default that in TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = "crc32(cast(doc_id AS string)) % 5 = 1"
    scored = score_texts(read_documents(spark, source_dir), f"NOT ({held_out})", model_file)
    return scored.select("doc_id", F.expr(held_out).alias("held_out"), *scored.columns[1:])

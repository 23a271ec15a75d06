"""Find training documents that hold test items, also if edited.

Word trigrams of the test items are the seeds. One that few items have is enough to align
a document with an item; of common ones, a document must share several. The Smith-Waterman
algorithm then aligns both word by word, and the document scores the share of the item that
the best local alignment recovers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.common import read_documents, stored
from bazaar.llm.hashing import SEPARATED, word_hashes, word_ngrams


def align(text: np.ndarray, item: np.ndarray, match: int = 2, miss: int = -1, gap: int = -1) -> tuple[int, int]:
    """Best local alignment score of two sequences and where it ends in ``text``.

    Rows follow the item; a running maximum settles the gaps along the text."""
    steps = -gap * np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row + gap, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, match, miss))
        row = np.maximum.accumulate(new + steps) - steps
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions from each start on, one span after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class ItemIndex:
    """Finds the items that a text may hold, for all trigrams of the text at once.

    A trigram that at most ``RARE`` items have counts double, and an item needs a count of
    two. Items of fewer than ``SHORT`` trigrams need one, as an edit leaves them few."""

    RARE, SHORT = 10, 12

    def __init__(self, texts: list[str], least_score: float) -> None:
        self.words = [word_hashes(text, SEPARATED)[0] for text in texts]
        grams = [np.unique(word_ngrams(words, 3)) for words in self.words]
        per_item = np.array([len(g) for g in grams], np.int64)
        self.needed = np.where(per_item < self.SHORT, 1, 2)
        grams = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(grams, kind="stable")
        self.owners = np.repeat(np.arange(len(per_item)), per_item)[order]
        self.seeds, self.starts, self.counts = np.unique(grams[order], return_index=True, return_counts=True)
        self.gate = np.zeros(1 << 20, bool)
        self.gate[self.seeds & np.uint64((1 << 20) - 1)] = True
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.vocabulary, self.terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.words]), return_inverse=True)
        # An alignment that scores enough matches this many words, within a passage of this length.
        self.matches = np.ceil(least_score * self.lengths - 1e-9).astype(np.int64)
        self.reach = np.ceil((3 - 2 * least_score) * self.lengths).astype(np.int64)

    def sharing(self, words: np.ndarray) -> np.ndarray:
        """Numbers of the items that share enough seeds with a text."""
        grams = word_ngrams(words, 3)
        grams = np.unique(grams[self.gate[grams & np.uint64((1 << 20) - 1)]])
        at = np.minimum(np.searchsorted(self.seeds, grams), len(self.seeds) - 1)
        at = at[self.seeds[at] == grams]
        counts = self.counts[at]
        items, which = np.unique(self.owners[spans(self.starts[at], counts)], return_inverse=True)
        return items[np.bincount(which, np.repeat(np.where(counts <= self.RARE, 2, 1), counts), len(items)) >= self.needed[items]]

    def passages(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Item, start and end of the part of a text where the item can score enough."""
        items = self.sharing(words)
        if not len(items):
            return
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        at = np.where(self.vocabulary[at] == words, at, len(self.vocabulary))
        present = np.zeros(len(self.vocabulary) + 1, bool)
        present[at] = True
        lengths = self.lengths[items]
        found = np.add.reduceat(present[self.terms[spans(self.begins[items], lengths)]].astype(np.int64), np.cumsum(lengths) - lengths)
        present[:] = False
        for i in items[found >= self.matches[items]]:
            own = self.terms[self.begins[i]:self.begins[i] + self.lengths[i]]
            present[own] = True
            hits = np.concatenate([[0], np.cumsum(present[at])])
            present[own] = False
            reach = min(int(self.reach[i]), len(words))
            places = np.flatnonzero(hits[reach:] - hits[:len(hits) - reach] >= self.matches[i])
            if len(places):
                yield int(i), int(places[0]), int(places[-1]) + reach


def contaminated(docs: DataFrame, items: DataFrame, least_score: float = 0.5, items_per_block: int = 50_000) -> DataFrame:
    """``doc_id``, ``item_id``, ``score``, ``start`` and ``end`` (in words) of every document
    that holds ``least_score`` or more of an item of ``items`` (``item_id``, ``text``).

    A score of 1 is a verbatim copy; each changed word costs about 1.5 words. Seeds are
    rare or common among items, not documents, so an item stays findable however often it
    leaked, verbatim or edited. Items go out to the tasks in blocks of ``items_per_block``. Items with fewer
    than three words, and rows with a null id or text, match nothing; repeated rows give
    one result."""
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")
    items = items.select("item_id", "text").filter("item_id IS NOT NULL AND text IS NOT NULL").dropDuplicates(["item_id"])
    blocks = max(1, -(-items.count() // items_per_block))
    if blocks == 1:
        return _contaminated_by(docs, items, least_score)
    # Each block's result is stored before the next block of items is fetched.
    found = [stored(_contaminated_by(docs, items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), least_score))
             for b in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _contaminated_by(docs: DataFrame, items: DataFrame, least_score: float) -> DataFrame:
    doc_type, item_type = dict(docs.dtypes)["doc_id"], dict(items.dtypes)["item_id"]
    result = f"doc_id {doc_type}, item_id {item_type}, score double, start int, end int"
    rows = items.toPandas()
    names, index = rows["item_id"].tolist(), ItemIndex(rows["text"].tolist(), least_score)
    if not len(index.seeds):
        return docs.sparkSession.createDataFrame([], result)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                words = word_hashes(text, SEPARATED)[0]
                for i, start, stop in index.passages(words):
                    own, part = index.words[i], words[start:stop]
                    best, end = align(part, own)
                    if best >= least_score * 2 * len(own):
                        back, length = align(part[:end][::-1], own[::-1])
                        out.append((doc, names[i], best / (2 * len(own)), start + end - length, start + end))
            yield pd.DataFrame(out, columns=["doc_id", "item_id", "score", "start", "end"])

    return docs.mapInPandas(score, result).dropDuplicates(["doc_id", "item_id"])


def contaminated_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents that hold benchmark items, whole or edited."""
    return contaminated(read_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))

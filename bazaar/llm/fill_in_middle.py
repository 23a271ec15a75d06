"""Turn documents into fill-in-the-middle examples for training.

A text is cut at two token boundaries into prefix, middle and suffix, and the middle moves
to the end, where a model learns to write it. A token is a word with the white space
before it; white space at the end of a text is a token of its own. The boundaries aren't
listed: each character gets a class by its kind and by whether a token ends behind it, and
a wavelet matrix over these classes counts and finds the boundaries."""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from bazaar.llm.common import read_documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Character classes: within a word, last of a word, white space, white space that ends the text.
INNER, WORD_END, SPACE, TEXT_END = range(4)
BLOCK_BYTES = 64


class BitRow:
    """Bits in packed form with a running count of ones per block."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits)
        self.packed = packed.tobytes()
        blocks = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), BLOCK_BYTES), dtype=np.int64) if len(packed) else packed
        self.before = [0, *np.cumsum(blocks).tolist()]
        self.zeros = len(bits) - self.before[-1]

    def ones(self, end: int) -> int:
        """How many of the first ``end`` bits are 1."""
        block = (end >> 3) // BLOCK_BYTES
        rest = int.from_bytes(self.packed[block * BLOCK_BYTES:(end + 7) >> 3], "big")
        return self.before[block] + (rest >> (-end % 8)).bit_count()


class WaveletMatrix:
    """Counts of each symbol in any stretch of a sequence of numbers below 2^``digits``.

    There is one row of bits per binary digit, the highest first. Each row holds the
    sequence sorted stably by the digits before it, zeros first."""

    def __init__(self, symbols: np.ndarray, digits: int):
        self.rows = []
        for digit in reversed(range(digits)):
            bits = symbols >> digit & 1
            self.rows.append((digit, BitRow(bits)))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, symbol: int, end: int) -> int:
        """How often ``symbol`` occurs before position ``end``."""
        start = 0
        for digit, row in self.rows:
            if symbol >> digit & 1:
                start, end = row.zeros + row.ones(start), row.zeros + row.ones(end)
            else:
                start, end = start - row.ones(start), end - row.ones(end)
        return end - start


class TokenBoundaries:
    """The token boundaries of a text, by ranks over its character classes."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        space = (codes == 32) | ((codes >= 9) & (codes <= 13))
        classes = np.where(space, SPACE, INNER).astype(np.uint8)
        classes[~space & np.append(space[1:], True)[:len(space)]] = WORD_END
        if len(space) and space[-1]:
            classes[-1] = TEXT_END
        self.length = len(codes)
        self.classes = WaveletMatrix(classes, 2)

    def count(self, end: int) -> int:
        """How many tokens end within the first ``end`` characters."""
        return self.classes.rank(WORD_END, end) + self.classes.rank(TEXT_END, end)

    def position(self, tokens: int) -> int:
        """How many characters the first ``tokens`` tokens hold."""
        return bisect_left(range(self.length + 1), tokens, key=self.count)


def draws(key: str) -> list[int]:
    """Four random numbers below 2^32 that the key decides."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def rearranged(text: str, drawn: list[int], percent: int, suffix_first_percent: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of tokens, form, characters of prefix and middle, and output of one text."""
    boundaries = TokenBoundaries(text)
    n = boundaries.count(boundaries.length)
    if not text or drawn[2] % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, second = (boundaries.position(cut) for cut in sorted(d % (n + 1) for d in drawn[:2]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if drawn[3] % 100 < suffix_first_percent:
        return n, "spm", first, second - first, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return n, "psm", first, second - first, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Rearrange about ``percent`` % of the documents.

    Returns for each row ``doc_id``, ``n`` (tokens), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. Forms are ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle; ``suffix_first_percent`` % of the rearranged ones) and
    ``plain``, the text as it is. Empty texts and those that contain a mark stay plain;
    a null text counts as empty. The seed and the id decide all choices, so rows that
    repeat an id are cut by the same draws, and so are all rows with a null id."""
    @pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def cut(keys: pd.Series, texts: pd.Series) -> pd.DataFrame:
        made = [rearranged(text or "", draws(key), percent, suffix_first_percent) for key, text in zip(keys, texts)]
        return (pd.DataFrame(made, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
                .astype({"n": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"}))

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return docs.select("doc_id", cut(key, F.col("text")).alias("cut")).select("doc_id", "cut.*")


def original(output: str, form: str) -> str:
    """The text that was rearranged into ``output``."""
    if form == "plain":
        return output
    outer, middle = output.split(MIDDLE)
    if form == "psm":
        prefix, suffix = outer.removeprefix(PREFIX).split(SUFFIX)
    else:
        suffix, prefix = outer.removeprefix(SUFFIX).split(PREFIX)
    return prefix + middle + suffix


def restored_text(output: Column, form: Column) -> Column:
    """The texts that ``fill_in_middle`` was given, from its ``output`` and ``form``."""
    @pandas_udf("string")
    def restore(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([original(o, f) for o, f in zip(outputs, forms)], dtype=object)

    return restore(output, form)


def fill_in_middle_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rearranged documents as digests, each with the digest of the text restored from it."""
    made = fill_in_middle(read_documents(spark, source_dir))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))

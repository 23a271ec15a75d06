"""Fingerprint groups, fill-in-the-middle cuts and collapsed loops against brute force, on
small made-up rows, odd ones included."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from bazaar.llm import fill_in_middle as fim
from bazaar.llm import simhash
from bazaar.llm.periodic_runs import collapse_runs, collapsed, periodic_runs
from tests.llm.test_texts import SPACE, docs, empty, frame, made_up_texts

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def components(prints):
    """Smallest key reachable over pairs that differ in two bits or fewer, by repeated passes."""
    label = {k: k for k in prints}
    while True:
        new = {a: min(label[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2) for a in prints}
        if new == label:
            return label
        label = new


def test_fingerprints_and_groups_match_brute_force(spark, docs):
    want = {}
    for row in docs.collect():
        words = (row.text or "").encode().lower().split()
        size = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)] if words else []
        want[row.doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    label = components(want)
    got = {r.doc_id: r for r in simhash.simhash_groups(docs, 3).collect()}
    assert {k: (r.fingerprint, r.component_id) for k, r in got.items()} == {k: (f"{want[k]:016x}", label[k]) for k in want}


def test_shingle_hashes_are_those_of_spark(spark):
    text = "ba Ko lú"
    own = spark.range(1).select(F.xxhash64(F.lit("ba ko lú"))).first()[0]
    assert simhash.fingerprint(text, 3) == own


@pytest.mark.parametrize("crowded", [1000, 3])
def test_close_fingerprints_are_linked(spark, crowded):
    pick = random.Random(4)
    centres = [pick.getrandbits(64) for _ in range(4)] + [0, (1 << 64) - 1]
    prints = {c ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 3))) for c in centres for _ in range(25)}
    named = dict(enumerate(sorted(prints)))
    rows = spark.createDataFrame([(k, p - (1 << 64) if p >> 63 else p) for k, p in named.items()], "node long, print long")
    links = {(r.a, r.b) for r in simhash.linked_fingerprints(rows, crowded).collect()}
    assert all((named[a] ^ named[b]).bit_count() <= 2 for a, b in links)
    label = {k: k for k in named}
    for _ in named:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == components(named)


def test_repeated_and_missing_ids_keep_their_rows(spark, docs):
    odd = docs.filter("doc_id < 5").unionByName(docs.filter("doc_id = 3")).unionByName(
        docs.filter("doc_id IN (4, 6)").withColumn("doc_id", F.lit(None).cast("long")))
    got = simhash.simhash_groups(odd).collect()
    assert len(got) == 8
    assert sorted((r.component_id is None for r in got if r.doc_id is None)) == [False, True]


def test_cuts_match_tokens_found_one_by_one(spark, docs):
    texts = made_up_texts() + ["a <P> b", " lead", "trail \n", "é　x  y", "one"] * 4
    rows = fim.fill_in_middle(frame(spark, texts)).withColumn("restored", fim.restored_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts)
    forms = Counter()
    for r in rows:
        text = texts[r.doc_id] or ""
        tokens = TOKEN.findall(text)
        digest = hashlib.sha256(f"42:{r.doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        forms[r.form] += 1
        assert r.n == len(tokens) and r.restored == text
        if not text or "<P>" in text or h[2] % 100 >= 50:
            assert (r.form, r.prefix_chars, r.middle_chars, r.output) == ("plain", None, None, text)
            continue
        first, second = sorted((h[0] % (r.n + 1), h[1] % (r.n + 1)))
        prefix, middle, suffix = ("".join(tokens[a:b]) for a, b in ((0, first), (first, second), (second, None)))
        assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
        assert r.form == ("spm" if h[3] % 100 < 80 else "psm")
        assert r.output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if r.form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}")
    assert min(forms.values()) > 2 and len(forms) == 3


def test_wavelet_matrix_counts_symbols():
    symbols = np.random.default_rng(3).integers(0, 4, 3000).astype(np.uint8)
    matrix = fim.WaveletMatrix(symbols, 2)
    for end in [0, 1, 7, 8, 511, 512, 513, 2999, 3000]:
        assert [matrix.rank(s, end) for s in range(4)] == [int((symbols[:end] == s).sum()) for s in range(4)]


def slow_runs(words, min_length, min_repeats):
    """Every longest stretch with each period, kept if no smaller period fits it."""
    found = {}
    for q in range(1, len(words) // min_repeats + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(min_length, min_repeats * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def test_runs_match_every_period_tried():
    pick = random.Random(8)
    for round_no in range(600):
        kinds, words = pick.randint(1, 4), []
        while len(words) < pick.randint(0, 150):
            unit = [pick.randrange(kinds) for _ in range(pick.randint(1, 12))]
            words += unit * pick.randint(1, 7) + unit[:pick.randint(0, len(unit))]
        for least, repeats in ((6, 4), (1, 3), (20, 4)):
            assert periodic_runs(np.array(words, np.int64), least, repeats) == slow_runs(words, least, repeats)


def test_runs_with_windows_that_recur_within_a_period():
    # Every window of five words occurs twice in this unit of two different words.
    unit = [int(b) for b in "0000010001100101001110101101111100000100011001010011101011011111"[:33]]
    assert periodic_runs(np.array(unit * 5)) == slow_runs(unit * 5, 6, 4)


def test_loops_are_collapsed(spark, docs, empty):
    loop = frame(spark, ["so it goes on " * 5 + "and ends", "no\tloop  here", None, "", "A a A a A a A a"])
    got = {r.doc_id: r for r in collapse_runs(loop).collect()}
    assert [tuple(x) for x in got[0].runs] == [(0, 20, 4)] and got[0].text == "so it goes on and ends"
    assert got[1].text == "no loop here" and got[1].runs == [] and got[1].strongest is None
    assert got[2].text == got[3].text == "" and tuple(got[4].strongest) == (0, 8, 2) and got[4].text == "A a"
    for row in docs.collect():
        words = SPACE.findall(row.text or "")
        runs = slow_runs(words, 6, 4) if len(words) < 500 else [(0, len(words), 1)]
        drop = {i for s, length, q in runs for i in range(s + q, s + length)}
        assert collapsed(words, runs) == " ".join(w for i, w in enumerate(words) if i not in drop)
    for result in (collapse_runs(empty), fim.fill_in_middle(empty), simhash.simhash_groups(empty)):
        assert result.count() == 0

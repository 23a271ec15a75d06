"""Corpus jobs on small made-up rows, odd ones included, against brute-force versions."""

import hashlib
import math
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm import decontamination, language_id, likelihood, mixing, near_duplicates
from bazaar.llm import quality, repeated_text, sharding, toxicity
from bazaar.llm.common import numbered, stored
from bazaar.llm.suffix_array import common_prefixes, suffix_array
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, _copies int, bucket string"
SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(n=60, seed=1):
    """Invented prose with copies, edited copies, repeated passages and odd rows."""
    pick = random.Random(seed)
    words = ["".join(pick.choice(["ba", "ko", "tiré", "lu", "sen", "Mo"]) for _ in range(pick.randint(1, 4))) for _ in range(300)]
    prose = lambda k: " ".join(pick.choice(words) for _ in range(k))
    passage = prose(30)
    texts = [prose(pick.randint(5, 120)) for _ in range(n)]
    texts += [texts[3], texts[3], texts[4] + " end", " ".join(texts[5].split()[1:]), prose(9) + " " + passage + " " + prose(7),
              passage, prose(20) + "\n" + passage, "x" * 400, "x" * 350, None, "", " \t\n", "!!! 123", "kurz", "É" * 130, "long " * 3000]
    return texts


def frame(spark, texts):
    rows = [(i, t, [None, "aa", "bb"][i % 3], [None, "", "s1", "s2", "s1"][i % 5], i, "extra") for i, t in enumerate(texts)]
    return stored(spark.createDataFrame(rows, SCHEMA))


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, made_up_texts())


@pytest.fixture(scope="module")
def empty(spark):
    return frame(spark, [])


def test_suffix_array_matches_sorting():
    pick = np.random.default_rng(2)
    for _ in range(200):
        text = np.append(pick.integers(1, pick.integers(2, 6), pick.integers(1, 70)), 0).astype(np.uint8)
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: bytes(text[i:]))
        shared = common_prefixes(text, order, 5)
        for a, b in zip(order, order[1:]):
            assert (shared[b] == 5) == (len(text) - max(a, b) >= 5 and bytes(text[a:a + 5]) == bytes(text[b:b + 5]))


@pytest.mark.parametrize("most_per_core", [20_000, 0])
def test_repeated_strings_match_brute_force(spark, docs, monkeypatch, most_per_core):
    plain = repeated_text.repeated_runs
    monkeypatch.setattr(repeated_text, "repeated_runs", lambda d, n: plain(d, n, most_per_core=most_per_core))
    seen, want = set(), {}
    for row in docs.orderBy("doc_id").collect():
        raw = (row.text or "").encode()
        covered = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                covered[i:i + 100] = True
            seen.add(raw[i:i + 100])
        kept = bytes(np.frombuffer(raw, np.uint8)[~covered])
        want[row.doc_id] = len(raw), int(covered.sum()), int((np.diff(covered.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()
    got = repeated_text.without_repeats(docs.unionByName(docs.filter("doc_id = 3"))).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("crowded", [False, True])
def test_near_duplicates_match_brute_force(spark, docs, monkeypatch, crowded):
    if crowded:  # All documents share one bucket, so most pairs meet no hub.
        plain, one = near_duplicates.document_signatures, F.array(F.lit(1).cast("long"))
        monkeypatch.setattr(near_duplicates, "document_signatures",
                            lambda d, n, *depths: plain(d, n, *depths) if depths else plain(d, n).withColumn("bands", one))
    sets, parent = {}, {}
    for row in docs.orderBy("doc_id").collect():
        words = (row.text or "").encode().lower().split()
        sets[row.doc_id] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
        parent[row.doc_id] = row.doc_id
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((parent[a], parent[b]))
                parent = {k: low if v == high else v for k, v in parent.items()}
    odd = docs.unionByName(docs.filter("doc_id = 3")).unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    got = near_duplicates.near_duplicates(odd, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        k: (len(v), parent[k], parent[k] == k) for k, v in sets.items()} and len(got) == len(sets)


def test_unlike_texts_of_one_template_make_few_pairs(spark, monkeypatch):
    # Made-up texts that differ from a template in five words each: about 75 % alike, so none is linked.
    pick, pairs, plain = random.Random(6), [], near_duplicates.remaining_pairs
    template = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(480):
        own = list(template)
        for k, at in enumerate(pick.sample(range(3, 197, 4), 5)):
            own[at] = f"x{i}-{k}"
        texts.append((i, " ".join(own)))

    def counted(*args):
        pairs.append(stored(plain(*args)))
        return pairs[-1]

    monkeypatch.setattr(near_duplicates, "remaining_pairs", counted)
    got = near_duplicates.near_duplicates(stored(spark.createDataFrame(texts, "doc_id long, text string")), 3, 85)
    assert got.filter("kept").count() == len(texts)
    assert 4 * pairs[0].count() < len(texts) * (len(texts) - 1) / 2


def test_quality_counts_match_brute_force(spark, docs):
    got = {r.doc_id: r for r in quality.quality_rules(docs, quality.language_references(docs)).collect()}
    for row in docs.collect():
        text = row.text or ""
        words, windows, lines = SPACE.findall(text), defaultdict(list), [x for x in text.split("\n") if SPACE.search(x)]
        for i in range(len(words) - 7):
            windows[tuple(words[i:i + 8])].append(i)
        repeated = len({k for at in windows.values() if len(at) > 1 for i in at for k in range(i, i + 8)})
        r = got[row.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        assert r.base_failed == (len(words) < 20 or 100 * repeated > 30 * len(words)) and not (r.base_failed and r.kept)


def test_references_count_every_text_of_a_small_language(spark):
    # Made-up words; the small language has five texts among 40,000.
    small = [(-i, "aa", f"rare{i} " * i) for i in range(1, 6)] + [(-9, "cc", "")]
    docs = stored(spark.range(40_000).selectExpr("id AS doc_id", "'bb' AS lang", "'ba KO' AS text")
                  .unionByName(spark.createDataFrame(small, "doc_id long, lang string, text string")))
    got = {r.lang: r for r in quality.language_references(docs).collect()}
    assert dict(zip(got["aa"].common, got["aa"].word_shares)) == pytest.approx({f"rare{i}": i / 15 for i in range(1, 6)})
    assert got["bb"].class_shares == pytest.approx([0.4, 0.4, 0.2, 0])
    assert set(got) == {None, "aa", "bb"} and got[None].word_shares[:2] == pytest.approx([40_000 / 80_015] * 2)


def test_js_distance(spark):
    p, q = [0.5, 0.3], [0.1, 0.6]
    full = lambda x: np.array([*x, 1 - sum(x)])
    kl = lambda a, b: float(np.sum(a * np.log2(a / b)))
    middle = (full(p) + full(q)) / 2
    want = math.sqrt((kl(full(p), middle) + kl(full(q), middle)) / 2)
    array = lambda x: F.array(*map(F.lit, x))
    assert spark.range(1).select(quality.js_distance(array(p), array(q))).first()[0] == pytest.approx(want)


def test_lattice_sums_all_segmentations():
    pieces = likelihood.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    known = dict(zip(pieces.hashes.tolist(), pieces.logp))
    words = [b"the", b"thingreat", b"x" * 40, "éclair".encode(), b"a"]

    def brute(word):
        word, sums = b" " + word, [1.0]
        for end in range(1, len(word) + 1):
            sums.append(sum(sums[i] * math.exp(known[h]) for i in range(end) if (h := int(likelihood._hash(word[i:end]))) in known))
        return math.log(sums[-1])

    lattice = likelihood.Lattice(words, pieces)
    assert np.allclose(lattice.forward(), [brute(w) for w in words])
    single = likelihood.Lattice([b"a"], pieces).expected(np.ones(1), len(pieces.hashes))
    assert 1 <= single.sum() <= 2


def test_text_scores(spark, docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = {r.doc_id: r for r in likelihood.score_texts(docs, "doc_id % 5 != 1", model).collect()}
    counts, total, rows = defaultdict(int), 0, docs.collect()
    own = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in rows}
    for k, words in own.items():
        if k % 5 != 1:
            total += len(words)
            for w in words:
                counts[w] += 1
    known = set(counts)
    for k, words in own.items():
        base = sum(math.log10(((counts[w] if w in known else 0) + 0.5) / (total + 0.5 * (len(known) + 1))) for w in words)
        assert got[k].base_score == pytest.approx(base) and got[k].train_tokens == total
        assert (got[k].n_tokens, got[k].n_known) == (len(words), sum(w in known for w in words)) and got[k].score < 0


def test_marginals_match_enumeration():
    evidence, moves = np.array([0.3, -1.0, 2.0, 0.1]), np.array([[0.2, -0.5], [-1.0, 0.7]])
    weights = {}
    for code in range(16):
        path = [code >> i & 1 for i in range(4)]
        score = sum(evidence[i] * s for i, s in enumerate(path)) + moves[0, path[0]] + sum(moves[a, b] for a, b in zip(path, path[1:]))
        weights[tuple(path)] = math.exp(score)
    want = [sum(w for p, w in weights.items() if p[i]) / sum(weights.values()) for i in range(4)]
    got = toxicity.marginals([evidence, np.zeros(0), evidence[:1]], moves)
    assert np.allclose(got[0], want) and len(got[1]) == 0 and len(got[2]) == 1


def test_toxic_words_are_found_with_offsets(spark, docs):
    # Made-up insults: stems with changing endings.
    endings = ["a", "o", "ix", "um", "el", "ar"]
    rude = [(1000 + i, f"ba grumpf{endings[i % 6]} {text}") for i, text in enumerate(made_up_texts(40, seed=9)[:40])]
    more = spark.createDataFrame(rude, "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    labels = more.select("doc_id", (F.col("doc_id") >= 1000).cast("int").alias("toxic")).filter("doc_id != 1000")
    model = toxicity.fit_toxicity(more, labels)
    test = spark.createDataFrame([(1, "ba GRUMPFETTE ko"), (2, "ba ko"), (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r.f for r in test.select("doc_id", toxicity.toxic_spans(F.col("text"), model).alias("f")).collect()}
    assert got[1].score > 0.5 and [(s.start, s.end) for s in got[1].spans] == [(3, 13)]
    assert all(0 <= got[i].score < 0.3 and not got[i].spans for i in (2, 3, 4))
    assert not toxicity.fit_toxicity(more, labels.filter("toxic = 0")).weights


def test_held_out_accuracy(spark):
    source = data_dir("sf0.01")
    truth = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "lang")
    found = language_id.identify_languages_job(spark, source).filter("held_out").join(truth, "doc_id").filter("lang IS NOT NULL")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    labels = spark.read.parquet(f"{source}/labels.parquet")
    scored = toxicity.score_toxicity_job(spark, source).filter("held_out").join(labels, "doc_id")
    means = {r.toxic: r.m for r in scored.groupBy("toxic").agg(F.avg("score").alias("m")).collect()}
    assert means[1] > 3 * means[0]


def test_languages_of_odd_texts(spark, docs):
    model = language_id.fit_languages(docs)
    got = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    for row in docs.collect():
        assert (got[row.doc_id].lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= got[row.doc_id].score <= 1


def test_edited_test_items_are_found(spark, docs):
    item = "the quick vole hides nine purple lamps under a wet stone bridge before dawn breaks again".split()
    edited = [*item[:4], "seven", *item[5:9], *item[10:]]
    more = spark.createDataFrame([(500, "ba ko " + " ".join(item) + " lu"), (501, "sen, " + " ".join(edited).upper()), (502, " ".join(item[:5])), (None, " ".join(item))],
                                 "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (1, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.contaminated(more, items).collect()}
    assert set(got) == {500, 501} and got[500].score == 1 and (got[500].start, got[500].end) == (2, 2 + len(item))
    assert decontamination.contaminated(more, items.filter("item_id = 2")).count() == 0


def test_equally_edited_copies_are_found_beside_a_verbatim_one(spark):
    # A made-up test item; its copies all lack the same word.
    item = "the quick vole hides nine purple lamps under a wet stone bridge before dawn breaks again".split()
    edited = " ".join([*item[:7], "above", *item[8:]])
    copies = [(i, f"ba{i} ko {edited} lu{i}") for i in range(100)] + [(100, " ".join(item)), (101, "lamps under a tree")]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = decontamination.contaminated(spark.createDataFrame(copies, "doc_id long, text string"), items).collect()
    assert sorted(r.doc_id for r in got) == list(range(101))


def test_matches_equal_those_of_aligning_everything(spark):
    # Made-up items from a small vocabulary, so that most share common trigrams; every fifth word of the copies is changed.
    pick = random.Random(8)
    prose = lambda n: [f"w{int(pick.paretovariate(0.7)) % 60}" for _ in range(n)]
    items = [prose(pick.randint(4, 40)) for _ in range(60)]
    docs = [prose(pick.randint(0, 80)) + [w if k % 5 else "zz" for k, w in enumerate(items[i % 60])] + prose(pick.randint(0, 300)) for i in range(90)]
    got = decontamination.contaminated(spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string"),
                                       spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    hashed = lambda words: decontamination.word_hashes(" ".join(words), decontamination.SEPARATED)[0]
    trigrams = lambda words: {tuple(words[i:i + 3]) for i in range(len(words) - 2)}
    rare = lambda t: sum(t in trigrams(i) for i in items) <= 10
    want = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            shared = trigrams(doc) & trigrams(item)
            if len(shared) >= 2 or shared and (len(trigrams(item)) < 12 or any(map(rare, shared))):
                best = decontamination.align(hashed(doc), hashed(item))[0] / (2 * len(item))
                if best >= 0.5:
                    want[d, i] = best
    assert {(r.doc_id, r.item_id): r.score for r in got.collect()} == pytest.approx(want) and len(want) > 80


def test_mix_meets_its_targets(spark, docs):
    rows = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.collect())
    sources = defaultdict(list)
    for r in rows:
        assert r.taken == r.copies * r.size and r.copies <= 2
        sources[r.source].append(r)
    names = sorted(sources, key=lambda x: (x is None, x))
    sizes = {s: sum(r.size for r in own) for s, own in sources.items()}
    left, full = 1.5 * sum(sizes.values()), set()
    while True:
        weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names) if s not in full}
        over = {s for s in weight if left * weight[s] / sum(weight.values()) > 2 * sizes[s]}
        if not over:
            break
        full |= over
        left -= sum(2 * sizes[s] for s in over)
    for s, own in sources.items():
        target = 2 * sizes[s] if s in full else left * weight[s] / sum(weight.values())
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in own) - target) <= max(r.size for r in own)


def test_longer_documents_are_likelier_drawn(spark):
    # Made-up sizes. Equal sources draw by themselves, so together they show how often each size is taken.
    sizes = stored(spark.range(8000).selectExpr("id AS doc_id", "concat('s', id % 20) AS source", "IF(id < 4000, 50L, 1000L) AS size"))
    targets = stored(mixing.source_targets(sizes, weights=(1,), share=0.5))
    for rows_per_block in (50_000, 50):
        got = mixing.pareto_mix(sizes, targets, rows_per_block=rows_per_block).groupBy("size").agg(F.avg("copies"), F.max("copies")).collect()
        share = {r["size"]: r[1] for r in got}
        prefers = {n: n / (n + 500) for n in share}
        mean = (50 * prefers[50] + 1000 * prefers[1000]) / 1050
        assert share == pytest.approx({n: 0.5 + 0.4 * (prefers[n] - mean) for n in share}, abs=0.04)
        assert {r[2] for r in got} == {1}


def test_shards_hold_equal_texts_together(spark, docs):
    got = sharding.shard_documents(docs, shards=5).collect()
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(got) == len(text) and {r.shard for r in got} == set(range(5))
    of_text, slots = defaultdict(set), defaultdict(list)
    for r in got:
        assert r["size"] == len(text[r.doc_id].encode()) + 1
        of_text[text[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in of_text.values())
    heaviest = max(sum(r["size"] for r in got if text[r.doc_id] == t) for t in of_text)
    weights = [sum(r["size"] for r in got if r.shard == k) for k in range(5)]
    assert max(weights) - min(weights) <= 2 * heaviest
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_numbering_in_blocks_has_no_gaps(spark):
    rows = stored(spark.range(1000).select("id", (F.col("id") % 3).alias("g")))
    got = numbered(rows, "g", "id", "n", rows_per_block=50).groupBy("g").agg(F.min("n"), F.max("n"), F.countDistinct("n")).collect()
    assert sorted(tuple(r)[1:] for r in got) == [(0, 332, 333), (0, 332, 333), (0, 333, 334)]


def test_empty_tables(spark, empty):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for result in (language_id.identify_languages(empty, language_id.fit_languages(empty)), decontamination.contaminated(empty, items),
                   repeated_text.without_repeats(empty), quality.quality_rules(empty, quality.language_references(empty)),
                   empty.select(toxicity.toxic_spans(F.col("text"), toxicity.fit_toxicity(empty, none))),
                   likelihood.score_texts(empty, "true", model), sharding.shard_documents(empty), near_duplicates.near_duplicates(empty),
                   mixing.mix_sources(empty)):
        assert result.count() == 0

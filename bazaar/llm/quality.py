"""Keep documents whose make-up is like that of their language.

Base rules reject short and repetitive texts. The others are compared with references of
their language: the shares of character classes and of the language's most common words.
Both distances are Jensen-Shannon distances. Everything runs in DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.common import read_documents, words

WINDOW = 8
SYMBOLS = "[#*$%&|<>]+"


def _without(text: Column | str, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, "")


def _spelled(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, the text, its words and what isn't a lower-case letter or space."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", "lang", text.alias("text"), words("text").alias("words"),
                       _without(text, r"[a-z\x20\x09-\x0D\p{Ll}]+").alias("rest"))


def class_counts() -> list[Column]:
    """Characters by class: lower-case letters, upper-case letters, white space, others."""
    inside = F.length(F.array_join("words", ""))
    other = F.length(_without("rest", r"\p{Lu}+"))
    return [(inside - F.length("rest")).alias("lower"), (F.length("rest") - other).alias("upper"),
            (F.length("text") - inside).alias("space"), other.alias("other")]


CLASSES = ("lower", "upper", "space", "other")


def class_shares() -> Column:
    total = F.greatest(sum((F.col(c) for c in CLASSES[1:]), F.col(CLASSES[0])), F.lit(1))
    return F.array(*[(F.col(c) / total).cast("double") for c in CLASSES])


def text_counts(docs: DataFrame) -> DataFrame:
    """The counts that the rules use, for each row of ``doc_id``, ``lang``, ``text``.

    Repeated words are those in windows of eight words that occur twice or more in the
    text, the first included. Windows are compared by 64-bit hashes, made in three steps
    from pairs; only texts with an equal pair of windows sort them."""
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    hashed = _spelled(docs).select(
        "doc_id", "lang", "words", F.size("words").cast("long").alias("n_words"), *class_counts(),
        F.length(_without("rest", SYMBOLS)).alias("plain"), F.length("rest").alias("all"),
        F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("w1"))
    for step in (1, 2, 4):
        shifted = F.slice(f"w{step}", step + 1, F.size(f"w{step}") + 1)
        hashed = hashed.withColumn(f"w{2 * step}", F.zip_with(f"w{step}", shifted, lambda a, b: F.xxhash64(a, b))).drop(f"w{step}")
    windows = hashed.withColumn("windows", F.slice("w8", 1, F.greatest(F.size("w8") - (WINDOW - 1), F.lit(0)))).drop("w8")
    ordered = windows.withColumn("ordered", F.when(F.size("windows") > F.size(F.array_distinct("windows")), F.array_sort(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, other: F.coalesce(x["h"] == F.get("ordered", other)["h"], F.lit(False))
    starts = ordered.withColumn("starts", F.array_sort(F.transform(
        F.filter("ordered", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])))
    covered = F.aggregate(F.transform("starts", lambda s, k: F.least(F.lit(WINDOW), F.coalesce(
        F.get("starts", k + 1) - s, F.lit(WINDOW)))), F.lit(0), lambda a, x: a + x)
    return starts.select("doc_id", "lang", "words", "n_words", *CLASSES,
                         (F.col("lower") + F.col("upper") + F.col("other")).cast("long").alias("word_chars"),
                         (F.col("all") - F.col("plain")).cast("long").alias("n_symbols"), "n_dup_lines",
                         F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def language_references(docs: DataFrame, common_words: int = 24) -> DataFrame:
    """One row per language, and one with null for all together: its most common words,
    their shares of all words, and the shares of the character classes.

    All texts count, so a small language has a reference of its own however large the
    others are. Common words come from a frequent-items sketch of fixed size per language,
    so no table of words is shuffled. Without any text there is no reference."""
    spelled = _spelled(docs)
    both = F.explode(F.array_distinct(F.array(F.col("lang"), F.lit(None).cast("string"))))
    sums = [F.sum(c).alias(c) for c in ("n", *CLASSES)]
    classes = (spelled.select("lang", F.size("words").cast("long").alias("n"), *class_counts()).groupBy("lang").agg(*sums)
               .select(both.alias("lang"), "n", *CLASSES).groupBy("lang").agg(*sums).select("lang", "n", class_shares().alias("class_shares")))
    top = (spelled.select("lang", F.explode("words").alias("word"))
           .groupBy("lang").agg(F.expr("approx_top_k_accumulate(word, 10000)").alias("sketch"))
           .select(both.alias("of"), "sketch").groupBy("of").agg(F.expr("approx_top_k_combine(sketch, 10000)").alias("sketch"))
           .select("of", F.expr(f"approx_top_k_estimate(sketch, {int(common_words)})").alias("top")))
    return (classes.join(top, F.col("lang").eqNullSafe(F.col("of")))
            .select("lang", "class_shares", F.col("top.item").alias("common"),
                    F.transform("top", lambda t: t["count"] / F.greatest("n", F.lit(1))).alias("word_shares")))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares; what they lack to 1 is
    one more share."""
    def term(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    total = lambda x: F.aggregate(x, F.lit(0.0), lambda s, v: s + v)
    rest = [F.greatest(1 - total(x), F.lit(0.0)) for x in (p, q)]
    pairs = F.zip_with(p, q, lambda a, b: term(a, b) + term(b, a))
    return F.sqrt(F.greatest((total(pairs) + term(*rest) + term(*reversed(rest))) / 2, F.lit(0.0)))


def quality_rules(docs: DataFrame, references: DataFrame, max_class_distance: float = 0.2,
                  max_word_distance: float = 0.36, judged_words: int = 50) -> DataFrame:
    """Counts, distances and verdict of each row of ``docs``.

    A text fails the base rules with fewer than 20 words or more than 30 % repeated
    words. Otherwise it is kept if both distances are small; below ``judged_words`` words
    only the character classes count, with half as much room again, as shares say little there. A language
    without a reference, null too, is compared with all languages together. ``references``
    has one small row per language. Null texts
    count as empty."""
    references = references.collect()
    if not references:
        references = [Row(lang=None, class_shares=[], common=[], word_shares=[])]
    listed = sorted({w for r in references for w in r["common"]})
    named = docs.sparkSession.createDataFrame(
        [(r["lang"], r["class_shares"], r["common"], r["word_shares"]) for r in references],
        "reference string, expected_classes array<double>, common array<string>, word_shares array<double>")
    languages = [r["lang"] for r in references if r["lang"] is not None]
    found = text_counts(docs.select("doc_id", "lang", "text")).join(
        F.broadcast(named), F.when(F.col("lang").isin(languages), F.col("lang")).eqNullSafe(F.col("reference")))
    # Common words are counted in one string, each between two marks, by what its removal saves.
    # The inner array binds that string, so that it is made once and not for each word.
    marked = F.array_join(F.filter("words", lambda w: w.isin(listed)), "\n\t")
    shares = F.transform(F.array(F.concat(F.lit("\t"), marked, F.lit("\n"))), lambda seen: F.transform("common", lambda c: (
        F.length(seen) - F.length(F.replace(seen, F.concat(F.lit("\t"), c, F.lit("\n")), F.lit(""))))
        / (F.length(c) + 2) / F.greatest("n_words", F.lit(1))))[0]
    judged = (found.withColumn("class_distance", js_distance(class_shares(), F.col("expected_classes")))
              .withColumn("shares", shares)
              .withColumn("word_distance", F.when(F.col("n_words") >= judged_words, js_distance(F.col("shares"), F.col("word_shares"))))
              .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))))
    room = F.when(F.col("n_words") >= judged_words, max_class_distance).otherwise(1.5 * max_class_distance)
    like = (F.col("class_distance") <= room) & (F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & like).alias("kept"), "class_distance", "word_distance")


def quality_rules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality verdict of every document against its language's reference."""
    docs = read_documents(spark, source_dir)
    return quality_rules(docs, language_references(docs))

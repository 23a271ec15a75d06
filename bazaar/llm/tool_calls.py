"""Link tool calls with their results and write them as canonical JSON.

Calls and results meet in a hash join on conversation and identifier. A call may name
earlier calls whose results it uses; calls are ordered so that these come first. Arguments
are checked against the schemas of the tools. All of it runs in DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.common import broadcast_small, stored


def _levels_in_one_pass(callers: DataFrame) -> DataFrame:
    """Levels of all calls of a conversation, found in one row.

    ``callers`` has ``conv_id``, ``call_id`` and ``uses``. Round r gives level r to the calls
    whose last dependency got its level in the round before, until a round places none."""
    together = callers.groupBy("conv_id").agg(F.collect_list(F.struct("call_id", "uses")).alias("calls"))
    ids = F.transform("calls", lambda c: c["call_id"])
    # Places of the used calls among those that use something themselves; 0 stands for all others.
    places = F.transform("calls", lambda c: F.transform(c["uses"], lambda u: F.array_position("ids", u).cast("int")))
    level_of = lambda levels, place: F.when(place == 0, 0).otherwise(F.get(levels, place - 1))

    def place_next(levels: Column, round_: Column) -> Column:
        step = F.transform("places", lambda own, i: F.coalesce(F.get(levels, i), F.when(
            F.forall(own, lambda p: level_of(levels, p).isNotNull()), round_)))
        ended = (round_ > 1) & ~F.coalesce(F.array_contains(levels, round_ - 1), F.lit(False))
        return F.when(ended, levels).otherwise(step)

    unknown = F.transform("ids", lambda _: F.lit(None).cast("int"))
    levels = F.aggregate(F.sequence(F.lit(1), F.size("ids")), unknown, place_next)
    return (together.withColumn("ids", ids).withColumn("places", places).withColumn("levels", levels)
            .select("conv_id", F.inline(F.arrays_zip("ids", "levels"))).toDF("conv_id", "call_id", "level"))


def call_levels(calls: DataFrame, most_at_once: int = 2_000) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level`` of the calls that the order of turns puts wrong.

    Where calls only use earlier ones, the order by ``turn`` and ``call_id`` already has each
    call behind those it uses. In the other conversations a call's level is one more than the
    highest of those it uses; calls that use nothing are at level 0 and aren't listed. Uses of
    unknown calls don't count. Calls in a cycle, or behind one, get a null level.

    A conversation of up to ``most_at_once`` uses is ordered in one pass. Longer ones stay
    spread over the tasks and take a round of joins per level."""
    key = ["conv_id", "call_id"]
    place = F.struct("turn", "call_id")
    used = calls.select("conv_id", F.col("call_id").alias("use"), place.alias("used_place"))
    edges = stored(calls.select(*key, place.alias("place"), F.explode("uses").alias("use")).distinct()
                   .join(used, ["conv_id", "use"]).select(*key, "use", (F.col("used_place") >= F.col("place")).alias("late")))
    tangled = stored(edges.groupBy("conv_id").agg(F.max("late").alias("late"), F.count(F.lit(1)).alias("total"))
                     .filter("late").select("conv_id", (F.col("total") > most_at_once).alias("long")))
    short = edges.join(broadcast_small(tangled.filter("NOT long")), "conv_id", "left_semi")
    levels = _levels_in_one_pass(short.groupBy(*key).agg(F.collect_list("use").alias("uses")))
    long = tangled.filter("long")
    return levels if long.isEmpty() else levels.unionByName(_levels_by_rounds(edges.join(long, "conv_id", "left_semi").drop("late")))


def _levels_by_rounds(edges: DataFrame) -> DataFrame:
    """Levels of calls from rows (``conv_id``, ``call_id``, ``use``), one job per level."""
    key = ["conv_id", "call_id"]
    waiting = stored(edges)
    levels, level, left = waiting.select(*key, F.lit(0).alias("level")).limit(0), 0, waiting.count()
    while left:
        level += 1
        callers = waiting.select(*key).distinct()
        still = stored(waiting.join(callers.withColumnRenamed("call_id", "use"), ["conv_id", "use"], "left_semi"))
        before, left = left, still.count()
        if left == before:
            return levels.unionByName(callers.withColumn("level", F.lit(None).cast("int")))
        levels = levels.unionByName(stored(callers.join(still, key, "left_anti").withColumn("level", F.lit(level))))
        waiting = still
    return levels


def _fits(value: Column, kind: Column) -> Column:
    """Whether a JSON value's type is the one that a schema names."""
    found = F.schema_of_variant(value)
    return (F.when(kind == "string", found == "STRING").when(kind == "boolean", found == "BOOLEAN")
            .when(kind == "integer", found == "BIGINT").when(kind == "number", found.rlike("^(BIGINT|DOUBLE|DECIMAL)"))
            .when(kind == "array", found.startswith("ARRAY")).when(kind == "object", found.startswith("OBJECT"))
            .otherwise(F.lit(False)))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call: ``conv_id``, ``call_id``, ``level``, ``valid``, ``problems`` and ``json``.

    ``calls`` has ``conv_id``, ``call_id``, ``turn``, ``tool``, ``arguments`` (JSON text) and
    ``uses`` (identifiers); ``results`` has ``conv_id``, ``call_id``, ``content``; ``schemas``
    has one row per ``tool`` with ``fields``, an array of ``name``, ``type``, ``required``.
    Within a conversation, ``level``, ``turn`` and ``call_id`` put calls in order.

    ``problems`` lists ``cycle``, ``no result``, ``unknown tool``, ``bad JSON``, and missing,
    mistyped or unknown arguments by name. If an identifier repeats, the first call by turn
    and the smallest result count; if a tool repeats, its smallest schema. Calls without an identifier or conversation are left out;
    results without a call link with nothing. In ``json``, keys are sorted and there is no
    white space."""
    key = ["conv_id", "call_id"]
    row = F.struct("turn", "tool", "arguments", "uses")
    unique = stored(calls.filter("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*key)
                    .agg(F.min(row).alias("call")).select(*key, "call.*"))
    answers = results.groupBy(*key).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    known = broadcast_small(stored(schemas.groupBy("tool").agg(F.min("fields").alias("fields"))))
    levels = call_levels(unique).withColumn("late", F.lit(True))
    linked = (unique.join(levels, key, "left").join(answers, key, "left").join(known, "tool", "left")
              .withColumn("level", F.when(F.col("late"), F.col("level")).otherwise(0))
              .withColumn("parsed", F.try_parse_json("arguments"))
              .withColumn("given", F.from_json("arguments", "map<string, variant>")))
    is_object = F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False))
    names = F.coalesce(F.map_keys("given"), F.array().cast("array<string>"))
    fields = F.coalesce("fields", F.array().cast("array<struct<name: string, type: string, required: boolean>>"))
    missing = F.transform(F.filter(fields, lambda f: f["required"] & ~F.array_contains(names, f["name"])),
                          lambda f: F.concat(F.lit("missing "), f["name"]))
    mistyped = F.transform(F.filter(fields, lambda f: F.array_contains(names, f["name"]) & ~F.coalesce(
        _fits(F.try_element_at("given", f["name"]), f["type"]), F.lit(False))), lambda f: F.concat(F.lit("mistyped "), f["name"]))
    unknown = F.transform(F.array_except(names, F.transform(fields, lambda f: f["name"])), lambda n: F.concat(F.lit("unknown "), n))
    has_schema = F.col("fields").isNotNull()
    nothing = F.array().cast("array<string>")
    problems = F.concat(
        F.array_compact(F.array(F.when(F.col("level").isNull(), "cycle"), F.when(F.col("answered").isNull(), "no result"),
                                F.when(~has_schema, "unknown tool"), F.when(~is_object, "bad JSON"))),
        F.when(has_schema & is_object, F.array_sort(F.concat(missing, mistyped, unknown))).otherwise(nothing))
    text = F.to_json(F.struct(F.when(is_object, F.col("parsed")).alias("arguments"), "call_id", F.col("content").alias("result"), "tool"))
    return (linked.withColumn("problems", problems)
            .select(*key, "turn", "level", (F.size("problems") == 0).alias("valid"), "problems", text.alias("json")))

"""Sequences of steps that shoppers often take within a visit, and how often they buy.

A visit becomes a string with one letter per event. Equal strings are counted once with
their number of visits. Paths then grow step by step: each row holds a path, what is left
of the visit behind its earliest occurrence, and how many visits that stands for. Rows of
paths that too few visits contain are left out before the next step, since a longer path
never occurs in more visits.

Long visits, such as those of bots, are put together from hours. Before they meet, each
hour drops the events that no path of the wanted length needs, so no task holds all events
of a visit."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from bazaar.functions import norm_id
from bazaar.operators.entities import distinct_events
from bazaar.sources.raw import RawTables

#: Letters for steps start here; strings up to this length aren't shortened.
FIRST_LETTER, SHORT = 0x100, 40


def needed_letters(visit: str, most: int) -> str:
    """``visit`` without the letters that no path of up to ``most`` steps needs.

    A path can always take the earliest letters that fit. A letter's depth is the length of
    the shortest path that then ends on it; deeper letters than ``most`` are never taken."""
    reached = dict.fromkeys(visit, 0)  # Least depth since the last time each letter occurred.
    kept = []
    for letter in visit:
        depth = reached[letter] + 1
        if depth <= most:
            kept.append(letter)
        reached = {other: min(least, depth) for other, least in reached.items()}
        reached[letter] = depth
    return "".join(kept)


def shortened(visits: Column, most: int) -> Column:
    """``visits`` with the same paths of up to ``most`` steps."""
    @pandas_udf("string")
    def shorten(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text if len(text) <= SHORT else needed_letters(text, most))

    return shorten(visits)


def visit_strings(events: DataFrame, max_steps: int) -> DataFrame:
    """``session_id`` and ``visit`` of each session from its events (``letter``, ``timestamp``,
    ``interaction_id``)."""
    in_order = lambda at, value: F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(*at, value))), lambda e: e[value]), "")
    hours = (events.groupBy("session_id", F.date_trunc("hour", F.col("timestamp")).alias("hour"))
             .agg(in_order(["timestamp", "interaction_id"], "letter").alias("part")).withColumn("part", shortened(F.col("part"), max_steps)))
    return hours.groupBy("session_id").agg(in_order(["hour"], "part").alias("visit")).withColumn("visit", shortened(F.col("visit"), max_steps))


def purchase_paths(interactions: DataFrame, purchases: DataFrame, min_share: float = 0.05, max_steps: int = 8) -> DataFrame:
    """Paths of 1 to ``max_steps`` steps that at least ``min_share`` of all sessions contain.

    A session contains a path if its steps occur in that order, with any others between.
    Returns ``path``, ``steps``, ``sessions``, ``purchased_sessions`` (those with an order
    line) and ``purchase_rate``."""
    events = (distinct_events(interactions).filter("session_id IS NOT NULL AND timestamp IS NOT NULL AND interaction_type IS NOT NULL")
              .select("interaction_id", norm_id("session_id").alias("session_id"), "timestamp", F.lower(F.trim("interaction_type")).alias("step")))
    per_step = events.select("session_id", "step").distinct()
    least = math.ceil(Decimal(str(min_share)) * per_step.select("session_id").distinct().count())
    # Few steps can be frequent: a session counts for as many as it has different ones.
    steps = [r["step"] for r in per_step.groupBy("step").count().filter(F.col("count") >= max(1, least)).orderBy("step").collect()]
    letters = interactions.sparkSession.createDataFrame([(s, chr(FIRST_LETTER + i)) for i, s in enumerate(steps)], "step string, letter string")
    bought = purchases.filter("session_id IS NOT NULL").select(norm_id("session_id").alias("session_id"), F.lit(1).alias("bought")).distinct()
    rows = (visit_strings(events.join(F.broadcast(letters), "step"), max_steps).join(bought, "session_id", "left")
            .groupBy(F.lit("").alias("path"), F.col("visit").alias("rest"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count("bought").alias("purchased")))
    found = []
    for _ in range(max_steps):
        rows = (rows.select("*", F.explode(F.array_distinct(F.split("rest", ""))).alias("letter")).filter("letter != ''")
                .groupBy(F.concat("path", "letter").alias("path"), F.expr("substr(rest, instr(rest, letter) + 1)").alias("rest"))
                .agg(F.sum("sessions").alias("sessions"), F.sum("purchased").alias("purchased")).checkpoint())
        frequent = (rows.groupBy("path").agg(F.sum("sessions").alias("sessions"), F.sum("purchased").alias("purchased_sessions"))
                    .filter(F.col("sessions") >= max(1, least)).checkpoint())
        found.append(frequent)
        if frequent.isEmpty():
            break
        rows = rows.join(frequent.select("path"), "path", "left_semi")
    names = F.array(*[F.lit(s) for s in steps]).cast("array<string>")
    spelled = F.transform(F.filter(F.split("path", ""), lambda x: x != ""), lambda x: F.get(names, F.ascii(x) - FIRST_LETTER))
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole.select(F.array_join(spelled, " > ").alias("path"), F.length("path").alias("steps"), "sessions", "purchased_sessions",
                        (F.col("purchased_sessions") / F.col("sessions")).alias("purchase_rate"))


def purchase_paths_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return purchase_paths(raw("interaction_info", "interaction_id", "session_id", "interaction_type", "timestamp"), raw("purchase_info", "session_id"))

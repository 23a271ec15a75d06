"""Made-up tool calls, with the faults that a log of an assistant can have."""

import json
import random

import pytest

from bazaar.llm import tool_calls
from bazaar.llm.tool_calls import link_tool_calls

CALLS = "conv_id long, call_id string, turn long, tool string, arguments string, uses array<string>"
SCHEMAS = [("add", [("a", "integer", True), ("note", "string", False)])]


def test_links_order_and_problems(spark):
    calls = [(1, "c", 0, "add", '{"note": "x",  "a": 1}', ["b"]), (1, "b", 1, "add", '{"a": "1"}', ["a", "gone"]),
             (1, "a", 2, "add", '{"a": 2, "z": 0}', []), (1, "d", 3, "add", '{"note": null}', ["e"]), (1, "e", 4, "add", "{oops", ["d"]),
             (2, "a", 0, "none", '{}', None), (2, "a", 5, "add", '{"a": 1}', []), (2, None, 6, "add", '{}', []), (2, "f", None, None, None, None),
             (3, "a", 0, "add", '{"a": 1}', []), (3, "b", 1, "add", '{"a": 1}', ["a"]), (4, "s", 0, "add", '{"a": 1}', ["s"])]
    results = [(1, "a", "two"), (1, "b", None), (1, "c", "one"), (1, "e", "x"), (2, "a", "r"), (9, "q", "lost"), (3, "a", "1"), (3, "b", "1"), (4, "s", "1")]
    got = {(r.conv_id, r.call_id): r for r in link_tool_calls(
        spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        spark.createDataFrame(SCHEMAS, "tool string, fields array<struct<name: string, type: string, required: boolean>>")).collect()}
    assert {k: (r.level, r.problems) for k, r in got.items()} == {
        (1, "a"): (0, ["unknown z"]), (1, "b"): (1, ["mistyped a"]), (1, "c"): (2, []),
        (1, "d"): (None, ["cycle", "no result", "missing a", "mistyped note"]), (1, "e"): (None, ["cycle", "bad JSON"]),
        (2, "a"): (0, ["unknown tool"]), (2, "f"): (0, ["no result", "unknown tool", "bad JSON"]),
        (3, "a"): (0, []), (3, "b"): (0, []), (4, "s"): (None, ["cycle"])}
    assert got[1, "c"].json == '{"arguments":{"a":1,"note":"x"},"call_id":"c","result":"one","tool":"add"}'
    assert json.loads(got[1, "a"].json)["result"] == "two"


@pytest.mark.parametrize("most_at_once", [2_000, 0])
def test_random_uses_come_first(spark, monkeypatch, most_at_once):
    plain = tool_calls.call_levels
    monkeypatch.setattr(tool_calls, "call_levels", lambda calls: plain(calls, most_at_once))
    rng = random.Random(5)
    names = [f"c{i}" for i in range(30)]
    calls = [(conv, name, rng.randrange(30), "add", '{"a": 1}', rng.sample(names[:i], min(i, 2))) for conv in range(6)
             for i, name in enumerate(names)]
    rows = link_tool_calls(
        spark.createDataFrame(calls, CALLS), spark.createDataFrame([], "conv_id long, call_id string, content string"),
        spark.createDataFrame(SCHEMAS, "tool string, fields array<struct<name: string, type: string, required: boolean>>")).collect()
    place = {(r.conv_id, r.call_id): (r.level, r.turn, r.call_id) for r in rows}
    assert len(place) == len(calls)
    assert all(place[conv, use] < place[conv, name] for conv, name, *_, uses in calls for use in uses)
    levels = {}
    for conv, name, *_, uses in calls:
        levels[conv, name] = 1 + max(levels[conv, use] for use in uses) if uses else 0
    assert {k: v[0] for k, v in place.items()} == levels

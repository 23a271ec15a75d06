"""Paths within visits against all subsequences of small made-up sessions."""

import datetime as dt
import itertools
import random

from bazaar.plans.paths import needed_letters, purchase_paths


def contained(steps, most):
    return {c for n in range(1, most + 1) for c in itertools.combinations(steps, n)}


def test_paths_match_all_subsequences(spark):
    pick, start = random.Random(3), dt.datetime(2025, 1, 1, 9, 58)
    kinds = ["view", "click", "add_to_cart", "share"]
    visits = {f"s{i}": [pick.choice(kinds[:pick.randint(1, 4)]) for _ in range(pick.randint(1, 8))] for i in range(40)}
    visits["bot"] = ["view", "click"] * 60 + ["add_to_cart"]
    events = [(f"{s}-{k:03}", s.upper() if k % 2 else s, f" {step.title()} ", start + dt.timedelta(seconds=20 * (k // 2)))
              for s, steps in visits.items() for k, step in enumerate(steps)]
    events += events[:5] + [("x", None, "view", start), ("y", "s1", None, start), ("z", "s1", "view", None)]
    bought = {s for s in visits if pick.random() < 0.4} | {"bot"}
    got = purchase_paths(spark.createDataFrame(events, "interaction_id string, session_id string, interaction_type string, timestamp timestamp_ntz"),
                         spark.createDataFrame([(s,) for s in bought] * 2 + [(None,)], "session_id string"), 0.1, 3).collect()
    want = {}
    for s, steps in visits.items():
        for path in contained(steps, 3):
            seen = want.setdefault(path, [0, 0])
            seen[0] += 1
            seen[1] += s in bought
    want = {" > ".join(p): (len(p), n, b, b / n) for p, (n, b) in want.items() if n >= 0.1 * len(visits)}
    assert {r.path: (r.steps, r.sessions, r.purchased_sessions, r.purchase_rate) for r in got} == want and len(got) == len(want)


def test_shortened_visits_keep_their_paths():
    pick = random.Random(5)
    for _ in range(200):
        visit = "".join(pick.choice("abc"[:pick.randint(1, 3)]) for _ in range(pick.randint(0, 16)))
        assert contained(needed_letters(visit, 3), 3) == contained(visit, 3)
    assert len(needed_letters("ab" * 10_000 + "c", 8)) < 40

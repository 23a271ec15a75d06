"""The approximate clickstream jobs stay inside their stated error bounds, checked
against exact answers computed with DuckDB."""

import math

import pytest

from bazaar.plans import clickstream as CS
from tests.conftest import data_dir, duck

TYPES = ("view", "click", "add_to_cart", "remove_from_cart", "add_to_wishlist", "remove_from_wishlist")


def _exact_quantile(values, q):
    """Smallest value with at least q * n values at or below it."""
    n = len(values)
    idx = max(0, math.ceil(q * n) - 1)
    return values[min(idx, n - 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dwell_quantiles_within_one_percent_rank(spark, folder):
    src = data_dir(folder)
    rows = duck(src).execute("""
        SELECT DISTINCT upper(interaction_id), lower(rtrim(interaction_type, ' ')), dwell_time_ms
        FROM interaction_info WHERE dwell_time_ms >= 0""").fetchall()
    by_type = {}
    for _, t, d in rows:
        if t in TYPES:
            by_type.setdefault(t, []).append(d)
    got = {r.interaction_type: r for r in CS.dwell_time_quantiles_job(spark, src).collect()}
    assert set(got) == set(by_type)
    for t, values in by_type.items():
        values.sort()
        assert got[t].events == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = _exact_quantile(values, q - 0.01), _exact_quantile(values, q + 0.01)
            assert lo <= got[t][col] <= hi, (t, col)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_actives_within_five_percent(spark, folder):
    src = data_dir(folder)
    exact = {d: (e, u) for d, e, u in duck(src).execute("""
        WITH ev AS (SELECT DISTINCT upper(interaction_id) AS iid, upper(user_id) AS u, "timestamp" AS ts
                    FROM interaction_info WHERE "timestamp" IS NOT NULL)
        SELECT CAST(ts AS DATE), count(*), count(DISTINCT u) FROM ev GROUP BY 1""").fetchall()}
    got = {r.day: r for r in CS.approx_daily_active_users_job(spark, src).collect()}
    assert set(got) == set(exact)
    for day, (events, users) in exact.items():
        assert got[day].events == events
        assert abs(got[day].approx_users - users) <= 0.05 * users


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_products_follow_the_inclusion_rule(spark, folder):
    src = data_dir(folder)
    counts = dict(duck(src).execute("""
        WITH ev AS (SELECT DISTINCT upper(interaction_id) AS iid, upper(product_id) AS p
                    FROM interaction_info WHERE product_id IS NOT NULL)
        SELECT p, count(*) FROM ev GROUP BY p""").fetchall())
    n = sum(counts.values())
    got = {r.product_id: r for r in CS.approx_heavy_products_job(spark, src).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    for p, r in got.items():
        assert counts[p] >= 0.009 * n
        assert abs(r.approx_events - counts[p]) <= 0.001 * n
        assert r.approx_share == pytest.approx(r.approx_events / n)

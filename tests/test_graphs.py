from collections import defaultdict

import numpy as np
import pytest

from bazaar.plans import baskets as BK
from bazaar.plans import clickstream as CS
from tests.conftest import assert_same_rows, data_dir, duck


def test_basket_pairs_match_sql(spark):
    src = data_dir("sf0.01")
    assert_same_rows(BK.basket_pairs(spark.read.parquet(f"{src}/purchase_info.parquet")), BK.BASKET_PAIRS_SQL, src)


def test_basket_pairs_with_min_orders_one(spark):
    src = data_dir("odd")
    purchases = spark.read.parquet(f"{src}/purchase_info.parquet")
    got = {(r.product_a, r.product_b): r.orders for r in BK.basket_pairs(purchases, min_orders=1).collect()}
    sql = BK.BASKET_PAIRS_SQL.replace("HAVING count(*) >= 2", "")
    want = {(r[0], r[1]): r[2] for r in duck(src).execute(sql).fetchall()}
    assert got == want


def _components_brute_force(src):
    rows = duck(src).execute("SELECT DISTINCT upper(order_id), upper(product_id) FROM purchase_info "
                             "WHERE order_id IS NOT NULL AND product_id IS NOT NULL").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_order = defaultdict(list)
    for o, p in rows:
        by_order[o].append(p)
        find(p)
    for products in by_order.values():
        for p in products[1:]:
            ra, rb = find(products[0]), find(p)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for p in parent:
        groups[find(p)].append(p)
    return {p: (min(g), len(g)) for g in groups.values() for p in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_co_purchase_components_match_union_find(spark, folder):
    src = data_dir(folder)
    got = {r.product_id: (r.component_id, r.component_size) for r in BK.co_purchase_components_job(spark, src).collect()}
    assert got == _components_brute_force(src)


TRANSITIONS_SQL = """
WITH e AS (SELECT DISTINCT upper(interaction_id) AS iid, upper(session_id) AS s, upper(product_id) AS p, "timestamp" AS ts
           FROM interaction_info WHERE session_id IS NOT NULL AND product_id IS NOT NULL AND "timestamp" IS NOT NULL),
o AS (SELECT p, lag(p) OVER (PARTITION BY s ORDER BY ts, iid) AS prev FROM e)
SELECT prev, p FROM o WHERE prev IS NOT NULL AND prev <> p
"""


def test_transition_rank_matches_dense_power_iteration(spark):
    src = data_dir("sf0.01")
    con = duck(src)
    nodes = sorted(r[0] for r in con.execute(
        "SELECT DISTINCT upper(product_id) FROM interaction_info WHERE session_id IS NOT NULL "
        "AND product_id IS NOT NULL AND \"timestamp\" IS NOT NULL").fetchall())
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in con.execute(TRANSITIONS_SQL).fetchall():
        w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {row.product_id: row for row in CS.product_transition_rank_job(spark, src).collect()}
    assert set(got) == set(nodes)
    assert sum(row.rank for row in got.values()) == pytest.approx(1.0, rel=1e-6)
    for p, i in idx.items():
        assert got[p].rank == pytest.approx(r[i], rel=1e-3)
        assert got[p].out_transitions == int(w[i].sum())


def test_transitions_split_a_session_across_chunks(spark):
    src = data_dir("sf0.001")
    inter = spark.read.parquet(f"{src}/interaction_info.parquet")
    one = {(r.src, r.dst): r.weight for r in CS.product_transitions(inter, chunk_seconds=10**9).collect()}
    many = {(r.src, r.dst): r.weight for r in CS.product_transitions(inter, chunk_seconds=600).collect()}
    assert one == many


def test_components_of_a_long_path_and_isolated_nodes(spark):
    from pyspark.sql import functions as F

    from bazaar.operators.graph import connected_components

    # Made-up graph: a 300-node path (diameter 300) plus two nodes without edges.
    n = 300
    edges = spark.range(n - 1).select(F.format_string("n%04d", F.col("id") + 1).alias("a"),
                                      F.format_string("n%04d", F.col("id")).alias("b"))
    nodes = spark.range(n + 2).select(F.format_string("n%04d", F.col("id")).alias("node"))
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert len(got) == n + 2
    assert {got[f"n{i:04d}"] for i in range(n)} == {"n0000"}
    assert got[f"n{n:04d}"] == f"n{n:04d}" and got[f"n{n + 1:04d}"] == f"n{n + 1:04d}"


def test_components_join_children_with_two_parents(spark):
    from bazaar.operators.graph import connected_components

    edges = spark.createDataFrame([(1, 4), (3, 4), (3, 5), (2, 5)], "a long, b long")
    nodes = spark.range(1, 7).withColumnRenamed("id", "node")
    got = sorted(tuple(r) for r in connected_components(nodes, edges).collect())
    assert got == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (6, 6)]


def test_unfinished_ranks_raise(spark):
    from bazaar.operators.graph import pagerank

    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 1), (3, 1, 2), (3, 2, 1)], "src long, dst long, weight long")
    nodes = spark.range(1, 4).withColumnRenamed("id", "node")
    with pytest.raises(RuntimeError):
        pagerank(nodes, edges, max_iter=2)


def test_ranks_do_not_pass_through_the_driver(spark, monkeypatch):
    from bazaar.operators import graph

    plans, keep = [], graph._keep
    monkeypatch.setattr(graph, "_keep", lambda df, i: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(df, i))
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("c", "a", 2), ("c", "b", 1)], "src string, dst string, weight long")
    ranks = graph.pagerank(spark.createDataFrame([("a",), ("b",), ("c",)], "node string"), edges).collect()
    assert sum(r["rank"] for r in ranks) == pytest.approx(1) and {r["node"] for r in ranks} == {"a", "b", "c"}
    assert plans and not any("Broadcast" in plan for plan in plans)

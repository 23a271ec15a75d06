import random

import pandas as pd
from pyspark.sql import functions as F

from bazaar.operators.entities import distinct_events, resolve_accounts
from bazaar.operators.ranking import top_k_per_group


def test_salted_top_k_equals_exact_ranking_with_a_hot_group(spark):
    rng = random.Random(5)
    # Made-up rows: group "hot" holds most of them, values repeat so the tie-break matters.
    rows = [("hot" if i % 3 else f"g{i % 7}", f"id{i:05d}", rng.randint(0, 20)) for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, id string, v int")
    got = top_k_per_group(df, ["grp"], [F.col("v").desc(), F.col("id")], "id", 5, buckets=16)
    got = sorted((r.grp, r.rank, r.id) for r in got.collect())
    pdf = pd.DataFrame(rows, columns=["grp", "id", "v"]).sort_values(["grp", "v", "id"], ascending=[True, False, True])
    pdf["rank"] = pdf.groupby("grp").cumcount() + 1
    want = sorted((g, int(r), i) for g, i, r in pdf[pdf["rank"] <= 5][["grp", "id", "rank"]].itertuples(index=False))
    assert got == want


def test_accounts_with_differing_rows_lose_their_attributes(spark):
    # Made-up accounts: A repeats exactly (in two cases), B was exported twice with different tiers.
    rows = [("a1", 30, "Gold"), ("A1", 30, "Gold"), ("b1", 40, "Gold"), ("b1", 40, "Silver")]
    users = spark.createDataFrame(rows, "user_id string, age int, loyalty_tier string")
    for c in ("gender", "country", "city", "income_level", "preferred_category"):
        users = users.withColumn(c, F.lit(None).cast("string"))
    users = users.withColumn("signup_date", F.lit(None).cast("date"))
    got = {r.user_id: (r.consistent, r.age, r.loyalty_tier) for r in resolve_accounts(users).collect()}
    assert got == {"A1": (True, 30, "Gold"), "B1": (False, None, None)}


def test_distinct_events_keeps_one_row_per_id(spark):
    # Made-up events: one re-delivered in lower case.
    rows = [("e1", "view"), ("E1", "view"), ("e2", "click")]
    df = spark.createDataFrame(rows, "interaction_id string, interaction_type string")
    assert sorted(r.interaction_id for r in distinct_events(df).collect()) == ["E1", "E2"]

import datetime as dt
from bazaar.sources.bronze import bronze_accepted, read_bronze, read_quarantine
from bazaar.sources.storage import read_batches
from tests.conftest import  duck

FUNNEL_HOURLY_SQL = """
WITH e AS (SELECT DISTINCT upper(interaction_id) AS iid, upper(session_id) AS sid,
                  lower(rtrim(interaction_type, ' ')) AS stage, "timestamp" AS ts FROM interaction_info
           WHERE "timestamp" IS NOT NULL)
SELECT date_trunc('hour', ts) AS hour, stage, count(*) AS events, count(DISTINCT sid) AS sessions
FROM e WHERE stage IN ('view', 'click', 'add_to_cart') GROUP BY 1, 2
"""

REVENUE_DAILY_SQL = """
SELECT order_date, coalesce(sum(total_amount), 0) AS revenue, count(*) AS lines,
       count(DISTINCT upper(order_id)) AS orders
FROM purchase_info WHERE order_date IS NOT NULL GROUP BY 1
"""

CART_SESSIONS_SQL = """
WITH c AS (SELECT DISTINCT upper(interaction_id) AS iid, upper(session_id) AS sid, "timestamp" AS ts
           FROM interaction_info
           WHERE lower(rtrim(interaction_type, ' ')) = 'add_to_cart' AND session_id IS NOT NULL)
SELECT sid AS session_id, count(*) AS cart_events, min(ts) AS first_cart_time,
       sid IN (SELECT upper(session_id) FROM purchase_info WHERE session_id IS NOT NULL) AS purchased
FROM c GROUP BY sid
"""


def test_a_replayed_batch_counts_once(spark, scratch_dir):
    from pyspark.sql import types as T

    folder = f"{scratch_dir}/sink"
    # Made-up partials: batch 0 was written twice (a replay after a crash), batch 1 once.
    rows = spark.createDataFrame([("a", 1)], "k string, n bigint")
    rows.write.parquet(f"{folder}/data/batch=0/attempt=20260101T000000000000-aaaa")
    rows.write.parquet(f"{folder}/data/batch=0/attempt=20260101T000001000000-bbbb")
    rows.write.parquet(f"{folder}/data/batch=1/attempt=20260101T000002000000-cccc")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("batch", T.LongType())])
    assert read_batches(spark, folder, schema).count() == 2

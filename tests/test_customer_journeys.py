"""Attribution, account profiles, repurchase times, review terms and demand forecasts."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.plans import attribution, customers, forecast, profiles, reviews
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (attribution.channel_attribution_job, attribution.CHANNEL_ATTRIBUTION_SQL),
    (profiles.customer_360_job, profiles.CUSTOMER_360_SQL),
    (customers.time_to_next_purchase_job, customers.TIME_TO_NEXT_PURCHASE_SQL),
    (reviews.review_term_ratings_job, reviews.REVIEW_TERM_RATINGS_SQL)])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_terms_of_any_script_count_once_per_review(spark):
    # Made-up reviews; a term is a run of letters, so digits and marks part words.
    rows = [(5, "Sehr GUT", "gut gut2gut"), (1, None, "плохо 不好 a1b"), (3, "", None), (None, "gut", "gut")]
    got = {r.term: r for r in reviews.review_term_ratings(spark.createDataFrame(rows, "rating short, title string, review_text string"), 1).collect()}
    assert set(got) == {"sehr", "gut", "плохо", "不好", "a", "b"}
    assert (got["gut"].reviews, got["gut"].mean_with, got["gut"].mean_without) == (1, 5.0, 2.0)


def test_forecasts_beat_the_floor(spark):
    rows = forecast.category_demand_forecast_job(spark, data_dir("sf0.1")).collect()
    weeks = {}
    for r in rows:
        weeks.setdefault(r.category, []).append(r)
    assert all(len(own) == 16 and all(r.forecast_units >= 0 for r in own) for own in weeks.values())
    assert all((r.actual_units is None) == (r.kind == "forecast") for r in rows)
    raw = spark.read.parquet(f"{data_dir('sf0.1')}/purchase_info.parquet")
    products = spark.read.parquet(f"{data_dir('sf0.1')}/product_info.parquet")
    before = {r.category: r.mean for r in forecast.weekly_demand(raw, products).filter("week BETWEEN 8 AND 15").groupBy("category")
              .agg((F.sum("units") / 8).alias("mean")).collect()}
    backtest = [r for r in rows if r.kind == "backtest"]
    assert max(r.week_start for r in backtest) == raw.agg(F.max("order_date")).first()[0] - dt.timedelta(days=6)
    plain = sum(abs(r.actual_units - before.get(r.category, 0)) for r in backtest)
    assert sum(abs(r.actual_units - r.forecast_units) for r in backtest) <= 1.1 * plain


def test_damped_trend_follows_a_level():
    assert np.allclose(forecast.forecast_units(np.full(60, 7.0)), 7.0)
    assert forecast.forecast_units(np.zeros(0)).tolist() == [0.0] * 8
    assert (forecast.forecast_units(np.maximum(0, 50.0 - np.arange(80))) >= 0).all()

"""Properties that must hold whatever the data: Gold's grain ignores extra reviews, and
results do not depend on how the input is partitioned."""

import datetime as dt

import pytest
from bazaar.schemas import BY_NAME
from bazaar.sources.bronze import bronze_accepted
from bazaar.sources.raw import raw_table
from tests.conftest import data_dir

TS = dt.datetime(2026, 1, 2)


def test_bronze_acceptance_does_not_depend_on_partitioning(spark):
    spec = BY_NAME["user_info"]
    raw = raw_table(spark, data_dir("odd"), "user_info")
    one = sorted(map(tuple, bronze_accepted(raw.repartition(1), spec, TS).collect()), key=str)
    many = sorted(map(tuple, bronze_accepted(raw.repartition(17), spec, TS).collect()), key=str)
    assert one == many

import pytest

from bazaar.plans import segments
from tests.conftest import assert_same_rows, data_dir

CASES = [(segments.customer_value_by_segment_job, segments.CUSTOMER_VALUE_BY_SEGMENT_SQL),
         (segments.funnel_by_segment_job, segments.FUNNEL_BY_SEGMENT_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, data_dir(folder)), sql, data_dir(folder))

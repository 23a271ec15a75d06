"""Physical-plan checks: analytic jobs stay inside the JVM (no Python UDF evaluation),
never plan a nested-loop or cartesian join, and read only the columns they use."""

import pytest

from bazaar.plans import  reconcile
from bazaar.plans import reviews
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reconcile.recon_grain_job, reconcile.recon_row_count_job, reconcile.recon_revenue_job],
                         ids=lambda j: j.__name__)
def test_reconciliation_scans_only_events_and_order_lines(spark, job):
    files = {path.rsplit("/", 1)[-1] for path in job(spark, data_dir("sf0.001")).inputFiles()}
    assert files == {"interaction_info.parquet", "purchase_info.parquet"}

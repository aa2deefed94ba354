"""Plan checks: no Python runs per row anywhere, scans read only the columns a report
needs, and dimension joins of the reports are broadcast."""

import io
from contextlib import redirect_stdout

import pytest

from shelfmark.plans import dashboards, olap, pivots, reports
from shelfmark.plans.common import Warehouse
from shelfmark.plans.feed_jobs import digital_fact_rows_job, loan_fact_rows_job
from shelfmark.plans.runs import ANALYTICAL_REPORTS, OLAP_REPORTS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return Warehouse.read(spark, f"{data_dir}/sf0.01")


@pytest.mark.parametrize("name", sorted({**ANALYTICAL_REPORTS, **OLAP_REPORTS, **pivots.PIVOT_REPORTS}))
def test_reports_stay_in_the_jvm(wh, name):
    fn = {**ANALYTICAL_REPORTS, **OLAP_REPORTS, **pivots.PIVOT_REPORTS}[name]
    plan = _plan(fn(wh))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SortMergeJoin" not in plan  # every dimension here is small enough to broadcast


def test_load_plans_stay_in_the_jvm(spark, data_dir):
    for job in (loan_fact_rows_job, digital_fact_rows_job):
        plan = _plan(job(spark, f"{data_dir}/sf0.01"))
        assert not any(node in plan for node in PYTHON_NODES)


def test_fact_scan_is_pruned(wh):
    plan = _plan(reports.total_books(wh))
    assert "ReadSchema: struct<purpose:string>" in plan
    plan = _plan(olap.dice_digital_year(wh))
    assert "GreaterThanOrEqual(date_key,20240101)" in plan and "LessThanOrEqual(date_key,20241231)" in plan
    plan = _plan(dashboards.executive_dashboard(wh.fact))
    assert "ReadSchema: struct<room_key:string,quantity:bigint,purpose:string>" in plan


def test_fact_is_aggregated_before_joining_students(wh):
    plan = _plan(reports.top_students(wh))
    # The partial aggregate over the fact comes before the join with the students.
    tree = plan.split("\n\n")[0]
    assert tree.index("BroadcastHashJoin") < tree.rindex("HashAggregate")

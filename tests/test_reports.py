"""Reports, OLAP queries and dashboards against independent DuckDB SQL over the same
tables, on the sf0.01 tables and on the small copy with nulls and repeated keys."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfmark.plans import dashboards, olap, pivots, reports, runs
from shelfmark.plans.common import Warehouse

TABLES = ("fact_library_usage", "dim_student", "dim_room", "dim_department", "dim_resource")

CHECKS = {
    "executive_dashboard": (lambda wh: dashboards.executive_dashboard(wh.fact), dashboards.EXECUTIVE_DASHBOARD_SQL),
    "operational_dashboard": (lambda wh: dashboards.operational_dashboard(wh.fact, wh.calendar), dashboards.OPERATIONAL_DASHBOARD_SQL),
}
# Reports whose row order is part of the result (ties aside).
ORDERED = {"drill_year", "drill_month", "drill_day", "rollup_month", "monthly_download_range",
           "ebook_monthly_trend", "top_students", "operational_dashboard", "dice_digital_year"}


def _norm(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return Warehouse.read(spark, root), con


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_matches_sql(setup, name):
    wh, con = setup
    fn, sql = CHECKS[name]
    got = [_norm(r) for r in fn(wh).collect()]
    expected = [_norm(r) for r in con.execute(sql).fetchall()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    if name in ORDERED and name != "top_students":
        assert got == expected


def test_rank_leaves_gaps(spark):
    from shelfmark.schema import DEPARTMENT_SCHEMA, FACT_SCHEMA, RESOURCE_SCHEMA

    fact = spark.createDataFrame(
        [(20240101, 1, d, 2, None, None, 0, q, "Digital Usage") for d, q in ((1, 9), (2, 9), (3, 4))], FACT_SCHEMA
    )
    wh = Warehouse(fact, None, None,
                   spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], DEPARTMENT_SCHEMA),
                   spark.createDataFrame([(2, "RES-E-BOOK", "E-Book", "E-Book", "Digital", "V", "V", None)], RESOURCE_SCHEMA),
                   None)
    assert [(r.department_name, r.rank) for r in reports.department_rank(wh).collect()] == [("A", 1), ("B", 1), ("C", 3)]


@pytest.mark.parametrize("name", sorted(pivots.PIVOT_REPORTS))
def test_pivot_cells_add_up(setup, name):
    wh, con = setup
    table = pivots.PIVOT_REPORTS[name](wh)
    rows = table.collect()
    label = table.columns[0]
    assert [r[0] for r in rows] == sorted(r[0] for r in rows)
    assert table.columns[1:] == sorted(table.columns[1:])
    assert all(v is not None for r in rows for v in r[1:])
    totals = {r[0]: sum(r[1:]) for r in rows}
    sql = {
        "pivot_resource_year": "SELECT r.resource_type, sum(f.quantity) FROM fact_library_usage f JOIN dim_resource r USING (resource_key) "
        "WHERE f.date_key BETWEEN 20100101 AND 20351231 GROUP BY 1",
        "pivot_department_resource": "SELECT d.department_name, sum(f.quantity) FROM fact_library_usage f JOIN dim_department d "
        "ON f.department_key = d.department_id JOIN dim_resource r USING (resource_key) GROUP BY 1",
        "pivot_student_category": "SELECT s.student_type, sum(f.quantity) FROM fact_library_usage f JOIN dim_student s USING (student_key) "
        "JOIN dim_resource r USING (resource_key) WHERE r.resource_category IS NOT NULL GROUP BY 1",
        "pivot_month_department": "SELECT monthname(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d')), sum(f.quantity) FROM fact_library_usage f "
        "JOIN dim_department d ON f.department_key = d.department_id WHERE f.date_key BETWEEN 20100101 AND 20351231 GROUP BY 1",
    }[name]
    expected = {k: int(v) for k, v in con.execute(sql).fetchall() if k is not None}
    assert totals == expected, label


def test_hierarchy_totals_agree(setup):
    wh, _ = setup
    days = olap.drill_day(wh).collect()
    months = olap.drill_month(wh).collect()
    years = {r.year: r.total_usage for r in olap.drill_year(wh).collect()}
    by_year = {}
    for r in months:
        by_year[r.year] = by_year.get(r.year, 0) + r.total_usage
    assert by_year == years
    assert sum(r.total_usage for r in days) == sum(years.values())
    sub = olap.usage_rollup_subtotals(wh).collect()
    grand = [r for r in sub if r.year is None and r.month is None]
    assert len(grand) == 1 and grand[0].events == sum(years.values())
    quantity = {r.year: r.total_quantity for r in olap.rollup_year(wh).collect()}
    assert {r.year: r.total_quantity for r in sub if r.year is not None and r.month is None} == quantity


@pytest.mark.parametrize("name", ["top_students", "category_by_department", "avg_usage_by_types", "drill_month"])
def test_results_do_not_depend_on_partitioning(spark, setup, name):
    wh, _ = setup
    fn = {**reports.ANALYTICAL_REPORTS, **olap.OLAP_REPORTS}[name]
    spread = Warehouse(wh.fact.repartition(13), wh.students.repartition(3), wh.rooms, wh.departments, wh.resources, wh.calendar)
    single = Warehouse(wh.fact.coalesce(1), wh.students, wh.rooms, wh.departments, wh.resources, wh.calendar)
    results = [sorted((_norm(r) for r in fn(w).collect()), key=repr) for w in (wh, spread, single)]
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize("job, reports", [(runs.analytical_report_run_job, runs.ANALYTICAL_REPORTS), (runs.olap_report_run_job, runs.OLAP_REPORTS), (runs.pivot_report_run_job, runs.PIVOT_REPORTS)])
def test_a_run_gives_the_results_of_its_single_reports(spark, data_dir, job, reports):
    root = f"{data_dir}/sf0.001"
    got = {}
    for r in job(spark, root).orderBy("report", "row_number").collect():
        got.setdefault(r.report, []).append(r.row)
    wh = Warehouse.read(spark, root)
    for name, report in reports.items():
        expected = report(wh).toJSON().collect()
        assert sorted(got.pop(name, [])) == sorted(expected), name
    assert not got

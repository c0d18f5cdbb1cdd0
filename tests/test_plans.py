"""Physical-plan properties: no Python in the plan, pushdown and pruning reach
the scan, and nested-loop joins appear only where no equality exists."""

from __future__ import annotations

import contextlib
import io

import pytest

from tessera.plans import catalogue, sales, staff, stock
from tessera.plans.common import WithCurrentSales
from tests.compare import spark_rows
from tests.test_jobs_vs_sql import CASES

NESTED_LOOP_JOBS = {"makes_and_dealers_apart", "jobs_by_building"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [c[0] for c in CASES], ids=[c[0].__name__ for c in CASES])
def test_no_python_and_no_stray_nested_loops(spark, base, job):
    plan = plan_text(job(spark, base))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan
    if job.__name__ not in NESTED_LOOP_JOBS:
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_filter_and_projection_reach_the_scan(spark, base):
    plan = plan_text(staff.well_paid(spark, base))
    assert "PushedFilters: [IsNotNull(salary), GreaterThanOrEqual(salary,60000" in plan
    assert "ReadSchema: struct<employee_id:bigint,salary:decimal(8,2)>" in plan
    plan = plan_text(catalogue.models_with_trim(spark, base))
    assert "In(modelo, [gtd,tdi])" in plan
    plan = plan_text(stock.stock_in_range(spark, base))
    assert "GreaterThanOrEqual(cantidad,10)" in plan and "LessThanOrEqual(cantidad,18)" in plan


def test_current_sales_reads_only_needed_columns(spark, base):
    plan = plan_text(sales.buyers_by_purchase_count(spark, base))
    assert "ReadSchema: struct<venta_id:bigint,dni:string,registrado:timestamp_ntz>" in plan


def test_quantifiers_use_scalar_subqueries_not_joins(spark, base):
    plan = plan_text(staff.paid_above_all_in_department(spark, base))
    assert "Subquery" in plan and "Join" not in plan


@pytest.mark.parametrize("job", [sales.sales_by_dealer_year, sales.buyers_of_both_colours, sales.dearest_sales, sales.late_recorded_sales, stock.stock_turnover])
def test_jobs_start_from_a_snapshot_of_current_sales(spark, base, job):
    folder = WithCurrentSales(base, sales.current_sales_snapshot(spark, base))
    assert spark_rows(job(spark, folder)) == spark_rows(job(spark, base))


def test_a_snapshot_spares_the_reduction_of_the_feed(spark, base):
    plan = plan_text(sales.sales_with_buyer(spark, WithCurrentSales(base, sales.current_sales_snapshot(spark, base))))
    assert "ventas.parquet" not in plan and "Aggregate" not in plan
    assert "ReadSchema: struct<venta_id:bigint,dni:string" in plan

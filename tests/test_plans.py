"""Physical plans: no Cartesian products, no unbounded global windows, Python only in folds."""

import contextlib
import importlib
import inspect
import io
import re

import pytest

MODULES = ["star_queries", "quality_queries", "report_queries", "sales_queries",
           "analytics_queries"]
# Queries that write or load tables as part of running; their plans are checked elsewhere.
SKIP = {"write_fact_partitioned", "describe_model", "export_activity_cube", "store_star_schema",
        "store_activity_cube", "refresh_stored_cube", "run_checked_append_orders", "load_model",
        "run_guarded_sales", "fact_of", "cube_of", "guarded", "unchecked"}
PYTHON_NODES = ("MapInPandas", "FlatMapGroupsInPandas", "ArrowEvalPython", "BatchEvalPython",
                "FlatMapGroupsInPandasWithState", "PythonUDF")


def _queries():
    for module_name in MODULES:
        module = importlib.import_module(f"orderlake.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in SKIP:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if names[:2] == ["spark", "base_dir"] and not extra_required:
                yield name, fn


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[-1]


@pytest.mark.parametrize("name,fn", list(_queries()), ids=lambda v: v if isinstance(v, str) else "")
def test_plan_shape(spark, small_dir, name, fn):
    plan = _plan(fn(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line) and re.search(r"\], \[\], \[", line):
            assert "_bucket" in line, f"unpartitioned window over data: {line.strip()[:160]}"
    assert not any(node in plan for node in PYTHON_NODES), name


def test_fact_scans_prune_columns_and_push_filters(spark, small_dir):
    from orderlake.plans import star_queries
    plan = _plan(star_queries.busiest_months(spark, small_dir))
    header_scan = [ln for ln in plan.splitlines() if "order_headers.parquet" in ln][0]
    assert "requireddate" not in header_scan and "freight" not in header_scan
    assert "PushedFilters: [IsNotNull(orderid)]" in header_scan
    assert "TakeOrderedAndProject" in plan


def test_basket_queries_need_no_order_versions(spark, small_dir):
    from orderlake.plans import analytics_queries, report_queries, star_queries
    for query in (report_queries.frequent_product_pairs, report_queries.basket_size_distribution,
                  star_queries.price_band_lines, analytics_queries.approx_top_products,
                  analytics_queries.approx_quantity_percentiles):
        assert "Window" not in query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()

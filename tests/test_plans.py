"""Plan shape of the batch jobs: what the optimizer must (not) produce."""

import inspect

import pytest

from changeflow.plans import batch
from tests.conftest import tables

JOBS = [
    name
    for name, fn in inspect.getmembers(batch, inspect.isfunction)
    if fn.__module__ == batch.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables"]
    and inspect.signature(fn).return_annotation in ("DataFrame", batch.DataFrame)
    and name not in ("order_log", "customer_log")
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udfs_and_no_pairwise_joins(spark, name):
    plan = plan_of(getattr(batch, name)(spark, tables("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_window_expansion_adds_no_shuffle_after_routing(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(batch.sliding_totals_1h(spark, tables("sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = plan.splitlines()
    expand = next(i for i, line in enumerate(lines) if "explode(sequence(at#" in line)
    # Above the local expansion (towards the root) there is no exchange.
    assert not any("Exchange" in line for line in lines[:expand])
    # Panes, routing, and the scan spread: three exchanges in all.
    assert plan.count("Exchange hashpartitioning") == 3


def test_mirror_reduces_by_hash_aggregate(spark):
    plan = plan_of(batch.order_table_mirror(spark, tables("sf0.01")))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


@pytest.mark.parametrize("name", ["compact_order_log", "compact_customer_log"])
def test_compaction_sorts_no_payload(spark, name):
    plan = plan_of(getattr(batch, name)(spark, tables("sf0.01")))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan.replace("SortMerge", "Sort")

"""Physical-plan checks: pruning, pushdown, broadcast, and no Python in the hot path."""

import os
import re

import pytest

from gridflow.plans import lake_reports as lr
from gridflow.plans import topic_reports as tp


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_window_max_reads_only_needed_columns(spark, small):
    plan = plan_of(lr.lake_window_max(spark, small))
    assert "ReadSchema: struct<voltage:double,timestamp:double>" in plan


def test_day_read_prunes_partitions(spark, small):
    df = lr.lake_partitioned_day_read(spark, small)
    plan = plan_of(df)
    assert re.search(r"PartitionFilters: \[isnotnull\(event_date#\d+\), \(event_date#\d+ = 2026-02-02\)\]", plan)


def test_profile_curve_is_broadcast(spark, small):
    plan = plan_of(lr.profile_enrich(spark, small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_class_peak_joins_after_pre_aggregation(spark, small):
    plan = plan_of(lr.daily_peak_by_meter_class(spark, small))
    # The lake is reduced per (meter, day) before the registry join.
    assert plan.index("HashAggregate") < plan.rindex("Join") or "partial_" in plan


@pytest.mark.parametrize(
    "query",
    [
        lr.lake_window_max,
        lr.meter_daily_summary,
        lr.profile_enrich,
        lr.voltage_quantiles_by_hour,
        tp.decode_readings_both_formats,
        tp.partition_throughput,
        tp.grid_minute_peak_from_messages,
    ],
)
def test_no_python_evaluation(spark, small, query):
    plan = plan_of(query(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan

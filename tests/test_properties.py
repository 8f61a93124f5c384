"""Properties of the jobs and plans that no single SQL statement states.

* Repeating or reordering input rows changes no table.
* Rebuilding several days in one job equals rebuilding them one at a time,
  and rebuilding a day leaves the other stored days as they were.
* The plans stay in the JVM, push the tap filters into the scans and prune
  stored days to their partitions.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from tapcube import schemas
from tapcube.operators import reports
from tapcube.operators import taps as tap_ops
from tapcube.plans import jobs
from tapcube.plans import queries as q
from tapcube.sources.inputs import load_inputs
from tests.conftest import data_dir, rows_of_spark

DAY_TABLES = [schemas.UNIFIED_TABLE, *schemas.REPORT_TABLES]


def _plan(df) -> str:
    """The executed plan as text; the test session writes scan filters out in full."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_and_reordered_inputs_change_nothing(spark):
    inputs = load_inputs(spark, data_dir("odd"))
    shaken = inputs.with_taps(
        inputs.bus_taps.unionByName(inputs.bus_taps).repartition(5, F.rand(7)),
        inputs.station_taps.unionByName(inputs.station_taps.sample(0.5, seed=3)).repartition(3, "uuid"),
    )
    base = tap_ops.unified_taps(inputs)
    again = tap_ops.unified_taps(shaken)
    assert rows_of_spark(again) == rows_of_spark(base)
    for build in reports.REPORT_BUILDERS.values():
        assert rows_of_spark(build(again)) == rows_of_spark(build(base))


def test_multi_day_rebuild_equals_day_by_day(spark):
    inputs = load_inputs(spark, data_dir("sf0.001"))
    last = tap_ops.latest_service_day(inputs)
    days = [last - dt.timedelta(days=i) for i in (4, 2, 1)]
    together = q.new_warehouse(spark)
    jobs.rebuild_days(together, inputs, days)
    apart = q.new_warehouse(spark)
    for day in days:
        jobs.rebuild_days(apart, inputs, [day])
    for table in DAY_TABLES:
        assert rows_of_spark(together.read_days(table)) == rows_of_spark(apart.read_days(table)), table


def test_rebuilding_a_day_keeps_the_other_days(spark):
    inputs = load_inputs(spark, data_dir("sf0.001"))
    last = tap_ops.latest_service_day(inputs)
    kept, rebuilt = last - dt.timedelta(days=3), last
    warehouse = q.new_warehouse(spark)
    jobs.rebuild_days(warehouse, inputs, [kept, rebuilt])
    before = {t: rows_of_spark(warehouse.read_days(t, [kept])) for t in DAY_TABLES}
    # The second run sees only the rebuilt day's station taps, so that day changes.
    fewer = inputs.with_taps(inputs.bus_taps.limit(0), inputs.station_taps)
    jobs.rebuild_days(warehouse, fewer, [rebuilt])
    for table in DAY_TABLES:
        assert rows_of_spark(warehouse.read_days(table, [kept])) == before[table], table
    stored = warehouse.read_days(schemas.UNIFIED_TABLE, [rebuilt])
    assert rows_of_spark(stored) == rows_of_spark(
        tap_ops.unified_taps(fewer, [rebuilt]).select(*stored.columns)
    )


def test_plans_stay_in_the_jvm_and_prune(spark):
    path = data_dir("sf0.001")
    inputs = load_inputs(spark, path)
    day = tap_ops.latest_service_day(inputs)
    report = reports.report_by_route(tap_ops.unified_taps(inputs, [day]))
    report.collect()
    plan = _plan(report)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "BroadcastHashJoin" in plan
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    tap_scans = [f for f in pushed if "EqualTo(status_var,S)" in f]
    assert tap_scans, pushed
    for filters in tap_scans:
        assert f"GreaterThanOrEqual(waktu_transaksi,{day.isoformat()}T00:00)" in filters
        assert f"LessThan(waktu_transaksi,{(day + dt.timedelta(days=1)).isoformat()}T00:00)" in filters

    warehouse = q.new_warehouse(spark)
    jobs.rebuild_days(warehouse, inputs, [day - dt.timedelta(days=1), day])
    stored = warehouse.read_days(schemas.UNIFIED_TABLE, [day])
    stored.collect()
    plan = _plan(stored)
    assert "PartitionFilters: [isnotnull(waktu_transaksi" in plan
    assert f" = {day.isoformat()})]" in plan
    assert "InMemoryFileIndex(1 paths)" in plan

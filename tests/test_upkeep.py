"""Taking in delivered files and keeping stored tables right, on small inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapcube import schemas
from tapcube.operators import taps as tap_ops
from tapcube.operators.reports import REPORT_BUILDERS
from tapcube.plans import jobs
from tapcube.plans.queries import new_warehouse
from tapcube.sources.inputs import load_inputs
from tests.conftest import data_dir, rows_of_spark


def _write_csv(df, path):
    df.select(*reversed(df.columns)).write.options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, timestampNTZFormat="yyyy-MM-dd HH:mm:ss"
    ).csv(path)


def _newest(warehouse, table):
    return {day: folders[-1] for day, folders in warehouse._day_folders(table).items()}


def test_building_days_moves_each_tap_once(spark, monkeypatch):
    monkeypatch.setattr(tap_ops, "TASK_TAPS", 100)
    inputs = load_inputs(spark, data_dir("sf0.001"))
    inputs = inputs.with_taps(inputs.bus_taps.unionByName(inputs.bus_taps), inputs.station_taps)
    counts = tap_ops.successful_taps_by_day(inputs)
    built = tap_ops.unified_days(inputs, counts)
    moves = [line for line in built._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert sum("_task" in line for line in moves) == 1 and not any("uuid" in line for line in moves)
    by_task = built.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct(schemas.DAY_COLUMN).alias("days")).collect()
    assert {r.days for r in by_task} == {1} and len(by_task) > len(counts)
    assert rows_of_spark(built) == rows_of_spark(tap_ops.unified_taps(inputs))


def test_stored_files_are_compressed_well(spark):
    inputs, warehouse = load_inputs(spark, data_dir("sf0.001")), new_warehouse(spark)
    jobs.load_staging(warehouse, inputs)
    jobs.backfill(warehouse, inputs, None)
    for table in (schemas.BUS_TAPS_TABLE, schemas.UNIFIED_TABLE, schemas.ROUTE_TABLE):
        files = warehouse.files.data_files(warehouse.folder(table))
        assert files and all(name.endswith(".zstd.parquet") for name in files)

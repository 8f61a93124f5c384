"""The streaming unified-tap job against the batch job on the same taps."""

from __future__ import annotations

from pyspark.sql import functions as F

from tapcube import schemas
from tapcube.operators import reports
from tapcube.operators import taps as tap_ops
from tapcube.plans import queries as q
from tapcube.plans.locations import new_run_dir
from tapcube.sources.inputs import load_inputs
from tapcube.streaming import stage_tap_stream, unified_tap_stream
from tests.conftest import data_dir, rows_of_spark


def _land(taps, folder, parts):
    """Write taps as ``parts`` files split by uuid, so every day spans several files."""
    bucket = F.abs(F.xxhash64("uuid")) % parts
    for i in range(parts):
        taps.where(bucket == i).coalesce(1).write.mode("append").parquet(folder)


def test_stream_matches_batch_and_survives_restart(spark):
    path = data_dir("sf0.001")
    inputs = load_inputs(spark, path)
    run = new_run_dir(spark, "stream-test")
    bus_dir, station_dir, checkpoint = f"{run}/bus", f"{run}/station", f"{run}/checkpoint"
    warehouse = q.new_warehouse(spark)

    def run_stream():
        query = unified_tap_stream(
            spark, bus_dir, station_dir, inputs, warehouse, checkpoint, max_files_per_trigger=1
        )
        query.awaitTermination()
        assert query.exception() is None

    _land(inputs.bus_taps, bus_dir, 3)
    _land(inputs.station_taps, station_dir, 3)
    run_stream()
    # A restart with nothing new, then the same taps landing again as new files.
    run_stream()
    _land(inputs.bus_taps, bus_dir, 2)
    run_stream()

    unified = tap_ops.unified_taps(inputs)
    stored = warehouse.read_days(schemas.UNIFIED_TABLE)
    assert rows_of_spark(stored) == rows_of_spark(unified.select(*stored.columns))
    stored_routes = warehouse.read_days(schemas.ROUTE_TABLE)
    want_routes = reports.report_by_route(unified)
    assert rows_of_spark(stored_routes) == rows_of_spark(want_routes.select(*stored_routes.columns))


def test_streamed_taps_join_the_staged_table_once(spark):
    taps = load_inputs(spark, data_dir("sf0.001")).station_taps
    run, warehouse, table = new_run_dir(spark, "stage-test"), q.new_warehouse(spark), schemas.STATION_TAPS_TABLE
    first = F.abs(F.xxhash64("uuid")) % 3 == 0
    warehouse.replace_table(taps.where(first), table)  # a batch load came before
    for start in (1, 2):  # stopped and started again
        taps.where(F.abs(F.xxhash64("uuid")) % 3 == start).repartition(2).write.mode("append").parquet(f"{run}/landing")
        stage_tap_stream(spark, f"{run}/landing", schemas.STATION_SOURCE, warehouse, f"{run}/checkpoint", 1).awaitTermination()
    assert rows_of_spark(warehouse.read_table(table)) == rows_of_spark(taps)
    # a batch that stopped before it was noted down is replayed under its number
    warehouse.append_once(taps.limit(10), table, "replayed")
    version = warehouse._versions(table)[-1]
    warehouse.files.remove_own(f"{version}/_appended-replayed")
    for _ in range(2):
        warehouse.append_once(taps.limit(10), table, "replayed")
    assert warehouse.read_table(table).count() == taps.count() + 10

"""Named queries over an input folder holding the five Parquet inputs.

Each function takes a SparkSession and the input folder and returns a
DataFrame; parameters have defaults so that every query can run on its own.

* A one-day query defaults to the latest service day with a successful tap.
* A job that writes tables defaults to a fresh warehouse and export folder
  under the session's checkpoint folder, and returns its job summary.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tapcube import schemas
from tapcube.operators import quality, reports, ridership
from tapcube.operators import taps as tap_ops
from tapcube.plans import jobs
from tapcube.plans.locations import new_run_dir, run_prefix
from tapcube.sources.export import export_report_days, read_exported_lines
from tapcube.sources.inputs import TapInputs, load_inputs, read_raw
from tapcube.sources.warehouse import Warehouse, table_row_counts

DateLike = dt.date | str | None


def as_date(value: DateLike) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _day(inputs: TapInputs, day: DateLike) -> dt.date:
    return as_date(day) or tap_ops.latest_service_day(inputs)


def new_warehouse(spark: SparkSession, warehouse_dir: str | None = None) -> Warehouse:
    """A warehouse at ``warehouse_dir``, or a fresh one for this run."""
    if warehouse_dir is not None:
        return Warehouse(spark, warehouse_dir)
    root = new_run_dir(spark, "warehouse")
    return Warehouse(spark, root, prefix=run_prefix(root))


def _out_dir(warehouse: Warehouse, out_dir: str | None) -> str:
    return out_dir or f"{warehouse.root}/exports"


# -- staging -------------------------------------------------------------
def stage_route_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_inputs(spark, input_dir).routes


def stage_bus_assignments(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_inputs(spark, input_dir).assignments


def stage_shelter_corridors(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_inputs(spark, input_dir).shelters


def stage_bus_taps(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_inputs(spark, input_dir).bus_taps


def stage_station_taps(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_inputs(spark, input_dir).station_taps


def load_staging(spark: SparkSession, input_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Replace the five staged tables; (table_name, row_count) per table."""
    warehouse = new_warehouse(spark, warehouse_dir)
    jobs.load_staging(warehouse, load_inputs(spark, input_dir))
    return table_row_counts(warehouse, jobs.STAGED_TABLES)


# -- unified taps ----------------------------------------------------------
def unified_taps_day(spark: SparkSession, input_dir: str, day: DateLike = None) -> DataFrame:
    inputs = load_inputs(spark, input_dir)
    return tap_ops.unified_taps(inputs, [_day(inputs, day)])


def unified_taps_all_days(spark: SparkSession, input_dir: str) -> DataFrame:
    return tap_ops.unified_taps(load_inputs(spark, input_dir))


def bus_channel_day(spark: SparkSession, input_dir: str, day: DateLike = None) -> DataFrame:
    inputs = load_inputs(spark, input_dir)
    return tap_ops.bus_channel_day(inputs, _day(inputs, day))


def station_channel_day(spark: SparkSession, input_dir: str, day: DateLike = None) -> DataFrame:
    inputs = load_inputs(spark, input_dir)
    return tap_ops.station_channel_day(inputs, _day(inputs, day))


# -- reports ---------------------------------------------------------------
def report_by_card_type_day(spark: SparkSession, input_dir: str, day: DateLike = None) -> DataFrame:
    return reports.report_by_card_type(unified_taps_day(spark, input_dir, day))


def report_by_route_day(spark: SparkSession, input_dir: str, day: DateLike = None) -> DataFrame:
    return reports.report_by_route(unified_taps_day(spark, input_dir, day))


def report_by_fare_day(spark: SparkSession, input_dir: str, day: DateLike = None) -> DataFrame:
    return reports.report_by_fare(unified_taps_day(spark, input_dir, day))


def report_by_card_type_all_days(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.report_by_card_type(unified_taps_all_days(spark, input_dir))


def report_by_route_all_days(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.report_by_route(unified_taps_all_days(spark, input_dir))


def report_by_fare_all_days(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.report_by_fare(unified_taps_all_days(spark, input_dir))


def approx_card_type_report_all_days(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.report_by_card_type(unified_taps_all_days(spark, input_dir), approx=True)


def approx_route_report_all_days(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.report_by_route(unified_taps_all_days(spark, input_dir), approx=True)


def approx_fare_report_all_days(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.report_by_fare(unified_taps_all_days(spark, input_dir), approx=True)


def report_totals_reconcile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per-day fare totals of the unified table and of each report.

    The unified rows are checkpointed once to the shared checkpoint folder and
    all four totals are computed from that copy.
    """
    new_run_dir(spark)  # makes sure a checkpoint folder is set
    unified = unified_taps_all_days(spark, input_dir).checkpoint(eager=True)
    return reports.report_totals_reconcile(unified)


# -- data quality ------------------------------------------------------------
def normalize_body_numbers(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs = load_inputs(spark, input_dir)
    return quality.normalize_body_numbers(inputs.assignments, inputs.bus_taps)


def body_number_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.body_number_collisions(load_inputs(spark, input_dir).assignments)


def multi_route_buses(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.multi_route_buses(load_inputs(spark, input_dir).assignments)


def multi_corridor_stations(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.multi_corridor_stations(read_raw(spark, input_dir, "shelter_corridors"))


def unknown_route_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs = load_inputs(spark, input_dir)
    return quality.unknown_route_codes(inputs.routes, inputs.assignments, inputs.shelters)


def unknown_station_names(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs = load_inputs(spark, input_dir)
    return quality.unknown_station_names(inputs.shelters, inputs.station_taps)


def tap_status_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs = load_inputs(spark, input_dir)
    return quality.tap_status_counts(inputs.bus_taps, inputs.station_taps)


def duplicate_taps_removed(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.duplicate_taps_removed(load_inputs(spark, input_dir))


def unmatched_taps_by_day(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.unmatched_taps_by_day(unified_taps_all_days(spark, input_dir))


# -- ridership ------------------------------------------------------------------
def riders_by_station_day(spark: SparkSession, input_dir: str, day: DateLike = None) -> DataFrame:
    """Taps, riders and fares per station and direction on one service day."""
    inputs = load_inputs(spark, input_dir)
    taps = ridership.merged_taps(inputs, [_day(inputs, day)], [schemas.STATION_SOURCE])
    return ridership.riders_by_station(taps)


def riders_by_bus_day(spark: SparkSession, input_dir: str, day: DateLike = None) -> DataFrame:
    """Taps, riders and fares per normalised body number and direction on one day."""
    inputs = load_inputs(spark, input_dir)
    taps = ridership.merged_taps(inputs, [_day(inputs, day)], [schemas.BUS_SOURCE])
    return ridership.riders_by_bus(taps)


def riders_by_route_hour_day(spark: SparkSession, input_dir: str, day: DateLike = None) -> DataFrame:
    """Taps, riders and fares per route, hour of the day and direction on one day."""
    inputs = load_inputs(spark, input_dir)
    return ridership.riders_by_route_hour(ridership.hourly_route_taps(inputs, [_day(inputs, day)]))


def free_rides_by_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Free taps and their share of all taps, per day and channel."""
    return ridership.free_rides_by_day(ridership.merged_taps(load_inputs(spark, input_dir)))


def card_days_by_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cards, card-days and days per card for each card type, over every day."""
    return ridership.card_days_by_type(ridership.merged_taps(load_inputs(spark, input_dir)))


def transfer_riders_by_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Riders per day on each channel and on both, over every day."""
    return ridership.transfers_by_day(ridership.merged_taps(load_inputs(spark, input_dir)))


def route_report_week_over_week(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each day's route report rows beside the same weekday one week earlier."""
    report = reports.report_by_route(unified_taps_all_days(spark, input_dir))
    return ridership.week_over_week(report, reports.ROUTE_KEYS)


# -- jobs that write -----------------------------------------------------------
def daily_fare_cube_run(
    spark: SparkSession,
    input_dir: str,
    run_date: DateLike = None,
    warehouse_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """The daily job for ``run_date`` (default: the day after the latest tap day)."""
    run_date = as_date(run_date)
    if run_date is None:
        run_date = tap_ops.latest_service_day(load_inputs(spark, input_dir)) + dt.timedelta(days=1)
    warehouse = new_warehouse(spark, warehouse_dir)
    inputs = load_inputs(spark, input_dir)
    return jobs.run_daily(warehouse, inputs, run_date, _out_dir(warehouse, out_dir))


def trailing_week(inputs: TapInputs) -> list[dt.date]:
    """The seven service days ending with the latest; late taps arrive within them."""
    last = tap_ops.latest_service_day(inputs)
    return [last - dt.timedelta(days=i) for i in range(6, -1, -1)]


def reprocess_days(
    spark: SparkSession,
    input_dir: str,
    days: Iterable[DateLike] | None = None,
    warehouse_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild chosen days (default: the trailing week) in all four tables."""
    inputs = load_inputs(spark, input_dir)
    chosen = [as_date(d) for d in days] if days is not None else trailing_week(inputs)
    warehouse = new_warehouse(spark, warehouse_dir)
    return jobs.reprocess_days(warehouse, inputs, chosen, _out_dir(warehouse, out_dir))


def backfill_daily_runs(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild every service day of the input in one job."""
    warehouse = new_warehouse(spark, warehouse_dir)
    return jobs.backfill(warehouse, load_inputs(spark, input_dir), _out_dir(warehouse, out_dir))


def export_daily_reports(
    spark: SparkSession,
    input_dir: str,
    day: DateLike = None,
    warehouse_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build one day's reports, export them, and return the files' lines."""
    inputs = load_inputs(spark, input_dir)
    service_day = _day(inputs, day)
    warehouse = new_warehouse(spark, warehouse_dir)
    target = _out_dir(warehouse, out_dir)
    jobs.rebuild_days(warehouse, inputs, [service_day], out_dir=None)
    written = []
    for table in schemas.REPORT_TABLES:
        written += export_report_days(warehouse.read_days(table, [service_day]), table, target)
    return read_exported_lines(spark, written)

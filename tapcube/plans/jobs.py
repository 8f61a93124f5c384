"""Jobs that write the warehouse.

* ``load_staging``  - replace the five staged input tables.
* ``rebuild_days``  - replace chosen days of the unified table and the three
  reports, then export each non-empty report day.  Every other job is this
  one with a different set of days.
* ``run_daily``     - the daily entry point: stage the inputs, rebuild the day
  before the run date.
* ``reprocess_days``- rebuild chosen days after late or corrected input.
* ``backfill``      - rebuild every day from the first to the last tap.

Each table's days are replaced on their own (see ``Warehouse.replace_days``):
a failed job leaves each table with its old or its new rows for a day, never
a mix, and running a job again simply repeats the replacement, so a restart
needs no clean-up.  The reports are built from the stored unified rows, which
also cuts the lineage between the expensive merge and the three reports.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from tapcube import schemas
from tapcube.operators.reports import REPORT_BUILDERS
from tapcube.operators.taps import service_day_span, service_days_present, successful_taps_by_day, unified_days
from tapcube.sources.export import export_report_days
from tapcube.sources.inputs import TapInputs
from tapcube.sources.warehouse import Warehouse

STAGED_TABLES = {
    "route_lookup": schemas.ROUTES_TABLE,
    "bus_assignments": schemas.ASSIGNMENTS_TABLE,
    "shelter_corridors": schemas.SHELTERS_TABLE,
    "bus_taps": schemas.BUS_TAPS_TABLE,
    "station_taps": schemas.STATION_TAPS_TABLE,
}

_STAGED_SCHEMAS = {
    schemas.ROUTES_TABLE: schemas.ROUTE_LOOKUP,
    schemas.ASSIGNMENTS_TABLE: schemas.BUS_ASSIGNMENTS,
    schemas.SHELTERS_TABLE: schemas.SHELTER_CORRIDORS,
    schemas.BUS_TAPS_TABLE: schemas.BUS_TAPS,
    schemas.STATION_TAPS_TABLE: schemas.STATION_TAPS,
}


def load_staging(warehouse: Warehouse, inputs: TapInputs) -> DataFrame:
    """Replace the five staged tables with the staged inputs; return row counts.

    Tap files are sorted by time within each write task (no shuffle), so that
    Parquet row-group statistics let a one-day read skip most of a file.  The
    five tables are independent, so they are written as concurrent Spark jobs
    and the small lookups do not wait behind the tap tables.
    """
    warehouse.init()
    frames = {
        schemas.ROUTES_TABLE: inputs.routes,
        schemas.ASSIGNMENTS_TABLE: inputs.assignments,
        schemas.SHELTERS_TABLE: inputs.shelters,
        schemas.BUS_TAPS_TABLE: inputs.bus_taps.sortWithinPartitions("waktu_transaksi"),
        schemas.STATION_TAPS_TABLE: inputs.station_taps.sortWithinPartitions("waktu_transaksi"),
    }

    def one(table):
        warehouse.replace_table(frames[table], table)
        return schemas.logical_name(table), warehouse.read_table(table).count()

    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        rows = list(pool.map(one, frames))
    return warehouse.spark.createDataFrame(rows, "table_name string, row_count bigint")


def staged_inputs(warehouse: Warehouse) -> TapInputs:
    """The staged tables as job inputs."""
    def read(table):
        return warehouse.read_table(table, _STAGED_SCHEMAS[table])

    return TapInputs(
        routes=read(schemas.ROUTES_TABLE),
        assignments=read(schemas.ASSIGNMENTS_TABLE),
        shelters=read(schemas.SHELTERS_TABLE),
        bus_taps=read(schemas.BUS_TAPS_TABLE),
        station_taps=read(schemas.STATION_TAPS_TABLE),
    )


def replace_unified_days(
    warehouse: Warehouse, inputs: TapInputs, days: list[dt.date], present: Mapping[dt.date, int]
) -> None:
    """Replace ``days`` of the unified table from the inputs; ``present`` counts the successful taps of those that have any."""
    warehouse.replace_days(unified_days(inputs, present), schemas.UNIFIED_TABLE, days, present, dealt=True)


def replace_report_days(
    warehouse: Warehouse,
    days: list[dt.date],
    present: list[dt.date],
    out_dir: str | None,
    parallel: bool = True,
) -> None:
    """Replace ``days`` of the three reports from the stored unified rows, then export.

    The three reports are independent Spark jobs and are submitted from
    separate threads so that they share the cluster.
    """
    stored = warehouse.read_days(schemas.UNIFIED_TABLE, days)

    def one(table):
        warehouse.replace_days(REPORT_BUILDERS[table](stored), table, days, present)
        if out_dir is not None and present:
            export_report_days(warehouse.read_days(table, present), table, out_dir)

    if parallel:
        with ThreadPoolExecutor(max_workers=len(schemas.REPORT_TABLES)) as pool:
            for f in [pool.submit(one, t) for t in schemas.REPORT_TABLES]:
                f.result()
    else:
        for t in schemas.REPORT_TABLES:
            one(t)


def rebuild_days(
    warehouse: Warehouse,
    inputs: TapInputs,
    days: Iterable[dt.date],
    out_dir: str | None = None,
) -> DataFrame:
    """Replace ``days`` in all four tables, export the reports, summarise.

    A requested day without successful taps is cleared in all four tables and
    exports nothing.  Returns (table_name, waktu_transaksi, row_count,
    jumlah_amount) for every table and requested day, as stored afterwards.
    """
    days = sorted(set(days))
    warehouse.init()
    present = successful_taps_by_day(inputs, days)
    replace_unified_days(warehouse, inputs, days, present)
    replace_report_days(warehouse, days, list(present), out_dir)
    return warehouse.day_summary(list(schemas.DAY_TABLES), days)


def run_daily(
    warehouse: Warehouse,
    inputs: TapInputs,
    run_date: dt.date,
    out_dir: str | None,
) -> DataFrame:
    """The daily job: stage the inputs, then rebuild the day before ``run_date``."""
    service_day = run_date - dt.timedelta(days=1)
    load_staging(warehouse, inputs)
    return rebuild_days(warehouse, staged_inputs(warehouse), [service_day], out_dir)


def reprocess_days(
    warehouse: Warehouse, inputs: TapInputs, days: Iterable[dt.date], out_dir: str | None
) -> DataFrame:
    """Recompute chosen days after late or corrected input, in one plan."""
    return rebuild_days(warehouse, inputs, days, out_dir)


def backfill(warehouse: Warehouse, inputs: TapInputs, out_dir: str | None) -> DataFrame:
    """Rebuild every calendar day from the first to the last successful tap."""
    return rebuild_days(warehouse, inputs, service_day_span(inputs), out_dir)


def fold_in_late_taps(
    warehouse: Warehouse, inputs: TapInputs, late: TapInputs, out_dir: str | None
) -> DataFrame:
    """Recompute only the days that newly arrived taps touch.

    ``inputs`` holds every tap now known, ``late`` only the newly arrived ones
    (same lookups).  The days of the late batch's successful taps are rebuilt
    from ``inputs``; every other stored day keeps its rows.
    """
    return rebuild_days(warehouse, inputs, service_days_present(late), out_dir)


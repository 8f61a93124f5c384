"""Structured Streaming jobs over tap files as they arrive.

Taps arrive as Parquet files in a landing folder, in ingestion order, and any
file may hold taps of any earlier day.  Two jobs read them:

``stage_tap_stream``
    Appends every raw row, typed by name, to the staged tap table that batch
    loads fill too.  A micro-batch carries its number, under which the table
    takes it once, so a batch replayed after a stop adds nothing.

``unified_tap_stream``
    One query over the bus and station streams together.  Each micro-batch
    is matched to routes exactly as the batch job does, for the service days
    its successful taps fall on, and then

    1. appends to the unified table only the rows of those days that it does
       not already hold (a null-safe anti-join over all 21 columns), so
       copies arriving in different batches, or a batch replayed after a
       restart, add nothing;
    2. rebuilds the three reports of those days from the stored unified
       rows, replacing each day, so riders stay distinct cards per day
       however many batches fed the day.

    No watermark is used: a tap arriving a week late still lands on its own
    day.  The state of the job is the unified table itself, stored by day, so
    a batch only touches the days of the taps it carries.  Progress is kept
    in the checkpoint folder; a restarted query resumes from its last
    committed batch, and the replay of an uncommitted batch is harmless
    because both steps are idempotent.
"""

from __future__ import annotations

import functools
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapcube import schemas
from tapcube.operators.reports import REPORT_BUILDERS
from tapcube.operators.taps import matched_taps, service_days_present
from tapcube.sources.inputs import TapInputs, bind_by_name, tap_schema
from tapcube.sources.warehouse import Warehouse

CHANNEL = "_channel"


def read_tap_stream(
    spark: SparkSession, landing_dir: str, channel: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Taps of one channel as an unbounded stream, typed by column name.

    Files are picked up in arrival order; ``max_files_per_trigger`` bounds a
    micro-batch.  The reader's schema is fixed up front, as a stream needs.
    """
    schema = tap_schema(channel)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return bind_by_name(reader.parquet(landing_dir), schema)


def stage_tap_stream(
    spark: SparkSession,
    landing_dir: str,
    channel: str,
    warehouse: Warehouse,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every arriving tap of ``channel`` to its staged table.

    Nothing is filtered or merged: late rows, failed taps and exact copies
    are all kept, as the batch load keeps them.
    """
    table = schemas.BUS_TAPS_TABLE if channel == schemas.BUS_SOURCE else schemas.STATION_TAPS_TABLE
    stream = f"{zlib.crc32(checkpoint_dir.encode()):08x}"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            warehouse.append_once(batch, table, f"{stream}-{batch_id}")
        finally:
            batch.unpersist()

    taps = read_tap_stream(spark, landing_dir, channel, max_files_per_trigger)
    writer = taps.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


_ALL_TAP_COLUMNS = (
    "uuid",
    "waktu_transaksi",
    "armada_id_var",
    "no_body_var",
    "shelter_name_var",
    "terminal_name_var",
    *[f.name for f in schemas.BUS_TAPS.fields[4:]],
)


def _tagged(taps: DataFrame, channel: str) -> DataFrame:
    cols = [F.col(c) if c in taps.columns else F.lit(None).cast("string").alias(c) for c in _ALL_TAP_COLUMNS]
    return taps.select(*cols, F.lit(channel).alias(CHANNEL))


def _channel_taps(batch: DataFrame, channel: str) -> DataFrame:
    return batch.where(F.col(CHANNEL) == channel).select(*tap_schema(channel).fieldNames())


def _null_safe_match(new: DataFrame, stored: DataFrame):
    return functools.reduce(
        lambda a, b: a & b, [new[c].eqNullSafe(stored[c]) for c in schemas.UNIFIED_TAPS.fieldNames()]
    )


def fold_batch(warehouse: Warehouse, lookups: TapInputs, batch: DataFrame) -> list:
    """Fold one micro-batch of tagged taps into the unified table and reports.

    Returns the service days it touched.
    """
    inputs = lookups.with_taps(
        _channel_taps(batch, schemas.BUS_SOURCE), _channel_taps(batch, schemas.STATION_SOURCE)
    )
    days = service_days_present(inputs)
    if not days:
        return []
    new = matched_taps(inputs, days).distinct()
    stored = warehouse.read_days(schemas.UNIFIED_TABLE, days)
    fresh = new.join(stored, _null_safe_match(new, stored), "left_anti")
    warehouse.append(fresh, schemas.UNIFIED_TABLE, days)
    unified_days = warehouse.read_days(schemas.UNIFIED_TABLE, days)
    for table in schemas.REPORT_TABLES:
        warehouse.replace_days(REPORT_BUILDERS[table](unified_days), table, days, days)
    return days


def unified_tap_stream(
    spark: SparkSession,
    bus_landing_dir: str,
    station_landing_dir: str,
    lookups: TapInputs,
    warehouse: Warehouse,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the unified table and the three reports current from both tap streams.

    ``lookups`` supplies routes, assignments and shelters, read whole; its
    tap members are ignored.  With ``available_now`` the query processes what
    has arrived and stops; otherwise it polls every minute.
    """
    warehouse.init()
    stream = _tagged(
        read_tap_stream(spark, bus_landing_dir, schemas.BUS_SOURCE, max_files_per_trigger),
        schemas.BUS_SOURCE,
    ).unionByName(
        _tagged(
            read_tap_stream(spark, station_landing_dir, schemas.STATION_SOURCE, max_files_per_trigger),
            schemas.STATION_SOURCE,
        )
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            fold_batch(warehouse, lookups, batch)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

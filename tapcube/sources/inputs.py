"""Reading and staging the five raw inputs.

Every reader binds columns by name and applies an explicit schema, so a file
whose columns come in another order reads the same.  Nothing is trimmed,
case-folded or de-duplicated here: staging keeps every raw row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tapcube import schemas
from tapcube.functions import corridor_code_to_text, parse_assignment_date
from tapcube.sources.csv_files import EMPTY_TEXT, csv_text

# Names under which the source system delivers the five inputs as CSV files.
DELIVERED_FILES = {
    "route_lookup": "dummy_routes",
    "bus_assignments": "dummy_realisasi_bus",
    "shelter_corridors": "dummy_shelter_corridor",
    "bus_taps": "dummy_transaksi_bus",
    "station_taps": "dummy_transaksi_halte",
}


def bind_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, cast to its types.

    A missing column fails the job; extra columns are dropped.  This is the
    explicit-schema step of every reader and the coercion applied before every
    positional table insert.
    """
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet input, binding columns by name to ``schema``."""
    return bind_by_name(spark.read.parquet(path), schema)


def readable(text: Column, field: StructField) -> Column:
    """A field's CSV text as its type; NULL if it is no valid value of it."""
    if isinstance(field.dataType, StringType):
        return F.when(text == EMPTY_TEXT, "").otherwise(text)
    return F.when(text != EMPTY_TEXT, text).try_cast(field.dataType)


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read header CSV files, a file or a folder of them.

    Columns are bound by header name, so their order does not matter and may
    differ from file to file.  Fields may be double-quoted, with inner quotes doubled and
    line breaks kept; an empty unquoted field is NULL, and a quoted one is empty
    text (NULL where the column is not text).  A value that does not fit its
    column's type fails the job with the column's name.  Large files are read by
    many tasks.

    Without a schema, Spark infers the column types; this reads each file in one
    task and is meant for looking at unknown files.
    """
    if schema is None:
        return spark.read.options(header=True, escape='"', multiLine=True, mode="FAILFAST", inferSchema=True).csv(path)
    columns = []
    for field in schema.fields:
        text = F.col(f"`{field.name}`")
        value = readable(text, field)
        if not isinstance(field.dataType, StringType):
            message = F.concat(F.lit(f"column {field.name} holds no valid {field.dataType.simpleString()}: "), text)
            value = F.when(text.isNotNull() & (text != EMPTY_TEXT) & value.isNull(), F.raise_error(message).cast(field.dataType)).otherwise(value)
        columns.append(value.alias(field.name))
    return csv_text(spark, path, schema.fieldNames()).select(columns)


def stage_route_lookup(raw: DataFrame) -> DataFrame:
    """Route lookup as text; codes such as ``1`` stay text."""
    return bind_by_name(raw, schemas.ROUTE_LOOKUP)


def stage_bus_assignments(raw: DataFrame) -> DataFrame:
    """Bus assignments with the month/day/year service day parsed to a date."""
    raw = bind_by_name(raw, schemas.BUS_ASSIGNMENTS_RAW)
    return raw.select(
        parse_assignment_date("tanggal_realisasi").alias("tanggal_realisasi"),
        "bus_body_no",
        "rute_realisasi",
    )


def stage_shelter_corridors(raw: DataFrame) -> DataFrame:
    """Station-to-corridor lookup with the corridor code written as text."""
    raw = bind_by_name(raw, schemas.SHELTER_CORRIDORS_RAW)
    return raw.select(
        "shelter_name_var",
        corridor_code_to_text("corridor_code").alias("corridor_code"),
        "corridor_name",
    )


def stage_taps(raw: DataFrame, channel: str) -> DataFrame:
    """Bus (``BUS``) or station (``HALTE``) taps with the channel's typed schema."""
    return bind_by_name(raw, tap_schema(channel))


def tap_schema(channel: str) -> StructType:
    if channel == schemas.BUS_SOURCE:
        return schemas.BUS_TAPS
    if channel == schemas.STATION_SOURCE:
        return schemas.STATION_TAPS
    raise ValueError(f"unknown channel {channel!r}")


@dataclass(frozen=True)
class TapInputs:
    """The five staged inputs of the fare-card jobs."""

    routes: DataFrame
    assignments: DataFrame
    shelters: DataFrame
    bus_taps: DataFrame
    station_taps: DataFrame

    def with_taps(self, bus_taps: DataFrame, station_taps: DataFrame) -> "TapInputs":
        return TapInputs(self.routes, self.assignments, self.shelters, bus_taps, station_taps)


RAW_SCHEMAS = {
    "route_lookup": schemas.ROUTE_LOOKUP,
    "bus_assignments": schemas.BUS_ASSIGNMENTS_RAW,
    "shelter_corridors": schemas.SHELTER_CORRIDORS_RAW,
    "bus_taps": schemas.BUS_TAPS,
    "station_taps": schemas.STATION_TAPS,
}


def read_raw(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """One raw input of ``input_dir`` with its raw column types.

    Read from ``<name>.parquet``, or else ``<name>.csv``, or else the CSV file or
    folder under the name the source system gives it.
    """
    folder, schema = input_dir.rstrip("/"), RAW_SCHEMAS[name]
    for path, scan in ((f"{name}.parquet", scan_parquet), (f"{name}.csv", scan_csv)):
        try:
            return scan(spark, f"{folder}/{path}", schema)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return scan_csv(spark, f"{folder}/{DELIVERED_FILES[name]}.csv", schema)


def load_inputs(spark: SparkSession, input_dir: str) -> TapInputs:
    """Read and stage the five inputs of ``input_dir`` (lazily)."""
    return TapInputs(
        routes=stage_route_lookup(read_raw(spark, input_dir, "route_lookup")),
        assignments=stage_bus_assignments(read_raw(spark, input_dir, "bus_assignments")),
        shelters=stage_shelter_corridors(read_raw(spark, input_dir, "shelter_corridors")),
        bus_taps=stage_taps(read_raw(spark, input_dir, "bus_taps"), schemas.BUS_SOURCE),
        station_taps=stage_taps(read_raw(spark, input_dir, "station_taps"), schemas.STATION_SOURCE),
    )

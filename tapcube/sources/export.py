"""Dated CSV exports of the reports.

File names are ``<table>.csv_<YYYYMMDD>.csv``, one per report and day.  The
quoting depends on the column type, as a database client writing
"quote non-numeric" CSV does: text and dates in double quotes with inner
quotes doubled, integers bare, booleans bare as ``True``/``False`` and NULL as
``""``.  Data lines follow the header, sorted by the report keys with NULLs
last.

Lines are rendered with Column expressions and written with Spark's text
writer, all days of a report in one job: rows are grouped so that each day's
lines land in one file, which is then renamed to its dated name.  A report
day is small at any input size (one line per key combination), so one
writer per file is no bottleneck.  A day without rows writes no file and
leaves an older file of that day in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructType

from tapcube import schemas
from tapcube.functions import date_stamp
from tapcube.sources.csv_files import EMPTY_TEXT, csv_text
from tapcube.sources.files import Files


def _quoted(text: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def render_field(c: Column, dtype) -> Column:
    """One CSV field, quoted by type."""
    if isinstance(dtype, BooleanType):
        value = F.when(c, F.lit("True")).otherwise(F.lit("False"))
    elif isinstance(dtype, DateType):
        value = _quoted(F.date_format(c, "yyyy-MM-dd"))
    elif dtype.typeName() in ("long", "integer", "short", "byte", "decimal"):
        value = c.cast("string")
    else:
        value = _quoted(c.cast("string"))
    return F.when(c.isNull(), F.lit('""')).otherwise(value)


def render_line(schema: StructType) -> Column:
    """A whole CSV line for a row of ``schema``."""
    return F.concat_ws(",", *[render_field(F.col(f"`{f.name}`"), f.dataType) for f in schema.fields])


def header_line(schema: StructType) -> str:
    return ",".join('"' + f.name.replace('"', '""') + '"' for f in schema.fields)


def export_file_name(table: tuple[str, str], day: dt.date) -> str:
    """``dummy_agg_by_route.csv_20260315.csv`` for the route report of 2026-03-15."""
    return f"{table[1]}.csv_{day.strftime('%Y%m%d')}.csv"


def export_report_days(
    report: DataFrame, table: tuple[str, str], out_dir: str, schema: StructType | None = None
) -> list[str]:
    """Write one dated CSV file per day present in ``report``; return their paths.

    ``report`` holds rows of one report for one or more days.
    """
    spark = report.sparkSession
    schema = schema or schemas.DAY_TABLES[table][0]
    out_dir = out_dir.rstrip("/")
    files = Files(spark, out_dir)
    files.mkdirs(out_dir)
    scratch = f"{out_dir}/_export-{uuid.uuid4().hex}"
    keys = [f.name for f in schema.fields if f.name != schemas.DAY_COLUMN and not f.name.startswith("jumlah_")]
    day = schemas.DAY_COLUMN
    data = report.select(
        date_stamp(day).alias("_stamp"),
        F.lit(1).alias("_order"),
        *[F.col(k) for k in keys],
        render_line(schema).alias("line"),
    )
    headers = (
        report.select(date_stamp(day).alias("_stamp"))
        .distinct()
        .select(
            "_stamp",
            F.lit(0).alias("_order"),
            *[F.lit(None).cast(schema[k].dataType).alias(k) for k in keys],
            F.lit(header_line(schema)).alias("line"),
        )
    )
    lines = (
        headers.unionByName(data)
        .repartition("_stamp")
        .sortWithinPartitions("_stamp", "_order", *[F.col(k).asc_nulls_last() for k in keys])
        .select("_stamp", "line")
    )
    lines.write.partitionBy("_stamp").text(scratch)
    written = []
    for folder in sorted(files.list_dirs(scratch)):
        stamp = folder.split("=", 1)[1]
        parts = files.list_parts(f"{scratch}/{folder}")
        if len(parts) != 1:
            raise RuntimeError(f"expected one file for {stamp}, found {len(parts)}")
        target = f"{out_dir}/{table[1]}.csv_{stamp}.csv"
        files.replace(parts[0], target)
        written.append(target)
    files.remove_own(scratch)
    return written


def read_exported_lines(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Lines of exported files as (file_name, line), the line feed excluded."""
    paths = list(paths)
    if not paths:
        return spark.createDataFrame([], "file_name string, line string")
    return spark.read.text(paths).select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"),
        F.col("value").alias("line"),
    )


def read_exported_reports(spark: SparkSession, folder: str, table: tuple[str, str]) -> tuple[DataFrame, list[dt.date]]:
    """The rows of a report's exported files in ``folder``, typed, and the days that the files are named after or hold.

    NULL and empty text are written alike and both come back as NULL.  Whole
    numbers may end in ``.0``, as some exports write them beside a NULL.
    """
    schema = schemas.DAY_TABLES[table][0]
    start = f"{table[1]}.csv_"
    names = [p.rsplit("/", 1)[-1] for p in Files(spark, folder).data_files(folder)]
    days = {dt.datetime.strptime(n[len(start):], "%Y%m%d.csv").date() for n in names if n.startswith(start)}
    if not days:
        return spark.createDataFrame([], schema), []
    text = csv_text(spark, f"{folder.rstrip('/')}/{start}*.csv", schema.names)

    def typed(field) -> Column:
        value = F.nullif(F.col(field.name), F.lit(EMPTY_TEXT))
        return (F.regexp_replace(value, r"\.0$", "") if field.dataType.typeName() == "long" else value).cast(field.dataType).alias(field.name)

    rows = text.select(*map(typed, schema.fields))
    return rows, sorted(days | {r[0] for r in rows.select(schemas.DAY_COLUMN).distinct().collect()})

"""Tap files with unreadable values: good rows are typed, bad ones set aside whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tapcube import schemas
from tapcube.sources.csv_files import EMPTY_TEXT
from tapcube.sources.inputs import readable, tap_schema

_COORDINATES = ("p_latitude_flo", "p_longitude_flo")

#: Columns of either channel, as text, in the quarantine table.
QUARANTINED_COLUMNS = tuple(dict.fromkeys(f.name for s in (schemas.BUS_TAPS, schemas.STATION_TAPS) for f in s.fields))


def _bad_value(field: StructField) -> Column:
    """The field's name and text if it is no valid value of its column, else NULL."""
    text = F.when(F.col(field.name) != EMPTY_TEXT, F.col(field.name))
    value = readable(F.col(field.name), field)
    if field.name in _COORDINATES:
        value = value.try_cast(schemas.COORDINATE)
    return F.when(text.isNotNull() & value.isNull(), F.struct(F.lit(field.name).alias("column_name"), text.alias("bad_value")))


def with_bad_values(text: DataFrame, channel: str) -> DataFrame:
    """Tap rows as CSV text, with ``bad_values``: an array of (column_name, bad_value), empty for a good row.

    NULL is never bad.  A coordinate must also fit the unified table's type.
    """
    typed = [f for f in tap_schema(channel).fields if not isinstance(f.dataType, StringType)]
    return text.withColumn("bad_values", F.filter(F.array(*map(_bad_value, typed)), lambda v: v.isNotNull()))


def good_taps(checked: DataFrame, channel: str) -> DataFrame:
    """The rows without bad values, typed."""
    good = checked.where(F.size("bad_values") == 0)
    return good.select(*(readable(F.col(f.name), f).alias(f.name) for f in tap_schema(channel).fields))


def quarantined_taps(checked: DataFrame, channel: str) -> DataFrame:
    """The rows with bad values, whole and as text, in the columns of the quarantine table."""
    known = set(tap_schema(channel).fieldNames())
    columns = (F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)) if c in known else F.lit(None).cast("string") for c in QUARANTINED_COLUMNS)
    return checked.where(F.size("bad_values") > 0).select(
        F.lit(channel).alias("transaction_source"), *(c.alias(n) for c, n in zip(columns, QUARANTINED_COLUMNS)), "bad_values"
    )

"""Daily rider and revenue reports over the unified tap table.

Each report groups one or more days of unified rows by the day, its own keys
and the direction, and measures

* ``jumlah_pelanggan`` - distinct card numbers (riders).  Not additive: a card
  in two groups counts in both, so no report is derived from another.
* ``jumlah_amount``    - the sum of fares over every unified row, exit taps,
  free rides and each route row of a multi-route tap included.

The exact distinct count plans as two hash aggregates: first by (keys, card)
with partial fare sums, then by keys.  Both pre-aggregate per task before
their shuffle, and the first shuffle spreads a heavy group over its cards, so
a route or card type holding a large share of all taps does not land whole
in one task.  The approximate variant keeps one HyperLogLog++ sketch per group
and needs a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapcube import schemas
from tapcube.sources.inputs import bind_by_name

# Report keys after the day, and the schema of each report.
CARD_TYPE_KEYS = ("card_type_var", "gate_in_boo")
ROUTE_KEYS = ("route_code", "route_name", "gate_in_boo")
FARE_KEYS = ("fare_int", "gate_in_boo")

# Relative standard deviation of the approximate rider count.  At 1% a 5%
# error is five standard deviations; small counts are counted almost exactly.
APPROX_RIDERS_RSD = 0.01


def count_riders(approx: bool = False) -> Column:
    """Distinct non-null card numbers; 0 for a group of NULL cards."""
    if approx:
        return F.approx_count_distinct("card_number_var", APPROX_RIDERS_RSD).alias("jumlah_pelanggan")
    return F.count_distinct(F.col("card_number_var")).alias("jumlah_pelanggan")


def sum_fares() -> Column:
    """Fare total; NULL when every fare of the group is NULL."""
    return F.sum("fare_int").alias("jumlah_amount")


def _report(unified: DataFrame, keys, schema, approx: bool) -> DataFrame:
    grouped = unified.groupBy(schemas.DAY_COLUMN, *keys).agg(count_riders(approx), sum_fares())
    return bind_by_name(grouped, schema)


def report_by_card_type(unified: DataFrame, approx: bool = False) -> DataFrame:
    """Riders and fares per day, card type and direction."""
    return _report(unified, CARD_TYPE_KEYS, schemas.CARD_TYPE_REPORT, approx)


def report_by_route(unified: DataFrame, approx: bool = False) -> DataFrame:
    """Riders and fares per day, route code, route name and direction.

    Unmatched taps form the NULL route; a code without a name its own group.
    """
    return _report(unified, ROUTE_KEYS, schemas.ROUTE_REPORT, approx)


def report_by_fare(unified: DataFrame, approx: bool = False) -> DataFrame:
    """Riders and fares per day, fare and direction; the fare is key and measure."""
    return _report(unified, FARE_KEYS, schemas.FARE_REPORT, approx)


REPORT_BUILDERS = {
    schemas.CARD_TYPE_TABLE: report_by_card_type,
    schemas.ROUTE_TABLE: report_by_route,
    schemas.FARE_TABLE: report_by_fare,
}

REPORT_KEYS = {
    schemas.CARD_TYPE_TABLE: CARD_TYPE_KEYS,
    schemas.ROUTE_TABLE: ROUTE_KEYS,
    schemas.FARE_TABLE: FARE_KEYS,
}


def report_totals_reconcile(unified: DataFrame) -> DataFrame:
    """Per day, the unified fare total beside each report's total of amounts.

    ``unified`` should be materialised (a stored table or a checkpoint), since
    it is read four times.  The four totals agree whenever the reports were
    built from the same rows; riders are not compared, being non-additive.
    """
    day = schemas.DAY_COLUMN
    totals = unified.groupBy(day).agg(F.sum("fare_int").alias("unified_amount"))
    for table, column in (
        (schemas.CARD_TYPE_TABLE, "card_type_amount"),
        (schemas.ROUTE_TABLE, "route_amount"),
        (schemas.FARE_TABLE, "fare_amount"),
    ):
        report = REPORT_BUILDERS[table](unified)
        totals = totals.join(report.groupBy(day).agg(F.sum("jumlah_amount").alias(column)), day, "left")
    return totals.select(day, "unified_amount", "card_type_amount", "route_amount", "fare_amount")

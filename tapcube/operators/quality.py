"""Data-quality queries: what the joins, filters and merges do to the taps.

They explain report rows that look wrong - a NULL route, a doubled fare, a
lower-cased station - by pointing at the raw rows that cause them.  All are
plain aggregations and anti-joins; lists in the output are bounded by the
number of routes of one bus-day, corridors of one station or raw spellings
of one body number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapcube import schemas
from tapcube.functions import normalize_body_no, to_service_date
from tapcube.operators.taps import Days, filter_successful, matched_taps
from tapcube.sources.inputs import TapInputs


def tap_status_counts(bus_taps: DataFrame, station_taps: DataFrame) -> DataFrame:
    """Raw rows per channel, tap day and exact status value."""
    parts = [
        taps.select(
            F.lit(source).alias("transaction_source"),
            to_service_date("waktu_transaksi").alias("waktu_transaksi"),
            "status_var",
        )
        for source, taps in ((schemas.BUS_SOURCE, bus_taps), (schemas.STATION_SOURCE, station_taps))
    ]
    return (
        parts[0]
        .unionByName(parts[1])
        .groupBy("transaction_source", "waktu_transaksi", "status_var")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def unknown_route_codes(routes: DataFrame, assignments: DataFrame, shelters: DataFrame) -> DataFrame:
    """Codes used by assignments or corridors that the route lookup lacks.

    ``shelters`` is the staged lookup, whose codes are already text.
    """
    used = assignments.select(
        F.col("rute_realisasi").alias("route_code"), F.lit("assignment").alias("source")
    ).unionByName(
        shelters.select(F.col("corridor_code").alias("route_code"), F.lit("corridor").alias("source"))
    )
    known = routes.select("route_code").where(F.col("route_code").isNotNull()).distinct()
    return (
        used.where(F.col("route_code").isNotNull())
        .join(known, "route_code", "left_anti")
        .groupBy("route_code", "source")
        .agg(F.count(F.lit(1)).alias("input_rows"))
    )


def unknown_station_names(shelters: DataFrame, station_taps: DataFrame) -> DataFrame:
    """Station names on successful taps that match no corridor-lookup station."""
    known = shelters.select("shelter_name_var").where(F.col("shelter_name_var").isNotNull()).distinct()
    taps = filter_successful(station_taps).where(
        F.col("waktu_transaksi").isNotNull() & F.col("shelter_name_var").isNotNull()
    )
    return (
        taps.join(known, "shelter_name_var", "left_anti")
        .groupBy("shelter_name_var")
        .agg(
            F.count(F.lit(1)).alias("taps"),
            F.count_distinct(to_service_date("waktu_transaksi")).alias("days"),
        )
    )


def multi_route_buses(assignments: DataFrame) -> DataFrame:
    """Bus-days assigned to two or more distinct routes."""
    return (
        assignments.where(
            F.col("tanggal_realisasi").isNotNull()
            & F.col("bus_body_no").isNotNull()
            & F.col("rute_realisasi").isNotNull()
        )
        .select("tanggal_realisasi", "bus_body_no", "rute_realisasi")
        .distinct()
        .groupBy("tanggal_realisasi", "bus_body_no")
        .agg(
            F.count(F.lit(1)).alias("route_count"),
            F.sort_array(F.collect_list("rute_realisasi")).alias("routes"),
        )
        .where(F.col("route_count") >= 2)
    )


def multi_corridor_stations(shelters_raw: DataFrame) -> DataFrame:
    """Stations listed on two or more distinct corridors (integer codes)."""
    return (
        shelters_raw.where(F.col("shelter_name_var").isNotNull() & F.col("corridor_code").isNotNull())
        .select("shelter_name_var", F.col("corridor_code").cast("bigint").alias("corridor_code"))
        .distinct()
        .groupBy("shelter_name_var")
        .agg(
            F.count(F.lit(1)).alias("corridor_count"),
            F.sort_array(F.collect_list("corridor_code")).alias("corridor_codes"),
        )
        .where(F.col("corridor_count") >= 2)
    )


def normalize_body_numbers(assignments: DataFrame, bus_taps: DataFrame) -> DataFrame:
    """Every distinct raw body number of assignments and bus taps, normalised."""
    raw = (
        assignments.select(F.col("bus_body_no").alias("no_body_raw"))
        .unionByName(bus_taps.select(F.col("no_body_var").alias("no_body_raw")))
        .where(F.col("no_body_raw").isNotNull())
        .distinct()
    )
    return raw.select("no_body_raw", normalize_body_no("no_body_raw").alias("no_body_var"))


def body_number_collisions(assignments: DataFrame) -> DataFrame:
    """Normalised body numbers reached from two or more distinct raw values."""
    raw = assignments.select(F.col("bus_body_no").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return (
        raw.select(normalize_body_no("raw").alias("no_body_var"), "raw")
        .groupBy("no_body_var")
        .agg(F.count(F.lit(1)).alias("raw_count"), F.sort_array(F.collect_list("raw")).alias("raw_values"))
        .where(F.col("raw_count") >= 2)
    )


def duplicate_taps_removed(inputs: TapInputs, days: Days = None) -> DataFrame:
    """Per day and channel: matched rows, rows kept by the whole-row merge, rows removed.

    One aggregation counts the copies of each distinct row (map-side combined,
    as the merge itself is), and a second, tiny one sums them per day and
    channel, so the matched rows are computed once.
    """
    matched = matched_taps(inputs, days, merge_lookups=False)
    copies = matched.groupBy(*matched.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy(schemas.DAY_COLUMN, "transaction_source")
        .agg(F.sum("_copies").alias("matched_rows"), F.count(F.lit(1)).alias("kept_rows"))
        .select(
            schemas.DAY_COLUMN,
            "transaction_source",
            "matched_rows",
            "kept_rows",
            (F.col("matched_rows") - F.col("kept_rows")).alias("removed_rows"),
        )
    )


def unmatched_taps_by_day(unified: DataFrame) -> DataFrame:
    """Per day and channel: unified rows, rows with no route code, codes with no name."""
    code, name = F.col("route_code"), F.col("route_name")
    return unified.groupBy(schemas.DAY_COLUMN, "transaction_source").agg(
        F.count(F.lit(1)).alias("unified_rows"),
        F.count_if(code.isNull()).alias("no_route_code"),
        F.count_if(code.isNotNull() & name.isNull()).alias("no_route_name"),
    )

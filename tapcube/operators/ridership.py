"""Ridership views beside the three daily reports: where and how people ride.

They count taps rather than route rows.  The unified table holds one row per
tap and matched route, so a tap on a bus with two routes, or at a station on
two corridors, appears twice there; counted by station, bus, channel or card
such a tap must count once.  ``merged_taps`` therefore builds the taps
without their routes: successful taps of both channels in the unified layout,
whole-row merged exactly as the unified table merges them, with the route
columns left out.  No lookup is joined, so it costs one scan of each tap table
and one distinct.

Every view is a grouping with map-side pre-aggregation.  Distinct counts plan
as two aggregations, first by (keys, card), so a station, bus or card type
that holds a large share of all taps is spread over its cards before it
reaches one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapcube import schemas
from tapcube.operators.taps import (
    Days,
    conform_bus_taps,
    conform_station_taps,
    matched_taps,
    successful_taps,
    union_channels,
)
from tapcube.sources.inputs import TapInputs

DAY = schemas.DAY_COLUMN


def merged_taps(inputs: TapInputs, days: Days = None, channels: Iterable[str] | None = None) -> DataFrame:
    """Distinct successful taps of ``days`` in the unified layout, without route columns."""
    days = None if days is None else sorted(set(days))
    channels = set(channels or (schemas.BUS_SOURCE, schemas.STATION_SOURCE))
    no_route = F.lit(None).cast("string").alias("route_code")
    parts = []
    if schemas.BUS_SOURCE in channels:
        parts.append(conform_bus_taps(successful_taps(inputs.bus_taps, days).select("*", no_route)))
    if schemas.STATION_SOURCE in channels:
        parts.append(conform_station_taps(successful_taps(inputs.station_taps, days).select("*", no_route)))
    combined = parts[0] if len(parts) == 1 else union_channels(*parts)
    return combined.drop("route_code").distinct()


def _load(taps: DataFrame, *keys: str) -> DataFrame:
    return taps.groupBy(DAY, *keys).agg(
        F.count(F.lit(1)).alias("jumlah_tap"),
        F.count_distinct("card_number_var").alias("jumlah_pelanggan"),
        F.sum("fare_int").alias("jumlah_amount"),
    )


def riders_by_station(taps: DataFrame) -> DataFrame:
    """Taps, riders and fares per day, station and direction, from merged taps."""
    station = taps.where(F.col("transaction_source") == schemas.STATION_SOURCE)
    return _load(station, "shelter_name_var", "gate_in_boo")


def riders_by_bus(taps: DataFrame) -> DataFrame:
    """Taps, riders and fares per day, normalised body number and direction."""
    bus = taps.where(F.col("transaction_source") == schemas.BUS_SOURCE)
    return _load(bus, "no_body_var", "gate_in_boo")


def hourly_route_taps(inputs: TapInputs, days: Days = None) -> DataFrame:
    """Unified rows of ``days`` with the hour of the tap (0-23) as ``tap_hour``.

    Taps are matched to routes exactly as for the unified table and merged
    whole-row with their hour, so copies of a tap within one hour count once
    and each route of a multi-route tap keeps its row, as in the route report.
    """
    hour = F.hour("waktu_transaksi").alias("tap_hour")
    return matched_taps(inputs, days, carry=[hour]).distinct()


def riders_by_route_hour(taps: DataFrame) -> DataFrame:
    """Taps, riders and fares per day, route, hour of the day and direction."""
    return _load(taps, "route_code", "route_name", "tap_hour", "gate_in_boo")


def free_rides_by_day(taps: DataFrame) -> DataFrame:
    """Per day and channel: taps, free taps, their share, and riders with a free tap.

    A free tap has ``free_service_boo`` true; NULL counts as not free.
    """
    free = F.col("free_service_boo")
    grouped = taps.groupBy(DAY, "transaction_source").agg(
        F.count(F.lit(1)).alias("taps"),
        F.count(F.when(free, F.lit(1))).alias("free_taps"),
        F.count_distinct(F.when(free, F.col("card_number_var"))).alias("free_riders"),
    )
    return grouped.select(
        DAY,
        "transaction_source",
        "taps",
        "free_taps",
        (F.col("free_taps") / F.col("taps")).alias("free_share"),
        "free_riders",
    )


def card_days_by_type(taps: DataFrame) -> DataFrame:
    """Per card type: cards, card-days (a card on a day it tapped) and days per card.

    Taps without a card number are left out.  A card seen under two types
    counts in both.
    """
    card_days = (
        taps.where(F.col("card_number_var").isNotNull())
        .select("card_type_var", "card_number_var", DAY)
        .distinct()
    )
    per_card = card_days.groupBy("card_type_var", "card_number_var").agg(F.count(F.lit(1)).alias("days"))
    return per_card.groupBy("card_type_var").agg(
        F.count(F.lit(1)).alias("cards"),
        F.sum("days").alias("card_days"),
        F.avg("days").alias("days_per_card"),
    )


def transfers_by_day(taps: DataFrame) -> DataFrame:
    """Per day: riders on buses, at stations, on both (transfers) and the transfer share.

    A rider is a card number; taps without one are left out.  The taps are
    first reduced to one row per (day, card) holding whether the card used
    each channel, combined map-side, so a card with very many taps reaches
    the shuffle as a few rows.  The second grouping is by day only and sees
    one row per card-day.
    """
    source = F.col("transaction_source")
    per_card = (
        taps.where(F.col("card_number_var").isNotNull())
        .groupBy(DAY, "card_number_var")
        .agg(
            F.bool_or(source == schemas.BUS_SOURCE).alias("on_bus"),
            F.bool_or(source == schemas.STATION_SOURCE).alias("at_station"),
        )
    )
    both = F.col("on_bus") & F.col("at_station")
    grouped = per_card.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("riders"),
        F.count(F.when(F.col("on_bus"), F.lit(1))).alias("bus_riders"),
        F.count(F.when(F.col("at_station"), F.lit(1))).alias("station_riders"),
        F.count(F.when(both, F.lit(1))).alias("transfer_riders"),
    )
    return grouped.select(
        "*", (F.col("transfer_riders") / F.col("riders")).alias("transfer_share")
    )


def week_over_week(report: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Each report row beside the row of the same keys seven days earlier.

    A window over the keys, ordered by day number, looks up the row exactly
    seven days back, so the report is computed once and no self-join is
    needed.  A window partition holds one group's report rows, one per day,
    however many taps the group has.  NULL keys, such as the route of
    unmatched taps, form their own partition.  A row with no counterpart a
    week before gets NULL there.
    """
    keys = list(keys)
    measures = ("jumlah_pelanggan", "jumlah_amount")
    week_before = Window.partitionBy(*keys).orderBy(F.unix_date(DAY)).rangeBetween(-7, -7)
    return report.select(
        DAY,
        *keys,
        *measures,
        *[F.first(m).over(week_before).alias(f"{m}_week_before") for m in measures],
    )

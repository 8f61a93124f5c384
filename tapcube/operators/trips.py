"""Trips between stations, put together from the taps of each card.

A card's day is ordered in time after equal taps are merged.  Times are whole
seconds, so what one card can add to a day is limited, and a card number shared by
many taps is collapsed before it reaches its task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapcube.functions import to_service_date
from tapcube.operators.stations import located_boardings
from tapcube.operators.taps import filter_successful
from tapcube.sources.inputs import TapInputs


def station_trips(station_taps: DataFrame) -> DataFrame:
    """Trips, riders and mean minutes per day, entry station and exit station.

    A trip is an entry whose card's next tap that day is an exit.  At equal times
    exits come before entries, then stations in order of name, unknown first.
    """
    taps = (
        filter_successful(station_taps)
        .select(F.col("waktu_transaksi").alias("time"), "card_number_var", "gate_in_boo", "shelter_name_var")
        .where("time IS NOT NULL AND card_number_var IS NOT NULL AND gate_in_boo IS NOT NULL")
        .distinct()
        .withColumn("waktu_transaksi", to_service_date("time"))
    )
    card_day = Window.partitionBy("card_number_var", "waktu_transaksi").orderBy("time", "gate_in_boo", F.col("shelter_name_var").asc_nulls_first())
    following = F.lead(F.struct("time", "gate_in_boo", "shelter_name_var")).over(card_day)
    trips = taps.withColumn("next", following).where(F.col("gate_in_boo") & ~F.col("next.gate_in_boo"))
    return trips.groupBy("waktu_transaksi", F.col("shelter_name_var").alias("from_station"), F.col("next.shelter_name_var").alias("to_station")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("card_number_var").alias("riders"),
        (F.avg(F.timestamp_diff("MICROSECOND", F.col("time"), F.col("next.time"))) / 60_000_000).alias("mean_minutes"),
    )


def bus_trips(inputs: TapInputs) -> DataFrame:
    """Trips and riders per day, station of boarding and station of leaving, for bus rides.

    Few bus riders tap out, so a rider is taken to leave where the card is used
    next that day, on a bus or at a station, and after the last ride where it was
    used first.  A card used once makes no trip.
    """
    buses = located_boardings(inputs).select(F.lit(0).alias("kind"), F.col("waktu_transaksi").alias("time"), "card_number_var", "shelter_name_var")
    stations = filter_successful(inputs.station_taps).where("gate_in_boo").select(
        F.lit(1).alias("kind"), F.col("waktu_transaksi").alias("time"), "card_number_var", "shelter_name_var"
    )
    chain = buses.unionByName(stations).dropna().distinct().withColumn("waktu_transaksi", to_service_date("time"))
    card_day = Window.partitionBy("card_number_var", "waktu_transaksi").orderBy("time", "kind", "shelter_name_var")
    chain = chain.select(
        "waktu_transaksi", "kind", "card_number_var", F.col("shelter_name_var").alias("from_station"),
        F.lead("shelter_name_var").over(card_day).alias("next"), F.lag("shelter_name_var").over(card_day).alias("previous"),
        F.first("shelter_name_var").over(card_day).alias("first"),
    )
    trips = chain.where("kind = 0 AND (next IS NOT NULL OR previous IS NOT NULL)")
    return trips.groupBy("waktu_transaksi", "from_station", F.coalesce("next", "first").alias("to_station")).agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("card_number_var").alias("riders")
    )

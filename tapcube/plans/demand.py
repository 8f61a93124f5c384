"""Named queries on where riders travel and what their fares add up to.

Each takes a SparkSession and the folder of the five inputs, as those in
``tapcube.plans.queries`` do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapcube.operators import revenue, stations, trips
from tapcube.operators.taps import unified_taps
from tapcube.sources.inputs import load_inputs


def bus_boardings_by_nearest_station(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bus boardings per day and nearest station, to see demand around stations."""
    return stations.boardings_by_nearest_station(load_inputs(spark, input_dir))


def station_trips_by_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trips between stations per day, from each card's entry and the exit after it."""
    return trips.station_trips(load_inputs(spark, input_dir).station_taps)


def bus_trips_by_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bus trips per day, each ending where the card is used next."""
    return trips.bus_trips(load_inputs(spark, input_dir))


def suggest_station_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """The listed stations closest in spelling to each unknown one, to mend the lookup."""
    inputs = load_inputs(spark, input_dir)
    return stations.station_match_suggestions(inputs.shelters, inputs.station_taps)


def revenue_overcount_by_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """How much of each day's reported revenue counts the same fare again."""
    return revenue.revenue_overcount(load_inputs(spark, input_dir))


def report_completeness_by_run(spark: SparkSession, input_dir: str, runs: int = 7) -> DataFrame:
    """How much of each day was in at each morning's run after it, to decide how long to re-run days."""
    return revenue.report_completeness(unified_taps(load_inputs(spark, input_dir)), runs)


def fare_cube_by_period(spark: SparkSession, input_dir: str) -> DataFrame:
    """Riders and revenue per day, week and month; riders of a longer period can't be added up from its days."""
    return revenue.fare_cube_by_period(unified_taps(load_inputs(spark, input_dir)))

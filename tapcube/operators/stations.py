"""Where stations are, which one is nearest to a position, and what a misspelt name may mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapcube import schemas
from tapcube.functions import to_service_date
from tapcube.operators.taps import filter_successful
from tapcube.sources.inputs import TapInputs

EARTH_RADIUS = 6_371_000.0

#: Edges in metres of the cells that are searched in turn; the last hold the whole sphere.
CELL_EDGES = tuple(1000.0 * 8**i for i in range(6))


def has_position() -> Column:
    """Whether a tap's coordinates are a place on Earth; readers without a fix report 0, 0."""
    lat, lon = F.col("p_latitude_flo"), F.col("p_longitude_flo")
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0) & ~((lat == 0.0) & (lon == 0.0))


def station_positions(shelters: DataFrame, station_taps: DataFrame) -> DataFrame:
    """Mean position of each listed station that has taps with a position: shelter_name_var, lat, lon.

    Each distinct pair of coordinates counts once, however many taps report it.
    """
    known = shelters.select("shelter_name_var").where(F.col("shelter_name_var").isNotNull()).distinct()
    places = filter_successful(station_taps).where(has_position()).select("shelter_name_var", "p_latitude_flo", "p_longitude_flo").distinct()
    return places.join(known, "shelter_name_var", "left_semi").groupBy("shelter_name_var").agg(
        F.avg("p_latitude_flo").alias("lat"), F.avg("p_longitude_flo").alias("lon")
    )


def great_circle_metres(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    a, b = F.radians(lat), F.radians(other_lat)
    chord = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(other_lon) - F.radians(lon)) / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _half(edge: float) -> int:
    """Cubes from the Earth's centre to beyond its surface."""
    return int(EARTH_RADIUS // edge) + 3


def _cell(lat: Column, lon: Column, edge: float) -> Column:
    """Number of the cube of space that holds a place."""
    a, b = F.radians(lat), F.radians(lon)
    number = F.lit(0).cast("bigint")
    for axis in (F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a)):
        number = number * (2 * _half(edge)) + F.floor(axis * EARTH_RADIUS / edge) + _half(edge)
    return number


def _steps_around(edge: float) -> list[int]:
    """Differences between a cube's number and those of itself and its 26 neighbours."""
    width = 2 * _half(edge)
    return [(x * width + y) * width + z for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]


def with_nearest_station(places: DataFrame, lat: str, lon: str, stations: DataFrame) -> DataFrame:
    """``places`` with the nearest of ``station_positions`` as shelter_name_var and its distance as metres.

    The search is exact at any distance.  Each station is entered in its cube of
    space and those around it, so a place finds in its own cube every station
    within the cube's edge.  If the best is farther than that, larger cubes are
    asked.  At equal distance the first name by code point wins.  Places are
    never multiplied: a cube's stations come as one array.  Without stations both
    new columns are NULL.
    """
    out = places.withColumn("_best", F.lit(None).cast("struct<metres:double,shelter_name_var:string>"))
    for i, edge in enumerate(CELL_EDGES):
        entered = stations.select(
            _cell(F.col("lat"), F.col("lon"), edge).alias("_own"), F.struct("shelter_name_var", "lat", "lon").alias("_station"),
            F.explode(F.lit(_steps_around(edge))).alias("_step"),
        )
        near = entered.groupBy((F.col("_own") + F.col("_step")).alias("_cell")).agg(F.collect_list("_station").alias("_near"))
        found = F.array_min(F.transform("_near", lambda s: F.struct(
            great_circle_metres(F.col(lat), F.col(lon), s["lat"], s["lon"]).alias("metres"), s["shelter_name_var"].alias("shelter_name_var")
        )))
        settled = F.col("_best.metres") <= (0.999 * CELL_EDGES[i - 1] if i else 0.0)
        out = out.withColumn("_cell", F.when(settled, None).otherwise(_cell(F.col(lat), F.col(lon), edge))).join(near, "_cell", "left")
        out = out.withColumn("_best", F.when(settled, F.col("_best")).otherwise(found)).drop("_cell", "_near")
    return out.select(*places.columns, "_best.shelter_name_var", "_best.metres")


def located_boardings(inputs: TapInputs) -> DataFrame:
    """Bus boardings with a position, each with its nearest station; re-ingested copies count once.

    Returns waktu_transaksi (the time), card_number_var, shelter_name_var and metres.
    """
    taps = filter_successful(inputs.bus_taps).where(has_position() & F.col("gate_in_boo") & F.col("waktu_transaksi").isNotNull())
    taps = taps.drop("insert_on_dtm").distinct().select("waktu_transaksi", "card_number_var", "p_latitude_flo", "p_longitude_flo")
    located = with_nearest_station(taps, "p_latitude_flo", "p_longitude_flo", station_positions(inputs.shelters, inputs.station_taps))
    return located.drop("p_latitude_flo", "p_longitude_flo").where(F.col("shelter_name_var").isNotNull())


def boardings_by_nearest_station(inputs: TapInputs) -> DataFrame:
    """Boardings, riders and mean distance per day and nearest station."""
    return located_boardings(inputs).groupBy(to_service_date("waktu_transaksi").alias("waktu_transaksi"), "shelter_name_var").agg(
        F.count(F.lit(1)).alias("boardings"), F.count_distinct("card_number_var").alias("riders"), F.avg("metres").alias("mean_metres")
    )


def _plain(name: str) -> Column:
    """A name without differences of case and spacing."""
    return F.regexp_replace(F.trim(F.lower(F.col(name))), " +", " ")


def _pairs_of_letters(name: Column) -> Column:
    """Distinct neighbouring characters of a name, with marks for its ends."""
    marked = F.concat(F.lit("\x02"), name, F.lit("\x03"))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.char_length(marked) - 1), lambda i: F.substr(marked, i, F.lit(2))))


def station_match_suggestions(shelters: DataFrame, station_taps: DataFrame) -> DataFrame:
    """For each station name on successful taps that the lookup lacks, the listed names closest to it.

    Names are compared without case and extra spaces, by the number of characters
    to insert, delete or replace.  All listed names at the least distance are
    returned.

    The name that shares most letter pairs bounds the least distance from above.
    No name whose length differs by more than that bound can be nearer, so only
    names of the remaining lengths are compared; none that could win is left out.
    """
    known = shelters.select(F.col("shelter_name_var").alias("suggested_name")).where("suggested_name IS NOT NULL").distinct()
    known = known.withColumn("_known", _plain("suggested_name"))
    taps = filter_successful(station_taps).where(F.col("waktu_transaksi").isNotNull() & F.col("shelter_name_var").isNotNull())
    unknown = (
        taps.join(known, F.col("shelter_name_var") == F.col("suggested_name"), "left_anti")
        .groupBy("shelter_name_var").agg(F.count(F.lit(1)).alias("taps"), F.sum("fare_int").alias("jumlah_amount"))
        .withColumn("_name", _plain("shelter_name_var"))
    )
    names = unknown.select("_name").distinct()
    plain = known.select("_known").distinct()
    likely = (
        names.select("_name", F.explode(_pairs_of_letters(F.col("_name"))).alias("pair"))
        .join(plain.select("_known", F.explode(_pairs_of_letters(F.col("_known"))).alias("pair")), "pair")
        .groupBy("_name", "_known").agg(F.count(F.lit(1)).alias("shared"))
        .groupBy("_name").agg(F.max_by("_known", F.struct("shared", "_known")).alias("_likely"))
    )
    # a name that shares no pair with any other may be as far away as the longest one
    longest = plain.agg(F.max(F.char_length("_known"))).scalar()
    bound = F.coalesce(F.levenshtein("_name", "_likely"), F.greatest(F.char_length("_name"), longest))
    lengths = F.sequence(F.greatest(F.char_length("_name") - F.col("_bound"), F.lit(0)), F.char_length("_name") + F.col("_bound"))
    near = (
        names.join(likely, "_name", "left").withColumn("_bound", bound)
        .select("_name", "_bound", F.explode(lengths).alias("_length"))
        .join(plain.withColumn("_length", F.char_length("_known")), "_length")
        .select("_name", "_known", F.levenshtein("_name", "_known").cast("bigint").alias("distance"))
    )
    nearest = near.groupBy("_name").agg(F.min(F.col("distance")).alias("distance"))
    matches = near.join(nearest, ["_name", "distance"], "left_semi")
    return unknown.join(matches, "_name").join(known, "_known").select("shelter_name_var", "suggested_name", "distance", "taps", "jumlah_amount")

"""The unified tap table: successful taps of both channels with their route.

Plan shape, for one or more service days::

    bus taps     -- status/day filter -- left join assignments (day, raw body) --+
                                                                                 +-- union -- left join routes -- distinct
    station taps -- status/day filter -- left join shelters (name) --------------+

Filters on the tap tables are written as time ranges so they reach the
Parquet scan.  The lookups are reduced to distinct (key, value) pairs before
joining: a repeated lookup row would only produce rows that the final
whole-row distinct removes, so dropping it early keeps the shuffle smaller
without changing the result.  Whether a lookup is broadcast is left to
Spark's size-checked planner and adaptive execution, so a lookup that grows
past the broadcast threshold falls back to a shuffle join instead of failing.
The final distinct is one hash aggregate with map-side pre-aggregation, so
heavy groups of exact copies collapse before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapcube import schemas
from tapcube.functions import day_range_predicate, normalize_body_no, to_service_date
from tapcube.sources.inputs import TapInputs, bind_by_name

Days = Iterable[dt.date] | None

# Successful taps that one task merges and writes.
TASK_TAPS = 500_000


def filter_successful(taps: DataFrame) -> DataFrame:
    """Keep taps whose status is exactly ``S`` (not ``s``, ``S `` or NULL)."""
    return taps.where(F.col("status_var") == F.lit(schemas.SUCCESS_STATUS))


def filter_service_days(taps: DataFrame, days: Days = None) -> DataFrame:
    """Keep taps whose local time falls on one of ``days``; all days if None.

    A tap with no time never belongs to a day.
    """
    ts = F.col("waktu_transaksi")
    if days is None:
        return taps.where(ts.isNotNull())
    return taps.where(day_range_predicate(ts, days))


def successful_taps(taps: DataFrame, days: Days = None) -> DataFrame:
    return filter_service_days(filter_successful(taps), days)


def assignments_for_days(assignments: DataFrame, days: Days = None, merge: bool = True) -> DataFrame:
    """(day, raw body number, route) assignments for ``days`` only, distinct if ``merge``."""
    a = assignments.select("tanggal_realisasi", "bus_body_no", "rute_realisasi")
    if days is not None:
        a = a.where(F.col("tanggal_realisasi").isin(sorted(set(days))))
    a = a.where(F.col("tanggal_realisasi").isNotNull() & F.col("bus_body_no").isNotNull())
    return a.distinct() if merge else a


def join_bus_assignment(taps: DataFrame, assignments: DataFrame) -> DataFrame:
    """Attach ``route_code``: the route the tapped bus ran on the tap's day.

    Matches on the exact day and the raw (not normalised) body number.  A bus
    with two routes that day gives two rows; no match keeps one row with a
    NULL code.
    """
    a = assignments.select(
        F.col("tanggal_realisasi").alias("_a_day"),
        F.col("bus_body_no").alias("_a_body"),
        F.col("rute_realisasi").alias("route_code"),
    )
    cond = (to_service_date(taps["waktu_transaksi"]) == a["_a_day"]) & (
        taps["no_body_var"] == a["_a_body"]
    )
    return taps.join(a, cond, "left").drop("_a_day", "_a_body")


def join_station_corridor(taps: DataFrame, shelters: DataFrame, merge: bool = True) -> DataFrame:
    """Attach ``route_code``: the corridor of the tapped station, by exact name.

    A station on two corridors gives two rows.  The lookup's own corridor
    name is not used; names come from the route lookup.
    """
    s = shelters.select(
        F.col("shelter_name_var").alias("_s_name"),
        F.col("corridor_code").alias("route_code"),
    ).where(F.col("_s_name").isNotNull())
    s = s.distinct() if merge else s
    return taps.join(s, taps["shelter_name_var"] == s["_s_name"], "left").drop("_s_name")


def name_routes(df: DataFrame, routes: DataFrame, merge: bool = True) -> DataFrame:
    """Attach ``route_name`` from the route lookup by exact ``route_code``.

    Serves both channels.  A code absent from the lookup keeps its code with a
    NULL name; a code listed with two names gives two rows.
    """
    r = routes.select(F.col("route_code").alias("_r_code"), "route_name").where(F.col("_r_code").isNotNull())
    r = r.distinct() if merge else r
    return df.join(r, df["route_code"] == r["_r_code"], "left").drop("_r_code")


def _coordinate(name: str):
    return F.col(name).try_cast(schemas.COORDINATE).alias(name)


def conform_bus_taps(df: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
    """Bus taps in the unified layout, without ``route_name``.

    The body number is normalised, station columns are NULL and the source is
    ``BUS``.  ``carry`` adds columns computed from the raw tap after the
    unified ones.
    """
    return df.select(
        "uuid",
        to_service_date("waktu_transaksi").alias("waktu_transaksi"),
        "armada_id_var",
        normalize_body_no("no_body_var").alias("no_body_var"),
        F.lit(None).cast("string").alias("shelter_name_var"),
        F.lit(None).cast("string").alias("terminal_name_var"),
        *_MEASURE_COLUMNS_HEAD,
        _coordinate("p_latitude_flo"),
        _coordinate("p_longitude_flo"),
        *_MEASURE_COLUMNS_TAIL,
        "route_code",
        F.lit(schemas.BUS_SOURCE).alias("transaction_source"),
        *carry,
    )


def conform_station_taps(df: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
    """Station taps in the unified layout, without ``route_name``.

    Fleet id and body number are NULL, the corridor is the route and the
    source is ``HALTE``.  ``carry`` is as for bus taps.
    """
    return df.select(
        "uuid",
        to_service_date("waktu_transaksi").alias("waktu_transaksi"),
        F.lit(None).cast("string").alias("armada_id_var"),
        F.lit(None).cast("string").alias("no_body_var"),
        "shelter_name_var",
        "terminal_name_var",
        *_MEASURE_COLUMNS_HEAD,
        _coordinate("p_latitude_flo"),
        _coordinate("p_longitude_flo"),
        *_MEASURE_COLUMNS_TAIL,
        "route_code",
        F.lit(schemas.STATION_SOURCE).alias("transaction_source"),
        *carry,
    )


_MEASURE_COLUMNS_HEAD = (
    "card_number_var",
    "card_type_var",
    "balance_before_int",
    "fare_int",
    "balance_after_int",
    "transcode_txt",
    "gate_in_boo",
)
_MEASURE_COLUMNS_TAIL = ("status_var", "free_service_boo", "insert_on_dtm")


def align_to_schema(
    df: DataFrame, schema: StructType = schemas.UNIFIED_TAPS, keep: Sequence[str] = ()
) -> DataFrame:
    """Coerce a result to a table's column order and types, then ``keep`` as they are."""
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields], *keep)


def dedupe_taps(df: DataFrame) -> DataFrame:
    """Merge rows equal in every column (NULLs compare equal)."""
    return df.distinct()


def union_channels(bus: DataFrame, station: DataFrame) -> DataFrame:
    """Append the two channels, keeping every row."""
    return bus.unionByName(station)


def matched_bus_taps(
    inputs: TapInputs, days: Days = None, merge_lookups: bool = True, carry: Sequence[Column] = ()
) -> DataFrame:
    """Successful bus taps of ``days`` with route codes, before naming and merging."""
    days = None if days is None else sorted(set(days))
    taps = successful_taps(inputs.bus_taps, days)
    assignments = assignments_for_days(inputs.assignments, days, merge_lookups)
    return conform_bus_taps(join_bus_assignment(taps, assignments), carry)


def matched_station_taps(
    inputs: TapInputs, days: Days = None, merge_lookups: bool = True, carry: Sequence[Column] = ()
) -> DataFrame:
    """Successful station taps of ``days`` with corridor codes, before naming and merging."""
    days = None if days is None else sorted(set(days))
    taps = successful_taps(inputs.station_taps, days)
    return conform_station_taps(join_station_corridor(taps, inputs.shelters, merge_lookups), carry)


def matched_taps(
    inputs: TapInputs,
    days: Days = None,
    channels: Iterable[str] | None = None,
    merge_lookups: bool = True,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Both channels matched and named, before equal rows are merged.

    With ``merge_lookups`` repeated lookup rows are dropped before the joins;
    the merged unified rows are the same either way, but without it every
    repeat yields its own matched row, as counting the merge's work needs.
    ``carry`` holds named columns computed from each raw tap, such as its
    hour, kept after the 21 unified columns.
    """
    channels = set(channels or (schemas.BUS_SOURCE, schemas.STATION_SOURCE))
    parts = []
    if schemas.BUS_SOURCE in channels:
        parts.append(matched_bus_taps(inputs, days, merge_lookups, carry))
    if schemas.STATION_SOURCE in channels:
        parts.append(matched_station_taps(inputs, days, merge_lookups, carry))
    combined = parts[0] if len(parts) == 1 else union_channels(*parts)
    named = name_routes(combined, inputs.routes, merge_lookups)
    unified = set(schemas.UNIFIED_TAPS.fieldNames())
    return align_to_schema(named, keep=[c for c in named.columns if c not in unified])


def unified_taps(inputs: TapInputs, days: Days = None, channels: Iterable[str] | None = None) -> DataFrame:
    """The unified tap table for ``days`` (every day if None).

    One row per distinct successful tap and matched route, with 21 columns;
    ``waktu_transaksi`` is the service day.  ``channels`` restricts it to
    ``BUS`` or ``HALTE``.
    """
    return dedupe_taps(matched_taps(inputs, days, channels))


def unified_days(inputs: TapInputs, taps_by_day: Mapping[dt.date, int]) -> DataFrame:
    """The unified tap table for days with that many successful taps, each task holding rows of one day.

    A day gets one task for every ``TASK_TAPS`` taps.  Equal rows go to the same
    task and are merged there, and routes are named last, so each tap moves
    once and without its route's name.
    """
    days = sorted(taps_by_day)
    schema = StructType([f for f in schemas.UNIFIED_TAPS.fields if f.name != "route_name"])
    coded = align_to_schema(union_channels(matched_bus_taps(inputs, days), matched_station_taps(inputs, days)), schema)
    if not days:
        return align_to_schema(name_routes(coded, inputs.routes))
    tasks = {day: -(-taps_by_day[day] // TASK_TAPS) for day in days}
    first = dict(zip(days, accumulate(tasks.values(), initial=0)))
    start, number = (F.create_map(*(F.lit(x) for pair in m.items() for x in pair))[F.col(schemas.DAY_COLUMN)] for m in (first, tasks))
    task = (start + F.pmod(F.xxhash64(*coded.columns), number)).cast("int")
    merged = dedupe_taps(coded.withColumn("_task", task).repartitionById(sum(tasks.values()), "_task")).drop("_task")
    return align_to_schema(name_routes(merged, inputs.routes))


def bus_channel_day(inputs: TapInputs, day: dt.date) -> DataFrame:
    """The bus half of one day's unified taps."""
    return unified_taps(inputs, [day], [schemas.BUS_SOURCE])


def station_channel_day(inputs: TapInputs, day: dt.date) -> DataFrame:
    """The station half of one day's unified taps."""
    return unified_taps(inputs, [day], [schemas.STATION_SOURCE])


def successful_taps_by_day(inputs: TapInputs, days: Days = None) -> dict[dt.date, int]:
    """Successful taps of each day among ``days`` (or any day) that has some, in order of days.

    Exactly the days on which the unified table, and so every report, has
    rows.  Reads only the time and status columns, with both filters pushed
    to the scan and the counts pre-aggregated per task; the result is at
    most one value per calendar day.
    """
    parts = [
        successful_taps(t, days).select(to_service_date("waktu_transaksi").alias("d"))
        for t in (inputs.bus_taps, inputs.station_taps)
    ]
    rows = parts[0].unionByName(parts[1]).groupBy("d").agg(F.count(F.lit(1)).alias("n")).collect()
    return dict(sorted((r["d"], r["n"]) for r in rows))


def service_days_present(inputs: TapInputs, days: Days = None) -> list[dt.date]:
    """Days among ``days`` (or any day) that have at least one successful tap."""
    return list(successful_taps_by_day(inputs, days))


def service_day_span(inputs: TapInputs) -> list[dt.date]:
    """Every calendar date from the first to the last day with a successful tap."""
    parts = [
        filter_successful(t).select(to_service_date("waktu_transaksi").alias("d"))
        for t in (inputs.bus_taps, inputs.station_taps)
    ]
    row = parts[0].unionByName(parts[1]).agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    if row is None or row["lo"] is None:
        return []
    span = (row["hi"] - row["lo"]).days
    return [row["lo"] + dt.timedelta(days=i) for i in range(span + 1)]


def latest_service_day(inputs: TapInputs) -> dt.date:
    """The last day with a successful tap; the default day of one-day queries."""
    span = service_day_span(inputs)
    if not span:
        raise ValueError("the tap inputs hold no successful tap")
    return span[-1]

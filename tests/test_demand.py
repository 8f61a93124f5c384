"""Stations, trips and revenue against reference SQL, brute force and hand-computed rows."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tapcube import schemas
from tapcube.operators import revenue, stations, trips
from tapcube.plans import demand, demand_sql
from tests.conftest import data_dir, duck, rows_of_duck, rows_of_spark

PAIRS = [
    (demand.bus_boardings_by_nearest_station, demand_sql.BUS_BOARDINGS_BY_NEAREST_STATION),
    (demand.station_trips_by_day, demand_sql.STATION_TRIPS_BY_DAY),
    (demand.bus_trips_by_day, demand_sql.BUS_TRIPS_BY_DAY),
    (demand.revenue_overcount_by_day, demand_sql.REVENUE_OVERCOUNT_BY_DAY),
    (demand.report_completeness_by_run, demand_sql.REPORT_COMPLETENESS_BY_RUN),
    (demand.fare_cube_by_period, demand_sql.FARE_CUBE_BY_PERIOD),
]


def _near(row):
    """Means may differ in their last digits, as sums of doubles depend on order."""
    return tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,oracle", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_query_matches_sql(spark, folder, query, oracle):
    path = data_dir(folder)
    got, want = rows_of_spark(query(spark, path)), rows_of_duck(duck(path), oracle)
    assert got and got == [_near(row) for row in want]


def test_nearest_station_at_any_distance(spark):
    # places made up for the test: beside the date line and a pole, far from all, and between two twins
    known = spark.createDataFrame(
        [("b", 0.0, 179.999), ("a", 89.999, 10.0), ("twin 2", 10.0, 10.001), ("twin 1", 10.0, 10.001), ("far", -40.0, -70.0)],
        "shelter_name_var string, lat double, lon double",
    )
    places = [(0.0, -179.999), (89.999, -170.0), (10.0, 10.0), (-39.0, -69.0), (-90.0, 0.0), (5.0, 100.0)]
    found = stations.with_nearest_station(spark.createDataFrame(places, "y double, x double"), "y", "x", known)
    names = {(r.y, r.x): (r.shelter_name_var, r.metres) for r in found.collect()}
    assert [names[p][0] for p in places] == ["b", "a", "twin 1", "far", "far", "b"]
    assert names[places[0]][1] == pytest.approx(222.39, abs=0.01)
    nothing = stations.with_nearest_station(spark.createDataFrame(places, "y double, x double"), "y", "x", known.limit(0))
    assert {r.metres for r in nothing.collect()} == {None}


def test_nearest_station_plan_has_no_cross_join(spark):
    plan = demand.bus_boardings_by_nearest_station(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan and "Python" not in plan


def test_station_trips_by_hand(spark):
    def at(second):
        return dt.datetime(2026, 3, 2, 8, 0, second)

    # one card: enters A, leaves and re-enters B in the same second, leaves at an unknown station
    taps = [(at(0), 7, True, "A"), (at(30), 7, True, "B"), (at(30), 7, False, "B"), (at(30), 7, False, "B"), (at(45), 7, False, None), (at(50), None, True, "A"), (None, 7, True, "A")]
    df = spark.createDataFrame([(*t, "S") for t in taps], "waktu_transaksi timestamp_ntz, card_number_var long, gate_in_boo boolean, shelter_name_var string, status_var string")
    got = {(r.from_station, r.to_station): (r.trips, r.riders, r.mean_minutes) for r in trips.station_trips(df).collect()}
    assert got == {("A", "B"): (1, 1, 0.5), ("B", None): (1, 1, 0.25)}


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd", "made up"])
def test_station_suggestions_are_the_nearest(spark, folder):
    if folder == "made up":
        shelters = spark.createDataFrame([(n,) for n in ["Kota", "Kota  ", "Pasar Baru – Utara", "Ü", None, "abcdefghijklmnop"]], "shelter_name_var string")
        names = ["kota", "Kotta", "zzzzzzzzz", "", "Pasar Baru - Utara", "ü", "–", "Kota", None]
        taps = spark.createDataFrame([(n, "S", dt.datetime(2026, 3, 1), 5) for n in names * 2], "shelter_name_var string, status_var string, waktu_transaksi timestamp_ntz, fare_int long")
    else:
        shelters, taps = _inputs(spark, data_dir(folder))
    got = {}
    for r in stations.station_match_suggestions(shelters, taps).collect():
        got.setdefault((r.shelter_name_var, r.taps, r.jumlah_amount), {})[r.suggested_name] = r.distance
    known = {r[0] for r in shelters.select("shelter_name_var").collect()} - {None}
    seen = taps.where("status_var = 'S' AND waktu_transaksi IS NOT NULL AND shelter_name_var IS NOT NULL").groupBy("shelter_name_var").agg(F.count(F.lit(1)), F.sum("fare_int"))
    want = {}
    for name, n, amount in seen.collect():
        if name not in known:
            near = {k: _distance(*(re.sub(" +", " ", x.lower().strip(" ")) for x in (name, k))) for k in known}
            want[name, n, amount] = {k: d for k, d in near.items() if d == min(near.values())}
    assert got == want and got


def _inputs(spark, path):
    from tapcube.sources.inputs import load_inputs

    inputs = load_inputs(spark, path)
    return inputs.shelters, inputs.station_taps


def test_revenue_levels_by_hand(spark):
    from tapcube.operators.revenue import revenue_overcount
    from tapcube.sources.inputs import TapInputs

    # one tap of 10 with two routes, ingested twice: 4 rows report 40, of which 10 was charged
    tap = {f.name: None for f in schemas.STATION_TAPS.fields} | {"uuid": "t", "waktu_transaksi": dt.datetime(2026, 3, 2), "status_var": "S", "fare_int": 10, "shelter_name_var": "A"}
    rows = [tuple((tap | {"insert_on_dtm": i}).values()) for i in ("x", "y", "y")]
    empty = {t: spark.createDataFrame([], s) for t, s in (("routes", schemas.ROUTE_LOOKUP), ("assignments", schemas.BUS_ASSIGNMENTS), ("bus_taps", schemas.BUS_TAPS))}
    inputs = TapInputs(shelters=spark.createDataFrame([("A", "1", None), ("A", "2", None)], schemas.SHELTER_CORRIDORS), station_taps=spark.createDataFrame(rows, schemas.STATION_TAPS), **empty)
    (row,) = revenue_overcount(inputs).collect()
    assert tuple(row)[2:] == (40, 20, 10, 10)


def test_riders_of_periods_are_counted_card_by_card(spark):
    # made-up taps: one card on two days and in both directions, one without a direction, and one tap without a card
    first, second = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    rows = [(first, "x", "1", "one", 10, True, 7), (second, "x", "1", "one", 10, False, 7), (second, "x", "1", "one", 5, None, 8), (second, "x", "1", "one", None, True, None)]
    names = "waktu_transaksi date, card_type_var string, route_code string, route_name string, fare_int long, gate_in_boo boolean, card_number_var long"
    cube = revenue.fare_cube_by_period(spark.createDataFrame(rows, names))
    got = {(r.by_direction, r.gate_in_boo): (r.jumlah_pelanggan, r.jumlah_amount) for r in cube.where("period = 'week' AND split = 'route'").collect()}
    assert got == {(False, None): (2, 25), (True, True): (1, 10), (True, False): (1, 10), (True, None): (1, 5)}
    # the rows of a card meet in one task before they are counted for the groups
    assert "RepartitionByExpression [card_number_var" in cube._jdf.queryExecution().optimizedPlan().toString()

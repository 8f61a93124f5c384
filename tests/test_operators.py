"""Checks that SQL cannot state: approximate counts, column functions, re-runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tapcube import schemas
from tapcube.functions import day_range_predicate, normalize_body_no, parse_assignment_date
from tapcube.plans import queries as q
from tapcube.plans.locations import new_run_dir
from tapcube.sources.inputs import load_inputs, read_raw
from tests.conftest import INPUTS, data_dir, rows_of_spark

APPROX = [
    (q.approx_card_type_report_all_days, q.report_by_card_type_all_days, ["card_type_var", "gate_in_boo"]),
    (q.approx_route_report_all_days, q.report_by_route_all_days, ["route_code", "route_name", "gate_in_boo"]),
    (q.approx_fare_report_all_days, q.report_by_fare_all_days, ["fare_int", "gate_in_boo"]),
]


def _key(row, keys):
    return (row[schemas.DAY_COLUMN],) + tuple(row[k] for k in keys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("approx,exact,keys", APPROX, ids=[a[0].__name__ for a in APPROX])
def test_approx_report_within_bound(spark, folder, approx, exact, keys):
    path = data_dir(folder)
    got = {_key(r, keys): r for r in approx(spark, path).collect()}
    want = {_key(r, keys): r for r in exact(spark, path).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g["jumlah_amount"] == w["jumlah_amount"], k
        n, m = w["jumlah_pelanggan"], g["jumlah_pelanggan"]
        if n == 0:
            assert m == 0, k
        elif n < 40:
            assert abs(m - n) <= 2, (k, m, n)
        else:
            assert abs(m - n) <= 0.05 * n, (k, m, n)


def test_normalize_body_no(spark):
    # made-up body numbers covering padding, cutting, junk and short values
    cases = [
        ("BRT53_A", "BRT-053"),
        ("KLG5022-", "KLG-502"),
        (" ABC12", " AB-012"),
        ("MYS-0007", "MYS-000"),
        ("DMR", "DMR-000"),
        ("AB", "AB-000"),
        ("", "-000"),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "raw string")
    got = [r[0] for r in df.select(normalize_body_no("raw")).collect()]
    assert got == [want for _, want in cases]


def test_day_range_predicate_bounds(spark):
    days = [dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 5)]
    times = [
        "2026-03-01 23:59:59", "2026-03-02 00:00:00", "2026-03-03 23:59:59.999",
        "2026-03-04 00:00:00", "2026-03-05 12:00:00", "2026-03-06 00:00:00",
    ]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("ts"), "t"
    )
    kept = [r["t"] for r in df.where(day_range_predicate(F.col("ts"), days)).collect()]
    assert sorted(kept) == [
        "2026-03-02 00:00:00", "2026-03-03 23:59:59.999", "2026-03-05 12:00:00",
    ]
    assert df.where(day_range_predicate(F.col("ts"), [])).count() == 0


def test_parse_assignment_date(spark):
    ok = spark.createDataFrame([("7/30/2025",), ("03/09/2026",), (None,)], "d string")
    got = [r[0] for r in ok.select(parse_assignment_date("d")).collect()]
    assert got == [dt.date(2025, 7, 30), dt.date(2026, 3, 9), None]
    bad = spark.createDataFrame([("2025-07-30",)], "d string")
    with pytest.raises(PySparkException):
        bad.select(parse_assignment_date("d")).collect()


def test_reprocess_twice_counts_once(spark):
    path = data_dir("sf0.001")
    warehouse_dir = new_run_dir(spark, "rerun")
    first = rows_of_spark(q.reprocess_days(spark, path, warehouse_dir=warehouse_dir))
    second = rows_of_spark(q.reprocess_days(spark, path, warehouse_dir=warehouse_dir))
    assert first == second
    stored = q.new_warehouse(spark, warehouse_dir).read_days(schemas.ROUTE_TABLE)
    days = sorted({r[1] for r in first})
    want = q.report_by_route_all_days(spark, path).where(F.col(schemas.DAY_COLUMN).isin(days))
    assert rows_of_spark(stored) == rows_of_spark(want.select(*stored.columns))


def test_csv_folder_equals_parquet_folder(spark):
    """Inputs in CSV, with empty text, NULLs and reordered columns, are staged as from Parquet."""
    parquet, csv = new_run_dir(spark, "parquet"), new_run_dir(spark, "csv")
    for name in INPUTS:
        raw = read_raw(spark, data_dir("sf0.001"), name)
        if name == "route_lookup":
            # made-up rows: one with empty text, one with NULL
            raw = raw.unionByName(spark.createDataFrame([("", "x"), (None, "")], raw.schema))
        raw.write.parquet(f"{parquet}/{name}.parquet")
        raw.select(*reversed(raw.columns)).write.option("header", True).option("escape", '"').option(
            "ignoreLeadingWhiteSpace", False
        ).option("ignoreTrailingWhiteSpace", False).csv(f"{csv}/{name}.csv")
    expected, found = load_inputs(spark, parquet), load_inputs(spark, csv)
    for part in ("routes", "assignments", "shelters", "bus_taps", "station_taps"):
        a, b = getattr(expected, part), getattr(found, part)
        assert a.schema.simpleString() == b.schema.simpleString()
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), part

"""CSV files read by many tasks, against the rows they were written from."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tapcube.sources.csv_files import csv_text
from tapcube.sources.inputs import scan_csv

SCHEMA = StructType([StructField("name", StringType()), StructField("n", LongType()), StructField("note", StringType())])


def _field(value) -> str:
    if value is None:
        return ""
    text = str(value)
    return '"' + text.replace('"', '""') + '"' if text == "" or set(text) & set(',"\r\n') else text


def _write(path, columns, rows, line_break="\n"):
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(",".join(columns) + line_break)
        for row in rows:
            f.write(",".join(_field(row[c]) for c in columns) + line_break)


@pytest.fixture
def small_splits(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "64", "spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "60"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_quoted_line_breaks_across_splits(spark, tmp_path, small_splits):
    # made-up text, much of it longer than a split and full of quotes and line breaks
    rng = random.Random(9)
    parts = ["a", "é", '"', '""', ",", "\n", "\n\n", "\r\n", " ", "NA", "007", "x" * 90, "\n" * 70]
    files = {}
    for number, (columns, line_break) in enumerate([(["n", "note", "name"], "\n"), (["extra", "note", "n", "name"], "\r\n"), (["name", "n", "note"], "\n")]):
        rows = [{"name": rng.choice([None, "", "".join(rng.choices(parts, k=rng.randint(1, 6)))]), "n": rng.choice([None, i]), "note": "".join(rng.choices(parts[:5], k=2)), "extra": "x"} for i in range(40)]
        _write(tmp_path / f"{number}.csv", columns, rows, line_break)
        files[number] = rows
    key = lambda r: tuple((v is None, str(v)) for v in r)
    got = scan_csv(spark, str(tmp_path), SCHEMA)
    assert got.rdd.getNumPartitions() > 3
    want = [(r["name"], r["n"], r["note"]) for rows in files.values() for r in rows]
    assert sorted(map(tuple, got.collect()), key=key) == sorted(want, key=key)


def test_bad_values_name_their_column(spark, tmp_path):
    _write(tmp_path / "a.csv", ["n", "name", "note"], [{"n": "3,500", "name": "x", "note": None}])
    with pytest.raises(PySparkException, match="column n holds no valid bigint: 3,500"):
        scan_csv(spark, str(tmp_path), SCHEMA).collect()
    _write(tmp_path / "a.csv", ["n", "name"], [])
    with pytest.raises(ValueError, match="no column note"):
        scan_csv(spark, str(tmp_path), SCHEMA)
    (tmp_path / "a.csv").write_text("n,name,note\n1,2\n")
    with pytest.raises(Exception, match="MALFORMED"):
        scan_csv(spark, str(tmp_path), SCHEMA).collect()


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    with open(tmp_path / "a.csv", "w", newline="") as f:
        csv.writer(f).writerows([["code", "day"], [7, "2026-03-01"], [8, "two\nlines"]])
    df = scan_csv(spark, str(tmp_path))
    assert dict(df.dtypes) == {"code": "int", "day": "string"} and df.count() == 2


def test_a_record_is_parsed_once_for_all_columns(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("a,b,c\n1,2,3\n")
    rows = csv_text(spark, str(tmp_path / "rows.csv"), ["c", "a", "b"])
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1
    assert [tuple(r) for r in rows.collect()] == [("3", "1", "2")]

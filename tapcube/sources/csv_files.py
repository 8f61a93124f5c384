"""Header CSV files as rows of text, with every file read by many tasks.

A file is split like any text file, although quoted fields may hold line breaks.
Quotes inside a field are doubled, so a line break lies inside a field exactly
when an odd number of quotes precedes it.  A first pass counts the quotes of each
split.  The count is odd only where a split's border cuts through a quoted field,
so the driver keeps the few splits of that kind, and one header line per file.
The second pass then knows for each split whether it begins inside a field.
"""

from __future__ import annotations

import csv
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Stands for a quoted empty field while CSV text is read, so that it differs from NULL.
EMPTY_TEXT = "\x00empty\x00"

#: A record in one split, the end of one that began in an earlier split, and the start of one that ends in a later split.
WHOLE, END, START = range(3)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select("_metadata.file_path", "_metadata.file_block_start", "value")


def _grouping() -> Callable[[pa.RecordBatch], Iterator[tuple[str, int, pa.StringArray]]]:
    """A function that groups the lines of a batch by the split (file, start) that they stand in, in order.

    It is an inner function, so Spark sends it along with the tasks and the workers need not have this library.
    """

    def runs(batch: pa.RecordBatch) -> Iterator[tuple[str, int, pa.StringArray]]:
        if batch.num_rows:
            file, start, lines = batch.columns
            new = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(start[1:], start[:-1]))
            ends = [*(np.flatnonzero(new.to_numpy(zero_copy_only=False)) + 1).tolist(), batch.num_rows]
            for first, end in zip([0, *ends], ends):
                yield file[first].as_py(), start[first].as_py(), lines[first:end]

    return runs


def _splits(lines: DataFrame) -> DataFrame:
    """For each split: file, start, whether it has an odd number of quotes, and a file's first line."""
    runs = _grouping()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, list] = {}
        for batch in batches:
            for file, start, own in runs(batch):
                split = found.setdefault((file, start), [0, None if start else own[0].as_py()])
                split[0] += pc.sum(pc.count_substring(own, '"')).as_py()
        rows = [(*split, quotes % 2 == 1, header) for split, (quotes, header) in found.items()]
        types = (pa.string(), pa.int64(), pa.bool_(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["file", "start", "odd", "header"])

    return lines.mapInArrow(count, "file string, start long, odd boolean, header string")


def _records(lines: DataFrame, odd: dict[str, list[int]]) -> DataFrame:
    """Lines joined to records: file, start (of the split), kind, record.  Header lines and blank lines are left out."""
    runs = _grouping()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, held, kind, inside, header = None, [], WHOLE, False, False
        for batch in batches:
            for file, start, own in runs(batch):
                if (file, start) != split:
                    if held:
                        yield _batch(*split, [(START if kind == WHOLE else END, "\n".join(held))])
                    split, held, header = (file, start), [], start == 0
                    inside = bisect_left(odd.get(file, ()), start) % 2 == 1
                    kind = END if inside else WHOLE
                cuts = pc.bit_wise_and(pc.count_substring(own, '"'), 1)
                if not inside and not pc.any(cuts.cast(pa.bool_())).as_py():
                    # no field holds a line break, so each line is a record
                    own, header = own[1:] if header else own, False
                    own = pc.replace_substring_regex(own, r"\r\z", "")
                    yield _batch(file, start, own.filter(pc.not_equal(own, "")))
                    continue
                out = []
                for line, cut in zip(own.to_pylist(), cuts.to_pylist()):
                    held.append(line)
                    inside ^= cut == 1
                    if not inside:
                        # a file written with both line-break characters leaves the first one here
                        record = "\n".join(held).removesuffix("\r")
                        if not header and (record or kind == END):
                            out.append((kind, record))
                        held, kind, header = [], WHOLE, False
                yield _batch(file, start, out)
        if held:
            yield _batch(*split, [(START if kind == WHOLE else END, "\n".join(held))])

    def _batch(file: str, start: int, records: list[tuple[int, str]] | pa.StringArray) -> pa.RecordBatch:
        n = len(records)
        if isinstance(records, list):
            kinds, records = pa.array([k for k, _ in records], pa.int32()), pa.array([r for _, r in records], pa.string())
        else:
            kinds = pa.repeat(pa.scalar(WHOLE, pa.int32()), n)
        return pa.RecordBatch.from_arrays([pa.repeat(file, n), pa.repeat(start, n), kinds, records], ["file", "start", "kind", "record"])

    return lines.mapInArrow(join, "file string, start long, kind int, record string")


def csv_records(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, str]]:
    """The records of the CSV files at ``path`` as (file, record), and each file's header line."""
    lines = _lines(spark, path)
    headers, odd = {}, {}
    for file, start, is_odd, header in _splits(lines).where("odd OR header IS NOT NULL").collect():
        if header is not None:
            headers[file] = header.removesuffix("\r").removeprefix("\ufeff")
        if is_odd:
            odd.setdefault(file, []).append(start)
    found = _records(lines, {file: sorted(starts) for file, starts in odd.items()})
    whole = found.where(F.col("kind") == WHOLE).select("file", "record")
    if not odd:
        return whole, headers
    # at most two pieces for each split: put those of a record together
    order = Window.partitionBy("file").orderBy("start", "kind")
    pieces = found.where(F.col("kind") != WHOLE).withColumn("number", F.count_if(F.col("kind") == START).over(order))
    pieces = pieces.groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "record"))).alias("pieces"))
    return whole.unionByName(pieces.select("file", F.array_join("pieces.record", "\n").alias("record"))), headers


def csv_text(spark: SparkSession, path: str, names: Iterable[str]) -> DataFrame:
    """The columns ``names`` of header CSV files, as text.

    Columns are bound by each file's own header, in whatever order they come; a
    file without one of them fails the read.  An empty field is NULL and a quoted
    empty one ``EMPTY_TEXT``.  A record with more or fewer fields than the header
    fails the job.
    """
    records, headers = csv_records(spark, path)
    kinds = sorted(set(headers.values()))
    names = list(names)
    if not kinds:
        return spark.createDataFrame([], StructType([StructField(n, StringType()) for n in names]))
    if len(kinds) > 1:
        numbers = spark.createDataFrame([(file, kinds.index(header)) for file, header in headers.items()], "file string, header int")
        records = records.join(F.broadcast(numbers), "file")
    options = {"escape": '"', "emptyValue": EMPTY_TEXT, "mode": "FAILFAST", "maxCharsPerColumn": "-1"}
    parsed: dict[str, Column] = {}
    for number, header in enumerate(kinds):
        fields = _header_fields(header)
        if missing := [n for n in names if n not in fields]:
            raise ValueError(f"{path}: no column {', '.join(missing)} in the header {header!r}")
        row = F.from_csv("record", ", ".join(f"c{i} string" for i in range(len(fields))), options)
        if len(kinds) > 1:
            row = F.when(F.col("header") == number, row)
        # exploding keeps the parsed record whole; else Spark parses it again for each column
        records = records.select("*", F.explode(F.array(row)).alias(f"row{number}"))
        for name in names:
            value = F.col(f"row{number}.c{fields.index(name)}")
            parsed[name] = F.when(F.col("header") == number, value).otherwise(parsed[name]) if name in parsed else value
    return records.select(*(value.alias(name) for name, value in parsed.items()))


def _header_fields(header: str) -> list[str]:
    return next(csv.reader([header]))

"""The warehouse: staged tables and day-partitioned fact and report tables.

Tables live in two namespaces, ``staging`` and ``cube``, created as catalog
databases under one root folder.  The four derived tables are Parquet tables
partitioned by ``waktu_transaksi``, so a day is one partition and reads of a
day are pruned to it.

Rows are never replaced in place.  Each load or replacement writes a new version
folder below its table's folder, marks it as complete, and then points the table
or its days to it.  A job that fails before the mark changes nothing, readers of
the old version are not disturbed, and a new process finds each table and day in
its newest complete version, also without a lasting catalog.  ``remove_superseded``
deletes older versions that the same object wrote; those of earlier processes stay
on storage until the owner's retention rules remove them.  One writer per table
is assumed.

``prefix`` names the physical databases (``<prefix>staging``), so that
separate environments, or separate runs sharing a session, do not see each
other's tables.  Without one, a second root opened in a session gets a prefix of
its own.  Job summaries always use the logical names.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
import zlib
from collections.abc import Iterable, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapcube import schemas
from tapcube.sources.files import Files
from tapcube.sources.inputs import bind_by_name

Table = tuple[str, str]

#: Empty file that marks a version folder as complete.
COMPLETE = "_COMPLETE"

#: Codec of the data files; taps take a third less room than with Spark's default.
COMPRESSION = "zstd"

#: Rows of an appended batch in one file.
FILE_ROWS = 500_000

#: Bytes that one data file of a compacted day may hold.
FILE_BYTES = 128 << 20


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """Catalog tables of the fare-card jobs under one root folder."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark, self.root)
        self.prefix = prefix
        self._written: dict[Table, list[str]] = {}
        if not prefix and self._taken():
            self.prefix = f"w{zlib.crc32(self.files.qualified(self.root).encode()):08x}_"
        for namespace in (schemas.STAGING, schemas.CUBE):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(namespace)}` LOCATION '{self.location(namespace)}'")

    def _taken(self) -> bool:
        """Whether the session's catalog uses the plain namespaces for another root."""
        catalog = self.spark.catalog
        return any(
            catalog.databaseExists(n) and catalog.getDatabase(n).locationUri != self.files.qualified(self.location(n))
            for n in (schemas.STAGING, schemas.CUBE)
        )

    # -- naming ---------------------------------------------------------
    def database(self, namespace: str) -> str:
        return f"{self.prefix}{namespace}"

    def table_id(self, table: Table) -> str:
        return f"`{self.database(table[0])}`.`{table[1]}`"

    def location(self, namespace: str) -> str:
        return f"{self.root}/{namespace}.db"

    def folder(self, table: Table) -> str:
        return f"{self.location(table[0])}/{table[1]}"

    # -- versions ---------------------------------------------------------
    def _new_version(self, table: Table) -> str:
        """A fresh folder whose name sorts after all earlier ones."""
        version = f"{self.folder(table)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        self._written.setdefault(table, []).append(version)
        return version

    def _versions(self, table: Table) -> list[str]:
        """Complete versions of a table, oldest first."""
        folder = self.folder(table)
        names = sorted(self.files.list_dirs(folder)) if self.files.exists(folder) else []
        return [f"{folder}/{n}" for n in names if n.startswith("v") and self.files.exists(f"{folder}/{n}/{COMPLETE}")]

    def _day_folders(self, table: Table) -> dict[dt.date, list[str]]:
        """Each day's folders in complete versions, oldest first; the last is the one in use."""
        found: dict[dt.date, list[str]] = {}
        for version in self._versions(table):
            for name in self.files.list_dirs(version):
                if name.startswith(f"{schemas.DAY_COLUMN}="):
                    found.setdefault(dt.date.fromisoformat(name.split("=", 1)[1]), []).append(f"{version}/{name}")
        return found

    # -- creation -------------------------------------------------------
    def _known(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(table[0])}.{table[1]}")

    def init(self) -> None:
        """Attach the four day tables as stored under the root, or create them empty."""
        for table, (schema, _) in schemas.DAY_TABLES.items():
            if self._known(table):
                continue
            self.files.mkdirs(self.folder(table))
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.table_id(table)} ({_ddl(schema)}) USING parquet "
                f"PARTITIONED BY (`{schemas.DAY_COLUMN}`) LOCATION '{self.folder(table)}'"
            )
            self._point_days(table, {day: folders[-1] for day, folders in self._day_folders(table).items()})

    # -- whole tables ---------------------------------------------------
    def replace_table(self, df: DataFrame, table: Table) -> None:
        """Replace a staged table's rows and schema; a load that fails leaves the old ones."""
        version = self._new_version(table)
        df.write.parquet(version, compression=COMPRESSION)
        self.files.touch(f"{version}/{COMPLETE}")
        self._point_table(table, version, df.schema)

    def _point_table(self, table: Table, version: str, schema: StructType) -> None:
        if self._known(table):
            if _ddl(self.spark.table(self.table_id(table)).schema) == _ddl(schema):
                self.spark.sql(f"ALTER TABLE {self.table_id(table)} SET LOCATION '{version}'")
                return
            self.spark.sql(f"DROP TABLE {self.table_id(table)}")
        self.spark.sql(f"CREATE TABLE {self.table_id(table)} ({_ddl(schema)}) USING parquet LOCATION '{version}'")

    def append_once(self, df: DataFrame, table: Table, key: str) -> None:
        """Append rows to a staged table, unless rows under ``key`` were appended before.

        Files are written aside and named after ``key`` and their number, which
        follows from the number of rows.  An attempt that stopped half-way is
        therefore overwritten by the next one, never added to it.
        """
        if not self._versions(table):
            self.replace_table(df.limit(0), table)
        version = self._versions(table)[-1]
        done, rows = f"{version}/_appended-{key}", df.count()
        if not rows or self.files.exists(done):
            return
        aside = f"{version}/_aside-{uuid.uuid4().hex}"
        df.repartition(-(-rows // FILE_ROWS)).write.parquet(aside, compression=COMPRESSION)
        for number, part in enumerate(self.files.list_parts(aside)):
            self.files.replace(part, f"{version}/part-{key}-{number:05d}.parquet")
        self.files.touch(done)
        self.files.remove_own(aside)

    def _current(self, table: Table) -> DataFrame:
        """The table as stored now.

        A session caches a table's file listing.  Another session (a
        streaming micro-batch runs in its own) or another process may have
        added files since, so the listing is refreshed before each read.
        """
        if not self._known(table) and (versions := self._versions(table)):
            self._point_table(table, versions[-1], self.spark.read.parquet(versions[-1]).schema)
        self.spark.catalog.refreshTable(self.table_id(table))
        return self.spark.table(self.table_id(table))

    def read_table(self, table: Table, schema: StructType | None = None) -> DataFrame:
        df = self._current(table)
        return df if schema is None else bind_by_name(df, schema)

    # -- day tables -----------------------------------------------------
    def read_days(self, table: Table, days: Iterable[dt.date] | None = None) -> DataFrame:
        """All columns of a day table, in logical order, for ``days`` (all if None).

        The day filter prunes partitions, so only those days' files are read.
        """
        schema = schemas.DAY_TABLES[table][0]
        df = self._current(table)
        if days is not None:
            df = df.where(F.col(schemas.DAY_COLUMN).isin(sorted(set(days))))
        return bind_by_name(df, schema)

    def replace_days(
        self,
        df: DataFrame,
        table: Table,
        days: Iterable[dt.date],
        present_days: Iterable[dt.date] | None = None,
        dealt: bool = False,
    ) -> None:
        """Make ``days`` of ``table`` hold exactly the rows of ``df`` on those days.

        ``present_days`` are the requested days on which ``df`` has rows; when
        the caller knows them, no extra pass over ``df`` is needed.  The other
        requested days become empty.  Days not requested are untouched.  When several days are
        written, the rows are first rebalanced by day, so a task writes a file
        for a few days, not for every day; ``dealt`` says that they already are.
        """
        days = sorted(set(days))
        if not days:
            return
        schema = schemas.DAY_TABLES[table][0]
        target = self.spark.table(self.table_id(table)).columns  # partition column last
        rows = bind_by_name(df, schema).where(F.col(schemas.DAY_COLUMN).isin(days))
        if present_days is None:
            present = sorted(r[0] for r in rows.select(schemas.DAY_COLUMN).distinct().collect())
        else:
            present = sorted(set(present_days) & set(days))
        version = self._new_version(table)
        if present:
            out = rows.select(*target)
            if len(present) > 1 and not dealt:
                # Cluster rows by day before writing so each task writes few
                # day folders; adaptive execution splits a heavy day and
                # merges light ones into tasks of the advisory size.
                out = out.hint("rebalance", schemas.DAY_COLUMN)
            out.write.partitionBy(schemas.DAY_COLUMN).parquet(version, compression=COMPRESSION)
        self._complete_days(table, version, days)

    def _complete_days(self, table: Table, version: str, days: Iterable[dt.date]) -> None:
        """Mark a version as complete, with an empty folder for each day without rows, and switch to it."""
        folders = {day: f"{version}/{schemas.DAY_COLUMN}={day.isoformat()}" for day in days}
        for folder in folders.values():
            self.files.mkdirs(folder)
        self.files.touch(f"{version}/{COMPLETE}")
        self._point_days(table, folders)

    def _days(self, table: Table) -> set[dt.date]:
        """Days that have a folder."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.table_id(table)}").collect()
        return {dt.date.fromisoformat(r[0].split("=", 1)[1]) for r in rows}

    def _point_days(self, table: Table, folders: Mapping[dt.date, str]) -> None:
        known = self._days(table)
        places = {
            day: f"PARTITION (`{schemas.DAY_COLUMN}` = DATE'{day.isoformat()}')" for day in folders
        }
        for day in sorted(known & set(folders)):
            self.spark.sql(f"ALTER TABLE {self.table_id(table)} {places[day]} SET LOCATION '{folders[day]}'")
        new = " ".join(f"{places[day]} LOCATION '{folders[day]}'" for day in sorted(set(folders) - known))
        if new:
            self.spark.sql(f"ALTER TABLE {self.table_id(table)} ADD {new}")

    def append(self, df: DataFrame, table: Table, days: Iterable[dt.date]) -> None:
        """Append rows of ``days`` to a day table."""
        missing = set(days) - self._days(table)
        if missing:
            self._complete_days(table, self._new_version(table), missing)
        schema = schemas.DAY_TABLES[table][0]
        target = self.spark.table(self.table_id(table)).columns
        bind_by_name(df, schema).select(*target).write.insertInto(self.table_id(table))

    # -- upkeep ---------------------------------------------------------
    def compact_days(self, table: Table, file_bytes: int = FILE_BYTES) -> dict[dt.date, tuple[int, int]]:
        """Rewrite days that many appends have split into more files than their size needs.

        A day of up to ``file_bytes`` becomes one file, a larger one as many as
        that takes.  Rows are kept as they are, repeats included, and a day is
        switched to its new files in one step.  Days that are compact already are
        not touched.  Returns each day's number of files before and after.
        """
        folders = {day: own[-1] for day, own in self._day_folders(table).items()}
        before = {day: self.files.data_files(folder) for day, folder in folders.items()}
        wanted = {day: max(1, -(-sum(files.values()) // file_bytes)) for day, files in before.items()}
        # merging may shrink a day, so its number of files is noted when it is done
        scattered = {
            day: wanted[day] for day, files in before.items()
            if len(files) > wanted[day] and not self.files.exists(f"{folders[day]}/_compact-{len(files)}")
        }
        if scattered:
            # each new file is written by a task of its own, which so handles no more than a file's rows
            first = dict(zip(scattered, accumulate(scattered.values(), initial=0)))
            place, parts = (F.create_map(*(F.lit(x) for pair in m.items() for x in pair))[F.col(schemas.DAY_COLUMN)] for m in (first, scattered))
            task = (place + F.monotonically_increasing_id() % parts).cast("int")
            version = self._new_version(table)
            rows = self.read_days(table, scattered).withColumn("_task", task)
            rows.repartitionById(sum(scattered.values()), "_task").drop("_task").write.partitionBy(schemas.DAY_COLUMN).parquet(version, compression=COMPRESSION)
            for day in scattered:
                folder = f"{version}/{schemas.DAY_COLUMN}={day.isoformat()}"
                self.files.touch(f"{folder}/_compact-{len(self.files.data_files(folder))}")
            self._complete_days(table, version, scattered)
        after = {day: len(self.files.data_files(own[-1])) for day, own in self._day_folders(table).items()}
        return {day: (len(files), after[day]) for day, files in before.items()}

    def _superseded(self, table: Table) -> dict[str, float]:
        """Folders that ``table`` is no longer read from, with the time at which each was replaced."""
        if table in schemas.DAY_TABLES:
            replaced = [pair for own in self._day_folders(table).values() for pair in zip(own, own[1:])]
            return {old: self.files.modified(f"{new.rsplit('/', 1)[0]}/{COMPLETE}") for old, new in replaced}
        versions = self._versions(table)
        return {old: self.files.modified(f"{new}/{COMPLETE}") for old, new in zip(versions, versions[1:])}

    def remove_superseded(self, table: Table, before: dt.datetime | None = None) -> tuple[int, int]:
        """Delete data of ``table`` that was replaced before a time (default: now); return files and bytes removed.

        Readers may still be at data replaced lately; a ``before`` in the past
        leaves it to them.  Only folders that this object wrote are deleted, also
        those of its writes that failed.  Whenever this stops, the table still
        reads in full.
        """
        limit = (before or dt.datetime.now()).timestamp()
        own = self._written.get(table, [])
        complete = set(self._versions(table))
        gone = {f: t for f, t in self._superseded(table).items() if any(f == v or f.startswith(f"{v}/") for v in own)}
        # the name of a version holds the time at which its write began
        gone |= {v: int(v.rsplit("/v", 1)[1].split("-")[0]) / 1e9 for v in own if v not in complete and self.files.exists(v)}
        removed = {}
        for folder, since in gone.items():
            if since <= limit:
                removed |= self.files.data_files(folder)
                self.files.remove_own(folder)
        return len(removed), sum(removed.values())

    def day_summary(
        self, tables: Iterable[Table], days: Iterable[dt.date] | None = None
    ) -> DataFrame:
        """Rows and amount per table and day, after a job.

        With ``days``, every requested day appears for every table, with 0
        rows and a NULL amount when it is empty; without, the days present.
        The result is collected (at most tables x days rows) so that it
        describes the tables as they are now, not when it is next read.
        """
        day = schemas.DAY_COLUMN
        wanted = None if days is None else sorted(set(days))
        parts = []
        for table in tables:
            measure = schemas.DAY_TABLES[table][1]
            stored = self.read_days(table, wanted)
            counts = stored.groupBy(day).agg(
                F.count(F.lit(1)).alias("row_count"), F.sum(measure).alias("jumlah_amount")
            )
            parts.append(counts.select(F.lit(schemas.logical_name(table)).alias("table_name"), "*"))
        combined = parts[0]
        for p in parts[1:]:
            combined = combined.unionByName(p)
        found = {(r["table_name"], r[day]): r for r in combined.collect()}
        rows = []
        for table in tables:
            name = schemas.logical_name(table)
            table_days = wanted if wanted is not None else sorted(d for (t, d) in found if t == name)
            for d in table_days:
                r = found.get((name, d))
                rows.append((name, d, r["row_count"] if r else 0, r["jumlah_amount"] if r else None))
        return self.spark.createDataFrame(rows, schemas.TABLE_DAY_SUMMARY)


def table_row_counts(warehouse: Warehouse, tables: Mapping[str, Table]) -> DataFrame:
    """Row count of each staged table, under its logical name."""
    rows = []
    for _, table in tables.items():
        rows.append((schemas.logical_name(table), warehouse.read_table(table).count()))
    return warehouse.spark.createDataFrame(rows, "table_name string, row_count bigint")

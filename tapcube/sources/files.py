"""File operations on whatever store a path names."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Files:
    """Hadoop file-system access, so jobs work on any cluster store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._gateway = spark.sparkContext._gateway
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path(path).getFileSystem(self._conf)

    def path(self, p: str):
        return self._path(p)

    def mkdirs(self, p: str) -> None:
        self.fs.mkdirs(self._path(p))

    def list_dirs(self, p: str) -> list[str]:
        return [s.getPath().getName() for s in self.fs.listStatus(self._path(p)) if s.isDirectory()]

    def list_parts(self, p: str) -> list[str]:
        return sorted(
            s.getPath().toString()
            for s in self.fs.listStatus(self._path(p))
            if s.getPath().getName().startswith("part-")
        )

    def data_files(self, p: str) -> dict[str, int]:
        """Bytes of each data file below ``p``, at any depth; readers skip hidden files, and so does this."""
        found, files = {}, self.fs.listFiles(self._path(p), True) if self.exists(p) else None
        while files is not None and files.hasNext():
            status = files.next()
            if not status.getPath().getName().startswith(("_", ".")):
                found[status.getPath().toString()] = status.getLen()
        return found

    def modified(self, p: str) -> float:
        """When ``p`` was last written, in seconds since 1970."""
        return self.fs.getFileStatus(self._path(p)).getModificationTime() / 1000

    def replace(self, src: str, dst: str) -> None:
        """Move ``src`` onto ``dst``, replacing an older ``dst``."""
        fc = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._path(dst).toUri(), self._conf
        )
        rename = self._jvm.org.apache.hadoop.fs.Options.Rename
        options = self._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        fc.rename(self._path(src), self._path(dst), options)

    def remove_own(self, p: str) -> None:
        """Remove a folder that the caller itself created in the same run."""
        self.fs.delete(self._path(p), True)

    def qualified(self, p: str) -> str:
        """``p`` with its scheme, as the catalog writes locations."""
        return self.fs.makeQualified(self._path(p)).toString()

    def exists(self, p: str) -> bool:
        return self.fs.exists(self._path(p))

    def touch(self, p: str) -> None:
        self.fs.create(self._path(p), True).close()

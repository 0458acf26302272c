"""Versioned tables: replace a set of tables atomically for their readers.

Each publish writes a new version folder ``v=<number>`` holding one Parquet
table per name, then creates a ``_COMMITTED`` marker in it.  Readers take the
highest committed version, so they see either the old set of tables or the
new one, never a mix or a half-written table.  Old versions are left in
place; they are the history of the model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

MARKER = "_COMMITTED"


def hadoop_path(spark: SparkSession, path: str):
    """``(Path, FileSystem)`` of ``path`` through the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class VersionedTable:
    """A folder of committed versions, each a set of named tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[int]:
        p, fs = hadoop_path(self.spark, self.path)
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit():
                found.append(int(name[2:]))
        return sorted(found)

    def _committed(self, version: int) -> bool:
        marker, fs = hadoop_path(self.spark, f"{self.path}/v={version:06d}/{MARKER}")
        return bool(fs.exists(marker))

    def current(self) -> int | None:
        """The highest committed version, or None."""
        for version in reversed(self._versions()):
            if self._committed(version):
                return version
        return None

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Table ``name`` of ``version`` (default: the current one)."""
        version = self.current() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.parquet(f"{self.path}/v={version:06d}/{name}")

    def latest(self, name: str, condition: Column) -> int | None:
        """The highest committed version whose table ``name`` has a row that meets ``condition``."""
        for version in reversed(self._versions()):
            if self._committed(version) and not self.read(name, version).where(condition).isEmpty():
                return version
        return None

    def publish(self, tables: dict[str, DataFrame]) -> int:
        """Write ``tables`` as a new version and commit it; returns the version."""
        versions = self._versions()
        return self.publish_as((versions[-1] + 1) if versions else 1, tables)

    def publish_as(self, version: int, tables: dict[str, DataFrame]) -> int:
        """Write ``tables`` as ``version`` (rewriting an uncommitted attempt) and commit it."""
        folder = f"{self.path}/v={version:06d}"
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{folder}/{name}")
        marker, fs = hadoop_path(self.spark, f"{folder}/{MARKER}")
        fs.create(marker, True).close()
        return version

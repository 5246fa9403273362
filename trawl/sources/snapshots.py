"""Versioned table snapshots: the upsert model for tables without a table format.

A snapshot store is a folder of ``v=<n>-<attempt>`` sub-folders, each a complete
Parquet copy of the table. Every write goes to a new attempt folder next to
the old ones, and a version counts only once its write has committed (Spark's
``_SUCCESS`` marker). A reader never sees a half-written table, a job never
overwrites the path it reads, and nothing is ever deleted: an attempt cut
short by a crash is simply never read. Writing a version that already
committed is skipped, which makes replaying a micro-batch a no-op.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


class SnapshotStore:
    """Numbered, write-once versions of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _attempts(self) -> dict[int, str]:
        """Committed attempt folder of each version."""
        if not exists(self.spark, self.root):
            return {}
        fs, p = _fs(self.spark, self.root)
        out: dict[int, str] = {}
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v=") and committed(self.spark, f"{self.root}/{name}"):
                version = int(name[2:].split("-")[0])
                out.setdefault(version, f"{self.root}/{name}")
        return out

    def versions(self) -> list[int]:
        return sorted(self._attempts())

    def current(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def path(self, version: int) -> str:
        return self._attempts()[version]

    def publish(self, df: DataFrame, version: int | None = None, partition_by=None) -> str:
        """Write ``df`` as ``version`` (default: next); skip when it already committed."""
        attempts = self._attempts()
        if version is None:
            version = max(attempts) + 1 if attempts else 0
        if version in attempts:
            return attempts[version]
        target = f"{self.root}/v={version:012d}-{uuid.uuid4().hex}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(target)
        return target

    def read(self, schema=None, version: int | None = None) -> DataFrame:
        if version is None:
            version = self.current()
        if version is None:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        r = self.spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.parquet(self.path(version))

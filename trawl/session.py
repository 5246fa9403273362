"""Session settings and the shared working folder of the jobs.

Jobs that write snapshots or checkpoints put them under the folder named by
the session's ``spark.checkpoint.dir``. On a cluster that setting must name
shared storage; only a local session without it gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings the page jobs rely on. Small Arrow batches bound the
# memory of the parse step, whose rows can be up to a megabyte of HTML each.
# Pages compress well and take milliseconds each, so a task reads few bytes of files.
RUNTIME_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in local-mode Python workers (once per context).

    Cluster deployments pass the package with ``--py-files``. A local session
    started from a source checkout gets a zip of the package through
    ``addPyFile`` instead.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    _SHIPPED.add(key)
    root = os.path.dirname(os.path.abspath(__file__))
    fd, path = tempfile.mkstemp(prefix="trawl-code-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(path)


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings of the page jobs and ship the package."""
    for k, v in RUNTIME_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:
            pass
    ship_package(spark)
    return spark


def spread(df: DataFrame) -> DataFrame:
    """Give a narrow scan as many partitions as the cluster has cores.

    Python work (decoding, parsing) runs once per partition task; a table
    stored as a few large files would otherwise be parsed by a few tasks. A
    scan that already has enough splits (any large table) is left as it is,
    so no shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "trawl") -> SparkSession:
    """A local session for development and tests (no web UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return tune(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a new private folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for crawl jobs")
    local = tempfile.mkdtemp(prefix="trawl-")
    sc.setCheckpointDir(local)
    found = sc.getCheckpointDir() or local
    return found.rstrip("/")


def cut(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage by writing ``df`` once under the checkpoint folder and reading it back.

    Unlike ``DataFrame.checkpoint`` on an uncached plan, the input is computed
    only once; the written table also survives executor loss.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/trawl/{name}/{uuid.uuid4().hex}"

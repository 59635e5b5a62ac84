"""Writing result tables and finding a shared place to write them.

Jobs that store results write below a *workspace*: the folder the cluster
names in ``spark.checkpoint.dir``.  It must be on storage every executor can
reach (HDFS, object store, shared mount), which also makes it the right place
to cut lineage with a written table.  Only a local-mode session without the
setting gets a fresh temporary folder, for tests and single-machine use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def workspace(spark: SparkSession) -> str:
    """The shared folder for written tables, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="diffract-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the workspace for one job run."""
    return f"{workspace(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists", partition_by=()) -> None:
    """Store a result table; the default never overwrites an existing one."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_read(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write a table and return a DataFrame reading it back.

    Reading the written files cuts the lineage: later passes start from the
    stored table instead of recomputing the plan, and a lost executor costs
    only a re-read.
    """
    write_table(df, path, fmt)
    return df.sparkSession.read.format(fmt).load(path)


def publish_view(df: DataFrame, name: str, cache: bool = False) -> DataFrame:
    """Expose a table to SQL under ``name``; optionally cache it for repeated passes."""
    df.createOrReplaceTempView(name)
    if cache:
        df.sparkSession.catalog.cacheTable(name)
    return df


def cache_events(df: DataFrame, name: str) -> DataFrame:
    """Name a table for SQL and cache it for repeated passes over it."""
    return publish_view(df, name, cache=True)


def publish_histogram(hist: DataFrame, name: str) -> DataFrame:
    """Expose a histogram table as a SQL view."""
    return publish_view(hist, name)


def write_histogram(hist: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Store a histogram table and return it read back from storage."""
    # repartition(1), not coalesce(1): the final aggregation stays parallel and
    # only the finished (bins + 3 rows per key) table is moved into one file.
    return write_and_read(hist.repartition(1), path, fmt)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def is_committed(spark: SparkSession, table_path: str) -> bool:
    """A table written by a Spark job is complete once the job wrote ``_SUCCESS``."""
    return path_exists(spark, f"{table_path.rstrip('/')}/_SUCCESS")


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())

"""Reading nested detector event files and the small bookkeeping tables."""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from diffract.config import ALL_POTS, pot_column

TRACK_TYPE = StructType(
    [
        StructField("valid", BooleanType()),
        StructField("x", DoubleType()),
        StructField("y", DoubleType()),
        StructField("chi2ndf", DoubleType()),
    ]
)
EVENT_INFO_TYPE = StructType(
    [
        StructField("run_no", IntegerType()),
        StructField("event_no", LongType()),
        StructField("timestamp", LongType()),
        StructField("daq_error", IntegerType()),
    ]
)
TRIGGER_TYPE = StructType(
    [
        StructField("bunch_num", IntegerType()),
        StructField("event_num", LongType()),
        StructField("input_status_bits", LongType()),
    ]
)

EVENT_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("file_id", LongType()),
        StructField("event_info_", EVENT_INFO_TYPE),
        StructField("trigger_data_", TRIGGER_TYPE),
    ]
    + [StructField(pot_column(p), TRACK_TYPE) for p in ALL_POTS]
)
EVENT_COLUMNS = tuple(f.name for f in EVENT_SCHEMA.fields)

TABLE_SCHEMAS: dict[str, StructType] = {
    "ntuple_files": StructType(
        [
            StructField("file_id", LongType()),
            StructField("run_no", IntegerType()),
            StructField("path", StringType()),
            StructField("n_events", IntegerType()),
            StructField("size_bytes", LongType()),
            StructField("arrived_at", TimestampType()),
            StructField("status", StringType()),
            StructField("checksum", StringType()),
        ]
    ),
    "runs": StructType(
        [
            StructField("run_no", IntegerType()),
            StructField("dataset", StringType()),
            StructField("fill_no", IntegerType()),
            StructField("start_time", TimestampType()),
            StructField("end_time", TimestampType()),
            StructField("beta_star_m", DoubleType()),
            StructField("notes", StringType()),
        ]
    ),
    "datasets": StructType(
        [
            StructField("dataset", StringType()),
            StructField("time_origin", LongType()),
            StructField("timestamp_min", LongType()),
            StructField("timestamp_max", LongType()),
            StructField("beam_momentum", DoubleType()),
            StructField("diagonal", StringType()),
            StructField("description", StringType()),
        ]
    ),
    "optics": StructType(
        [
            StructField("dataset", StringType()),
            StructField("pot_id", IntegerType()),
            StructField("role", StringType()),
            StructField("v_x", DoubleType()),
            StructField("L_x", DoubleType()),
            StructField("v_y", DoubleType()),
            StructField("L_y", DoubleType()),
        ]
    ),
    "cut_params": StructType(
        [
            StructField("dataset", StringType()),
            StructField("cut_id", IntegerType()),
            StructField("qa", StringType()),
            StructField("qb", StringType()),
            StructField("a", DoubleType()),
            StructField("b", DoubleType()),
            StructField("c", DoubleType()),
            StructField("si", DoubleType()),
        ]
    ),
    "luminosity": StructType(
        [
            StructField("run_no", IntegerType()),
            StructField("second", LongType()),
            StructField("luminosity", DoubleType()),
        ]
    ),
    "pot_limits": StructType(
        [
            StructField("pot_id", IntegerType()),
            StructField("x_min", DoubleType()),
            StructField("x_max", DoubleType()),
            StructField("y_min", DoubleType()),
            StructField("y_max", DoubleType()),
        ]
    ),
}


def _parquet_columns(uri: str) -> list[str] | None:
    """Top-level columns named in a Parquet file's footer, or None if pyarrow cannot open its storage."""
    import pyarrow.parquet as pq
    from pyarrow import ArrowException, fs

    try:
        storage, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", unquote(uri)))
        return pq.read_schema(path, filesystem=storage).names
    except (ArrowException, OSError, ValueError):
        return None


def require_columns(spark: SparkSession, path: str | list[str], fmt: str, schema: StructType) -> None:
    """Fail early, naming every declared top-level column that a file lacks, and the file.

    Reading with a declared schema would silently give NULL for a missing
    column.  Only file footers are read: of many files by the executors, and
    of files whose storage only Spark can open one by one by Spark.
    """
    declared = schema.names
    files = spark.read.format(fmt).schema(schema).load(path).inputFiles()
    if len(files) == 1:
        names = spark.read.format(fmt).load(path).columns
        lacking = [(path, [c for c in declared if c not in names])]
    elif not files:
        lacking = []
    else:
        def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(uri, _parquet_columns(uri) if fmt == "parquet" else None) for uri in batch["file"].to_pylist()]
                # A column may also be named in the path, as that of a partitioned table.
                lacks = [
                    None if names is None else [c for c in declared if c not in names and f"/{c}=" not in uri] for uri, names in found
                ]
                rows = [i for i, missing in enumerate(lacks) if missing != []]
                yield pa.RecordBatch.from_pydict(
                    {"file": batch["file"].take(pa.array(rows, pa.int64())), "missing": pa.array([lacks[i] for i in rows], pa.list_(pa.string()))}
                )

        tasks = min(len(files), 4 * spark.sparkContext.defaultParallelism)
        listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(tasks)
        found = listed.mapInArrow(footers, "file string, missing array<string>").collect()
        lacking = [(r.file, r.missing) for r in found if r.missing is not None]
        for file in (r.file for r in found if r.missing is None):
            names = spark.read.format(fmt).load(file).columns
            lacking.append((file, [c for c in declared if c not in names and f"/{c}=" not in file]))
    faults = [f"{file}: missing column(s) {', '.join(missing)}" for file, missing in sorted(lacking, key=str) if missing]
    if faults:
        raise ValueError("; ".join(faults[:20]))


def _paths(path: str | list[str] | tuple[str, ...]) -> str | list[str]:
    return path if isinstance(path, str) else list(path)


def scan_events(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Read nested event files with the declared event schema.

    ``path`` is a file, a folder, a glob or a list of them (e.g. one folder
    per run).

    Extra fields in the files are ignored, nested types are kept and NULLs are
    preserved.  A file lacking one of the declared columns is an error.
    Columns and nested fields that later steps do not use are pruned at the
    scan by Spark.
    """
    paths = _paths(path)
    require_columns(spark, paths, fmt, EVENT_SCHEMA)
    return spark.read.format(fmt).schema(EVENT_SCHEMA).load(paths)


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the bookkeeping tables (runs, datasets, optics, ...) by name."""
    schema = TABLE_SCHEMAS[name]
    require_columns(spark, path, fmt, schema)
    return spark.read.format(fmt).schema(schema).load(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def events_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``rp_events`` table of a folder of tables, with the declared event schema."""
    return scan_events(spark, table_path(tables_dir, "rp_events"))


def table_in(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A bookkeeping table (``runs``, ``datasets``, ...) of a folder of tables."""
    return read_table(spark, table_path(tables_dir, name), name)

"""Typed scans of exported telemetry (the snapshot loader).

`load_tables` reads each export with its declared schema and removes exact
copies of exported rows where the exporter can produce them.  Copies are
recognised by the table's row key (`schemas.ROW_KEYS`), which the exporter
guarantees to identify a row, so removing them shuffles only on that key.

Catalog exports (databases, files, columns, partitions, keys, statistics)
never repeat a row, so they are read as they are and cost no shuffle.  The
plan cache does repeat rows, but they carry the plan XML, and shuffling that
text just to drop half a percent of copies would dominate the job; plan
operators remove copies after projecting the small columns they need.
Configuration rows are only ever folded with `max`, which copies do not
change.

Spark tells from the bytes of a table's files whether the driver can hold it
and send it to every executor for a join.  Exports compress well, so few bytes
may be millions of rows.  Tables with many rows are therefore joined by sorting.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fleetcheck.sources import schemas

# Tables read as they are: copies are impossible (catalogs) or are removed
# or made harmless by the operators that read them (plans, settings).
NO_COPIES = {"database_catalog", "db_files", "table_columns", "index_partitions",
             "foreign_keys", "object_stats", "release_pages"}
DEDUPED_BY_OPERATORS = {"cached_plans", "configurations"}

#: Tables with more rows are joined by sorting; those with lists of records, which checks unpack, from fewer rows on.
MANY_ROWS, MANY_ROWS_WITH_LISTS = 100_000, 10_000


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table `name` below `path` with its declared schema.

    Parquet and ORC exports are `<path>/<name>.<fmt>` (file or folder); JSON
    and CSV exports may be folders of parts.  A missing table raises, and so
    does an export with a Parquet file (or an ORC export) that lacks a declared column or has it with
    another type, which would otherwise be read as NULL.
    """
    return _read_and_size(spark, path, name, fmt)[0]


def _read_and_size(spark: SparkSession, path: str, name: str, fmt: str) -> tuple[DataFrame, bool]:
    """The table, and whether it has many rows; see `read_table`."""
    location = _locate(spark, path, name, fmt)
    reader = spark.read.schema(schemas.schema(name)).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    table = reader.load(location)
    if fmt == "parquet":
        limit = MANY_ROWS_WITH_LISTS if "array<struct" in schemas.schema(name) else MANY_ROWS
        return table, _check_every_file(spark, table.inputFiles(), name, limit)
    if fmt == "orc":
        _require_columns(spark.read.format(fmt).load(location).schema, StructType.fromDDL(schemas.schema(name)), name)
    # ORC files compress as well, but don't tell their rows here; the bytes of text files tell enough.
    return table, fmt == "orc"


def _check_every_file(spark: SparkSession, files: list[str], name: str, limit: int) -> bool:
    """Hold the schema in each Parquet file's footer against the declared one; True if the files have over `limit` rows.

    Footers are read by a pool of threads, a few KB each, and files with equal
    schemas are checked once.
    """
    jvm, context = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    configuration = jvm.org.apache.hadoop.conf.Configuration(context)
    configuration.setInt("parquet.metadata.read.parallelism", 32)
    statuses = jvm.java.util.ArrayList()
    for file in files:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        statuses.add(path.getFileSystem(configuration).getFileStatus(path))
    footers = jvm.org.apache.parquet.hadoop.ParquetFileReader.readAllFootersInParallel(configuration, statuses, False)
    example, rows = {}, 0
    for footer in footers:
        example[footer.getParquetMetadata().getFileMetaData().getSchema().toString()] = footer.getFile().toString()
        if rows <= limit:
            rows += sum(block.getRowCount() for block in footer.getParquetMetadata().getBlocks())
    for schema, file in example.items():
        if (name, schema) not in _right:
            _require_columns(spark.read.parquet(file).schema, StructType.fromDDL(schemas.schema(name)), f"{name} ({file})")
            _right.add((name, schema))
    return rows > limit


#: Tables and file schemas that match.
_right: set[tuple[str, str]] = set()


def _require_columns(found: StructType, declared: StructType, name: str) -> None:
    def kind(field: StructField) -> str:
        return field.dataType.simpleString().replace("timestamp_ntz", "timestamp")

    kinds = {f.name: kind(f) for f in found}
    wrong = [f"{f.name} {kind(f)} (found {kinds.get(f.name, 'no such column')})"
             for f in declared if kinds.get(f.name) != kind(f)]
    if wrong:
        raise ValueError(f"export of {name!r} doesn't match its schema: {', '.join(wrong)}")


def _locate(spark: SparkSession, path: str, name: str, fmt: str) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for c in (os.path.join(path, f"{name}.{fmt}"), os.path.join(path, name)):
        p = jvm.org.apache.hadoop.fs.Path(c)
        if p.getFileSystem(conf).exists(p):
            return c
    raise FileNotFoundError(f"required table {name!r} not found under {path}")


def drop_copies(df: DataFrame, name: str) -> DataFrame:
    """Remove exact copies of exported rows of table `name`."""
    keys = schemas.ROW_KEYS.get(name)
    return df.dropDuplicates(keys) if keys else df.dropDuplicates()


@dataclass
class Telemetry:
    """The exported tables of one collection run, read lazily and cached per name."""

    spark: SparkSession
    path: str
    fmt: str = "parquet"
    _frames: dict = field(default_factory=dict, repr=False)
    _large: set = field(default_factory=set, repr=False)

    def raw(self, name: str) -> DataFrame:
        key = ("raw", name)
        if key not in self._frames:
            self._frames[key], many_rows = _read_and_size(self.spark, self.path, name, self.fmt)
            if many_rows:
                self._large.add(name)
        return self._frames[key]

    def table(self, name: str) -> DataFrame:
        """Table `name` with copies of exported rows removed; if it has many rows, joins sort it."""
        key = ("clean", name)
        if key not in self._frames:
            raw = self.raw(name)
            keep = name in DEDUPED_BY_OPERATORS or name in NO_COPIES
            clean = raw if keep else drop_copies(raw, name)
            self._frames[key] = clean.hint("merge") if name in self._large else clean
        return self._frames[key]

    def files(self, name: str) -> DataFrame:
        """The files of table `name`, (file, modified), without reading them."""
        listed = self.spark.read.format("binaryFile").load(_locate(self.spark, self.path, name, self.fmt))
        return listed.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("modified"))

    def shared(self, key, build) -> DataFrame:
        """A derived frame, built once for this run; its rows aren't cached, so later runs read new files."""
        k = ("shared", key)
        if k not in self._frames:
            self._frames[k] = build()
        return self._frames[k]

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.DDL:
            return self.table(name)
        raise AttributeError(name)


def load_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> Telemetry:
    """Open the telemetry export under `path` (one table per file or folder)."""
    return Telemetry(spark, path, fmt)

"""Reading and writing the stored tables and the change inputs.

Schemas are declared in :mod:`railspark.model` and never inferred: a file whose
columns or types differ from the declaration is refused before any row is read.

A folder holds a table as ``<name>.parquet``. Where it has a manifest (see
:mod:`railspark.plans.snapshots`), that lists the folders of each table instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from railspark.model import CHANGE_INPUTS, TABLES, schema_of


MANIFEST_SCHEMA = "table_name string, parts array<string>, next_id bigint"

#: Up to so many files are checked from here; the footers of more are read by Spark tasks.
FEW_FILES = 32


class SchemaMismatch(ValueError):
    """A stored file does not have the declared columns and types."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _plain(dt: T.DataType) -> str:
    """Type text without nullability, so nullable and required fields compare equal."""
    if isinstance(dt, T.StructType):
        return "struct<" + ",".join(f"{f.name}:{_plain(f.dataType)}" for f in dt.fields) + ">"
    if isinstance(dt, T.ArrayType):
        return f"array<{_plain(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"map<{_plain(dt.keyType)},{_plain(dt.valueType)}>"
    return dt.simpleString()


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    got = {f.name: _plain(f.dataType) for f in found.fields}
    want = {f.name: _plain(f.dataType) for f in declared.fields}
    missing = [c for c in want if c not in got]
    extra = [c for c in got if c not in want]
    wrong = [f"{c}: {got[c]} instead of {want[c]}" for c in want if c in got and got[c] != want[c]]
    if missing or extra or wrong:
        raise SchemaMismatch(
            f"{name}: missing {missing}, unexpected {extra}, mistyped {wrong}"
        )


def _kinds_of_files(spark: SparkSession, files: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """One of ``files`` (table, file) for each table and schema; tasks read the footers, in one job."""

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for name, file in zip(*[c.to_pylist() for c in batch.columns]):
                store, path = fs.FileSystem.from_uri(file)
                with store.open_input_file(path) as f:
                    found.setdefault((name, from_arrow_schema(pq.read_schema(f), prefer_timestamp_ntz=True).json()), file)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in ([n for n, _ in found], [s for _, s in found], found.values())], ["name", "kind", "file"])

    tasks = min(len(files) // 8 + 1, 4 * spark.sparkContext.defaultParallelism)
    listed = spark.createDataFrame(files, "name string, file string").repartition(tasks)
    kinds = listed.mapInArrow(footers, "name string, kind string, file string").groupBy("name", "kind").agg(F.min("file"))
    return [(name, file) for name, _, file in kinds.collect()]


def _spark_only(file: str) -> bool:
    """Whether ``file`` lies in a store that only Spark's readers open."""
    try:
        fs.FileSystem.from_uri(file)
    except (pa.ArrowException, OSError):
        return True
    return False


def read_declared(spark: SparkSession, parts: dict[str, list[str]]) -> dict[str, DataFrame]:
    """Tables by name, each from all its ``parts``, after checking the schema of every part file.

    Only footers are read for the check. Of many files, one is checked for each
    schema that occurs among them.
    """
    tables = {name: spark.read.schema(schema_of(name)).parquet(*paths) for name, paths in parts.items()}
    files = [(name, file) for name, df in tables.items() for file in df.inputFiles() or parts[name]]
    if len(files) > FEW_FILES and not _spark_only(files[0][1]):
        files = _kinds_of_files(spark, files)
    with ThreadPoolExecutor(16) as pool:
        for (name, _), found in zip(files, pool.map(lambda x: spark.read.parquet(x[1]).schema, files)):
            check_schema(name, found, schema_of(name))
    return tables


def read_manifest(spark: SparkSession, base: str) -> dict[str, Row]:
    """``parts`` and ``next_id`` of each table that the manifest in ``base`` lists; none without a manifest."""
    try:
        rows = spark.read.schema(MANIFEST_SCHEMA).parquet(table_path(base, "manifest")).collect()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    return {r.table_name: r for r in rows}


def table_parts(spark: SparkSession, base: str, names: Iterable[str]) -> dict[str, list[str]]:
    """The folders or files that hold the rows of each table."""
    listed = read_manifest(spark, base)
    return {n: list(listed[n].parts) if n in listed else [table_path(base, n)] for n in names}


def load_tables(spark: SparkSession, base: str, names=None) -> dict[str, DataFrame]:
    return read_declared(spark, table_parts(spark, base, TABLES if names is None else names))


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return load_tables(spark, base, [name])[name]


def load_change_input(spark: SparkSession, base: str, name: str) -> DataFrame:
    if name not in CHANGE_INPUTS:
        raise KeyError(name)
    return load_table(spark, base, name)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schema_of(name))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Columns of the declared table, in declared order, cast to declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(name).fields])


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def recreate_tables(spark: SparkSession, base: str, names=None) -> dict[str, str]:
    """Write every named table empty and typed under ``base`` (a fresh folder)."""
    names = list(TABLES) if names is None else list(names)
    return write_snapshot({n: empty_table(spark, n) for n in names}, base, mode="overwrite")


def write_snapshot(tables: dict[str, DataFrame], base: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write each table as ``base/<name>.parquet``; returns the paths written."""
    paths = {}
    for name, df in tables.items():
        p = table_path(base, name)
        write_table(conform(df, name), p, mode)
        paths[name] = p
    return paths


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each table, counted by Spark in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_clustered(df: DataFrame, column: str, key: str, path: str, partitions: int | None = None) -> None:
    """Write ``df`` so that each file covers a narrow range of ``column``.

    Rows with equal values are dealt on by ``key``, so that a very common value
    spans several files.

    A range shuffle on the column followed by a sort within each partition
    gives files with tight min/max statistics, which lets a reader filtering
    on the column skip whole files and row groups.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, column, key).sortWithinPartitions(column, key).write.parquet(path)


# Oracle SQL over views named after the tables.
STORED_ROW_COUNTS_SQL = """
SELECT 'stations' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM stations
UNION ALL SELECT 'train_types', COUNT(*) FROM train_types
UNION ALL SELECT 'positions', COUNT(*) FROM positions
UNION ALL SELECT 'crews', COUNT(*) FROM crews
UNION ALL SELECT 'trains', COUNT(*) FROM trains
UNION ALL SELECT 'staff', COUNT(*) FROM staff
UNION ALL SELECT 'routes', COUNT(*) FROM routes
UNION ALL SELECT 'route_data', COUNT(*) FROM route_data
"""

CHANGE_INPUT_COUNTS_SQL = """
SELECT 'staff_changes' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(DISTINCT change_id) AS BIGINT) AS distinct_ids FROM staff_changes
UNION ALL SELECT 'station_requests', COUNT(*), COUNT(DISTINCT request_id) FROM station_requests
UNION ALL SELECT 'route_edits', COUNT(*), COUNT(DISTINCT edit_id) FROM route_edits
UNION ALL SELECT 'delete_requests', COUNT(*), COUNT(DISTINCT request_id) FROM delete_requests
"""

CLUSTERED_ROUTES_SQL = "SELECT * FROM routes"

"""Stored Parquet tables: scans, appends and replaceable snapshots.

A folder of tables holds one Parquet dataset per table, ``<name>.parquet``.
Appends add files and never rewrite earlier ones.  A table that is *replaced*
(clean bars, features, datasets, repairs) is written as a new snapshot
partition ``snapshot=<id>`` next to the earlier ones; readers take the newest.
Nothing is deleted, so a reader of an older snapshot is never disturbed.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from the table folder ``root``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def scan_bars(bars: DataFrame, tickers: Iterable[str] | None = None, order: tuple[str, ...] = ("ticker", "date", "seq")) -> DataFrame:
    """History of the selected tickers (all when ``tickers`` is None) in time order.

    The ticker filter is an ``IN`` list that reaches the Parquet scan.  An empty
    list selects nothing.
    """
    if tickers is not None:
        tickers = list(tickers)
        bars = bars.where(F.col("ticker").isin(tickers)) if tickers else bars.where(F.lit(False))
    return bars.orderBy(*order)


def create_if_absent(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str] | None = None) -> None:
    """Create an empty table with ``schema`` at ``path`` unless one is already there."""
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a stored table; earlier files are left as they are."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and the file system it lies on."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, fs = hadoop_path(spark, path)
    return fs.exists(found)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none if it does not exist."""
    found, fs = hadoop_path(spark, path)
    if not fs.exists(found):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(found) if status.isDirectory())


def _write_id() -> str:
    """Names one load or snapshot; later ones sort after earlier ones."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def append_load(rows: DataFrame, path: str) -> str:
    """Append ``rows`` to the table at ``path`` as a load of their own; returns its ``load_id``.

    An empty file in ``_committed`` records the load once all its rows are
    written.  ``current_table`` ignores loads without one, so a load that was
    cut off can simply be repeated.
    """
    load_id = _write_id()
    append(rows.withColumn("load_id", F.lit(load_id)), path, partition_by=["load_id"])
    record, fs = hadoop_path(rows.sparkSession, f"{path.rstrip('/')}/_committed/{load_id}")
    fs.create(record).close()
    return load_id


def committed_loads(spark: SparkSession, path: str) -> list[str]:
    """Ids of the complete loads of the table at ``path``, oldest first."""
    records, fs = hadoop_path(spark, f"{path.rstrip('/')}/_committed")
    return sorted(status.getPath().getName() for status in fs.listStatus(records)) if fs.exists(records) else []


def read_loads(spark: SparkSession, path: str, schema: T.StructType, load_ids: Sequence[str]) -> DataFrame:
    """The rows of some loads; only their files are read."""
    if not load_ids:
        return spark.createDataFrame([], schema)
    tagged = T.StructType([*schema.fields, T.StructField("load_id", T.StringType())])
    return spark.read.schema(tagged).parquet(path).where(F.col("load_id").isin(list(load_ids))).drop("load_id")


def append_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Append ``rows`` to the table at ``path`` and return exactly the rows written."""
    return read_loads(rows.sparkSession, path, rows.schema, [append_load(rows, path)])


def write_snapshot(df: DataFrame, table_dir: str) -> DataFrame:
    """Write ``df`` as the newest snapshot of a replaceable table and return it read back.

    Reading the written files back also cuts the lineage of whatever produced them.
    """
    path = f"{table_dir.rstrip('/')}/snapshot={_write_id()}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def newest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Id of the newest complete snapshot, found by folder names alone."""
    for name in reversed(folder_names(spark, table_dir)):
        if name.startswith("snapshot=") and path_exists(spark, f"{table_dir.rstrip('/')}/{name}/_SUCCESS"):
            return name.removeprefix("snapshot=")
    return None


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest snapshot of a replaceable table."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/snapshot={newest_snapshot(spark, table_dir)}")


def current_table(spark: SparkSession, root: str, name: str, store: str | None = None) -> DataFrame:
    """Table ``name`` of ``root`` as the jobs that share the folder ``store`` left it.

    That is its newest replacement, or the table in ``root`` if there is none,
    and every row appended since.  Appended roll-ups have no arrival number;
    they get 0.  Jobs that replace a table must not run beside a load of it.
    """
    rows = read_table(spark, root, name)
    if store is None:
        return rows
    schema, store = rows.schema, store.rstrip("/")
    newest = newest_snapshot(spark, f"{store}/{name}")
    if newest:
        rows = spark.read.schema(schema).parquet(f"{store}/{name}/snapshot={newest}")
    added = f"{store}/{name}_added"
    loads = [load for load in committed_loads(spark, added) if newest is None or load > newest]
    more = read_loads(spark, added, schema, loads)
    return rows.unionByName(more.fillna(0, ["seq"]) if "seq" in more.columns else more)

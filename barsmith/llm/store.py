"""Intermediate tables in the shared folder: they cut the lineage and survive lost executors."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from barsmith.session import new_run_dir
from barsmith.sources.tables import hadoop_path

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
"""Where the tables lie that this process wrote."""

_BATCH_ROWS = ["spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch"]


def written(rows: DataFrame, label: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``rows`` as a Parquet table of its own in the shared folder and return it read back.

    The shuffle files of the write are removed when it ends.  By default Spark
    keeps them until the driver happens to collect its garbage, and the disks
    would hold those of all steps at once.  ``batch_rows`` is for inputs with
    rows of a megabyte or so: tasks then read and exchange that many at once
    instead of thousands.
    """
    conf = rows.sparkSession.conf
    path = new_run_dir(rows.sparkSession, label)
    settings = {_DROP_SHUFFLE_FILES: "true"} | (dict.fromkeys(_BATCH_ROWS, str(batch_rows)) if batch_rows else {})
    before = {key: conf.get(key) for key in settings}
    for key, value in settings.items():
        conf.set(key, value)
    try:
        rows.write.option("compression", "zstd").parquet(path)
    finally:
        for key, value in before.items():
            conf.set(key, value)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _PATHS[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Remove a table that ``written`` returned, once nothing reads it any more."""
    path, fs = hadoop_path(table.sparkSession, _PATHS.pop(table))
    fs.delete(path, True)

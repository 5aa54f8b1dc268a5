"""Bar tables in a relational database, through Spark's JDBC data source.

Reads are parallel: either a numeric or date ``partition_column`` with bounds
(Spark cuts the range into ``num_partitions`` strides) or explicit
``predicates``, one partition each.  Filters and column selections on the
result are pushed into the database query.  Writes go in batches of
``batch_size`` rows per statement from each task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_bars_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: str | int | None = None,
    upper_bound: str | int | None = None,
    num_partitions: int | None = None,
    predicates: Sequence[str] | None = None,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a bar table; give a partition column with bounds, or predicates, for a parallel read."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def write_bars_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    batch_size: int = 10_000,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Write rows to a table; ``num_partitions`` caps concurrent connections."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
    df.write.jdbc(url, table, mode=mode, properties=props)

"""Report files: prediction CSVs, nested JSON reports and the metric log.

Writers partition by the group columns so each group lands in its own folder
(``ticker=.../horizon=.../run_id=...``).  Rows are first range-partitioned on
the group columns and a time column: a group usually stays within one task and
one file, while a very large group is split across several tasks (and files)
instead of being written by a single one.  Readers declare their schemas and
read whole folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.schemas import EVALUATION_REPORT, METRIC_POINTS

PREDICTION_CSV_COLUMNS = ["date", "pred", "actual"]
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _grouped_for_write(df: DataFrame, by: Sequence[str], within: str | None = None) -> DataFrame:
    cols = [F.col(c) for c in by] + ([F.col(within)] if within else [])
    return df.repartitionByRange(*cols)


def write_prediction_csv(predictions: DataFrame, path: str, by: Sequence[str] = ("ticker", "horizon", "run_id"), within: str | None = None) -> None:
    """Header CSVs (``date, pred, actual``) per group under ``path``, one file for each group.

    Groups that hold many tickers can be divided by ranges of the column
    ``within``, so that several tasks write each of them.
    """
    rows = predictions.select(*by, *PREDICTION_CSV_COLUMNS)
    (
        (_grouped_for_write(rows, by, within) if within else rows.repartition(*by))
        .write.mode("append")
        .partitionBy(*by)
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_prediction_csv(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = PREDICTION_CSV_COLUMNS,
    partitions: T.StructType | None = None,
) -> DataFrame:
    """Read prediction CSVs back, each by its own header: names trimmed, dates parsed.

    Fails if any file lacks a required column.  A missing path gives no rows
    rather than an error.  ``partitions`` declares the types of the folder
    columns (default ticker, horizon strings and run_id bigint), so they are
    never inferred.
    """
    partitions = partitions or T.StructType(
        [T.StructField("ticker", T.StringType()), T.StructField("horizon", T.StringType()), T.StructField("run_id", T.LongType())]
    )
    out_schema = T.StructType(
        [*partitions.fields, T.StructField("date", T.DateType()), T.StructField("pred", T.DoubleType()), T.StructField("actual", T.DoubleType())]
    )
    try:
        text = spark.read.schema(T.StructType([T.StructField("value", T.StringType()), *partitions.fields])).text(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], out_schema)
        raise
    names = F.transform(F.split("value", ","), lambda name: F.trim(F.translate(name, '"\r\ufeff', "")))
    lines = text.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_at"), names.alias("_names"))
    # A header names columns; the other lines hold dates and numbers only.
    is_header = F.arrays_overlap("_names", F.array(*[F.lit(c) for c in required]))
    headers = lines.where(F.col("_at") == 0).groupBy("_file").agg(F.max(F.when(is_header, F.col("_names"))).alias("_header"))
    layouts = [row[0] or [] for row in headers.select("_header").distinct().collect()]
    missing = sorted({c for layout in layouts for c in required if c not in layout})
    if missing:
        raise ValueError(f"a prediction file lacks required columns: {missing}")
    if not layouts:
        return spark.createDataFrame([], out_schema)
    rows = lines.where(~is_header & (F.trim("value") != ""))
    if len(layouts) == 1:
        rows = rows.withColumn("_header", F.array(*[F.lit(c) for c in layouts[0]]))
    else:
        rows = rows.join(headers, "_file")
    width = max(map(len, layouts))
    fields = F.from_csv("value", ", ".join(f"_c{i} string" for i in range(width)))
    rows = rows.withColumn("_fields", fields).withColumn("_fields", F.array(*[F.trim(F.col(f"_fields._c{i}")) for i in range(width)]))

    def value(name: str):
        return F.nullif(F.get("_fields", F.array_position("_header", F.lit(name)).cast("int") - 1), F.lit(""))

    return rows.select(
        *partitions.fieldNames(),
        F.to_date(value("date"), "yyyy-MM-dd").alias("date"),
        value("pred").cast("double").alias("pred"),
        value("actual").cast("double").alias("actual"),
    )


def write_json_reports(reports: DataFrame, path: str, by: Sequence[str] = ("ticker", "horizon")) -> None:
    """One JSON report file per group under ``path``."""
    (
        _grouped_for_write(reports, by)
        .write.mode("append")
        .partitionBy(*by)
        .option("dateFormat", "yyyy-MM-dd")
        .json(path)
    )


def read_json_reports(spark: SparkSession, path: str, schema: T.StructType = EVALUATION_REPORT) -> DataFrame:
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(path)


def append_metric_points(points: DataFrame, path: str) -> None:
    """Append points as JSON lines, one folder per metric name; earlier lines are never rewritten.

    The folder is named by a copy of the name, so that each line keeps its own.
    """
    (
        _grouped_for_write(points.select("timestamp", "name", "value", "tags", F.col("name").alias("metric")), ["metric"], "timestamp")
        .write.mode("append")
        .partitionBy("metric")
        .option("timestampFormat", ISO_TIMESTAMP)
        .option("ignoreNullFields", False)
        .json(path)
    )


def read_metric_points(spark: SparkSession, path: str) -> DataFrame:
    """All logged points, read with the declared schema; NaN values read back as NaN."""
    return (
        spark.read.schema(METRIC_POINTS)
        .option("timestampFormat", ISO_TIMESTAMP)
        .option("allowNonNumericNumbers", True)
        .json(path)
        .select("timestamp", "name", "value", "tags")
    )

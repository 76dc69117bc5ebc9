"""The reading lake: Parquet files of stored readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.functions.timecols import epoch_to_timestamp

# Stored reading: a parsed JSON reading stamped with the micro-batch that stored it.
LAKE_SCHEMA = "meter_id INT, voltage DOUBLE, timestamp DOUBLE, processed_time TIMESTAMP"
LAKE_COLUMNS = ["meter_id", "voltage", "timestamp", "processed_time"]


def scan_lake(spark: SparkSession, path: str | list[str], schema: str = LAKE_SCHEMA) -> DataFrame:
    """Read a lake folder or file, or several, with the declared reading schema.
    Lazy: filters and projections applied later reach the Parquet scan."""
    return spark.read.schema(schema).parquet(*([path] if isinstance(path, str) else path))


def write_by_event_date(readings: DataFrame, path: str) -> None:
    """Rewrite readings as a lake partitioned by ``event_date``, the UTC date of
    the reading's event time; rows without an event time go to the NULL
    partition. Rows are clustered by date, and big dates split, so each task writes
    few files per date."""
    out = readings.withColumn("event_date", F.to_date(epoch_to_timestamp("timestamp")))
    out.hint("rebalance", "event_date").write.mode("errorifexists").partitionBy("event_date").parquet(path)


def read_event_date(spark: SparkSession, path: str, day: dt.date | str) -> DataFrame:
    """Read one day of a date-partitioned lake. The equality on the partition
    column prunes the scan to that day's folder."""
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    schema = LAKE_SCHEMA + ", event_date DATE"
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(path)
        .where(F.col("event_date") == F.lit(day))
        .select(*LAKE_COLUMNS, "event_date")
    )

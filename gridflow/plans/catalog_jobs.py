"""Publishing the lake as a catalog table, and managed-table writes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gridflow.config import new_run_folder, table_path, use_utc
from gridflow.sources import catalog as C
from gridflow.sources.lake import LAKE_COLUMNS
from gridflow.plans.common import lake
from gridflow.sinks.compaction import CompactedLake

JOB_COMPACT_LAKE_SQL = """
WITH numbered AS (
  SELECT *, CASE WHEN meter_id IS NULL OR timestamp IS NULL OR isnan(timestamp) THEN row_number() OVER () END AS own FROM reading_lake)
SELECT meter_id, voltage, timestamp, min(processed_time) AS processed_time,
       CASE WHEN NOT isnan(timestamp) THEN CAST(to_timestamp(timestamp) AS DATE) END AS event_date
FROM numbered GROUP BY meter_id, voltage, timestamp, own
"""


def _unique(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:10]}"


def publish_table(spark: SparkSession, table_name: str, location: str) -> DataFrame:
    """The table job: register the lake folder, where it lies, as an external table
    unless the name exists, refresh it, show 20 rows and describe it. Returns
    the table."""
    C.register_external_table(spark, table_name, location)
    C.refresh_table(spark, table_name)
    C.preview(spark, table_name, 20).show(20, truncate=False)
    C.describe_extended(spark, table_name).show(100, truncate=False)
    return C.scan_table(spark, table_name)


def job_publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the external lake table after registration and refresh."""
    return publish_table(spark, _unique("reading_lake"), table_path(data_dir, "reading_lake"))


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    name = _unique("reading_lake")
    C.register_external_table(spark, name, table_path(data_dir, "reading_lake"))
    return C.describe_columns(spark, name)


def table_write_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake twice to one managed table in overwrite mode."""
    name = _unique("readings_overwrite")
    r = lake(spark, data_dir).select(*LAKE_COLUMNS)
    C.write_table(r, name, "overwrite")
    C.write_table(r, name, "overwrite")
    return spark.table(name)


def table_write_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake twice to a new managed table in append mode."""
    name = _unique("readings_append")
    r = lake(spark, data_dir).select(*LAKE_COLUMNS)
    C.write_table(r, name, "append")
    C.write_table(r, name, "append")
    return spark.table(name)


def job_compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake into few files per event date that hold each reading once;
    returns the lake as readers then see it."""
    use_utc(spark)
    compacted = CompactedLake(table_path(data_dir, "reading_lake"), new_run_folder(spark, "compacted"))
    compacted.compact(spark)
    return compacted.read(spark)

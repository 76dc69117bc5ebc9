"""Shared loading helpers for the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflow.config import table_path, use_utc
from gridflow.sources.lake import scan_lake
from gridflow.sources.topics import read_topic


def lake(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return scan_lake(spark, table_path(data_dir, "reading_lake"))


def topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, table_path(data_dir, name))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))

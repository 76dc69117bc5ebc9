"""Catalog tables over the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflow.sources.lake import LAKE_SCHEMA


def quote_name(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def register_external_table(spark: SparkSession, name: str, location: str, schema: str = LAKE_SCHEMA) -> bool:
    """Create an external Parquet table over a folder unless a table of that
    name exists; an existing table is left as it is. Returns True if created."""
    existed = spark.catalog.tableExists(name)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({schema}) USING PARQUET LOCATION '{location}'"
    )
    return not existed


def refresh_table(spark: SparkSession, name: str) -> None:
    """Drop cached file listings so files added since registration are read."""
    spark.catalog.refreshTable(name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """Columns and simple type names of a table, in table order; storage details
    are left out."""
    from pyspark.sql import functions as F

    fields = spark.table(name).schema.fields
    rows = [(f.name, f.dataType.simpleString(), i) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "col_name string, data_type string, position int").orderBy("position").drop(
        "position"
    ).select(F.col("col_name"), F.col("data_type"))


def describe_extended(spark: SparkSession, name: str) -> DataFrame:
    """The full ``DESCRIBE TABLE EXTENDED`` listing: columns, format, location."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}")


def preview(spark: SparkSession, name: str, n: int = 20, order_by: list | None = None) -> DataFrame:
    """The first ``n`` rows of a table; with ``order_by`` the preview is repeatable."""
    df = spark.table(name)
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def write_table(df: DataFrame, name: str, mode: str = "overwrite") -> None:
    """Write a DataFrame to a managed table in the session catalog. Errors are
    raised, never swallowed."""
    if mode not in ("overwrite", "append", "errorifexists", "ignore"):
        raise ValueError(f"unsupported write mode {mode!r}")
    df.write.mode(mode).format("parquet").saveAsTable(name)

"""Appending a stream to a Parquet lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def lake_stream_writer(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    query_name: str | None = None,
) -> StreamingQuery:
    """Start an append-only file sink. The sink's commit log makes each batch
    visible exactly once; files of an interrupted batch stay invisible to
    readers of the folder. Returns the running query without blocking."""
    w = stream.writeStream.format(fmt).outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if query_name:
        w = w.queryName(query_name)
    return w.trigger(**(trigger or {"availableNow": True})).start()

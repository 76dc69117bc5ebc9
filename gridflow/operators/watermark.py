"""Late records by the minute in which they arrived.

A stream that receives one micro-batch a minute knows, during a minute, the
event times of all batches before the preceding one. Larger batches would
forget that, so the watermark of each minute is kept in a small table, one row
per minute, that every batch extends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Minutes of the table that a later batch needs to extend it.
CARRIED = 3


def extend_watermarks(minutes: DataFrame, known: DataFrame | None, delay_seconds: int) -> DataFrame:
    """(minute, reach, watermark) for a batch's arrival minutes, from each one's
    ``latest`` event time and the rows ``known`` before. ``reach`` is the greatest event
    time up to that minute; the watermark is that of the minutes before the
    preceding one, less the delay. A minute whose records carry no event time
    still counts. Batches come in order of arrival; a batch may begin in the minute
    in which the one before it ended."""
    rows = minutes.select("minute", F.col("latest").alias("reach"))
    if known is not None:
        rows = rows.union(known.orderBy(F.desc("minute")).limit(CARRIED).select("minute", "reach"))
    rows = rows.groupBy("minute").agg(F.max("reach").alias("reach"))
    in_order = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -2)
    delay = F.make_dt_interval(secs=F.lit(delay_seconds))
    return rows.select("minute", F.max("reach").over(in_order).alias("reach"), (F.max("reach").over(before) - delay).alias("watermark"))


def mark_late(rows: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add ``late``: the tumbling minute of a row's ``event_time`` had ended by the
    watermark of its arrival ``minute``."""
    marked = rows.join(watermarks.select("minute", "watermark"), "minute", "left")
    window_end = F.date_trunc("minute", "event_time") + F.make_dt_interval(mins=F.lit(1))
    return marked.withColumn("late", F.coalesce(window_end <= F.col("watermark"), F.lit(False))).drop("watermark")

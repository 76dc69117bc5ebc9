"""Tumbling-window voltage maxima (batch or stream).

``max`` ranks NaN above every number and ignores NULLs, which is the rule
the gauges need. A window holding only NULL voltages gives NULL; an empty
minute gives no row. Grouping by the window alone shuffles one partial row
per window and task, so a hot meter adds no skew here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.config import WINDOW


def window_max(
    readings: DataFrame,
    time_col: str = "event_time",
    value_col: str = "voltage",
    size: str = WINDOW,
    by: list[str] | None = None,
) -> DataFrame:
    """Maximum voltage per tumbling window, optionally per extra keys. Returns
    the keys, window_start, window_end and max_voltage."""
    keys = list(by or [])
    grouped = readings.where(F.col(time_col).isNotNull()).groupBy(*keys, F.window(time_col, size).alias("w"))
    return grouped.agg(F.max(value_col).alias("max_voltage")).select(
        *keys,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "max_voltage",
    )


def latest_window(maxima: DataFrame) -> DataFrame:
    """One row: the window with the greatest start, and its maximum. One
    global aggregate; each task sends a single candidate row."""
    pick = F.max_by(F.struct("window_start", "max_voltage"), "window_start")
    return maxima.agg(pick.alias("w")).select("w.window_start", "w.max_voltage").where(
        F.col("window_start").isNotNull()
    )

"""Expected-load profiles: piecewise-linear curves through three-hourly knots.

A curve is defined per meter class and day type by knots (hour, load).
Between knots the load is linear; outside the first and last knot the
nearest segment is extended (no wrap to midnight); the absolute value is
returned. Readings are enriched by an equi-join on (class, day type, hour)
against the 24-point hourly curve, which is tiny and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.functions.timecols import is_weekend


def normalise_class(col: Column | str) -> Column:
    """Meter class compared without case or surrounding spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def hourly_curve(knots: DataFrame) -> DataFrame:
    """Expand knots into one row per class, day type and hour 0 to 23.

    Knots of one curve number at most 24 (one per hour), so each curve is
    gathered into a short sorted array and evaluated with array expressions."""
    curves = knots.groupBy("meter_class", "is_weekend").agg(
        F.array_sort(F.collect_list(F.struct(F.col("hour").cast("int").alias("h"), F.col("load").cast("double").alias("v")))).alias("k")
    )
    hours = curves.select("meter_class", "is_weekend", "k", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    n = F.size("k")
    # Index of the segment start: the last knot at or before the hour, kept
    # within [0, n - 2] so hours past the last knot extend the final segment.
    at_or_before = F.size(F.filter("k", lambda x: x["h"] <= F.col("hour")))
    i = F.greatest(F.lit(0), F.least(at_or_before - 1, n - 2))
    k0 = F.element_at("k", i + 1)
    k1 = F.element_at("k", i + 2)
    linear = k0["v"] + (k1["v"] - k0["v"]) * (F.col("hour") - k0["h"]) / (k1["h"] - k0["h"])
    single = F.element_at("k", 1)["v"]
    load = F.when(n >= 2, linear).when(n == 1, single)
    return hours.select(
        "meter_class", "is_weekend", F.col("hour").cast("int").alias("hour"), F.abs(load).alias("expected_load")
    )


def enrich_with_profile(
    readings: DataFrame,
    curve: DataFrame,
    *,
    class_col: str = "meter_class",
    time_col: str = "event_time",
) -> DataFrame:
    """Add is_weekend, hour and expected_load to readings that carry a
    (normalised) meter class and an event time. Rows without a class, with
    an unknown class or without a time keep NULL expected_load; no row is
    dropped or repeated (the curve has one row per key)."""
    small = curve.select(
        F.col("meter_class").alias("_c"), F.col("is_weekend").alias("_w"), F.col("hour").alias("_h"), "expected_load"
    )
    keyed = readings.withColumn("is_weekend", is_weekend(time_col)).withColumn(
        "hour", F.hour(time_col).cast("int")
    )
    cond = (
        (keyed[class_col] == small["_c"]) & (keyed["is_weekend"] == small["_w"]) & (keyed["hour"] == small["_h"])
    )
    return keyed.join(small, cond, "left").drop("_c", "_w", "_h")


def classify_meters(meters: DataFrame) -> DataFrame:
    """Registry projection: meter id and its normalised class."""
    return meters.select(F.col("meter_id").cast("long").alias("_mid"), normalise_class("meter_class").alias("meter_class"))


def add_meter_class(readings: DataFrame, meters: DataFrame, row_key: list[str], salts: int = 16) -> DataFrame:
    """Add ``meter_class`` to readings; unknown meters get NULL.

    Streams can't split a busy key while they run, so the readings of each meter, and
    those without one, are dealt to ``salts`` groups by ``row_key``, and the registry has
    a row for each group."""
    salt = F.pmod(F.xxhash64(*row_key), F.lit(salts)).cast("int")
    registry = classify_meters(meters).withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = readings.withColumn("_salt", salt)
    found = (salted["meter_id"].cast("long") == registry["_mid"]) & (salted["_salt"] == registry["_group"])
    return salted.join(registry, found, "left").drop("_mid", "_salt", "_group")

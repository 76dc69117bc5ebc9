import datetime as dt
import json
import math

from gridflow.sources.topics import TOPIC_SCHEMA

EPOCH_2024 = 1704067200  # 2024-01-01 00:00:00 UTC


def utc(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


def record(value, *, partition=0, offset=0, ts=EPOCH_2024, key=None, topic="sensor-data"):
    """A broker record in the topic layout."""
    if isinstance(value, str):
        value = value.encode("utf-8")
    if isinstance(key, str):
        key = key.encode("utf-8")
    return (key, value, topic, partition, offset, utc(ts), 0)


def topic_df(spark, rows):
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def reading_json(meter_id, voltage, seconds):
    return json.dumps({"meter_id": meter_id, "voltage": voltage, "timestamp": seconds})


def same_float(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))

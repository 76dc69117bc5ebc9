"""Streaming decode of routed telemetry and streaming profile enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridflow.functions import messages as M
from gridflow.functions.timecols import epoch_to_timestamp
from gridflow.operators.profiles import add_meter_class, enrich_with_profile
from gridflow.operators.telemetry import decode_telemetry
from gridflow.sinks.lake import lake_stream_writer


def start_decode_telemetry(
    envelopes: DataFrame, path: str, checkpoint: str, *, trigger: dict | None = None
) -> StreamingQuery:
    """Decode envelope records into a typed telemetry lake (append, exactly once)."""
    return lake_stream_writer(decode_telemetry(envelopes), path, checkpoint, trigger=trigger)


def enrich_stream(records: DataFrame, meters: DataFrame, curve: DataFrame) -> DataFrame:
    """Stream-static joins: each parsed record gets its registry class and the
    expected load for its day type and hour. Unknown meters and unparsable
    records are kept with NULL class and load."""
    readings = M.select_parsed(records, "reading", "partition", "offset").select(
        "partition", "offset", "r.meter_id", "r.voltage", epoch_to_timestamp("r.timestamp").alias("event_time")
    )
    classed = add_meter_class(readings, meters, ["partition", "offset"])
    out = enrich_with_profile(classed, curve)
    return out.select("partition", "offset", "meter_id", "voltage", "event_time", "meter_class", "expected_load")


def start_profile_enrich(
    records: DataFrame, meters: DataFrame, curve: DataFrame, path: str, checkpoint: str, *, trigger: dict | None = None
) -> StreamingQuery:
    return lake_stream_writer(enrich_stream(records, meters, curve), path, checkpoint, trigger=trigger)

"""Decoding and encoding of broker payloads.

Payloads arrive as bytes. Decoding never fails a task: bytes that are not
UTF-8, not JSON or not of the expected shape give NULL fields, so one bad
record cannot stop a batch or a stream (ANSI mode stays on; ``try_*`` forms
are used where a cast could fail).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridflow.functions.timecols import epoch_to_timestamp, whole_seconds_to_timestamp

# Reading published by newer meters: {"meter_id": INT, "voltage": DOUBLE, "timestamp": DOUBLE}.
READING_FIELDS = "meter_id INT, voltage DOUBLE, timestamp DOUBLE"
# Feature message on the scoring topic.
FEATURE_FIELDS = "meter_id INT, voltage DOUBLE, timestamp DOUBLE, processed_time STRING"
# Routed telemetry envelope: {"type": STRING, "data": {"epoch_time": BIGINT, "value": DOUBLE}}.
ENVELOPE_FIELDS = "type VARIANT, data STRUCT<epoch_time: BIGINT, value: DOUBLE>"

# A decimal number as text, or NaN; casts alone would also take 2.5f or 0x1p3.
_NUMBER = r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)$"
_ISO_WITH_ZONE = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def payload_text(value: Column | str = "value") -> Column:
    """Message bytes as text; NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(_c(value).cast("string"))


def delimited_field(text: Column | str, index: int, dtype: str = "double") -> Column:
    """Field ``index`` (zero-based) of comma-separated text, trimmed of spaces and
    cast to ``dtype``; a missing or unparsable field gives NULL. No quoting rules."""
    return number_text(F.get(F.split(_c(text), ","), index), dtype)


def number_text(field: Column, dtype: str) -> Column:
    """Text that is a decimal number (spaces around it allowed) as ``dtype``; else NULL."""
    field = F.trim(field)
    return F.when(field.rlike(_NUMBER), field.try_cast(dtype))


def json_objects(text: Column | str, fields: str) -> Column:
    """Parse text as the first element of an array that ends in an empty object.

    The parser ignores what follows a complete value, so the array's length
    tells whether the text was exactly one value; see ``only_object``."""
    whole = F.concat(F.lit("["), _c(text), F.lit(",{}]"))
    return F.from_json(whole, f"ARRAY<{fields}>", {"allowSingleQuotes": "false"})


def only_object(parsed: Column) -> Column:
    return F.when(F.size(parsed) == 2, F.get(parsed, 0))


def is_json_object(text: Column | str) -> Column:
    """True when the text is one JSON object (bare NaN numbers accepted)."""
    return F.coalesce(only_object(json_objects(text, "MAP<STRING,STRING>")).isNotNull(), F.lit(False))


def _number_only(parsed: Column, text: Column, name: str) -> Column:
    """Keep a double parsed by from_json only if the JSON had a number there:
    from_json also turns the strings "NaN" and "Infinity" into doubles."""
    special = F.isnan(parsed) | (F.abs(parsed) == F.lit(float("inf")))
    quoted = text.rlike(r'"' + name + r'"\s*:\s*"')
    return F.when(special & quoted, F.lit(None).cast("double")).otherwise(parsed)


def _typed_struct(parsed: Column, text: Column, names: list[str], doubles: set[str]) -> Column:
    return F.struct(
        *[
            (_number_only(parsed[n], text, n) if n in doubles else parsed[n]).alias(n)
            for n in names
        ]
    )


def iso_timestamp(text: Column | str) -> Column:
    """ISO-8601 text carrying a zone (``Z`` or an offset) to a timestamp; else NULL."""
    t = _c(text)
    return F.when(t.rlike(_ISO_WITH_ZONE), t.try_cast("timestamp"))


def _finish_features(p: Column, t: Column) -> Column:
    return F.struct(
        p["meter_id"].alias("meter_id"),
        _number_only(p["voltage"], t, "voltage").alias("voltage"),
        _number_only(p["timestamp"], t, "timestamp").alias("timestamp"),
        iso_timestamp(p["processed_time"]).alias("processed_time"),
    )


def _finish_envelope(p: Column, t: Column) -> Column:
    epoch = p["data"]["epoch_time"]
    return F.struct(
        # a number is not a type
        F.when(F.schema_of_variant(p["type"]) == "STRING", F.try_variant_get(p["type"], "$", "string")).alias("type"),
        epoch.alias("epoch_time"),
        whole_seconds_to_timestamp(epoch).alias("event_time"),
        _number_only(p["data"]["value"], t, "value").alias("value"),
    )


def _finish_reading(p: Column, t: Column) -> Column:
    return _typed_struct(p, t, ["meter_id", "voltage", "timestamp"], {"voltage", "timestamp"})


_KINDS = {
    "reading": (READING_FIELDS, _finish_reading),
    "features": (FEATURE_FIELDS, _finish_features),
    "envelope": (ENVELOPE_FIELDS, _finish_envelope),
}


def parsed_once(*named: Column) -> Column:
    """Emit expensive per-row results (e.g. a JSON parse) through a one-row
    generator. Filters on the results then stay above the generator instead
    of being pushed below the projection, where the optimizer would inline
    and re-evaluate the parse inside the filter."""
    return F.inline(F.array(F.struct(*named)))


def select_parsed(df, kind: str, *keep, value: str = "value", out: str = "r", text_out: str | None = None, object_out: str | None = None):
    """Project ``keep`` columns and the decoded payload as struct ``out``; on request its
    text, and whether that is a JSON object.

    The payload is decoded to text once and parsed once: the raw parse is a
    column of one projection, and the typed fields are read from it in the
    next, so Spark does not repeat the JSON parse per field."""
    fields, finish = _KINDS[kind]
    staged = df.select(*keep, payload_text(value).alias("_t"))
    kept = [c for c in staged.columns if c != "_t"]
    raw = staged.select(*kept, "_t", parsed_once(json_objects("_t", f"STRUCT<{fields}>").alias("_a")))
    raw = raw.select(*kept, "_t", only_object(F.col("_a")).alias("_p"))
    cols = [*kept, finish(F.col("_p"), F.col("_t")).alias(out)]
    if text_out:
        cols.append(F.col("_t").alias(text_out))
    if object_out:
        cols.append(F.col("_p").isNotNull().alias(object_out))
    return raw.select(*cols)


def parse_any_json(text: Column | str) -> Column:
    """Schemaless parse to VARIANT; NULL for invalid JSON, a bare NaN or a key
    repeated within one object. The JSON literal null stays a variant null."""
    both = F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit(",0]")))
    exactly_one = F.size(both.try_cast("ARRAY<VARIANT>")) == 2
    return F.when(exactly_one, F.try_parse_json(_c(text)))


def iso_utc(ts: Column | str) -> Column:
    """Timestamp as ISO-8601 UTC text with milliseconds, e.g. 2026-03-02T00:01:00.000Z."""
    return F.date_format(_c(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def window_message(max_voltage: Column | str, start: Column | str, end: Column | str) -> Column:
    """JSON message for one window maximum. A NULL maximum is written as JSON null."""
    body = F.struct(
        _c(max_voltage).alias("max_voltage"),
        F.struct(iso_utc(start).alias("start"), iso_utc(end).alias("end")).alias("window"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def envelope_message(type_: Column | str, epoch_time: Column | str, value: Column | str) -> Column:
    """JSON envelope {"type": ..., "data": {"epoch_time": ..., "value": ...}}, nulls kept."""
    body = F.struct(
        _c(type_).alias("type"),
        F.struct(_c(epoch_time).alias("epoch_time"), _c(value).alias("value")).alias("data"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})



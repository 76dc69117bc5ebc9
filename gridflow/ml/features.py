"""Feature preparation."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow import config
from gridflow.functions.timecols import FIRST_SECOND, LAST_SECOND

FEATURES = ["day", "hour"]
LABEL = "voltage"


def origin_seconds(origin: str = config.DAY_ORIGIN) -> float:
    return dt.datetime.fromisoformat(origin).replace(tzinfo=dt.timezone.utc).timestamp()


def time_features_sql(seconds_col: str = "timestamp", origin: float | None = None) -> str:
    """SQL that adds ``day`` (whole days since the origin) and ``hour`` (UTC
    hour) from epoch seconds, by arithmetic only, so the result does not
    depend on the session time zone. NaN or NULL seconds give NULL features."""
    o = origin_seconds() if origin is None else origin
    ok = f"({seconds_col} IS NOT NULL AND NOT isnan({seconds_col}) AND {seconds_col} BETWEEN {FIRST_SECOND} AND {LAST_SECOND})"
    day = f"CASE WHEN {ok} THEN CAST(floor(({seconds_col} - {o!r}) / 86400.0) AS DOUBLE) END"
    hour = f"CASE WHEN {ok} THEN CAST(floor(pmod({seconds_col}, 86400.0) / 3600.0) AS DOUBLE) END"
    return f"SELECT *, {day} AS day, {hour} AS hour FROM __THIS__"


def time_features(seconds_col: str = "timestamp", origin: float | None = None) -> SQLTransformer:
    return SQLTransformer(statement=time_features_sql(seconds_col, origin))


def require_columns(df: DataFrame, columns: list[str]) -> None:
    """Stop with all the names (case-sensitive) that ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"The input lacks {', '.join(missing)}; it has {', '.join(df.columns)}.")


def assemble(
    df: DataFrame,
    feature_cols: list[str],
    label_col: str | None,
    *,
    seconds_col: str | None = "timestamp",
    origin: float | None = None,
    keep_invalid: bool = False,
) -> DataFrame:
    """Check the inputs, derive time features, and pack the features in order.

    With ``label_col`` the result is (features, label), and rows with a NULL
    or NaN feature or label are left out unless ``keep_invalid``."""
    needed = [seconds_col] if seconds_col else []
    derived = set(FEATURES) if seconds_col else set()
    require_columns(df, needed + [c for c in feature_cols if c not in derived] + ([label_col] if label_col else []))
    prepared = time_features(seconds_col, origin).transform(df) if seconds_col else df
    cols = feature_cols + ([label_col] if label_col else [])
    if not keep_invalid:
        for c in cols:
            prepared = prepared.where(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")))
    vec = VectorAssembler(inputCols=feature_cols, outputCol="features", handleInvalid="keep").transform(
        prepared.select(*[F.col(c).cast("double").alias(c) for c in feature_cols], *([label_col] if label_col else []))
    )
    out = [F.col("features")]
    if label_col:
        out.append(F.col(label_col).cast("double").alias("label"))
    return vec.select(*out)

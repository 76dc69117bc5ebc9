"""Backtest of the voltage model: fit on all earlier weeks, score the next.

Least squares only needs sums of products, and sums can be added up. Readings
are reduced in one scan to one row per day and hour, those to the sums of each
week, and the fit for a week solves the sums of all weeks before it. Days and
hours are whole numbers, so their sums are exact and so is the test whether the
fit is unique.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow import config
from gridflow.ml.features import FEATURES, LABEL, require_columns, time_features
from gridflow.ml.regression import RUN_SCHEMA, run_record, usable

#: Voltages are summed as differences from this, which keeps their squares small.
NOMINAL_VOLTAGE = 230.0

RESULT = "week_start date, train_rows bigint, test_rows bigint, mean_voltage double, mean_prediction double, rmse double"
_SUMS = ("n", "d", "h", "dd", "dh", "hh", "y", "dy", "hy", "yy")


def weekly_sums(readings: DataFrame, *, seconds_col: str = "timestamp", label: str = LABEL) -> DataFrame:
    """Per week (Monday to Sunday, UTC) the sums that least squares of ``label``
    on day and hour needs. The day origin is a Monday."""
    require_columns(readings, [seconds_col, label])
    rows = usable(time_features(seconds_col).transform(readings.select(seconds_col, label)), [*FEATURES, label])
    y = F.col(label).cast("double") - NOMINAL_VOLTAGE
    cells = rows.groupBy(*[F.col(c).cast("long").alias(c) for c in FEATURES]).agg(
        F.count("*").alias("n"), F.sum(y).alias("y"), F.sum(y * y).alias("yy")
    )
    n, d, h = (F.col(c).cast(t) for c, t in (("n", "decimal(18,0)"), ("day", "decimal(7,0)"), ("hour", "decimal(2,0)")))
    exact = {"n": n, "d": n * d, "h": n * h, "dd": n * d * d, "dh": n * d * h, "hh": n * h * h}
    rounded = {"y": F.col("y"), "dy": F.col("day") * F.col("y"), "hy": F.col("hour") * F.col("y"), "yy": F.col("yy")}
    week = F.date_add(F.lit(config.DAY_ORIGIN[:10]).cast("date"), (F.floor(F.col("day") / 7) * 7).cast("int"))
    return cells.groupBy(week.alias("week_start")).agg(*[F.sum(v).alias(k) for k, v in (exact | rounded).items()])


def fit(s: dict) -> tuple[float, float, float] | None:
    """(intercept, per day, per hour) of the summed rows, or None if not unique."""
    n, a, b, c = s["n"], s["n"] * s["dd"] - s["d"] ** 2, s["n"] * s["dh"] - s["d"] * s["h"], s["n"] * s["hh"] - s["h"] ** 2
    det = a * c - b * b
    if det == 0:
        return None
    # exact from the sums on, as these differences are small beside their terms
    y, dy, hy = (Fraction(s[k]) for k in ("y", "dy", "hy"))
    u, v = n * dy - s["d"] * y, n * hy - s["h"] * y
    day, hour = (c * u - b * v) / det, (a * v - b * u) / det
    return float((y - day * s["d"] - hour * s["h"]) / n), float(day), float(hour)


def errors(s: dict, model: tuple[float, float, float]) -> tuple[float, float, float]:
    """Mean label, mean prediction and root mean square error over the summed rows."""
    a, b, c = map(Fraction, model)
    predicted = a * s["n"] + b * s["d"] + c * s["h"]
    squares = a * predicted + b * (a * s["d"] + b * s["dd"] + c * s["dh"]) + c * (a * s["h"] + b * s["dh"] + c * s["hh"])
    y, dy, hy, yy = (Fraction(s[k]) for k in ("y", "dy", "hy", "yy"))
    mean_square = (yy - 2 * (a * y + b * dy + c * hy) + squares) / s["n"]
    return NOMINAL_VOLTAGE + float(y / s["n"]), NOMINAL_VOLTAGE + float(predicted / s["n"]), max(0.0, float(mean_square)) ** 0.5


def backtest_weekly(readings: DataFrame, runs_path: str | None = None, *, seconds_col: str = "timestamp", label: str = LABEL) -> DataFrame:
    """One row per week that earlier weeks determine a fit for: week_start,
    train_rows, test_rows, mean_voltage, mean_prediction and rmse.

    A week's readings influence neither its own predictions nor earlier ones.
    With ``runs_path``, a run record per week is appended to that table."""
    # one row per week, so their number depends on the span of time alone
    weeks = [r.asDict() for r in weekly_sums(readings, seconds_col=seconds_col, label=label).orderBy("week_start").collect()]
    so_far, results = dict.fromkeys(_SUMS, 0), []
    for week in weeks:
        sums = {k: int(v) if k in _SUMS[:6] else v for k, v in week.items() if k in _SUMS}
        model = fit(so_far)
        if model is not None:
            results.append((week["week_start"], so_far["n"], sums["n"], *errors(sums, model)))
        so_far = {k: so_far[k] + v for k, v in sums.items()}
    spark = readings.sparkSession
    if runs_path is not None and results:
        records = [
            run_record(
                metrics={"rmse": rmse, "mean_voltage": voltage, "mean_prediction": prediction, "train_rows": n, "test_rows": m},
                params={"algorithm": config.ALGORITHM, "week_start": week.isoformat()},
            )
            for week, n, m, voltage, prediction, rmse in results
        ]
        spark.createDataFrame(records, RUN_SCHEMA).coalesce(1).write.mode("append").parquet(runs_path)
    return spark.createDataFrame(results, RESULT)

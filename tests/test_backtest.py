"""Weekly backtest against separate fits."""

import datetime as dt

import numpy as np
import pytest

from gridflow.ml.backtest import backtest_weekly
from gridflow.ml.features import origin_seconds

SCHEMA = "meter_id int, voltage double, timestamp double, processed_time timestamp"


def lake(spark, rows):
    return spark.createDataFrame([(1, v, t, None) for v, t in rows], SCHEMA).repartition(5)


def test_equals_separate_fits(spark, scratch):
    rng, start = np.random.default_rng(4), origin_seconds()
    days, hours = rng.integers(-9, 30, 600), rng.integers(0, 24, 600)
    voltage = 230 + 0.3 * days - 0.1 * hours + rng.normal(0, 4, 600)
    rows = [(float(v), float(start + d * 86400 + h * 3600 + 17.25)) for v, d, h in zip(voltage, days, hours)]
    odd = [(None, start), (float("nan"), start), (230.0, None), (230.0, float("nan"))]
    got = backtest_weekly(lake(spark, rows + odd), f"{scratch}/runs").collect()

    x, week = np.column_stack([np.ones(600), days, hours]), days // 7
    want = []
    for w in range(-1, 5):
        before, now = week < w, week == w
        fitted = np.linalg.lstsq(x[before], voltage[before], rcond=None)[0]
        error = voltage[now] - x[now] @ fitted
        monday = dt.date(2026, 1, 5) + dt.timedelta(7 * w)
        want.append((monday, before.sum(), now.sum(), voltage[now].mean(), (x[now] @ fitted).mean(), (error**2).mean() ** 0.5))
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert np.allclose([r[3:] for r in got], [r[3:] for r in want], rtol=1e-11)

    runs = spark.read.parquet(f"{scratch}/runs").collect()
    assert {r.params["week_start"]: r.metrics["rmse"] for r in runs} == {r.week_start.isoformat(): r.rmse for r in got}
    assert {(r.experiment, r.params["algorithm"]) for r in runs} == {("Voltage Prediction", "LinearRegression")}


@pytest.mark.parametrize("hour_of", [lambda day: 5, lambda day: 2 * day])
def test_no_row_without_a_unique_fit(spark, hour_of):
    """Hours that are constant or follow the day leave the fit open."""
    rows = [(230.0 + i, origin_seconds() + 86400 * day + 3600 * hour_of(day)) for i in range(3) for day in range(10)]
    assert backtest_weekly(lake(spark, rows)).collect() == []


def test_empty_lake(spark, scratch):
    assert backtest_weekly(lake(spark, []), f"{scratch}/runs").collect() == []

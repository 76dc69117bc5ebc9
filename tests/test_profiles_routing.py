"""Expected-load curves and telemetry routing on hand-written inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridflow.operators.profiles import add_meter_class, enrich_with_profile, hourly_curve

# Knots at hours 0, 3, ..., 21 per class and day type (weekday, weekend), and
# the expected loads at hour 10 and at hour 23 (extrapolated past the last knot).
KNOTS = {
    ("consumer", False): [100, 100, 80, 50, 60, 80, 90, 115],
    ("consumer", True): [100, 100, 80, 90, 80, 90, 115, 90],
    ("business", False): [60, 80, 160, 280, 300, 290, 180, 80],
    ("business", True): [100, 80, 70, 70, 60, 70, 80, 90],
    ("industry", False): [3000, 3000, 3200, 3300, 3200, 3300, 3100, 3000],
    ("industry", True): [2700, 2700, 2750, 2800, 2800, 2850, 2750, 2700],
}
AT_10_AND_23 = {
    ("consumer", False): (53.3333, 131.6667),
    ("consumer", True): (86.6667, 73.3333),
    ("business", False): (286.6667, 13.3333),
    ("business", True): (66.6667, 96.6667),
    ("industry", False): (3266.6667, 2933.3333),
    ("industry", True): (2800.0, 2666.6667),
}


@pytest.fixture
def knots(spark):
    rows = [(c, w, 3 * i, float(v)) for (c, w), vals in KNOTS.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "meter_class string, is_weekend boolean, hour int, load double")


def test_curve_matches_knots_and_extrapolates(knots):
    got = {(r["meter_class"], r["is_weekend"], r["hour"]): r["expected_load"] for r in hourly_curve(knots).collect()}
    assert len(got) == 6 * 24
    for (c, w), vals in KNOTS.items():
        for i, v in enumerate(vals):
            assert got[(c, w, 3 * i)] == pytest.approx(v)
        at10, at23 = AT_10_AND_23[(c, w)]
        assert got[(c, w, 10)] == pytest.approx(at10, abs=1e-4)
        assert got[(c, w, 23)] == pytest.approx(at23, abs=1e-4)


def test_curve_absolute_value(spark):
    k = spark.createDataFrame([("x", False, 0, 10.0), ("x", False, 3, -20.0)], "meter_class string, is_weekend boolean, hour int, load double")
    got = {r["hour"]: r["expected_load"] for r in hourly_curve(k).collect()}
    assert got[1] == pytest.approx(0.0) and got[2] == pytest.approx(10.0) and got[3] == pytest.approx(20.0)


def test_enrich_keeps_every_reading(spark, knots):
    monday_10 = dt.datetime(2024, 1, 1, 10, 0, tzinfo=dt.timezone.utc)
    saturday_23 = dt.datetime(2024, 1, 6, 23, 30, tzinfo=dt.timezone.utc)
    readings = spark.createDataFrame(
        [(1, "consumer", monday_10), (2, "industry", saturday_23), (3, "unknown", monday_10), (4, None, monday_10), (5, "consumer", None)],
        "id int, meter_class string, event_time timestamp",
    )
    out = {r["id"]: r for r in enrich_with_profile(readings, hourly_curve(knots)).collect()}
    assert len(out) == 5
    assert out[1]["expected_load"] == pytest.approx(53.3333, abs=1e-4) and out[1]["is_weekend"] is False
    assert out[2]["expected_load"] == pytest.approx(2666.6667, abs=1e-4) and out[2]["is_weekend"] is True
    assert out[3]["expected_load"] is None and out[4]["expected_load"] is None and out[5]["expected_load"] is None


def test_busy_meters_are_spread(spark):
    """A meter with a tenth of the readings, and a fifth without any, still give even tasks."""
    i = F.col("id")
    meter = F.when(i % 10 < 2, None).when(i % 10 == 2, 1).otherwise(i % 500).cast("int")
    readings = spark.range(40_000).select((i % 3).cast("int").alias("partition"), i.alias("offset"), meter.alias("meter_id"))
    meters = spark.createDataFrame([(m, " Consumer") for m in range(0, 400)], "meter_id long, meter_class string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = add_meter_class(readings, meters, ["partition", "offset"]).groupBy(F.spark_partition_id(), "meter_class").count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    tasks = {}
    for task, _, n in out:
        tasks[task] = tasks.get(task, 0) + n
    assert sum(tasks.values()) == 40_000 and max(tasks.values()) < 2 * sorted(tasks.values())[4]
    known = readings.where("meter_id < 400").count()
    assert sum(n for _, c, n in out if c == "consumer") == known

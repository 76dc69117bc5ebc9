"""Least-squares fitting, the split, storage and scoring."""

import pytest
from pyspark.sql import functions as F

from gridflow.ml.features import assemble, origin_seconds
from gridflow.ml.regression import hash_split, load_model, md5_split, save_model, score, train
from gridflow.plans.model_jobs import run_training
from gridflow.sources.lake import LAKE_COLUMNS
from gridflow.sources.topics import read_topic_stream
from gridflow.streaming.control import run_until_caught_up
from gridflow.streaming.scoring import start_scoring
from gridflow.sinks.metrics import MetricsTable
from gridflow.sinks.topics import TopicSink
from tests.helpers import record, topic_df


@pytest.fixture
def exact(spark):
    """voltage = 220 + 0.5 * day - 0.25 * hour for days 0..9, hours 0..23, plus
    a row whose timestamp is NULL (it must be skipped)."""
    o = origin_seconds()
    rows = [(1, 220 + 0.5 * d - 0.25 * h, o + d * 86400 + h * 3600 + 1.5) for d in range(10) for h in range(24)]
    rows.append((2, 230.0, None))
    return spark.createDataFrame(rows, "meter_id int, voltage double, timestamp double").withColumn(
        "processed_time", F.current_timestamp()
    )


def test_fit_recovers_coefficients(exact):
    model, report = train(exact, split=hash_split(["meter_id", "voltage", "timestamp"]))
    rows = {r["split"]: r for r in report.collect()}
    assert rows["train"]["rows"] + rows["test"]["rows"] == 240
    for r in rows.values():
        assert r["intercept"] == pytest.approx(220, abs=1e-6)
        assert r["coef_day"] == pytest.approx(0.5, abs=1e-8)
        assert r["coef_hour"] == pytest.approx(-0.25, abs=1e-8)
        assert r["rmse"] == pytest.approx(0, abs=1e-6)
        assert r["r2"] == pytest.approx(1, abs=1e-9)


def test_training_measures_and_stores_its_predictions_in_one_pass(spark, exact, scratch):
    rows = exact.withColumn("processed_time", F.lit("2026-02-01").cast("timestamp")).select(*LAKE_COLUMNS)
    rows = rows.withColumn("voltage", F.col("voltage") + F.pmod(F.floor("timestamp"), F.lit(7)))
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    run = run_training(spark, rows.mapInArrow(counted, rows.schema), scratch)
    assert read.value == 3 * rows.count()  # twice for the fit
    stored = spark.read.parquet(run.predictions_path)
    assert stored.columns == [*LAKE_COLUMNS, "prediction"]
    test = rows.where(~hash_split(LAKE_COLUMNS) & F.col("timestamp").isNotNull())
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, score(run.model, test).collect()))
    got = {r["split"]: r for r in run.report.collect()}
    for split, part in (("train", rows.where(hash_split(LAKE_COLUMNS) & F.col("timestamp").isNotNull())), ("test", test)):
        pairs = [(r["voltage"], r["prediction"]) for r in score(run.model, part).collect()]
        mean, sse = sum(v for v, _ in pairs) / len(pairs), sum((v - p) ** 2 for v, p in pairs)
        assert got[split]["rows"] == len(pairs)
        assert got[split]["rmse"] == pytest.approx((sse / len(pairs)) ** 0.5)
        assert got[split]["r2"] == pytest.approx(1 - sse / sum((v - mean) ** 2 for v, _ in pairs))


def test_missing_column_raises(exact):
    with pytest.raises(ValueError, match="voltage"):
        train(exact.drop("voltage"))
    with pytest.raises(ValueError, match="timestamp"):
        assemble(exact.drop("timestamp"), ["day", "hour"], "voltage")


def test_split_does_not_depend_on_partitioning(exact):
    cols = ["meter_id", "voltage", "timestamp"]
    a = {tuple(r) for r in exact.repartition(1).where(hash_split(cols)).select(*cols).collect()}
    b = {tuple(r) for r in exact.repartition(7).where(hash_split(cols)).select(*cols).collect()}
    assert a == b


def test_md5_split_known_values(spark):
    df = spark.range(0, 5).select(F.col("id").alias("event_id"), md5_split("event_id").alias("t"))
    import hashlib

    for r in df.collect():
        h = int(hashlib.md5(f"123:{r['event_id']}".encode()).hexdigest()[:8], 16)
        assert r["t"] == (h % 100 < 80)


def test_save_load_and_stream_scoring_match_batch(spark, exact, scratch):
    model, report = train(exact)
    save_model(spark, model, f"{scratch}/model", f"{scratch}/runs", metrics={"rmse": 0.0, "r2": 1.0})
    with pytest.raises(Exception):
        save_model(spark, model, f"{scratch}/model", f"{scratch}/runs", metrics={})
    run = spark.read.parquet(f"{scratch}/runs").first()
    assert run["experiment"] == "Voltage Prediction" and run["params"]["algorithm"] == "LinearRegression"
    loaded = load_model(f"{scratch}/model")
    # Feature messages, one with a NULL timestamp and one that is not JSON.
    msgs = [
        record('{"meter_id":1,"voltage":230,"timestamp":%r,"processed_time":"2026-01-06T00:00:00Z"}' % (origin_seconds() + 86400 * 3 + 3600 * 5), offset=0),
        record('{"meter_id":1,"voltage":230,"timestamp":null}', offset=1),
        record("junk", offset=2),
    ]
    topic_df(spark, msgs).write.parquet(f"{scratch}/feed")
    stream = read_topic_stream(spark, f"{scratch}/feed")
    metrics = MetricsTable(f"{scratch}/metrics")
    qt, ql = start_scoring(
        stream, loaded, topic_sink=TopicSink("predictions_topic", f"{scratch}/topic"),
        lake_path=f"{scratch}/lake", topic_checkpoint=f"{scratch}/ck1", lake_checkpoint=f"{scratch}/ck2", metrics=metrics,
    )
    run_until_caught_up(qt)
    run_until_caught_up(ql)
    got = {r["offset"]: r["prediction"] for r in spark.read.parquet(f"{scratch}/lake").collect()}
    assert got[0] == pytest.approx(220 + 0.5 * 3 - 0.25 * 5, abs=1e-6)
    assert got[1] is None and got[2] is None
    assert metrics.total(spark, "scored") == 3
    assert spark.read.parquet(f"{scratch}/topic").count() == 3


def test_error_by_meter_class(spark):
    from gridflow.plans.model_jobs import error_by_meter_class

    saturday, monday = 1704499200.0, 1704067200.0
    predictions = spark.createDataFrame(
        [
            (1, 230.0, monday, 228.0),
            (2, 226.0, monday, 230.0),
            (1, 231.0, saturday, 230.0),
            (9, 240.0, monday, 230.0),  # not registered
            (None, 220.0, monday, 230.0),
            (1, None, monday, 230.0),
            (1, float("nan"), monday, 230.0),
            (1, 230.0, None, None),
        ],
        "meter_id int, voltage double, timestamp double, prediction double",
    )
    meters = spark.createDataFrame([(1, " Consumer"), (2, "consumer "), (3, None)], "meter_id long, meter_class string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in error_by_meter_class(predictions, meters).collect()}
    assert got == {
        ("consumer", False): (2, 228.0, 229.0, -1.0, 10.0**0.5),
        ("consumer", True): (1, 231.0, 230.0, 1.0, 1.0),
        (None, False): (2, 230.0, 230.0, 0.0, 10.0),
    }

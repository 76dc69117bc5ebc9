"""Training, storing and applying the voltage model."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridflow import config
from gridflow.config import new_run_folder, table_path, use_utc
from gridflow.functions.timecols import epoch_to_timestamp, is_weekend
from gridflow.ml.backtest import backtest_weekly
from gridflow.ml.regression import hash_split, load_model, save_model, score, train, usable
from gridflow.operators.profiles import classify_meters
from gridflow.plans.catalog_jobs import publish_table, _unique
from gridflow.plans.common import lake, table, topic
from gridflow.sinks.metrics import MetricsTable
from gridflow.sinks.topics import TopicSink, drop_seen
from gridflow.sources.lake import LAKE_COLUMNS, LAKE_SCHEMA
from gridflow.sources.topics import read_topic_stream, record_feed
from gridflow.streaming.control import run_until_caught_up, stop_after_batches
from gridflow.streaming.minutes import read_minute_maxima, start_minute_maxima
from gridflow.streaming.peak_voltage import PeakGauge, start_peak_voltage
from gridflow.streaming.scoring import PREDICTION_COLUMNS, SCORED_METRIC, start_feature_feed, start_scoring

LOG = logging.getLogger(__name__)


@dataclass
class TrainedRun:
    model: PipelineModel
    report: DataFrame
    model_path: str
    runs_path: str
    predictions_path: str
    run_id: str


def run_training(spark: SparkSession, readings: DataFrame, folder: str) -> TrainedRun:
    """The training job: fit on the hash split, save the model (an existing
    path is an error), append the run record, and write the test split's
    predictions as a batch table."""
    predictions_path = f"{folder}/test_predictions"
    model, report = train(readings.select(*LAKE_COLUMNS), split=hash_split(LAKE_COLUMNS), test_path=predictions_path)
    train_row = report.where(F.col("split") == "train").first()
    metrics = {"rmse": train_row["rmse"], "r2": train_row["r2"]}
    model_path, runs_path = f"{folder}/model", f"{folder}/runs"
    run_id = save_model(spark, model, model_path, runs_path, metrics=metrics, params={"algorithm": config.ALGORITHM})
    return TrainedRun(model, report, model_path, runs_path, predictions_path, run_id)


def job_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lake as a table, train on the table, report both splits."""
    folder = new_run_folder(spark, "train")
    published = publish_table(spark, _unique("reading_lake"), table_path(data_dir, "reading_lake"))
    return run_training(spark, published, folder).report


def job_backtest_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the voltage model predicts each week from all weeks before it; a run
    record per week joins the run table."""
    return backtest_weekly(lake(spark, data_dir), f"{new_run_folder(spark, 'backtest')}/runs")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the seeded, partitioning-independent 80/20 split."""
    rows = usable(lake(spark, data_dir).select(*LAKE_COLUMNS), ["timestamp", "voltage"])
    tagged = rows.withColumn("split", F.when(hash_split(LAKE_COLUMNS), "train").otherwise("test"))
    return tagged.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def lake_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every usable lake reading with the model loaded back from storage;
    error per UTC hour of day."""
    folder = new_run_folder(spark, "batch-score")
    readings = lake(spark, data_dir)
    run = run_training(spark, readings, folder)
    model = load_model(run.model_path)
    rows = usable(readings.select(*LAKE_COLUMNS), ["timestamp", "voltage"])
    scored = score(model, rows)
    err = F.col("voltage") - F.col("prediction")
    hour = F.floor(F.pmod(F.col("timestamp"), F.lit(86400.0)) / 3600).cast("int")
    return scored.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("prediction").alias("mean_prediction"), F.sqrt(F.avg(err * err)).alias("rmse")
    )


def model_save_load_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save, reload, and compare the stored model with the in-memory one over
    all usable lake rows. Both models score the same rows in one pass (the
    fitted prediction is carried as a column), so no join is needed."""
    folder = new_run_folder(spark, "roundtrip")
    readings = lake(spark, data_dir)
    run = run_training(spark, readings, folder)
    loaded = load_model(run.model_path)
    rows = usable(readings.select(*LAKE_COLUMNS), ["timestamp", "voltage"])
    fitted = score(run.model, rows).withColumnRenamed("prediction", "_fitted")
    both = score(loaded, fitted)
    diff = both.agg(F.coalesce(F.max(F.abs(F.col("prediction") - F.col("_fitted"))), F.lit(0.0))).first()[0]
    record = spark.read.parquet(run.runs_path).where(F.col("run_id") == run.run_id)
    return record.withColumn("max_abs_diff", F.lit(float(diff))).select(
        "experiment",
        F.col("params")["algorithm"].alias("algorithm"),
        F.col("metrics")["rmse"].alias("rmse"),
        F.col("metrics")["r2"].alias("r2"),
        "max_abs_diff",
    )


def job_feed_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lake's readings to the topic that the scoring job reads; returns
    the lake's columns, message_id and message of each message that a consumer keeps."""
    use_utc(spark)
    folder = new_run_folder(spark, "feed-scoring")
    sink = TopicSink(config.FEATURE_TOPIC, f"{folder}/topic")
    run_until_caught_up(start_feature_feed(spark, table_path(data_dir, "reading_lake"), sink, f"{folder}/ck"))
    kept = drop_seen(sink.read(spark)).select("message_id", F.col("value").cast("string").alias("message"))
    return kept.select(F.from_json("message", LAKE_SCHEMA).alias("r"), "*").select("r.*", "message_id", "message")


def _score_stream(spark: SparkSession, data_dir: str, model: PipelineModel, folder: str) -> tuple[str, TopicSink, MetricsTable]:
    """Run the scoring job over the feature topic until caught up; return the
    lake folder, the topic sink and the metrics."""
    records = read_topic_stream(spark, table_path(data_dir, "scoring_messages"))
    sink, metrics = TopicSink(config.PREDICTION_TOPIC, f"{folder}/predictions_topic"), MetricsTable(f"{folder}/metrics")
    queries = start_scoring(
        records, model, topic_sink=sink, lake_path=f"{folder}/predictions_lake",
        topic_checkpoint=f"{folder}/ck_topic", lake_checkpoint=f"{folder}/ck_lake", metrics=metrics,
    )
    for query in queries:
        run_until_caught_up(query)
    return f"{folder}/predictions_lake", sink, metrics


def _read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        "partition INT, offset BIGINT, meter_id INT, voltage DOUBLE, timestamp DOUBLE, prediction DOUBLE"
    ).parquet(path).select(*PREDICTION_COLUMNS)


def job_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the lake, then stream the feature topic through the saved model
    into a prediction topic and a prediction lake; the lake is the result."""
    folder = new_run_folder(spark, "score")
    run = run_training(spark, lake(spark, data_dir), folder)
    path, _, _ = _score_stream(spark, data_dir, load_model(run.model_path), folder)
    return _read_predictions(spark, path)


def prediction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows scored by the prediction stream, summed over the batches in its
    metrics table."""
    folder = new_run_folder(spark, "count")
    run = run_training(spark, lake(spark, data_dir), folder)
    _, _, metrics = _score_stream(spark, data_dir, load_model(run.model_path), folder)
    return spark.createDataFrame([(metrics.total(spark, SCORED_METRIC),)], "scored bigint")


def sink_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scoring record: did it reach the topic sink and the lake sink, and
    are the two predictions equal. A full outer join on (partition, offset)."""
    folder = new_run_folder(spark, "fanout")
    run = run_training(spark, lake(spark, data_dir), folder)
    path, sink, _ = _score_stream(spark, data_dir, load_model(run.model_path), folder)
    in_lake = _read_predictions(spark, path).select("partition", "offset", F.col("prediction").alias("p_lake"))
    parsed = F.from_json(F.col("value").cast("string"), "partition INT, offset BIGINT, prediction DOUBLE")
    in_topic = sink.read(spark).select(parsed.alias("m")).select("m.partition", "m.offset", F.col("m.prediction").alias("p_topic"))
    j = in_topic.withColumn("_t", F.lit(True)).join(in_lake.withColumn("_l", F.lit(True)), ["partition", "offset"], "full")
    same = F.coalesce(F.col("p_topic") == F.col("p_lake"), F.col("p_topic").isNull() & F.col("p_lake").isNull())
    return j.select(
        "partition",
        "offset",
        F.coalesce("_t", F.lit(False)).alias("in_topic"),
        F.coalesce("_l", F.lit(False)).alias("in_lake"),
        (same & F.col("_t").isNotNull() & F.col("_l").isNotNull()).alias("same_prediction"),
    )


def score_error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction error per hour of event time over the scoring stream's
    output, for records that carry an observed voltage."""
    folder = new_run_folder(spark, "score-error")
    run = run_training(spark, lake(spark, data_dir), folder)
    path, _, _ = _score_stream(spark, data_dir, load_model(run.model_path), folder)
    p = _read_predictions(spark, path).where(
        F.col("prediction").isNotNull() & F.col("voltage").isNotNull() & ~F.isnan("voltage")
    )
    err = F.col("voltage") - F.col("prediction")
    return p.groupBy(F.date_trunc("hour", epoch_to_timestamp("timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(err).alias("mean_error"), F.sqrt(F.avg(err * err)).alias("rmse")
    )


def error_by_meter_class(predictions: DataFrame, meters: DataFrame) -> DataFrame:
    """Prediction error per registry class and day type. Predictions are summed
    per meter before they meet the registry."""
    p = predictions.where("not isnan(prediction) and not isnan(voltage) and prediction is not null and voltage is not null")
    err = F.col("voltage") - F.col("prediction")
    per_meter = p.groupBy("meter_id", is_weekend(epoch_to_timestamp("timestamp")).alias("is_weekend")).agg(
        F.count("*").alias("n"), F.sum("voltage").alias("v"), F.sum("prediction").alias("p"), F.sum(err * err).alias("e2")
    )
    classes = classify_meters(meters)
    joined = per_meter.join(classes, per_meter["meter_id"].cast("long") == classes["_mid"], "left")
    n = F.sum("n")
    return joined.groupBy("meter_class", "is_weekend").agg(
        n.alias("rows"),
        (F.sum("v") / n).alias("mean_voltage"),
        (F.sum("p") / n).alias("mean_prediction"),
        ((F.sum("v") - F.sum("p")) / n).alias("mean_error"),
        F.sqrt(F.sum("e2") / n).alias("rmse"),
    )


def stream_score_by_meter_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the voltage model needs class features: error of the scoring
    stream's predictions per meter class and day type."""
    folder = new_run_folder(spark, "score-by-class")
    run = run_training(spark, lake(spark, data_dir), folder)
    path, _, _ = _score_stream(spark, data_dir, load_model(run.model_path), folder)
    return error_by_meter_class(_read_predictions(spark, path), table(spark, data_dir, "meters"))


def job_train_score_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: ingest the sensor topic into a new lake with the ingest
    stream, publish it as a table, train on the table, and score the feature
    stream with the saved model."""
    from gridflow.streaming.ingest import start_ingest

    folder = new_run_folder(spark, "chain")
    lake_path = f"{folder}/lake"
    records = read_topic_stream(spark, table_path(data_dir, "meter_messages"))
    run_until_caught_up(start_ingest(records, lake_path, f"{folder}/ck_ingest"))
    name = _unique("ingested_lake")
    from gridflow.sources import catalog as C

    C.register_external_table(spark, name, lake_path)
    C.refresh_table(spark, name)
    run = run_training(spark, spark.table(name), folder)
    path, _, _ = _score_stream(spark, data_dir, load_model(run.model_path), folder)
    return _read_predictions(spark, path)


def job_stream_metrics(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """Hourly figures of the peak-voltage and scoring streams, both stopped after a
    batch and started again from their checkpoints."""
    folder = new_run_folder(spark, "stream-metrics")
    metrics = MetricsTable(f"{folder}/metrics")
    model = run_training(spark, lake(spark, data_dir), folder).model
    files = {
        name: record_feed(topic(spark, data_dir, name), f"{folder}/{name}", slices=slices)
        for name in ("meter_messages", "scoring_messages")
    }
    stream = lambda name: read_topic_stream(spark, f"{folder}/{name}", max_files_per_trigger=files[name])

    def start() -> list[StreamingQuery]:
        readings = start_minute_maxima(stream("meter_messages"), f"{folder}/minutes", f"{folder}/ck-minutes", metrics=metrics)
        scoring = start_scoring(
            stream("scoring_messages"), model, topic_sink=TopicSink(config.PREDICTION_TOPIC, f"{folder}/predictions"),
            lake_path=f"{folder}/lake", topic_checkpoint=f"{folder}/ck-topic", lake_checkpoint=f"{folder}/ck-lake", metrics=metrics,
        )
        return [readings, *scoring]

    for query in start():
        stop_after_batches(query, 1)
    for query in start():
        run_until_caught_up(query)
    # the gauge outlives the job that published the windows
    sink = TopicSink(config.PEAK_VOLTAGE_TOPIC, f"{folder}/peaks")
    windows, _ = start_peak_voltage(read_minute_maxima(spark, f"{folder}/minutes"), sink, f"{folder}/ck-peaks", decode=None, metrics=metrics)
    run_until_caught_up(windows)
    LOG.warning("current peak: %s", PeakGauge.restored(spark, metrics))
    hourly = metrics.hourly(spark, ["records", "late_records", "scored"], ["max_voltage"])
    return hourly.select("hour_start", "records", "late_records", "max_voltage", "scored")

"""The scoring job: feature messages in, predictions out to a topic and to
the lake, with the number of scored records in the metrics table."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridflow.functions import messages as M
from gridflow.ml.regression import score
from gridflow.sinks.lake import lake_stream_writer
from gridflow.sinks.metrics import MetricsTable, stacked
from gridflow.sinks.topics import TopicSink
from gridflow.sources.lake import LAKE_SCHEMA
from gridflow.sources.topics import stream_path

SCORED_METRIC = "scored"
PREDICTION_COLUMNS = ["partition", "offset", "meter_id", "voltage", "timestamp", "prediction"]


def decode_feature_records(records: DataFrame) -> DataFrame:
    """Feature messages to named columns; unparsable records keep their
    position and get NULL fields."""
    return M.select_parsed(records, "features", "partition", "offset", out="f").select("partition", "offset", "f.*")


def predictions(records: DataFrame, model: PipelineModel) -> DataFrame:
    """Score decoded feature records; a record without a usable timestamp gets
    a NULL prediction and never fails the batch."""
    return score(model, decode_feature_records(records)).select(*PREDICTION_COLUMNS)


def prediction_message(df: DataFrame) -> DataFrame:
    """Messages keyed by meter; the id is the scored record's position in its topic."""
    body = F.struct(*PREDICTION_COLUMNS)
    position = F.when(F.col("partition").isNotNull() & F.col("offset").isNotNull(), F.concat_ws("-", "partition", "offset"))
    return df.select(
        F.col("meter_id").cast("string").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
        position.alias("message_id"),
    )


def feature_messages(lake: DataFrame) -> DataFrame:
    """Stored readings as messages that ``decode_feature_records`` reads, keyed by
    meter id, NULLs as JSON null. ``lake`` must come straight from files: the id
    is the row's file and place in it, so it is the same however often and in
    whatever batch the row is sent, and identical rows have ids of their own."""
    stamp = F.date_format("processed_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("processed_time")
    body = F.to_json(F.struct("meter_id", "voltage", "timestamp", stamp), {"ignoreNullFields": "false"})
    return lake.select(
        F.col("meter_id").cast("string").alias("key"),
        body.alias("value"),
        F.concat_ws("-", F.md5("_metadata.file_path"), "_metadata.row_index").alias("message_id"),
    )


def start_feature_feed(
    spark: SparkSession, lake_path: str, sink: TopicSink, checkpoint: str, *, files_per_batch: int = 1000, trigger: dict | None = None
) -> StreamingQuery:
    """Publish every row of the lake, and of what the ingest adds to it, as a feature
    message. A failed send stops the query; a restart sends the batch again."""
    lake = spark.readStream.schema(LAKE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(stream_path(lake_path))
    return sink.stream_writer(feature_messages(lake), checkpoint, trigger)


def start_scoring(
    records: DataFrame,
    model: PipelineModel,
    *,
    topic_sink: TopicSink,
    lake_path: str,
    topic_checkpoint: str,
    lake_checkpoint: str,
    metrics: MetricsTable,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the topic sink and the lake sink on the same prediction stream.
    Each has its own checkpoint; both calls return at once. The topic's stream
    stores the number of scored records per hour in ``metrics``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        topic_sink.write(prediction_message(predictions(batch, model)), batch_id)
        # reads the records' times only, as nothing is left out by scoring
        hours = batch.groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(F.count("*").alias(SCORED_METRIC))
        metrics.write(stacked(hours, "hour", [SCORED_METRIC]), "scoring", batch_id)

    q_topic = (
        records.writeStream.foreachBatch(publish)
        .option("checkpointLocation", topic_checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    q_lake = lake_stream_writer(predictions(records, model), lake_path, lake_checkpoint, trigger=trigger)
    return q_topic, q_lake

"""Publishing rows as topic messages.

``TopicSink`` writes one micro-batch (or one batch DataFrame) of messages.
With the ``kafka`` transport it uses Spark's Kafka writer; with ``files`` it
records the messages under ``<folder>/batch_id=<n>``, replacing that batch's
folder if the batch is replayed. Messages are written by the executors; nothing
is collected to the driver.

A broker keeps both copies when a batch is sent again after a failure. Every
message of a stream therefore has an id, which a replay repeats, and consumers
drop the ids that they already have (``drop_seen``). On Kafka the id is the
header ``message_id``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_ID = "message_id"
_COLUMNS = ("key", "value", "topic")


def with_batch_ids(messages: DataFrame, batch_id: int) -> DataFrame:
    """Number the messages of a batch so that a replay gives equal ids, in whatever
    order and partitions it comes: an id names the batch, the message's content
    and which of its equal copies it is. Copies are counted before the shuffle."""
    copies = messages.groupBy(*_COLUMNS).agg(F.count("*").alias("copies"))
    copies = copies.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    content = F.md5(F.to_json(F.struct(*[F.base64(F.col(c).cast("binary")).alias(c) for c in _COLUMNS]), {"ignoreNullFields": "false"}))
    return copies.select(*_COLUMNS, F.concat_ws("-", F.lit(str(batch_id)), content, "copy").alias(MESSAGE_ID))


def drop_seen(messages: DataFrame) -> DataFrame:
    """What a consumer keeps: one message per id, and all that have none."""
    known = messages.where(F.col(MESSAGE_ID).isNotNull()).dropDuplicates([MESSAGE_ID])
    return known.union(messages.where(F.col(MESSAGE_ID).isNull()))


def kafka_records(messages: DataFrame) -> DataFrame:
    """Messages as Spark's Kafka writer takes them, the id as a header."""
    header = F.struct(F.lit(MESSAGE_ID).alias("key"), F.col(MESSAGE_ID).cast("binary").alias("value"))
    return messages.select(*_COLUMNS, F.when(F.col(MESSAGE_ID).isNotNull(), F.array(header)).alias("headers"))


@dataclass
class TopicSink:
    topic: str | None
    folder: str | None = None
    transport: str = "files"
    options: dict = field(default_factory=dict)

    def messages(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Rows with a ``value`` (text or bytes) and an optional ``key``, ``topic`` (else
        the sink's own) and ``message_id`` as (key, value, topic, message_id). A
        micro-batch without ids gets them; a job that can name its rows, say by
        their source position, saves that step."""
        optional = lambda c, default: F.col(c) if c in rows.columns else F.lit(default)
        out = rows.select(
            optional("key", None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
            optional("topic", self.topic).cast("string").alias("topic"), optional(MESSAGE_ID, None).cast("string").alias(MESSAGE_ID),
        )
        return out if batch_id is None or MESSAGE_ID in rows.columns else with_batch_ids(out, batch_id)

    def write(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Publish rows as ``messages`` describes. Errors propagate and fail the batch."""
        out = self.messages(rows, batch_id)
        if self.transport == "kafka":
            kafka_records(out).write.format("kafka").options(**self.options).save()
            return
        if self.folder is None:
            raise ValueError("the files transport needs a folder")
        out.write.mode("overwrite").parquet(f"{self.folder}/batch_id={int(batch_id or 0)}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Messages published so far (files transport)."""
        return spark.read.schema(f"key BINARY, value BINARY, topic STRING, {MESSAGE_ID} STRING, batch_id BIGINT").parquet(self.folder)

    def stream_writer(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None):
        """A started streaming query that publishes each micro-batch."""
        writer = stream.writeStream.foreachBatch(self.write).option("checkpointLocation", checkpoint)
        return writer.outputMode("append").trigger(**(trigger or {"availableNow": True})).start()

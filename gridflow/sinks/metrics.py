"""Figures that streams report, in one table that outlives them.

Every batch of a source stores its own rows and replaces them when it is run
again, so totals stay right across restarts and however long a stream runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "at TIMESTAMP, metric STRING, value DOUBLE"


@dataclass(frozen=True)
class MetricsTable:
    folder: str

    def write(self, rows: DataFrame, source: str, batch_id: int) -> None:
        """Store a batch's figures (at, metric, value)."""
        path = f"{self.folder}/source={source}/batch_id={batch_id}"
        rows.select("at", "metric", F.col("value").cast("double").alias("value")).coalesce(1).write.mode("overwrite").parquet(path)

    def read(self, spark: SparkSession) -> DataFrame:
        """(at, metric, value, source, batch_id) of all batches so far."""
        try:
            return spark.read.schema(f"{SCHEMA}, source STRING, batch_id BIGINT").parquet(self.folder)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], f"{SCHEMA}, source STRING, batch_id BIGINT")

    def total(self, spark: SparkSession, metric: str) -> int:
        """Sum of a count over all batches."""
        return int(self.read(spark).where(F.col("metric") == metric).agg(F.coalesce(F.sum("value"), F.lit(0))).first()[0])

    def hourly(self, spark: SparkSession, counts: list[str], maxima: list[str]) -> DataFrame:
        """One row per hour with any of the metrics: counts added up (0 where there are
        none), and maxima (NULL where there are none)."""
        of = lambda name: F.when(F.col("metric") == name, F.col("value"))
        rows = self.read(spark).where(F.col("metric").isin(counts + maxima) & F.col("at").isNotNull())
        return rows.groupBy(F.date_trunc("hour", "at").alias("hour_start")).agg(
            *[F.coalesce(F.sum(of(c)), F.lit(0)).cast("long").alias(c) for c in counts], *[F.max(of(c)).alias(c) for c in maxima]
        )


def stacked(rows: DataFrame, at: str, metrics: list[str]) -> DataFrame:
    """Columns of figures as (at, metric, value) rows."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return rows.select(F.col(at).alias("at"), F.inline(pairs))

"""Training, evaluation, storage and scoring of the voltage model."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridflow import config
from gridflow.ml.features import FEATURES, LABEL, require_columns, time_features

RUN_SCHEMA = (
    "run_id STRING, experiment STRING, model_path STRING, metrics MAP<STRING, DOUBLE>, "
    "params MAP<STRING, STRING>, created_at TIMESTAMP"
)


def usable(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose listed columns are neither NULL nor NaN."""
    for c in cols:
        df = df.where(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")))
    return df


def hash_split(cols: list[str], seed: int = config.SPLIT_SEED, train_fraction: float = config.TRAIN_FRACTION) -> Column:
    """True for training rows: a seeded hash of the row's values, so the split
    is the same however the data is partitioned or ordered."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(10_000))
    return h < F.lit(int(round(train_fraction * 10_000)))


def md5_split(key: Column | str, seed: int = config.SPLIT_SEED, train_percent: int = 80) -> Column:
    """Training flag from MD5('<seed>:<key>'): its first 8 hex digits as an
    unsigned integer, modulo 100, below ``train_percent``. Portable to any
    engine with MD5."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.pmod(value, F.lit(100)) < F.lit(train_percent)


def voltage_pipeline(
    seconds_col: str = "timestamp", label: str = LABEL, origin: float | None = None
) -> Pipeline:
    """Feature preparation + least squares (intercept, no regularisation, exact
    normal-equation solver: one distributed pass builds the 3x3 Gram matrix)
    + a NULL prediction wherever a feature is missing."""
    lr = LinearRegression(
        featuresCol="features",
        labelCol=label,
        predictionCol="raw_prediction",
        fitIntercept=True,
        regParam=0.0,
        elasticNetParam=0.0,
        solver="normal",
    )
    finish = SQLTransformer(
        statement="SELECT *, CASE WHEN day IS NULL OR hour IS NULL THEN CAST(NULL AS DOUBLE) "
        "ELSE raw_prediction END AS prediction FROM __THIS__"
    )
    return Pipeline(
        stages=[
            time_features(seconds_col, origin),
            VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
            lr,
            finish,
        ]
    )


def coefficients(model: PipelineModel) -> dict:
    lr = model.stages[2]
    coef = lr.coefficients.toArray().tolist()
    return {"intercept": float(lr.intercept), "coef_day": coef[0], "coef_hour": coef[1]}


def split_metrics(scored: DataFrame, split_col: str, label: str = LABEL, test_path: str | None = None) -> DataFrame:
    """Rows, RMSE and R^2 of the splits 'train' and 'test', from one pass over the
    scored rows. With ``test_path``, the same pass stores the test rows there."""
    err = F.col(label) - F.col("prediction")
    obs, figures = Observation(), []
    for split in ("train", "test"):
        of = lambda value: F.when(F.col(split_col) == split, value)
        n = F.count(of(F.lit(1)))
        sums = [n, F.sqrt(F.avg(of(err * err))), F.sum(of(err * err)), F.var_pop(of(F.col(label))) * n]
        figures.append(F.struct(*sums).alias(split))
    test = scored.observe(obs, *figures).where(F.col(split_col) == "test").drop(split_col)
    if test_path is None:
        test.write.format("noop").mode("overwrite").save()
    else:
        test.write.mode("errorifexists").parquet(test_path)
    measured = [(split, *values) for split, values in obs.get.items() if values[0]]
    found = scored.sparkSession.createDataFrame(measured, "split string, rows bigint, rmse double, sse double, sst double")
    return found.select("split", "rows", "rmse", (F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"))


def train(
    data: DataFrame,
    *,
    seconds_col: str = "timestamp",
    label: str = LABEL,
    split: Column | None = None,
    origin: float | None = None,
    test_path: str | None = None,
) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training split and report both splits.

    Returns the model and a DataFrame with one row per split ('train',
    'test'): rows, rmse, r2, intercept, coef_day, coef_hour. With ``test_path``, the
    test split's predictions are stored there. Fitting and
    scoring each scan the input's few columns; nothing is kept in between."""
    require_columns(data, [seconds_col, label])
    rows = usable(data, [seconds_col, label])
    split = split if split is not None else hash_split(data.columns)
    tagged = rows.withColumn("split", F.when(split, F.lit("train")).otherwise(F.lit("test")))
    model = voltage_pipeline(seconds_col, label, origin).fit(tagged.where(F.col("split") == "train"))
    metrics = split_metrics(score(model, tagged), "split", label, test_path)
    c = coefficients(model)
    report = metrics.select(
        "split",
        "rows",
        "rmse",
        "r2",
        F.lit(c["intercept"]).alias("intercept"),
        F.lit(c["coef_day"]).alias("coef_day"),
        F.lit(c["coef_hour"]).alias("coef_hour"),
    )
    # two rows
    return model, data.sparkSession.createDataFrame(report.collect(), report.schema)


def run_record(
    *, metrics: dict, model_path: str | None = None, experiment: str = config.EXPERIMENT, params: dict | None = None
) -> tuple:
    """A row of the run table."""
    return (
        uuid.uuid4().hex,
        experiment,
        model_path,
        {k: float(v) for k, v in metrics.items()},
        {k: str(v) for k, v in (params or {"algorithm": config.ALGORITHM}).items()},
        dt.datetime.now(dt.timezone.utc),
    )


def save_model(
    spark: SparkSession,
    model: PipelineModel,
    path: str,
    runs_path: str,
    *,
    metrics: dict,
    experiment: str = config.EXPERIMENT,
    params: dict | None = None,
) -> str:
    """Store the pipeline (an existing path is an error) and append its run
    record to the run table. Returns the run id."""
    model.write().save(path)
    record = run_record(metrics=metrics, model_path=path, experiment=experiment, params=params)
    spark.createDataFrame([record], RUN_SCHEMA).write.mode("append").parquet(runs_path)
    return record[0]


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` (NULL where a feature is missing); the same call
    serves batch and streaming DataFrames."""
    return model.transform(df).drop("features", "raw_prediction", "day", "hour")

"""From raw documents to packed training windows, in five stages.

Each stage is a function of (spark, docs, data_dir). All but the last return the
columns of ``docs``; ``run`` stores every stage's result in the shared folder
and reads it back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.config import new_run_folder, table_path
from gridflow.llm.line_cleaning import clean_lines
from gridflow.llm.near_duplicates import near_duplicates
from gridflow.llm.queries import BYTE_END, BYTE_TOKENIZER, tokenizer
from gridflow.llm.repeated_passages import remove_repeats
from gridflow.llm.retrieval_packing import pack_documents
from gridflow.llm.source_mixing import mix_sources, mixed_stream, word_count


def _as(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``; a text length is counted anew."""
    if "n_chars" in like.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType))
    return docs.select(*like.columns)


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop failing lines, and documents that fail or lose too much."""
    return _as(clean_lines(docs).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that of the smallest id;
    those without an id stay. Different texts may share an id."""
    keyed = docs.where("doc_id is not null").withColumn("row_key", F.xxhash64("doc_id", "text"))
    found = near_duplicates(keyed, "row_key").select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    named = found.join(keyed.select("row_key", "doc_id").distinct(), "row_key")
    kept = named.groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key")).alias("first")).select("first.row_key")
    one_each = keyed.join(kept, "row_key").dropDuplicates(["row_key"]).select(*docs.columns)
    return one_each.union(docs.where("doc_id is null"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that occur in several places; documents left empty by that go."""
    cut = remove_repeats(docs).where("n_removed = 0 or n_removed < n_words").select("row.*", "text")
    return _as(cut, docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents until the sources have their target shares."""
    mixed = mix_sources(docs, word_count("text"), F.col("source"), F.struct("doc_id"))
    return mixed_stream(mixed).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fill training windows with related documents."""
    packed = pack_documents(docs, tokenizer(BYTE_TOKENIZER), BYTE_END)
    return packed.select("row.doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")


STAGES = [
    ("quality rules", clean),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

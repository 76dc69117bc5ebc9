"""The operators over the corpus tables, each as a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.config import new_run_folder, table_path
from gridflow.llm.context_model import score_documents
from gridflow.llm.hash_ring import assign_shards
from gridflow.llm.line_cleaning import clean_lines
from gridflow.llm.near_duplicates import near_duplicates
from gridflow.llm.repeated_passages import remove_repeats
from gridflow.llm.retrieval_packing import pack_documents
from gridflow.llm.source_mixing import mix_sources, word_count
from gridflow.llm.threshold_search import top_products
from gridflow.llm.token_files import read_documents, write_token_files
from gridflow.llm.token_ids import read_tokenizer
from gridflow.llm.tree_search import nearest_vectors
from gridflow.llm.web_archive import read_archives, write_archives
from gridflow.llm.whitening import fit_whitening, whiten

#: Tokenizer files, in the folder that TOKENIZER_DIR names, and the ids that end a document.
BYTE_TOKENIZER, BYTE_END = "byte_bpe_50k.json", 1
WORD_TOKENIZER, WORD_END = "word_bpe_49k.json", 2
SHARDS = 16


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer(name: str, folder: str | None = None) -> str:
    return read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def context_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a byte context model and under
    word frequencies, learned from six sevenths of the documents; a low score
    for its length marks text unlike the rest."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    scored = score_documents(docs.withColumn("held_out", held_out), ~F.col("held_out"))
    return scored.select("row.doc_id", "row.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur elsewhere too."""
    out = remove_repeats(_documents(spark, data_dir).select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return out.select("row.doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def retrieval_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training windows of 2048 tokens that hold lexically related documents."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    packed = pack_documents(docs, tokenizer(BYTE_TOKENIZER), BYTE_END)
    return packed.select(
        "row.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to Arrow stream files and list what the files hold."""
    folder = new_run_folder(spark, "token-files")
    write_token_files(_documents(spark, data_dir), folder, tokenizer(WORD_TOKENIZER), WORD_END)
    return read_documents(spark, folder)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector id."""
    return top_products(spark.read.parquet(table_path(data_dir, "embeddings")), F.col("vec_id") % 50 == 0, 5)


def line_cleaning_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether it passes line-first cleaning."""
    out = clean_lines(_documents(spark, data_dir).select("doc_id", "text"))
    return out.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% or more of their five-word shingles."""
    return near_duplicates(_documents(spark, data_dir), percent=85)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of near-equal bytes."""
    out = assign_shards(_documents(spark, data_dir).select("doc_id", "text"), SHARDS)
    return out.select(
        "row.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and list the records read back."""
    folder = new_run_folder(spark, "web-archive")
    write_archives(spark.read.parquet(table_path(data_dir, "pages")), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 5, 2, 1."""
    docs = _documents(spark, data_dir).select("doc_id", "source", word_count("text").alias("words"))
    mixed = mix_sources(docs, F.col("words"), F.col("source"), F.col("doc_id"))
    return mixed.select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's coordinates on the 32 leading principal components, each
    scaled to variance one, and the share of the variance that they explain."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", "embedding")
    fitted = fit_whitening(vectors, k=32)
    shares = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances]).cast("array<double>")
    out = whiten(vectors, fitted).select("row.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return out.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five vectors close by cosine to every fiftieth vector id, from a search tree
    that is calibrated to find at least nine in ten of the nearest ones."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0, 5)

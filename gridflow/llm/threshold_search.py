"""Exact top-k inner products by a three-phase uniform threshold.

A score is the sum of partial scores over SLICES parts of the dimensions, and
each part keeps its own list.

1. Every part reports its k best entries per query. The k-th best full score
   among them is a safe cutoff: the true k-th best is no lower.
2. The cutoff goes back to all blocks. An entry can only reach it if some part
   contributes at least cutoff / SLICES, so just those entries are collected.
3. Their remaining parts are added, exactly, and the k best stay.

Queries and candidates meet in blocks of bounded size. Scores are whole
numbers: components are floor(SCALE * x).

Defined cases: vectors that are null, empty or hold null or non-finite
components take no part; shorter vectors count as filled up with zeros; a
query row never meets rows of its own id; a repeated query row is answered
again, a repeated candidate is a candidate twice; ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
SLICES = 2
QUERY_BLOCK = 1024
VECTOR_BLOCK = 4096

FOUND = "query_block long, query_row long, query_id long, copies long, vec_id long, score long"


def _matrix(packed: pa.ChunkedArray, dims: int) -> np.ndarray:
    out = np.zeros((len(packed), dims), np.int64)
    for i, x in enumerate(packed):
        values = x.values.to_numpy()
        out[i, : len(values)] = values
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point where no sum can reach 2**53."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2.0**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _search(queries: pa.Table, vectors: pa.Table, k: int, dims: int, bounded: bool) -> pa.Table:
    """Phase one (not ``bounded``): the full scores of each part's k best entries.
    Phases two and three: of the entries that can reach the cutoff, the k best."""
    out = []
    if len(queries) and len(vectors):
        order = np.argsort(vectors.column("id").to_numpy(), kind="stable")
        ids, own = vectors.column("id").to_numpy()[order], queries.column("id").to_numpy()
        q, v = _matrix(queries.column("vector"), dims), _matrix(vectors.column("vector"), dims)[order]
        other = own[:, None] != ids[None, :]
        parts = [_products(q[:, s], v[:, s]) for s in (slice(dims * i // SLICES, dims * (i + 1) // SLICES) for i in range(SLICES))]
        if bounded:
            cutoff = queries.column("cutoff").to_numpy()[:, None]
            chosen = np.logical_or.reduce([p * SLICES >= cutoff for p in parts]) & other
        else:
            chosen = np.zeros(other.shape, bool)
            for p in parts:
                least = np.where(other, p, np.iinfo(np.int64).min)
                best = np.argpartition(-least, min(k, len(ids)) - 1, axis=1)[:, :k]
                np.put_along_axis(chosen, best, True, axis=1)
            chosen &= other
        for i in range(len(own)):
            at = np.flatnonzero(chosen[i])
            score = sum(p[i, at] for p in parts)
            best = np.argsort(-score, kind="stable")[:k]
            out.append((np.full(len(best), i), ids[at[best]], score[best]))
    row, vec, score = (np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, np.int64),) * 3
    at = queries.select(["block", "row", "id", "copies"]).take(pa.array(row))
    return pa.table(
        {"query_block": at.column("block"), "query_row": at.column("row"), "query_id": at.column("id"), "copies": at.column("copies"), "vec_id": pa.array(vec), "score": pa.array(score)}
    )


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where ``is_query`` holds, the
    k other rows with the highest inner products."""
    fine = F.forall(F.col(embedding), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull() & (F.size(embedding) > 0)).where(fine)
    whole = F.transform(F.col(embedding), lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    usable = usable.select(F.col(vec_id).cast("long").alias("id"), whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    place = F.xxhash64("id", "vector")
    n, asking, dims = usable.agg(F.count("*"), F.count_distinct(F.when(F.col("asks"), place)), F.max(F.size("vector"))).first()
    query_blocks, vector_blocks = -(-asking // QUERY_BLOCK) or 1, -(-n // VECTOR_BLOCK) or 1
    # equal query rows are searched once; their answer is repeated at the end
    asked = usable.where("asks").groupBy("id", "vector").agg(F.count("*").alias("copies"))

    def blocks(cutoffs: DataFrame | None) -> DataFrame:
        """Each query block meets each block of all vectors in one group."""
        queries = asked.select(F.pmod(place, F.lit(query_blocks)).alias("block"), place.alias("row"), "id", "vector", "copies")
        cutoffs_known = cutoffs is not None
        if cutoffs_known:
            queries = queries.join(cutoffs, ["block", "row", "id"], "left")
            queries = queries.withColumn("cutoff", F.coalesce("cutoff", F.lit(-(1 << 62))))
        queries = queries.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1))))
        split = F.pmod(F.xxhash64(F.lit(1), "id", "vector"), F.lit(vector_blocks)).cast("int")
        all_rows = usable.select(F.col("id").alias("id"), F.col("vector").alias("vector"), split.alias("other"))
        all_rows = all_rows.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))
        return queries.groupBy("block", "other").cogroup(all_rows.groupBy("block", "other")).applyInArrow(
            lambda q, v: _search(q, v, k, dims or 1, cutoffs_known), FOUND
        )

    ranked = Window.partitionBy("query_block", "query_row", "query_id").orderBy(F.desc("score"), "vec_id")
    place_of = F.row_number().over(ranked)
    known = blocks(None).distinct().withColumn("rank", place_of).where(F.col("rank") == k)
    cutoffs = known.select(F.col("query_block").alias("block"), F.col("query_row").alias("row"), F.col("query_id").alias("id"), F.col("score").alias("cutoff"))
    best = blocks(cutoffs).withColumn("rank", place_of).where(F.col("rank") <= k)
    best = best.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")

"""Approximate nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted on a bounded sample: each node splits its vectors into a few
clusters, down to leaves. Then every vector goes to the leaf that it reaches by
always taking the closest centre, and the index holds all of them, sorted by
leaf, in packets of bounded size.

A query visits leaves best bin first: a priority queue holds the branches seen
so far, and the one with the closest centre is opened next. How many leaves all
queries visit is calibrated: some queries are answered by comparing them with
every vector, and visits are widened until the share of those true neighbours
that lies in the visited leaves reaches the wanted recall. Whatever the data
look like, recall is met; only the number of visits differs.

The index stays where it is. The queries are written to the shared folder by
leaf, and each packet is compared with the queries of its leaf, so a leaf that
holds a large part of all vectors is searched by as many tasks as it has packets.

Defined cases: vectors that are null, all zero, or hold null or non-finite
entries take no part, nor do rows without an id; shorter vectors count as
filled up with zeros; a query never meets rows of its own id; a repeated query
row is answered again, a repeated candidate counts twice; ties go to the
smaller id; without queries or candidates there are no rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflow.config import new_run_folder
from gridflow.llm.shared_files import open_store
from gridflow.llm.vectors import matrix, usable

#: Most vectors that the tree is fitted on, and bytes that its centres take.
SAMPLE, TREE_BYTES = 32768, 16 << 20
#: Vectors wanted in a leaf, children of a node, and rounds of k-means.
LEAF_ROWS, BRANCHES, ROUNDS = 512, 16, 10
#: Queries that are answered by full comparison, and the recall they must reach.
CALIBRATED, RECALL = 256, 0.95

_PACKET, _QUERIES, _PAIRS = 4096, 512, 1 << 16
#: Matrix products differ from exact scores by less than this.
_MARGIN = 1e-12


class Tree(NamedTuple):
    """``centres[i]`` has a row for each child of node i; ``children[i]`` their
    numbers: a node, or -1 - leaf."""

    centres: list[np.ndarray]
    children: list[list[int]]
    leaves: int

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf at the end of the closest centres."""
        out, open_nodes = np.zeros(len(x), np.int64), [(0, np.arange(len(x)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            best = np.argmax(x[rows] @ self.centres[node].T, axis=1)
            for i, child in enumerate(self.children[node]):
                mine = rows[best == i]
                if child < 0:
                    out[mine] = -1 - child
                elif len(mine):
                    open_nodes.append((child, mine))
        return out

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order of a best-bin-first search."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
                continue
            for closeness, child in zip((self.centres[node] @ query).tolist(), self.children[node], strict=True):
                heapq.heappush(queue, (-closeness, child))


def grow_tree(x: np.ndarray, leaves: int) -> Tree:
    """Split unit vectors into about as many leaves as asked, of similar size."""
    rng, centres, children, made = np.random.default_rng(0), [], [], 0
    leaf_rows = max(1, len(x) // leaves)

    def grow(rows: np.ndarray) -> int:
        nonlocal made
        parts = _clusters(x[rows], min(BRANCHES, -(-len(rows) // leaf_rows)), rng) if len(rows) > leaf_rows else None
        if parts is None or len(parts[0]) < 2:
            made += 1
            return -made
        node = len(centres)
        centres.append(parts[0])
        children.append([])
        for i in range(len(parts[0])):
            children[node].append(grow(rows[parts[1] == i]))
        return node

    if grow(np.arange(len(x))) < 0:  # a single leaf still has a node above it
        return Tree([np.zeros((1, x.shape[1]))], [[-1]], 1)
    return Tree(centres, children, made)


def _clusters(x: np.ndarray, k: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Centres of unit length, and the number of each row's centre; none is empty."""
    centres = np.unique(x[rng.choice(len(x), k, replace=False)], axis=0)
    for _ in range(ROUNDS):
        nearest = np.argmax(x @ centres.T, axis=1)
        used, nearest = np.unique(nearest, return_inverse=True)
        sums = np.zeros((len(used), x.shape[1]))
        np.add.at(sums, nearest, x)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-300)
    used, nearest = np.unique(np.argmax(x @ centres.T, axis=1), return_inverse=True)
    return centres[used], nearest


def _scaled(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors times a power of two each, which is exact, so that no square overflows."""
    x = matrix(column, dims)
    return np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, initial=0))[1][:, None])


def _lengths(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(axis=1))


def _pack(x: np.ndarray) -> bytes:
    short = x.astype(np.float32)
    return short.tobytes() if (short == x).all() else x.tobytes()


def _unpack(packed: pa.Scalar, dims: int, rows: int) -> np.ndarray:
    data = packed.as_buffer()
    return np.frombuffer(data, np.float32 if data.size == 4 * rows * dims else np.float64).reshape(rows, dims).astype(np.float64)


def _nearest(q: np.ndarray, q_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of q, row of x, cosine) of the k nearest in x of every query. A pair's
    cosine does not depend on where its vectors stand, so copies tie exactly."""
    q_long, x_long = _lengths(q), _lengths(x)
    near = (q / q_long[:, None]) @ (x / x_long[:, None]).T
    near[q_ids[:, None] == ids[None, :]] = -np.inf
    least = np.partition(near, max(0, len(x) - k), axis=1)[:, max(0, len(x) - k)]
    a, b = np.nonzero((near >= least[:, None] - _MARGIN) & (near > -np.inf))
    score = np.empty(len(a))
    for at in range(0, len(a), _PAIRS):
        i, j = a[at : at + _PAIRS], b[at : at + _PAIRS]
        score[at : at + _PAIRS] = (q[i] * x[j]).sum(axis=1) / (q_long[i] * x_long[j])
    order = np.lexsort((ids[b], -score, a))
    a, b, score = a[order], b[order], score[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    return a[place < k], b[place < k], score[place < k]


def _index(rows: DataFrame, tree: Tree, dims: int, folder: str) -> DataFrame:
    """All vectors in packets (leaf, n, ids, vectors), stored by leaf."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = 0
        for batch in batches:
            leaf = tree.leaf_of(_scaled(batch.column("vector"), dims))
            # numbers the rows of a leaf that holds too many for one task
            count += len(leaf)
            spread = np.arange(count - len(leaf), count)
            yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(spread), *batch.columns], names=["leaf", "spread", *batch.schema.names])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = batch.column("leaf").to_numpy()
            x, ids = _scaled(batch.column("vector"), dims), batch.column("id").to_numpy()
            for own in np.split(np.arange(len(leaf)), np.flatnonzero(np.diff(leaf)) + 1):
                for at in range(0, len(own), _PACKET):
                    part = own[at : at + _PACKET]
                    packet = [[int(leaf[part[0]])], [len(part)], [ids[part].tobytes()], [_pack(x[part])]]
                    yield pa.RecordBatch.from_arrays([pa.array(v) for v in packet], names=["leaf", "n", "ids", "vectors"])

    vector = rows.schema["vector"].dataType.simpleString()
    placed = rows.mapInArrow(assign, f"leaf long, spread long, id long, vector {vector}")
    placed = placed.repartitionByRange("leaf", "spread").sortWithinPartitions("leaf")
    packets = "leaf long, n long, ids binary, vectors binary"
    placed.mapInArrow(pack, packets).write.parquet(folder)
    return rows.sparkSession.read.schema(packets).parquet(folder)


def _true_neighbours(index: DataFrame, queries: np.ndarray, q_ids: np.ndarray, dims: int, k: int) -> list:
    """(row of the query, leaf) of the k nearest of all vectors."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for batch in batches:
            for leaf, n, ids, packed in zip(*batch.columns, strict=True):
                ids, x = np.frombuffer(ids.as_buffer(), np.int64), _unpack(packed, dims, n.as_py())
                a, b, score = _nearest(queries, q_ids, x, ids, k)
                found = (a, np.full(len(a), leaf.as_py()), ids[b], score)
                best = tuple(np.concatenate(pair) for pair in zip(best, found, strict=True))
                order = np.lexsort((best[2], -best[3], best[0]))
                best = tuple(c[order] for c in best)
                keep = np.arange(len(order)) - np.searchsorted(best[0], best[0]) < k
                best = tuple(c[keep] for c in best)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], names=["query", "leaf", "id", "score"])

    found = index.mapInArrow(compare, "query long, leaf long, id long, score double")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= k).select("query", "leaf").collect()


def _calibrated_visits(tree: Tree, queries: np.ndarray, neighbours: list, recall: float) -> int:
    """The fewest leaves to visit for the wanted recall on these queries."""
    ranks = [{leaf: i for i, leaf in enumerate(tree.visits(q))} for q in queries]
    needed = sorted(ranks[query][leaf] + 1 for query, leaf in neighbours)
    return needed[max(0, int(np.ceil(recall * len(needed))) - 1)] if needed else 1


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 5, recall: float = RECALL, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where ``is_query`` holds, the
    k other rows found nearest by cosine."""
    spark = vectors.sparkSession
    rows = usable(vectors, embedding).where(F.col(vec_id).isNotNull() & F.exists(F.col(embedding), lambda x: x != 0))
    rows = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    n, asking, dims = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    if not asking:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def sampled(frame: DataFrame, size: int, of: int, salt: int) -> pa.Table:
        """About ``size`` rows by hash, never more than twice as many."""
        share = min(1.0, size / of)
        return frame.where(F.pmod(F.xxhash64(F.lit(salt), "id", "vector"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * size).toArrow()

    sample = sampled(rows, min(SAMPLE, TREE_BYTES // dims), n, 1)
    x = _scaled(sample.column("vector").combine_chunks(), dims)
    x /= np.maximum(_lengths(x), 1e-300)[:, None]
    tree = grow_tree(x, max(1, min(n // LEAF_ROWS, len(x) // 8, TREE_BYTES // (16 * dims)))) if len(x) else grow_tree(np.zeros((1, dims)), 1)
    folder = new_run_folder(spark, "tree-search")
    index = _index(rows.select("id", "vector"), tree, dims, f"{folder}/index")

    # equal query rows are searched once; their answer is repeated at the end
    asked = rows.where("asks").groupBy("id", "vector").agg(F.count("*").alias("copies"))
    some = sampled(asked, CALIBRATED, asking, 2)
    if not len(some):
        some = asked.limit(CALIBRATED).toArrow()
    q, q_ids = _scaled(some.column("vector").combine_chunks(), dims), some.column("id").to_numpy()
    visits = _calibrated_visits(tree, q, _true_neighbours(index, q, q_ids, dims, k), recall)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                q = _scaled(part.column("vector"), dims)
                leaves = [[leaf for leaf, _ in zip(tree.visits(x), range(visits))] for x in q]
                row = np.repeat(np.arange(len(q)), [len(x) for x in leaves])
                packed = pa.array([x.tobytes() for x in q], pa.binary())
                columns = [pa.array(np.concatenate(leaves)), *(part.column(c).take(pa.array(row)) for c in ("id", "copies", "query")), packed.take(pa.array(row))]
                yield pa.RecordBatch.from_arrays(columns, names=["leaf", "id", "copies", "query", "vector"])

    routed = asked.withColumn("query", F.xxhash64("id", "vector")).mapInArrow(route, "leaf long, id long, copies long, query long, vector binary")
    routed.repartitionByRange("leaf", "query").write.partitionBy("leaf").parquet(f"{folder}/queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inner = open_store(f"{folder}/queries")
        for batch in batches:
            for leaf, n, ids, packed in zip(*batch.columns, strict=True):
                here = f"{inner}/leaf={leaf}"
                if store.get_file_info(here).type == FileType.NotFound:  # no query visits this leaf
                    continue
                ids, x = np.frombuffer(ids.as_buffer(), np.int64), _unpack(packed, dims, n.as_py())
                for part in ds.dataset(here, filesystem=store, format="parquet").to_batches(batch_size=_QUERIES):
                    if part.num_rows:
                        q = np.stack([np.frombuffer(v.as_buffer(), np.float64) for v in part.column("vector")])
                        a, b, score = _nearest(q, part.column("id").to_numpy(), x, ids, k)
                        columns = [*(part.column(c).take(pa.array(a)) for c in ("query", "id", "copies")), pa.array(ids[b]), pa.array(score)]
                        yield pa.RecordBatch.from_arrays(columns, names=["query", "query_id", "copies", "vec_id", "score"])

    found = index.mapInArrow(search, "query long, query_id long, copies long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query", "query_id").orderBy(F.desc("score"), "vec_id"))
    best = found.withColumn("rank", place).where(F.col("rank") <= k)
    best = best.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")

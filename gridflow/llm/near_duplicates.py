"""Near-duplicate documents by SetSketch registers.

A document's set holds its distinct word shingles. Register i of a sketch is
the smallest exponential draw of hash i over the set, kept as a truncated
logarithm, so registers are small, merge by maximum, and agree between two
documents about as often as their sets do.

1. Equal sets are folded into one representative.
2. Bands of registers are hashed; documents that share a band are candidates.
   The band size is chosen so that a pair at the threshold shares none with a
   probability below MISS.
3. Candidates meet in groups, in blocks of bounded size. Each pair's similarity
   is estimated by maximum likelihood from how many registers are larger,
   smaller and equal; clearly dissimilar pairs are left out.
4. The others are verified on their full sets. Only the links that join
   components leave a task, never all pairs of a group.

Defined cases: a document with fewer words than a shingle is one shingle; one
without words, or a null text, links with nothing; repeated rows and equal
texts share a component; ids are whole numbers, and a null id stays alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.config import new_run_folder
from gridflow.llm.arrow_text import mix, row_of, split_words, text_slices, window_hashes
from gridflow.llm.components import connected_components

SHINGLE = 5
THRESHOLD_PERCENT = 80
REGISTERS = 192
#: Registers grow by one when the minimum shrinks by this factor.
BASE = 1.001
#: Offset of the registers' scale: sets up to exp(45) elements fit 16 bits.
SCALE = 20.0
#: Largest probability that no band of a pair at the threshold agrees.
MISS = 1e-5
#: Documents, and their shingles, in one block of a candidate group; two blocks meet in a task.
BLOCK = 512
BLOCK_SHINGLES = 1_000_000
#: Standard errors below the threshold at which an estimate rules a pair out.
SLACK = 6.0


def band_rows(threshold: float) -> int:
    """Most registers per band for which the chance of a missed pair stays below MISS."""
    rows = 1
    while (1 - threshold ** (rows + 1)) ** (REGISTERS // (rows + 1)) <= MISS:
        rows += 1
    return rows


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the distinct shingles of each row, sorted."""
    words = split_words(texts, lower=True)
    at, hashes = window_hashes(words.hashes, words.first, width)
    row = row_of(words.first)[at]
    for i in np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < width)):
        own = words.hashes[words.first[i] : words.first[i + 1]]
        whole = int(mix(np.array([len(own)], np.uint64))[0])
        for h in own:
            whole = int(mix(np.array([whole], np.uint64) * np.uint64(31) + h)[0])
        row, hashes = np.append(row, i), np.append(hashes, np.uint64(whole))
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def sketch(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SetSketch registers, one row of REGISTERS per set; an empty set has zeros."""
    out = np.zeros((len(first) - 1, REGISTERS), np.uint16)
    full = np.flatnonzero(np.diff(first))
    if not len(full):
        return out
    seeds = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
    for a in range(0, len(full), 64):  # few enough sets to stay in the processor's cache
        rows = full[a : a + 64]
        part, starts = hashes[first[rows[0]] : first[rows[-1] + 1]], first[rows] - first[rows[0]]
        least = np.empty((REGISTERS, len(rows)), np.uint64)
        for i, seed in enumerate(seeds):
            least[i] = np.minimum.reduceat(part * seed, starts)
        smallest = -np.log1p(-((least.astype(np.float64) + 1) / 2.0**64)) / SCALE
        out[rows] = np.clip(1 - np.log(smallest) / math.log(BASE), 0, 65535).astype(np.uint16).T
    return out


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Likeliest Jaccard similarity of each set in a with each in b.

    With u and v the sets' shares of both sizes, a register is larger in a with
    probability u - vJ, smaller with v - uJ and equal with J (for a base near 1).
    Setting the log-likelihood's derivative to zero gives a quadratic in J."""
    equal = np.empty((len(a), len(b)))
    more = np.empty((len(a), len(b)))
    for i in range(len(a)):
        equal[i] = np.count_nonzero(a[i] == b, axis=1)
        more[i] = np.count_nonzero(a[i] > b, axis=1)
    less = a.shape[1] - equal - more
    u = size_a[:, None] / (size_a[:, None] + size_b[None, :])
    v = 1 - u
    p = v * v * (more + equal) + u * u * (less + equal)
    return (p - np.sqrt(np.maximum(0, p * p - 4 * (u * v) ** 2 * a.shape[1] * equal))) / (2 * u * v * a.shape[1])


def _common(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between the sets in a and those in b."""
    both = np.concatenate([*a, *b])
    values, column = np.unique(both, return_inverse=True)
    rows = np.repeat(np.arange(len(a) + len(b)), [len(x) for x in [*a, *b]])
    often = np.bincount(column)[column] > 1  # the rest lies in no intersection
    order = np.argsort(column[often], kind="stable")
    rows, column = rows[often][order], column[often][order]
    column = np.cumsum(np.diff(column, prepend=column[:1]) > 0)
    out = np.zeros((len(a), len(b)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        lo, hi = np.searchsorted(column, [at, at + 4096])
        there = np.zeros((len(a) + len(b), 4096), np.float32)
        there[rows[lo:hi], column[lo:hi] - at] = 1
        out += there[: len(a)] @ there[len(a) :].T
    return out


def _describe(batches: Iterator[pa.RecordBatch], width: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        hashes, first = shingles(batch.column("text"), width)
        registers = sketch(hashes, first)
        n = len(first) - 1
        names = np.zeros((2, n), np.uint64)
        full = np.diff(first) > 0
        if full.any():
            for i in range(2):
                names[i, full] = np.add.reduceat(mix(hashes + np.uint64(i)), first[:-1][full])
        bands = REGISTERS // rows
        keys = np.zeros((n, bands), np.uint64)
        for j in range(rows):
            keys = mix(keys * np.uint64(0x100000001B3) + registers[:, j : bands * rows : rows] + np.uint64(j + 1))
        keys = mix(keys + np.arange(bands, dtype=np.uint64))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array(np.diff(first)),
                pa.array(names[0].view(np.int64)),
                pa.array(names[1].view(np.int64)),
                pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * bands, keys.view(np.int64).ravel()),
            ],
            ["id", "n_shingles", "set_a", "set_b", "bands"],
        )


def _links(table: pa.Table, width: int, percent: int) -> pa.Table:
    """Links that join the documents of one block, or of two, into components."""
    at = np.argsort(table.column("id").to_numpy(), kind="stable")
    table = table.take(pa.array(at))
    ids, side = table.column("id").to_numpy(), table.column("side").to_numpy()
    hashes, first = shingles(table.column("text").combine_chunks(), width)
    registers, sizes = sketch(hashes, first), np.diff(first)
    left = np.flatnonzero(side == 0)
    right = np.flatnonzero(side == 1) if (side == 1).any() else left
    margin = SLACK * math.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)
    likely = estimate(registers[left], registers[right], sizes[left], sizes[right]) >= percent / 100 - margin
    likely &= ids[left][:, None] != ids[right][None, :]
    root = np.arange(len(ids))
    a, b = [], []
    if likely.any():
        left, right = left[likely.any(axis=1)], right[likely.any(axis=0)]
        sets = lambda rows: [hashes[first[i] : first[i + 1]] for i in rows]
        common = _common(sets(left), sets(right)).astype(np.int64)
        union = sizes[left][:, None] + sizes[right][None, :] - common
        for i, j in zip(*np.nonzero(100 * common >= percent * union), strict=True):
            x, y = left[i], right[j]
            while root[x] != x:
                root[x] = x = root[root[x]]
            while root[y] != y:
                root[y] = y = root[root[y]]
            if x != y:
                root[max(x, y)] = min(x, y)
                a.append(ids[left[i]])
                b.append(ids[right[j]])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = THRESHOLD_PERCENT, width: int = SHINGLE
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every input row.

    Documents are linked when 100 * common >= percent * united shingles;
    ``component_id`` is the smallest id that a document reaches over links, and
    ``kept`` marks the rows whose own id that is."""
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    folder = new_run_folder(spark, "near-duplicates")
    describe = partial(_describe, width=width, rows=band_rows(percent / 100))
    texts.mapInArrow(describe, "id long, n_shingles long, set_a long, set_b long, bands array<long>").write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    full = sketches.where("n_shingles > 0 and id is not null")
    same = full.groupBy("set_a", "set_b").agg(
        F.min("id").alias("first_id"), F.min("n_shingles").alias("size"), F.any_value("bands").alias("bands")
    )
    banded = same.select("first_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("first_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = banded.join(hubs, "band").select(F.col("first_id").alias("a"), F.col("hub").alias("b")).where("a <> b").distinct()
    groups = connected_components(near)
    groups = groups.union(groups.select("component", "component").distinct())

    # every two blocks of a group meet in one task
    sizes = same.groupBy(F.col("first_id").alias("node")).agg(F.max("size").alias("size"))
    needed = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    size = groups.join(sizes, "node").groupBy("component").agg(needed.alias("blocks"))
    placed = groups.join(size, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = placed.select("*", other).select(
        F.col("node").alias("id"),
        "component",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        F.when(F.col("block") <= F.col("other"), 0).otherwise(1).alias("side"),
    )
    once = texts.where("id is not null").join(met, "id").select("component", "low", "high", "side", "id", "text")
    links = once.groupBy("component", "low", "high").applyInArrow(lambda table: _links(table, width, percent), "a long, b long")
    linked = connected_components(links)

    copies = full.select("id", "set_a", "set_b").join(same.select("set_a", "set_b", "first_id"), ["set_a", "set_b"])
    copies = copies.select("id", "first_id").distinct()
    component = copies.join(linked, copies["first_id"] == linked["node"], "left").select(
        "id", F.coalesce("component", "first_id").alias("component_id")
    )
    component = component.groupBy("id").agg(F.min("component_id").alias("component_id"))
    out = sketches.select("id", "n_shingles").join(component, "id", "left")
    reached = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "id")).otherwise(F.col("id"))
    return out.select(
        F.col("id").alias("doc_id"), "n_shingles", reached.alias("component_id"), F.coalesce(reached == F.col("id"), F.lit(True)).alias("kept")
    )

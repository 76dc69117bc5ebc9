"""Remove passages that occur twice or more in a corpus.

Fixed-block anchors: each document is cut into non-overlapping blocks of half a
window, and those blocks are the index. Every rolling block-long window of
every document probes it. A block that is hit by any window but itself anchors
a possible repeat. Around each anchor the match is then extended word by word:
every full window over the anchor is looked up, and overlapping matches join to
the maximal exact repeats, which are removed.

A window of ``width`` words always holds one whole block of its own document,
so no repeat is missed. Block probes travel as sorted 32-bit hash parts, about
two bytes a word; they only choose candidates. Matches are decided on 64-bit
hashes of full windows. All windows are judged on the input.

Work is dealt by hash, after each task has cut equal probes down to two, so a
passage that millions of documents share is no larger than any other.

Defined cases: a null or empty text, or one shorter than the window, loses
nothing; of repeated rows every copy loses the repeated passage; documents of
any length are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.llm.arrow_text import pack_sorted, row_of, row_sums, split_words, text_slices, unpack_sorted, window_hashes

WIDTH = 35

#: One row per task slice and bucket. keys and counts: documents and how many
#: of the positions are theirs; hashes: 64-bit, one per position; probes: packed.
PARCEL = "bucket int, keys binary, counts binary, positions binary, hashes binary, n_probes int, probes binary"
#: Bytes of text that are cut into words at once, and slices whose windows travel together:
#: the more, the closer the probes lie and the smaller they pack.
SLICE, GATHERED = 1 << 20, 12


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def _at_most_two(values: np.ndarray) -> np.ndarray:
    """Sorted values, each no more than twice."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    keep[2:] = values[2:] != values[:-2]
    return values[keep]


def _parcels(keys: np.ndarray, rows: np.ndarray, positions: np.ndarray, hashes: np.ndarray, probes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Deal marked positions (in row order) and probes to buckets by hash."""
    bucket = _bucket(hashes, buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    probes = _at_most_two(probes)
    probe_cuts = np.searchsorted(_bucket(probes, buckets), np.arange(buckets + 1))
    out = []
    for b in range(buckets):
        own, probe = order[cuts[b] : cuts[b + 1]], probes[probe_cuts[b] : probe_cuts[b + 1]]
        if not len(own) and not len(probe):
            continue
        starts = np.flatnonzero(np.diff(rows[own], prepend=-1))
        out.append(
            (
                b,
                keys[rows[own[starts]]].tobytes(),
                np.diff(np.append(starts, len(own))).astype(np.uint32).tobytes(),
                positions[own].astype(np.uint32).tobytes(),
                hashes[own].tobytes(),
                len(probe),
                pack_sorted(np.sort(_probe_part(probe))),
            )
        )
    fields = [c.split() for c in PARCEL.split(", ")]
    columns = list(zip(*out, strict=True)) if out else [[]] * len(fields)
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def _probe_part(hashes: np.ndarray) -> np.ndarray:
    """32 bits of each hash that its bucket does not fix."""
    return ((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)


def _index_and_probe(batches: Iterator[pa.RecordBatch], width: int, buckets: int) -> Iterator[pa.RecordBatch]:
    block = (width + 1) // 2
    gathered = []
    for batch in text_slices(batches, "text", SLICE):
        words = split_words(batch.column("text"))
        at, hashes = window_hashes(words.hashes, words.first, block)
        row = row_of(words.first)[at]
        own = at - words.first[row]
        index = own % block == 0
        keys = batch.column("key").to_numpy().view(np.uint64)
        gathered.append((keys[row[index]], own[index], hashes[index], _at_most_two(hashes)))
        if len(gathered) == GATHERED:
            yield _joined(gathered, buckets)
            gathered = []
    if gathered:
        yield _joined(gathered, buckets)


def _joined(gathered: list[tuple[np.ndarray, ...]], buckets: int) -> pa.RecordBatch:
    """Parcels of several slices; each has the document keys of its indexed blocks,
    their positions and hashes, and its probes."""
    keys, positions, hashes, probes = (np.concatenate(x) for x in zip(*gathered, strict=True))
    rows = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
    firsts = keys[np.flatnonzero(np.diff(rows, prepend=-1))]
    return _parcels(firsts, rows, positions, hashes, probes, buckets)


def _full_windows(batches: Iterator[pa.RecordBatch], width: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Windows over the anchors of each document."""
    block = (width + 1) // 2
    for batch in text_slices(batches, "text", SLICE):
        words = split_words(batch.column("text"))
        marked = _mark(words, batch.column("found"), block)
        at, hashes = window_hashes(words.hashes, words.first, width)
        row = row_of(words.first)[at]
        own = at - words.first[row]
        anchor = words.first[row] + -(-own // block) * block
        hit = marked[anchor]
        yield _parcels(batch.column("key").to_numpy().view(np.uint64), row[hit], own[hit], hashes[hit], np.zeros(0, np.uint64), buckets)


def _mark(words, found: pa.Array, length: int) -> np.ndarray:
    """True for each word covered by a span of ``length`` words from a found position."""
    positions = [x or b"" for x in found.to_pylist()]
    at = np.frombuffer(b"".join(positions), np.uint32) + np.repeat(words.first[:-1], [len(x) // 4 for x in positions])
    n = len(words.hashes) + 1
    edges = np.bincount(at, minlength=n) - np.bincount(at + length, minlength=n)
    return np.cumsum(edges[:-1]) > 0


def _occur_twice(values: np.ndarray) -> np.ndarray:
    """True for each value that is there at least twice."""
    order = np.argsort(values)
    ordered = values[order]
    equal = ordered[1:] == ordered[:-1]
    twice = np.zeros(len(values), bool)
    twice[order[1:][equal]] = True
    twice[order[:-1][equal]] = True
    return twice


def _occur_twice_in(pool: np.ndarray, values: np.ndarray) -> np.ndarray:
    """True for each value that the sorted ``pool`` holds at least twice."""
    order = np.argsort(values)  # neighbours are looked up one after the other
    second = np.searchsorted(pool, values[order]) + 1
    twice = np.zeros(len(values), bool)
    twice[order] = (second < len(pool)) & (pool[np.minimum(second, len(pool) - 1)] == values[order])
    return twice


def _repeated(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Of one task's buckets, the marked positions whose hash occurs elsewhere too,
    packed by the task that gathers their documents."""
    parcels: dict[int, list[dict]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            parcels.setdefault(row.pop("bucket"), []).append(row)
    for bucket in list(parcels):
        rows = parcels.pop(bucket)
        get = lambda name, kind: np.frombuffer(b"".join(r[name] for r in rows), kind)
        hashes = get("hashes", np.uint64)
        if not len(hashes):
            continue
        if any(r["n_probes"] for r in rows):
            probes = [unpack_sorted(r["probes"], r["n_probes"], np.uint32) for r in rows if r["n_probes"]]
            twice = _occur_twice_in(np.sort(np.concatenate(probes)), _probe_part(hashes))
        else:
            twice = _occur_twice(hashes)
        keys = np.repeat(get("keys", np.uint64), get("counts", np.uint32))[twice]
        positions = get("positions", np.uint32)[twice]
        owner = _bucket(keys, buckets)
        order = np.argsort(owner, kind="stable")
        starts = np.flatnonzero(np.diff(owner[order], prepend=-1))
        groups = np.split(order, starts[1:]) if len(order) else []
        columns = [owner[order[starts]], [keys[g].tobytes() for g in groups], [positions[g].tobytes() for g in groups]]
        kinds = (pa.int32(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["owner", "keys", "positions"])


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document that one task's answers name."""
    keys, positions = [], []
    for batch in batches:
        keys += batch.column("keys").to_pylist()
        positions += batch.column("positions").to_pylist()
    keys, positions = np.frombuffer(b"".join(keys), np.uint64), np.frombuffer(b"".join(positions), np.uint32)
    order = np.argsort(keys, kind="stable")
    keys, positions = keys[order], positions[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    found = [x.tobytes() for x in np.split(positions, starts[1:])] if len(keys) else []
    yield pa.RecordBatch.from_arrays([pa.array(keys[starts].view(np.int64)), pa.array(found, pa.binary())], ["key", "found"])


def _found(parcels: DataFrame, buckets: int) -> DataFrame:
    """(key, found): per document the positions that occur elsewhere too."""
    hits = parcels.repartition(buckets, "bucket").mapInArrow(partial(_repeated, buckets=buckets), "owner int, keys binary, positions binary")
    return hits.repartition(buckets, "owner").mapInArrow(_by_document, "key long, found binary")


def _cut(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        texts = batch.column("text")
        words = split_words(texts)
        gone = _mark(words, batch.column("found"), width)
        removed = row_sums(gone, words.first)
        # a removed word goes with the white space behind it
        stops = np.append(words.starts[1:], len(words.data))
        last = words.first[1:][np.diff(words.first) > 0] - 1
        stops[last] = words.offsets[1:][np.diff(words.first) > 0]
        edges = np.zeros(len(words.data) + 1, np.int8)
        edges[words.starts[gone]] += 1
        edges[stops[gone]] -= 1
        left = np.cumsum(edges[:-1], dtype=np.int8) == 0
        ends = np.concatenate([[0], np.cumsum(left)])[words.offsets]
        cut = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(words.data[left]))
        cut = pc.if_else(pc.is_null(texts), None, cut)
        columns = {"n_words": pa.array(np.diff(words.first)), "n_removed": pa.array(removed), "text": cut.cast(pa.string())}
        yield pa.RecordBatch.from_arrays([batch.column("row"), *columns.values()], ["row", *columns])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """(row, n_words, n_removed, text) for every input row: the row as a struct
    without its text, its words, how many of them were removed, and the text left."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    keyed = docs.select(
        F.struct(*others).alias("row"), F.col(text).alias("text"), F.xxhash64(F.col(doc_id), F.col(text)).alias("key")
    )
    anchors = _found(keyed.select("key", "text").mapInArrow(partial(_index_and_probe, width=width, buckets=buckets), PARCEL), buckets)
    # both joins take the same columns, so the documents are shuffled once
    around = keyed.join(anchors, "key")
    repeats = _found(around.mapInArrow(partial(_full_windows, width=width, buckets=buckets), PARCEL), buckets)
    schema = keyed.select("row", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), "text").schema
    return keyed.join(repeats, "key", "left").select("row", "text", "found").mapInArrow(partial(_cut, width=width), schema)

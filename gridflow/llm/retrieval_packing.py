"""Pack documents into training windows beside their lexical neighbours.

Documents are tokenized once and stored. How many documents hold each term is
counted over the whole table, so BM25 weights are the same everywhere.

A document's key names its KEY_TERMS heaviest terms, the commonest first.
Documents are put in order of their keys and dealt to shards of about
SHARD_BYTES of ids, so those that share their telling terms, copies above all,
meet in one shard. A key with more documents than fit is split by size.

Each shard builds a BM25 inverted index. A seed document opens a window; the
index returns its unused neighbours, best first, and they fill the window. The
document that crosses the window's end is cut there, and its rest opens the
next window. So only the last window of a shard has padding.

A query uses all of the seed's terms. If they reach too few unused documents,
the next unused document goes on as a new seed; every token of every document
lands in exactly one window.

Defined cases: a null or empty text is its end id alone; repeated rows are
packed each; a document longer than a window fills several; an empty table
gives no rows.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.config import new_run_folder
from gridflow.llm.arrow_text import text_slices
from gridflow.llm.token_ids import ENCODED_BYTES, encoder, narrow_ids

LENGTH = 2048
SHARD_BYTES = 6 << 20
KEY_TERMS = 16
#: Documents per shard whose keys are looked at to find the shards' bounds.
SAMPLE = 64
#: BM25 saturation and length weight.
K1, B = 1.2, 0.75


def term_counts(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, how often), in this order, for documents given as arrays of term ids."""
    doc = np.repeat(np.arange(len(docs), dtype=np.int64), [len(d) for d in docs])
    both, often = np.unique(doc << 32 | np.concatenate(docs), return_counts=True)
    return both >> 32, both & 0xFFFFFFFF, often


class Corpus(NamedTuple):
    """Over all documents: in how many each term occurs, their number and mean length."""

    spread: np.ndarray
    size: int
    mean_length: float

    def weights(self, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, term, BM25 weight)."""
        doc, term, often = term_counts(docs)
        lengths = np.array([len(d) for d in docs])
        idf = np.log1p((self.size - self.spread + 0.5) / (self.spread + 0.5))
        return doc, term, idf[term] * often * (K1 + 1) / (often + K1 * (1 - B + B * lengths[doc] / self.mean_length))

    def keys(self, docs: list[np.ndarray]) -> list[bytes]:
        """Per document its heaviest terms that others have too, commonest first, as sortable bytes."""
        doc, term, weight = self.weights(docs)
        weight[self.spread[term] < 2] = 0
        place = np.empty(len(self.spread), ">u4")
        place[np.argsort(-self.spread, kind="stable")] = np.arange(len(place))
        first, out = np.searchsorted(doc, np.arange(len(docs) + 1)), []
        for i in range(len(docs)):
            own = slice(first[i], first[i + 1])
            terms = term[own]
            if len(terms) > KEY_TERMS:
                terms = terms[np.argpartition(-weight[own], KEY_TERMS)[:KEY_TERMS]]
            out.append(np.sort(place[terms]).tobytes())
        return out


class InvertedIndex:
    """BM25 weights of documents given as arrays of term ids."""

    def __init__(self, docs: list[np.ndarray], corpus: Corpus):
        self.size = len(docs)
        doc, term, weight = corpus.weights(docs)
        self.first = np.searchsorted(doc, np.arange(self.size + 1))
        self.terms = term
        # terms of many documents are kept as full rows, the others as lists
        spread = np.bincount(term, minlength=len(corpus.spread))
        often = np.flatnonzero(spread > self.size / 8)
        self.row = np.full(len(spread), -1)
        self.row[often] = np.arange(len(often))
        self.rows = np.zeros((len(often), self.size), np.float32)
        there = self.row[term] >= 0
        self.rows[self.row[term[there]], doc[there]] = weight[there]
        order = np.argsort(term, kind="stable")
        self.postings, self.scores = doc[order], weight[order]
        self.lists = np.concatenate([[0], np.cumsum(spread)])

    def neighbours(self, seed: int, used: np.ndarray | bool = False, few: int | None = None) -> np.ndarray:
        """Documents not yet used that share any term with the seed, best BM25 score first;
        all of them, or those above the ``few``-th and its equals."""
        terms = self.terms[self.first[seed] : self.first[seed + 1]]
        row = self.row[terms]
        score = self.rows[row[row >= 0]].sum(axis=0).astype(np.float64)
        rare = terms[row < 0]
        sizes = self.lists[rare + 1] - self.lists[rare]
        ends = np.cumsum(sizes)
        if len(rare):
            lists = np.repeat(self.lists[rare] - ends + sizes, sizes) + np.arange(ends[-1])
            score += np.bincount(self.postings[lists], self.scores[lists], self.size)
        near = np.flatnonzero((score > 0) & np.logical_not(used))
        lack = -score[near]
        if few is not None and few < len(near):
            best = lack <= np.partition(lack, few)[few]
            near, lack = near[best], lack[best]
        return near[np.argsort(lack, kind="stable")]


def packing_order(docs: list[np.ndarray], length: int, corpus: Corpus) -> list[int]:
    """All documents in the order in which they fill windows of ``length`` ids."""
    index = InvertedIndex(docs, corpus)
    used = np.zeros(len(docs), bool)
    order, filled, next_seed = [], 0, 0
    few = 8 + 4 * length * len(docs) // sum(map(len, docs))  # far more than fit in a window

    def take(i: int) -> None:
        nonlocal filled
        used[i] = True
        order.append(i)
        filled += len(docs[i])

    while len(order) < len(docs):
        if not filled % length or not order:
            while used[next_seed]:
                next_seed += 1
            take(next_seed)
            continue
        window = filled // length  # open, with its seed in place
        seed = order[-1]
        # the others are only looked at if the best don't fill the window
        for i in chain.from_iterable(index.neighbours(seed, used, n) for n in (few, None)):
            take(int(i))
            if filled // length > window:
                break
        else:
            while len(order) < len(docs) and used[next_seed]:
                next_seed += 1
            if len(order) < len(docs):
                take(next_seed)
    return order


def _arrays(ids: pa.Array | pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in ids]


def _encode(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, kind: str) -> Iterator[pa.RecordBatch]:
    code = encoder(definition)
    for batch in text_slices(batches, "text", ENCODED_BYTES):
        ids, sizes = code.encode_column(batch.column("text"), end_id)
        columns = [batch.column(n) for n in ("row", "place", "turn")]
        ids = ids.astype(kind)
        bounds = np.concatenate([[0], np.cumsum(ids.itemsize * sizes)]).astype(np.int32)
        stored = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
        yield pa.RecordBatch.from_arrays([*columns, pa.array(4 * sizes), stored], ["row", "place", "turn", "size", "ids"])


def _spread(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    """(term, documents that hold it) of one task."""
    total = np.zeros(0, np.int64)
    for batch in text_slices(batches, "ids"):
        found = np.bincount(term_counts(_arrays(batch.column("ids"), kind))[1], minlength=len(total))
        found[: len(total)] += total
        total = found
    term = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(total[term])], ["term", "n"])


def _sort_keys(batch: pa.RecordBatch, corpus: Corpus, kind: str) -> list[bytes]:
    """Keys made unique by the row's hash and number, so that any group can be split."""
    ties = np.stack([batch.column(n).to_numpy() for n in ("place", "turn")], axis=1).astype(">i8")
    keys = corpus.keys(_arrays(batch.column("ids"), kind))
    return [k.ljust(4 * KEY_TERMS, b"\xff") + t.tobytes() for k, t in zip(keys, ties, strict=True)]


def _sample(batches: Iterator[pa.RecordBatch], corpus: Corpus, kind: str) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "ids"):
        yield pa.RecordBatch.from_arrays([pa.array(_sort_keys(batch, corpus, kind), pa.binary()), batch.column("size")], ["key", "size"])


def _deal(batches: Iterator[pa.RecordBatch], corpus: Corpus, bounds: list[bytes], kind: str) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "ids"):
        shard = [bisect_right(bounds, k) for k in _sort_keys(batch, corpus, kind)]
        yield pa.RecordBatch.from_arrays([batch.column(n) for n in ("row", "place", "ids")] + [pa.array(shard, pa.int64())], ["row", "place", "ids", "shard"])


def shard_bounds(keys: list[bytes], sizes: np.ndarray, shards: int) -> list[bytes]:
    """The keys at which the second and later of ``shards`` shards of equal size begin."""
    order = sorted(range(len(keys)), key=keys.__getitem__)
    ends = np.cumsum(sizes[order])
    cuts = np.searchsorted(ends, ends[-1] * np.arange(1, shards) / shards, "right") if len(keys) else []
    return [keys[order[i]] for i in np.unique(cuts)]


def _pack(table: pa.Table, corpus: Corpus, length: int, kind: str) -> pa.Table:
    table = table.sort_by("place")
    docs = _arrays(table.column("ids"), kind)
    shard = table.column("shard")[0].as_py() << 32
    pieces, at = [], 0
    for i in packing_order(docs, length, corpus):
        start = 0
        while start < len(docs[i]):
            size = min(len(docs[i]) - start, length - at % length)
            pieces.append((i, start, size, len(docs[i]), shard + at // length, at % length, docs[i][start : start + size].astype("<u4").tobytes()))
            start, at = start + size, at + size
    row, start, size, whole, sequence, offset, ids = zip(*pieces, strict=True)
    return pa.table(
        {
            "row": table.column("row").take(pa.array(row)),
            **{n: pa.array(v, pa.int64()) for n, v in (("start", start), ("length", size), ("doc_tokens", whole), ("sequence_id", sequence), ("offset", offset))},
            "ids": pa.array(ids, pa.binary()),
        }
    )


def pack_documents(docs: DataFrame, definition: str, end_id: int, text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per piece of a document: the document's row as struct ``row``
    (without its text), where the piece starts in it, and where it lies in
    which sequence. ``ids`` holds its tokens as little-endian 32-bit integers."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(F.struct(*others).alias("row"), F.col(text).alias("text"))
    rows = rows.select("row", "text", F.xxhash64("row", "text").alias("place"), F.monotonically_increasing_id().alias("turn"))
    fields = [F.lit(0).cast("long").alias(n) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")]
    schema = rows.select("row", *fields, F.lit(b"").alias("ids")).schema
    stored = rows.select("row", "place", "turn", F.lit(0).cast("long").alias("size"), F.lit(b"").alias("ids")).schema
    folder, kind = new_run_folder(docs.sparkSession, "packing"), narrow_ids(definition, end_id)
    encoded = rows.mapInArrow(partial(_encode, definition=definition, end_id=end_id, kind=kind), stored)
    encoded.write.option("compression", "zstd").parquet(f"{folder}/ids")
    encoded = docs.sparkSession.read.parquet(f"{folder}/ids")

    n, size = encoded.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    found = encoded.select("ids").mapInArrow(partial(_spread, kind=kind), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    term = found.column("term").to_numpy()
    spread = np.zeros(term.max(initial=0) + 1, np.int64)
    spread[term] = found.column("n").to_numpy()
    corpus = Corpus(spread, n, size / 4 / max(n, 1))

    shards, bounds = -(-size // SHARD_BYTES) or 1, []
    if shards > 1:
        one_in = max(1, n // (SAMPLE * shards))
        some = encoded.where(F.pmod(F.xxhash64("place", "turn"), F.lit(one_in)) == 0).select("place", "turn", "size", "ids")
        some = some.mapInArrow(partial(_sample, corpus=corpus, kind=kind), "key binary, size long").toArrow()
        bounds = shard_bounds(some.column("key").to_pylist(), some.column("size").to_numpy(), shards)
    dealt = encoded.mapInArrow(partial(_deal, corpus=corpus, bounds=bounds, kind=kind), encoded.select("row", "place", "ids", F.lit(0).cast("long").alias("shard")).schema)
    return dealt.groupBy("shard").applyInArrow(lambda table: _pack(table, corpus, length, kind), schema)

"""Score documents with a byte model: prediction by partial matching.

A trie of byte contexts counts which symbol follows up to ORDER preceding ones.
A symbol is coded in its longest known context; if it never followed there, the
coder pays an escape (method C: distinct followers / (all + distinct)) and goes
on in the next shorter context, leaving out the symbols the longer one would
have coded. A text's end is a symbol too, so probabilities of all texts sum to 1.

The trie never sits in one place. Documents are dealt to blocks of about
BLOCK_BYTES; each block sends its distinct context strings, with their counts in
the texts to learn from, to the task that owns their last three bytes of
context. That task holds every longer context of its strings, adds the counts,
and returns one log-probability per string to each block. Only counts of
three-symbol strings are needed everywhere: at most 257**3 of them exist.

Word counts for the unigram baseline travel the same way.

Defined cases: a null or empty text is its end alone; without any text to learn
from every symbol is equally likely; repeated rows are scored (and learned)
each; ids may be null or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.llm.arrow_text import (
    LOWER,
    mix,
    pack,
    pack_sorted,
    row_of,
    row_sums,
    split_words,
    text_bytes,
    text_slices,
    unpack,
    unpack_sorted,
)

ORDER = 5
#: Contexts of this length or less are known to every task.
SHARED = 2
SYMBOLS = 257
END = 256
BITS = 9
BLOCK_BYTES = 6 << 20
#: Bytes of text, and rows, that are looked up at a time. A context string and a
#: row number fit one integer, so that one sort brings equal strings together.
SLICE = 2 << 20
SLICE_ROWS = 1 << 64 - BITS * (ORDER + 1)
#: Stands for a text's end among the words' hashes.
END_WORD = np.uint64(0)

PARCEL = "bucket int, block int, words boolean, n int, keys binary, counts binary"
REPLY = "block int, bucket int, words boolean, n int, answers binary, learned_words long, learned_tokens long"


def _mask(symbols: int) -> np.uint64:
    return np.uint64((1 << BITS * symbols) - 1)


def context_strings(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(strings, first): per position of each text and its end, the symbol with
    the ORDER symbols before it, packed into one integer."""
    data, offsets = text_bytes(texts)
    rows, sizes = len(texts), np.diff(offsets)
    symbols = np.full(len(data) + (ORDER + 1) * rows, END, np.uint64)
    shift = np.arange(rows) * (ORDER + 1) + ORDER
    symbols[np.arange(len(data)) + np.repeat(shift, sizes)] = LOWER[data] if lower else data
    two = (symbols[:-1] << np.uint64(BITS)) | symbols[1:]
    four = (two[:-2] << np.uint64(2 * BITS)) | two[2:]
    six = (four[:-2] << np.uint64(2 * BITS)) | two[4:]
    first = offsets + np.arange(rows + 1)
    return six[np.arange(first[-1]) + np.repeat(np.arange(rows) * ORDER, sizes + 1)], first


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, each text followed by its end."""
    words = split_words(texts, lower=True)
    first = words.first + np.arange(len(words.first))
    out = np.full(first[-1], END_WORD, np.uint64)
    out[np.arange(len(words.hashes)) + row_of(words.first)] = np.maximum(words.hashes, np.uint64(1))
    return out, first


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted values and how often each occurs."""
    values = np.sort(values)
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])
    return values[starts], np.diff(np.append(starts, len(values)))


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys and the sum of each one's counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _tally(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with their counts where ``learned`` is set."""
    known, counts = distinct(keys[learned])
    asked, _ = distinct(keys[~learned])
    return add_up(np.concatenate([known, asked]), np.concatenate([counts, np.zeros(len(asked), counts.dtype)]))


def _bucket(keys: np.ndarray, words: bool, buckets: int) -> np.ndarray:
    owner = keys if words else mix((keys >> np.uint64(BITS)) & _mask(SHARED + 1))
    return ((owner >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _by_bucket(keys: np.ndarray, words: bool, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """(bucket, positions of its keys in ascending order of the keys)."""
    bucket = _bucket(keys, words, buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for a, b in zip(cuts, np.append(cuts[1:], len(order)), strict=True):
        yield int(bucket[order[a]]), order[a:b]


def _block_keys(table: pa.Table) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """For words and for context strings: the block's distinct keys and learned counts."""
    for words, read in ((True, _words), (False, context_strings)):
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in text_slices(table.to_batches(), "text", SLICE):
            values, first = read(batch.column("text"))
            learned = np.repeat(pc.fill_null(batch.column("learn"), False).to_numpy(zero_copy_only=False), np.diff(first))
            more = _tally(values, learned)
            keys, counts = add_up(np.concatenate([keys, more[0]]), np.concatenate([counts, more[1]]))
        yield words, keys, counts


def _send(table: pa.Table, buckets: int) -> pa.Table:
    block, out = table.column("block")[0].as_py(), []
    for words, keys, counts in _block_keys(table):
        for bucket, at in _by_bucket(keys, words, buckets):
            out.append((bucket, block, words, len(at), pack_sorted(keys[at]), pack(counts[at].astype(np.uint32))))
    return _table(out, PARCEL)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "double": pa.float64()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) if rows else [[]] * len(fields)
    return pa.table({n: pa.array(c, kinds[k]) for (n, k), c in zip(fields, columns, strict=True)})


class Trie:
    """Counts of context strings of every length up to ``strings``' own."""

    def __init__(self, strings: np.ndarray, counts: np.ndarray, shared: tuple[np.ndarray, np.ndarray]):
        self.entries, self.contexts = [], []
        for k in range(ORDER + 1):
            source = shared if k <= SHARED else (strings, counts)
            self.entries.append(add_up(source[0] & _mask(k + 1), source[1]))
        for k, (entry, count) in enumerate(self.entries):
            context = entry >> np.uint64(BITS)
            starts = np.flatnonzero(np.diff(context, prepend=~context[:1])) if len(context) else np.zeros(0, np.int64)
            total = np.add.reduceat(count, starts) if len(starts) else np.zeros(0, np.int64)
            distinct = np.diff(np.append(starts, len(entry)))
            hidden = np.zeros(len(starts), np.int64)  # what the next shorter context has counted of the same symbols
            if k and len(starts):
                shorter, found = self.entries[k - 1]
                hidden = np.add.reduceat(found[np.searchsorted(shorter, entry & _mask(k))], starts)
            self.contexts.append((context[starts], total, distinct, hidden))

    def log10(self, strings: np.ndarray) -> np.ndarray:
        """Log-probability of each string's last symbol after the others."""
        out = np.zeros(len(strings))
        coded = np.zeros(len(strings), bool)
        seen, gone = np.zeros(len(strings), np.int64), np.zeros(len(strings), np.int64)
        for k in range(ORDER, -1, -1):
            context, total, distinct, hidden = self.contexts[k]
            entry, count = self.entries[k]
            if not len(context):
                continue
            own = (strings >> np.uint64(BITS)) & _mask(k)
            at = np.minimum(np.searchsorted(context, own), len(context) - 1)
            open_ = (context[at] == own) & ~coded
            new = distinct[at] - seen  # symbols that no longer context has coded
            mass = np.maximum(total[at] - gone + new, 1)
            tail = strings & _mask(k + 1)
            hit = np.minimum(np.searchsorted(entry, tail), len(entry) - 1)
            known = open_ & (entry[hit] == tail)
            out[known] += np.log10(count[hit[known]] / mass[known])
            coded |= known
            left = open_ & ~known
            paid = left & (new > 0)
            out[paid] += np.log10(new[paid] / mass[paid])
            seen[left], gone[left] = distinct[at[left]], hidden[at[left]]
        rest = ~coded
        out[rest] -= np.log10(SYMBOLS - seen[rest])
        return out


def _answer(batches: Iterator[pa.RecordBatch], shared: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of one task's buckets and answer every block."""
    parcels: dict[tuple, list[dict]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            parcels.setdefault((row["bucket"], row["words"]), []).append(row)
    for bucket, words in list(parcels):
        rows = parcels.pop((bucket, words))
        asked = [unpack_sorted(r.pop("keys"), r["n"], np.uint64) for r in rows]
        keys, counts = add_up(np.concatenate(asked), np.concatenate([unpack(r.pop("counts"), r["n"], np.uint32) for r in rows]).astype(np.int64))
        learned = counts > 0
        if words:
            values = counts.astype(np.uint64)
        else:
            values = Trie(keys[learned], counts[learned], shared).log10(keys).astype(np.float32)
        # the first reply carries the bucket's numbers of distinct and of all learned words
        totals = (int(learned.sum()), int(counts.sum())) if words else (0, 0)
        for i, (r, own) in enumerate(zip(rows, asked, strict=True)):
            reply = (r["block"], bucket, words, r["n"], pack(values[np.searchsorted(keys, own)]), *(totals if i == 0 else (0, 0)))
            yield from _table([reply], REPLY).to_batches()


def _score(docs: pa.Table, replies: pa.Table) -> pa.Table:
    answers = {(r["words"], r["bucket"]): r for r in replies.to_pylist()}
    buckets = docs.column("buckets")[0].as_py()
    books = {}
    for words, keys, _ in _block_keys(docs):
        kind = np.uint64 if words else np.float32
        values = np.zeros(len(keys), kind)
        for bucket, at in _by_bucket(keys, words, buckets):
            r = answers[words, bucket]
            values[at] = unpack(r["answers"], r["n"], kind)
        books[words] = keys, values
    out = []
    for batch in text_slices(docs.to_batches(max_chunksize=SLICE_ROWS), "text", SLICE):
        asked, first = _words(batch.column("text"))
        known, at = np.unique(asked, return_inverse=True)
        found = books[True][1][np.searchsorted(books[True][0], known)]
        columns = [np.diff(first), row_sums((found > 0)[at], first), row_sums(np.log10(found.astype(np.float64) + 1)[at], first)]

        strings, first = context_strings(batch.column("text"))
        pairs = np.sort(strings * np.uint64(SLICE_ROWS) | row_of(first).astype(np.uint64))
        strings = pairs // np.uint64(SLICE_ROWS)
        starts = np.flatnonzero(np.concatenate([[True], strings[1:] != strings[:-1]]))
        found = books[False][1][np.searchsorted(books[False][0], strings[starts])]
        each = np.repeat(found.astype(np.float64), np.diff(np.append(starts, len(strings))))
        columns.append(np.bincount((pairs % np.uint64(SLICE_ROWS)).astype(np.int64), each, batch.num_rows))
        names = ["n_tokens", "n_known", "count_score", "score"]
        out.append(pa.table({"row": batch.column("row"), **dict(zip(names, map(pa.array, columns), strict=True))}))
    return pa.concat_tables(out)


def _short_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        strings, _ = context_strings(batch.column("text"))
        keys, counts = distinct((strings & _mask(SHARED + 1)).astype(np.uint32))
        yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts)], ["key", "n"])


def _learned(replies: pa.Table) -> pa.Table:
    return pa.table({n: pa.array([sum(replies.column(n).to_pylist())], pa.int64()) for n in ("learned_words", "learned_tokens")})


def score_documents(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """Every input row as struct ``row`` (without its text) with its scores,
    learned from the rows where ``learn`` holds.

    ``score`` is the log10 probability of the text with A-Z in lower case.
    ``base_score`` is that of its words under smoothed word frequencies;
    ``n_tokens`` counts words and the end, ``n_known`` those seen in learning
    and ``train_tokens`` all that were learned from."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(F.struct(*others).alias("row"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    short = rows.where("learn").select("text").mapInArrow(_short_strings, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    short = short.orderBy("key").toArrow()
    shared = short.column("key").to_numpy().astype(np.uint64), short.column("n").to_numpy()

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("text", "row"), F.lit(blocks)).cast("int")).withColumn("buckets", F.lit(buckets))
    parcels = dealt.groupBy("block").applyInArrow(lambda table: _send(table, buckets), PARCEL)
    replies = parcels.repartition(buckets, "bucket").mapInArrow(partial(_answer, shared=shared), REPLY)
    schema = rows.select("row", *[F.lit(0).cast(k).alias(n) for n, k in (("n_tokens", "long"), ("n_known", "long"), ("count_score", "double"), ("score", "double"))]).schema
    scored = dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(_score, schema)
    # the same exchange as above, summed to one row
    learned = replies.groupBy("block").applyInArrow(_learned, "learned_words long, learned_tokens long")
    learned = learned.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("learned_words", "learned_tokens")])
    scored = scored.withColumn("learned", learned.select(F.struct("*")).scalar())
    words, tokens = F.col("learned.learned_words"), F.col("learned.learned_tokens")
    base = F.col("count_score") - F.col("n_tokens") * F.log10(tokens + words + 1)
    return scored.select("row", "n_tokens", "n_known", tokens.alias("train_tokens"), base.alias("base_score"), "score")

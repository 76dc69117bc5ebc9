"""Token ids in Arrow stream files of equal-length sequences.

A file holds record batches with two fixed-size-list columns, ``ids`` and
``mask``; the mask is false on the padding behind a file's last document. All
batches but the last have ROWS sequences, so sequence i of a file lies in batch
i // ROWS, and a memory-mapped file gives it without copying. Beside each file
stands its index: a stream of (doc_id, start, n_tokens).

Every task writes one file under a name of its own and reports it in a table.
Files of failed or repeated attempts appear in no table and are never read.

Defined cases: a null text is empty and holds its end id alone; rows with equal
ids follow each other, a null id comes first; an empty table gives no file.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflow.llm.arrow_text import text_slices
from gridflow.llm.shared_files import make_folder, open_store
from gridflow.llm.token_ids import ENCODED_BYTES, encoder

LENGTH = 2048
#: Sequences per record batch.
ROWS = 256
INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def sequence_schema(length: int, kind: pa.DataType) -> pa.Schema:
    return pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])


def _sequences(ids: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    """Ids as sequences, the last one padded."""
    length = schema.field("ids").type.list_size
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, ids.dtype)
    padded[: len(ids)] = ids
    mask = pa.array(np.arange(rows * length) < len(ids))
    columns = [pa.FixedSizeListArray.from_arrays(x, length) for x in (pa.array(padded), mask)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _write(batches: Iterator[pa.RecordBatch], folder: str, definition: str, end_id: int, length: int) -> Iterator[pa.RecordBatch]:
    code = encoder(definition)
    kind = np.uint16 if max(end_id + 1, code.tokenizer.get_vocab_size()) <= 1 << 16 else np.uint32
    schema = sequence_schema(length, pa.from_numpy_dtype(kind))
    part = TaskContext.get().partitionId()
    store, inner = open_store(folder)
    name = f"{part:06d}-{uuid.uuid4().hex}"
    total, kept, writers = 0, [], None
    for batch in text_slices(batches, "text", ENCODED_BYTES):
        if not writers:
            files = [store.open_output_stream(f"{inner}/{name}.{x}") for x in ("arrow", "index")]
            writers = [pa.ipc.new_stream(f, s) for f, s in zip(files, (schema, INDEX), strict=True)]
        found, sizes = code.encode_column(batch.column("text"), end_id)
        starts = total + np.cumsum(sizes) - sizes
        writers[1].write_batch(pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(starts), pa.array(sizes)], schema=INDEX))
        total += int(sizes.sum())
        kept = np.concatenate([*kept, found.astype(kind)])
        whole = len(kept) // (ROWS * length) * ROWS * length
        for at in range(0, whole, ROWS * length):
            writers[0].write_batch(_sequences(kept[at : at + ROWS * length], schema))
        kept = [kept[whole:]]
    if writers:
        if len(kept[0]):
            writers[0].write_batch(_sequences(kept[0], schema))
        for x in (*writers, *files):
            x.close()
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([name]), pa.array([total])], ["part", "name", "n_tokens"])


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Write all texts' ids in ascending order of ``doc_id``; returns the table of
    files (part, name, n_tokens), stored as ``files`` in the folder."""
    make_folder(folder)
    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    write = partial(_write, folder=folder, definition=definition, end_id=end_id, length=length)
    ordered.mapInArrow(write, "part long, name string, n_tokens long").write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


class TokenFile:
    """Random access to the sequences of one file, without copying if it is local."""

    def __init__(self, path: str):
        store, inner = open_store(path)
        source = pa.memory_map(inner) if store.type_name == "local" else store.open_input_file(inner)
        self.batches = list(pa.ipc.open_stream(source))

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """(ids, mask) of sequence i."""
        batch = self.batches[i // ROWS]
        return batch.column("ids")[i % ROWS].values.to_numpy(), batch.column("mask")[i % ROWS].values

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids at positions start to stop of the file."""
        length = self.batches[0].schema.field("ids").type.list_size
        span = ROWS * length
        parts = [
            self.batches[b].column("ids").flatten().to_numpy()[max(0, start - b * span) : stop - b * span]
            for b in range(start // span, (stop - 1) // span + 1)
        ]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for files in batches:
        for row in files.to_pylist():
            tokens = TokenFile(f"{folder}/{row['name']}.arrow")
            store, inner = open_store(f"{folder}/{row['name']}.index")
            for index in pa.ipc.open_stream(store.open_input_stream(inner)):
                start, size = (index.column(n).to_numpy() for n in ("start", "n_tokens"))
                sums = [zlib.crc32(tokens.ids(a, a + n).astype("<u4").tobytes()) for a, n in zip(start, size, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [index.column("doc_id"), pa.array(start + row["base"]), index.column("n_tokens"), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in a folder of token files."""
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("name", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts, "name").mapInArrow(partial(_read, folder=folder), "doc_id long, start long, n_tokens long, ids_crc32 long")

"""Shards of near-equal bytes from a consistent-hash ring with bounded loads.

The ring is cut into CELLS equal arcs, and each shard owns VIRTUAL points on it.
A row's key hashes to a cell; the cell belongs to the next point clockwise,
unless that shard is full, when it moves on to the next shard that has room. No
shard takes more than 1 + SLACK times the mean. When a shard is added, most
cells keep theirs.

Only the bytes per cell are summed up for the placement, so it works on at most
CELLS numbers however many rows there are. Large cells are placed first, while
there is room everywhere.

Defined cases: a null text has no bytes and counts 1, as every row does on top
of its text; a null key hashes with its text; equal rows lie in one cell; an
empty table gives no rows.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 16
VIRTUAL = 64
SLACK = 0.001


def _spread(x: int) -> int:
    """A fixed 64-bit hash for points on the ring."""
    x = (x + 0x9E3779B97F4A7C15) % 2**64
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    x = (x ^ x >> 27) * 0x94D049BB133111EB % 2**64
    return x ^ x >> 31


def place_cells(loads: Iterable[tuple[int, int]], shards: int, slack: float = SLACK) -> dict[int, int]:
    """The shard of each (cell, load)."""
    points = sorted((_spread(s * VIRTUAL + v) % CELLS, s) for s in range(shards) for v in range(VIRTUAL))
    at = [p for p, _ in points]
    loads = list(loads)
    room = [(1 + slack) * sum(n for _, n in loads) / shards] * shards
    shard_of = {}
    for cell, load in sorted(loads, key=lambda x: (-x[1].bit_length(), x[0])):
        start = bisect.bisect_left(at, cell)
        clockwise = (points[(start + i) % len(points)][1] for i in range(len(points)))
        shard = next((s for s in clockwise if room[s] >= load), None)
        if shard is None:  # larger than any room left: the emptiest shard
            shard = max(range(shards), key=room.__getitem__)
        room[shard] -= load
        shard_of[cell] = shard
    return shard_of


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every input row as struct ``row`` (without its text), with ``size``,
    ``text_crc32``, its ``shard`` and its ``slot`` there, counted from 0."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    place = F.xxhash64(F.col(key), F.when(F.col(key).isNull(), F.col(text)))
    rows = docs.select(
        F.struct(*others).alias("row"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        place.alias("place"),
        F.shiftrightunsigned(place, 48).cast("int").alias("cell"),
    )
    cells = rows.groupBy("cell").agg(F.sum("size").alias("load"), F.count("*").alias("n")).collect()  # at most CELLS rows
    shard_of = place_cells([(c["cell"], c["load"]) for c in cells], shards)
    taken, placed = [0] * shards, []
    for c in sorted(cells, key=lambda c: c["cell"]):
        shard = shard_of[c["cell"]]
        placed.append((c["cell"], shard, taken[shard]))
        taken[shard] += c["n"]
    table = docs.sparkSession.createDataFrame(placed, "cell int, shard int, first_slot long")
    within = F.row_number().over(Window.partitionBy("cell").orderBy("place", "size", "text_crc32"))
    return (
        rows.withColumn("within", within)
        .join(F.broadcast(table), "cell")
        .select("row", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("within") - 1).alias("slot"))
    )

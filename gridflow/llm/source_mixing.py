"""Mix sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order, three times over. A copy
finishes at the virtual time (words its source has sent so far) / weight, and
the mix is the queue in order of finish times, cut where the word budget is
spent. A source stops when its last copy is sent; the others then share the
rest by weight. Only DataFrame operations are used.

Running sums are taken within slices of the shuffled order and then over the
slices' totals, so a source that holds most rows is never ordered in one task.

Defined cases: a null text has size 0 and is never taken; a null source is a
source of its own; repeated rows are separate documents; an empty table gives
an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most copies of one document in the mix.
MAX_REPEATS = 3
#: Slices of the shuffled order, per source.
SLICES = 4096
#: Weights dealt to the sources in code-point order, over and over.
WEIGHT_CYCLE = (5.0, 2.0, 1.0)


def word_count(text: str) -> Column:
    """Number of runs of characters other than space and controls 9 to 13."""
    marked = F.regexp_replace(F.col(text), r"[^\x20\x09-\x0D]+", "w")
    return F.coalesce(F.length(F.translate(marked, " \t\n\x0b\f\r", "")), F.lit(0)).cast("long")


def cyclic_weights(totals: DataFrame, cycle: tuple[float, ...] = WEIGHT_CYCLE) -> DataFrame:
    """(source, weight) for a table with one row per source; null comes last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in cycle])
    return totals.select("source", F.element_at(values, (place % len(cycle) + 1).cast("int")).alias("weight"))


def source_targets(totals: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, weight, target, stop_time) per source.

    ``stop_time`` is the virtual time at which the budget is spent. Sources
    are put in order of the time at which they run dry; the first that
    outlasts the budget left to it and its followers fixes that time (for the
    sources after it the same quotient is smaller)."""
    weights = weights.select(F.col("source").alias("weighed"), F.col("weight").cast("double").alias("weight"))
    t = totals.join(weights, F.col("source").eqNullSafe(F.col("weighed"))).drop("weighed")
    dry = F.col("source_size") * F.lit(float(max_repeats)) / F.col("weight")
    by_dry = Window.orderBy(dry, F.col("source").asc_nulls_last())
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_dry.rowsBetween(Window.unboundedPreceding, -1)
    t = t.select(
        "*",
        dry.alias("dry"),
        (F.sum("source_size").over(whole) * F.lit(float(share))).alias("budget"),
        F.coalesce(F.sum(F.col("source_size") * max_repeats).over(before), F.lit(0)).alias("spent"),
        (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))).alias("waiting"),
    )
    stop = (F.col("budget") - F.col("spent")) / F.col("waiting")
    t = t.withColumn("stop_time", F.coalesce(F.max(F.when(stop <= F.col("dry"), stop)).over(whole), F.max("dry").over(whole)))
    target = F.least(F.col("source_size") * F.lit(float(max_repeats)), F.col("weight") * F.col("stop_time"))
    return t.select("source", "source_size", "weight", target.alias("target"), "stop_time")


def mix_sources(
    docs: DataFrame,
    size: Column,
    source: Column,
    key: Column,
    weights: DataFrame | None = None,
    share: float = 1.0,
    seed: int = 17,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Every input row as struct ``row`` with its size, its source's target,
    ``copies`` (how often the mix takes it) and ``finish``, the virtual time of
    its first copy. ``key`` fixes the shuffled order, so reruns agree.

    ``weights`` has (source, weight); without it the weights follow WEIGHT_CYCLE.
    The copy that crosses a source's share is taken if its middle lies before the cut.
    """
    order = F.xxhash64(F.lit(seed), key)
    rows = docs.select(
        F.struct("*").alias("row"),
        source.alias("source"),
        size.cast("long").alias("size"),
        order.alias("place"),
        F.pmod(F.shiftrightunsigned(order, 40), F.lit(SLICES)).alias("slice"),
    )
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    totals = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(totals, weights if weights is not None else cyclic_weights(totals), share, max_repeats)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(
        F.col("source").alias("from_source"), F.col("slice").alias("from_slice"), F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("slice_start")
    )
    starts = starts.join(targets, F.col("from_source").eqNullSafe(F.col("source"))).drop("source")
    within = Window.partitionBy("source", "slice").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("sent", F.sum("size").over(within))
    joined = rows.join(starts, F.col("source").eqNullSafe(F.col("from_source")) & (F.col("slice") == F.col("from_slice")))
    middle = F.col("slice_start") + F.col("sent") - F.col("size") / 2
    rounds = F.floor((F.col("target") - middle) / F.nullif(F.col("source_size"), F.lit(0))) + 1
    copies = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(max_repeats), rounds))).otherwise(0)
    return joined.select(
        "row",
        "source",
        "size",
        "source_size",
        "weight",
        "target",
        copies.cast("int").alias("copies"),
        ((F.col("slice_start") + F.col("sent")) / F.col("weight")).alias("finish"),
    )


def mixed_stream(mixed: DataFrame) -> DataFrame:
    """The mix itself: one row per copy taken, sorted over the whole cluster by finish time."""
    copy = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    return (
        mixed.where("copies > 0")
        .select("*", copy)
        .withColumn("finish", F.col("finish") + F.col("copy") * F.col("source_size") / F.col("weight"))
        .orderBy("finish")
    )

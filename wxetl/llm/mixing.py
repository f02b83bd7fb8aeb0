"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. Its documents are laid out in one order, each
worth target / size of the source expected copies; one random offset is added to the
running total, and a document is emitted once for every whole number that the total
crosses. A source therefore comes within about one document of its target, which
independent draws would miss by the square root of the number of documents.

The running total never needs a source in one task: documents are numbered inside small
blocks (source, size class, hash bucket), and only the block totals, a bounded number for
each source, are summed up in order.

Results for odd rows: a null text has size 0 and is never worth words; a null source is a
source of its own and comes last; rows that repeat a doc_id are separate rows of the mix;
an empty table gives an empty result. Reruns take the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxetl.llm.selection import repeat_rows

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """source, source_size and target words of each source.

    Sources in code-point order (null last) take the weights in turn and share ``share``
    times all words. No target exceeds ``most`` times its source; what is left over goes to
    the others by weight. There is one row per source here, and a mix is planned over
    configured sources, not over millions, so these windows may run in one task.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    full = F.col("source_size") * F.lit(float(most))
    planned = totals.withColumn("weight", weight).withColumn("full", full).withColumn("_at", full / F.col("weight"))
    # Sources fill up in the order of full / weight. With the first k full, the others share
    # the rest at one rate; the right rate is the largest that fills none of the others.
    by_fill = Window.orderBy("_at", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("full").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    everywhere = Window.partitionBy()
    total = F.sum("source_size").over(everywhere) * F.lit(float(share))
    rate = planned.withColumn("_rate", (total - before) / open_weight)
    level = F.max(F.when(F.col("_rate") <= F.col("_at"), F.col("_rate"))).over(everywhere)
    return rate.withColumn("_level", level).select(
        "source",
        "source_size",
        F.coalesce(F.least("full", F.col("_level") * F.col("weight")), F.col("full")).alias("target"),
    )


def _numbered(sizes: DataFrame, buckets: int) -> DataFrame:
    """The documents with their position in the order of their source, counted from 1."""
    size_class = F.floor(F.log2(F.col("size") + 1) * 8)
    blocks = sizes.withColumn("_class", size_class).withColumn(
        "_bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets))
    )
    key = ["source", "_class", "_bucket"]
    counts = blocks.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("source").orderBy("_class", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    place = F.row_number().over(Window.partitionBy(*key).orderBy("size", "doc_id"))
    numbered = blocks.withColumn("_place", place)
    same = [numbered[c].eqNullSafe(starts[c]) for c in key]
    return numbered.join(starts, same[0] & same[1] & same[2]).select(
        numbered["doc_id"], numbered["source"], numbered["size"], (F.col("_before") + F.col("_place")).alias("position")
    )


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    buckets: int = 16,
) -> DataFrame:
    """doc_id, source, size, source_size, target, copies and taken words of every document."""
    size: Column = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = docs.select("doc_id", "source", size.alias("size"))
    targets = source_targets(sizes, weights, share, most)
    placed = _numbered(sizes, buckets)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # The offset is a fraction in [0, 1) that depends on the seed and the source alone.
    offset = F.pmod(F.xxhash64(F.lit(seed), placed["source"]), F.lit(1 << 20)) / float(1 << 20)
    crossed = F.floor(F.col("position") * rate + offset) - F.floor((F.col("position") - 1) * rate + offset)
    return placed.join(targets, placed["source"].eqNullSafe(targets["source"])).select(
        "doc_id",
        placed["source"],
        "size",
        "source_size",
        "target",
        crossed.cast("int").alias("copies"),
        (crossed * F.col("size")).cast("long").alias("taken"),
    )


def mixed_documents(docs: DataFrame, **plan: object) -> DataFrame:
    """The documents of the mix with all their columns, each row as often as the mix takes it."""
    return repeat_rows(docs, mix(docs, **plan))

"""The trie of conversation prefixes: what many conversations share, and what sharing saves.

A node is a distinct sequence of first turns; the root is the empty sequence. Conversations
that begin alike need their common turns only once, in a cache or in packed training data.

The trie is never walked. Each turn gets a digest, and a running combination of the digests
names every prefix with 128 bits, so equal prefixes have equal names in all conversations:

1. identical conversations collapse into one weighted sequence with a list of its ends,
2. sequences that are proper prefixes of others drop out by an anti-join; the rest are leaves,
3. weighted prefixes are aggregated by name.

Sums over subtrees need no walk either. A node counts once in its subtree however many
sequences pass through it, so it belongs to one of them, the one with the smallest
conversation. The nodes that belong to a sequence are always its last ones, which turns sums
over subtrees into sums from a depth to the end of each sequence.

Texts are read once and never shuffled, only digests are. The turns of one conversation are
numbered together; everything else combines before it is shuffled, however common it is.

Results for odd rows: a null role or text counts as empty; turns are ordered by ``turn`` with
null first, and equal ones in a fixed order; a conversation without turns ends at the root;
rows without a conv_id belong to no conversation and are left out; without any conversation
there is no root. Extra columns are never read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxetl.session import materialize

NAME = ["name_a", "name_b"]
ABOVE = ["above_a", "above_b"]

# Span of conversation ids that are written into one piece of an end list.
PIECE = 1 << 16
# Parents with more than one in so many of all nodes as children: there can't be more of them.
HOT_PARENTS = 10_000


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation but the empty one.

    Besides its own name and the one of the prefix above, it has the length of its last text,
    of all texts from there on (``rest``), and whether the conversation ends there.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digests = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        "turn",
        F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256).alias("digest"),
        F.octet_length(text).cast("bigint").alias("n_bytes"),
    )
    conversation = Window.partitionBy("conv_id")
    order = conversation.orderBy(F.col("turn").asc_nulls_first(), "digest")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    numbered = digests.withColumn("depth", F.row_number().over(order))
    # The place of a turn is part of its digest, so the digests of a prefix combine by xor.
    for seed, half in enumerate(("a", "b")):
        numbered = numbered.withColumn(f"turn_{half}", F.xxhash64(F.lit(seed), "depth", "digest"))
    named = numbered.select(
        "conv_id",
        "depth",
        "n_bytes",
        "turn_a",
        "turn_b",
        *[F.bit_xor(f"turn_{half}").over(upto).alias(f"name_{half}") for half in "ab"],
        F.sum("n_bytes").over(onwards).alias("rest"),
        (F.lead("depth").over(order).isNull()).alias("ends"),
    )
    above = [F.col(f"name_{half}").bitwiseXOR(F.col(f"turn_{half}")).alias(f"above_{half}") for half in "ab"]
    return named.select("conv_id", "depth", *NAME, *above, "n_bytes", "rest", "ends")


def _end_lists(ends: DataFrame) -> DataFrame:
    """The digest of the sorted list of conversations that end at each node.

    The lists are written in pieces, and a task reads the pieces of a list one by one, so not
    even the list of a very common conversation is ever held as a whole.
    """
    pieces = ends.groupBy(*NAME, F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *name, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if name == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = name, hashlib.sha256()
                state.update(ids.encode("ascii"))
            if done:
                yield _rows(done)
        if node:
            yield _rows([(*node, state.hexdigest())])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*NAME, "ends_sha256"])

    ordered = pieces.repartition(*NAME).sortWithinPartitions(*NAME, "piece").select(*NAME, "ids")
    return ordered.mapInArrow(digest, "name_a bigint, name_b bigint, ends_sha256 string")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """The nodes with the conversation that names their parent.

    Very many nodes may share a parent. Such parents are few, by the number of all nodes, and
    are broadcast; the others are joined by name.
    """
    parents = nodes.filter("n_children > 0").select(
        *[F.col(n).alias(a) for n, a in zip(NAME, ABOVE)], F.col("conv_id").alias("parent_conv_id"), "n_children"
    )
    hot = F.col("n_children") > nodes.count() / HOT_PARENTS
    few = F.broadcast(parents.filter(hot).drop("n_children"))
    below = nodes.filter("depth > 0")
    return (
        below.join(few, ABOVE)
        .unionByName(below.join(few, ABOVE, "left_anti").join(parents.filter(~hot).drop("n_children"), ABOVE))
        .unionByName(nodes.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("bigint")))
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` may list all conv_ids; those without turns then count at the root.

    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs (members),
    n_children, n_leaves, saved_tokens (in the subtree, the bytes of each last text times its
    members but one) and ends_sha256 (the sorted list of members that end here).
    """
    root = [F.lit(0).cast("bigint").alias(n) for n in NAME]
    prefixes = materialize(_prefixes(turns), "prefixes")
    ends = prefixes.filter("ends").select("conv_id", *NAME)
    if conversations is not None:
        listed = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        ends = ends.unionByName(listed.join(ends, "conv_id", "left_anti").select("conv_id", *root))

    sequences = materialize(ends.groupBy(*NAME).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight")), "sequences")
    weighted = prefixes.join(sequences.select("conv_id", "weight"), "conv_id")
    # Each sequence also passes through the root, where it has no text yet.
    first = weighted.filter("depth = 1").withColumns({"depth": F.lit(0), "n_bytes": F.lit(0).cast("bigint"), "ends": F.lit(False)})
    empty = sequences.filter("name_a = 0 and name_b = 0").select(
        "conv_id", F.lit(0).alias("depth"), *NAME, *[F.lit(0).cast("bigint").alias(c) for c in (*ABOVE, "n_bytes", "rest")],
        F.lit(True).alias("ends"), "weight",
    )
    at_root = first.withColumns({c: F.lit(0).cast("bigint") for c in (*NAME, *ABOVE)})
    weighted = materialize(weighted.unionByName(at_root).unionByName(empty), "weighted-prefixes")

    nodes = materialize(
        weighted.groupBy(*NAME, *ABOVE, "depth", "n_bytes").agg(
            F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.bool_or(~F.col("ends")).alias("continued")
        ),
        "trie-nodes",
    )
    leaves = sequences.join(nodes.filter("continued"), NAME, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    owned = nodes.groupBy("conv_id").agg(F.sum("n_bytes").alias("owned"))
    facts = sequences.select("conv_id").join(leaves, "conv_id", "left").join(owned, "conv_id", "left").fillna(0)
    below = weighted.join(facts, "conv_id").groupBy(*NAME).agg(
        F.sum("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * F.col("rest") - F.least("rest", "owned")).alias("saved_tokens"),
    )
    children = nodes.filter("depth > 0").groupBy(*[F.col(a).alias(n) for n, a in zip(NAME, ABOVE)]).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(below, NAME).join(children, NAME, "left").join(_end_lists(ends), NAME, "left")
    trie = materialize(nodes.fillna({"n_children": 0, "ends_sha256": hashlib.sha256().hexdigest()}), "trie")
    whole = ["parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return _with_parents(trie).select("conv_id", F.col("depth").cast("bigint").alias("depth"), *whole, "ends_sha256")

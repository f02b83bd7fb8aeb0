"""A Merkle manifest of a dataset: one root that proves every document unchanged.

Each document is a leaf, each source a tree of its leaves in the order of doc_id, and the
roots of the sources are the leaves of a last tree. A node with up to ``WIDTH`` children is
the SHA-256 of their hexadecimal digests.

Parents keep a copy of their hash state before each child. To test a document, its leaf is
folded up to the root: every level resumes the state at the document's place, so only the
replacement and the siblings to its right are hashed, never those to its left.

Trees are cut into blocks of ``WIDTH ** levels`` neighbouring leaves. A task builds one block,
the blocks' tops are the leaves of the next, much smaller layer, and so on; then each block
learns the states on the way from its top to the root. No source has to fit into one task,
and only digests are shuffled.

Results for odd rows: a null field has its own mark, so it differs from an empty one; a null
source is a source of its own and comes first; a null doc_id comes first in its source; rows
that repeat a doc_id are leaves of their own, ordered by digest; an empty table has no root
and gives an empty result. Columns other than the fields are never read.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxetl.session import bounded_broadcast, materialize

WIDTH = 3
LEVELS = 7  # of one block

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Where a node hangs: for each level above it, the digests left and right of it.
PATH = "array<struct<before: binary, after: binary>>"


def leaf(**replaced: Column) -> Column:
    """The digest of a document's fields; ``replaced`` gives some of them other values."""
    parts = []
    for name in FIELDS:
        value = replaced.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with their tree, their place in it, and its size.

    Rows are range-partitioned by source and order, so a source may span many tasks. Their
    running number orders all of them; the first number of a source names its tree.
    """
    ordered = rows.repartitionByRange("source", *order).sortWithinPartitions("source", *order)
    numbered = materialize(ordered.withColumn("row", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("row", 33)
    stretches = numbered.groupBy("source", part.alias("part")).agg(F.min("row").alias("start"), F.count(F.lit(1)).alias("n"))
    source = Window.partitionBy("source")
    earlier = source.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(
        F.col("source").alias("of_source"),
        F.col("part").alias("of_part"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("start")).alias("shift"),
        F.min("start").over(source).alias("tree"),
        F.sum("n").over(source).alias("size"),
    )
    here = numbered["source"].eqNullSafe(F.col("of_source")) & (part == F.col("of_part"))
    placed = numbered.join(bounded_broadcast(stretches), here)
    return placed.select(*rows.columns, "tree", (F.col("row") + F.col("shift")).alias("place"), "size")


def _levels(size: int) -> int:
    """How many levels a tree of this size has above its leaves."""
    levels = 0
    while size > 1:
        size, levels = -(-size // WIDTH), levels + 1
    return levels


def _runs(nodes: list[bytes]) -> list[list[bytes]]:
    return [nodes[i : i + WIDTH] for i in range(0, len(nodes), WIDTH)]


def _grown(leaves: list[bytes], levels: int) -> list[list[bytes]]:
    """All levels of a block, from its leaves to its top."""
    grown = [leaves]
    for _ in range(levels):
        grown.append([hashlib.sha256(b"".join(run)).hexdigest().encode() for run in _runs(grown[-1])])
    return grown


def _leaves(block: pa.Table) -> list[bytes]:
    return [digest.encode() for digest in block["leaf"].to_pylist()]


def _top(levels: int, block: pa.Table) -> pa.Table:
    """The top of a block, as a leaf of the next layer."""
    block = block.sort_by("place")
    size, leaves = block["size"][0].as_py(), WIDTH**levels
    top = _grown(_leaves(block), min(levels, _levels(size)))[-1]
    return pa.table(
        {
            "tree": block["tree"][:1],
            "place": pa.array([block["place"][0].as_py() // leaves], pa.int64()),
            "size": pa.array([-(-size // leaves)], pa.int64()),
            "leaf": pa.array([top[0].decode()]),
        }
    )


def _blocks(rows: DataFrame, levels: int):
    return rows.withColumn("block", F.floor(F.col("place") / WIDTH**levels)).groupBy("tree", "block")


def _ways(levels: int, block: pa.Table, above: pa.Table) -> pa.Table:
    """The way from each leaf of a block to the root of its tree."""
    block = block.sort_by("place")
    leaves = _leaves(block)
    grown = _grown(leaves, min(levels, _levels(block["size"][0].as_py())))
    rest = above["path"][0].as_py()
    paths = []
    for i in range(len(leaves)):
        path, at = [], i
        for nodes in grown[:-1]:
            start = at - at % WIDTH
            path.append({"before": b"".join(nodes[start:at]), "after": b"".join(nodes[at + 1 : start + WIDTH])})
            at //= WIDTH
        paths.append(path + rest)
    kind = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))
    root = pa.array([above["root"][0].as_py()] * len(leaves))
    return pa.table({"tree": block["tree"], "place": block["place"], "path": pa.array(paths, kind), "root": root})


def _ways_up(leaves: DataFrame, levels: int) -> DataFrame:
    """tree, place, path and root of every leaf (tree, place, size, leaf)."""
    above = _ways_of_tops(leaves, levels).withColumnRenamed("place", "block")
    return _blocks(leaves, levels).cogroup(above.groupBy("tree", "block")).applyInArrow(
        lambda block, above: _ways(levels, block, above), f"tree bigint, place bigint, path {PATH}, root string"
    )


def _ways_of_tops(leaves: DataFrame, levels: int) -> DataFrame:
    """tree, place, path and root of the top of every block of leaves."""
    grown = _blocks(leaves, levels).applyInArrow(
        lambda block: _top(levels, block), "tree bigint, place bigint, size bigint, leaf string"
    )
    tops = materialize(grown, "block-tops")
    if not tops.filter("size > 1").limit(1).count():
        return tops.select("tree", "place", F.array().cast(PATH).alias("path"), F.col("leaf").alias("root"))
    return materialize(_ways_up(tops, levels), "ways-up")


class _Block:
    """A built block whose parents keep their hash states, hanging under a path to the root."""

    def __init__(self, leaves: list[bytes], levels: int, path: list[dict]):
        self.grown = _grown(leaves, levels)
        self.states = [[self._before_each(run) for run in _runs(nodes)] for nodes in self.grown[:-1]]
        self.path = [(hashlib.sha256(step["before"]), step["after"]) for step in path]
        self.path_siblings = b"".join(step["before"] + step["after"] for step in path)

    @staticmethod
    def _before_each(run: list[bytes]) -> list:
        """The parent's state before each child."""
        state, states = hashlib.sha256(), []
        for child in run:
            states.append(state.copy())
            state.update(child)
        return states

    def fold(self, at: int, replacement: bytes) -> str:
        """The root if the leaf at a place were ``replacement``."""
        node = replacement
        for nodes, states in zip(self.grown, self.states):
            parent, slot = divmod(at, WIDTH)
            node = self._resumed(states[parent][slot], node, b"".join(nodes[at + 1 : (parent + 1) * WIDTH]))
            at = parent
        for state, after in self.path:
            node = self._resumed(state, node, after)
        return node.decode()

    @staticmethod
    def _resumed(state, node: bytes, after: bytes) -> bytes:
        state = state.copy()
        state.update(node)
        state.update(after)
        return state.hexdigest().encode()

    def proof(self, at: int) -> str:
        """The digest of all siblings on the way up, left to right on each level."""
        siblings = []
        for nodes in self.grown[:-1]:
            start = at - at % WIDTH
            siblings += nodes[start:at] + nodes[at + 1 : start + WIDTH]
            at //= WIDTH
        return hashlib.sha256(b"".join(siblings) + self.path_siblings).hexdigest()


_RESULT = "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def _folded(levels: int, block: pa.Table, above: pa.Table) -> pa.Table:
    """The proofs of a block's documents, and the roots that their claims lead to."""
    block = block.sort_by("place")
    leaves, way = _leaves(block), above.to_pylist()[0]
    built = _Block(leaves, min(levels, _levels(block["size"][0].as_py())), way["path"])
    claims = block["claimed"].to_pylist()
    n = len(leaves)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "leaf": block["leaf"],
            "subroot": pa.array([way["subroot"]] * n),
            "root": pa.array([way["root"]] * n),
            "proof_sha256": pa.array([built.proof(i) for i in range(n)]),
            "folded_root": pa.array([built.fold(i, claim.encode()) for i, claim in enumerate(claims)]),
        }
    )


def verify(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Test documents against the manifest of the dataset.

    ``leaves`` has doc_id, source, the digest ``leaf`` that the manifest is built on, and
    ``claimed``, the digest of the document as it is now found (see ``leaf``).

    Returns doc_id, leaf, subroot (of the source), root (of the dataset), proof_sha256 (the
    digest of the siblings on the way to the root), folded_root (the root that the claimed
    document leads to) and verified, whether that is the root.
    """
    rows = leaves.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"), "leaf", "claimed")
    placed = materialize(_placed(rows, ["doc_id", "leaf"]), "placed-leaves")
    tops = _ways_of_tops(placed.select("tree", "place", "size", "leaf"), levels)

    # The roots of the sources, in their order, are the leaves of the last tree.
    # The roots of the sources, in their order, are the leaves of the last tree.
    subroots = tops.filter("place = 0").select(F.lit("").alias("source"), F.col("tree").alias("of"), F.col("root").alias("leaf"))
    last = materialize(_placed(subroots, ["of"]), "subroots")
    above = _ways_up(last.select("tree", "place", "size", "leaf"), levels).select("place", F.col("path").alias("path_above"), "root")
    roots = last.select("place", F.col("of").alias("tree"), F.col("leaf").alias("subroot")).join(above, "place").drop("place")
    ways = tops.drop("root").join(bounded_broadcast(roots), "tree").select(
        "tree", F.col("place").alias("block"), F.concat("path", "path_above").alias("path"), "subroot", "root"
    )
    folded = _blocks(placed, levels).cogroup(ways.groupBy("tree", "block")).applyInArrow(
        lambda block, way: _folded(levels, block, way), _RESULT
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def manifest(docs: DataFrame) -> DataFrame:
    """The manifest of the documents: their leaves, proofs and roots."""
    known = docs.select("doc_id", "source", leaf().alias("leaf")).withColumn("claimed", F.col("leaf"))
    return verify(known).drop("folded_root", "verified")

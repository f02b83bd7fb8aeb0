"""Near-duplicate documents by min-max hashing, with every link confirmed on full sets.

A document is the set of its distinct runs of a few words (lower case), its shingles. Under each random
permutation of all possible shingles both the smallest and the largest member are kept: two
documents agree on either with a probability equal to their Jaccard similarity, so half as
many permutations give a signature of the same length. Bands of five signature values are
bucket keys. At a similarity of 0.8 a pair misses all thirty buckets about seven times in a
million, and pairs that are less alike rarely share one.

Buckets are never expanded into all their pairs:

- documents with equal sets collapse into one class first;
- every bucket has a hub, the member with the most company over all buckets (in a group of
  edited copies that is the text they derive from), and each member is compared with it;
- only members that are still in different components are compared further, and only if the
  comparison with the hub leaves a link possible. It has told how many shingles each member
  lacks and adds, and in which of 256 cells of the hash range they lie; shingles that two
  members lack in different cells are apart, which bounds what the members can share. No
  link is lost by this;
- in crowded buckets these are still too many: versions of one long page can all be a little
  too far from it and further from each other. There the changes against the hub are listed.
  Whoever is linked to a member that the hub is not linked to must share nearly half of its
  own changes with it, and versions edited by different hands share few. Members without
  enough shared changes drop out, and the others are compared only where their rarest shared
  changes meet. This loses no link either;
- two members of one hub differ in exactly the changes that only one of them made. Each keeps
  the parity of its changes in 1,024 cells, and the cells in which two parities differ bound
  that number from below, so most pairs that are too far apart never reach their texts. Around
  hubs of more than 2,048 shingles only a part of the changes is counted, with a margin of six
  standard deviations.

Results for odd rows: a null or empty text has no shingles and links with nothing, not even
with other empty texts; a text with too few words is a set of its whole
word sequence; rows that repeat a doc_id
are one document; an empty table gives an empty result. Columns other than the id and the
text are never read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxetl.llm.selection import rows_of
from wxetl.llm.text import blocks, find_words, mix64
from wxetl.operators.spatial import connected_components
from wxetl.session import materialize

BANDS = 30
ROWS = 5

PERCENT = 80  # the similarity that links two documents, and that the bands are made for

# Buckets with more members than this are searched by changes against their hub.
CROWDED = 30

# Cells in which a document lacks shingles of its hub, and in which it adds its own.
LACKS = ["lacks0", "lacks1", "lacks2", "lacks3"]
ADDS = ["adds0", "adds1", "adds2", "adds3"]

# Parities of the number of changes in 1,024 cells, and the hub size up to which all changes count.
PARITIES = [f"parity{i}" for i in range(16)]
ALL_COUNTED = 2048

_PERMUTATIONS = BANDS * ROWS // 2
_rng = np.random.default_rng(77)
_FLIP = _rng.integers(0, 1 << 32, (_PERMUTATIONS, 1), dtype=np.uint32)
_SPREAD = _rng.integers(0, 1 << 31, (_PERMUTATIONS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_CODES = _rng.integers(0, 1 << 63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct runs of ``width`` words of each text, as 64-bit hashes."""
    for block in blocks(texts):
        words = find_words(block, lower=True)
        runs = _run_hashes(words.hashes, width)
        for a, b in zip(words.first[:-1], words.first[1:]):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            else:
                yield _run_hashes(words.hashes[a:b], b - a) if b > a else words.hashes[a:a]


def _run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` values."""
    n = max(len(hashes) - width + 1, 0)
    total = hashes[:n].copy()
    for i in range(1, width):
        total = mix64(total * np.uint64(0xD1B54A32D192ED03) + hashes[i : n + i])
    return total


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest and the largest member of a set under each permutation."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(_PERMUTATIONS, 0xFFFFFFFF, dtype=np.uint32)
    high = np.zeros(_PERMUTATIONS, dtype=np.uint32)
    step = (1 << 19) // _PERMUTATIONS
    for i in range(0, len(x), step):
        placed = (x[i : i + step] ^ _FLIP) * _SPREAD
        np.minimum(low, placed.min(axis=1), out=low)
        np.maximum(high, placed.max(axis=1), out=high)
    return np.concatenate([low, high])


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for shingles in shingle_sets(batch.column(1), width):
            sizes.append(len(shingles))
            digests.append((shingles.sum(dtype=np.uint64), mix64(shingles).sum(dtype=np.uint64)))
            signatures.append(signature(shingles))
        if not sizes:
            continue
        parts = np.asarray(signatures, dtype=np.uint64).reshape(-1, BANDS, ROWS)
        keys = mix64((parts * _BAND_CODES).sum(axis=2, dtype=np.uint64)).view(np.int64)
        digest = np.asarray(digests, dtype=np.uint64).view(np.int64)
        bands = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), pa.array(keys.ravel()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digest[:, 0]), pa.array(digest[:, 1]), bands],
            names=["doc_id", "n_shingles", "digest_a", "digest_b", "bands"],
        )


def _cells(shingles: np.ndarray) -> np.ndarray:
    """Which 256ths of the hash range hold a member of the set, as four 64-bit masks."""
    held = np.zeros(256, dtype=np.uint8)
    held[shingles >> np.uint64(56)] = 1
    return np.packbits(held, bitorder="little").view(np.int64)


def _compare(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, masks = [], []
        for x, y in zip(shingle_sets(batch.column(2), width), shingle_sets(batch.column(3), width)):
            shared = np.isin(x, y, assume_unique=True)
            both = int(shared.sum())
            sizes.append((both, len(x) + len(y) - both))
            lacking = y[~np.isin(y, x, assume_unique=True)]
            masks.append(np.concatenate([_cells(lacking), _cells(x[~shared])]))
        counts = np.asarray(sizes, dtype=np.int64).reshape(-1, 2)
        cells = np.asarray(masks, dtype=np.int64).reshape(-1, 8)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *map(pa.array, counts.T.copy()), *map(pa.array, cells.T.copy())],
            names=["id_a", "id_b", "common", "joint", *LACKS, *ADDS],
        )


def _halvings(n_hub: int) -> int:
    """How often the counted part of the changes is halved around a hub of this size."""
    return max((n_hub - 1) // ALL_COUNTED, 0).bit_length()


def parities(changes: np.ndarray, halvings: int) -> np.ndarray:
    """In which of 1,024 cells an odd number of the counted changes lies, as sixteen 64-bit masks."""
    counted = changes[changes & np.uint64((1 << halvings) - 1) == 0]
    odd = np.bincount((counted >> np.uint64(54)).astype(np.int64), minlength=1024) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _changes(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        changes, sizes, masks = [], [], []
        for x, y in zip(shingle_sets(batch.column(2), width), shingle_sets(batch.column(3), width)):
            changed = np.setxor1d(x, y, assume_unique=True)
            changes.append(changed.view(np.int64))
            sizes.append((len(x), len(y), _halvings(len(y))))
            masks.append(parities(changed, _halvings(len(y))))
        counts = np.asarray(sizes, dtype=np.int64).reshape(-1, 3)
        cells = np.asarray(masks, dtype=np.int64).reshape(-1, len(PARITIES))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                batch.column(1),
                *map(pa.array, counts.T.copy()),
                *map(pa.array, cells.T.copy()),
                pa.array(changes, pa.list_(pa.int64())),
            ],
            names=["doc_id", "hub", "n_shingles", "n_hub", "halvings", *PARITIES, "changes"],
        )


def _with_texts(pairs: DataFrame, texts: DataFrame, a: str, b: str) -> DataFrame:
    """The two ids of each pair and their texts."""
    text_a = texts.select(F.col("doc_id").alias(a), F.col("text").alias("text_a"))
    text_b = texts.select(F.col("doc_id").alias(b), F.col("text").alias("text_b"))
    return pairs.join(text_a, a).join(text_b, b).select(a, b, "text_a", "text_b")


def _measured(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The exact set sizes of each pair of documents, and where document a differs from b."""
    columns = ["id_a", "id_b", "common", "joint", *LACKS, *ADDS]
    return _with_texts(pairs, texts, "id_a", "id_b").mapInArrow(
        lambda batches: _compare(batches, width), ", ".join(f"{c} bigint" for c in columns)
    )


def near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Documents are linked when their sets of runs of ``width`` words have a Jaccard similarity
    of at least 80 per cent. A component is everything reachable over links; its smallest doc_id names it
    and is the one to keep.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = materialize(
        texts.mapInArrow(
            lambda batches: _sketch(batches, width), "doc_id bigint, n_shingles bigint, digest_a bigint, digest_b bigint, bands array<bigint>"
        ),
        "near-sketches",
    )
    same_set = ["n_shingles", "digest_a", "digest_b"]
    classes = sketches.filter("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("class_id"))
    distinct = sketches.join(classes, [*same_set]).filter("doc_id = class_id")
    members = distinct.select("doc_id", "n_shingles", F.explode("bands").alias("bucket")).distinct()
    crowds = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("crowd")).filter("crowd > 1")
    shared = materialize(members.join(crowds, "bucket"), "near-buckets")

    company = shared.groupBy("doc_id").agg(F.sum("crowd").alias("company"))
    candidates = materialize(
        texts.join(company.select("doc_id"), "doc_id").dropDuplicates(["doc_id"]), "near-texts"
    )
    hubs = shared.join(company, "doc_id").groupBy("bucket").agg(F.max_by("doc_id", "company").alias("hub"))
    placed = materialize(shared.join(hubs, "bucket").select("bucket", "crowd", "doc_id", "n_shingles", "hub"), "near-hubs")

    alike = F.col("common") * 100 >= F.col("joint") * PERCENT
    to_hub = placed.filter("doc_id <> hub").select(F.col("doc_id").alias("id_a"), F.col("hub").alias("id_b")).distinct()
    measured = materialize(_measured(to_hub, candidates, width), "near-measured")
    links = measured.filter(alike).select("id_a", "id_b")
    labels = connected_components(company.select(F.col("doc_id").alias("id")), links)

    around = materialize(_around_hubs(placed, measured, labels), "near-around")
    crowd = _crowd_members(around, company)
    rest = _open_pairs(around.filter(F.col("crowd") <= CROWDED), crowd).union(_crowd_pairs(crowd, candidates, width))
    more = materialize(_measured(rest.distinct(), candidates, width).filter(alike).select("id_a", "id_b"), "near-more")
    if more.limit(1).count():
        labels = _joined_components(labels, more)

    named = classes.join(labels.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        *same_set, F.coalesce("label", "class_id").alias("component_id")
    )
    return (
        sketches.select("doc_id", *same_set)
        .join(named, same_set, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _joined_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The labels after more links: only the components that these touch are joined anew."""
    ends = [labels.select(F.col("id").alias(f"id_{e}"), F.col("label").alias(f"label_{e}")) for e in "ab"]
    between = materialize(
        links.join(ends[0], "id_a").join(ends[1], "id_b").select(F.col("label_a").alias("id_a"), F.col("label_b").alias("id_b")).distinct(),
        "near-joined",
    )
    touched = between.select(F.col("id_a").alias("id")).union(between.select("id_b")).distinct()
    renamed = connected_components(touched, between).select(F.col("id").alias("label"), F.col("label").alias("joined"))
    return labels.join(renamed, "label", "left").select("id", F.coalesce("joined", "label").alias("label"))


def _most_common() -> Column:
    """An upper bound of the shingles that two members ``a`` and ``b`` of one hub share."""

    def cells(of: Callable[[str], Column], names: list[str]) -> Column:
        return reduce(add, [F.bit_count(of(c)) for c in names])

    lacked = cells(lambda c: F.col(f"a.{c}").bitwiseOR(F.col(f"b.{c}")), LACKS)
    only_a = cells(lambda c: F.col(f"a.{c}").bitwiseAND(F.bitwise_not(F.col(f"b.{c}"))), ADDS)
    only_b = cells(lambda c: F.col(f"b.{c}").bitwiseAND(F.bitwise_not(F.col(f"a.{c}"))), ADDS)
    return F.col("a.n_hub") - lacked + F.least(F.col("a.added") - only_a, F.col("b.added") - only_b)


def _possible() -> Column:
    """Whether members ``a`` and ``b`` of one hub may be linked and are not yet connected."""
    both = F.col("a.n_shingles") + F.col("b.n_shingles")
    return (F.col("a.label") != F.col("b.label")) & (_most_common() * (100 + PERCENT) >= both * PERCENT)


def _around_hubs(placed: DataFrame, measured: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of each bucket with their place around its hub."""
    reach = 1 - PERCENT / 100
    to_hub = measured.withColumnsRenamed({"id_a": "doc_id", "id_b": "hub"})
    rows = placed.join(to_hub, ["doc_id", "hub"]).join(labels.withColumnRenamed("id", "doc_id"), "doc_id")
    hub_label = labels.select(F.col("id").alias("hub"), F.col("label").alias("hub_label"))
    return (
        rows.join(hub_label, "hub")
        .withColumn("ring", F.floor((1 - F.col("common") / F.col("joint")) / reach + 1e-9))
        .withColumn("n_hub", F.col("joint") - F.col("n_shingles") + F.col("common"))
        .withColumn("added", F.col("n_shingles") - F.col("common"))
    )


def _open_pairs(rows: DataFrame, crowd: DataFrame) -> DataFrame:
    """Pairs of one bucket that may still be linked although their components differ."""
    # What meets in the crowd of one hub is compared there, whatever small buckets it shares.
    crowds = crowd.groupBy("doc_id").agg(F.collect_set("hub").alias("crowds"))
    rows = rows.join(crowds, "doc_id", "left").withColumn("crowds", F.coalesce("crowds", F.array().cast("array<bigint>")))
    # Distances obey the triangle inequality, so only neighbouring rings around the hub meet.
    near_rings = F.explode(F.array(F.col("ring") - 1, F.col("ring"), F.col("ring") + 1))
    a = rows.filter("label <> hub_label").withColumn("ring", near_rings).alias("a")
    b = rows.alias("b")
    met = (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.ring") == F.col("b.ring"))
    met &= ~F.arrays_overlap("a.crowds", "b.crowds")
    return a.join(b, met & _possible()).select(
        F.least("a.doc_id", "b.doc_id").alias("id_a"), F.greatest("a.doc_id", "b.doc_id").alias("id_b")
    )


def _crowd_members(around: DataFrame, company: DataFrame) -> DataFrame:
    """The members of crowded buckets that are not one component, with the hub of their crowd.

    The buckets of one crowd have several hubs, mostly members of the one with the most
    company. All members of such a bucket are put down to that hub.
    """
    crowded = around.filter(F.col("crowd") > CROWDED)
    unsettled = crowded.filter("label <> hub_label").select("hub").distinct()
    members = materialize(crowded.join(unsettled, "hub", "left_semi").select("doc_id", "hub", "label").distinct(), "near-crowd")
    ranked = members.select("hub").distinct().join(company.withColumnRenamed("doc_id", "hub"), "hub")
    known = members.join(ranked, "hub").select(F.col("doc_id").alias("hub"), F.struct("company", "hub").alias("above"))
    above = known.groupBy("hub").agg(F.max("above").alias("above")).join(ranked, "hub")
    main = above.filter(F.col("above") > F.struct("company", "hub")).select("hub", F.col("above.hub").alias("main"))
    return members.join(main, "hub", "left").select("doc_id", F.coalesce("main", "hub").alias("hub"), "label").distinct()


def _near_enough() -> Column:
    """Whether members ``a`` and ``b`` of one hub may be linked, by the parities of their changes."""
    apart = reduce(add, [F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in PARITIES])
    both = F.col("a.n_shingles") + F.col("b.n_shingles")
    allowed = both * (100 - PERCENT) / (100 + PERCENT) / F.pow(F.lit(2.0), F.col("a.halvings"))
    margin = F.when(F.col("a.halvings") > 0, 6 * F.sqrt(allowed)).otherwise(1e-6)
    return apart <= allowed + margin


def _crowd_pairs(crowd: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Pairs of members of one hub that share enough changes to be linked.

    Let b be linked to a, and the hub not be linked to a. Then a is farther from the hub than
    from b, so b must have made more than ``needed`` of its changes together with a.
    """
    numbers = ["doc_id", "hub", "n_shingles", "n_hub", "halvings", *PARITIES]
    schema = ", ".join(f"{c} bigint" for c in numbers) + ", changes array<bigint>"
    listed = _with_texts(crowd.select("doc_id", "hub"), texts, "doc_id", "hub").mapInArrow(lambda batches: _changes(batches, width), schema)
    both, changed = F.col("n_shingles") + F.col("n_hub"), F.size("changes")
    listed = materialize(listed.withColumn("open", (both - changed) * 100 < (both + changed) * PERCENT), "near-changes")
    needed = changed * (100 + PERCENT) + (F.col("n_hub") - F.col("n_shingles")) * (100 - PERCENT)
    members = listed.join(crowd, ["doc_id", "hub"]).withColumn("needed", F.floor(needed / (2 * (100 + PERCENT))))
    made = members.select("hub", "doc_id", "label", "open", F.explode("changes").alias("change"))
    # Changes made by one component only tell nothing.
    common = made.groupBy("hub", "change").agg(
        F.count(F.lit(1)).alias("makers"), F.min("label").alias("least"), F.max("label").alias("most"), F.bool_or("open").alias("opened")
    )
    shared = made.join(common.filter("opened and least <> most"), ["hub", "change"])
    # A member's shared changes stay in one row, the rarest first, until members meet.
    rarest = shared.groupBy("hub", "doc_id").agg(F.sort_array(F.collect_list(F.struct("makers", "change"))).alias("shared"))
    placed = materialize(members.drop("changes").join(rarest, ["hub", "doc_id"]), "near-shared-changes")
    # Of its shared changes a member can miss all but ``needed``, so one of the others must
    # meet. If the hub is linked to neither of two members, that holds for both of them.
    ranked = placed.select("*", F.posexplode("shared.change").alias("rank", "change"))
    ranked = ranked.withColumn("first", F.col("rank") < F.size("shared") - F.col("needed")).drop("shared")
    a, b = ranked.filter("open").alias("a"), ranked.filter("first").alias("b")
    met = (F.col("a.hub") == F.col("b.hub")) & (F.col("a.change") == F.col("b.change")) & (F.col("a.label") != F.col("b.label"))
    met &= (F.col("a.first") | ~F.col("b.open")) & _near_enough()
    to_hub = listed.filter("not open and doc_id <> hub").select(F.col("doc_id").alias("id_a"), F.col("hub").alias("id_b"))
    return a.join(b, met).select(
        F.least("a.doc_id", "b.doc_id").alias("id_a"), F.greatest("a.doc_id", "b.doc_id").alias("id_b")
    ).union(to_hub)


def drop_near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """The first document of each group of near-duplicates, with all its columns."""
    return rows_of(docs, near_duplicates(docs, width).filter("kept"))

"""Finding passages that occur more than once, without comparing every window of a corpus.

The search has the same four steps whether a passage is counted in bytes or in words:

1. every text names the anchors of its windows, and anchors that occur once are dropped:
   no window with such an anchor can repeat;
2. the stretches of text around the other anchors are cut out. Stretches with the same
   content are merged while they are shuffled, so a passage that a third of all documents
   share is searched once;
3. stretches with the same anchor meet in one shard, where an index finds the windows that
   they share. The number of shards follows the number of stretches;
4. the repeated windows are carried back to every document that holds them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxetl.llm.anchors import Runs, anchor_runs, gram_hashes
from wxetl.llm.text import Block, Words, blocks, byte_hashes, find_words, squeezed, unpacked
from wxetl.session import materialize

# What an index reports: windows ``low`` to ``high`` of a stretch (both included) occur
# elsewhere, and ``first_doc`` is the smallest id of a document that holds them.
FOUND = "stretch bigint, low int, high int, first_doc bigint"

# An anchor can stay the same over a long periodic text; its run is then cut up.
LONGEST_RUN = 512


@dataclass(frozen=True)
class Measure:
    """How passages are counted: in words or in bytes."""

    window: int
    gram: int
    in_words: bool

    def runs(self, block: Block) -> tuple[Runs, Words | None]:
        if self.in_words:
            words = find_words(block)
            return anchor_runs(gram_hashes(words.hashes, self.gram), words.first, self.gram, self.window), words
        return anchor_runs(byte_hashes(block.data, self.gram), block.starts, self.gram, self.window), None


def _anchors(measure: Measure) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(1)):
                runs, _ = measure.runs(block)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(runs.anchor.view(np.int64)),
                        pa.array(ids[runs.text + block.first], pa.int64()),
                        pa.array(1 + runs.periodic.astype(np.int64)),
                    ],
                    names=["anchor", "doc_id", "times"],
                )

    return run


def _stretches(measure: Measure) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            wanted = batch.column(2)
            for block in blocks(unpacked(batch.column(1))):
                runs, words = measure.runs(block)
                anchors = runs.anchor.view(np.int64)
                bounds = np.searchsorted(runs.text, np.arange(len(block) + 1))
                chosen = np.zeros(len(anchors), dtype=bool)
                for i in range(len(block)):
                    own = slice(bounds[i], bounds[i + 1])
                    chosen[own] = np.isin(anchors[own], wanted[block.first + i].values.to_numpy())
                raw = block.data.tobytes()
                first = words.first if words else block.starts
                rows = []
                for r in np.flatnonzero(chosen):
                    text = runs.text[r]
                    for skip in range(0, runs.windows[r], LONGEST_RUN):
                        n = min(LONGEST_RUN, runs.windows[r] - skip)
                        a = runs.start[r] + skip
                        b = a + n - 1 + measure.window
                        content = raw[words.starts[a] : words.ends[b - 1]] if words else raw[a:b]
                        rows.append((ids[text + block.first], a - first[text], anchors[r], content))
                columns = list(zip(*rows)) or [[], [], [], []]
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["doc_id", "start", "anchor", "content"]
                )

    return run


def repeated_windows(
    texts: DataFrame, measure: Measure, index: Callable[[pa.Table], pa.Table], per_shard: int
) -> DataFrame:
    """doc_id, low, high and first_doc: the windows of each document that occur elsewhere.

    ``texts`` has doc_id and text. ``index`` gets the distinct stretches of one shard
    (stretch, content, first_doc, times) and reports what they share, as FOUND says.
    """
    anchors = texts.mapInArrow(_anchors(measure), "anchor bigint, doc_id bigint, times bigint")
    repeated = anchors.groupBy("anchor").agg(F.sum("times").alias("times")).filter("times > 1").select("anchor")
    wanted = anchors.select("anchor", "doc_id").join(repeated, "anchor").groupBy("doc_id").agg(
        F.collect_set("anchor").alias("anchors")
    )
    stretches = materialize(
        squeezed(texts)
        .join(wanted, "doc_id")
        .select("doc_id", "packed", "anchors")
        .mapInArrow(_stretches(measure), "doc_id bigint, start bigint, anchor bigint, content binary"),
        "passage-stretches",
    ).withColumn("stretch", F.xxhash64("anchor", "content"))
    shards = max(1, stretches.count() // per_shard)
    distinct = stretches.groupBy("stretch", "anchor", "content").agg(
        F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("times")
    )
    found = (
        distinct.select(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"), "stretch", "content", "first_doc", "times")
        .groupBy("shard")
        .applyInArrow(index, FOUND)
    )
    return (
        stretches.select("doc_id", "start", "stretch")
        .join(found, "stretch")
        .select("doc_id", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"), "first_doc")
    )


def with_spans(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """doc_id, packed and spans: every text, compressed, with the list of its repeated windows,
    which its own length bounds."""
    spans = windows.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    return squeezed(texts).join(spans, "doc_id", "left").select("doc_id", "packed", "spans")


def covered(n: int, spans: pa.Scalar, window: int) -> np.ndarray:
    """Which of ``n`` units lie in one of the windows of a list of spans."""
    change = np.zeros(n + 1, dtype=np.int64)
    if spans.is_valid:
        rows = spans.values
        np.add.at(change, rows.field("low").to_numpy(), 1)
        np.add.at(change, rows.field("high").to_numpy() + window, -1)
    return np.cumsum(change[:-1]) > 0

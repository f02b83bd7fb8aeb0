"""Removing repeated byte strings with a logarithmic family of suffix arrays.

A byte goes when a string of ``window`` bytes around it also starts anywhere else, in the
same document or another. Candidate stretches reach a shard in batches. Each batch gets a
suffix array, is scanned side by side with the arrays of the levels that exist, and then
becomes a level itself; two levels of the same size are merged into one of twice the size.
A suffix is thus sorted once and merged a logarithmic number of times.

Only equality of the first ``window`` bytes matters here, so suffixes are ordered by a
64-bit fingerprint of these bytes and not by the bytes themselves.

Results for odd rows: a null text is empty; texts shorter than a window keep all bytes;
copies of a text remove each other entirely; rows that repeat a doc_id must repeat its text;
an empty table gives an empty result. Columns other than the id and the text are never read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxetl.llm.passages import Measure, covered, repeated_windows, with_spans
from wxetl.llm.text import byte_hashes, unpacked

BATCH_BYTES = 1 << 19


class SuffixLevels:
    """Sorted suffix arrays in levels of doubling size.

    ``repeated`` tells for every suffix added so far whether its first bytes occur twice.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        self.repeated = np.zeros(0, dtype=bool)

    def add(self, prints: np.ndarray, known: np.ndarray) -> None:
        """Add a batch of suffixes. ``known`` marks those that are known to be repeated."""
        base = len(self.repeated)
        self.repeated = np.concatenate([self.repeated, known])
        order = np.argsort(prints)
        prints, places = prints[order], order + base
        same = np.flatnonzero(prints[1:] == prints[:-1])
        self.repeated[places[same]] = self.repeated[places[same + 1]] = True
        for _, old_prints, old_places in self.levels:
            at = np.searchsorted(old_prints, prints)
            at[at == len(old_prints)] = 0
            match = np.flatnonzero(old_prints[at] == prints)
            # Equal suffixes inside a level have marked each other before.
            self.repeated[places[match]] = self.repeated[old_places[at[match]]] = True
        rank = 0
        while self.levels and self.levels[-1][0] == rank:
            _, old_prints, old_places = self.levels.pop()
            at = np.searchsorted(old_prints, prints) + np.arange(len(prints))
            prints = self._merge(old_prints, prints, at)
            places = self._merge(old_places, places, at)
            rank += 1
        self.levels.append((rank, prints, places))

    @staticmethod
    def _merge(old: np.ndarray, new: np.ndarray, at: np.ndarray) -> np.ndarray:
        merged = np.empty(len(old) + len(new), dtype=old.dtype)
        rest = np.ones(len(merged), dtype=bool)
        rest[at] = False
        merged[at], merged[rest] = new, old
        return merged


def _index(window: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        contents = table["content"].combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(contents.buffers()[1], dtype=np.int64)[contents.offset :][: len(contents) + 1]
        data = np.frombuffer(contents.buffers()[2], dtype=np.uint8)
        copies = table["times"].to_numpy() > 1
        family = SuffixLevels()
        owners, columns = [], []
        i = 0
        while i < len(contents):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BATCH_BYTES, side="right")) - 1)
            prints = byte_hashes(data[offsets[i] : offsets[j]], window)
            sizes = np.diff(offsets[i : j + 1]) - window + 1
            owner = np.repeat(np.arange(i, j), sizes)
            column = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            family.add(prints[offsets[owner] - offsets[i] + column], copies[owner])
            owners.append(owner)
            columns.append(column)
            i = j
        owner, column = np.concatenate(owners), np.concatenate(columns)
        hit = np.flatnonzero(family.repeated)
        fresh = np.ones(len(hit), dtype=bool)
        fresh[1:] = (np.diff(hit) != 1) | (np.diff(owner[hit]) != 0)
        begin = np.flatnonzero(fresh)
        end = np.append(begin[1:], len(hit)) - 1 if len(hit) else begin
        rows = owner[hit[begin]]
        return pa.table(
            {
                "stretch": table["stretch"].combine_chunks().take(pa.array(rows)),
                "low": pa.array(column[hit[begin]], pa.int32()),
                "high": pa.array(column[hit[end]], pa.int32()),
                "first_doc": table["first_doc"].combine_chunks().take(pa.array(rows)),
            }
        )

    return run


def _cut(window: int, with_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch.column(0), unpacked(batch.column(1)), batch.column(2)):
                raw = np.frombuffer(text.as_buffer(), dtype=np.uint8) if text.as_buffer() else np.zeros(0, dtype=np.uint8)
                gone = covered(len(raw), spans, window)
                kept = raw[~gone].tobytes()
                edges = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append(
                    {
                        "doc_id": doc_id.as_py(),
                        "n_bytes": len(raw),
                        "n_removed": int(gone.sum()),
                        "n_spans": edges,
                        "kept_sha256": hashlib.sha256(kept).hexdigest(),
                    }
                    | ({"kept": kept} if with_text else {})
                )
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return run


def remove_repeated_bytes(
    docs: DataFrame, window: int = 200, per_shard: int = 20_000, with_text: bool = False
) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every document.

    ``with_text`` adds ``kept``, the remaining bytes; a cut can fall inside a character.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    measure = Measure(window=window, gram=max(1, window // 4), in_words=False)
    found = repeated_windows(texts, measure, _index(window), per_shard)
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    return with_spans(texts, found).mapInArrow(_cut(window, with_text), schema + ", kept binary" * with_text)

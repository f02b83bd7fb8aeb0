"""Removing passages that an earlier document already holds, with an FM-index per shard.

A word goes when a window of ``window`` consecutive words around it also occurs in a document
with a smaller doc_id. Each shard indexes its distinct stretches of text, then streams them
through the index: backward search over the wavelet levels gives the suffixes that begin
with each window, and the smallest doc_id among those is the first document that holds it.

Results for odd rows: a null text has no words; texts with fewer words than a window keep
them all; rows that repeat a doc_id must repeat its text and are never each other's earlier
document; an empty table gives an empty result. Columns other than the id and the text are
never read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxetl.llm.fm_index import FMIndex
from wxetl.llm.passages import Measure, covered, repeated_windows, with_spans
from wxetl.llm.text import blocks, find_words, unpacked

SIDE_BY_SIDE = 1 << 16


def _first_documents(index: FMIndex, docs: np.ndarray, symbols: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """The smallest document of any suffix that begins like the window at each start."""
    by_suffix = np.append(docs[index.suffixes], np.iinfo(np.int64).max)
    first = np.empty(len(starts), dtype=np.int64)
    for i in range(0, len(starts), SIDE_BY_SIDE):
        some = starts[i : i + SIDE_BY_SIDE]
        low, high = index.search(symbols[some[:, None] + np.arange(window)])
        # Windows are equally long, so their intervals are equal or apart.
        low, back = np.unique(low, return_inverse=True)
        bounds = np.column_stack([low, np.unique(high)]).ravel()
        first[i : i + SIDE_BY_SIDE] = np.minimum.reduceat(by_suffix, bounds)[::2][back]
    return first


def _index(window: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        contents = table["content"].combine_chunks().cast(pa.string())
        block = next(blocks(contents, 1 << 62))
        words = find_words(block)
        sizes = np.diff(words.first)
        _, codes = np.unique(words.hashes, return_inverse=True)
        # Symbol 0 stands behind every stretch, so no window runs into the next one.
        owner = np.repeat(np.arange(len(block)), sizes)
        symbols = np.zeros(len(codes) + len(block), dtype=np.int64)
        symbols[np.arange(len(codes)) + owner] = codes + 1
        docs = np.repeat(table["first_doc"].to_numpy(), sizes + 1)
        windows = sizes - window + 1
        row = np.repeat(np.arange(len(block)), windows)
        column = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        first = _first_documents(FMIndex(symbols, window), docs, symbols, words.first[row] + row + column, window)
        fresh = np.ones(len(row), dtype=bool)
        fresh[1:] = (np.diff(row) != 0) | (np.diff(first) != 0)
        begin = np.flatnonzero(fresh)
        end = np.append(begin[1:], len(row)) - 1
        # A stretch that one document holds once, and no other before it, removes nothing.
        useful = (first[begin] < table["first_doc"].to_numpy()[row[begin]]) | (table["times"].to_numpy()[row[begin]] > 1)
        begin, end = begin[useful], end[useful]
        return pa.table(
            {
                "stretch": table["stretch"].combine_chunks().take(pa.array(row[begin])),
                "low": pa.array(column[begin], pa.int32()),
                "high": pa.array(column[end], pa.int32()),
                "first_doc": pa.array(first[begin], pa.int64()),
            }
        )

    return run


def _cut(window: int, with_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            spans = batch.column(2)
            for block in blocks(unpacked(batch.column(1))):
                words = find_words(block)
                raw = block.data.tobytes()
                for i in range(len(block)):
                    a, b = words.first[i], words.first[i + 1]
                    gone = covered(b - a, spans[block.first + i], window)
                    stay = a + np.flatnonzero(~gone)
                    kept = b" ".join([raw[s:e] for s, e in zip(words.starts[stay].tolist(), words.ends[stay].tolist())])
                    rows.append(
                        {
                            "doc_id": batch.column(0)[block.first + i].as_py(),
                            "n_words": int(b - a),
                            "n_removed": int(gone.sum()),
                            "kept_sha256": hashlib.sha256(kept).hexdigest(),
                        }
                        | ({"kept": kept.decode("utf-8")} if with_text else {})
                    )
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return run


def remove_earlier_passages(
    docs: DataFrame, window: int = 13, per_shard: int = 50_000, with_text: bool = False
) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256 of every document; ``with_text`` adds
    ``kept``, the remaining words with one space between them."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    measure = Measure(window=window, gram=max(1, (window + 2) // 3), in_words=True)
    found = repeated_windows(texts, measure, _index(window), per_shard).filter("first_doc < doc_id")
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    return with_spans(texts, found).mapInArrow(_cut(window, with_text), schema + ", kept string" * with_text)

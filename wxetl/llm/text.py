"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Words are separated by ASCII white space, so they can be found byte by byte without
decoding. Each word gets a 64-bit hash; equal words have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]

_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            row = np.full(size, base, dtype=np.uint64)
            row[0] = 1
            _powers[name] = np.cumprod(row, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Some whole texts that follow each other: their bytes, and where each one starts."""

    first: int
    data: np.ndarray
    starts: np.ndarray  # one more than there are texts

    def __len__(self) -> int:
        return len(self.starts) - 1


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks of about ``block_bytes``; null counts as empty.

    A longer text is a block of its own, so the memory needed follows the longest text and
    not the number of rows in a batch.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if n == 0:
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + block_bytes, side="right")) - 1)
        yield Block(i, raw[at[i] : at[j]], at[i : j + 1] - at[i])
        i = j


@dataclass
class Words:
    """The words of a block: byte positions, hashes, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one more than there are texts


def find_words(block: Block, lower: bool = False, cuts: np.ndarray | None = None) -> Words:
    """All words of a block.

    ``lower`` ignores the case of A-Z in the hashes. ``cuts`` marks bytes that begin a new
    word although no white space stands before them.
    """
    data, n = block.data, len(block.data)
    space = _SPACE[data]
    after_gap = np.ones(n + 1, dtype=bool)
    after_gap[1:] = space
    after_gap[block.starts] = True
    if cuts is not None:
        after_gap[:-1] |= cuts
    letter = ~space
    starts = np.flatnonzero(letter & after_gap[:-1])
    before_gap = np.ones(n + 1, dtype=bool)
    before_gap[:-1] = space
    before_gap[block.starts] = True
    if cuts is not None:
        before_gap[:-1] |= cuts
    ends = np.flatnonzero(letter & before_gap[1:]) + 1
    up, down = powers(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * up[:n], out=total[1:])
    hashes = mix64((total[ends] - total[starts]) * down[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, block.starts))


def byte_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` bytes."""
    if len(data) < n:
        return np.zeros(0, dtype=np.uint64)
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:-1], out=total[1:])
    return mix64((total[n:] - total[:-n]) * down[: len(data) - n + 1])


def _squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        packed = [compress((text.as_py() or "").encode("utf-8")) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["doc_id", "packed"])


def squeezed(texts: DataFrame) -> DataFrame:
    """doc_id and text with each text compressed, for joins that must move whole texts."""
    return texts.select("doc_id", "text").mapInArrow(_squeeze, "doc_id bigint, packed binary")


def unpacked(packed: pa.Array) -> pa.Array:
    """The texts of a column that ``squeezed`` made."""
    expand = zstandard.ZstdDecompressor().decompress
    return pa.array([expand(p.as_buffer()) for p in packed], pa.large_binary()).cast(pa.large_string())

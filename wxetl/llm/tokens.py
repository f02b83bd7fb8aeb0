"""Token ids of whole texts, encoding each distinct piece of text only once.

The tokenizer drops white space and never merges a letter with a neighbouring mark, so a
text can be cut at both without changing its ids. Corpora repeat their words: a task meets
about one new piece in twenty, and looks the others up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from wxetl.llm.text import Block, blocks, find_words

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
# ASCII marks that are always cut off from letters. An apostrophe may belong to a
# contraction and a bar to a special token, so pieces keep both.
_MARK = np.zeros(256, dtype=bool)
_MARK[33:127] = True
_MARK[48:58] = _MARK[65:91] = _MARK[97:123] = False
_MARK[[ord("'"), ord("|")]] = False

REMEMBERED_IDS = 8_000_000


def _cuts(data: np.ndarray) -> np.ndarray:
    letter, mark = _LETTER[data], _MARK[data]
    cuts = np.zeros(len(data), dtype=bool)
    cuts[1:] = (letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])
    return cuts


class PieceEncoder:
    """Encodes texts with a tokenizer file, remembering the ids of the pieces it has met."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.first = np.zeros(0, dtype=np.int64)
        self.length = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        length = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        ids = np.fromiter((i for piece in found for i in piece), dtype=np.uint32, count=int(length.sum()))
        first = len(self.ids) + np.cumsum(length) - length
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.known = np.insert(self.known, at, hashes[order])
        self.first = np.insert(self.first, at, first[order])
        self.length = np.insert(self.length, at, length[order])
        self.ids = np.concatenate([self.ids, ids])

    def _encode_block(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block in a row, and where each text's ids start."""
        words = find_words(block, cuts=_cuts(block.data))
        codes, distinct = pd.factorize(words.hashes)
        if len(self.ids) > REMEMBERED_IDS:
            self._forget()
        if len(distinct):
            at = np.searchsorted(self.known, distinct)
            new = np.ones(len(distinct), dtype=bool)
            inside = at < len(self.known)
            new[inside] = self.known[at[inside]] != distinct[inside]
            if new.any():
                where = np.zeros(len(distinct), dtype=np.int64)
                where[codes[::-1]] = np.arange(len(codes))[::-1]
                raw = block.data.tobytes()
                spans = where[new]
                self._learn(
                    distinct[new],
                    [raw[a:b].decode("utf-8") for a, b in zip(words.starts[spans], words.ends[spans])],
                )
        slots = np.searchsorted(self.known, distinct)[codes]
        length = self.length[slots]
        ends = np.zeros(len(length) + 1, dtype=np.int64)
        np.cumsum(length, out=ends[1:])
        ids = self.ids[np.repeat(self.first[slots] - ends[:-1], length) + np.arange(ends[-1])]
        return ids, ends[words.first]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null or empty text has none."""
        for block in blocks(texts):
            ids, starts = self._encode_block(block)
            for a, b in zip(starts[:-1], starts[1:]):
                yield ids[a:b]


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file; each Python worker loads a file once."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]

"""Packing documents into training sequences by the sum-of-squares rule.

Documents arrive one after the other. Whole sequences are cut off a long document first;
what is left goes, uncut, into the open sequence (or a new one) for which the sum of the
squared numbers of open sequences at each fill level grows least. Levels thus stay evenly
used, and later documents nearly always find one that they fill exactly. The numbers are
kept in an array with one entry for each level. Rows that repeat a document, as a mix of
sources does, go into different sequences while others are open.

Each task packs the documents that it reads. At its end the sequences that are still open
are topped up from each other, and the last rest is cut into sequences whose lengths are
powers of two, which need no padding. So no sequence is padded, and only a few documents of
each task are cut that would have fitted.

Results for odd rows: a null or empty text still gives its end-of-document id; rows that
repeat a doc_id are packed one by one; an empty table gives an empty result. Columns other
than the id and the text are never read.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wxetl.llm.tokens import encoder

PIECE_COLUMNS = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, `offset` bigint"
)


class Piece:
    """Some ids of one document that lie together in a sequence."""

    __slots__ = ("doc_id", "start", "ids", "doc_tokens")

    def __init__(self, doc_id: int | None, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        self.doc_id, self.start, self.ids, self.doc_tokens = doc_id, start, ids, doc_tokens

    def cut(self, n: int) -> tuple[Piece, Piece]:
        """The first ``n`` ids and the others."""
        return (
            Piece(self.doc_id, self.start, self.ids[:n], self.doc_tokens),
            Piece(self.doc_id, self.start + n, self.ids[n:], self.doc_tokens),
        )


def holds(sequence: list[Piece], doc_id: int | None) -> bool:
    return any(p.doc_id == doc_id for p in sequence)


class Packer:
    """Sum-of-squares packing into sequences of ``room`` ids."""

    def __init__(self, room: int) -> None:
        self.room = room
        self.level = np.zeros(room + 1, dtype=np.int64)  # open sequences by fill level
        self.open: dict[int, list[list[Piece]]] = {}

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place a document; yields the sequences that it completes."""
        whole = len(ids) - len(ids) % self.room
        for at in range(0, whole, self.room):
            yield [Piece(doc_id, at, ids[at : at + self.room], len(ids))]
        size = len(ids) - whole
        if size == 0:
            return
        # A copy, as the ids of a whole batch would otherwise stay in memory with it.
        piece = Piece(doc_id, whole, ids[whole:].copy(), len(ids))
        level = self._best_level(size)
        waiting = self.open[level] if level else []
        at = next((i for i in range(len(waiting) - 1, -1, -1) if not holds(waiting[i], doc_id)), None)
        if at is None:
            level, sequence = 0, []
        else:
            sequence = waiting.pop(at)
        sequence.append(piece)
        self.level[level] -= level > 0
        if level + size == self.room:
            yield sequence
        else:
            self.level[level + size] += 1
            self.open.setdefault(level + size, []).append(sequence)

    def _best_level(self, size: int) -> int:
        """The level from which a piece moves a sequence at the least sum of squares."""
        last = self.room - size
        after = self.level[size : self.room + 1]  # a full sequence leaves the count, at no cost
        growth = 2 * (after - self.level[: last + 1]) + 2
        growth[last] = 1 - 2 * self.level[last]
        growth[0] = 2 * self.level[size] + 1 if last else 0
        growth[1:][self.level[1 : last + 1] == 0] = np.iinfo(np.int64).max
        return int(np.argmin(growth))

    def finish(self) -> Iterator[list[Piece]]:
        """Top up the open sequences from the emptiest ones, and close the rest unpadded."""
        waiting = [s for level in sorted(self.open) for s in self.open[level]]
        loose: list[Piece] = []
        low = 0
        while low < len(waiting):
            sequence = waiting.pop()
            gap = self.room - sum(len(p.ids) for p in sequence)
            while gap and (loose or low < len(waiting)):
                if not loose:
                    loose = waiting[low]
                    low += 1
                others = [i for i, p in enumerate(loose) if not holds(sequence, p.doc_id)]
                if not others and low < len(waiting):
                    loose += waiting[low]
                    low += 1
                    continue
                piece = loose.pop(others[-1] if others else -1)
                if len(piece.ids) > gap:
                    piece, rest = piece.cut(gap)
                    loose.append(rest)
                sequence.append(piece)
                gap -= len(piece.ids)
            if gap:
                loose = sequence
                break
            yield sequence
        left = sum(len(p.ids) for p in loose)
        while loose:
            room = self.room if left >= self.room else 1 << (left.bit_length() - 1)
            left -= room
            sequence = []
            while room:
                piece = loose.pop()
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    loose.append(rest)
                sequence.append(piece)
                room -= len(piece.ids)
            yield sequence


def _pack(path: str, room: int, end_id: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(sequences: list[list[Piece]], first: int) -> pa.RecordBatch:
        columns: list[list] = [[] for _ in range(7)]
        ids = []
        for number, sequence in enumerate(sequences, first):
            offset = 0
            for p in sequence:
                values = (p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids.astype("<u4")), p.doc_tokens, number, offset)
                for column, value in zip(columns, values):
                    column.append(value)
                offset += len(p.ids)
                if with_ids:
                    ids.append(p.ids.astype(np.int32))
        arrays = [pa.array(c, pa.int64()) for c in columns]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays(
            arrays + ([pa.array(ids, pa.list_(pa.int32()))] if with_ids else []), names + (["ids"] if with_ids else [])
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, encode = Packer(room), encoder(path).encode
        number = TaskContext.get().partitionId() << 40
        end = np.array([end_id], dtype=np.uint32)
        for batch in batches:
            full: list[list[Piece]] = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                full.extend(packer.add(doc_id, np.concatenate([ids, end])))
                if len(full) >= 512:
                    yield rows(full, number)
                    number += len(full)
                    full = []
            if full:
                yield rows(full, number)
                number += len(full)
        rest = list(packer.finish())
        if rest:
            yield rows(rest, number)

    return run


def pack(
    docs: DataFrame, tokenizer: str | None = None, room: int = 4096, end_id: int = 2, with_ids: bool = False
) -> DataFrame:
    """The pieces of all documents, placed in sequences of at most ``room`` ids.

    Returns doc_id, start (ids of the document before the piece), length, ids_crc32, the
    document's doc_tokens, sequence_id and the offset in the sequence; ``with_ids`` adds
    the ids themselves. ``tokenizer`` is the path of a tokenizer file, which every executor
    must have; by default the 49k word vocabulary in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    schema = PIECE_COLUMNS + (", ids array<int>" if with_ids else "")
    return docs.select(docs["doc_id"].cast("bigint"), docs["text"].cast("string")).mapInArrow(
        _pack(path, room, end_id, with_ids), schema
    )

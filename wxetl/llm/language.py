"""Language identification with a bidirectional recurrent network over bytes.

The network labels every byte of every text; a document's probabilities are the mean over
its bytes. Texts are read in windows of ``WINDOW`` bytes, many at a time, so the memory
needed does not follow the length of a text.

Training uses a bounded sample: ``per_language`` documents of each language, chosen by a
hash of their id, and ``PIECE`` characters from a place in each that the same hash names.

Results for odd rows: a text that is null or has no letter is ``und`` with score 0; so is
every text when no labelled row is there to learn from. A model that was also shown unknown
writing calls a text ``und`` when it looks more like that than like any language. Repeated rows get equal results; an
empty table gives an empty result. Source and id never enter a prediction.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxetl.llm import bigru
from wxetl.llm.selection import rows_of
from wxetl.llm.text import blocks

WINDOW = 48
PIECE = 480
BATCH = 2048  # windows that are read side by side


def _windows(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a block as rows of WINDOW bytes, and the text that each row is from."""
    sizes = np.diff(starts)
    rows = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), rows)
    first = np.cumsum(rows) - rows
    column = np.arange(len(data)) - np.repeat(starts[:-1], sizes)
    x = np.full(len(owner) * WINDOW, bigru.PAD, dtype=np.int16)
    x[np.repeat(first * WINDOW, sizes) + column] = data
    return x.reshape(-1, WINDOW), owner


class LanguageModel:
    """The trained network with the names of its classes."""

    def __init__(self, languages: list[str], weights: bigru.Weights) -> None:
        self.languages, self.weights = languages, weights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Mean class probabilities over the bytes of each text; zero for empty texts."""
        out = np.zeros((len(texts), len(self.languages)))
        for block in blocks(texts):
            x, owner = _windows(block.data, block.starts)
            total = np.zeros((len(block), len(self.languages)))
            for i in range(0, len(x), BATCH):
                part = np.ascontiguousarray(x[i : i + BATCH].T)
                p = bigru.position_probabilities(self.weights, part)
                p *= (part != bigru.PAD)[:, None, :]
                summed = p.sum(axis=0)
                for c in range(len(self.languages)):
                    total[:, c] += np.bincount(owner[i : i + BATCH], summed[c], len(block))
            size = np.maximum(np.diff(block.starts), 1)
            out[block.first : block.first + len(block)] = total / size[:, None]
        return out


# First letters of alphabets that unknown writing is made in: Latin, Greek, Cyrillic, Hebrew,
# Arabic, Devanagari, Thai, Hiragana, Han and Hangul.
ALPHABETS = (0x61, 0x3B1, 0x430, 0x5D0, 0x627, 0x905, 0xE01, 0x3042, 0x4E00, 0xAC00)


def unknown_writing(pieces: list[str], seed: int) -> list[str]:
    """The pieces with their letters exchanged for random ones of a random alphabet."""
    rng = np.random.default_rng(seed)
    changed = []
    for piece in pieces:
        first = int(rng.choice(ALPHABETS))
        letters = sorted({c for c in piece if c.isalpha()})
        others = rng.integers(first, first + 26, len(letters))
        changed.append(piece.translate({ord(c): int(o) for c, o in zip(letters, others)}))
    return changed


def train_language_model(
    labelled: DataFrame, per_language: int = 1000, seed: int = 1, show_unknown: bool = False
) -> LanguageModel | None:
    """Learn from the text and lang of labelled documents; None when there are none.

    With ``show_unknown`` the model also learns to tell the languages from unknown writing.
    """
    dice = F.xxhash64("doc_id", F.lit(seed))
    place = F.pmod(dice, F.greatest(F.char_length("text") - PIECE, F.lit(1))) + 1
    known = labelled.filter("lang IS NOT NULL AND char_length(text) > 0").select(
        "lang", dice.alias("dice"), F.substring("text", place.cast("int"), F.lit(PIECE)).alias("piece")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("dice", "piece"))
    sample = known.withColumn("rank", rank).filter(F.col("rank") <= per_language).select("lang", "piece", "dice")
    rows = sorted(sample.collect(), key=lambda r: (r.lang, r.dice, r.piece))
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    pieces, classes = [r.piece for r in rows], np.array([languages.index(r.lang) for r in rows])
    if show_unknown:
        pieces += unknown_writing(pieces, seed)
        classes = np.concatenate([classes, np.full(len(rows), len(languages))])
        languages.append("und")
    block = next(blocks(pa.array(pieces), 1 << 40))
    x, owner = _windows(block.data, block.starts)
    # Every language is seen equally often, however many of its documents there are.
    labels = classes[owner]
    share = [np.flatnonzero(labels == c) for c in range(len(languages))]
    most = max(map(len, share))
    even = np.concatenate([np.resize(s, most) for s in share])
    return LanguageModel(languages, bigru.train(x[even], labels[even], len(languages), seed=seed))


def _predict(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = model.probabilities(batch.column("text"))
            letters = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
            best = p.argmax(axis=1) if len(p) else np.zeros(0, dtype=int)
            names = [model.languages[b] if ok else "und" for b, ok in zip(best, letters)]
            score = np.where(letters, p.max(axis=1, initial=0.0), 0.0).clip(0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)],
                names=["doc_id", "lang_pred", "score"],
            )

    return run


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred and score of every document."""
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), has_letter.alias("has_letter"))
    if model is None:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(_predict(model), "doc_id bigint, lang_pred string, score double")


def held_out(parts: int, part: int) -> Column:
    """True for the documents of one part of a split by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The documents in one of the languages that their labels name, with all their columns.

    Texts without letters and texts that look more like unknown writing go. Where no row is
    labelled, all documents with a letter stay.
    """
    model = train_language_model(docs, show_unknown=True)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return rows_of(docs, identify(docs, model).filter("lang_pred <> 'und'"))

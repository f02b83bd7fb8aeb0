"""A quality classifier that learns from trusted documents and unlabelled web text.

Bad documents are seldom labelled, so none are needed: the model sees ``positive``
documents that people trust, and unlabelled ones of which an unknown share is as good. That
share, the class prior, is estimated first: the best documents by a plain
positive-against-unlabelled score are nearly all good, so the ratio of the two groups' rates
there is the prior. Then a small network minimises the non-negative unbiased risk: the
unlabelled documents count as bad, minus what the good ones among them contribute, and that
difference is never allowed to fall below zero, which is where such models overfit.

A text is described by the shares of its byte values and by how its words repeat, both over
the whole text. Samples are bounded by ``sample`` documents a group, chosen by a hash of the
id; scoring covers every document.

Results for odd rows: a null or empty text is scored like any other, from features that are
all zero; without trusted or unlabelled documents every score is 0.5. Repeated rows get
equal scores; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxetl.llm.selection import rows_of
from wxetl.llm.text import blocks, find_words

FEATURES = 256 + 5


def features(texts: pa.Array) -> np.ndarray:
    """One row for each text: byte shares, length, distinct and echoed words, word length."""
    rows = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for block in blocks(texts):
        words = find_words(block)
        echoed = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        np.cumsum(words.hashes[1:] == words.hashes[:-1], out=echoed[2:] if len(words.hashes) else echoed[:0])
        for i in range(len(block)):
            a, b = words.first[i], words.first[i + 1]
            data = block.data[block.starts[i] : block.starts[i + 1]]
            if a == b:
                continue
            row = rows[block.first + i]
            # Square roots bring rare bytes into the range of common ones.
            row[:256] = np.sqrt(np.bincount(data, minlength=256) / len(data))
            n = b - a
            row[256:] = (
                min(np.log1p(n) / 10, 1.0),
                len(np.unique(words.hashes[a:b])) / n,
                (echoed[b] - echoed[a + 1]) / n,
                min(len(data) / n / 20, 1.0),
                1.0,
            )
    return rows


class QualityModel:
    """A network with one hidden layer; ``prior`` is the share of good unlabelled documents."""

    def __init__(self, hidden: np.ndarray, out: np.ndarray, prior: float) -> None:
        self.hidden, self.out, self.prior = hidden, out, prior
        self.centre = 0.0

    def calibrate(self, rest: np.ndarray, cut: float) -> None:
        """Shift the scores so that about the prior's share of ``rest`` reaches ``cut``.

        The prior is an estimate, so the border lies in the widest gap between scores near it.
        """
        scores = np.sort(self.raw(rest))
        near = np.clip(np.array([0.97, 1.03]) - self.prior, 0, 1) * (len(scores) - 1)
        some = scores[int(near[0]) : int(near[1]) + 2]
        gap = int(np.argmax(np.diff(some))) if len(some) > 1 else 0
        border = float(some[gap : gap + 2].mean())
        self.centre = border - float(np.log(cut / (1 - cut)))

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.hidden) @ self.out

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(self.centre - self.raw(x).astype(np.float64)))


def _fit(good: np.ndarray, rest: np.ndarray, prior: float | None, units: int, steps: int, seed: int) -> QualityModel:
    """Minimise the non-negative risk; without a prior, plainly tell the groups apart."""
    rng = np.random.default_rng(seed)
    w = [rng.normal(0, 0.5, (FEATURES, units)).astype(np.float32), np.zeros(units, dtype=np.float32)]
    w[1][:] = rng.normal(0, 0.1, units)
    first, second = [np.zeros_like(v) for v in w], [np.zeros_like(v) for v in w]
    batch = 256
    for step in range(1, steps + 1):
        x = np.concatenate([good[rng.integers(0, len(good), batch)], rest[rng.integers(0, len(rest), batch)]])
        h = np.tanh(x @ w[0])
        p = 1 / (1 + np.exp(-(h @ w[1])))
        slope = p * (1 - p)
        d = np.zeros(2 * batch, dtype=np.float32)
        if prior is None:
            d[:batch], d[batch:] = (p[:batch] - 1) / batch, p[batch:] / batch
        else:
            # Sigmoid losses: 1 - p for a good document, p for a bad one.
            as_bad = p[batch:].mean() - prior * p[:batch].mean()
            if as_bad >= 0:
                d[:batch] = -2 * prior * slope[:batch] / batch
                d[batch:] = slope[batch:] / batch
            else:
                d[:batch] = prior * slope[:batch] / batch
                d[batch:] = -slope[batch:] / batch
        grads = [x.T @ (np.outer(d, w[1]) * (1 - h * h)) + 1e-5 * w[0], h.T @ d]
        for k, g in enumerate(grads):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            w[k] -= (0.02 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return QualityModel(w[0], w[1], prior or 0.5)


def estimate_prior(good: np.ndarray, rest: np.ndarray) -> float:
    """The share of good documents among the rest, from scores of held-back samples.

    Above any threshold, the rate of the rest is at least the prior times the rate of the
    good ones. The tightest of these bounds is the prior; thresholds that keep few documents
    would give it by chance and are left out.
    """
    thresholds = np.quantile(good, np.linspace(0.02, 0.3, 15))
    of_good = np.array([(good >= t).mean() for t in thresholds])
    of_rest = np.array([(rest >= t).mean() for t in thresholds])
    return float(np.clip((of_rest / of_good).min(), 0.05, 0.99))


def fit_quality_model(good: np.ndarray, rest: np.ndarray, cut: float = 0.3, seed: int = 3) -> QualityModel | None:
    """Estimate the prior and train; None when either group is empty.

    ``cut`` is the score from which a document counts as good.
    """
    if min(len(good), len(rest)) == 0:
        return None
    plain = _fit(good[::2], rest[::2], None, 16, 400, seed)
    held_good, held_rest = (good[1::2], rest[1::2]) if min(len(good), len(rest)) > 1 else (good, rest)
    prior = estimate_prior(plain.raw(held_good), plain.raw(held_rest))
    model = _fit(good, rest, prior, 32, 1500, seed)
    model.calibrate(rest, cut)
    return model


def train_quality_model(docs: DataFrame, trusted: DataFrame, sample: int = 8000) -> QualityModel | None:
    """Learn from the documents whose doc_id is in ``trusted`` and from all, as unlabelled ones.

    At most ``sample`` documents of each group are used. They are chosen by their ids alone,
    so only the texts of chosen documents move.
    """
    order = F.xxhash64("doc_id")

    def sampled(ids: DataFrame) -> np.ndarray:
        chosen = F.broadcast(ids.orderBy(order).limit(sample))
        few = rows_of(docs.select("doc_id", "text"), chosen).orderBy(order).limit(sample)
        rows = few.select(F.col("text").cast("string")).mapInArrow(_features, "x array<float>").toArrow()
        x = rows.column("x").combine_chunks()
        return x.flatten().to_numpy().reshape(-1, FEATURES) if len(rows) else np.zeros((0, FEATURES), dtype=np.float32)

    ids = docs.select("doc_id")
    return fit_quality_model(sampled(ids.join(trusted.select("doc_id"), "doc_id", "left_semi")), sampled(ids))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = features(batch.column(0))
        ends = pa.array(np.arange(0, x.size + 1, FEATURES, dtype=np.int32))
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(x.ravel()))], names=["x"])


def _score(model: QualityModel | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(len(batch), 0.5) if model is None else model.score(features(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return run


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every document."""
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(_score(model), "doc_id bigint, score double")

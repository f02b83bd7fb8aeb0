"""Anchors: a few positions of each text that equal passages always have in common.

The anchor of a window is the smallest hash among the short grams inside it. It depends on
the window's content alone, so equal windows have equal anchors wherever they stand, and
neighbouring windows mostly share one. Comparing anchors first tells which parts of a
corpus can repeat at all, at a small part of the cost of comparing every window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wxetl.llm.text import mix64


def gram_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` codes; codes must be well mixed 64-bit values."""
    if len(codes) < n:
        return np.zeros(0, dtype=np.uint64)
    total = codes[: len(codes) - n + 1].copy()
    for i in range(1, n):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += codes[i : len(codes) - n + 1 + i]
    return mix64(total)


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    low, size = values, 1
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    rest = width - size
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


@dataclass
class Runs:
    """Neighbouring windows of one text that share an anchor."""

    text: np.ndarray  # index of the text
    start: np.ndarray  # first window, counted in the block
    windows: np.ndarray  # number of windows
    anchor: np.ndarray
    periodic: np.ndarray  # whether two windows of the run can be equal


def anchor_runs(grams: np.ndarray, first: np.ndarray, gram: int, window: int) -> Runs:
    """Cut the windows of every text into runs with the same anchor.

    ``grams`` are the hashes of all runs of ``gram`` units of a block, ``first`` the first
    unit of each text and the end of the last one, ``window`` the units of a window.
    """
    sizes = np.maximum(np.diff(first) - window + 1, 0)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    if not len(owner):
        none = np.zeros(0, dtype=np.int64)
        return Runs(none, none, none, none.astype(np.uint64), none.astype(bool))
    at = np.arange(len(owner)) + np.repeat(first[:-1] - np.cumsum(sizes) + sizes, sizes)
    low = window_minimum(grams, window - gram + 1)[at]
    fresh = np.ones(len(owner), dtype=bool)
    fresh[1:] = (low[1:] != low[:-1]) | (owner[1:] != owner[:-1])
    begins = np.flatnonzero(fresh)
    windows = np.diff(np.append(begins, len(owner)))
    # Equal windows in one run mean a short period, which the last window's first gram shows:
    # it occurs again in the run, unless the run is so long that its anchor must.
    starting = grams[at]
    again = np.add.reduceat(starting == np.repeat(starting[begins + windows - 1], windows), begins, dtype=np.int64) > 1
    return Runs(owner[begins], at[begins], windows, low[begins], again | (windows > window - gram + 1))

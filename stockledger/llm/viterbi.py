"""Viterbi decoding of many label sequences at once."""

from __future__ import annotations

import numpy as np


def viterbi(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The best label of every item.

    ``scores`` has a row for each item and a column for each label; sequences of the given
    ``lengths`` (at least 1 each) follow one another in it.  ``transitions[a, b]`` is added
    where label b follows a.  All sequences advance together, the longest first in order, so
    that those still running are always the leading ones.
    """
    lengths = np.asarray(lengths, np.int64)
    labels = np.zeros(len(scores), np.int64)
    if not len(lengths):
        return labels
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    steps = int(lengths[order[0]])
    running = np.searchsorted(-lengths[order], -np.arange(steps), side="left")
    best = scores[starts].astype(np.float64)
    origin = np.zeros(scores.shape, np.int16)
    for step in range(1, steps):
        n = running[step]
        rows = starts[:n] + step
        options = best[:n, :, None] + transitions
        origin[rows] = options.argmax(axis=1)
        best[:n] = options.max(axis=1) + scores[rows]
    current = best.argmax(axis=1)
    for step in range(steps - 1, -1, -1):
        n = running[step]
        rows = starts[:n] + step
        labels[rows] = current[:n]
        current[:n] = origin[rows, current[:n]]
    return labels

"""Vectorized Smith-Waterman local alignment for batches of token sequence pairs."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignments(NamedTuple):
    """The best alignment score for each pair and its token range in the passage."""

    score: np.ndarray
    start: np.ndarray
    end: np.ndarray


def align(passages: pa.ListArray, items: pa.ListArray) -> Alignments:
    """Align each passage with its item. Tokens must be non-negative integers.

    The scoring matrix is filled one item token at a time, across all pairs and passage positions.
    Each cell encodes ``score * scale + start`` to track the alignment's start with its score.
    """
    text = _pad_sequences(passages, -1)
    pattern = _pad_sequences(items, -2)
    scale = text.shape[1] + 1
    initial_row = np.arange(scale, dtype=np.int32)
    gap_penalties = initial_row * np.int32(GAP * scale)
    match = np.int32(MATCH * scale)
    mismatch = np.int32(MISMATCH * scale)
    row = np.tile(initial_row, (len(text), 1))
    best = row.copy()
    for token in pattern.T:
        diagonal = row[:, :-1] + np.where(text == token[:, None], match, mismatch)
        row = np.maximum(row + GAP * scale, initial_row)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        # With a linear gap penalty, one cumulative maximum covers passage gaps of every length.
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, row, out=best)
    end = (best // scale).argmax(axis=1)
    score, start = np.divmod(best[np.arange(len(best)), end], scale)
    return Alignments(score, start, end.astype(np.int32))


def _pad_sequences(sequences: pa.ListArray, pad_value: int) -> np.ndarray:
    lengths = sequences.value_lengths().to_numpy()
    matrix = np.full((len(sequences), lengths.max(initial=0)), pad_value, np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        sequences.flatten().to_numpy()
    )
    return matrix

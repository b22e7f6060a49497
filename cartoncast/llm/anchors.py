"""Anchor hashes for partitioning identical byte windows into the same shard.

A window's anchor is the minimum hash of its fixed-length substrings (a minimizer; Roberts et al. 2004).
Identical windows have the same anchor. Adjacent windows usually share one too, so they are shuffled as one run.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Windows hashed per chunk, sized so that the arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor: the range ``[first, end)`` and whether the anchor recurs within it."""

    anchor: np.ndarray
    first: np.ndarray
    end: np.ndarray
    recurs: np.ndarray


def window_start_mask(offsets: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the positions in concatenated strings whose window does not cross a string boundary."""
    lengths = np.diff(offsets)
    n_windows = np.maximum(lengths - window + 1, 0)
    return np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([n_windows, lengths - n_windows]).ravel(),
    )


def find_anchor_runs(
    data: np.ndarray, start_mask: np.ndarray, window: int, anchor_length: int
) -> AnchorRuns:
    """Group the selected byte windows into runs. Only a run whose anchor recurs can contain duplicate windows."""
    parts = [(*np.empty((3, 0), np.int64), np.empty(0, bool))]
    for offset in range(0, len(data) - window + 1, _CHUNK_SIZE):
        if not start_mask[offset : offset + _CHUNK_SIZE].any():
            continue
        hashes = _hash_substrings(
            data[offset : offset + _CHUNK_SIZE + window - 1], anchor_length
        )
        anchors = _sliding_min(hashes, window - anchor_length + 1)
        chunk_mask = start_mask[offset : offset + len(anchors)]
        same_run = (anchors[1:] == anchors[:-1]) & (chunk_mask[1:] == chunk_mask[:-1])
        bounds = np.concatenate([[0], np.flatnonzero(~same_run) + 1, [len(anchors)]])
        recurrences = np.flatnonzero(
            same_run & (hashes[window - anchor_length + 1 :] == anchors[1:])
        )
        recurs = np.zeros(len(bounds) - 1, bool)
        recurs[bounds.searchsorted(recurrences, "right") - 1] = True
        run_idx = np.flatnonzero(chunk_mask[bounds[:-1]])
        parts.append(
            (
                anchors[bounds[run_idx]].view(np.int64),
                bounds[run_idx] + offset,
                bounds[run_idx + 1] + offset,
                recurs[run_idx],
            )
        )
    return AnchorRuns(*map(np.concatenate, zip(*parts)))


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of the given length, starting from machine words and doubling the width."""
    width = 8 if length >= 8 else 1
    hashes = (
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1)
        * _HASH_MULTIPLIER
    )
    while width < length:
        step = min(width, length - width)
        mixed = hashes[:-step] >> np.uint64(29)
        mixed ^= hashes[:-step]
        mixed += hashes[step:]
        mixed *= _HASH_MULTIPLIER
        hashes, width = mixed, width + step
    return hashes


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values

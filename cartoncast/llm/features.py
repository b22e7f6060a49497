"""NumPy feature hashing of words and character n-grams for the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Characters hashed per chunk. A word is only split if it exceeds this size.
_CHUNK_SIZE = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15


class SpanHasher:
    """Compute polynomial hashes of arbitrary spans in a text chunk from prefix sums. The high bits are best mixed."""

    def __init__(self) -> None:
        size = _CHUNK_SIZE + 2
        self._powers = np.cumprod(np.full(size + 1, _HASH_BASE, np.uint64))[1:]
        self._inverse_powers = np.cumprod(
            np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def sums(self, code_points: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points * self._powers[: len(code_points)], out=prefix_sums[1:])
        return prefix_sums

    def spans(
        self,
        prefix_sums: np.ndarray,
        starts: np.ndarray | slice,
        ends: np.ndarray | slice,
    ) -> np.ndarray:
        return (prefix_sums[ends] - prefix_sums[starts]) * self._inverse_powers[starts]


def iter_code_point_chunks(text: str | None) -> Iterator[np.ndarray]:
    """Yield the text as code point arrays, split at word boundaries and padded with a space on each side."""
    start = 0
    while text and start < len(text):
        end = start + _CHUNK_SIZE
        if (
            end < len(text)
            and (
                boundary := max(
                    text.rfind(" ", start, end), text.rfind("\n", start, end)
                )
            )
            > start
        ):
            end = boundary
        yield np.frombuffer(
            f" {text[start:end]} ".encode("utf-32-le", "replace"), "<u4"
        )
        start = end


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of true values. The mask must be false at both ends."""
    bounds = (mask[1:] != mask[:-1]).nonzero()[0] + 1
    return bounds[::2], bounds[1::2]


def hashes_to_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map hashes to bucket indices using their high bits. ``n_buckets`` must be a power of two."""
    return (hashes >> np.uint64(65 - n_buckets.bit_length())).view(np.int64)

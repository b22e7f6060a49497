"""Suffix array (SA-IS) and permuted longest common prefix (PLCP) array construction for a single shard.

Induced sorting follows Nong, Zhang and Chan (2009); the PLCP array follows Kärkkäinen, Manzini and
Puglisi (2009). A suffix is *S-type* if it sorts before the next suffix in the text, and *L-type* otherwise.
An S-type suffix preceded by an L-type suffix is *leftmost S-type* (LMS).
"""

from __future__ import annotations

import numpy as np

_EMPTY = -1
# Below this many ready entries, a plain loop is faster than NumPy calls.
_MIN_BLOCK_SIZE = 48


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of a byte array's suffixes in lexicographic order."""
    if not len(text):
        return np.empty(0, np.int32)
    symbols = np.zeros(len(text) + 1, np.int32)
    np.add(text, 1, out=symbols[:-1], dtype=np.int32)
    return _sort_suffixes(symbols, 257)[1:]


def compute_permuted_lcp(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length in bytes of each suffix and its predecessor in the suffix array, in text order."""
    n = len(text)
    previous = np.empty(n, np.int32)
    previous[suffix_array[:1]] = n
    previous[suffix_array[1:]] = suffix_array[:-1]
    # If both suffixes are preceded by the same byte, the value is reducible: PLCP[i] = PLCP[i - 1] - 1.
    is_reducible = np.zeros(n, bool)
    is_reducible[1:] = (previous[1:] == previous[:-1] + 1) & (
        text[:-1] == text.take(previous[:-1], mode="clip")
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(n, np.int32)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(n, dtype=np.int32)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _sort_suffixes(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Sort the suffixes of a string terminated by a unique 0 sentinel."""
    n = len(symbols)
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_s_type = np.append(
        np.repeat(
            (symbols[:-1] < symbols[1:])[run_ends], np.diff(run_ends, prepend=-1)
        ),
        True,
    )
    del run_ends
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms = np.flatnonzero(is_lms)

    # Within each symbol's bucket, L-type suffixes come before S-type suffixes.
    sub_bucket_sizes = np.bincount(2 * symbols + is_s_type, minlength=2 * alphabet_size)
    bucket_ends = np.cumsum(sub_bucket_sizes)[1::2]
    is_l_slot = np.repeat(np.tile([True, False], alphabet_size), sub_bucket_sizes)
    lms_counts = np.bincount(symbols[lms], minlength=alphabet_size)
    lms_slots = concat_ranges(bucket_ends - lms_counts, lms_counts)
    prev_l_symbols, prev_s_symbols = np.full((2, n), _EMPTY, np.int32)
    prev_l_symbols[1:] = np.where(is_s_type[:-1], _EMPTY, symbols[:-1])
    prev_s_symbols[1:] = np.where(is_s_type[:-1], symbols[:-1], _EMPTY)

    def induce(lms_positions: np.ndarray) -> np.ndarray:
        # Position 0 induces nothing, so it is a safe placeholder for slots that the first pass does not fill.
        suffix_array = is_l_slot * np.int32(_EMPTY)
        suffix_array[lms_slots] = lms_positions
        _induce_pass(suffix_array, prev_l_symbols, np.append(0, bucket_ends[:-1]))
        reversed_suffixes = np.where(is_l_slot[::-1], suffix_array[::-1], _EMPTY)
        reversed_suffixes[-1] = n - 1
        _induce_pass(reversed_suffixes, prev_s_symbols, n - bucket_ends)
        return reversed_suffixes[::-1].copy()

    suffix_array = induce(lms[np.argsort(symbols[lms])])
    sorted_lms = suffix_array[is_lms.take(suffix_array)]
    by_position = suffix_array
    by_position[lms] = np.diff(lms, append=n - 1) + 1
    ranks = _rank_substrings(symbols, sorted_lms, by_position[sorted_lms])
    if ranks[-1] + 1 < len(lms):
        by_position[sorted_lms] = ranks
        sorted_lms = lms[_sort_suffixes(by_position[lms], int(ranks[-1]) + 1)]
    return induce(sorted_lms)


def _induce_pass(
    suffix_array: np.ndarray, prev_symbols: np.ndarray, heads: np.ndarray
) -> None:
    """Scan ``suffix_array`` left to right, inserting each entry's preceding suffix at the head of its bucket.

    New entries are only written to empty slots, so all entries up to the first empty slot are processed as a block.
    """
    cursor, n_ready, n = 0, 0, len(suffix_array)
    suffix_view = memoryview(suffix_array)
    prev_view = memoryview(prev_symbols)
    heads_view = memoryview(heads)
    while cursor < n:
        block = suffix_array[cursor : cursor + 4 * max(n_ready, _MIN_BLOCK_SIZE)]
        min_index = block.argmin()
        n_ready = int(min_index) if block[min_index] == _EMPTY else len(block)
        if n_ready < _MIN_BLOCK_SIZE:
            for position in suffix_view[cursor : cursor + _MIN_BLOCK_SIZE]:
                if (symbol := prev_view[position]) != _EMPTY:
                    suffix_view[heads_view[symbol]] = position - 1
                    heads_view[symbol] += 1
            cursor += _MIN_BLOCK_SIZE
            continue
        cursor += n_ready
        symbols = prev_symbols.take(block[:n_ready])
        inducing_indices = (symbols != _EMPTY).nonzero()[0]
        if not len(inducing_indices):
            continue
        keys = (
            np.left_shift(symbols.take(inducing_indices), 32, dtype=np.int64)
            | inducing_indices
        )
        keys.sort()
        symbols = keys >> 32
        is_boundary = np.ones(len(keys) + 1, bool)
        np.not_equal(symbols[1:], symbols[:-1], out=is_boundary[1:-1])
        boundaries = is_boundary.nonzero()[0]
        run_starts = boundaries[:-1]
        counts = boundaries[1:] - boundaries[:-1]
        buckets = symbols.take(run_starts)
        free_slots = heads.take(buckets)
        suffix_array[
            (free_slots - run_starts).repeat(counts) + np.arange(len(keys))
        ] = (block.take(keys & 0xFFFFFFFF) - 1)
        heads[buckets] = free_slots + counts


def _rank_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to sorted substrings, so that equal substrings share a rank."""
    differs = np.append(False, lengths[1:] != lengths[:-1])
    candidates = np.flatnonzero(~differs)[1:]
    if len(candidates):
        sizes = lengths[candidates]
        positions = concat_ranges(starts[candidates], sizes)
        mismatches = symbols.take(positions) != symbols.take(
            positions + np.repeat(starts[candidates - 1] - starts[candidates], sizes)
        )
        differs[candidates] = np.logical_or.reduceat(
            mismatches, np.cumsum(sizes) - sizes
        )
    return np.cumsum(differs, dtype=np.int32)


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, widening the comparison window as fewer pairs still match."""
    max_lengths = len(text) - np.maximum(left, right)
    padded = np.append(text, np.zeros_like(text))
    lcp = np.zeros(len(left), np.int64)
    active, width = np.flatnonzero(max_lengths > 0), 4
    while len(active):
        width = min(2 * width, 16 * len(text) // len(active), len(text))
        windows = np.lib.stride_tricks.sliding_window_view(padded, width)
        n_matched = lcp[active]
        mismatches = (
            windows[left[active] + n_matched] != windows[right[active] + n_matched]
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(active)), first_mismatch]
        lcp[active] = n_matched = n_matched + np.where(
            has_mismatch, first_mismatch, width
        )
        active = active[~has_mismatch & (n_matched < max_lengths[active])]
    return np.minimum(lcp, max_lengths)

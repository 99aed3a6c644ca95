"""Find duplicate byte windows within a single task using a depth-limited suffix radix sort."""

import numpy as np

from flatlens.llm.arrays import (
    sliding_8byte_windows,
    concat_ranges,
    run_offsets,
    slice_by_size,
)

SORT_WINDOWS = 2**15
HASH_POSITIONS = 2**15

_ODD = np.uint64(0x9E3779B97F4A7C15)


def sort_suffixes(
    words: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Radix-sort suffixes by their first ``depth`` bytes, most significant digit first.

    ``words`` holds the eight bytes at each position, big-endian. Returns the sort order of
    ``starts`` and the offsets of its groups of equal windows. A digit is as many bytes as fit into
    a sort key alongside the group id, and each pass sorts only the groups whose digits differ.
    """
    order = np.arange(len(starts))
    starts = starts.copy()
    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[[0, -1]] = True
    digit_bytes = (64 - max(len(starts), 1).bit_length()) // 8
    for offset in range(0, depth, digit_bytes):
        bits = 8 * min(digit_bytes, depth - offset)
        digits = words[offset:][starts] >> 64 - bits
        mismatches = np.flatnonzero((digits[1:] != digits[:-1]) & ~is_boundary[1:-1])
        if not len(mismatches):
            continue
        bounds = np.flatnonzero(is_boundary)
        groups_to_sort = np.cumsum(is_boundary[:-1], dtype=np.int32)[mismatches] - 1
        groups_to_sort = groups_to_sort[run_offsets(groups_to_sort)[:-1]]
        sizes = bounds[groups_to_sort + 1] - bounds[groups_to_sort]
        slots = concat_ranges(bounds[groups_to_sort], sizes)
        keys = (
            np.repeat(groups_to_sort.astype(np.uint64) << bits, sizes) | digits[slots]
        )
        key_order = np.argsort(keys)
        sources, keys = slots[key_order], keys[key_order]
        order[slots], starts[slots] = order[sources], starts[sources]
        is_boundary[slots[1:]] = keys[1:] != keys[:-1]
    return order, np.flatnonzero(is_boundary)


def first_occurrences(
    data: np.ndarray,
    starts: np.ndarray,
    windows: np.ndarray,
    ranks: np.ndarray,
    buckets,
    depth: int,
):
    """Find each window's first occurrence in the lowest-ranked run that contains it.

    Run i has ``windows[i]`` windows starting at ``starts[i]``. Equal windows must share a value in
    ``buckets``, which lets the sort work on batches that fit in the CPU cache. For each batch,
    yields the window positions, the positions of their first occurrences, and whether each first
    occurrence has a lower rank.
    """
    words = sliding_8byte_windows(data, ">u8")
    bucket_order = np.argsort(buckets, kind="stable")
    bounds = run_offsets(buckets[bucket_order])
    bucket_sizes = np.diff(np.append(0, np.cumsum(windows[bucket_order]))[bounds])
    for batch in slice_by_size(bucket_sizes, SORT_WINDOWS):
        runs = bucket_order[bounds[batch.start] : bounds[batch.stop]]
        runs = runs[np.argsort(ranks[runs], kind="stable")]
        positions = concat_ranges(starts[runs], windows[runs])
        window_ranks = np.repeat(ranks[runs], windows[runs])
        order, group_offsets = sort_suffixes(words, positions, depth)
        first_idx = np.empty_like(order)
        first_idx[order] = np.repeat(
            np.minimum.reduceat(order, group_offsets[:-1]), np.diff(group_offsets)
        )
        yield positions, positions[first_idx], window_ranks[first_idx] < window_ranks


def signature_runs(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Split each text's windows into runs by signature; return starts, counts and signatures.

    A window's signature is its minimizer: the minimum hash over its substrings of about half its
    length. Equal windows therefore have equal signatures, as do most adjacent windows.
    """
    ngram_size = 8 * (width // 16) or max(width // 2, 1)
    words = sliding_8byte_windows(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    start_limits = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    is_boundary[offsets], is_boundary[start_limits] = True, True
    signatures = [np.zeros(0, np.uint64)]
    previous_hash = None
    n_windows = max(len(data) - width + 1, 0)
    for start in range(0, n_windows, HASH_POSITIONS):
        size = min(HASH_POSITIONS, n_windows - start)
        min_hashes = _sliding_min_hashes(
            words[start : start + size + width].copy(),
            size,
            ngram_size,
            width - ngram_size + 1,
        )
        is_boundary[start] |= min_hashes[0] != previous_hash
        is_boundary[start + 1 : start + size] |= min_hashes[1:] != min_hashes[:-1]
        signatures.append(min_hashes[is_boundary[start : start + size]])
        previous_hash = min_hashes[-1]
    bounds = np.append(np.flatnonzero(is_boundary[:n_windows]), n_windows)
    within_text = (
        bounds[:-1] < start_limits[np.searchsorted(offsets, bounds[:-1], "right") - 1]
    )
    run_hashes = np.concatenate(signatures)[within_text]
    return (
        bounds[:-1][within_text],
        np.diff(bounds)[within_text],
        (run_hashes ^ run_hashes >> 29) * _ODD,
    )


def _sliding_min_hashes(
    words: np.ndarray, size: int, ngram_size: int, span: int
) -> np.ndarray:
    """Return the minimum hash of ``span`` consecutive n-grams from each of ``size`` positions."""
    n_ngrams = size + span - 1
    hashes = (words[:n_ngrams] << 8 * max(8 - ngram_size, 0) ^ _ODD) * _ODD
    for offset in range(8, ngram_size, 8):
        hashes ^= hashes >> 32
        hashes += words[offset : offset + n_ngrams]
        hashes *= _ODD
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes

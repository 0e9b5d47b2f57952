"""Per-task helpers for finding repeated substrings: segmenting texts by anchor and sorting one bucket's suffixes.

A window is a fixed-length byte substring. Its anchor is the substring of a given length whose leading bytes have the
smallest hash, with ties going to the leftmost. Identical windows have identical anchors, and adjacent windows usually
share an anchor (winnowing: Schleimer, Wilkerson and Aiken, 2003).
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hazecast.llm.arrays import GOLDEN, sliding_uint64, hash_spans, run_offsets

_WINDOWS_PER_BATCH = 1 << 16


def segment_by_anchor(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Iterator[np.ndarray]:
    """Group consecutive windows with identical anchors into segments, each shorter than two windows.

    Yields arrays with five rows: text index, offset of the first window in that text, window count, anchor hash, and
    number of anchor occurrences. Multiple occurrences mean that the text repeats within the segment.
    """
    start_limits = offsets - window_bytes + 1
    for base in range(0, len(data) - window_bytes + 1, _WINDOWS_PER_BATCH):
        chunk = data[base : base + _WINDOWS_PER_BATCH + window_bytes - 1]
        anchors = _anchor_positions(chunk, window_bytes, anchor_bytes)
        text_bounds = np.clip(
            np.concatenate([offsets, start_limits]) - base, 0, len(anchors)
        )
        bounds = np.union1d(run_offsets(anchors), text_bounds)
        text_ids = np.searchsorted(offsets, base + bounds[:-1], "right") - 1
        within_text = base + bounds[:-1] < start_limits[text_ids + 1]
        text_ids = text_ids[within_text]
        starts = bounds[:-1][within_text]
        ends = bounds[1:][within_text]
        hashes = hash_spans(
            chunk, anchors[starts], np.full(len(starts), anchor_bytes)
        ).view(np.int64)

        starts_in_text = base + starts - offsets[text_ids]
        runs = run_offsets(text_ids, hashes, starts_in_text // window_bytes)
        first, last = runs[:-1], runs[1:] - 1
        yield np.stack(
            [
                text_ids[first],
                starts_in_text[first],
                ends[last] - starts[first],
                hashes[first],
                np.diff(runs),
            ]
        )


def _anchor_positions(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Find each window's anchor offset using a doubling sliding minimum over hashes with positions in their low bits."""
    prefixes = sliding_uint64(data)[: len(data) - anchor_bytes + 1]
    position_mask = np.uint64(
        (1 << (_WINDOWS_PER_BATCH + window_bytes).bit_length()) - 1
    )
    minima = (
        prefixes << 8 * max(8 - anchor_bytes, 0)
    ) * GOLDEN & ~position_mask | np.arange(len(prefixes), dtype=np.uint64)
    span = 1
    num_candidates = window_bytes - anchor_bytes + 1
    while step := min(span, num_candidates - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & position_mask).view(np.int64)


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array for `starts`, comparing at most `depth` bytes.

    `lcp[i]` is the common prefix length of sorted suffixes i and i - 1. The array ends with a sentinel 0.
    """
    suffixes = sliding_window_view(data, depth)
    order = np.argsort(suffixes[starts].view(f"S{depth}").ravel())
    sorted_suffixes = suffixes[starts[order]]
    mismatches = np.ones((len(order) + 1, depth + 1), bool)
    np.not_equal(sorted_suffixes[1:], sorted_suffixes[:-1], out=mismatches[1:-1, :-1])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each sorted suffix, return the length of its longest prefix that occurs earlier and the source suffix's index.

    The best earlier match is the previous or the next suffix with a smaller position (Crochemore and Ilie, 2008).
    """
    prev_idx, prev_lcp = _previous_smaller(positions, lcp[:-1])
    next_idx, next_lcp = (
        array[::-1] for array in _previous_smaller(positions[::-1], lcp[:0:-1])
    )
    sources = np.where(prev_lcp >= next_lcp, prev_idx, len(positions) - 1 - next_idx)
    return np.maximum(prev_lcp, next_lcp), sources


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find previous smaller values by pointer jumping, tracking the minimum LCP and stopping early when it reaches 0."""
    pointers = np.arange(len(positions)) - 1
    min_lcp = lcp.copy()
    active = np.arange(len(positions))
    while len(active):
        active = active[
            (min_lcp[active] > 0) & (positions[pointers[active]] > positions[active])
        ]
        skipped = pointers[active]
        min_lcp[active], pointers[active] = (
            np.minimum(min_lcp[active], min_lcp[skipped]),
            pointers[skipped],
        )
    return pointers, min_lcp

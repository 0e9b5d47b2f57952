"""Word shingling and weighted MinHash signatures using DartMinHash (Christiani, 2020).

Each element has a weight-by-time plane, split along the weight axis into regions of doubling height. A Poisson process
seeded by the element's hash generates points ("darts") in each region. A dart hits a set if it falls below the set's
weight for that element. Each dart is assigned to one signature coordinate, and each coordinate keeps its earliest hit.
The probability that two sets agree on a coordinate equals their weighted Jaccard similarity.

For n elements and k coordinates, this needs about n + k ln k darts, compared with n k hashes for classic MinHash.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.llm.arrays import (
    GOLDEN,
    mix64,
    lengths_to_offsets,
    list_parent_indices,
    ranges,
    run_offsets,
)
from hazecast.llm.text_arrays import hash_words

_SHINGLE_BITS = 48
_DARTS_PER_STEP = 1 << 14
_MAX_BURST_SIZE = 256


def shingle_counts(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, their counts and per-text offsets. Supports up to 65,536 texts.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than `shingle_size` words yields one shingle,
    or none if it has no words.
    """
    hashes, offsets = hash_words(pc.utf8_lower(texts))
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(shingle_size - lengths, 0), 0)
    hashes = np.insert(hashes, np.repeat(offsets[1:], padding), 0)
    counts = np.maximum(lengths + padding - shingle_size + 1, 0)
    starts = ranges(lengths_to_offsets(lengths + padding)[:-1], counts)

    shingles = np.zeros(len(starts), np.uint64)
    for i in range(shingle_size):
        shingles = (shingles + hashes[starts + i]) * GOLDEN
    keys = np.sort(
        list_parent_indices(lengths_to_offsets(counts)).view(np.uint64) << _SHINGLE_BITS
        | shingles >> 64 - _SHINGLE_BITS
    )
    runs = run_offsets(keys)
    text_ids, shingles = np.divmod(keys[runs[:-1]], 1 << _SHINGLE_BITS)
    return (
        shingles,
        np.diff(runs),
        np.searchsorted(text_ids.view(np.int64), np.arange(len(texts) + 1)),
    )


def dart_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, signature_size: int
) -> np.ndarray:
    """Compute signatures, indexed [set, coordinate], for sets of hashed elements with integer weights.

    Empty sets get an all-zero signature.
    """
    region_counts = np.frexp(weights)[1]
    element_idx = list_parent_indices(lengths_to_offsets(region_counts))
    height = 1 << ranges(0, region_counts)
    seed = mix64(mix64(elements[element_idx]) + height.view(np.uint64))
    # Dart bit layout: 32 bits for the delay, 16 for the height within the region and 16 for the coordinate.
    hit_threshold = (
        np.minimum((weights[element_idx] - height + 1) / height, 1) * (1 << 16)
    ).astype(np.int64)
    set_idx = list_parent_indices(offsets)[element_idx]
    region_time = np.zeros(len(element_idx))

    min_times = np.full((len(offsets) - 1, signature_size), np.inf)
    signatures = np.zeros(min_times.shape, np.uint64)
    active = np.arange(len(element_idx))
    dart_count = 0
    while len(active):
        burst_size = min(max(_DARTS_PER_STEP // len(active), 1), _MAX_BURST_SIZE)
        darts = mix64(
            np.arange(dart_count, dart_count + burst_size, dtype=np.uint64)[:, None]
            * GOLDEN
            + seed[active]
        )
        delays = (
            -np.log(((darts >> 32).view(np.int64) + 0.5) / (1 << 32)) / height[active]
        )
        times = region_time[active] + (
            delays.cumsum(axis=0) if burst_size > 1 else delays
        )
        bits = darts.view(np.int64)
        cells = (
            set_idx[active] * signature_size + ((bits & 0xFFFF) * signature_size >> 16)
        ).ravel()
        region_time[active], dart_count = times[-1], dart_count + burst_size

        hits = np.flatnonzero(
            (bits >> 16 & 0xFFFF < hit_threshold[active]).ravel()
            & (times.ravel() < min_times.take(cells))
        )
        cells, times = cells[hits], times.take(hits)
        np.minimum.at(min_times.ravel(), cells, times)
        is_earliest = min_times.take(cells) == times
        signatures.put(cells[is_earliest], darts.take(hits[is_earliest]))
        # Stop sampling a region once its darts are too late to improve any coordinate of its set's signature.
        active = active[region_time[active] < min_times.max(axis=1)[set_idx[active]]]
    return signatures

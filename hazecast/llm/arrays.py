"""NumPy helpers for tasks. Many lists are held as one flat array with `offsets`, as Arrow holds them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
GOLDEN, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    mixed = values.view(np.uint64) + GOLDEN
    mixed ^= mixed >> 30
    mixed *= _FIRST_FACTOR
    mixed ^= mixed >> 27
    mixed *= _SECOND_FACTOR
    mixed ^= mixed >> 31
    return mixed


def hash_tuples(columns: np.ndarray) -> np.ndarray:
    """One multilinear hash for each tuple of 64-bit integers. The first axis runs over the members of the tuples."""
    hashes = np.zeros(columns.shape[1:], np.uint64)
    for column, factor in zip(columns, mix64(np.arange(len(columns))) | 1):
        hashes += column.view(np.uint64) * factor
    return hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there on as one integer. Bytes past the end are zero."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes. No span may be empty."""
    chunks = sliding_uint64(data)
    counts = (lengths - 1) >> 3
    last = chunks[starts + (counts << 3)] << ((-lengths & 7) << 3).view(np.uint64)
    hashes = mix64(last + lengths.view(np.uint64) * _FIRST_FACTOR)

    longer = np.flatnonzero(counts > 0)
    steps = ranges(0, counts[longer])
    earlier = (
        chunks[np.repeat(starts[longer], counts[longer]) + (steps << 3)]
        + steps.view(np.uint64) * GOLDEN
    )
    hashes[longer] += list_sums(mix64(earlier), lengths_to_offsets(counts[longer]))
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where lists of these lengths begin in their flat array, and where the last one ends."""
    offsets = np.zeros(
        len(lengths) + 1, np.uint64 if lengths.dtype == np.uint64 else np.int64
    )
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list of integers or truth values."""
    return np.diff(lengths_to_offsets(values)[offsets])


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of the flat array, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its length, in one flat array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Offsets of the runs within which no column changes."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    changes[[0, -1]] = True
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of the lists that hold at most `limit` elements, or else a single list."""
    first = 0
    while first < len(offsets) - 1:
        end = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
        )
        yield slice(first, end)
        first = end


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The lists as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The flat values and offsets of an Arrow column of lists. A null list is empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)

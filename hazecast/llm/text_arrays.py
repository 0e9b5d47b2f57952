"""Convert Arrow text columns to flat arrays of bytes, characters or words. Inputs must be non-null, valid UTF-8."""

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.llm.arrays import bounded_slices, hash_spans, lengths_to_offsets

SPACE = ord(" ")
# Small enough for each step's temporary arrays to fit in the CPU cache.
CACHE_BYTES = 1 << 18
# All Unicode letters and digits are in the first four planes.
_ALPHABETS_END = 0x40000


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary column."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offset buffers. Inverse of `to_utf8_buffers`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def text_slices(texts: pa.Array, max_bytes: int = CACHE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most `max_bytes`, counting 16 extra bytes per text. An oversized text gets its own slice."""
    return bounded_slices(
        to_utf8_buffers(texts)[1] + 16 * np.arange(len(texts) + 1), max_bytes
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying `text_slices` to its `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], max_bytes)
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened Unicode code points and per-text offsets."""
    code_points = np.frombuffer(
        str(to_utf8_buffers(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


@cache
def folding_table(is_kept: Callable[[str], bool]) -> np.ndarray:
    """Build a `normalise_chars` lookup table that lowercases characters passing `is_kept` and maps the rest to spaces."""
    characters = map(chr, range(_ALPHABETS_END))
    return np.array(
        [ord(char.lower()[0]) if is_kept(char) else SPACE for char in characters],
        np.uint32,
    )


def normalise_chars(
    texts: pa.Array, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets after mapping through `table` and removing leading and repeated spaces."""
    code_points, offsets = to_code_points(texts)
    code_points = table.take(code_points, mode="clip")
    after_boundary = np.concatenate([[True], code_points == SPACE])
    after_boundary[offsets] = True
    is_extra_space = after_boundary[:-1] & (code_points == SPACE)
    return code_points[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the word hashes and per-text offsets."""
    hashes = [np.empty(0, np.uint64)]
    counts = [np.empty(0, np.int64)]
    for row_slice in text_slices(texts):
        data, offsets = to_utf8_buffers(texts[row_slice])
        in_word = (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        hashes.append(hash_spans(data, starts, ends + 1 - starts))
        counts.append(np.diff(np.searchsorted(starts, offsets)))
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(counts))

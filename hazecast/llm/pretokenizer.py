r"""Vectorized pre-tokenization: splits batches of texts into words for a byte-level BPE tokenizer.

Boundaries match the pattern `'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`. Each
depends only on the classes of a few neighbouring characters, so array operations can compute them all at once.
"""

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from hazecast.llm.text_arrays import (
    SPACE,
    to_binary_array,
    to_code_points,
    to_utf8_buffers,
)

# Suffixes that form a single word with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNSEEN, _LETTER, _NUMBER, _SYMBOL, _WHITE = range(5)
_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!", _WHITE: "\n"}


class Pretokenizer:
    """Splits texts into words. Each added token is one word, and the text on either side is split independently."""

    def __init__(self, added_tokens: Iterable[str]):
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile(
            "|".join(map(re.escape, longest_first)).encode() or rb"\A(?!)"
        )
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts as one binary array, along with each text's offsets into it."""
        data, byte_offsets = to_utf8_buffers(texts)
        code_points, char_offsets = to_code_points(texts)
        char_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        added_byte_spans = [
            match.span()
            for span in pairwise(byte_offsets)
            for match in self._added.finditer(data, *span)
        ]
        added_char_spans = np.searchsorted(char_starts, added_byte_spans).reshape(-1, 2)

        hard_boundaries = np.zeros(len(code_points) + 1, bool)
        hard_boundaries[char_offsets] = hard_boundaries[added_char_spans] = True
        is_word_start = _word_start_mask(
            code_points, self._classify(code_points), hard_boundaries
        )
        for start, end in added_char_spans:
            is_word_start[start + 1 : end] = False
        word_offsets = char_starts[is_word_start]
        return to_binary_array(data, word_offsets), np.searchsorted(
            word_offsets, byte_offsets
        )

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points with cached `tokenizers` lookups, as Unicode versions disagree on recent characters."""
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[classes == _UNSEEN]):
            matches = (
                char_class
                for char_class, example in _CLASS_EXAMPLES.items()
                if len(pre_tokenize(example + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches)
        return self._classes.take(code_points)


def _word_start_mask(
    code_points: np.ndarray, classes: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions where a word starts. No rule applies across `hard_boundaries`."""
    is_whitespace = classes == _WHITE
    is_word_start = hard_boundaries.copy()
    # Split where the character class changes, but keep a leading space attached to its word.
    is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != SPACE)
    # Split off the last character of a whitespace run that precedes a word.
    is_word_start[:-2] |= (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
    )

    apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~hard_boundaries[starts + offset]]
            starts = starts[code_points[starts + offset] == ord(letter)]
        is_word_start[starts + 1] = False
        is_word_start[starts + 1 + len(suffix)] = True
    return is_word_start

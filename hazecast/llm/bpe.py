"""Shuffle-free byte-level BPE encoding and decoding, using a propose-and-verify encoder.

Each slice of texts is pre-tokenized into words, and only distinct words are encoded. Greedy longest matching proposes
tokens, every adjacent pair is verified, and words that fail fall back to exact BPE merging. The ids match those of the
tokenizers library without special token insertion, truncation or padding. As in that library, an added token that
appears in the text is encoded as its own id.

Each input row produces one output row, including duplicates and rows with null ids, and empty input produces no rows.
Texts and words of any length are encoded in full. Other columns are ignored.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import (
    bounded_slices,
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    ranges,
)
from hazecast.llm.bpe_vocabulary import Vocabulary
from hazecast.llm.frames import sanitize_text
from hazecast.llm.pretokenizer import Pretokenizer
from hazecast.llm.text_arrays import to_binary_array, text_slices

# Larger slices contain more duplicate words, which are encoded only once.
SLICE_BYTES = 1 << 21
SLICE_TOKENS = 1 << 16


def encode(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Encode each `text`, returning `doc_id` and token `ids`. Null or empty text produces an empty list.

    `with_decoded` adds a `decoded` text column in the same pass, for round-trip validation.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pretokenizer = Pretokenizer(vocabulary.added)
        for batch in batches:
            for row_slice in text_slices(batch["text"], SLICE_BYTES):
                words, offsets = pretokenizer.split(batch["text"][row_slice])
                words = words.dictionary_encode()
                tokens = vocabulary.encode_words(words.dictionary)
                ids = to_list_array(
                    *_expand_codes(words.indices.to_numpy(), offsets, *tokens)
                )
                decoded = {"decoded": _decode(ids, vocabulary)} if with_decoded else {}
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "ids": ids, **decoded}
                )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text(docs).alias("text"))
    return texts.mapInArrow(
        encode_batches,
        "doc_id BIGINT, ids ARRAY<INT>" + ", decoded STRING" * with_decoded,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token `ids`, including added tokens, returning `doc_id` and `text`.

    Null lists are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": _decode(batch["ids"], vocabulary)}
            )

    valid_ids = F.filter(
        "ids", lambda token_id: token_id.between(0, len(vocabulary.token_offsets) - 2)
    )
    ids_df = encoded.select(F.col("doc_id").cast("long"), valid_ids.alias("ids"))
    return ids_df.mapInArrow(decode_batches, "doc_id BIGINT, text STRING")


def _decode(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    texts = []
    for row_slice in bounded_slices(flatten_list_array(ids)[1], SLICE_TOKENS):
        buffers = _expand_codes(
            *flatten_list_array(ids[row_slice]),
            vocabulary.token_bytes,
            vocabulary.token_offsets
        )
        texts += [
            text.decode("utf-8", "replace")
            for text in to_binary_array(*buffers).to_pylist()
        ]
    return pa.array(texts, pa.string())


def _expand_codes(
    codes: np.ndarray,
    offsets: np.ndarray,
    dictionary_values: np.ndarray,
    dictionary_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand lists of codes into their dictionary values, returning the flat values and new list offsets."""
    lengths = np.diff(dictionary_offsets)[codes]
    return (
        dictionary_values[ranges(dictionary_offsets[codes], lengths)],
        lengths_to_offsets(lengths)[offsets],
    )

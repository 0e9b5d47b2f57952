"""Tokenization, n-gram extraction and range sharding for n-gram tables.

Texts are lowercased (A to Z only), split on ASCII whitespace and terminated with an EOS token. Contexts are left-padded
with EOS, so every token ends an n-gram of each order. Words are identified by a 62-bit hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import (
    hash_tuples,
    mix64,
    lengths_to_offsets,
    list_parent_indices,
    ranges,
)
from hazecast.llm.frames import materialize, sanitize_text
from hazecast.llm.parcels import ShardRouter
from hazecast.llm.text_arrays import slice_batches, hash_words

# This bit is set in every word hash and in no lexicon rank. On its own, it marks the end of a text.
EOS_TOKEN = 1 << 62
NULL_ID_SENTINEL = -(2**63)
SLICE_BYTES = 1 << 22
# Caps the shard boundaries, which are shipped to every task, at 32 MB per order. Past this limit, shards get larger.
MAX_SHARDS = 1 << 22
_SAMPLES_PER_SHARD = 64
_TYPICAL_TOKEN_BYTES = 6


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's id as a non-null `doc_key`, along with its sanitized `text`."""
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return docs.select(doc_key.alias("doc_key"), sanitize_text(docs).alias("text"))


def hash_tokens(texts: pa.Array) -> np.ndarray:
    """Tokenize the texts and return their token hashes, with an EOS token after each text."""
    hashes, offsets = hash_words(pc.ascii_lower(texts))
    return np.insert((hashes >> 2).view(np.int64) | EOS_TOKEN, offsets[1:], EOS_TOKEN)


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Return the distinct key tuples, followed by the per-key sums of each value array."""
    group_ids, unique_hashes = pd.factorize(hash_tuples(keys))
    key_indices = np.empty(len(unique_hashes), np.int64)
    key_indices[group_ids] = np.arange(len(group_ids))
    return [
        keys.take(key_indices, axis=1),
        *(np.bincount(group_ids, array).astype(array.dtype) for array in values),
    ]


def find_tuple_indices(
    unique_tuples: np.ndarray, query_tuples: np.ndarray
) -> np.ndarray:
    """Return the index of each query tuple in `unique_tuples`, or -1 if it is not found."""
    return pd.Index(hash_tuples(unique_tuples)).get_indexer(hash_tuples(query_tuples))


def encode_tokens(texts: pa.Array, lexicon: pd.Index) -> np.ndarray:
    """Encode texts as the token ids stored in tables. Lexicon words use their rank, which is far shorter than a hash."""
    hashes = hash_tokens(texts)
    ranks = lexicon.get_indexer(hashes)
    return np.where(ranks < 0, hashes, ranks)


def text_offsets(token_ids: np.ndarray) -> np.ndarray:
    """Return the offsets of the texts in `token_ids`, which must end with an EOS token."""
    return np.append(0, np.flatnonzero(token_ids == token_ids[-1]) + 1)


def extract_ngrams(token_ids: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each token, as a [position in n-gram, token] array."""
    ngrams = np.empty((order, len(token_ids)), np.int64)
    starts = text_offsets(token_ids)[:-1]
    ngrams[-1] = token_ids
    for position in range(order - 2, -1, -1):
        ngrams[position, 1:] = ngrams[position + 1, :-1]
        ngrams[position, starts] = token_ids[-1]
    return ngrams


def sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return keys that sort n-grams by context (most recent word first), then by last word. Keys may collide."""
    bits_per_token = 63 // len(ngrams)
    keys = np.zeros(ngrams.shape[1], np.int64)
    for token_ids in (*ngrams[-2::-1], ngrams[-1]):
        keys = keys << bits_per_token | token_ids & ((1 << bits_per_token) - 1)
    return keys


@dataclass(frozen=True)
class Sharding:
    """Range-partitions the n-grams of one order by sort key into shards with roughly equal token counts.

    Nearly every context therefore falls in a single shard, while a hot word or phrase spans as many shards as needed.
    """

    order: int
    boundaries: np.ndarray
    route: ShardRouter

    def send(self, kind: str, tuples: np.ndarray) -> pa.RecordBatch:
        """Build shuffle blocks that route each tuple to the shard of its leading n-gram."""
        return self.route.send(kind, *self.sorted(tuples))

    def sorted(self, tuples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the tuples sorted by the key of their leading n-gram, and their shard ids."""
        keys = sort_keys(tuples[: self.order])
        sort_indices = np.argsort(keys)
        shard_starts = np.searchsorted(keys, self.boundaries, sorter=sort_indices)
        return tuples.take(sort_indices, axis=1), list_parent_indices(
            np.concatenate([[0], shard_starts, [len(keys)]])
        )

    def within(self, ngrams: np.ndarray, shards: range) -> np.ndarray:
        """Return the indices of the n-grams that belong to the given shards."""
        min_key = self.boundaries[shards[0] - 1] if shards[0] else 0
        max_key = (
            self.boundaries[shards[-1]] - 1
            if shards[-1] < len(self.boundaries)
            else 2**63 - 1
        )
        keys = sort_keys(ngrams)
        return np.flatnonzero((min_key <= keys) & (keys <= max_key))

    def shards_of(self, contexts: np.ndarray) -> list[np.ndarray]:
        """Return the first and last shard that can contain an n-gram with each context."""
        bounding_ngrams = (
            np.vstack([contexts, np.full(contexts.shape[1], word)]) for word in (0, -1)
        )
        return [
            np.searchsorted(self.boundaries, sort_keys(ngrams), "right")
            for ngrams in bounding_ngrams
        ]


def plan_layout(
    texts: DataFrame,
    order: int,
    tokens_per_shard: int,
    max_lexicon_size: int,
    fan_out: int,
) -> tuple[pd.Index, list[Sharding]]:
    """Build a lexicon of frequent words and a sharding for each n-gram order from 1 to `order`.

    Both determine only the storage layout and do not affect counts or scores, so they are estimated from a
    length-weighted sample of the texts.
    """
    hashed_texts = texts.select("text", F.xxhash64("doc_key", "text").alias("draw"))
    expected_samples = F.octet_length("text") * (
        _SAMPLES_PER_SHARD / tokens_per_shard / _TYPICAL_TOKEN_BYTES
    )
    n_samples = F.floor(expected_samples + F.pmod("draw", F.lit(1 << 30)) / (1 << 30))
    sample = materialize(hashed_texts.withColumn("picks", n_samples).where("picks > 0"))
    lexicon = _frequent_words(sample, max_lexicon_size)
    orders = range(1, order + 1)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            token_ids = encode_tokens(batch["text"], lexicon)
            counts = batch["picks"].to_numpy()
            offsets = text_offsets(token_ids)
            text_idx = list_parent_indices(lengths_to_offsets(counts))
            hashes = (
                mix64(batch["draw"].to_numpy()[text_idx] + ranges(0, counts)) >> 1
            ).view(np.int64)
            ngrams = extract_ngrams(token_ids, order)[
                :, offsets[text_idx] + hashes % np.diff(offsets)[text_idx]
            ]
            yield pa.record_batch({f"key_{n}": sort_keys(ngrams[-n:]) for n in orders})

    keys = materialize(
        sample.mapInArrow(sample_keys, ", ".join(f"key_{n} BIGINT" for n in orders))
    )
    step = max(_SAMPLES_PER_SHARD, -(-keys.count() // MAX_SHARDS))

    def build_sharding(n: int) -> Sharding:
        sorted_keys = (
            keys.select(f"key_{n}")
            .orderBy(f"key_{n}")
            .withColumn("number", F.monotonically_increasing_id())
        )
        boundaries = np.unique(
            sorted_keys.where(F.col("number") % step == 0).toArrow()[0].to_numpy()
        )[1:]
        return Sharding(n, boundaries, ShardRouter(len(boundaries) + 1, fan_out))

    return lexicon, [build_sharding(n) for n in orders]


def _frequent_words(texts: DataFrame, max_words: int) -> pd.Index:
    """Return the hashes of repeated words with a relative frequency of at least 1 / `max_words`, most frequent first."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            yield pa.record_batch(
                [*np.unique(hash_tokens(batch["text"]), return_counts=True)],
                ["word", "count"],
            )

    counts = texts.select("text").mapInArrow(count_words, "word BIGINT, count BIGINT")
    counts = materialize(
        counts.groupBy("word").agg(F.sum("count").alias("count")).where("count > 1")
    )
    total_tokens = counts.agg(F.sum("count")).first()[0] or 0
    frequent = counts.where(F.col("count") >= total_tokens / max_words).toArrow()
    return pd.Index(
        frequent.sort_by([("count", "descending"), ("word", "ascending")])[
            "word"
        ].to_numpy()
    )

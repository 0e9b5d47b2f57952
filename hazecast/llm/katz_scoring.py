"""Scores texts under a Katz backoff model.

Texts are encoded once. Each token is then shuffled to the shard of its highest-order n-gram, and on to each lower order
for as long as it backs off. Each lookup contributes a probability or a backoff weight to the token's document.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import (
    to_list_array,
    list_sums,
    mix64,
    lengths_to_offsets,
    list_parent_indices,
)
from hazecast.llm.frames import materialize
from hazecast.llm.katz import KatzModel, look_up_ngrams
from hazecast.llm.ngram_tables import (
    EOS_TOKEN,
    NULL_ID_SENTINEL,
    SLICE_BYTES,
    Sharding,
    encode_tokens,
    select_keyed_texts,
    extract_ngrams,
    text_offsets,
    sum_by_key,
)
from hazecast.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShardRouter,
    apply_per_shard,
    gather_tuples,
    filter_by_kind,
    pack,
    unpack,
)
from hazecast.llm.text_arrays import slice_batches

# Partial scores are rounded to multiples of this value because their low-order bits would not compress.
_SCORE_RESOLUTION = 2.0**-42
# Shard load is estimated by sampling one in this many tokens.
_TOKENS_PER_PROBE = 64

# Shuffle block kinds and their tuple fields.
_TOKENS = "tokens"  # n-gram, document key
_SCORES = "scores"  # document key, log10 probability


def score_texts(
    docs: DataFrame, model: KatzModel, waves: int = 6, task_tokens: int = 1 << 21
) -> DataFrame:
    """Return `n_tokens`, `n_known` (in-vocabulary tokens), `base_score` and `score` (log10 probability) per `doc_id`.

    `base_score` is the log10 probability under an add-one smoothed unigram baseline. A null text is treated as empty
    and has only an EOS token. Rows that share an id, including null, are scored separately and summed. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.

    The highest-order shards are processed in `waves` passes, which divides the scratch space needed for their shuffle.
    A shard expected to receive more than `task_tokens` tokens is salted to mitigate skew.
    """
    encoded = materialize(_encode_texts(docs, model.lexicon))
    top_sharding = model.tables[-1].sharding
    baseline = materialize(_unigram_baseline(encoded, model))
    hot_shards = materialize(
        _find_hot_shards(
            encoded, [table.sharding for table in model.tables], task_tokens
        )
    )
    total_tokens = baseline.agg(F.sum("n_tokens")).first()[0] or 0
    doc_router = ShardRouter(
        total_tokens // task_tokens + 1, top_sharding.route.fan_out
    )

    def route_tokens(shards: range) -> DataFrame:
        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_keys, token_ids in _iter_encoded_slices(batches):
                ngrams = extract_ngrams(token_ids, top_sharding.order)
                indices = top_sharding.within(ngrams, shards)
                token_doc_keys = doc_keys[
                    list_parent_indices(
                        np.searchsorted(indices, text_offsets(token_ids))
                    )
                ]
                yield top_sharding.send(
                    _TOKENS, np.vstack([ngrams.take(indices, axis=1), token_doc_keys])
                )

        # The slices are materialized, so a retried task emits the same shuffle blocks in the same order.
        return encoded.mapInArrow(route_batches, SHUFFLE_BLOCK_SCHEMA).withColumn(
            "sender", F.monotonically_increasing_id()
        )

    def score_order(
        blocks: DataFrame, order: int, shards: range | None = None
    ) -> DataFrame:
        table = model.tables[order - 1]
        lower_sharding = model.tables[order - 2].sharding if order > 1 else None
        rows = (
            table.parcels.where(F.col("shard").between(shards[0], shards[-1]))
            if shards
            else table.parcels
        )
        salted = _salt_hot_shards(
            rows,
            table.sharding.route.deliver(blocks),
            hot_shards.where(F.col("order") == order),
        )
        return materialize(
            apply_per_shard(
                salted,
                _make_scorer(order, table.discounts, lower_sharding, doc_router),
                "copy",
            )
        )

    shard_ids = range(top_sharding.route.shards)
    wave_size = -(-top_sharding.route.shards // waves)
    outputs = [
        score_order(
            route_tokens(shard_ids[i : i + wave_size]),
            top_sharding.order,
            shard_ids[i : i + wave_size],
        )
        for i in shard_ids[::wave_size]
    ]
    outputs = [reduce(DataFrame.union, outputs)]
    for order in range(top_sharding.order - 1, 0, -1):
        outputs.append(score_order(filter_by_kind(outputs[-1], _TOKENS), order))

    def sum_scores(blocks: pa.Table) -> pa.Table:
        doc_keys, scores = gather_tuples(blocks, _SCORES, 2)
        doc_keys, scores = sum_by_key(doc_keys[None], scores.view(np.float64))
        return pa.table({"doc_key": doc_keys[0], "score": scores})

    scores = doc_router.deliver(
        filter_by_kind(reduce(DataFrame.union, outputs), _SCORES)
    )
    scores = scores.groupBy("shard").applyInArrow(
        sum_scores, "doc_key BIGINT, score DOUBLE"
    )
    doc_id = F.nullif("doc_key", F.lit(NULL_ID_SENTINEL)).alias("doc_id")
    return baseline.join(scores, "doc_key").select(
        doc_id, "n_tokens", "n_known", "base_score", "score"
    )


def _encode_texts(docs: DataFrame, lexicon: pd.Index) -> DataFrame:
    """Return one row per slice of texts, containing their document keys and packed token ids."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            packed_tokens = pack(encode_tokens(batch["text"], lexicon)[None])
            yield pa.record_batch(
                {"doc_keys": [batch["doc_key"].to_numpy()], "tokens": [packed_tokens]}
            )

    return select_keyed_texts(docs).mapInArrow(
        encode_batches, "doc_keys ARRAY<BIGINT>, tokens BINARY"
    )


def _iter_encoded_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for doc_keys, packed_tokens in zip(batch["doc_keys"], batch["tokens"]):
            yield doc_keys.values.to_numpy(), unpack(packed_tokens.as_buffer())[0]


def _make_scorer(
    order: int,
    discounts: np.ndarray,
    lower_sharding: Sharding | None,
    doc_router: ShardRouter,
) -> Callable[[int, pa.Table], Iterable[pa.RecordBatch]]:
    """Build a scorer for one n-gram order that emits partial document scores and forwards the tokens that back off."""

    def score_shard(_: int, blocks: pa.Table) -> Iterator[pa.RecordBatch]:
        tokens = gather_tuples(blocks, _TOKENS, order + 1)
        factors, seen = look_up_ngrams(blocks, tokens[:-1], discounts)
        doc_keys, scores = sum_by_key(tokens[-1:], np.log10(factors))
        scores = np.rint(scores / _SCORE_RESOLUTION) * _SCORE_RESOLUTION
        partial_scores = np.vstack([doc_keys, scores.view(np.int64)]).take(
            np.argsort(doc_keys[0]), axis=1
        )
        yield doc_router.send(
            _SCORES,
            partial_scores,
            (mix64(partial_scores[0]) % doc_router.shards).view(np.int64),
        )
        if lower_sharding:
            yield lower_sharding.send(_TOKENS, tokens[1:].compress(~seen, axis=1))

    return score_shard


def _find_hot_shards(
    encoded: DataFrame, shardings: list[Sharding], task_tokens: int
) -> DataFrame:
    """Return `order`, `shard` and the required `copies` for shards that may receive more than `task_tokens` tokens."""

    def sample_load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, token_ids in _iter_encoded_slices(batches):
            indices = np.random.default_rng(len(token_ids)).integers(
                len(token_ids), size=len(token_ids) // _TOKENS_PER_PROBE
            )
            ngrams = extract_ngrams(token_ids, len(shardings)).take(indices, axis=1)
            for sharding in shardings:
                shard, counts = np.unique(
                    sharding.sorted(ngrams[-sharding.order :])[1], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "order": np.full_like(shard, sharding.order),
                        "shard": shard,
                        "probes": counts,
                    }
                )

    samples = encoded.mapInArrow(
        sample_load, "order BIGINT, shard BIGINT, probes BIGINT"
    ).groupBy("order", "shard")
    return samples.agg(
        F.ceil(F.sum("probes") * _TOKENS_PER_PROBE / task_tokens).alias("copies")
    ).where("copies > 1")


def _salt_hot_shards(
    table: DataFrame, tokens: DataFrame, hot_shards: DataFrame
) -> DataFrame:
    """Union both inputs with a salt column `copy`, replicating hot shards and spreading tokens across the replicas."""
    # Safe to broadcast: there is at most one row per shard, and the shard count is bounded.
    table, tokens = (
        df.join(F.broadcast(hot_shards), "shard", "left").fillna(1, "copies")
        for df in (table, tokens)
    )
    replicated = table.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    return replicated.union(
        tokens.withColumn("copy", F.pmod(F.hash("sender"), "copies"))
    )


def _unigram_baseline(encoded: DataFrame, model: KatzModel) -> DataFrame:
    """Compute token counts and the add-one smoothed unigram score for each document.

    Lexicon words use a map-side lookup. The remaining words, none of which is a hot key in training, use a join.
    """
    unigrams = model.tables[0].rows().toDF("word", "count")
    ranks, counts = (
        column.to_numpy()
        for column in unigrams.where(F.col("word") < EOS_TOKEN).toArrow().columns
    )
    log_counts = np.bincount(
        ranks, np.log10(counts + 1), len(model.lexicon) + 1
    ).astype(np.float64)

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_keys, token_ids in _iter_encoded_slices(batches):
            offsets = text_offsets(token_ids)
            rare = to_list_array(
                token_ids[token_ids >= EOS_TOKEN],
                lengths_to_offsets(list_sums(token_ids >= EOS_TOKEN, offsets)),
            )
            log_sums = np.add.reduceat(
                log_counts.take(token_ids, mode="clip"), offsets[:-1]
            )
            yield pa.record_batch(
                {
                    "doc_key": doc_keys,
                    "n_tokens": np.diff(offsets),
                    "logs": log_sums,
                    "rare": rare,
                }
            )

    stats = encoded.mapInArrow(
        compute_stats,
        "doc_key BIGINT, n_tokens BIGINT, logs DOUBLE, rare ARRAY<BIGINT>",
    )
    frequent = stats.selectExpr(
        "doc_key", "n_tokens", "n_tokens - size(rare) AS n_known", "logs"
    )
    rare = stats.select("doc_key", F.explode("rare").alias("word")).join(
        unigrams, "word"
    )
    partial_sums = frequent.union(
        rare.selectExpr("doc_key", "0", "1", "log10(count + 1)")
    )
    log_denominator = float(np.log10(model.train_tokens + model.tables[0].size + 1))
    return partial_sums.groupBy("doc_key").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        (F.sum("logs") - F.sum("n_tokens") * log_denominator).alias("base_score"),
    )

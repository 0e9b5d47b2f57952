"""An n-gram language model with Katz backoff (Katz, 1987), fitted shard by shard.

    P(w | h) = c*(h w) / c(h)        if h w was seen, where c* is the count after Good-Turing discounting
             = a(h) P(w | h')        otherwise, where h' is h without its oldest word

The backoff weight a(h) redistributes exactly the discounted mass to words not seen after h, so each context's
probabilities sum to 1. The mass discounted from unigrams is the unknown-word probability. A context with no discounted
mass reserves one extra count, so no text has zero probability. N-grams are not pruned and the vocabulary is unlimited.

Each order has sharded tables of counts and backoff weights. Counts are computed from the highest order down, with each
shard sending its suffix totals to the next lower order. Weights are computed from the lowest order up, with each shard
receiving the probabilities of its suffixes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.arrays import hash_tuples, ranges, run_offsets
from hazecast.llm.frames import WRITER_OPTIONS, materialize
from hazecast.llm.ngram_tables import (
    SLICE_BYTES,
    Sharding,
    encode_tokens,
    select_keyed_texts,
    extract_ngrams,
    plan_layout,
    find_tuple_indices,
    sort_keys,
    sum_by_key,
)
from hazecast.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShardRouter,
    apply_per_shard,
    gather_tuples,
    make_local_block,
    filter_by_kind,
    unpack,
)
from hazecast.llm.text_arrays import slice_batches

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

# Shuffle block kinds and their tuple fields.
_COUNTS = "counts"  # n-gram, count, source shard (suffixes only)
_NGRAMS = "n-grams"  # n-gram, count
_SUMMARY = "summary"  # per shard: token count, n-gram count, number of n-grams seen 0, 1, 2 ... times
_LOWER_ORDER = "shorter"  # suffix, probability
_SUMS = "sums"  # context, count, discounted mass, total lower-order probability of the observed words
_WEIGHTS = "weights"  # count and backoff weight of each context, in the order of the shard's n-grams
_SPLIT_WEIGHTS = "split weights"  # context, count, backoff weight; overrides _WEIGHTS for contexts that span shards


@dataclass(frozen=True)
class NgramTable:
    """Materialized counts and backoff weights for `size` distinct n-grams, built from `tokens` training tokens.

    `discounts[c]` is the discount factor for count c.
    """

    sharding: Sharding
    parcels: DataFrame
    discounts: np.ndarray
    tokens: int
    size: int

    def rows(self) -> DataFrame:
        """Return one row per n-gram, with token IDs `word_1` to `word_n` and its `count`."""
        column_names = [*(f"word_{i + 1}" for i in range(self.sharding.order)), "count"]

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                block.as_buffer() for batch in batches for block in batch["parcel"]
            )
            return (pa.record_batch([*unpack(block)], column_names) for block in blocks)

        return filter_by_kind(self.parcels, _NGRAMS).mapInArrow(
            unpack_batches, ", ".join(f"{name} BIGINT" for name in column_names)
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted model: one n-gram table per order, starting at 1, and the lexicon used to encode tokens."""

    tables: list[NgramTable]
    lexicon: pd.Index

    @property
    def train_tokens(self) -> int:
        """The number of tokens the model was trained on."""
        return self.tables[0].tokens

    def save(self, path: str) -> None:
        """Write the model to a new directory: first the tables, partitioned by order and kind, then layout metadata."""
        layout = []
        for table in self.tables:
            order = table.sharding.order
            boundaries = table.sharding.boundaries
            router = table.sharding.route
            table.parcels.write.options(**WRITER_OPTIONS).partitionBy("kind").parquet(
                f"{path}/tables/order={order}"
            )
            stats = {
                "discounts": table.discounts,
                "tokens": table.tokens,
                "size": table.size,
            }
            layout.append(
                {"boundaries": boundaries, "fan_out": router.fan_out, **stats}
            )
        metadata = pa.table({"lexicon": [self.lexicon.to_numpy()], "orders": [layout]})
        self.tables[0].parcels.sparkSession.createDataFrame(metadata).write.parquet(
            f"{path}/layout"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a model written by `save`."""
        (layout,), tables = spark.read.parquet(f"{path}/layout").collect(), []
        for order, metadata in enumerate(layout.orders, 1):
            blocks = spark.read.schema(
                f"{SHUFFLE_BLOCK_SCHEMA}, sender BIGINT"
            ).parquet(f"{path}/tables/order={order}")
            blocks = blocks.select("kind", "shard", "parcel", "sender")
            router = ShardRouter(len(metadata.boundaries) + 1, metadata.fan_out)
            sharding = Sharding(order, np.array(metadata.boundaries, np.int64), router)
            tables.append(
                NgramTable(
                    sharding,
                    blocks,
                    np.array(metadata.discounts),
                    metadata.tokens,
                    metadata.size,
                )
            )
        return cls(tables, pd.Index(layout.lexicon, np.int64))


def fit_katz(
    docs: DataFrame,
    order: int = 3,
    shard_tokens: int = 1 << 20,
    lexicon_words: int = 1 << 22,
    fan_out: int = 512,
) -> KatzModel:
    """Fit a Katz backoff model on the full `text` of every row. Nulls are treated as empty and duplicates are counted.

    The arguments after `order` affect only memory and speed: `shard_tokens` is the number of tokens per shard,
    `lexicon_words` caps the lexicon sent to every task, and `fan_out` caps the shuffle blocks per sender. A model
    fitted on no rows has an empty vocabulary and scores every text as 0.
    """
    texts = select_keyed_texts(docs)
    lexicon, shardings = plan_layout(texts, order, shard_tokens, lexicon_words, fan_out)
    top_sharding = shardings[-1]

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            ngrams, shards = top_sharding.sorted(
                extract_ngrams(encode_tokens(batch["text"], lexicon), order)
            )
            runs = run_offsets(*ngrams)
            yield top_sharding.route.send(
                _COUNTS,
                np.vstack([ngrams.take(runs[:-1], 1), np.diff(runs)]),
                shards[runs[:-1]],
            )

    partial_counts = (
        texts.select("text")
        .mapInArrow(compute_partial_counts, SHUFFLE_BLOCK_SCHEMA)
        .withColumn("sender", F.spark_partition_id())
    )
    counts_by_order = []
    for sharding, lower_sharding in reversed(list(zip(shardings, [None, *shardings]))):
        counts_by_order.insert(
            0, materialize(_count_ngrams(partial_counts, sharding, lower_sharding))
        )
        partial_counts = filter_by_kind(counts_by_order[0], _COUNTS)
    tables = []
    for sharding, blocks in zip(shardings, counts_by_order):
        tables.append(
            _build_ngram_table(blocks, sharding, tables[-1] if tables else None)
        )
    return KatzModel(tables, lexicon)


def good_turing_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Compute Katz discount factors for counts 0 to `MAX_DISCOUNTED_COUNT` + 1.

    `count_of_counts[c]` is the number of n-grams seen c times. Estimates outside (0, 1), which can occur on small or
    repetitive corpora, fall back to 1.
    """
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    mass = np.arange(MAX_DISCOUNTED_COUNT + 2) * count_of_counts
    with np.errstate(divide="ignore", invalid="ignore"):
        factors = (mass[counts + 1] / mass[counts] - mass[-1] / mass[1]) / (
            1 - mass[-1] / mass[1]
        )
    return np.concatenate(
        [[1], np.where((factors > 0) & (factors < 1), factors, 1), [1]]
    )


def _count_ngrams(
    partial_counts: DataFrame, sharding: Sharding, lower_sharding: Sharding | None
) -> DataFrame:
    """Aggregate n-gram counts and summary statistics per shard, and emit suffix counts for the next lower order."""

    def aggregate_shard(shard: int, blocks: pa.Table) -> Iterator[pa.RecordBatch]:
        partials = gather_tuples(blocks, _COUNTS, sharding.order + 1)
        ngrams, counts = sum_by_key(partials[:-1], partials[-1])
        yield make_local_block(
            _NGRAMS,
            np.vstack([ngrams, counts]).take(np.argsort(sort_keys(ngrams)), axis=1),
            shard,
        )
        count_of_counts = np.bincount(
            counts[counts <= MAX_DISCOUNTED_COUNT + 1],
            minlength=MAX_DISCOUNTED_COUNT + 2,
        )
        yield make_local_block(
            _SUMMARY,
            np.array([counts.sum(), len(counts), *count_of_counts])[:, None],
            shard,
        )
        if lower_sharding:
            suffixes, totals = sum_by_key(ngrams[1:], counts)
            yield lower_sharding.send(
                _COUNTS, np.vstack([suffixes, totals, np.full_like(totals, shard)])
            )

    return apply_per_shard(sharding.route.deliver(partial_counts), aggregate_shard)


def _build_ngram_table(
    count_blocks: DataFrame, sharding: Sharding, lower_table: NgramTable | None
) -> NgramTable:
    """Build the table for one order by computing discounts and backoff weights from its counts."""
    order, router = sharding.order, sharding.route
    summaries = gather_tuples(
        filter_by_kind(count_blocks, _SUMMARY).toArrow(),
        _SUMMARY,
        MAX_DISCOUNTED_COUNT + 4,
    )
    num_tokens, num_ngrams, *count_of_counts = summaries.sum(axis=1).tolist()
    discounts = good_turing_discounts(np.array(count_of_counts))

    def compute_shard_weights(shard: int, blocks: pa.Table) -> Iterator[pa.RecordBatch]:
        ngrams = gather_tuples(blocks, _NGRAMS, order + 1)
        suffixes = gather_tuples(blocks, _LOWER_ORDER, order)
        counts, lower_probs = ngrams[-1], np.zeros(ngrams.shape[1])
        if order > 1:
            lower_probs = suffixes[-1].view(np.float64)[
                find_tuple_indices(suffixes[:-1], ngrams[1:-1])
            ]
        discounted_mass = counts * (1 - discounts.take(counts, mode="clip"))
        sums = np.vstack(
            [
                arr.view(np.int64)
                for arr in sum_by_key(ngrams[:-2], counts, discounted_mass, lower_probs)
            ]
        )
        first_shard, last_shard = sharding.shards_of(sums[:-3])
        yield make_local_block(_WEIGHTS, _compute_backoff_weights(sums)[-2:], shard)
        yield router.send(
            _SUMS,
            sums.compress(first_shard < last_shard, axis=1),
            first_shard[first_shard < last_shard],
        )

    def compute_split_weights(_: int, blocks: pa.Table) -> Iterator[pa.RecordBatch]:
        partial_sums = gather_tuples(blocks, _SUMS, order + 2)
        sums = sum_by_key(
            partial_sums[:-3], partial_sums[-3], *partial_sums[-2:].view(np.float64)
        )
        first_shard, last_shard = sharding.shards_of(sums[0])
        weights = _compute_backoff_weights(
            np.vstack([arr.view(np.int64) for arr in sums])
        )
        yield router.send(
            _SPLIT_WEIGHTS,
            np.repeat(weights, last_shard - first_shard + 1, axis=1),
            ranges(first_shard, last_shard - first_shard + 1),
        )

    input_blocks = ngram_blocks = filter_by_kind(count_blocks, _NGRAMS)
    if lower_table:
        input_blocks = ngram_blocks.union(
            router.deliver(
                _send_suffix_probabilities(
                    filter_by_kind(count_blocks, _COUNTS), lower_table, router
                )
            )
        )
    weight_blocks = materialize(apply_per_shard(input_blocks, compute_shard_weights))
    split_weights = materialize(
        router.deliver(
            apply_per_shard(
                router.deliver(filter_by_kind(weight_blocks, _SUMS)),
                compute_split_weights,
            )
        )
    )
    table_blocks = ngram_blocks.union(filter_by_kind(weight_blocks, _WEIGHTS)).union(
        split_weights
    )
    return NgramTable(sharding, table_blocks, discounts, num_tokens, num_ngrams)


def _compute_backoff_weights(sums: np.ndarray) -> np.ndarray:
    discounted_mass = sums[-2].view(np.float64)
    lower_order_mass = sums[-1].view(np.float64)
    total = sums[-3] + (discounted_mass == 0)
    backoff = (
        np.where(discounted_mass == 0, 1, discounted_mass)
        / total
        / (1 - lower_order_mass)
    )
    return np.vstack([sums[:-3], total, backoff.view(np.int64)])


def _send_suffix_probabilities(
    suffixes: DataFrame, table: NgramTable, reply_router: ShardRouter
) -> DataFrame:
    """Look up each suffix's probability and send it back to the suffix's source shard."""
    order = table.sharding.order
    discounts = table.discounts

    def look_up_suffixes(_: int, blocks: pa.Table) -> Iterator[pa.RecordBatch]:
        requests = gather_tuples(blocks, _COUNTS, order + 2)
        probs, _ = look_up_ngrams(blocks, requests[:order], discounts)
        yield reply_router.send(
            _LOWER_ORDER,
            np.vstack([requests[:order], probs.view(np.int64)]),
            requests[-1],
        )

    return apply_per_shard(
        table.parcels.union(table.sharding.route.deliver(suffixes)), look_up_suffixes
    )


def look_up_ngrams(
    blocks: pa.Table, queries: np.ndarray, discounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's probability (or its context's backoff weight if unseen) and a mask of the seen n-grams."""
    ngrams, split_weights = (
        gather_tuples(blocks, kind, len(queries) + 1)
        for kind in (_NGRAMS, _SPLIT_WEIGHTS)
    )
    match_idx = find_tuple_indices(ngrams[:-1], queries)
    unseen = np.flatnonzero(match_idx < 0)
    context_hashes = [
        hash_tuples(words)
        for words in (
            ngrams[:-2],
            split_weights[:-2],
            queries[:-1].take(unseen, axis=1),
        )
    ]
    context_ids, unique_contexts = pd.factorize(np.concatenate(context_hashes))
    ngram_contexts, split_contexts, unseen_contexts = np.split(
        context_ids, np.cumsum([len(arr) for arr in context_hashes[:-1]])
    )

    totals = np.ones(len(unique_contexts))
    backoffs = np.ones(len(unique_contexts))
    local_weights = gather_tuples(blocks, _WEIGHTS, 2)
    for indices, weights in (
        (slice(local_weights.shape[1]), local_weights),
        (split_contexts, split_weights),
    ):
        totals[indices], backoffs[indices] = weights[-2], weights[-1].view(np.float64)
    factors = np.append(
        ngrams[-1] * discounts.take(ngrams[-1], mode="clip") / totals[ngram_contexts], 0
    )[match_idx]
    factors[unseen] = backoffs[unseen_contexts]
    return factors, match_idx >= 0

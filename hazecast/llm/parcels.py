"""Packs thousands of integer tuples into each row, for shuffles that carry one tuple per token of a corpus.

A trigram takes about 30 bytes in a shuffle as its own row, but only about six in a packed block. Each block row has a
destination `shard` and a `kind` that identifies its payload. Tuples are represented as int64 matrices with one row
per field.

When the blocks for one destination must be spread over several tasks, they are salted by `sender`. A retried task may
order its tuples differently, but each tuple keeps its sender, so routing stays deterministic.
"""

import math
import zlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import run_offsets

SHUFFLE_BLOCK_SCHEMA = "kind STRING, shard BIGINT, parcel BINARY"
_ARROW_SCHEMA = pa.schema(
    {"kind": pa.string(), "shard": pa.int64(), "parcel": pa.binary()}
)
_ESCAPE = (1 << 24) - 1


@dataclass(frozen=True)
class ShardRouter:
    """Routes each tuple to one of `shards` destination shards.

    A sender writes at most `fan_out` blocks; otherwise they would be nearly empty on a large corpus. With more shards
    than that, blocks are addressed to shard ranges and repacked in stages, one shuffle per factor of `fan_out`.
    """

    shards: int
    fan_out: int = 512

    def send(
        self, kind: str, tuples: np.ndarray, shard_ids: np.ndarray
    ) -> pa.RecordBatch:
        """Pack tuples into blocks addressed for the first routing stage."""
        return _pack_by_destination(kind, tuples, shard_ids, self._strides()[0])

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Repack blocks from `send` until each targets a single shard. Requires the `sender` column."""
        for stride, next_stride in pairwise(self._strides()):
            salted = blocks.withColumn(
                "salt", F.pmod(F.xxhash64("sender"), F.lit(stride))
            )
            blocks = apply_per_shard(
                salted, _make_repacker(next_stride), "kind", "salt"
            )
        return blocks

    def _strides(self) -> list[int]:
        """Return the number of shards per destination at each stage. All stages have about the same fan-out."""
        num_stages = max(1, math.ceil(math.log(self.shards, self.fan_out)))
        return [
            math.ceil(self.shards ** (1 / num_stages)) ** stage
            for stage in reversed(range(num_stages))
        ]


def apply_per_shard(
    blocks: DataFrame,
    func: Callable[[int, pa.Table], Iterable[pa.RecordBatch]],
    *extra_keys: str,
) -> DataFrame:
    """Call `func` with the shard id and blocks of each group, and tag the resulting blocks with a `sender`."""

    def apply_to_group(key: tuple, group_blocks: pa.Table) -> pa.Table:
        key_values = [scalar.as_py() for scalar in key]
        result = pa.Table.from_batches(func(key_values[0], group_blocks), _ARROW_SCHEMA)
        return result.append_column(
            "sender", pa.repeat(zlib.crc32(repr(key_values).encode()), len(result))
        )

    return blocks.groupBy("shard", *extra_keys).applyInArrow(
        apply_to_group, f"{SHUFFLE_BLOCK_SCHEMA}, sender BIGINT"
    )


def filter_by_kind(blocks: DataFrame, kind: str) -> DataFrame:
    """Return the blocks of the given kind."""
    return blocks.where(F.col("kind") == kind)


def make_local_block(kind: str, tuples: np.ndarray, shard_id: int) -> pa.RecordBatch:
    """Pack tuples into a single block that stays in its current shard."""
    return pa.record_batch([[kind], [shard_id], [pack(tuples)]], _ARROW_SCHEMA)


def gather_tuples(blocks: pa.Table, kind: str, num_fields: int) -> np.ndarray:
    """Unpack all blocks of the given kind and return the first `num_fields` fields of each tuple."""
    payloads = blocks["parcel"].filter(pc.equal(blocks["kind"], kind))
    return np.hstack(
        [
            np.empty((num_fields, 0), np.int64),
            *(unpack(payload.as_buffer())[:num_fields] for payload in payloads),
        ]
    )


def pack(tuples: np.ndarray) -> bytes:
    """Serialize and compress a tuple matrix, delta-encoding fields that are mostly ascending.

    Small values are split into byte planes, which compress better. Larger values are appended at full width.
    """
    values = tuples.view(np.uint64)
    clipped = np.minimum(values, _ESCAPE).astype(np.uint32, order="C")
    overflow = values[clipped == _ESCAPE]
    delta_flags = [
        np.count_nonzero(field[1:] < field[:-1]) < len(field) // 8 for field in clipped
    ]
    for field in compress(clipped, delta_flags):
        field[1:] = np.diff(field)
    content = b"".join(
        [
            *((clipped >> shift).astype(np.uint8) for shift in (0, 8, 16)),
            overflow,
            bytes(map(int, delta_flags)),
        ]
    )
    return np.array([*tuples.shape, len(content)], np.int64).tobytes() + pa.compress(
        content, "zstd", asbytes=True
    )


def unpack(payload: bytes | pa.Buffer) -> np.ndarray:
    """Deserialize a tuple matrix written by `pack`."""
    num_fields, num_tuples, content_size = np.frombuffer(payload, np.int64, 3).tolist()
    content = np.frombuffer(
        pa.decompress(payload[24:], content_size, "zstd", asbytes=True), np.uint8
    )
    low, middle, high = content[: 3 * num_fields * num_tuples].reshape(
        3, num_fields, num_tuples
    )
    clipped = (high.astype(np.uint32) << 8 | middle) << 8 | low
    for field in compress(clipped, content[-num_fields:]):
        field[:] = field.cumsum(dtype=np.uint32) & _ESCAPE
    values = clipped.astype(np.int64)
    values[clipped == _ESCAPE] = content[
        3 * num_fields * num_tuples : -num_fields
    ].view(np.int64)
    return values


def _pack_by_destination(
    kind: str, tuples: np.ndarray, shard_ids: np.ndarray, stride: int
) -> pa.RecordBatch:
    tuples, destinations = (
        (tuples, shard_ids)
        if stride == 1
        else (np.vstack([tuples, shard_ids]), shard_ids // stride)
    )
    if (destinations[1:] < destinations[:-1]).any():
        order = np.argsort(
            destinations.astype(np.min_scalar_type(destinations.max())), kind="stable"
        )
        tuples, destinations = tuples.take(order, axis=1), destinations[order]
    offsets = run_offsets(destinations)
    payloads = [pack(tuples[:, start:end]) for start, end in pairwise(offsets)]
    return pa.record_batch(
        [[kind] * len(payloads), destinations[offsets[:-1]], payloads], _ARROW_SCHEMA
    )


def _make_repacker(stride: int) -> Callable[[int, pa.Table], list[pa.RecordBatch]]:
    def repack(_: int, blocks: pa.Table) -> list[pa.RecordBatch]:
        tuples = np.hstack(
            [unpack(payload.as_buffer()) for payload in blocks["parcel"]]
        )
        return [
            _pack_by_destination(
                blocks["kind"][0].as_py(), tuples[:-1], tuples[-1], stride
            )
        ]

    return repack

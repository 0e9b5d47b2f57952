"""Exact set membership as a column expression, using a Bloom filter cascade (Larisch et al., 2017).

The first filter holds the member keys. The second holds the first filter's false positives from the universe, the
third holds the member keys that are false positives of the second, and so on until no false positives remain. A key
in the universe is a member if and only if it passes an odd number of consecutive filters. Results may be incorrect
for keys outside the universe.

Filters are built and probed with built-in Spark functions.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.frames import materialize

# A low rate costs a few more bits per key than the smallest cascade, but needs far fewer levels and thus Spark jobs.
FALSE_POSITIVE_RATE = 1 / 256


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit words. The seed gives each cascade level different false positives."""

    seed: int
    probes: int
    words: tuple[int, ...]

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, error_rate: float, seed: int
    ) -> "BloomFilter":
        """Build a filter from the `key` column, sized for `num_keys` values."""
        probes = math.ceil(-math.log2(error_rate))
        words = [0] * math.ceil(num_keys * probes / math.log(2) / 64)
        bits_df = keys.select(
            F.explode(
                F.array(*_bit_positions(F.col("key"), seed, probes, len(words)))
            ).alias("bit")
        )
        words_df = bits_df.groupBy(F.shiftright("bit", 6)).agg(
            F.expr("bit_or(shiftleft(1L, int(bit & 63)))")
        )
        for word_idx, word in words_df.collect():
            words[word_idx] = word
        return cls(seed, probes, tuple(words))

    def may_contain(self, key: Column) -> Column:
        """Check whether the key may be in the filter. False positives are possible, false negatives are not."""
        # Sending one string to the JVM is far faster than many literals, and it is constant-folded into an array.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "ARRAY<BIGINT>"
        )
        bits = F.array(*_bit_positions(key, self.seed, self.probes, len(self.words)))
        return F.forall(
            bits,
            lambda bit: F.getbit(words[F.shiftright(bit, 6)], (bit % 64).cast("int"))
            == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    """A cascade of Bloom filters, stored in lookup order."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls,
        members: DataFrame,
        universe: DataFrame,
        error_rate: float = FALSE_POSITIVE_RATE,
    ) -> "BloomCascade":
        """Build the cascade from two DataFrames with a non-null `key` column. Duplicate keys are allowed.

        The universe is scanned twice, and only keys that pass the first filter are shuffled. That filter is sized to
        produce fewer false positives than there are members. For r members among u keys, the cascade therefore uses
        about 1.44 r log2(u / r) bits, plus at most 24 bits per member.
        """
        included = materialize(members.select("key").distinct())
        if not (num_keys := included.count()):
            return cls(())
        levels = [
            BloomFilter.of(
                included,
                num_keys,
                min(error_rate, num_keys / max(universe.count(), 1)),
                seed=0,
            )
        ]
        candidates = (
            universe.select("key").where(levels[0].may_contain(F.col("key"))).distinct()
        )
        included, excluded = (
            materialize(candidates.join(included, "key", "left_anti")),
            included,
        )
        while num_keys := included.count():
            levels.append(
                BloomFilter.of(included, num_keys, error_rate, seed=len(levels))
            )
            included, excluded = (
                materialize(excluded.where(levels[-1].may_contain(F.col("key")))),
                included,
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test membership for a key in the universe. Later levels rule out each level's false positives."""
        return reduce(
            lambda acc, level: level.may_contain(key) & ~acc,
            reversed(self.levels),
            F.lit(False),
        )


def _bit_positions(key: Column, seed: int, probes: int, num_words: int) -> list[Column]:
    return [
        F.pmod(F.xxhash64(F.lit(seed), F.lit(probe), key), F.lit(64 * num_words))
        for probe in range(probes)
    ]

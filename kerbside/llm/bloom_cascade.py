"""Exact set membership as a column expression: a cascade of Bloom filters over a known universe of keys.

Level 0 holds the member keys. Level 1 holds the non-member keys that pass level 0, level 2 the member
keys that pass level 1, and so on until a level has no false positives (Larisch et al., "CRLite", 2017).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.scratch import Checkpoint, pin

# Upper bound on cascade size per member key, even as text in a query plan and over a universe of 2 ** 60 keys.
BYTES_PER_KEY = 40


def _bit_index(key: Column, level: int, probe: Column, num_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(level), probe, key), F.lit(64 * num_words))


@dataclass(frozen=True)
class BloomFilter:
    level: int
    probes: int
    words: tuple[int, ...]

    @classmethod
    def of(
        cls, keys: Checkpoint, level: int, false_positive_rate: float
    ) -> "BloomFilter":
        """Build the filter with a distributed aggregation. Only the bit array is collected to the driver."""
        num_probes = max(round(-math.log2(false_positive_rate)), 1)
        num_words = math.ceil(keys.rows * num_probes / math.log(2) / 64)
        probes_df = keys.frame.select(
            "key", F.explode(F.sequence(F.lit(1), F.lit(num_probes))).alias("probe")
        )
        bits_df = probes_df.select(
            _bit_index(F.col("key"), level, F.col("probe"), num_words).alias("bit")
        )
        words = dict(
            bits_df.groupBy(F.expr("bit DIV 64"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
            .collect()
        )
        return cls(
            level, num_probes, tuple(words.get(index, 0) for index in range(num_words))
        )

    def might_contain(self, key: Column) -> Column:
        # The optimiser folds this into one constant; an array of literals would add an expression node per word.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_bit_set(probe: Column) -> Column:
            bit = _bit_index(key, self.level, probe, len(self.words))
            return (
                F.bit_get(
                    F.get(words, F.shiftright(bit, 6).cast("int")),
                    (bit % 64).cast("int"),
                )
                == 1
            )

        return F.forall(F.sequence(F.lit(1), F.lit(self.probes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, members_df: DataFrame, universe_df: DataFrame) -> "BloomCascade":
        """Build a cascade from two DataFrames with a non-null ``key`` column. Duplicate keys are allowed.

        Level 0 is sized to produce about as many false positives as there are members. The cascade therefore takes a
        few bytes per member regardless of universe size, and the universe is scanned but never shuffled. Every task
        receives the whole cascade, so the caller must limit the member count using ``BYTES_PER_KEY``.
        """
        included = pin(members_df.select("key").distinct(), "listed-keys")
        if not included.rows:
            return cls(())
        universe_size = universe_df.agg(F.approx_count_distinct("key")).first()[0]
        levels = [
            BloomFilter.of(included, 0, min(included.rows / max(universe_size, 1), 0.5))
        ]
        positives_df = (
            universe_df.where(levels[0].might_contain(F.col("key")))
            .select("key")
            .distinct()
        )
        excluded = included
        included = pin(
            positives_df.join(included.frame, "key", "anti"), "false-positives"
        )
        while included.rows:
            # Small levels use little space, so lower their false positive rate to avoid the jobs for extra levels.
            levels.append(
                BloomFilter.of(
                    included, len(levels), 0.5 if included.rows > 100_000 else 1 / 256
                )
            )
            positives_df = excluded.frame.where(levels[-1].might_contain(F.col("key")))
            excluded = included
            included = pin(positives_df, "false-positives")
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test whether a key is a member. The result is exact only for keys in the universe."""
        in_next_level = F.lit(False)
        for level in reversed(self.levels):
            in_next_level = level.might_contain(key) & ~in_next_level
        return in_next_level

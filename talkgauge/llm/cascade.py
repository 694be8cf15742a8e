"""Bloom filter cascade for exact membership tests over a known universe of keys.

The first level contains the member keys. The second contains the first level's false positives from
the rest of the universe, the third the members that are false positives of the second, and so on
until a level has no false positives (Larisch et al., 2017). A key is a member if it passes an odd
number of levels. Keys are 128-bit hashes, stored in the columns ``high`` and ``low``.
"""

from math import ceil, log, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.llm.batches import combine_hashes
from talkgauge.operators.frames import union_by_name
from talkgauge.sources.workspace import materialize

HASH_KEY_COLUMNS = ["high", "low"]

_MIN_PROBES = 7


def key_hashes(*key_columns: Column) -> list[Column]:
    """Hash a composite key into the 64-bit columns ``high`` and ``low``."""
    return [
        F.xxhash64(F.lit(name), *key_columns).alias(name) for name in HASH_KEY_COLUMNS
    ]


def _bit_positions(
    high: np.ndarray, low: np.ndarray, depth: int, probe: int, n_words: int
) -> np.ndarray:
    """Return each key's bit position for the given level and probe."""
    return (combine_hashes(high + depth, low + probe) % np.uint64(64 * n_words)).astype(
        np.int64
    )


class BloomLevel(NamedTuple):
    """One Bloom filter in a cascade. Broadcast as a plain tuple, so it unpickles without this library."""

    depth: int
    n_probes: int
    words: np.ndarray

    def admitted(
        self, high: np.ndarray, low: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the indices in ``candidates`` whose keys this filter might contain."""
        for probe in range(self.n_probes):
            positions = _bit_positions(
                high[candidates], low[candidates], self.depth, probe, len(self.words)
            )
            candidates = candidates[
                (self.words[positions >> 6] >> (positions & 63)) & 1 == 1
            ]
        return candidates


def cascade_contains(
    levels: list[BloomLevel], high: np.ndarray, low: np.ndarray
) -> np.ndarray:
    """Return a membership mask for the given keys, which must belong to the cascade's universe."""
    is_member = np.zeros(len(high), bool)
    candidates = np.arange(len(high))
    for level in levels:
        candidates = level.admitted(high, low, candidates)
        is_member[candidates] = level.depth % 2 == 0
    return is_member


def _build_bloom_level(
    keys: DataFrame, n_keys: int, depth: int, n_probes: int
) -> BloomLevel:
    """Build a Bloom filter with a false positive rate of ``2 ** -n_probes``.

    Only the bit array is collected to the driver, not the keys.
    """
    n_words = ceil(n_keys * n_probes / log(2) / 64)

    @F.arrow_udf("array<long>")
    def compute_positions(high: pa.Array, low: pa.Array) -> pa.Array:
        positions = [
            _bit_positions(high.to_numpy(), low.to_numpy(), depth, probe, n_words)
            for probe in range(n_probes)
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(high) + 1) * n_probes, np.column_stack(positions).ravel()
        )

    set_bits = keys.select(
        F.explode(compute_positions(*HASH_KEY_COLUMNS)).alias("place")
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int")
    )
    nonzero_words = (
        set_bits.groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomLevel(depth, n_probes, words)


def _apply_bloom_filter(keys: DataFrame, level: BloomLevel) -> DataFrame:
    """Return the keys that pass the level's Bloom filter."""
    broadcast_level = keys.sparkSession.sparkContext.broadcast(tuple(level))

    def filter_batches(batches):
        for batch in batches:
            high, low = (batch[name].to_numpy() for name in HASH_KEY_COLUMNS)
            yield batch.take(
                BloomLevel(*broadcast_level.value).admitted(
                    high, low, np.arange(len(batch))
                )
            )

    return keys.select(*HASH_KEY_COLUMNS).mapInArrow(
        filter_batches, "high long, low long"
    )


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    universe_size: int,
    min_probes: int = _MIN_PROBES,
) -> list[BloomLevel]:
    """Build the cascade levels that distinguish ``members`` from all other keys in ``universe``.

    The universe may contain duplicates, and ``universe_size`` may be an overestimate. The universe
    is scanned once, and only keys that pass the first level are shuffled. That level is sized to
    produce no more false positives than there are members, so the whole cascade takes at most about
    8 bytes per member.
    """
    levels = []
    included = members.select(*HASH_KEY_COLUMNS)
    excluded = universe
    while n_keys := included.count():
        n_probes = (
            min_probes
            if levels
            else max(min_probes, ceil(log2(1 + universe_size / n_keys)))
        )
        levels.append(_build_bloom_level(included, n_keys, len(levels), n_probes))
        combined = union_by_name(
            included.withColumn("is_inside", F.lit(True)),
            _apply_bloom_filter(excluded, levels[-1]),
        )
        false_positives = (
            combined.groupBy(*HASH_KEY_COLUMNS)
            .agg(F.count("is_inside").alias("n_inside"))
            .filter("n_inside = 0")
        )
        included, excluded = (
            materialize(false_positives.select(*HASH_KEY_COLUMNS), "false-positives"),
            included,
        )
    return levels

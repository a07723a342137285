"""A size-limited Bloom filter, built with Spark and probed on executors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 28
_BITS_PER_HASH = 64
# Each probe reads the hash at a different bit offset.
_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, hashes_df: DataFrame) -> BloomFilter:
        """Build a filter from a materialized ``hash`` column. Hitting ``MAX_BITS`` only increases false positives."""
        n_bits = min(_BITS_PER_HASH << hashes_df.count().bit_length(), MAX_BITS)
        probes = F.array(
            *(
                F.shiftrightunsigned("hash", shift).bitwiseAND(n_bits - 1)
                for shift in _SHIFTS
            )
        )
        nonzero_words = (
            hashes_df.select(F.explode(probes).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("place"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("word"))
            .toArrow()
        )
        words = np.zeros(n_bits // 64, np.uint64)
        words[nonzero_words["place"].to_numpy()] = (
            nonzero_words["word"].to_numpy().view(np.uint64)
        )
        return cls(words)

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that may be in the filter. There are no false negatives."""
        indices = np.arange(len(hashes))
        for shift in _SHIFTS:
            bits = (hashes >> shift) & (64 * len(self.words) - 1)
            hits = np.flatnonzero(
                (self.words.take((bits >> 6).view(np.int64)) >> (bits & 63)) & 1
            )
            indices, hashes = indices[hits], hashes[hits]
        return indices

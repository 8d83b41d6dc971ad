"""A DataFrame-based Bloom filter that lets large rows with non-matching keys skip a shuffle."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is a broadcast table of at most this many 64-bit words, about 100 MB. Its false positive rate is
# 0.1% for up to 10 million keys and 5% at 40 million.
MAX_WORDS = 1 << 22

_BITS_PER_KEY = 4


class BloomFilter:
    """Tests whether a row's ``key`` may be in ``keys``, with possible false positives but no false negatives."""

    def __init__(self, keys: DataFrame, key: str, max_words: int = MAX_WORDS) -> None:
        self._word = F.pmod(F.xxhash64(key), F.lit(max_words)).alias("_word")
        bits = [
            F.expr(f"shiftleft(1L, hash(`{key}`, {seed}) & 63)")
            for seed in range(_BITS_PER_KEY)
        ]
        self._mask = reduce(Column.bitwiseOR, bits)
        self._words = keys.groupBy(self._word).agg(F.bit_or(self._mask).alias("_bits"))

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return the rows that match the filter, including false positives."""
        return self._where(df, suspected=True)

    def treat_suspects(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to the rows that match the filter and pass the other rows through unchanged."""
        return self._where(df, suspected=False).unionByName(
            transform(self.suspects(df))
        )

    def _where(self, df: DataFrame, suspected: bool) -> DataFrame:
        joined = df.select("*", self._word).join(
            F.broadcast(self._words), "_word", "left"
        )
        might_contain = F.zeroifnull("_bits").bitwiseAND(self._mask) == self._mask
        return joined.filter(might_contain == suspected).select(*df.columns)

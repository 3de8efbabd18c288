"""Bloom filtering to drop unmatched rows before a join shuffles them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.functions.text import ColumnOrName
from depotlens.runtime.scratch import materialize

# Below this many keys, joining directly is cheaper than building a Bloom filter.
MIN_KEYS = 20_000
# Each key sets three bits in one word, giving a false positive rate of about 1 in 30.
KEYS_PER_WORD = 8
# Caps the broadcast size. Exceeding this capacity only raises the false positive rate.
MAX_WORDS = 1 << 20


class BloomFilter:
    """A blocked Bloom filter built from ``keys``, which has about ``count`` distinct rows."""

    def __init__(self, keys: DataFrame, count: int):
        self._size = min(MAX_WORDS, count // KEYS_PER_WORD + 1)
        self._words = None
        if count >= MIN_KEYS:
            word_index, mask = self._place(*keys.columns)
            words = keys.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
            self._words = materialize(words)

    def _place(self, *key: ColumnOrName) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*key)
        one = F.lit(1).cast("long")
        bit_positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        a, b, c = (
            F.call_function("shiftleft", one, position) for position in bit_positions
        )
        return F.pmod(F.shiftright(key_hash, 18), F.lit(self._size)), a.bitwiseOR(
            b
        ).bitwiseOR(c)

    def sift(self, df: DataFrame, *key: ColumnOrName) -> DataFrame:
        """Return the rows whose ``key`` might be in the filter.

        False positives are possible, so an exact join must follow. The ``key`` columns must have
        the same types as the columns the filter was built from.
        """
        if self._words is None:
            return df
        word_index, mask = self._place(*key)
        might_contain = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(self._words), might_contain, "left_semi")

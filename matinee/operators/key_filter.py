"""Bloom filter for pre-filtering rows against the keys of a table of any size, without shuffling the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from matinee.storage.scratch import materialize

_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4
_MAX_WORDS = 1 << 21


class KeyBloomFilter:
    """A Bloom filter over the keys of a materialized table; null is treated as a regular key.

    There are no false negatives, and the false positive rate is about 2%. The bit array is capped at
    16 MB, so that rate increases beyond twelve million keys.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        key_hash = xxhash64(
            *(col(key).try_cast(table.schema[key].dataType) for key in keys)
        )
        self._word = pmod(
            key_hash, lit(min(table.count() // _KEYS_PER_WORD + 1, _MAX_WORDS))
        )
        self._bits = lit(0).cast("long")
        for seed in range(_BITS_PER_KEY):
            bit_index = pmod(F.hash(key_hash, lit(seed)), lit(64))
            self._bits = self._bits.bitwiseOR(
                call_function("shiftleft", lit(1).cast("long"), bit_index)
            )
        self._words = materialize(
            table.groupBy(self._word.alias("_word")).agg(
                bit_or(self._bits).alias("_bits")
            )
        )

    def possible(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the table, plus any false positives."""
        return self._join(df, "semi")

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the complement of ``possible``: rows whose key is definitely not in the table."""
        return self._join(df, "anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        all_bits_set = bitwise_not("_bits").bitwiseAND(self._bits) == 0
        return df.join(
            broadcast(self._words), (col("_word") == self._word) & all_bits_set, how
        )

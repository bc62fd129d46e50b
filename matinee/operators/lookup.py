"""Skew-safe joins between a large DataFrame and a lookup table of unknown size."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    concat_ws,
    equal_null,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from matinee.functions.parsing import named
from matinee.operators.skew import hot_keys, key_hash
from matinee.storage.scratch import materialize, materialize_and_measure, scratch_folder

_ROW_OVERHEAD_BYTES = 24
_FIELD_BYTES = 8
# Spark's broadcast threshold is meant for compressed files, which are about this many times smaller than in memory.
_COMPRESSION_RATIO = 4


class LookupTable:
    """A table with one or a few rows per join key, materialized and measured once on creation.

    Joins broadcast the table if its in-memory size is within a limit derived from
    ``spark.sql.autoBroadcastJoinThreshold`` (the limit is 40 MB by default). Otherwise they use a sort-merge
    join and salt the other side's hot keys, which costs an extra scan of that side's key columns.
    Joins are null-safe.

    ``metrics`` are table-level aggregates computed during materialization; ``self.metrics`` holds their values.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **metrics: Column):
        self.keys = list(keys)
        self._folder = scratch_folder(table.sparkSession)
        metrics["_bytes"] = F.sum(_estimate_row_bytes(table))
        self.table, self.metrics = materialize_and_measure(
            table, self._folder, **metrics
        )
        self.is_small = (
            self.metrics.pop("_bytes") or 0
        ) <= _COMPRESSION_RATIO * _broadcast_threshold(table)

    def release(self) -> None:
        """Delete the materialized table. Call this only when nothing will read it again."""
        self._folder.remove()

    def join(
        self, df: DataFrame, how: str = "left", *, store_rows: bool = False
    ) -> DataFrame:
        """Join ``df`` to the table; ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.

        Set ``store_rows`` if ``df`` is expensive to compute: it is then materialized rather than
        computed twice when the table is too large to broadcast.
        """
        if self.is_small:
            return null_safe_join(df, broadcast(self.table), self.keys, how)
        if store_rows:
            df = materialize(df)
        hot_key_salt_counts = hot_keys(df, self.keys)
        if not hot_key_salt_counts:
            return null_safe_join(df, self.table.hint("merge"), self.keys, how)

        salt_count_map = map_from_arrays(
            lit(list(hot_key_salt_counts)).cast("array<bigint>"),
            lit(list(hot_key_salt_counts.values())),
        )
        num_salts = try_element_at(salt_count_map, key_hash(self.keys))
        # Unlike rand(), this salt is stable across task retries. The partition ID spreads out duplicate rows.
        salt = xxhash64(spark_partition_id(), *map(named, df.columns))
        salted_df = df.withColumn(
            "_lane", when(num_salts > 1, pmod(salt, num_salts).cast("int")).otherwise(0)
        )
        replicated_df = self.table.withColumn(
            "_lane", explode(sequence(lit(0), zeroifnull(num_salts - 1)))
        )
        return null_safe_join(
            salted_df, replicated_df.hint("merge"), [*self.keys, "_lane"], how
        ).drop("_lane")


def null_safe_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on shared key columns using null-safe equality, keeping the key columns of ``df``."""
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        equal_null(left_key, right_key) for left_key, right_key in key_aliases.items()
    ]
    return df.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the in-memory size of a row in bytes."""
    fixed_bytes = lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(table.columns))
    non_numeric_cols = [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    ]
    return fixed_bytes + octet_length(
        concat_ws("", *(named(name).cast("string") for name in non_numeric_cols))
    )


def _broadcast_threshold(table: DataFrame) -> int:
    setting = table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)

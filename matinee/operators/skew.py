"""Detect skewed keys that would overload a single shuffle task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, spark_partition_id, xxhash64

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
# Salt buckets are hashed to partitions, so they must be much smaller than a partition for collisions to even out.
_SALT_BUCKETS_PER_PARTITION = 8
_PARTIAL_MERGE_GROUPS = 1024


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partial_merge_key() -> Column:
    """Return an extra grouping key for a partial merge, so no single task merges every input partition's sketches."""
    return (spark_partition_id() % _PARTIAL_MERGE_GROUPS).alias("_heat")


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns to the value that ``hot_keys`` uses to identify a key."""
    return xxhash64(*keys)


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt buckets to spread its rows over.

    A key is hot if it fills more than half of an average partition, so the partition count bounds
    the size of the result. The result is estimated from a sample and only affects partitioning.
    """
    num_partitions = shuffle_partitions(rows)
    sample = rows.sample(_SAMPLE_FRACTION, seed=0).select(key_hash(keys).alias("key"))
    key_counts = dict(
        sample.rollup("key").count().orderBy(desc("count")).take(2 * num_partitions + 1)
    )
    sample_size = key_counts.pop(None, 0)
    return {
        key: math.ceil(
            _SALT_BUCKETS_PER_PARTITION * num_partitions * count / sample_size
        )
        for key, count in key_counts.items()
        if count >= _MIN_SAMPLED_ROWS and 2 * num_partitions * count > sample_size
    }

"""Binary encoding of embeddings. Spark converts, compares and stores arrays per element, but copies binary in bulk."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matinee.llm.arrays import to_binary_array, flatten_bytes, segment_sums


def pack_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``dimensions`` and a binary ``embedding`` for each row with an id and a valid vector.

    A vector is invalid if it is null, empty or all zeros, or contains a null or non-finite element. Floats
    stay 32-bit and all other numeric types are cast to double, so cosine similarity is preserved.
    """
    array_type = (
        "array<float>"
        if dict(df.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    non_null = df.select(
        col("vec_id").cast("bigint"), col("embedding").cast(array_type)
    ).dropna()
    return non_null.mapInArrow(
        _pack_batches, "vec_id bigint, dimensions int, embedding binary"
    )


def scaled_vectors(packed: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Decode packed vectors into a float64 matrix, scaling each row by a power of two.

    Scaling preserves cosine similarity and keeps squared norms from overflowing or underflowing.
    """
    data, _ = flatten_bytes(
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    dtype = "<f4" if len(data) == 4 * dimensions * len(packed) else "<f8"
    vectors = data.view(dtype).reshape(len(packed), dimensions).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def unit_vectors(packed: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Decode packed vectors into a float64 matrix with L2-normalised rows."""
    vectors = scaled_vectors(packed, dimensions)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        # Null elements are converted to NaN.
        values = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
        is_valid = (segment_sums(np.isfinite(values), lengths) == lengths) & (
            segment_sums(values != 0, lengths) > 0
        )
        packed = {
            "vec_id": batch["vec_id"],
            "dimensions": lengths,
            "embedding": to_binary_array(values, lengths),
        }
        yield pa.record_batch(packed).filter(is_valid)

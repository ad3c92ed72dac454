"""Utilities for processing Arrow text batches in size-bounded chunks within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 4 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to `CHUNK_BYTES`, unless the session already sets a limit.

    The default batch size is 64 MiB, and both the executor and its Python worker hold several copies of a batch.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, CHUNK_BYTES)


def segment_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment in a flattened array."""
    return np.cumsum(lengths) - lengths


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment of a flattened array."""
    return np.arange(lengths.sum()) - np.repeat(segment_starts(lengths), lengths)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - segment_starts(lengths), lengths
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to 0."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, segment_starts(lengths)[non_empty], axis=0
    )
    return sums


def slice_by_size(sizes: np.ndarray, budget: int) -> list[slice]:
    """Split items into contiguous slices, each exceeding `budget` by at most the size of its last item."""
    boundaries = np.flatnonzero(np.diff(segment_starts(sizes) // budget)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def join_texts(texts: pa.Array, separator: str | bytes) -> pa.Scalar:
    """Concatenate `texts` into a single scalar, delimited by `separator`."""
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts),
        pa.scalar(separator, texts.type),
    )[0]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` on ASCII whitespace and return the flattened words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty = byte_lengths(words) > 0
    counts = segment_sums(
        non_empty.astype(np.int64), pc.list_value_length(word_lists).to_numpy()
    )
    return words if non_empty.all() else words.filter(non_empty), counts


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    budget: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to `text` as an Arrow UDF, in chunks of about `budget` bytes. Texts are never split."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[chunk]) for chunk in slice_by_size(byte_lengths(texts), budget)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    use_small_batches(SparkSession.active())
    return F.arrow_udf(apply_in_chunks, return_type)(text.cast("string"))


def map_chunks(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` on batches holding about `CHUNK_BYTES` of the `text` column. Texts are never split."""
    use_small_batches(df.sparkSession)
    return df.mapInArrow(lambda batches: func(_iter_chunks(batches)), schema)


def _iter_chunks(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in slice_by_size(byte_lengths(batch["text"]), CHUNK_BYTES):
            yield batch[chunk]
            pa.default_memory_pool().release_unused()

"""Helpers for processing Arrow batches in Python with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Built = TypeVar("Built")

# Bytes of text a task processes at a time. A chunk may exceed this by at most one document.
CHUNK_BYTES = 2**21


def _iter_chunk_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    chunk_starts = np.unique(
        (np.cumsum(sizes) - sizes) // CHUNK_BYTES, return_index=True
    )[1]
    return pairwise([*chunk_starts.tolist(), len(texts)])


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of bounded size. The `text` column must be non-null."""
    for batch in batches:
        for start, end in _iter_chunk_bounds(batch["text"]):
            yield batch[start:end]


def map_text_chunks(
    func: Callable[[list[str]], Sequence], return_type: str, text: Column
) -> Column:
    """Apply `func` to a non-null text column in chunks, producing a column of `return_type`."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in _iter_chunk_bounds(texts):
                yield pa.array(func(texts[start:end].to_pylist()), arrow_type)

    return arrow_udf(process_batches, spark_type)(text)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Return a getter for tasks that calls `factory` once per Python worker, caching the result."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Built:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create

"""Apply vectorized functions to documents and join their compact results back."""

import ctypes
import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from blobpack import storage
from blobpack.llm.arrays import byte_view, list_array, chunk_slices
from blobpack.operators.joins import size_aware_join
from blobpack.session import (
    cores,
    limit_batch_bytes,
    parallelism,
    shared_folder,
    ship_library,
)
from blobpack.sources.tables import write_table

# Composite key that distinguishes documents with the same ID but different text.
KEY_COLUMNS = ["doc_id", "version"]

Store = Callable[[DataFrame], DataFrame]

# Bytes of text per chunk, sized so that intermediate arrays fit in the CPU cache.
_CHUNK_BYTES = 1 << 19
# A table with fewer bytes per core than this may have too few partitions to use all cores.
_SMALL_SPLIT_BYTES = 16 << 20
_VALUES_PER_SLICE = 1 << 13


def keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Return each document's ``KEY_COLUMNS`` and a non-null ``text``."""
    return repartition_if_small(docs_df).select(*_key_columns(), _text_or_empty("text"))


def join_results(
    docs_df: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Return the ``keyed_texts`` columns joined to ``results_df``, with input columns in ``row``.

    The text is shuffled only if the measured size of the results is too large to broadcast.
    """
    # A struct join key is null-safe, so rows with a null ID still match their results.
    keyed_df = docs_df.select(
        F.struct("*").alias("row"), F.struct(*_key_columns()).alias("key")
    )
    results_df = results_df.withColumn("key", F.struct(*KEY_COLUMNS)).drop(*KEY_COLUMNS)
    joined_df = size_aware_join(keyed_df, results_df, ["key"], how)
    return joined_df.select("key.*", _text_or_empty("row.text"), "*").drop("key")


def _key_columns() -> list[Column]:
    doc_id = F.col("doc_id").cast("long")
    return [
        doc_id.alias("doc_id"),
        F.xxhash64(doc_id, _text_or_empty("text")).alias("version"),
    ]


def _text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias("text")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores if it has fewer partitions than cores."""
    n_cores = cores(df.sparkSession)
    n_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if n_bytes > n_cores * _SMALL_SPLIT_BYTES or df.rdd.getNumPartitions() >= n_cores:
        return df
    return df.repartition(n_cores)


def total_text_bytes(texts_df: DataFrame) -> int:
    return texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def estimate_num_tasks(
    spark: SparkSession, total_size: float, size_per_task: float
) -> int:
    return max(parallelism(spark), math.ceil(total_size / size_per_task))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that truncates lineage via tables in the shared folder, deleted on exit."""
    with storage.scratch_folder(shared_folder(spark), prefix="scratch-") as folder:
        table_ids = itertools.count()
        yield lambda df: write_table(
            df, storage.join(folder, f"table-{next(table_ids)}")
        )


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size unless already configured."""
    ship_library(spark)
    limit_batch_bytes(spark)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``max_bytes`` of ``text``; a longer text gets its own."""
    for batch in batches:
        for row_slice in chunk_slices(byte_view(batch["text"])[1], max_bytes):
            yield batch[row_slice]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns instead of record batches."""
    prepare_workers(df.sparkSession)
    pa_schema = _arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(list(columns), schema=pa_schema)
            for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    texts_df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func``, which returns a list of columns, to each chunk of rows."""
    return map_batches(
        texts_df, lambda batches: map(func, chunk_batches(batches)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Sequence],
    schema: str,
    n_partitions: int,
) -> DataFrame:
    """Map each group to a list of columns with ``func``. The caller must bound the group size."""
    prepare_workers(df.sparkSession)
    pa_schema = _arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        result = pa.table(list(func(group)), schema=pa_schema)
        if group.nbytes > _CHUNK_BYTES:
            _release_memory()
        return result

    return (
        df.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(process_group, schema)
    )


def apply_text_udf(
    func: Callable[[pa.Array], Sequence], schema: str, text: Column | str
) -> Column:
    """Apply ``func`` to chunks of ``text`` in an Arrow UDF and return its columns as a struct."""
    prepare_workers(SparkSession.active())
    pa_schema = _arrow_schema(schema)

    def run(texts: pa.Array) -> pa.Array:
        chunks = chunk_batches([pa.record_batch({"text": texts.fill_null("")})])
        results = [
            pa.record_batch(list(func(chunk["text"])), schema=pa_schema)
            for chunk in chunks
        ]
        _release_memory()
        return (
            pa.Table.from_batches(results, pa_schema).to_struct_array().combine_chunks()
        )

    return F.arrow_udf(run, f"struct<{schema}>")(text)


def sum_over_texts(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate all text chunks into a fixed-shape array that ``accumulate`` updates in place.

    Each task computes a partial sum. A second stage merges the partial sums slice by slice, so
    the driver collects only one copy of the array.
    """
    size = math.prod(shape)
    offsets = np.append(np.arange(0, size, _VALUES_PER_SLICE), size)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        partial_sum = np.zeros(shape)
        for chunk in chunk_batches(batches):
            accumulate(partial_sum, chunk)
        if partial_sum.any():
            yield [offsets[:-1], list_array(partial_sum.ravel(), offsets)]

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        totals = defaultdict(float)
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                totals[start] += values.values.to_numpy()
        return ([[start], [values]] for start, values in totals.items())

    schema = "start long, values array<double>"
    result = np.zeros(size)
    partial_sums_df = map_batches(df, sum_partition, schema).repartition("start")
    slice_sums = map_batches(partial_sums_df, merge_partial_sums, schema).toArrow()
    for start, values in zip(slice_sums["start"].to_pylist(), slice_sums["values"]):
        result[start : start + len(values)] = values.values.to_numpy()
    return result.reshape(shape)


def _release_memory() -> None:
    """Return unused memory to the OS, or reused workers would retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(f"struct<{schema}>"))

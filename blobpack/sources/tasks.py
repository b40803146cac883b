"""Apply a file operation to each row of a DataFrame, in size-bounded Arrow batches."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import chain, groupby, repeat, starmap

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from blobpack.session import io_threads, ship_library
from blobpack.sources.pieces import (
    CHUNK_BYTES,
    TOTAL_SIZE_COLUMN,
    as_array,
    chunk_payloads,
    gather_pieces,
    kept_on_disk,
)

# The function that ``mapInArrow`` runs in each task.
BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_BATCH_ROWS = 4096
_BATCH_BYTES = 4 << 20

# Maps the argument tuples of a batch to (input row index, output values) pairs.
_CallRunner = Callable[[list[tuple]], Iterable[tuple[int, tuple]]]


def map_files(
    rows: DataFrame,
    operation: Callable[..., tuple],
    inputs: Sequence[str],
    output_ddl: str,
) -> DataFrame:
    """Replace the ``inputs`` columns with the result of ``operation(*inputs)``.

    ``output_ddl`` declares the result columns. Partitioning and row order are preserved. Calls run
    concurrently, and consecutive rows with equal inputs share one call.
    """
    return _run_step(
        rows,
        map_step(rows.sparkSession, operation, inputs, output_ddl),
        inputs,
        output_ddl,
    )


def map_step(
    spark: SparkSession,
    operation: Callable[..., tuple],
    inputs: Sequence[str],
    output_ddl: str,
) -> BatchTransform:
    """Build the ``map_files`` batch transform, for sinks that consume the rows in the same task."""
    return _build_step(
        partial(_call_with_consecutive_dedup, operation, io_threads(spark)),
        inputs,
        output_ddl,
    )


def map_payloads(
    rows: DataFrame,
    operation: Callable[..., tuple],
    inputs: Sequence[str],
    output_ddl: str,
) -> DataFrame:
    """Like ``map_files``, but also pass ``content`` last, as bytes or a ``ChunkStream`` if large."""
    runner = partial(
        _call_with_consecutive_dedup, operation, io_threads(rows.sparkSession)
    )
    transform = partial(
        _apply_to_payloads,
        runner,
        list(inputs),
        to_arrow_schema(_parse_schema(output_ddl)),
    )
    return _run_step(
        chunk_payloads(rows),
        transform,
        [*inputs, "content", TOTAL_SIZE_COLUMN],
        output_ddl,
    )


def flat_map_files(
    rows: DataFrame,
    operation: Callable[..., Iterable[tuple]],
    inputs: Sequence[str],
    output_ddl: str,
) -> DataFrame:
    """Like ``map_files``, but stream zero or more output rows per input row."""
    transform = _build_step(partial(_call_and_flatten, operation), inputs, output_ddl)
    return _run_step(rows, transform, inputs, output_ddl)


def map_files_sequentially(
    rows: DataFrame,
    operation: Callable[[list[tuple]], Iterable[tuple]],
    inputs: Sequence[str],
    output_ddl: str,
) -> DataFrame:
    """Like ``map_files``, but ``operation`` processes a whole batch of inputs in order."""
    transform = _build_step(
        lambda calls: enumerate(operation(calls)), inputs, output_ddl
    )
    return _run_step(rows, transform, inputs, output_ddl)


def execute(rows: DataFrame) -> None:
    """Execute a plan for its file-writing side effects, discarding the output rows."""
    rows.write.format("noop").mode("append").save()


def _parse_schema(output_ddl: str) -> StructType:
    return DataType.fromDDL(f"struct<{output_ddl}>")


def _build_step(
    work: _CallRunner, inputs: Sequence[str], output_ddl: str
) -> BatchTransform:
    return partial(
        _apply, work, list(inputs), to_arrow_schema(_parse_schema(output_ddl))
    )


def _run_step(
    rows: DataFrame, transform: BatchTransform, inputs: Sequence[str], output_ddl: str
) -> DataFrame:
    spark = rows.sparkSession
    ship_library(spark)
    passthrough_fields = [field for field in rows.schema if field.name not in inputs]
    schema = StructType([*passthrough_fields, *_parse_schema(output_ddl)])
    # Spark would estimate the output size from the small list of paths and might broadcast
    # terabytes. A union with an empty relation of unknown size makes it use runtime statistics.
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), schema)
    return rows.mapInArrow(transform, schema).union(unknown_size_df)


def _apply(
    work: _CallRunner,
    inputs: list[str],
    added: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        calls = list(zip(*(_to_python_values(batch[name]) for name in inputs)))
        yield from _batch_results(work(calls), batch.drop_columns(inputs), added)


def _apply_to_payloads(
    work: _CallRunner,
    inputs: list[str],
    added: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, chunk_stream in gather_pieces(batches):
        payloads = (
            [chunk_stream] if chunk_stream else _to_python_values(batch["content"])
        )
        calls = list(
            zip(*(_to_python_values(batch[name]) for name in inputs), payloads)
        )
        yield from _batch_results(
            work(calls), batch.drop_columns([*inputs, "content"]), added
        )


def _batch_results(
    results: Iterable[tuple[int, tuple]], passthrough: pa.RecordBatch, added: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group results into bounded batches. A large payload gets its own batch to avoid a copy."""
    payload_index = next(
        (i for i, field in enumerate(added) if field.type == pa.binary()), None
    )
    string_indices = [i for i, field in enumerate(added) if field.type == pa.string()]
    # Buffer values in one flat list to avoid the GC overhead of thousands of live tuples.
    row_indices, values, n_bytes = [], [], 0
    for row_index, result in results:
        content = None if payload_index is None else result[payload_index]
        size = len(content or b"")
        if size > CHUNK_BYTES and row_indices:
            yield _build_batch(passthrough, row_indices, values, added)
            row_indices, values, n_bytes = [], [], 0
        row_indices.append(row_index)
        values += result
        n_bytes += size
        for string_index in string_indices:
            n_bytes += len(result[string_index] or "")
        if (
            size > CHUNK_BYTES
            or n_bytes >= _BATCH_BYTES
            or len(row_indices) >= _BATCH_ROWS
        ):
            with kept_on_disk(content):
                yield _build_batch(passthrough, row_indices, values, added)
            row_indices, values, n_bytes = [], [], 0
    if row_indices:
        yield _build_batch(passthrough, row_indices, values, added)


def _to_python_values(column: pa.Array) -> Sequence:
    """Convert a column to Python values. Strings go through NumPy, which is much faster."""
    is_string = pa.types.is_string(column.type)
    return column.to_numpy(zero_copy_only=False) if is_string else column.to_pylist()


def _build_batch(
    passthrough: pa.RecordBatch, row_indices: list[int], values: list, added: pa.Schema
) -> pa.RecordBatch:
    indices = pa.array(row_indices, pa.int32())
    columns = [column.take(indices) for column in passthrough.columns]
    columns += [
        _to_arrow_array(values[i :: len(added)], field.type)
        for i, field in enumerate(added)
    ]
    return pa.record_batch(columns, names=[*passthrough.schema.names, *added.names])


def _to_arrow_array(values: list, data_type: pa.DataType) -> pa.Array:
    is_on_disk = len(values) == 1 and isinstance(values[0], memoryview)
    return as_array(values[0]) if is_on_disk else pa.array(values, data_type)


def _call_and_flatten(
    operation: Callable[..., Iterable[tuple]], calls: list[tuple]
) -> Iterator[tuple[int, tuple]]:
    results = enumerate(starmap(operation, calls))
    return chain.from_iterable(
        zip(repeat(row_index), rows) for row_index, rows in results
    )


def _call_with_consecutive_dedup(
    operation: Callable[..., tuple], threads: int, calls: list[tuple]
) -> Iterator[tuple[int, tuple]]:
    run_lengths = (len(list(group)) for _, group in groupby(calls))
    results = _map_with_prefetch(
        operation, (args for args, _ in groupby(calls)), threads
    )
    return enumerate(chain.from_iterable(map(repeat, results, run_lengths)))


def _map_with_prefetch(
    operation: Callable[..., tuple], calls: Iterable[tuple], threads: int
) -> Iterator[tuple]:
    """Yield results in order, with bounded prefetching to limit the payloads held in memory."""
    if threads <= 1:
        yield from starmap(operation, calls)
        return
    with ThreadPoolExecutor(threads) as pool:
        in_flight = deque()
        for args in calls:
            in_flight.append(pool.submit(operation, *args))
            if len(in_flight) >= 2 * threads:
                yield in_flight.popleft().result()
        while in_flight:
            yield in_flight.popleft().result()

"""Duplicate hash detection for workloads that produce a hash for every few bytes of a corpus."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blobpack.llm.arrays import binary_array, byte_view, run_offsets
from blobpack.llm.corpus import (
    KEY_COLUMNS,
    chunk_batches,
    map_batches,
    map_groups,
    estimate_num_tasks,
)

# Takes a batch of texts and yields parallel arrays: row indices, hashes and any extra integer columns.
HashExtractor = Callable[[pa.Array], Iterable[tuple[np.ndarray, ...]]]

_HASH_BATCH_SIZE = 1 << 20
_BUCKETS_PER_TASK = 4
_SQL_TYPES = {"int32": "int", "int64": "long"}


def find_repeated_hashes(
    texts: DataFrame,
    extract: HashExtractor,
    n_hashes: float,
    extra_columns: Iterable[str] = (),
) -> DataFrame:
    """Return ``version``, a 32-bit ``key`` and ``extra_columns`` for each duplicate hash occurrence.

    Buckets compare only the 32-bit keys, so a few false positives are returned. This is a prefilter
    for exact matching and has no false negatives. ``n_hashes`` is the expected total hash count.

    Occurrences are packed into one row per bucket and flush for the shuffle. Only two occurrences of
    a hash per flush go to its bucket. The rest are known duplicates and are spread evenly to avoid skew.
    """
    spark = texts.sparkSession
    n_tasks = estimate_num_tasks(spark, n_hashes, _HASH_BATCH_SIZE * _BUCKETS_PER_TASK)
    n_buckets = max(math.ceil(n_hashes / _HASH_BATCH_SIZE), n_tasks)
    dtypes = {
        "version": "int64",
        "key": "int32",
        **dict.fromkeys(extra_columns, "int32"),
    }
    packed = map_batches(
        # Bucket assignment depends on neighbouring rows, so task retries must see the same order.
        texts.sortWithinPartitions(*KEY_COLUMNS),
        partial(_pack_batches, extract, n_buckets),
        ", ".join(
            ["bucket int", "known binary", *(f"{name} binary" for name in dtypes)]
        ),
    )
    schema = ", ".join(f"{name} {_SQL_TYPES[dtype]}" for name, dtype in dtypes.items())
    return map_groups(
        packed, ["bucket"], partial(_keep_repeated, dtypes), schema, n_tasks
    )


def _pack_batches(
    extract: HashExtractor, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    buffer, n_buffered = [], 0
    for batch in chunk_batches(batches):
        for row_indices, *columns in extract(batch["text"]):
            buffer.append((batch["version"].to_numpy()[row_indices], *columns))
            n_buffered += len(row_indices)
            if n_buffered >= _HASH_BATCH_SIZE:
                yield _pack_buckets(n_buckets, *map(np.concatenate, zip(*buffer)))
                buffer, n_buffered = [], 0
    if n_buffered:
        yield _pack_buckets(n_buckets, *map(np.concatenate, zip(*buffer)))


def _pack_buckets(
    n_buckets: int, versions: np.ndarray, hashes: np.ndarray, *extra_columns: np.ndarray
) -> list:
    order, is_known_repeat = np.argsort(hashes), np.zeros(len(hashes), bool)
    sorted_hashes = hashes[order]
    is_known_repeat[order[2:]] = sorted_hashes[2:] == sorted_hashes[:-2]
    partition_keys = (hashes >> 32).view(np.int64)
    partition_keys[is_known_repeat] = partition_keys[0] + np.flatnonzero(
        is_known_repeat
    ) * n_buckets // len(hashes)
    buckets = (partition_keys % n_buckets).astype(np.min_scalar_type(n_buckets))

    order = np.argsort(buckets, kind="stable")
    offsets = run_offsets(buckets[order])
    columns = [
        is_known_repeat,
        versions,
        *(column.astype(np.int32) for column in (hashes, *extra_columns)),
    ]
    return [
        buckets[order[offsets[:-1]]].astype(np.int32),
        *(
            binary_array(column[order].view(np.uint8), offsets * column.itemsize)
            for column in columns
        ),
    ]


def _keep_repeated(kinds: dict[str, str], bucket: pa.Table) -> list[np.ndarray]:
    def unpack(name: str, dtype: str) -> np.ndarray:
        return byte_view(bucket[name].combine_chunks())[0].view(dtype)

    keys = unpack("key", "int32")
    is_repeated = unpack("known", "bool").copy()
    order = np.argsort(keys)
    ties = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated[order[ties]] = is_repeated[order[ties + 1]] = True
    return [unpack(name, dtype)[is_repeated] for name, dtype in kinds.items()]

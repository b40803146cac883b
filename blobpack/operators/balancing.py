"""Shard assignment and shard count selection based on payload size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobpack.operators.numbering import number_rows
from blobpack.operators.sharding import shard_count
from blobpack.session import checkpoint

# Each pass replicates every entry per candidate shard count, so smaller inputs can try more counts.
_ROWS_PER_PASS = 2_000_000
_FEWEST_COUNTS, _MOST_COUNTS = 4, 32


def balance_bytes(files: DataFrame, num_shards: int) -> DataFrame:
    """Add ``shard`` to rows of ``uri, n_bytes`` so that shards are roughly equal in size.

    A file larger than the average shard gets a dedicated shard. The rest are assigned largest
    first, in serpentine order over the remaining shards. No file is larger than any in the previous
    round, so a shard's size excluding its largest file never exceeds that of the smallest shard.
    """
    num_shards = shard_count(num_shards)
    ranked = number_rows(files, [F.desc("n_bytes"), "uri"], "_rank")
    rank = F.col("_rank")
    remaining_bytes, largest_sizes = ranked.agg(
        F.sum("n_bytes"),
        F.collect_list(F.when(rank < num_shards - 1, F.col("n_bytes"))),
    ).first()
    n_dedicated = 0
    for size in sorted(largest_sizes, reverse=True):
        if size * (num_shards - n_dedicated) <= remaining_bytes:
            break
        n_dedicated = n_dedicated + 1
        remaining_bytes = remaining_bytes - size

    cycle_length = 2 * (num_shards - n_dedicated)
    step = (rank - n_dedicated) % cycle_length
    serpentine_shard = n_dedicated + F.least(step, cycle_length - 1 - step)
    shard = F.when(rank < n_dedicated, rank).otherwise(serpentine_shard)
    return ranked.withColumn("shard", shard.cast("int")).drop("_rank")


def find_min_shards(entries: DataFrame, byte_limit: int) -> DataFrame:
    """Find the smallest shard count for which round-robin assignment respects ``byte_limit``.

    ``entries`` must have ``seq`` and ``n_bytes``. Returns the non-empty shards for that count:
    ``num_shards, shard, n_records, n_bytes``.

    Feasibility is not monotonic in the shard count, which rules out binary search. Candidates are
    tried in ascending order from the lower bound given by perfect balance, several per pass over
    the entries. Only per-shard sums are shuffled.
    """
    stats = entries.agg(F.count("*"), F.sum("n_bytes"), F.max("n_bytes"))
    n_entries, total_bytes, max_bytes = stats.fillna(0).first()
    if max_bytes > byte_limit:
        raise ValueError(
            f"a file of {max_bytes} bytes fits no shard of {byte_limit} bytes"
        )
    if total_bytes <= byte_limit:
        return _shard_loads(entries, 1, 1)

    min_shards = -(-total_bytes // byte_limit)
    n_candidates = max(_ROWS_PER_PASS // n_entries, _FEWEST_COUNTS)
    while True:
        n_candidates = min(n_candidates, _MOST_COUNTS)
        loads = checkpoint(
            _shard_loads(entries, min_shards, min_shards + n_candidates - 1)
        )
        (min_feasible,) = (
            loads.groupBy("num_shards")
            .agg(F.max("n_bytes").alias("heaviest"))
            .where(F.col("heaviest") <= byte_limit)
            .agg(F.min("num_shards"))
            .first()
        )
        if min_feasible is not None:
            return loads.where(F.col("num_shards") == min_feasible)
        min_shards = min_shards + n_candidates
        n_candidates = 2 * n_candidates


def _shard_loads(entries: DataFrame, min_shards: int, max_shards: int) -> DataFrame:
    return (
        entries.withColumn(
            "num_shards", F.explode(F.sequence(F.lit(min_shards), F.lit(max_shards)))
        )
        .groupBy(
            "num_shards",
            (F.col("seq") % F.col("num_shards")).cast("int").alias("shard"),
        )
        .agg(F.count("*").alias("n_records"), F.sum("n_bytes").alias("n_bytes"))
    )

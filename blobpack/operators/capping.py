"""Next-fit packing of entries into size-capped shards, in listing order.

Each shard boundary depends on the previous one, so the algorithm is normally sequential. Here it
runs on sorted range partitions in three steps, spreading a large group over many tasks with the
same result:

1. Each partition builds a transition table from any incoming shard size to its final state.
2. A group's transition tables are applied in order to get each partition's initial state.
3. Each partition assigns shards starting from that state.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructField, StructType

from blobpack.operators.numbering import RANGE_COLUMN, checkpoint_ranges
from blobpack.session import ship_library

# State of the shard being filled: (group, shard number, bytes used).
_OpenShard = tuple[int | None, int, int]
_NO_OPEN_SHARD: _OpenShard = (None, 0, 0)

_TRANSITION_SCHEMA = (
    "range_no int, group long, n_bytes long,"
    " room_below array<long>, n_opened array<long>, fill array<long>"
)


def assign_capped_shards(
    entries: DataFrame, cap: int, group: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``shard``, starting a new shard whenever the current one would exceed ``cap`` bytes.

    Entry sizes come from ``n_bytes``. Each value of the integer column ``group`` starts at shard 0,
    and an entry larger than the cap gets a dedicated shard.
    """
    ship_library(entries.sparkSession)
    partitioned, n_partitions = checkpoint_ranges(entries.orderBy(group, *order_by))
    initial_states = _initial_shard_states(partitioned, n_partitions, cap, group)
    schema = StructType([*partitioned.schema, StructField("shard", IntegerType())])
    return partitioned.mapInArrow(
        partial(_assign_shards, cap, group, initial_states), schema
    ).drop(RANGE_COLUMN)


def _initial_shard_states(
    partitioned: DataFrame, n_partitions: int, cap: int, group: str
) -> list[_OpenShard]:
    """Return the state of the open shard at the start of each range partition."""
    initial_states = [_NO_OPEN_SHARD]
    if n_partitions > 1:
        final_states_df = (
            partitioned.select(RANGE_COLUMN, group, "n_bytes")
            .mapInArrow(
                partial(_build_range_transitions, cap, group), _TRANSITION_SCHEMA
            )
            .repartition("group")
            .sortWithinPartitions("range_no")
            .mapInArrow(
                partial(_propagate_shard_states, cap),
                "range_no long, open_shard array<long>",
            )
        )
        final_states = dict(final_states_df.collect())
        for range_no in range(n_partitions - 1):
            initial_states.append(tuple(final_states.get(range_no, initial_states[-1])))
    return initial_states


def _build_range_transitions(
    cap: int, group: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build transitions for the last group, the only one that can extend into the next partition."""
    last_group, sizes = None, []
    for batch in batches:
        if batch[group][-1].as_py() != last_group:
            last_group, sizes = batch[group][-1].as_py(), []
        sizes.append(
            batch["n_bytes"].filter(pc.equal(batch[group], last_group)).to_numpy()
        )
    if sizes:
        ends = np.cumsum(np.concatenate(sizes), dtype=np.int64)
        table = {
            name: [values] for name, values in _transition_table(ends, cap).items()
        }
        yield pa.record_batch(
            {
                "range_no": batch[RANGE_COLUMN][:1],
                "group": [last_group],
                "n_bytes": ends[-1:],
                **table,
            }
        )


def _transition_table(ends: np.ndarray, cap: int) -> dict[str, np.ndarray]:
    """Map the incoming shard's remaining capacity to the state after packing the entries.

    ``ends`` holds the cumulative entry sizes. The first row whose ``room_below`` exceeds the
    remaining capacity applies: ``n_opened`` shards are opened, and the last holds ``fill`` bytes.
    """
    indices = np.arange(len(ends))
    starts = np.concatenate([[0], ends[:-1]])
    next_boundary = np.maximum(
        indices + 1, np.searchsorted(ends, starts + cap, side="right")
    )
    hops = (next_boundary < len(ends)).astype(np.int64)
    last_boundary = np.where(hops, next_boundary, indices)
    # Pointer doubling follows each entry's chain of shard boundaries in O(log n) passes.
    while hops[last_boundary].any():
        hops = hops + hops[last_boundary]
        last_boundary = last_boundary[last_boundary]

    first_boundaries = indices[starts <= cap]
    hops = hops[first_boundaries]
    last_boundary = last_boundary[first_boundaries]
    is_distinct = np.append((np.diff(hops) != 0) | (np.diff(last_boundary) != 0), True)
    return {
        "room_below": ends[first_boundaries][is_distinct],
        "n_opened": hops[is_distinct] + 1,
        "fill": ends[-1] - starts[last_boundary[is_distinct]],
    }


def _propagate_shard_states(
    cap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply each partition's transition table in order and yield its final shard state."""
    group, shard, shard_bytes = _NO_OPEN_SHARD
    for batch in batches:
        for table in batch.to_pandas().itertuples():
            if table.group != group:
                group = table.group
                shard = -1
                shard_bytes = cap + 1
            row = np.searchsorted(table.room_below, cap - shard_bytes, side="right")
            if row == len(table.room_below):
                shard_bytes += table.n_bytes
            else:
                shard = shard + int(table.n_opened[row])
                shard_bytes = int(table.fill[row])
            yield pa.record_batch(
                {
                    "range_no": [table.range_no],
                    "open_shard": [[group, shard, shard_bytes]],
                }
            )


def _assign_shards(
    cap: int, group: str, inherited: list[_OpenShard], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    open_shard = None
    for batch in batches:
        current_group, shard, shard_bytes = (
            open_shard or inherited[batch[RANGE_COLUMN][0].as_py()]
        )
        shards = []
        for group_id, size in zip(
            *(batch[name].to_numpy().tolist() for name in (group, "n_bytes"))
        ):
            if group_id != current_group:
                current_group = group_id
                shard = 0
                shard_bytes = size
            elif shard_bytes + size > cap:
                shard, shard_bytes = shard + 1, size
            else:
                shard_bytes += size
            shards.append(shard)
        open_shard = (current_group, shard, shard_bytes)
        yield batch.append_column("shard", pa.array(shards, pa.int32()))

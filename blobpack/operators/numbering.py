"""Row numbers and running aggregates that avoid shuffling a whole group to one task.

A plain window sends each group, or the whole table, to a single task. Here the rows are first split
into range partitions of similar size, and only one subtotal per partition crosses their boundaries.
The partitions are checkpointed because their boundaries are sampled and must stay the same in
every later step.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blobpack.functions import ColumnOrName, as_column, long_array
from blobpack.session import checkpoint

RANGE_COLUMN = "_range"

# monotonically_increasing_id() stores the row index within the partition in its low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def row_index_in_partition() -> Column:
    return F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def checkpoint_ranges(partitioned: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint range-partitioned rows with ``RANGE_COLUMN``; also return the partition count."""
    checkpointed = checkpoint(
        partitioned.withColumn(RANGE_COLUMN, F.spark_partition_id())
    )
    return checkpointed, checkpointed.rdd.getNumPartitions()


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str = "seq"
) -> DataFrame:
    """Add consecutive zero-based row numbers using a single sort."""
    partitioned, n_partitions = checkpoint_ranges(
        df.orderBy(*order_by).withColumn(name, row_index_in_partition())
    )
    if n_partitions <= 1:
        return partitioned.drop(RANGE_COLUMN)
    counts = dict(partitioned.groupBy(RANGE_COLUMN).count().collect())
    offsets = long_array(
        accumulate((counts.get(i, 0) for i in range(n_partitions)), initial=0)
    )
    return partitioned.withColumn(
        name, F.col(name) + F.get(offsets, RANGE_COLUMN)
    ).drop(RANGE_COLUMN)


def with_running_aggregate(
    df: DataFrame,
    name: str,
    agg_fn: Callable[[str], Column],
    value: ColumnOrName,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Add a running aggregate of ``value`` over the rows that precede each row in its group.

    ``agg_fn`` must accept its own results as input, as ``F.sum`` and ``F.max`` do. The first row
    of a group gets null. Rows that tie in ``order_by`` share a partition, so ties should be rare.
    """
    with_value = df.withColumn(name, as_column(value))
    partitioned, n_partitions = checkpoint_ranges(
        with_value.repartitionByRange(*group_by, *order_by)
    )
    combined = partitioned.withColumn("_is_row", F.lit(True))
    if n_partitions > 1:
        # Prepend a row to each partition with the group's aggregate over all earlier partitions.
        # This window processes only one subtotal per partition of the group, not its data rows.
        carry_rows = (
            partitioned.groupBy(*group_by, RANGE_COLUMN)
            .agg(agg_fn(name).alias(name))
            .withColumn(
                name, agg_fn(name).over(_preceding_window(group_by, [RANGE_COLUMN]))
            )
            .where(F.col(name).isNotNull())
            .withColumn("_is_row", F.lit(False))
        )
        combined = combined.unionByName(carry_rows, allowMissingColumns=True)
        combined = combined.repartitionById(n_partitions, RANGE_COLUMN)
    partition_window = _preceding_window(
        [*group_by, RANGE_COLUMN], ["_is_row", *order_by]
    )
    return (
        combined.withColumn(name, agg_fn(name).over(partition_window))
        .where("_is_row")
        .drop(RANGE_COLUMN, "_is_row")
    )


def running_total(
    df: DataFrame,
    name: str,
    weight: ColumnOrName,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Add the sum of ``weight`` over the rows that precede each row in its group."""
    summed = with_running_aggregate(
        df, name, F.sum, as_column(weight).cast("long"), group_by, order_by
    )
    return summed.fillna(0, [name])


def number_rows_by_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str = "seq",
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group."""
    return running_total(df, name, F.lit(1), group_by, order_by)


def _preceding_window(
    group_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> Window:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)

"""Column expressions for URIs, keys, run names, manifests and payloads."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def long_array(values: Iterable[int]) -> Column:
    """Build a literal array of longs in one JVM call rather than one per element."""
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def string_array(values: Sequence[str]) -> Column:
    """Build a literal array of strings without a JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), "array<string>")


def is_in(expression: str, values: Iterable[int]) -> Column:
    """Build an ``isin`` predicate in one JVM call. ``values`` must not be empty."""
    return F.expr(f"{expression} IN ({', '.join(map(str, values))})")


def floor_index(sorted_values: Sequence[str], target: ColumnOrName) -> Column:
    """Binary search for the index of the last value <= ``target``; return -1 if there is none."""
    values, target = string_array(sorted_values), as_column(target)
    steps = F.lit(
        [1 << power for power in range(len(sorted_values).bit_length(), -1, -1)]
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(values, index + step) <= target, index + step).otherwise(
            index
        )

    return F.aggregate(steps, F.lit(-1), advance)

"""Running aggregates, row numbers and forward fill without a window over a whole group.

The caller splits each group into consecutive blocks. Windows are partitioned by block, and the
aggregate of all preceding blocks is carried over using one summary row per block.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rxsettle.operators.skew import hash_salt
from rxsettle.session import materialize

BLOCK = "_block"
_ID_BLOCK_BITS = 14


class Aggregator(NamedTuple):
    """An aggregate function and its combiners for partial results, as Columns and as integers."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    combine_numbers: Callable[[int, int], int]


SUM = Aggregator(
    F.sum, lambda left, right: F.coalesce(left + right, left, right), operator.add
)
MIN = Aggregator(F.min, F.least, min)
MAX = Aggregator(F.max, F.greatest, max)

Aggregations = Mapping[str, tuple[Aggregator, Column]]


def id_block(row_id: Column | str) -> Column:
    """Map a unique integer ID to an order-preserving block of at most 16,384 rows."""
    return F.shiftright(row_id, _ID_BLOCK_BITS)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    aggregations: Aggregations,
) -> DataFrame:
    """Add running ``aggregations`` per key, up to and including the current row.

    Rows are ordered by ``block``, then ``order_by``. Keys and blocks must not be null. Without
    keys, the values must be integers and the number of blocks small, as with ``hash_salt``.
    """
    blocked_df = df.withColumn(BLOCK, block)
    summaries = blocked_df.groupBy(*keys, BLOCK).agg(
        *(
            agg.aggregate(value).alias(name)
            for name, (agg, value) in aggregations.items()
        )
    )
    if keys:
        carryover_df = blocked_df.join(
            _carry_within_keys(summaries, keys, aggregations), [*keys, BLOCK], "left"
        )
    else:
        carryover_df = blocked_df.withColumns(
            _carry_across_table(summaries, aggregations)
        )
    window = _preceding_frame(
        Window.partitionBy(*keys, BLOCK).orderBy(*order_by), Window.currentRow
    )
    running_columns = {
        name: agg.combine(
            F.col(_carry_column_name(name)), agg.aggregate(value).over(window)
        )
        for name, (agg, value) in aggregations.items()
    }
    return carryover_df.withColumns(running_columns).drop(
        BLOCK, *map(_carry_column_name, aggregations)
    )


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregations: Aggregations,
) -> DataFrame:
    """Add running ``aggregations`` using a single window, for keys known not to be hot."""
    window = _preceding_frame(
        Window.partitionBy(*keys).orderBy(*order_by), Window.currentRow
    )
    return df.withColumns(
        {
            name: agg.aggregate(value).over(window)
            for name, (agg, value) in aggregations.items()
        }
    )


def with_global_running_aggregates(
    df: DataFrame, order_by: Sequence[Column | str], aggregations: Aggregations
) -> DataFrame:
    """Add running ``aggregations`` over the whole table. ``order_by`` must be unique.

    The blocks are range partitions. They are materialized first because their bounds are sampled
    and would otherwise differ between the pass that aggregates them and the pass that reads them.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn(BLOCK, F.spark_partition_id())
    )
    return with_running_aggregates(
        partitioned_df, [], F.col(BLOCK), order_by, aggregations
    )


def with_global_row_number(
    df: DataFrame, name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number over the whole table. ``order_by`` must be unique."""
    return with_global_running_aggregates(df, order_by, {name: (SUM, F.lit(1))})


def with_unordered_row_number(
    df: DataFrame, name: str, id_cols: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers per key, in an arbitrary but deterministic order."""
    block = hash_salt(df.sparkSession, *id_cols)
    return with_running_aggregates(df, keys, block, id_cols, {name: (SUM, F.lit(1))})


def forward_fill(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Fill nulls in ``column`` with the key's last non-null value. ``order_by`` must be unique."""
    ordered_value = F.when(
        F.isnotnull(column), F.struct(*order_by, F.col(column).alias("_value"))
    )
    filled_df = with_running_aggregates(
        df, keys, block, order_by, {"_nearest": (MAX, ordered_value)}
    )
    return filled_df.withColumn(column, F.col("_nearest._value")).drop("_nearest")


def _carry_within_keys(
    summaries: DataFrame, keys: Sequence[str], aggregations: Aggregations
) -> DataFrame:
    preceding_blocks = _preceding_frame(Window.partitionBy(*keys).orderBy(BLOCK), -1)
    carry_columns = {
        _carry_column_name(name): agg.aggregate(name).over(preceding_blocks)
        for name, (agg, _) in aggregations.items()
    }
    return (
        summaries.withColumns(carry_columns)
        .drop(*aggregations)
        .dropna("all", subset=list(carry_columns))
    )


def _carry_across_table(
    summaries: DataFrame, aggregations: Aggregations
) -> dict[str, Column]:
    summary_by_block = {row[BLOCK]: row for row in summaries.collect()}
    carry_columns = {}
    for name, (agg, _) in aggregations.items():
        acc, carry_literals = None, []
        for block in range(max(summary_by_block, default=0) + 1):
            carry_literals.append("NULL" if acc is None else f"{acc}L")
            value = summary_by_block[block][name] if block in summary_by_block else None
            if value is not None:
                acc = value if acc is None else agg.combine_numbers(acc, value)
        lookup_array = f"CAST(array({', '.join(carry_literals)}) AS array<bigint>)"
        carry_columns[_carry_column_name(name)] = F.expr(
            f"{lookup_array}[CAST({BLOCK} AS int)]"
        )
    return carry_columns


def _carry_column_name(name: str) -> str:
    return f"_before_{name}"


def _preceding_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)

"""Skew-resistant window calculations that avoid sending all rows for a key to one task.

A plain window sorts each key in a single task, which fails when one agent, trace or partition holds
a large share of the table. Here the caller also supplies a `block`: an expression that is
non-decreasing in the sort order, such as a timestamp truncated to the minute. Rows are sorted
within each block, and only one or two rows per block are then shuffled together per key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    **agg_specs: tuple[Callable[[str], Column], str],
) -> DataFrame:
    """Add running aggregates per key, up to and including the current row and its ties.

    `order` must not be null. Each aggregate is given as `name=(F.sum, column)`, or with `F.max` or
    `F.min`. Each block starts with a seed row holding the aggregate of all preceding blocks.
    """
    with_block = rows.withColumns(
        {
            "_block": block,
            **{name: F.col(source) for name, (_, source) in agg_specs.items()},
        }
    )
    aggregates = {name: agg_func(name) for name, (agg_func, _) in agg_specs.items()}

    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        with_block.groupBy(*keys, "_block")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumns(
            {
                name: aggregate.over(preceding_blocks)
                for name, aggregate in aggregates.items()
            }
        )
    )
    running_window = Window.partitionBy(*keys, "_block").orderBy(
        F.col(order).asc_nulls_first()
    )
    return (
        with_block.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: aggregate.over(running_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter(F.col(order).isNotNull())
        .drop("_block")
    )


def with_previous_values(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column
) -> DataFrame:
    """Add `previous_<name>` for each non-key column, lagged by one row within the key.

    `order` must have no ties, and its first column must not be null.
    """
    lag_columns = {
        f"previous_{name}": F.lag(name) for name in rows.columns if name not in keys
    }
    block_window = Window.partitionBy(*keys, block).orderBy(*order)
    key_window = Window.partitionBy(*keys).orderBy(*order)
    lagged_rows = rows.withColumns(
        {
            **{name: lag.over(block_window) for name, lag in lag_columns.items()},
            "_ends_block": F.lead(order[0]).over(block_window).isNull(),
        }
    ).withColumn("_starts_block", F.col(f"previous_{order[0]}").isNull())
    block_starts = (
        lagged_rows.filter(F.col("_starts_block") | F.col("_ends_block"))
        .withColumns({name: lag.over(key_window) for name, lag in lag_columns.items()})
        .filter("_starts_block")
    )
    remaining_rows = lagged_rows.filter(~F.col("_starts_block"))
    return remaining_rows.unionByName(block_starts).select(*rows.columns, *lag_columns)


def sort_and_number_rows(report: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a final report and add a 1-based `row_no` column.

    Runs in a single task. Intended for results whose size does not grow with event volume, such as
    one row per model, status or minute.
    """
    return report.withColumn("row_no", F.row_number().over(Window.orderBy(*order)))

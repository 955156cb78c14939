"""Ordered window aggregates that scale to groups of any size.

A standard window sorts each group in a single task. Here rows are range-partitioned into balanced,
consecutive blocks. Windows run within each block, and only block summaries cross block boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct

from hashmark.operators.frames import aggregate, with_columns
from hashmark.workspace import checkpoint

BLOCK_COLUMN = "_block"

# SQL templates that merge a block's running aggregate with the carry-over from earlier blocks.
_MERGE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def with_block_id(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition by `keys` and `order_by`, and add the partition ID as the block ID.

    The result is checkpointed because Spark would pick different range boundaries on each use.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return checkpoint(partitioned_df.withColumn(BLOCK_COLUMN, spark_partition_id()))


def over(
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    preceding: int | str | None = None,
) -> str:
    """Build an OVER clause, optionally framed to the `preceding` rows before the current row."""
    clauses = [
        f"PARTITION BY {', '.join(keys)}" if keys else "",
        f"ORDER BY {', '.join(order_by)}" if order_by else "",
        f"ROWS BETWEEN {preceding} PRECEDING AND 1 PRECEDING" if preceding else "",
    ]
    return f"OVER ({' '.join(clauses)})"


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    /,
    **totals: tuple[str, str],
) -> DataFrame:
    """Add running aggregates over all rows strictly before each row in its group.

    `totals` maps each output column to a function ('sum', 'min' or 'max') and the SQL expression
    to aggregate. For a group's first row, sum is 0 and min and max are null.
    """
    blocks_df = with_block_id(df, keys, order_by)
    agg_exprs = {
        name: f"{function}({value})" for name, (function, value) in totals.items()
    }
    prior_blocks_window = over(keys, [BLOCK_COLUMN], "UNBOUNDED")
    # Only a block's first group can start in an earlier block, so this has at most one row per block.
    carryover_df = (
        aggregate(blocks_df, [*keys, BLOCK_COLUMN], **agg_exprs)
        .selectExpr(
            f"struct({', '.join([*keys, BLOCK_COLUMN])}) AS _into",
            f"count(*) {prior_blocks_window} AS _n_earlier",
            *(
                f"{totals[name][0]}({name}) {prior_blocks_window} AS _carried_{name}"
                for name in totals
            ),
        )
        .filter("_n_earlier > 0")
    )
    prior_rows_window = over([*keys, BLOCK_COLUMN], order_by, "UNBOUNDED")
    partial_df = with_columns(
        blocks_df,
        **{name: f"{sql} {prior_rows_window}" for name, sql in agg_exprs.items()},
    )
    joined_df = partial_df.join(
        broadcast(carryover_df), struct(*keys, BLOCK_COLUMN) == col("_into"), "left"
    )
    merge_exprs = {
        name: _MERGE_TEMPLATES[totals[name][0]].format(name, f"_carried_{name}")
        for name in totals
    }
    return with_columns(joined_df, **merge_exprs).drop(
        BLOCK_COLUMN, *carryover_df.columns
    )


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_size: int,
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Add or replace columns with SQL aggregates over the `window_size` rows before each row.

    `order_by` must be unique within a group.
    """
    if window_size < 1:
        raise ValueError("The number of rows to look back must be at least 1.")

    def apply_window(input_df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        window = over(partition_keys, order_by, window_size)
        return with_columns(
            input_df, **{name: f"{sql} {window}" for name, sql in aggregates.items()}
        )

    block_keys = [*keys, BLOCK_COLUMN]
    flagged_df = with_columns(
        with_block_id(df, keys, order_by),
        _opens=f"row_number() {over(block_keys, order_by)} <= {window_size}",
        _closes=f"lead({BLOCK_COLUMN}, {window_size}) {over(block_keys, order_by)} IS NULL",
    )
    interior_df = apply_window(flagged_df, block_keys).filter("NOT _opens")
    # Windows for a block's first rows include the last rows of earlier blocks. A group has at most
    # 2 * `window_size` of these boundary rows per block.
    boundary_df = apply_window(flagged_df.filter("_opens OR _closes"), keys).filter(
        "_opens"
    )
    return interior_df.unionByName(boundary_df).drop(BLOCK_COLUMN, "_opens", "_closes")

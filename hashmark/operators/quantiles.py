"""Exact quantiles and ranks without collecting a column into a single task.

Spark's exact `percentile` keeps all of a group's distinct values in one buffer. Here value counts
are computed first and range-partitioned into blocks, and only the blocks that contain a requested
position are searched.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hashmark.functions.numbers import finite
from hashmark.operators.frames import aggregate, column_value_counts, with_columns, melt
from hashmark.operators.ordering import (
    BLOCK_COLUMN,
    with_block_id,
    over,
    with_running_aggregates,
)
from hashmark.workspace import stage

QuantileLevel = float | Fraction


def melt_finite_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot `columns` into `column_name` and a double `value`, keeping only finite values."""
    return melt(df, keys, columns, finite).filter("value IS NOT NULL")


def merge_value_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the counts `n` of rows with the same group and `value`."""
    return aggregate(counts_df, [*keys, "value"], n="sum(n)")


def with_average_rank(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a one-based `rank` to value counts, using the average rank for ties."""
    cumulative_df = with_running_aggregates(
        counts_df, keys, ["value"], n_below=("sum", "n")
    )
    return with_columns(cumulative_df, rank="n_below + (n + 1) / 2").drop("n_below")


@dataclass(frozen=True)
class Distribution:
    """Per-group value counts, range-partitioned into ordered blocks.

    Assumes a few large groups, such as the columns of each season, with non-null keys.
    """

    counts: DataFrame
    keys: Sequence[str]

    @classmethod
    def of(cls, counts_df: DataFrame, keys: Sequence[str]) -> "Distribution":
        """Build a distribution from the count `n` of each non-null `value` per group."""
        return cls(with_block_id(counts_df, keys, ["value"]), keys)

    @classmethod
    def of_columns(
        cls, df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
    ) -> "Distribution":
        """Build a distribution of the finite values in `columns`, per group and `column_name`."""
        return cls.of(
            column_value_counts(df, keys, columns, finite), [*keys, "column_name"]
        )

    def nearest(self, levels: Sequence[QuantileLevel]) -> DataFrame:
        """Return per-group `n_values` and `quantiles` at index (n - 1) * level, rounded half up."""
        scaled_positions, scale = _scaled_quantile_positions(levels)
        return self.values_at(
            f"transform({scaled_positions}, step -> (2 * step + {scale}) div {2 * scale})"
        )

    def interpolated(self, levels: Sequence[QuantileLevel]) -> DataFrame:
        """Return per-group `n_values` and `quantiles` linearly interpolated at (n - 1) * level."""
        scaled_positions, scale = _scaled_quantile_positions(levels)
        neighbours = f"array(step div {scale}, (step + {scale - 1}) div {scale})"
        bounds_df = self.values_at(
            f"flatten(transform({scaled_positions}, step -> {neighbours}))"
        )
        low = "quantiles[2 * slot]"
        high = "quantiles[2 * slot + 1]"
        interpolation = f"{low} + ({high} - {low}) * (double(step % {scale}) / {scale})"
        return with_columns(
            bounds_df,
            quantiles=f"transform({scaled_positions}, (step, slot) -> {interpolation})",
        )

    def values_at(self, positions_sql: str) -> DataFrame:
        """Return each group's values at the given zero-based positions, as `quantiles`.

        `positions_sql` is a SQL array expression that may reference `n_values`.
        """
        block_keys = [*self.keys, BLOCK_COLUMN]
        block_ranges_df = aggregate(self.counts, block_keys, size="sum(n)").selectExpr(
            *block_keys,
            "size",
            f"sum(size) {over(self.keys, [BLOCK_COLUMN])} - size AS start",
            f"sum(size) {over(self.keys)} AS n_values",
        )
        # One row per group and requested position, with its `offset` within the block.
        targets_df = (
            block_ranges_df.selectExpr(
                "*", f"posexplode({positions_sql}) AS (slot, position)"
            )
            .filter("position >= start AND position < start + size")
            .selectExpr(*block_keys, "n_values", "slot", "position - start AS offset")
        )
        # Force a broadcast only when the schema bounds the number of groups.
        targets_df = (
            broadcast(targets_df)
            if list(self.keys) == ["column_name"]
            else stage(targets_df)
        )
        target_blocks_df = self.counts.join(targets_df, block_keys, "left_semi")
        cumulative_df = with_columns(
            target_blocks_df, n_up_to=f"sum(n) {over(block_keys, ['value'])}"
        )
        return aggregate(
            cumulative_df.join(targets_df, block_keys).filter(
                "offset >= n_up_to - n AND offset < n_up_to"
            ),
            self.keys,
            n_values="max(n_values)",
            quantiles="sort_array(collect_list(struct(slot, value))).value",
        )


def _scaled_quantile_positions(levels: Sequence[QuantileLevel]) -> tuple[str, int]:
    """Return a SQL array of (n_values - 1) * level * scale, and the scale making each an integer."""
    exact_levels = [Fraction(str(level)) for level in levels]
    scale = math.lcm(*(level.denominator for level in exact_levels))
    numerators = ", ".join(str(level * scale) for level in exact_levels)
    return (
        f"transform(array({numerators}), part -> cast(n_values - 1 AS decimal(19)) * part)",
        scale,
    )

"""Winsorization: clipping outliers to quantiles of the training data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hashmark.functions.numbers import clip_to_bounds, finite
from hashmark.functions.quoting import identifier
from hashmark.functions.stats import has_multiple_values
from hashmark.operators.frames import (
    aggregate,
    aggregate_columns,
    with_columns,
    melt,
    create_column_names_df,
)
from hashmark.operators.quantiles import Distribution, melt_finite_values

Bounds = Mapping[str, tuple[float, float]]

# The default quantiles at which values are clipped.
LOWER, UPPER = 0.01, 0.99

# The features clipped by default.
CLIPPED_COLUMNS = (
    "success_rate",
    "pct_drives_scored",
    "avg_drive_yards_penalized",
    "total_epa",
    "penalty_yards_total",
    "temp",
    "wind",
    "pass_epa_mean",
    "pass_yards_avg",
    "comp_pct",
    "rush_epa_mean",
    "rush_yards_avg",
)


def validate_quantiles(lower: float, upper: float) -> None:
    """Raise `ValueError` unless 0 <= lower < upper <= 1."""
    if not 0 <= lower < upper <= 1:
        raise ValueError(
            f"Quantiles must satisfy 0 <= lower < upper <= 1, not {lower}, {upper}."
        )


def exact_bounds(
    train: DataFrame,
    columns: Sequence[str] = CLIPPED_COLUMNS,
    lower: float = LOWER,
    upper: float = UPPER,
) -> DataFrame:
    """Return each column's finite values nearest to the two quantiles. Missing columns are skipped."""
    validate_quantiles(lower, upper)
    existing_columns = [name for name in train.columns if name in columns]
    quantiles = Distribution.of_columns(train, existing_columns).nearest([lower, upper])
    return (
        create_column_names_df(train.sparkSession, existing_columns)
        .join(quantiles, "column_name", "left")
        .selectExpr(
            "column_name", "n_values", "quantiles[0] AS low", "quantiles[1] AS high"
        )
        .fillna({"n_values": 0})
    )


def approximate_bounds(
    train: DataFrame,
    columns: Sequence[str] = CLIPPED_COLUMNS,
    lower: float = LOWER,
    upper: float = UPPER,
    accuracy: int = 2000,
) -> DataFrame:
    """Approximate `exact_bounds` in a single pass, with a rank error of at most n / accuracy."""
    validate_quantiles(lower, upper)
    existing_columns = [name for name in train.columns if name in columns]

    def build_agg_exprs(column: str) -> dict[str, str]:
        quantiles_expr = f"percentile_approx({finite(column)}, array({lower}D, {upper}D), {accuracy})"
        return {
            "n_values": f"count({finite(column)})",
            "low": f"{quantiles_expr}[0]",
            "high": f"{quantiles_expr}[1]",
        }

    return aggregate_columns(train, [], existing_columns, build_agg_exprs)


def collect_bounds(bounds: DataFrame) -> Bounds:
    """Collect bounds into a mapping of column name to (low, high), omitting columns without bounds."""
    rows = bounds.filter("low IS NOT NULL").collect()
    return {row.column_name: (row.low, row.high) for row in sorted(rows)}


def winsorize(df: DataFrame, columns: Sequence[str], bounds: Bounds) -> DataFrame:
    """Clip `columns` to their bounds, as doubles. Non-finite values become null."""
    existing_columns = [name for name in df.columns if name in columns]
    return with_columns(
        df,
        **{
            name: clip_to_bounds(identifier(name), bounds.get(name))
            for name in existing_columns
        },
    )


def compute_drift(
    train: DataFrame, comparison_df: DataFrame, columns: Sequence[str] = CLIPPED_COLUMNS
) -> DataFrame:
    """Count values outside the training bounds and compute the mean shift, per season and column.

    The shift is measured in standard deviations of the training data.
    """
    train_moments = aggregate(
        melt_finite_values(train, [], columns),
        ["column_name"],
        train_mean="avg(value)",
        train_std=f"CASE WHEN {has_multiple_values('value')} THEN stddev_samp(value) END",
    )
    column_stats = exact_bounds(train, columns).join(
        train_moments, "column_name", "left"
    )
    long_df = melt(comparison_df, ["season_year"], columns, finite)
    return aggregate(
        long_df.join(broadcast(column_stats), "column_name"),
        ["season_year", "column_name"],
        n_rows="count(*)",
        n_missing="count(*) - count(value)",
        n_below="count_if(value < low)",
        n_above="count_if(value > high)",
        mean_shift="try_divide(avg(value) - max(train_mean), max(train_std))",
    )

"""Data quality alerts for columns that would make poor model inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hashmark.functions.numbers import finite
from hashmark.operators.associations import column_associations
from hashmark.operators.frames import (
    aggregate,
    aggregate_columns,
    column_value_counts,
    numeric_columns,
    text_columns,
)
from hashmark.operators.profile import text_value_counts
from hashmark.operators.quantiles import melt_finite_values

# Maps each alert name to its (score expression, trigger condition).
COLUMN_ALERTS = {
    "constant": ("n_distinct", "n_distinct = 1"),
    "unique": ("n_distinct", "n_values > 1 AND n_distinct = n_values"),
    "high_cardinality": ("n_distinct", "is_text AND n_distinct > 50"),
    "imbalanced": ("imbalance", "is_text AND imbalance > 0.5"),
    "skewed": ("skewness", "n_distinct > 1 AND abs(skewness) > 20"),
    "missing": ("1 - n_values / n_rows", "n_rows - n_values > 0.01 * n_rows"),
    "zeros": ("n_zeros / n_rows", "n_zeros > 0.01 * n_rows"),
}
STRONG_ASSOCIATION_THRESHOLD = 0.5


def profile_alerts(df: DataFrame, id_columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per `alert` on a numeric or text column, with the `score` that triggered it.

    Association alerts set `other_column` and are named after their method, 'spearman' or
    'cramers_v'. They skip `id_columns`, because a row identifier determines every other column.
    """
    statistics = _column_statistics(df)
    associations = column_associations(df, id_columns)
    alert_exprs = ", ".join(
        f"CASE WHEN {condition} THEN struct('{alert}' AS alert, double({score}) AS score) END"
        for alert, (score, condition) in COLUMN_ALERTS.items()
    )
    column_alerts = statistics.selectExpr(
        "column_name", f"inline(array_compact(array({alert_exprs})))"
    )
    association_alerts = associations.filter(
        f"abs(strength) > {STRONG_ASSOCIATION_THRESHOLD}"
    ).selectExpr(
        "column_a AS column_name",
        "method AS alert",
        "column_b AS other_column",
        "strength AS score",
    )
    return association_alerts.unionByName(column_alerts, allowMissingColumns=True)


def _column_statistics(df: DataFrame) -> DataFrame:
    keys = ["column_name"]
    numeric_cols = numeric_columns(df)
    text_cols = text_columns(df)
    numeric_counts = column_value_counts(df, [], numeric_cols, finite)
    value_counts = numeric_counts.selectExpr(
        *keys, "n", "value = 0 AS is_zero"
    ).unionByName(
        text_value_counts(df, [], text_cols).drop("value"), allowMissingColumns=True
    )
    value_stats = aggregate(
        value_counts,
        keys,
        n_values="sum(n)",
        n_distinct="count(*)",
        n_zeros="sum(n) FILTER (WHERE is_zero)",
        # One minus the entropy normalized by its maximum for this many distinct values.
        imbalance="1 - try_divide(ln(sum(n)) - sum(n * ln(n)) / sum(n), ln(count(*)))",
    )
    skewness = aggregate(
        melt_finite_values(df, [], numeric_cols), keys, skewness="skewness(value)"
    )
    row_counts = aggregate_columns(
        df, [], numeric_cols + text_cols, lambda _: {"n_rows": "count(*)"}
    )
    joined = (
        row_counts.join(value_stats, keys, "left")
        .join(skewness, keys, "left")
        .fillna({"n_values": 0})
    )
    return joined.withColumn("is_text", col("column_name").isin(text_cols))

"""Correlations over pairwise complete rows: each pair uses every row that has both values."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hashmark.functions.numbers import clip_to_bounds, finite
from hashmark.functions.quoting import identifier, string_array_literal
from hashmark.functions.stats import pearson
from hashmark.operators.frames import (
    aggregate,
    column_value_counts,
    with_columns,
    create_column_names_df,
)
from hashmark.operators.joins import join_lookup
from hashmark.operators.ordering import over
from hashmark.operators.quantiles import (
    melt_finite_values,
    with_average_rank,
    merge_value_counts,
)
from hashmark.workspace import create_small_df, stage

_MOMENTS = ("mean_a", "mean_b", "squares_a", "squares_b", "products")
_EXTREMES = ("low_a", "low_b", "high_a", "high_b")
_PAIR_SCHEMA = "a int, b int, n bigint, " + ", ".join(
    f"{x} double" for x in _MOMENTS + _EXTREMES
)
_MATRIX_SCHEMA = "column_a string, column_b string, n_pairs bigint, corr double"


def _pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to one row of central moments per pair of columns.

    Entry [a, b] of each matrix describes column a over the rows where b is also non-null.
    """
    n = mean = squares = products = 0.0
    minimum, maximum = np.inf, -np.inf
    for batch in batches:
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        valid_mask = ~np.isnan(values)
        batch_n, batch_mean, batch_squares, batch_products, batch_min, batch_max = (
            np.zeros((6, len(values), len(values)))
        )
        for b, has_b in enumerate(valid_mask):
            pair_values = values[:, has_b]
            pair_mask = valid_mask[:, has_b]
            batch_n[:, b] = pair_mask.sum(axis=1)
            batch_min[:, b] = np.fmin.reduce(pair_values, axis=1, initial=np.inf)
            batch_max[:, b] = np.fmax.reduce(pair_values, axis=1, initial=-np.inf)
            pair_values[~pair_mask] = 0
            batch_mean[:, b] = pair_values.sum(axis=1) / np.maximum(batch_n[:, b], 1)
            deviations = (pair_values - batch_mean[:, [b]]) * pair_mask
            batch_squares[:, b] = np.einsum("ij,ij->i", deviations, deviations)
            batch_products[:, b] = deviations @ deviations[b]
        delta = batch_mean - mean
        batch_weight = batch_n / np.maximum(n + batch_n, 1)
        squares = squares + batch_squares + n * batch_weight * delta * delta
        products = products + batch_products + n * batch_weight * delta * delta.T
        n, mean = n + batch_n, mean + batch_weight * delta
        minimum = np.minimum(minimum, batch_min)
        maximum = np.maximum(maximum, batch_max)
    if np.any(n):
        a, b = np.nonzero(np.triu(n))
        moments = [
            mean,
            mean.T,
            squares,
            squares.T,
            products,
            minimum,
            minimum.T,
            maximum,
            maximum.T,
        ]
        yield pa.record_batch(
            [a.astype("int32"), b.astype("int32"), n[a, b].astype("int64")]
            + [matrix[a, b] for matrix in moments],
            names=["a", "b", "n", *_MOMENTS, *_EXTREMES],
        )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's `corr` and `n_pairs` per ordered pair of numeric columns, in long format.

    Each task reduces its rows to moments with matrix arithmetic, whereas built-in aggregates would
    update one buffer per pair and row. `corr` is null if either column is constant.
    """
    if not columns:
        return create_small_df(df.sparkSession, [], _MATRIX_SCHEMA)
    finite_values = df.selectExpr(
        *(f"{finite(identifier(name))} AS _{i}" for i, name in enumerate(columns))
    )
    all_pairs = [(a, b, 0) for b in range(len(columns)) for a in range(b + 1)]
    partials = finite_values.mapInArrow(_pair_moments, _PAIR_SCHEMA).unionByName(
        create_small_df(df.sparkSession, all_pairs, "a int, b int, n bigint"),
        allowMissingColumns=True,
    )
    window = over(["a", "b"])
    delta_exprs = {
        f"shift_{x}": f"mean_{x} - try_divide(sum(n * mean_{x}) {window}, sum(n) {window})"
        for x in "ab"
    }
    merged = aggregate(
        with_columns(partials, **delta_exprs),
        ["a", "b"],
        n_pairs="sum(n)",
        both_vary="min(low_a) < max(high_a) AND min(low_b) < max(high_b)",
        ratio="""try_divide(sum(products + n * shift_a * shift_b),
            sqrt(sum(squares_a + n * shift_a * shift_a))
            * sqrt(sum(squares_b + n * shift_b * shift_b)))""",
    )
    names = string_array_literal(columns)
    symmetric_pairs = (
        f"array(struct({names}[a], {names}[b]), struct({names}[b], {names}[a]))"
    )
    return merged.selectExpr(
        f"inline(array_distinct({symmetric_pairs})) AS (column_a, column_b)",
        "n_pairs",
        f"CASE WHEN both_vary THEN if(a = b, 1, {clip_to_bounds('ratio', (-1, 1))}) END AS corr",
    )


def target_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute Pearson's and Spearman's correlation of each feature with the target.

    Ranks are computed on value counts and joined to counts of value pairs, not to individual rows.
    """
    labeled = with_columns(df, _target=finite(target)).filter("_target IS NOT NULL")
    pairs = melt_finite_values(labeled, ["_target"], features)
    pair_counts = stage(column_value_counts(labeled, ["_target"], features, finite))
    axis_counts = pair_counts.selectExpr(
        "column_name",
        "n",
        "stack(2, 'feature', value, 'target', _target) AS (axis, value)",
    )
    axis_key = ["column_name", "axis"]
    ranks = stage(
        with_average_rank(merge_value_counts(axis_counts, axis_key), axis_key)
    )
    feature_ranks = ranks.filter("axis = 'feature'").selectExpr(
        "column_name", "value", "rank AS x"
    )
    target_ranks = ranks.filter("axis = 'target'").selectExpr(
        "column_name", "value AS _target", "rank AS y"
    )
    ranked = join_lookup(
        pair_counts, feature_ranks, ["column_name", "value"], ["_target"]
    )
    ranked = join_lookup(
        ranked, stage(target_ranks), ["column_name", "_target"], ["value"]
    )

    def covariance(x: str, y: str) -> str:
        return f"(sum(n * {x} * {y}) / sum(n) - pow((sum(n) + 1) / 2, 2))"

    stddev_product = f"sqrt({covariance('x', 'x')} * {covariance('y', 'y')})"
    spearman = clip_to_bounds(
        f"try_divide({covariance('x', 'y')}, {stddev_product})", (-1, 1)
    )
    spearman_df = aggregate(ranked, ["column_name"], spearman=spearman)
    pearson_df = aggregate(
        pairs, ["column_name"], n="count(*)", pearson=pearson("value", "_target")
    )
    correlations = pearson_df.join(spearman_df, "column_name")
    return (
        create_column_names_df(df.sparkSession, features)
        .join(correlations, "column_name", "left")
        .selectExpr(
            "column_name AS feature",
            "coalesce(n, 0) AS n_pairs",
            "pearson",
            "CASE WHEN pearson IS NOT NULL THEN spearman END AS spearman",
        )
    )

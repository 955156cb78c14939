"""Single-pass approximate profiling that shuffles fixed-size sketches instead of raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hashmark.functions.quoting import identifier
from hashmark.operators.frames import (
    aggregate,
    aggregate_columns,
    with_columns,
    melt,
    create_column_names_df,
)
from hashmark.operators.profile import FIVE_QUANTILES, normalize_values
from hashmark.operators.quantiles import melt_finite_values

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_LOG_REGISTERS = 14


def estimate_distinct_counts(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Estimate each column's distinct count per `key` and overall. Overall rows have a null key."""
    # Hash first because the HLL sketch does not support doubles or empty strings.
    hash_template = "if({0} IS NULL, NULL, xxhash64({0}))"
    hash_exprs = {name: hash_template.format(identifier(name)) for name in columns}
    sketches = aggregate_columns(
        with_columns(normalize_values(df, [key], columns), **hash_exprs),
        [key],
        columns,
        lambda column: {
            "n_values": f"count({column})",
            "sketch": f"hll_sketch_agg({column}, {_LOG_REGISTERS})",
        },
    )
    rollup_sketches = sketches.selectExpr(
        f"explode(array({key}, NULL)) AS {key}", "column_name", "n_values", "sketch"
    ).unionByName(
        create_column_names_df(df.sparkSession, columns), allowMissingColumns=True
    )
    return aggregate(
        rollup_sketches,
        [key, "column_name"],
        n_values="coalesce(sum(n_values), 0)",
        approx_distinct="hll_sketch_estimate(hll_union_agg(sketch, true))",
    )


def estimate_quantiles(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Return the exact min and max, and five quantiles with a rank error of at most n / accuracy."""
    group_keys = [*keys, "column_name"]
    probabilities = ", ".join(map(str, FIVE_QUANTILES.values()))
    quantiles_expr = f"percentile_approx(value, array({probabilities}), {accuracy})"
    return aggregate(
        melt_finite_values(df, keys, columns),
        group_keys,
        n_values="count(*)",
        min_value="min(value)",
        **{
            name: f"{quantiles_expr}[{index}]"
            for index, name in enumerate(FIVE_QUANTILES)
        },
        max_value="max(value)",
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find the values with a relative frequency of at least `support` in each column.

    False positives are possible, but never below half of `support`. The sketch tracks enough items
    to keep its error under `support` / 5, so a threshold of 0.75 * `support` meets both guarantees.
    """
    sketches = aggregate(
        melt(df, [], columns).filter("value IS NOT NULL"),
        ["column_name"],
        n_values="count(*)",
        top=f"approx_top_k(value, {int(2 / support)}, {int(20 / support)})",
    )
    candidates = sketches.selectExpr(
        "column_name", "n_values", "inline(top) AS (value, approx_count)"
    )
    frequent_values = candidates.filter(f"approx_count >= n_values * {0.75 * support}D")
    return frequent_values.select("column_name", "value", "n_values", "approx_count")

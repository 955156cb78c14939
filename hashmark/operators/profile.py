"""Exact data profiling for any table. Nulls and non-finite numbers count as missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, desc, expr, when

from hashmark.functions.numbers import finite
from hashmark.functions.quoting import (
    double_literal,
    identifier,
    string_array_literal,
    text_literal,
)
from hashmark.operators.frames import (
    aggregate,
    aggregate_cells,
    aggregate_columns,
    column_value_counts,
    with_columns,
    melt,
    numeric_columns,
    top_per_key,
    with_group_total,
)
from hashmark.operators.prefilter import prefilter_duplicates
from hashmark.operators.quantiles import Distribution, merge_value_counts
from hashmark.workspace import checkpoint, run_concurrently, stage

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
FIVE_QUANTILES = {"q05": 0.05, **QUARTILES, "q95": 0.95}
HISTOGRAM_BINS = 50
TOP_VALUES = 10


def normalize_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Select `keys` and `columns`, converting numbers to double and missing values to null."""
    numeric_names = set(numeric_columns(df))
    value_exprs = (
        (
            f"{finite(identifier(name))} AS {identifier(name)}"
            if name in numeric_names
            else identifier(name)
        )
        for name in columns
    )
    return df.selectExpr(*keys, *value_exprs)


def text_value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the count `n` of each non-null `value`, as a string, per group and `column_name`."""
    return column_value_counts(df, keys, columns, "string({})".format)


def table_info(df: DataFrame) -> DataFrame:
    """Return each column's data type and null count, with the table's row and column counts."""
    dtypes = {identifier(name): dtype for name, dtype in df.dtypes}
    return aggregate_columns(
        df,
        [],
        df.columns,
        lambda column: {
            "dtype": text_literal(dtypes[column]),
            "n_null": f"count(*) - count({column})",
            "n_rows": "count(*)",
            "n_cols": str(len(df.columns)),
        },
    )


def _row_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return aggregate_columns(df, keys, columns, lambda _: {"n_rows": "count(*)"})


def _quantile_table(
    distribution: Distribution, levels: Mapping[str, float]
) -> DataFrame:
    """Materialize each group's `n_values` and named quantiles, including `median`."""
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(levels)
    )
    quantiles_df = distribution.interpolated(list(levels.values()))
    return stage(
        quantiles_df.selectExpr(*distribution.keys, "n_values", *quantile_exprs)
    )


def _center_on_median(distribution: Distribution, quantiles_df: DataFrame) -> DataFrame:
    """Return the value counts with `d`, each value's deviation from its group median."""
    keys = list(distribution.keys)
    # Small enough to broadcast: one median per column and season file.
    medians_df = broadcast(quantiles_df.select(*keys, "median"))
    return with_columns(distribution.counts.join(medians_df, keys), d="value - median")


def _compute_summary_stats(
    distribution: Distribution, quantiles_df: DataFrame
) -> DataFrame:
    """Add counts, min, max and moments to the quantiles of each group.

    Power sums are centered on the median to avoid precision loss with large raw values.
    """
    totals_df = aggregate(
        _center_on_median(distribution, quantiles_df),
        distribution.keys,
        n_distinct="count(*)",
        n_zeros="sum(if(value = 0, n, 0))",
        n_negative="sum(if(value < 0, n, 0))",
        mean="if(count(*) = 1, min(value), sum(value * n) / sum(n))",
        min_value="min(value)",
        max_value="max(value)",
        size="double(sum(n))",
        **{f"d{power}": f"sum(n{' * d' * power}) / sum(n)" for power in (1, 2, 3, 4)},
    )
    central_moments_df = with_columns(
        totals_df,
        m2="d2 - d1 * d1",
        m3="d3 - 3 * d1 * d2 + 2 * pow(d1, 3)",
        m4="d4 - 4 * d1 * d3 + 6 * d1 * d1 * d2 - 3 * pow(d1, 4)",
    )
    stats_df = with_columns(
        central_moments_df,
        std="CASE WHEN size > 1 THEN sqrt(m2 * size / (size - 1)) END",
        skewness="""CASE WHEN size > 2 THEN
            try_divide(m3, pow(m2, 1.5)) * sqrt(size * (size - 1)) / (size - 2) END""",
        kurtosis="""CASE WHEN size > 3 THEN ((size + 1) * (try_divide(m4, m2 * m2) - 3) + 6)
            * (size - 1) / ((size - 2) * (size - 3)) END""",
    )
    return stats_df.join(quantiles_df, list(distribution.keys))


def column_profile(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return missing and distinct counts per group and column, plus numeric summary statistics.

    `keys` must be non-null and identify a few large groups, such as season files.
    """
    group_keys = [*keys, "column_name"]
    numeric_names = [name for name in numeric_columns(df) if name in columns]
    non_numeric_names = [name for name in columns if name not in numeric_names]

    def profile_numeric_columns() -> DataFrame:
        distribution = Distribution.of_columns(df, numeric_names, keys)
        return _compute_summary_stats(
            distribution, _quantile_table(distribution, QUARTILES)
        )

    def profile_text_columns() -> DataFrame:
        counts_df = text_value_counts(df, keys, non_numeric_names)
        return checkpoint(
            aggregate(counts_df, group_keys, n_values="sum(n)", n_distinct="count(*)")
        )

    numeric_df, text_df = run_concurrently(
        df.sparkSession, profile_numeric_columns, profile_text_columns
    )
    stats_df = numeric_df.unionByName(text_df, allowMissingColumns=True)
    profile_df = _row_counts(df, keys, columns).join(stats_df, group_keys, "left")
    zero_if_numeric = when(col("column_name").isin(numeric_names), 0)
    return profile_df.select(
        *group_keys,
        "n_rows",
        expr("n_rows - coalesce(n_values, 0) AS n_missing"),
        expr("coalesce(n_distinct, 0) AS n_distinct"),
        *("mean", "std", "min_value", *QUARTILES, "max_value"),
        *(
            coalesce(name, zero_if_numeric).alias(name)
            for name in ("n_zeros", "n_negative")
        ),
    )


def numeric_profile(df: DataFrame) -> DataFrame:
    """Profile every numeric column's distribution, including `mad`, `skewness` and `kurtosis`."""
    group_keys = ["column_name"]
    columns = numeric_columns(df)
    distribution = Distribution.of_columns(df, columns)
    quantiles_df = _quantile_table(distribution, FIVE_QUANTILES)
    deviations_df = merge_value_counts(
        with_columns(_center_on_median(distribution, quantiles_df), value="abs(d)"),
        group_keys,
    )
    median_df = Distribution.of(deviations_df, group_keys).interpolated([0.5])
    stats_df = _compute_summary_stats(distribution, quantiles_df)
    mad_df = median_df.selectExpr(*group_keys, "quantiles[0] AS mad")
    profile_df = (
        _row_counts(df, [], columns)
        .join(stats_df, group_keys, "left")
        .join(mad_df, group_keys, "left")
    )
    return profile_df.fillna(
        0, ["n_values", "n_distinct", "n_zeros", "n_negative"]
    ).selectExpr(
        *("column_name", "n_values", "n_rows - n_values AS n_missing"),
        *("n_distinct", "n_zeros", "n_negative", "mean", "std"),
        *("min_value", *FIVE_QUANTILES, "max_value", "mad", "skewness", "kurtosis"),
    )


def top_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], top_n: int = TOP_VALUES
) -> DataFrame:
    """Return each column's most frequent values per group and their `share` of non-null values."""
    group_keys = [*keys, "column_name"]
    counts_df = text_value_counts(df, keys, columns)
    top_df = top_per_key(counts_df, group_keys, [desc("n"), "value"], top_n)
    return with_group_total(top_df, counts_df, group_keys).selectExpr(
        *group_keys, "rank_no", "value", "n AS n_rows", "n / total AS share"
    )


def _bin_index(value: str, low: str, high: str, bins: int) -> str:
    position = f"least({bins} * ({value} - {low}) / ({high} - {low}), {bins - 1})"
    return f"if({low} = {high}, 0, int({position}))"


def histograms(
    df: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram between each column's min and max, omitting empty bins."""
    value_exprs = {name: finite(identifier(name)) for name in columns} or {
        "": finite("NULL")
    }
    bound_exprs = (
        f"array({', '.join(f'{agg}({sql})' for sql in value_exprs.values())})"
        for agg in ("min", "max")
    )
    low, high = (
        f"array({', '.join(double_literal(bound or 0) for bound in bounds)})[column_no]"
        for bounds in df.selectExpr(*bound_exprs).first()
    )
    return aggregate_cells(
        df,
        [],
        value_exprs,
        {"bin_no": _bin_index("value", low, high, bins)},
        n_values="count(*)",
        min_value="min(value)",
        max_value="max(value)",
    )


def joint_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a 2D histogram per column pair over rows with both values, omitting empty bins.

    Pairs are generated and partially aggregated within each task, so only bins are shuffled.
    """
    names = sorted(columns)
    pair_keys = ["place_a", "place_b"]
    values_sql = ", ".join(finite(identifier(name)) for name in names)
    array_sql = f"cast(array({values_sql}) AS array<double>)"
    points_df = (
        df.selectExpr(f"{array_sql} AS numbers")
        .selectExpr("numbers", "posexplode(numbers) AS (place_a, a)")
        .selectExpr("place_a", "a", "posexplode(numbers) AS (place_b, b)")
        .filter("place_a < place_b AND a IS NOT NULL AND b IS NOT NULL")
    )
    bound_exprs = {
        f"{agg}_{axis}": f"{agg}({axis}) + 0D"
        for axis in "ab"
        for agg in ("min", "max")
    }
    # Small enough to broadcast: one row of bounds per column pair.
    bounds_df = broadcast(stage(aggregate(points_df, pair_keys, **bound_exprs)))
    bin_exprs = {
        f"bin_{axis}": _bin_index(axis, f"min_{axis}", f"max_{axis}", bins)
        for axis in "ab"
    }
    binned_df = with_columns(points_df.join(bounds_df, pair_keys), **bin_exprs)
    histogram_df = aggregate(
        binned_df, [*pair_keys, *bin_exprs], n_rows="count(*)", **bound_exprs
    )
    name_exprs = (
        f"get({string_array_literal(names)}, place_{axis}) AS column_{axis}"
        for axis in "ab"
    )
    return histogram_df.selectExpr(*name_exprs, *bin_exprs, "n_rows", *bound_exprs)


def text_profile(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return length statistics and empty, padded and non-ASCII counts per group and text column.

    Lengths are measured in code points.
    """
    lengths_df = with_columns(melt(df, keys, columns), n_chars="length(value)")
    return aggregate(
        lengths_df,
        [*keys, "column_name"],
        n_values="count(value)",
        min_length="min(n_chars)",
        mean_length="avg(n_chars)",
        max_length="max(n_chars)",
        n_empty="count_if(n_chars = 0)",
        n_padded="count_if(startswith(value, ' ') OR endswith(value, ' '))",
        n_non_ascii="count_if(octet_length(value) > n_chars)",
    )


def null_patterns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count the rows with each combination of missing columns, per group."""
    # Aggregate by bitmask, then decode column names only for the patterns that occur.
    bit_positions = {
        name: divmod(index, 63) for index, name in enumerate(sorted(columns))
    }
    masks: dict[str, str] = {}
    for name, (word, bit) in bit_positions.items():
        flag = f"if({identifier(name)} IS NULL, {1 << bit}L, 0L)"
        masks[f"_mask{word}"] = f"{masks.get(f'_mask{word}', '0L')} | {flag}"
    counts_df = aggregate(
        with_columns(normalize_values(df, keys, columns), **masks),
        [*keys, *masks],
        n="count(*)",
    )
    missing_names_sql = ", ".join(
        f"CASE WHEN getbit(_mask{word}, {bit}) = 1 THEN {text_literal(name)} END"
        for name, (word, bit) in bit_positions.items()
    )
    return with_group_total(counts_df, counts_df, keys).selectExpr(
        *keys,
        f"concat_ws(',', {missing_names_sql}) AS missing_columns",
        f"{' + '.join(f'bit_count({mask})' for mask in masks)} AS n_missing",
        "n AS n_rows",
        "n / total AS share",
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return a single row counting the groups of identical rows and their redundant copies."""
    columns = [identifier(name) for name in df.columns]
    groups_df = aggregate(prefilter_duplicates(df, df.columns), columns, _n="count(*)")
    return aggregate(
        groups_df, [], n_groups="count_if(_n > 1)", n_surplus="coalesce(sum(_n - 1), 0)"
    )

"""Pairwise association measures for numeric and categorical columns.

Each measure is computed exactly, over all rows where both values are present.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, product

from pyspark.sql import DataFrame

from hashmark.functions.numbers import finite
from hashmark.functions.quoting import double_literal, identifier, string_array_literal
from hashmark.functions.stats import pearson
from hashmark.operators.frames import aggregate, numeric_columns, text_columns
from hashmark.operators.joins import join_lookup
from hashmark.operators.ordering import with_running_aggregates
from hashmark.operators.quantiles import Distribution
from hashmark.workspace import run_concurrently, create_small_df, stage

NUMERIC_BINS = 8

_PAIR_KEY = ["column_a", "column_b"]
_ASSOCIATION_SCHEMA = "column_a string, column_b string, strength double"


def column_associations(df: DataFrame, id_columns: Sequence[str] = ()) -> DataFrame:
    """Compute the association `strength` of each pair of numeric or string columns.

    Numeric pairs use Spearman's correlation. Pairs with a string column of any cardinality use
    Cramer's V, with numeric columns split into quantile bins. The strength is null if either
    column is constant. Columns in `id_columns` are excluded.
    """
    df = df.drop(*id_columns)
    numeric_cols = sorted(numeric_columns(df))
    text_cols = sorted(text_columns(df))
    pairs = [(*pair, "spearman") for pair in combinations(numeric_cols, 2)]
    pairs += [
        (*pair, "cramers_v")
        for pair in (*combinations(text_cols, 2), *product(text_cols, numeric_cols))
    ]
    spearman_df, cramers_v_df = run_concurrently(
        df.sparkSession,
        lambda: _spearman(df, numeric_cols),
        lambda: _cramers_v(df, text_cols, numeric_cols),
    )
    schema = "column_a string, column_b string, method string"
    pairs_df = create_small_df(df.sparkSession, pairs, schema)
    return pairs_df.join(spearman_df.unionByName(cramers_v_df), _PAIR_KEY, "left")


def _with_column_names(strengths: DataFrame, columns: Sequence[str]) -> DataFrame:
    name_exprs = (
        f"{string_array_literal(columns)}[{side}] AS {side}" for side in _PAIR_KEY
    )
    return strengths.selectExpr(*name_exprs, "strength")


def _spearman(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Compute Spearman's correlation for all column pairs with a single sort.

    Each value gets an array of ranks, one per paired column, over the rows where both are finite.
    """
    if len(numeric_cols) < 2:
        return create_small_df(df.sparkSession, [], _ASSOCIATION_SCHEMA)
    values_expr = f"array({', '.join(finite(identifier(name)) for name in numeric_cols)}) AS numbers"
    cells = stage(df.selectExpr("monotonically_increasing_id() AS row_no", values_expr))
    cells = cells.selectExpr("*", "posexplode(numbers) AS (place, value)").dropna(
        subset="value"
    )
    col_indices = range(len(numeric_cols))
    value_key = ["place", "value"]
    counts = stage(
        aggregate(
            cells, value_key, **{f"n{b}": f"count(numbers[{b}])" for b in col_indices}
        )
    )
    running_counts = {f"lower{b}": ("sum", f"n{b}") for b in col_indices}
    avg_ranks_sql = ", ".join(f"lower{b} + (n{b} + 1) / 2" for b in col_indices)
    ranks = with_running_aggregates(counts, ["place"], ["value"], **running_counts)
    ranks = stage(ranks.selectExpr(*value_key, f"array({avg_ranks_sql}) AS ranks"))
    ranked = join_lookup(cells.drop("numbers"), ranks, value_key, ["row_no"])
    pairs = (
        aggregate(ranked, ["row_no"], known="collect_list(struct(place, ranks))")
        .selectExpr("known", "inline(known) AS (column_a, of_a)")
        .selectExpr("column_a", "of_a", "inline(known) AS (column_b, of_b)")
        .filter("column_a < column_b")
        .selectExpr(*_PAIR_KEY, "of_a[column_b] AS a", "of_b[column_a] AS b")
    )
    return _with_column_names(
        aggregate(pairs, _PAIR_KEY, strength=pearson("a", "b")), numeric_cols
    )


def _numeric_bin_expressions(df: DataFrame, numeric_cols: Sequence[str]) -> list[str]:
    """Build a SQL expression for the quantile bin of each numeric column.

    Equal values share a bin, and a value frequent enough to fill a bin gets its own.
    """
    probabilities = [Fraction(step, NUMERIC_BINS) for step in range(1, NUMERIC_BINS)]
    quantile_rows = (
        Distribution.of_columns(df, numeric_cols).nearest(probabilities).collect()
    )
    edges_by_column = {row.column_name: list(row.quantiles) for row in quantile_rows}

    def build_bin_expr(name: str) -> str:
        value = finite(identifier(name))
        edges = edges_by_column.get(name, [0])
        comparisons = (
            f"int({value} {'>' if edge in edges[:i] else '>='} {double_literal(edge)})"
            for i, edge in enumerate(edges)
        )
        return " + ".join(comparisons)

    return list(map(build_bin_expr, numeric_cols))


def _cramers_v(
    df: DataFrame, text_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    if not text_cols:
        return create_small_df(df.sparkSession, [], _ASSOCIATION_SCHEMA)
    hash_exprs = [
        f"if({name} IS NULL, NULL, xxhash64({name}))"
        for name in map(identifier, text_cols)
    ]
    observed = (
        df.selectExpr(
            f"array({', '.join(hash_exprs + _numeric_bin_expressions(df, numeric_cols))}) AS codes"
        )
        .selectExpr(
            "codes", f"posexplode(slice(codes, 1, {len(text_cols)})) AS (column_a, a)"
        )
        .selectExpr("column_a", "a", "posexplode(codes) AS (column_b, b)")
        .filter("column_a < column_b")
    )
    joined = contingency = stage(
        aggregate(observed.dropna(), [*_PAIR_KEY, "a", "b"], n="double(count(*))")
    )
    for side, other in ("ab", "ba"):
        marginals = stage(
            aggregate(contingency, [*_PAIR_KEY, side], **{f"n_{side}": "sum(n)"})
        )
        joined = join_lookup(joined, marginals, [*_PAIR_KEY, side], [other])
    # n / n_a sums to 1 within each category, so its overall sum is the number of categories.
    degrees_of_freedom = "round(least(sum(n / n_a), sum(n / n_b))) - 1"
    phi_squared = "greatest(sum(n * n / (n_a * n_b)) - 1, 0)"
    strengths = aggregate(
        joined,
        _PAIR_KEY,
        strength=f"sqrt(try_divide({phi_squared}, {degrees_of_freedom}))",
    )
    return _with_column_names(strengths, [*text_cols, *numeric_cols])

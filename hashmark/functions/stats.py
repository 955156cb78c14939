"""Aggregate expressions for error metrics and correlation. Each yields null when undefined."""

from hashmark.functions.numbers import clip_to_bounds


def mae(error: str) -> str:
    """Compute the mean absolute error."""
    return f"avg(abs({error}))"


def mse(error: str) -> str:
    """Compute the mean squared error."""
    return f"avg(({error}) * ({error}))"


def rmse(error: str) -> str:
    """Compute the root mean squared error."""
    return f"sqrt({mse(error)})"


def has_multiple_values(expr: str) -> str:
    """Test for at least two distinct values in a group, avoiding a variance's rounding error."""
    return f"min({expr}) < max({expr})"


def r2(error: str, actual: str) -> str:
    """Compute the coefficient of determination (R-squared), which can be negative."""
    return f"CASE WHEN {has_multiple_values(actual)} THEN 1 - try_divide({mse(error)}, var_pop({actual})) END"


def pearson(x: str, y: str) -> str:
    """Compute the Pearson correlation of two non-null columns.

    Avoids Spark's `corr`, which fails on a constant column in ANSI mode.
    """
    ratio = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"CASE WHEN {has_multiple_values(x)} AND {has_multiple_values(y)} THEN {clip_to_bounds(ratio, (-1, 1))} END"

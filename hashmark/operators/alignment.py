"""Align feature rows to the exact columns and order a model expects, without encoding them."""

from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf, struct

from hashmark.errors import SchemaError
from hashmark.functions.numbers import finite
from hashmark.functions.quoting import identifier, text_literal
from hashmark.operators.frames import numeric_columns
from hashmark.workspace import create_small_df

_REPORT_SCHEMA = "model_version string, added array<string>, dropped array<string>"


def _resolve_input_columns(
    df: DataFrame, expected_inputs: Sequence[str] | None, model_name: str
) -> dict[str, str | None]:
    """Map each expected input to its quoted column name, or None if missing or non-numeric."""
    numeric_cols = numeric_columns(df, with_booleans=True)
    if expected_inputs is None and not numeric_cols:
        raise SchemaError(
            f"Model {model_name} lists no inputs and the rows have no numeric column."
        )
    input_names = numeric_cols if expected_inputs is None else expected_inputs
    return {
        name: identifier(name) if name in numeric_cols else None for name in input_names
    }


def alignment_report(
    df: DataFrame, expected_inputs: Mapping[str, Sequence[str] | None]
) -> DataFrame:
    """Report the inputs `added` as zeros and the columns `dropped` for each model version."""

    def diff_columns(version: str) -> tuple[str, list[str], list[str]]:
        input_columns = _resolve_input_columns(df, expected_inputs[version], version)
        added = [name for name, column in input_columns.items() if column is None]
        return (
            version,
            added,
            [name for name in df.columns if input_columns.get(name) is None],
        )

    return create_small_df(
        df.sparkSession, map(diff_columns, expected_inputs), _REPORT_SCHEMA
    )


def align_features(
    df: DataFrame,
    keys: Sequence[str],
    expected_inputs: Mapping[str, Sequence[str] | None],
) -> DataFrame:
    """Return one row of `inputs` per model version and input row, filling missing values with 0.

    `expected_inputs` maps each version to its input names, or None for all numeric columns.
    `n_added` counts inputs with no matching column; `n_filled` counts null or non-finite values.
    """
    numeric_cols = [
        identifier(name) for name in numeric_columns(df, with_booleans=True)
    ]
    layouts = []
    for version, input_names in expected_inputs.items():
        input_columns = _resolve_input_columns(df, input_names, version).values()
        indices = [
            numeric_cols.index(column) + 1 if column else 0 for column in input_columns
        ]
        layouts.append(
            f"({text_literal(version)}, array({str(indices)[1:-1]}), {indices.count(0)})"
        )
    layout_schema = "struct<model_version: string, places: array<int>, n_added: int>"
    # Each version indexes into one shared array per row. Index 0 holds a zero for missing columns.
    row_values = f"array({', '.join(['0D', *map(finite, numeric_cols)])}) AS row_values"
    return (
        df.selectExpr(*keys, row_values)
        .selectExpr(
            "*", f"inline(cast(array({', '.join(layouts)}) AS array<{layout_schema}>))"
        )
        .selectExpr(
            *("model_version", *keys),
            "transform(places, place -> coalesce(row_values[place], 0D)) AS inputs",
            "n_added",
            "size(filter(places, place -> row_values[place] IS NULL)) AS n_filled",
        )
    )


def with_external_predictions(
    df: DataFrame,
    predict: Callable[[pd.DataFrame], Sequence[float]],
    expected_inputs: Sequence[str] | None = None,
) -> DataFrame:
    """Add `predicted_points` from a callable that takes a pandas DataFrame, e.g. `model.predict`.

    The callable runs in a pandas UDF on batches of aligned inputs, so each prediction stays with
    its row regardless of partitioning.
    """

    @pandas_udf("double")
    def predict_points(inputs: pd.DataFrame) -> pd.Series:
        return pd.Series(predict(inputs), dtype="float64")

    inputs = [
        expr(f"coalesce({finite(column)}, 0D)" if column else "0D").alias(name)
        for name, column in _resolve_input_columns(
            df, expected_inputs, "from outside"
        ).items()
    ]
    return df.withColumn("predicted_points", predict_points(struct(*inputs)))

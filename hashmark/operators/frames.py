"""Schema validation, aggregation and reshaping helpers shared by most operators."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, inline, row_number
from pyspark.sql.types import BooleanType, NumericType, StringType

from hashmark.errors import SchemaError
from hashmark.functions.quoting import identifier, string_array_literal, text_literal


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a `SchemaError` listing any required columns that are missing."""
    if missing := sorted(set(names) - set(df.columns)):
        raise SchemaError(f"Missing columns: {', '.join(missing)}.")


def require_types(
    df: DataFrame, expected_types: Mapping[str, str], label: str = "The table"
) -> None:
    """Raise a `SchemaError` listing any expected columns that are missing or of the wrong type."""
    actual_types = dict(df.dtypes)
    differences = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if differences:
        raise SchemaError(
            f"{label} departs from its declared schema: {'; '.join(differences)}."
        )


def numeric_columns(df: DataFrame, with_booleans: bool = False) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    dtypes = (NumericType, BooleanType) if with_booleans else NumericType
    return [field.name for field in df.schema if isinstance(field.dataType, dtypes)]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def fingerprint(df: DataFrame) -> str:
    """Return an order-independent checksum of the column names and row contents."""
    hash_inputs = (
        f"{text_literal(name)}, {identifier(name)}" for name in sorted(df.columns)
    )
    hash_sum = f"sum(cast(xxhash64({', '.join(hash_inputs)}) AS decimal(38, 0)))"
    return "{}:{}".format(*df.selectExpr("count(*)", hash_sum).first())


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    columns = {name: expr(sql) for name, sql in expressions.items()}
    return df.withColumns(columns) if columns else df


def aggregate(df: DataFrame, keys: Sequence[str], /, **expressions: str) -> DataFrame:
    """Evaluate SQL aggregate expressions grouped by `keys`, or globally if `keys` is empty."""
    aliased = [
        expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()
    ]
    return df.groupBy(*keys).agg(*aliased)


def aggregate_records(
    df: DataFrame, keys: Sequence[str], records: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Return one row per group and record of aggregate expressions, in a single pass over `df`."""
    structs = (
        "struct("
        + ", ".join(f"{sql} AS {identifier(name)}" for name, sql in record.items())
        + ")"
        for record in records
    )
    packed = aggregate(df, keys, _records=f"array({', '.join(structs)})")
    return packed.select(*keys, inline("_records"))


def aggregate_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Iterable[str],
    build_aggs: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Return one row per group and `column_name`, with the aggregates from `build_aggs(column)`."""
    records = [
        {"column_name": text_literal(name), **build_aggs(identifier(name))}
        for name in columns
    ]
    if not records:
        return aggregate_records(
            df, keys, [{"column_name": "''", **build_aggs("0D")}]
        ).limit(0)
    return aggregate_records(df, keys, records)


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    convert: Callable[[str], str] = str,
) -> DataFrame:
    """Unpivot `columns` into rows of `column_name` and `value`, keeping nulls."""
    if not columns:
        null_exprs = ("string(NULL) AS column_name", f"{convert('NULL')} AS value")
        return df.selectExpr(*id_columns, *null_exprs).filter("false")
    names = [identifier(name) for name in columns]
    converted = df.selectExpr(
        *id_columns, *(f"{convert(name)} AS {name}" for name in names)
    )
    return converted.unpivot(list(id_columns), names, "column_name", "value")


def aggregate_cells(
    df: DataFrame,
    keys: Sequence[str],
    value_exprs: Mapping[str, str],
    group_exprs: Mapping[str, str],
    /,
    **expressions: str,
) -> DataFrame:
    """Unpivot `value_exprs` and aggregate the non-null results, exposed as `value`.

    Groups by `keys`, `column_name` and `group_exprs`. Like `melt` followed by `aggregate`, but
    groups on `column_no` and looks up the name afterwards to avoid hashing a name for every value.
    """
    explode_expr = (
        f"posexplode(array({', '.join(value_exprs.values())})) AS (column_no, value)"
    )
    values = with_columns(
        df.selectExpr(*keys, explode_expr).filter("value IS NOT NULL"), **group_exprs
    )
    grouped = aggregate(values, [*keys, "column_no", *group_exprs], **expressions)
    name_expr = f"get({string_array_literal(value_exprs)}, column_no) AS column_name"
    return grouped.selectExpr(*keys, name_expr, *group_exprs, *expressions)


def column_value_counts(
    df: DataFrame,
    keys: Sequence[str],
    columns: Iterable[str],
    convert: Callable[[str], str],
) -> DataFrame:
    """Return the count `n` of each non-null converted `value` per group and `column_name`."""
    value_exprs = {name: convert(identifier(name)) for name in columns} or {
        "": convert("NULL")
    }
    return aggregate_cells(df, keys, value_exprs, {"value": "value"}, n="count(*)")


def with_group_total(
    df: DataFrame, counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each group's sum of `n` in `counts` as `total`, for low-cardinality keys like season."""
    # A struct join key is null-safe, so Spark adds no null filter to one side and can reuse the
    # shuffle if `df` is derived from `counts`.
    join_key = f"struct({', '.join(keys) or 0})"
    totals = aggregate(
        with_columns(counts, _group=join_key), ["_group"], total="sum(n)"
    )
    return with_columns(df, _group=join_key).join(totals, "_group").drop("_group")


def create_column_names_df(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Create a `column_name` DataFrame, used to retain columns that have no aggregate results."""
    return spark.sql(f"SELECT explode({string_array_literal(names)}) AS column_name")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `order_by`. Tied rows must be exact duplicates.

    Uses an aggregate, not a window, so each task reduces a hot key to one row before the shuffle.
    """
    non_key_cols = ", ".join(
        identifier(name) for name in df.columns if name not in keys
    )
    latest = aggregate(
        df, keys, _row=f"max_by(struct({non_key_cols}), struct({', '.join(order_by)}))"
    )
    return latest.select(*keys, "_row.*").selectExpr(*map(identifier, df.columns))


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows per key, numbered from 1 as `rank_no`.

    Spark applies the rank limit within each task before the shuffle, so no task has to collect
    all rows of a key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(f"rank_no <= {limit}")

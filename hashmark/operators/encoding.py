"""Categorical encodings, fitted on the training data only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hashmark.functions.games import home_indicator
from hashmark.functions.quoting import string_array_literal, text_literal
from hashmark.operators.frames import aggregate, column_value_counts, with_columns, melt
from hashmark.operators.joins import join_lookup
from hashmark.operators.ordering import with_running_aggregates
from hashmark.workspace import collect_bounded

# Team index: a saved model's ordered list, or a materialized table of posteam and posteam_id.
Teams = Sequence[str] | DataFrame

UNSEEN_TEAM_ID = -1
IS_TURF = "tinyint(surface = 'turf')"
ROOF_PREFIX = "roof_type_"

# Each roof type becomes its own one-hot feature, so a higher cardinality indicates bad input.
MAX_ROOF_TYPES = 10_000


def fit_team_index(train: DataFrame) -> DataFrame:
    """Assign zero-based team ids in sorted order. The lookup stays a DataFrame at any size."""
    codes = category_codes(train, ["posteam"])
    return codes.selectExpr("category AS posteam", "code AS posteam_id")


def fit_roof_types(train: DataFrame) -> list[str]:
    """Return the sorted distinct roof types, or an empty list if the column is missing."""
    if "roof_type" not in train.columns:
        return []
    roof_types = train.select("roof_type").dropna().distinct()
    return sorted(
        roof for (roof,) in collect_bounded(roof_types, MAX_ROOF_TYPES, "roof types")
    )


def category_codes(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's categories with a row count and a zero-based `code` in sorted order."""
    counts = column_value_counts(train, [], columns, str)
    indexed = with_running_aggregates(
        counts, ["column_name"], ["value"], code=("sum", "1")
    )
    return indexed.selectExpr(
        "column_name", "value AS category", "int(code) AS code", "n AS n_rows"
    )


def has_roof(roof: str) -> str:
    """Build a SQL expression that is 1 if `roof_type` equals `roof` and 0 otherwise."""
    return f"int(roof_type <=> {text_literal(roof)})"


def with_team_id(
    df: DataFrame, teams: Teams, output_col: str = "posteam_id"
) -> DataFrame:
    """Add each row's team id as `output_col`, using `UNSEEN_TEAM_ID` for unknown teams."""
    if isinstance(teams, DataFrame):
        lookup = teams.select("posteam", col("posteam_id").alias(output_col))
        df = df.drop(output_col)
        salt_cols = ["game_id"] if "game_id" in df.columns else df.columns
        df = join_lookup(df, lookup, ["posteam"], salt_cols, "left")
        id_expr = output_col
    else:
        id_expr = f"int(array_position({string_array_literal(teams)}, posteam)) - 1"
    return with_columns(df, **{output_col: f"coalesce({id_expr}, {UNSEEN_TEAM_ID})"})


def encode_categoricals(
    df: DataFrame, teams: Teams, roof_types: Sequence[str]
) -> DataFrame:
    """Add `is_home`, `is_turf`, `posteam_id` and `roof_flags`, a one-hot array of `roof_types`."""
    flags = {"is_home": home_indicator(df.columns)}
    if "surface" in df.columns:
        flags["is_turf"] = IS_TURF
    roof_flags = f"cast(array({', '.join(map(has_roof, roof_types))}) AS array<int>)"
    return with_columns(
        with_team_id(with_columns(df, **flags), teams), roof_flags=roof_flags
    )


def find_unseen_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values of `columns` that occur in the 'test' split but not in the 'train' split."""
    games = with_columns(df, test_game="CASE WHEN split = 'test' THEN game_id END")
    values = melt(games, ["split", "test_game"], columns).withColumnRenamed(
        "value", "category"
    )
    counts = aggregate(
        values.filter("category IS NOT NULL"),
        ["column_name", "category"],
        n_train="count_if(split = 'train')",
        n_rows="count_if(split = 'test')",
        n_games="count(DISTINCT test_game)",
    )
    return counts.filter("n_train = 0 AND n_rows > 0").drop("n_train")

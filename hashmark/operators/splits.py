"""Time-based splits, so that a model never trains on games later than those it is evaluated on."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, when

from hashmark.errors import EmptySplitError
from hashmark.operators.frames import aggregate, with_columns, require_columns
from hashmark.operators.history import GAME_ORDER
from hashmark.operators.quantiles import Distribution

# The season held out for testing by default.
DEFAULT_CUTOFF = 2024


def with_split(features: DataFrame, cutoff: int) -> DataFrame:
    """Add `split`: 'train' before the cutoff season, 'test' in it and 'later' after it."""
    require_columns(features, ["season_year"])
    return with_columns(
        features,
        split=f"""CASE WHEN season_year < {cutoff} THEN 'train'
                       WHEN season_year = {cutoff} THEN 'test' ELSE 'later' END""",
    )


def filter_train_rows(features: DataFrame, cutoff: int) -> DataFrame:
    """Return the rows from seasons before the cutoff."""
    require_columns(features, ["season_year"])
    return features.filter(f"season_year < {cutoff}")


def filter_train_and_test_rows(features: DataFrame, cutoff: int) -> DataFrame:
    """Return the rows up to and including the cutoff season, with a `split` column."""
    return with_split(features, cutoff).filter(f"season_year <= {cutoff}")


def count_split_rows(features: DataFrame, cutoff: int) -> tuple[int, int]:
    """Return the train and test row counts. Raise `EmptySplitError` if either is 0."""
    counts = filter_train_and_test_rows(features, cutoff).selectExpr(
        "count_if(split = 'train')", "count_if(split = 'test')"
    )
    n_train, n_test = counts.first()
    if not n_train or not n_test:
        raise EmptySplitError(
            f"Found {n_train} rows before season {cutoff} and {n_test} in it; both are needed."
        )
    return n_train, n_test


def split_summary(features: DataFrame, cutoff: int) -> DataFrame:
    """Summarize the rows, games, teams and seasons in the train and test splits.

    Raise `EmptySplitError` if either split is empty.
    """
    total_rows = sum(count_split_rows(features, cutoff))
    split_df = filter_train_and_test_rows(features, cutoff)
    # Aggregate separately: combining collect_set with the distinct counts would force a sort.
    seasons = aggregate(
        split_df, ["split"], seasons="sort_array(collect_set(season_year))"
    )
    counts = aggregate(
        split_df,
        ["split"],
        n_rows="count(*)",
        n_games="count(DISTINCT game_id)",
        n_teams="count(DISTINCT posteam)",
    )
    return with_columns(
        counts.join(seasons, "split"), row_share=f"n_rows / {total_rows}"
    )


def with_tuning_role(train: DataFrame) -> DataFrame:
    """Add `role`: 'fit' for the first 80% of games and 'validation' for the rest.

    Only the first validation game is collected; each row is then compared with that boundary.
    """
    game_key = struct(*GAME_ORDER)
    games = with_columns(
        train.select(game_key.alias("value")).distinct(), column_name="'game'", n="1"
    )
    distribution = Distribution.of(games, ["column_name"])
    boundary_row = distribution.values_at("array(n_values * 4 div 5)").first()
    if boundary_row is None:
        return with_columns(train, role="'validation'")
    boundary = struct(
        *(lit(boundary_row.quantiles[0][name]).alias(name) for name in GAME_ORDER)
    )
    return train.withColumn(
        "role", when(game_key < boundary, "fit").otherwise("validation")
    )

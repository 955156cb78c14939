"""Error metrics for predicted points, spreads and totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hashmark.functions.numbers import is_finite
from hashmark.functions.quoting import text_literal
from hashmark.functions.stats import mae, r2, rmse
from hashmark.operators.frames import aggregate, with_columns, melt
from hashmark.operators.games import pair_predictions
from hashmark.operators.ordering import over
from hashmark.schemas import TARGET

POINTS_ERROR = f"(predicted_points - {TARGET})"
PREDICTED_MARGIN = "(home_pred - away_pred)"
ACTUAL_MARGIN = "(double(home_actual) - away_actual)"
_SPREAD_ERROR = f"({PREDICTED_MARGIN} - {ACTUAL_MARGIN})"
_TOTAL_ERROR = "(home_pred + away_pred - (double(home_actual) + away_actual))"

TEAM_METRICS = {
    "mae": mae(POINTS_ERROR),
    "rmse": rmse(POINTS_ERROR),
    "r2": r2(POINTS_ERROR, TARGET),
}
GAME_METRICS = {
    "spread_mae": mae(_SPREAD_ERROR),
    # Alias of spread_mae; logged runs use both names.
    "spread_abs_mae": mae(_SPREAD_ERROR),
    "spread_rmse": rmse(_SPREAD_ERROR),
    "total_mae": mae(_TOTAL_ERROR),
    "total_rmse": rmse(_TOTAL_ERROR),
}
MODEL_METRICS = (*TEAM_METRICS, *GAME_METRICS)


def team_errors(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute points error metrics per group, over rows with a finite prediction and target."""
    return aggregate(
        predictions.filter(is_finite(POINTS_ERROR)),
        keys,
        n_rows="count(*)",
        **TEAM_METRICS,
    )


def game_errors(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute spread and total errors per group of paired predictions, weighting games equally."""
    return aggregate(pairs, keys, n_games="count(*)", **GAME_METRICS)


def model_errors(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a model's team and game metrics per group, plus the MAE of `baseline_points`."""
    team_metrics = aggregate(
        predictions,
        keys,
        n_rows="count(*)",
        n_scored=f"count({TARGET})",
        baseline_mae=mae(f"baseline_points - {TARGET}"),
        **TEAM_METRICS,
    )
    game_metrics = game_errors(pair_predictions(predictions, [*keys, "game_id"]), keys)
    joined = team_metrics.join(game_metrics, list(keys), "left").fillna({"n_games": 0})
    return joined.select(
        *keys, "n_rows", "n_scored", "n_games", "baseline_mae", *MODEL_METRICS
    )


def segment_errors(predictions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute points bias, MAE and RMSE for each value of each column, including null."""
    errors = with_columns(predictions, error=POINTS_ERROR).filter("error IS NOT NULL")
    return aggregate(
        melt(errors, ["error"], columns).withColumnRenamed("value", "segment"),
        ["column_name", "segment"],
        n_rows="count(*)",
        bias="avg(error)",
        mae=mae("error"),
        rmse=rmse("error"),
    )


def rank_model_versions(predictions: DataFrame) -> DataFrame:
    """Rank each `model_version` within each season by its spread MAE."""
    keys = ["model_version", "season_year"]
    errors = game_errors(pair_predictions(predictions, [*keys, "game_id"]), keys)
    rank = f"row_number() {over(['season_year'], ['spread_mae', 'model_version'])} AS rank_no"
    return errors.selectExpr(*keys, "n_games", "spread_mae", "total_mae", rank)


def season_errors(spreads: DataFrame) -> DataFrame:
    """Compute error metrics at team and game grain from team rows with their game's spreads.

    The legacy total is the final home score plus the predicted spread. It leaks the target, so it
    is not a valid forecast; it is reported to keep new runs comparable with old ones.
    """
    total_error = "(predicted_total - actual_total)"
    legacy_error = (
        "((actual_total + actual_spread) / 2 + predicted_spread - actual_total)"
    )
    valid_df = spreads.filter("prediction_error IS NOT NULL")

    def compute_metrics(grain: str, df: DataFrame) -> DataFrame:
        return aggregate(
            df,
            [],
            grain=text_literal(grain),
            n_rows="count(*)",
            mae=mae("prediction_error"),
            rmse=rmse("prediction_error"),
            r2=r2("prediction_error", "actual_spread"),
            spread_mae=mae("prediction_error"),
            spread_rmse=rmse("prediction_error"),
            total_mae=mae(total_error),
            total_rmse=rmse(total_error),
            legacy_total_mae=mae(legacy_error),
            legacy_total_rmse=rmse(legacy_error),
        )

    return compute_metrics("team", valid_df).unionByName(
        compute_metrics("game", valid_df.dropDuplicates(["game_id"]))
    )

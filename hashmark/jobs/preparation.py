"""Jobs that preprocess model inputs and save the state fitted on training seasons for scoring."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.ml.preparation import DEFAULT_CLIPPING, ClippingConfig, Preparation
from hashmark.operators import alignment, encoding, splits, winsor
from hashmark.operators.games import require_side_columns, with_target
from hashmark.operators.splits import DEFAULT_CUTOFF
from hashmark.schemas import TEAM_GAME_KEY
from hashmark.sources.datasets import read_dataset
from hashmark.sources.registry import ModelRegistry
from hashmark.sources.storage import publish
from hashmark.workspace import run_concurrently, create_small_df

_PREPARATION_SCHEMA = """features array<string>, roofs array<string>, dropped array<string>,
    bounds array<struct<feature: string, low: double, high: double>>"""


def winsorize_features(
    spark: SparkSession,
    feature_path: str,
    fitted_folder: str,
    cutoff: int = DEFAULT_CUTOFF,
    clipping: ClippingConfig = DEFAULT_CLIPPING,
) -> DataFrame:
    """Fit and save `bounds` on the training split, and return the clipped train and test rows."""
    features = read_dataset(spark, feature_path)
    train = splits.filter_train_rows(features, cutoff)
    bounds_df = winsor.exact_bounds(
        train, clipping.columns, clipping.lower, clipping.upper
    )
    bounds = winsor.collect_bounds(publish(bounds_df, f"{fitted_folder}/bounds"))
    return winsor.winsorize(
        splits.filter_train_and_test_rows(features, cutoff), clipping.columns, bounds
    )


def encode_features(
    spark: SparkSession,
    feature_path: str,
    fitted_folder: str,
    cutoff: int = DEFAULT_CUTOFF,
) -> DataFrame:
    """Save the training split's `teams` and `roofs`, and return the encoded train and test rows."""
    features = read_dataset(spark, feature_path)
    require_side_columns(features)
    train = splits.filter_train_rows(features, cutoff)

    def fit_and_save_roofs() -> list[str]:
        roofs = encoding.fit_roof_types(train)
        roofs_df = create_small_df(
            spark, enumerate(roofs), "position int, roof_type string"
        )
        publish(roofs_df, f"{fitted_folder}/roofs")
        return roofs

    teams, roofs = run_concurrently(
        spark,
        lambda: publish(encoding.fit_team_index(train), f"{fitted_folder}/teams"),
        fit_and_save_roofs,
    )
    return encoding.encode_categoricals(
        splits.filter_train_and_test_rows(features, cutoff), teams, roofs
    )


def prepare_matrix(
    spark: SparkSession,
    feature_path: str,
    fitted_folder: str,
    cutoff: int = DEFAULT_CUTOFF,
    clipping: ClippingConfig = DEFAULT_CLIPPING,
) -> DataFrame:
    """Return model inputs and target for the train and test rows; save `teams` and `preparation`."""
    df = with_target(read_dataset(spark, feature_path))
    preparation = Preparation.fit(splits.filter_train_rows(df, cutoff), clipping)
    bounds = [(name, *limits) for name, limits in preparation.bounds.items()]
    fitted_params = (preparation.inputs, preparation.roofs, preparation.dropped, bounds)
    params_df = create_small_df(spark, [fitted_params], _PREPARATION_SCHEMA)
    run_concurrently(
        spark,
        lambda: publish(params_df, f"{fitted_folder}/preparation"),
        lambda: publish(preparation.teams, f"{fitted_folder}/teams"),
    )
    return preparation.apply(splits.filter_train_and_test_rows(df, cutoff))


def align_inputs(
    spark: SparkSession, feature_path: str, registry: str, report_path: str
) -> DataFrame:
    """Align all rows to each registered model's features, and report added and dropped columns."""
    df = read_dataset(spark, feature_path)
    expected_features = ModelRegistry(spark, registry).expected_features()
    publish(alignment.alignment_report(df, expected_features), report_path)
    return alignment.align_features(df, TEAM_GAME_KEY, expected_features)

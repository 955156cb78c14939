"""Tests for target derivation, train/test splits, clipping, encoding and feature alignment."""

import math

import pytest

from hashmark.errors import EmptySplitError, SchemaError
from hashmark.jobs.preparation import align_inputs, encode_features, prepare_matrix
from hashmark.ml.preparation import ClippingConfig, Preparation
from hashmark.operators import splits, winsor
from hashmark.operators.alignment import (
    align_features,
    alignment_report,
    with_external_predictions,
)
from hashmark.operators.games import with_target
from hashmark.sources.datasets import read_dataset
from hashmark.sources.storage import load_table, table_path


@pytest.fixture
def games(spark):
    return spark.createDataFrame(
        [
            ("g1", "OWL", 2022, 1, 21, 10, 1.0, True, "x", 11),
            ("g1", "ELK", 2022, 0, 21, 10, 2.0, False, "y", 11),
            ("g2", "ELK", 2022, None, 3, 6, 100.0, None, "y", -3),
            ("g3", "YAK", 2023, 1, 17, 28, 50.0, True, "z", -11),
            ("g3", "OWL", 2023, 0, 17, 28, math.inf, True, "z", -11),
        ],
        """game_id string, posteam string, season_year int, is_home int, final_home_score int,
        final_away_score int, pace double, rested boolean, note string, score_differential int""",
    )


def test_with_target_uses_team_score_and_drops_other_score_columns(games):
    labeled_df = with_target(games)
    assert [row.points_scored for row in labeled_df.collect()] == [21, 10, 6, 17, 28]
    assert [name for name in labeled_df.columns if "score" in name] == ["points_scored"]


def test_home_indicator_is_required(spark, games, tmp_path):
    with pytest.raises(SchemaError, match="is_home"):
        with_target(games.drop("is_home"))
    games.drop("is_home").write.parquet(str(tmp_path / "games"))
    with pytest.raises(SchemaError, match="is_home"):
        encode_features(spark, str(tmp_path / "games"), str(tmp_path / "fitted"))


def test_split_requires_season_column_and_non_empty_train_and_test(games):
    assert splits.count_split_rows(games, 2023) == (3, 2)
    for cutoff in (2022, 2024):
        with pytest.raises(EmptySplitError):
            splits.split_summary(games, cutoff)
    with pytest.raises(SchemaError, match="season_year"):
        splits.count_split_rows(games.drop("season_year"), 2023)


@pytest.mark.parametrize(("n_games", "n_fit"), [(0, 0), (1, 0), (5, 4), (9, 7)])
def test_fit_split_gets_80_percent_of_games_rounded_down(spark, n_games, n_fit):
    df = spark.range(2 * n_games).selectExpr(
        "2020 AS season_year", "string(id div 2) AS game_id"
    )
    fit_rows = splits.with_tuning_role(df).filter("role = 'fit'").collect()
    assert sorted(int(row.game_id) for row in fit_rows) == sorted([*range(n_fit)] * 2)


@pytest.mark.parametrize(
    "quantiles", [(0.6, 0.5), (0.5, 0.5), (-0.1, 1), (0, 1.1), (math.nan, 1)]
)
def test_invalid_quantiles_are_rejected(games, quantiles):
    for compute_bounds in (winsor.exact_bounds, winsor.approximate_bounds):
        with pytest.raises(ValueError, match="Quantiles"):
            compute_bounds(games, ["pace"], *quantiles)
    with pytest.raises(ValueError, match="Quantiles"):
        ClippingConfig(["pace"], *quantiles)


def test_preparation_fits_arbitrary_schema_on_training_rows_only(games):
    labeled_df = with_target(games)
    fitted = Preparation.fit(
        splits.filter_train_rows(labeled_df, 2023),
        ClippingConfig(["pace", "absent"], 0, 0.5),
    )
    assert fitted.inputs == ("season_year", "pace", "rested", "is_home", "posteam_id")
    assert fitted.bounds == {"pace": (1, 2)}
    test_df = fitted.apply(labeled_df.filter("season_year = 2023")).select(
        "posteam", "pace", "posteam_id"
    )
    assert sorted(test_df.collect()) == [("OWL", None, 1), ("YAK", 2, -1)]


def test_preparation_requires_target_and_numeric_input(games):
    with pytest.raises(SchemaError, match="points_scored"):
        Preparation.fit(games)
    with pytest.raises(SchemaError, match="numeric"):
        Preparation.fit(with_target(games).drop("season_year", "pace", "rested"))


def test_prepare_matrix_saves_fitted_preparation(spark, small_dir, tmp_path):
    prepare_matrix(spark, table_path(small_dir, "team_games"), str(tmp_path))
    stored = read_dataset(spark, f"{tmp_path}/preparation").first()
    assert len(stored.bounds) == 12
    assert stored.features[21:] == [f"roof_type_{roof}" for roof in stored.roofs]
    train_df = load_table(spark, small_dir, "team_games").filter("season_year < 2024")
    teams = sorted({row.posteam for row in train_df.collect()})
    assert sorted(read_dataset(spark, f"{tmp_path}/teams").collect()) == list(
        zip(teams, range(99))
    )


def test_alignment_reports_added_and_dropped_columns(games):
    expected = {"7": ["luck", "pace"]}
    assert align_features(games, ["game_id"], expected).collect()[-1] == (
        "7",
        "g3",
        [0, 0],
        1,
        1,
    )
    (report,) = alignment_report(games, expected).collect()
    assert report.added == ["luck"]
    assert "note" in report.dropped


def test_external_model_receives_aligned_features(games):
    scored_df = with_external_predictions(
        games, lambda pdf: pdf.pace + pdf.luck, ["luck", "pace"]
    )
    assert [row.predicted_points for row in scored_df.collect()] == [1, 2, 100, 50, 0]


def test_prepare_matrix_records_dropped_columns(spark, small_dir, tmp_path):
    prepare_matrix(spark, table_path(small_dir, "team_games"), str(tmp_path))
    assert sorted(read_dataset(spark, f"{tmp_path}/preparation").first().dropped) == [
        "game_id",
        "home_away_flag",
        "points_scored",
        "posteam",
        "roof_type",
        "stored_at",
        "surface",
    ]

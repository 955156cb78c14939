"""Tests for game spreads and error metrics against hand-computed values."""

import math

import pytest

from hashmark.errors import SchemaError
from hashmark.jobs.forecasts import attach_forecasts
from hashmark.operators.evaluation import game_errors, season_errors, team_errors
from hashmark.operators.games import pair_predictions, with_game_spreads, with_target
from hashmark.sources.storage import table_path
from tests.comparison import assert_same_rows


@pytest.fixture
def scored(spark):
    return spark.createDataFrame(
        [
            ("g1", "OWL", 1, 24, 17, 27.0),
            ("g1", "ELK", 0, 24, 17, 20.0),
            ("g2", "YAK", 1, 30, 20, 28.0),
            ("g2", "OWL", 0, 30, 20, 21.0),
        ],
        """game_id string, posteam string, is_home int, final_home_score int, final_away_score int,
        predicted_points double""",
    )


def test_errors_by_team_and_by_game(scored):
    team_metrics = team_errors(with_target(scored), []).first()
    game_metrics = game_errors(pair_predictions(with_target(scored)), []).first()
    assert (team_metrics.mae, game_metrics.spread_mae, game_metrics.total_mae) == (
        2.25,
        1.5,
        3.5,
    )


@pytest.mark.parametrize(
    ("pairs", "r2"),
    [
        ([(1, 1.0), (2, 2.0), (3, 2.0), (4, math.nan), (None, 1.0)], 0.5),
        ([(3, 1.0), (3, 2.0)], None),
    ],
)
def test_r2_is_explained_variance_over_finite_pairs(spark, pairs, r2):
    df = spark.createDataFrame(pairs, "points_scored int, predicted_points double")
    assert team_errors(df, []).first().r2 == pytest.approx(r2)


def test_game_spread_is_added_to_both_team_rows(scored):
    game_df = with_game_spreads(scored).filter("game_id = 'g1'")
    spreads = game_df.select(
        "predicted_spread", "predicted_total", "actual_spread", "actual_total"
    )
    assert spreads.collect() == [(7, 47, 7, 41)] * 2


def test_skewed_game_id_preserves_all_rows(spark):
    skewed_df = spark.range(5000).selectExpr(
        *("'g' AS game_id", "lpad(id, 4, '0') AS posteam", "id % 2 AS is_home"),
        *(
            "int(id) AS final_home_score",
            "0 AS final_away_score",
            "id * 3D AS predicted_points",
        ),
    )
    spreads = (
        with_game_spreads(skewed_df)
        .groupBy("predicted_spread", "actual_spread")
        .count()
    )
    assert spreads.collect() == [(3, 4999, 5000)]


def test_spreads_use_single_shuffle_without_skew(scored, capsys):
    with_game_spreads(scored).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_skewed_game_in_mixed_input_is_split_across_partitions(never_broadcasting):
    df = never_broadcasting.range(6000).selectExpr(
        *(
            "string(if(id < 3000, 0, id div 2)) AS game_id",
            "lpad(id, 4, '0') AS posteam",
        ),
        *("id % 2 AS is_home", "7 AS final_home_score", "0 AS final_away_score"),
        "id * 3D AS predicted_points",
    )
    spreads = (
        with_game_spreads(df).selectExpr("*", "spark_partition_id() AS task").collect()
    )
    assert [(row.predicted_spread, row.actual_spread) for row in spreads] == [
        (3, 7)
    ] * 6000
    assert len({row.task for row in spreads if row.game_id == "0"}) > 1


@pytest.mark.parametrize("crowded_game", ["no game", "g1", "g2", None])
def test_edge_case_spreads_match_with_and_without_skew(spark, scored, crowded_game):
    g1_expected = (9.0, 4.0, 5.0, 13.0, 10, 50, -5.0)
    g2_expected = (None, 2.0)
    nulls = [None] * 5
    cases = [
        (("g1", "OWL", 1, 24, None, 27.0), g1_expected),
        (("g1", "ELK", 1, None, 17, 9.0), g1_expected),
        (("g1", "YAK", 0, 24, 17, 4.0), g1_expected),
        (("g1", "ANT", None, 30, 17, 1.0), g1_expected),
        (("g1", None, 0, 24, 20, 3.0), g1_expected),
        (("g2", "ELK", 1, None, 3, None), (*g2_expected, *nulls)),
        (("g2", "OWL", 1, None, 3, 8.0), (*g2_expected, *nulls)),
        (("g2", "YAK", 0, None, 3, 2.0), (*g2_expected, *nulls)),
        (("g3", "OWL", 1, 7, 3, 6.0), (6.0, None, None, None, 4, 10, None)),
        ((None, "OWL", 1, 7, 3, 6.0), (None, None, *nulls)),
        ((None, "ELK", 0, 7, 3, 5.0), (None, None, *nulls)),
    ]
    cases += [case for case in cases if case[0][0] == crowded_game] * 200
    spreads = with_game_spreads(
        spark.createDataFrame([row for row, _ in cases], scored.schema)
    )
    assert_same_rows(spreads.collect(), [(*row, *expected) for row, expected in cases])


def test_empty_input_returns_no_spreads(scored):
    assert with_game_spreads(scored.filter("false")).collect() == []


@pytest.mark.parametrize(
    "column", ["game_id", "final_away_score", "is_home", "predicted_points"]
)
def test_spreads_raise_on_missing_required_column(scored, column):
    with pytest.raises(SchemaError, match=column):
        with_game_spreads(scored.drop(column))


def test_season_without_complete_games_has_null_errors(scored):
    errors = season_errors(with_game_spreads(scored.filter("is_home = 1"))).collect()
    assert sorted(errors) == [(grain, 0, *[None] * 9) for grain in ("game", "team")]

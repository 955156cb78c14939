"""Tests for team-game features against hand-computed values."""

import math
from datetime import UTC, datetime

import pytest
from hashmark.operators.features import team_game_features, team_season_features
from hashmark.plans.features import clean_feature_build, refresh_features
from hashmark.plans.features_sql import CLEAN_FEATURE_BUILD, REFRESH_FEATURES
from hashmark.plans.profiles import duplicate_rows
from hashmark.plans.profiles_sql import DUPLICATE_ROWS
from hashmark.schemas import DECLARED_PLAY_COLUMNS
from tests.awkward_tables import to_arrow_table, make_play


@pytest.fixture
def features_of(spark):
    def build_features(*plays):
        plays_df = spark.createDataFrame(to_arrow_table("plays", plays))
        (row,) = team_game_features(plays_df, count_as="n_rows").collect()
        return row.asDict()

    return build_features


def test_aggregates_pass_and_rush_plays(features_of):
    pass_stats = dict(
        pass_attempt=1, complete_pass=1, passing_yards=18, yards_gained=18, epa=2
    )
    td_stats = dict(
        touchdown=1, success=1, drive_ended_with_score=1, third_down_converted=1
    )
    rush_stats = dict(
        rush_attempt=1, rushing_yards=15, yards_gained=15, epa=-0.5, fumble_lost=1
    )
    row = features_of(
        make_play(
            1,
            **pass_stats,
            **td_stats,
            yardline_100=20,
            home_score=7,
            temp=60,
            penalty_yards=10
        ),
        make_play(
            2,
            **rush_stats,
            yardline_100=21,
            home_score=14,
            fourth_down_failed=1,
            penalty_yards=None
        ),
    )
    expected = {
        "season_year": 2024,
        "avg_epa": 0.75,
        "total_epa": 1.5,
        "success_rate": 0.5,
        "pct_drives_scored": 0.5,
        "penalty_yards_total": 10,
        "pass_epa_mean": 2,
        "pass_yards_avg": 18,
        "comp_pct": 1,
        "rush_epa_mean": -0.5,
        "rush_yards_avg": 15,
        "td_rate_in_redzone": 1,
        "pct_plays_over_15yds": 0.5,
        "turnover_count": 1,
        "third_down_success_rate": 0.5,
        "final_home_score": 14,
        "temp": 60,
        "n_rows": 2,
    }
    assert {name: row[name] for name in expected} == expected


@pytest.mark.parametrize("nothing", [None, math.nan, -math.inf])
def test_null_or_non_finite_inputs_give_zero_sums_and_null_means(features_of, nothing):
    double_cols = [
        name for name, dtype in DECLARED_PLAY_COLUMNS.items() if dtype == "double"
    ]
    row = features_of(
        make_play(1, **dict.fromkeys(double_cols, nothing) | {"touchdown": 1})
    )
    assert (
        row["total_epa"] == row["turnover_count"] == row["third_down_success_rate"] == 0
    )
    assert (
        row["avg_epa"]
        is row["pct_plays_over_15yds"]
        is row["td_rate_in_redzone"]
        is None
    )


def test_turnover_count_requires_both_columns_non_null(features_of):
    row = features_of(
        make_play(1, interception=None, fumble_lost=1), make_play(2, interception=1)
    )
    assert row["turnover_count"] == 1


@pytest.mark.parametrize("first_id", [-(2**63), 0, 2**63 - 2])
def test_game_conditions_use_earliest_record_of_first_play(features_of, first_id):
    row = features_of(
        make_play(
            first_id + 1, roof="dome", received_at=datetime(1900, 1, 2, tzinfo=UTC)
        ),
        make_play(first_id, roof="open", received_at=datetime(9999, 1, 2, tzinfo=UTC)),
        make_play(
            first_id,
            roof=None,
            surface="turf",
            received_at=datetime(9999, 1, 1, tzinfo=UTC),
        ),
    )
    assert (row["roof_type"], row["surface"]) == (None, "turf")


def test_season_features_average_over_plays_not_games(spark):
    plays = [
        make_play(1, epa=4, game_id="2024_02"),
        make_play(2),
        make_play(3),
        make_play(4),
    ]
    (row,) = team_season_features(
        spark.createDataFrame(to_arrow_table("plays", plays))
    ).collect()
    assert (row.n_games, row.avg_epa) == (2, 1)

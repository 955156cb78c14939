"""Tests for physical plan properties that determine whether the jobs scale on a cluster."""

import re

import pytest

from hashmark.operators.encoding import with_team_id
from hashmark.operators.features import play_subtotals
from hashmark.operators.rules import ALL_RULES, with_violation_mask
from hashmark.plans import preparation, profiles, runs
from hashmark.sources.registry import ModelRegistry
from hashmark.sources.storage import load_table
from hashmark.workspace import stage

# The JVM interprets methods above this size instead of JIT-compiling them.
JIT_METHOD_LIMIT_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def get_executed_plan(df, mode="simple"):
        df.collect()
        df.explain(mode)
        plan = capsys.readouterr().out
        return plan.partition("== Initial Plan ==")[0] if mode == "simple" else plan

    return get_executed_plan


def test_play_subtotals_use_compiled_hash_aggregate_and_single_shuffle(
    spark, small_dir, plan_of
):
    plays_df = with_violation_mask(load_table(spark, small_dir, "plays"), ALL_RULES)
    subtotals_df = play_subtotals(plays_df, ["breaches"])
    plan = plan_of(subtotals_df)
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan
    formatted_plan = plan_of(subtotals_df, "formatted")
    assert "IsNotNull(posteam)" in formatted_plan
    assert "play_text" not in formatted_plan
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(subtotals_df, "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_METHOD_LIMIT_BYTES


def test_scoring_does_not_shuffle(spark, small_dir, plan_of):
    model = ModelRegistry(spark, small_dir).load("1")
    scored_df = model.score(load_table(spark, small_dir, "team_games"))
    plan = plan_of(scored_df.where("predicted_points > 0"))
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_season_filter_is_pushed_down_to_scan(spark, small_dir, plan_of):
    formatted_plan = plan_of(
        preparation.approx_winsor_bounds(spark, small_dir), "formatted"
    )
    assert "LessThan(season_year,2024)" in formatted_plan


def test_top_n_queries_apply_partial_limit_before_shuffle(spark, small_dir, plan_of):
    top_values_plan = plan_of(profiles.profile_top_values(spark, small_dir))
    assert top_values_plan.count("FileScan") == 1
    for plan in (top_values_plan, plan_of(runs.run_leaderboard(spark, small_dir))):
        assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_non_broadcast_lookup_join_splits_hot_key(never_broadcasting):
    ids_df = never_broadcasting.range(30_000)
    games_df = ids_df.selectExpr(
        "string(if(id % 20 = 0, id, 0)) AS posteam", "id AS game_id"
    )
    teams_df = stage(
        ids_df.where("id < 99").selectExpr("string(id) AS posteam", "id AS posteam_id")
    )
    joined_pdf = (
        with_team_id(games_df, teams_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    team_ids = joined_pdf.posteam.astype(int)
    assert sorted(joined_pdf.game_id) == list(range(30_000))
    assert (joined_pdf.posteam_id == team_ids.where(team_ids < 99, -1)).all()
    assert joined_pdf.task[team_ids == 0].nunique() > 1

"""Table schemas and the column groups shared across jobs."""

# Required columns and types for every season file.
DECLARED_PLAY_COLUMNS = {
    "game_id": "string",
    "posteam": "string",
    "epa": "double",
    "success": "double",
    "yards_gained": "double",
    "drive_ended_with_score": "double",
    "drive_yards_penalized": "double",
    "drive_time_of_possession": "string",
    "interception": "double",
    "fumble_lost": "double",
    "penalty_yards": "double",
    "third_down_converted": "double",
    "third_down_failed": "double",
    "fourth_down_converted": "double",
    "fourth_down_failed": "double",
    "pass_attempt": "double",
    "rush_attempt": "double",
    "yardline_100": "double",
    "passing_yards": "double",
    "rushing_yards": "double",
    "complete_pass": "double",
    "touchdown": "double",
    "posteam_type": "string",
    "roof": "string",
    "surface": "string",
    "temp": "int",
    "wind": "int",
    "home_score": "int",
    "away_score": "int",
}

# Team performance metrics aggregated from plays.
MEASURES = (
    "avg_epa",
    "success_rate",
    "pct_drives_scored",
    "avg_drive_yards_penalized",
    "total_epa",
    "penalty_yards_total",
    "pass_epa_mean",
    "pass_yards_avg",
    "comp_pct",
    "rush_epa_mean",
    "rush_yards_avg",
    "td_rate_in_redzone",
    "pct_plays_over_15yds",
    "turnover_count",
    "third_down_success_rate",
)

# Required columns and types for every feature table.
DECLARED_FEATURE_COLUMNS = {
    "game_id": "string",
    "posteam": "string",
    **dict.fromkeys(MEASURES, "double"),
    "home_away_flag": "string",
    "roof_type": "string",
    "surface": "string",
    "final_home_score": "int",
    "final_away_score": "int",
    "temp": "int",
    "wind": "int",
}

TEAM_GAME_KEY = ("game_id", "posteam")
PLAY_VERSION_KEY = ("play_id", "received_at")
FINAL_SCORES = ("final_home_score", "final_away_score")
TARGET = "points_scored"

# Columns excluded from model inputs to prevent target leakage.
SCORE_COLUMNS = (
    *FINAL_SCORES,
    "home_score",
    "away_score",
    "posteam_score",
    "defteam_score",
    "score_differential",
    "score_differential_post",
)

_DECLARED_PLAY_DDL = ", ".join(
    f"{name} {dtype}" for name, dtype in DECLARED_PLAY_COLUMNS.items()
)

TABLE_SCHEMAS = {
    "plays": f"""
        play_id bigint, file_year int, received_at timestamp, played_at timestamp,
        {_DECLARED_PLAY_DDL}, play_text string""",
    "team_games": """
        game_id string, posteam string, season_year int, avg_epa double, success_rate double,
        pct_drives_scored double, avg_drive_yards_penalized double, total_epa double,
        penalty_yards_total double, home_away_flag string, roof_type string, surface string,
        final_home_score int, final_away_score int, temp int, wind int, pass_epa_mean double,
        pass_yards_avg double, comp_pct double, rush_epa_mean double, rush_yards_avg double,
        td_rate_in_redzone double, pct_plays_over_15yds double, turnover_count double,
        third_down_success_rate double, stored_at timestamp""",
    "point_forecasts": """
        forecast_id bigint, forecaster string, game_id string, posteam string,
        predicted_points double, issued_at timestamp""",
    "spread_requests": """
        request_id bigint, received_at timestamp, home_team string, away_team string,
        game_id string, location string, spread double""",
    "request_bodies": "body_id bigint, received_at timestamp, body string",
    "registered_models": """
        model_version string, base_score double, features array<string>,
        bounds array<struct<feature: string, low: double, high: double>>, teams array<string>""",
    "model_trees": """
        tree_id bigint, model_version string, tree_no int,
        nodes array<struct<feature: string, threshold: double, on_less: int, on_else: int,
                           on_missing: int, gain: double, leaf: double>>""",
    "model_teams": "posteam string, posteam_id int",
    "experiments": "experiment_id bigint, experiment_name string",
    "tracked_runs": """
        run_id string, experiment_id bigint, parent_run_id string, run_name string,
        status string, lifecycle_stage string, started_at timestamp, ended_at timestamp""",
    "run_metrics": """
        run_id string, metric string, metric_value double, step bigint, logged_at timestamp""",
    "run_params": "run_id string, param string, param_value string",
}

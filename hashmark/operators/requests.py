"""Parse, validate and aggregate spread prediction requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, from_json

from hashmark.functions.games import team_bucket
from hashmark.functions.numbers import parse_json_number
from hashmark.functions.stats import mae, rmse
from hashmark.functions.times import utc_hour_start
from hashmark.operators.frames import aggregate, with_columns
from hashmark.operators.joins import join_lookup

# A market line whose absolute value exceeds this many points is treated as invalid.
MAX_SPREAD = 50
TEXT_FIELDS = ("home_team", "away_team", "game_id", "location")
REQUEST_FIELDS = (*TEXT_FIELDS, "spread")

# NaN is out of range too, as Spark orders it above every number.
_VERDICT = f"""CASE
    WHEN home_team IS NULL THEN 'missing_home_team'
    WHEN away_team IS NULL THEN 'missing_away_team'
    WHEN abs(spread) > {MAX_SPREAD} THEN 'spread_out_of_range'
    ELSE 'ok' END"""
IS_VALID_REQUEST = f"({_VERDICT}) = 'ok'"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests and add `verdict` ('ok' or the first failed check) and `n_copies`."""
    first_value_exprs = {
        name: f"first({name})" for name in ("received_at", *REQUEST_FIELDS)
    }
    deduplicated_df = aggregate(
        requests_df, ["request_id"], **first_value_exprs, n_copies="count(*)"
    )
    return with_columns(deduplicated_df, verdict=_VERDICT)


def get_valid_requests(requests_df: DataFrame) -> DataFrame:
    """Return deduplicated requests that have both teams and a null or in-range market line."""
    return requests_df.filter(IS_VALID_REQUEST).dropDuplicates(["request_id"])


def _with_json_fields(
    df: DataFrame, output_column: str, padding: str = ""
) -> DataFrame:
    """Parse `body` into a struct of string request fields, inserting `padding` after each quote.

    The struct is null unless the body is a single JSON object. Spark's parser ignores anything
    after the first value, so the body is wrapped in an array between two sentinels. These contain
    the body's digest so it cannot forge them. Only a single value yields three items with both
    sentinels intact.
    """
    padded_body = f"""replace(body, '"', '"{padding}')"""
    item_schema = ", ".join(
        ["seal: string", *(f"`{padding}{key}`: string" for key in REQUEST_FIELDS)]
    )
    sentinel = """'{"seal": "' || _seal || '"}'"""
    wrapped_json = expr(
        f"""'{{"items": [' || {sentinel} || ',' || {padded_body} || ',' || {sentinel} || ']}}'"""
    )
    parsed_df = with_columns(df, _seal="md5(body)").withColumn(
        "_json",
        from_json(
            wrapped_json,
            f"items array<struct<{item_schema}>>, fault string",
            _STRICT_JSON_OPTIONS,
        ),
    )
    is_single_value = """_json.fault IS NULL AND size(_json.items) = 3
        AND get(_json.items, 0).seal = _seal AND get(_json.items, 2).seal = _seal"""
    unwrapped_df = with_columns(
        parsed_df,
        **{output_column: f"if({is_single_value}, get(_json.items, 1), NULL)"},
    )
    return unwrapped_df.drop("_seal", "_json")


def parse_bodies(bodies_df: DataFrame) -> DataFrame:
    """Parse the JSON in `body`, adding a `verdict` and the request fields (null unless 'ok')."""
    # Parsed as strings, 7 and "7" are indistinguishable. Adding a space after every quote keeps
    # the JSON valid and gives keys and string values, but no other types, a leading space.
    unpadded_df = _with_json_fields(bodies_df, "_plain")
    parsed_df = _with_json_fields(unpadded_df, "_spaced", padding=" ")
    is_string = {name: f"startswith(_spaced.` {name}`, ' ')" for name in TEXT_FIELDS}
    field_exprs = {name: f"_plain.{name}" for name in TEXT_FIELDS}
    field_exprs["spread"] = parse_json_number("_plain.spread")
    validated_df = with_columns(
        parsed_df,
        verdict=f"""CASE
            WHEN _plain IS NULL THEN 'bad_json'
            WHEN ({is_string["home_team"]} AND {is_string["away_team"]}) IS NOT TRUE THEN 'bad_team'
            WHEN NOT ({is_string["game_id"]} AND {is_string["location"]}) THEN 'bad_field'
            WHEN _plain.spread IS NULL OR abs({field_exprs["spread"]}) <= {MAX_SPREAD} THEN 'ok'
            ELSE 'bad_spread' END""",
    )
    output_exprs = {
        name: f"if(verdict = 'ok', {sql}, NULL)" for name, sql in field_exprs.items()
    }
    return with_columns(validated_df, **output_exprs).drop("_plain", "_spaced")


def team_buckets(requests_df: DataFrame) -> DataFrame:
    """Return each requested home team with its stable hash `bucket` and the bucket's team count."""
    teams_df = with_columns(
        aggregate(requests_df, ["home_team"], n_requests="count(DISTINCT request_id)"),
        bucket=team_bucket("home_team"),
    )
    # Small enough to broadcast: at most one row per bucket.
    bucket_counts_df = broadcast(aggregate(teams_df, ["bucket"], n_sharing="count(*)"))
    return teams_df.join(bucket_counts_df, "bucket").select(
        "home_team", "n_requests", "bucket", "n_sharing"
    )


def hourly_totals(requests_df: DataFrame, known_teams_df: DataFrame) -> DataFrame:
    """Aggregate requests per UTC hour into counts and sums that are additive across batches.

    `requests_df` must be deduplicated, and `known_teams_df` must be unique on `posteam`.
    """
    enriched_df = with_columns(
        requests_df, hour_start=utc_hour_start("received_at"), is_valid=IS_VALID_REQUEST
    )
    for side in ("home", "away"):
        lookup_df = known_teams_df.selectExpr(
            f"posteam AS {side}_team", f"true AS {side}_known"
        )
        enriched_df = join_lookup(
            enriched_df, lookup_df, [f"{side}_team"], ["request_id"], "left"
        )
    return aggregate(
        enriched_df,
        ["hour_start"],
        n_requests="count(*)",
        n_rejected="count_if(NOT is_valid)",
        n_unknown_team="count_if(is_valid AND (home_known IS NULL OR away_known IS NULL))",
        n_spreads="count(spread) FILTER (WHERE is_valid)",
        sum_abs_spread="sum(abs(spread)) FILTER (WHERE is_valid)",
    )


def with_actual_results(predictions_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Add `actual_spread` and `season_year` to requests whose game result was recorded later.

    Both teams must have a row for their side with a final score, stored after the request arrived.
    """
    side_filters = {
        "home": "home_away_flag = 'home'",
        "away": "home_away_flag != 'home'",
    }
    joined_df = predictions_df
    for side, is_side in side_filters.items():
        results_df = features_df.filter(is_side).selectExpr(
            "game_id",
            f"posteam AS {side}_team",
            f"struct(final_{side}_score AS score, stored_at, season_year) AS {side}",
        )
        joined_df = join_lookup(
            joined_df, results_df, ["game_id", f"{side}_team"], ["request_id"], "left"
        )
    is_stored_after_request = "least(home.stored_at, away.stored_at) > received_at"
    return joined_df.selectExpr(
        *predictions_df.columns,
        f"if({is_stored_after_request}, bigint(home.score) - away.score, NULL) AS actual_spread",
        "if(actual_spread IS NULL, NULL, home.season_year) AS season_year",
    )


def compute_backtest_errors(predictions_df: DataFrame) -> DataFrame:
    """Compute per-season errors of predictions with known results and of any quoted market lines."""
    error = "(predicted_spread - actual_spread)"
    return aggregate(
        predictions_df.filter("actual_spread IS NOT NULL"),
        ["season_year"],
        n_requests="count(*)",
        n_games="count(DISTINCT game_id)",
        spread_mae=mae(error),
        spread_rmse=rmse(error),
        n_quoted="count(spread)",
        quoted_mae=mae(f"if(spread IS NULL, NULL, {error})"),
        market_mae=mae("-spread - actual_spread"),
    )

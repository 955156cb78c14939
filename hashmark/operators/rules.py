"""Data quality rules for plays and feature rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hashmark.functions.games import HAS_SEASON
from hashmark.functions.quoting import text_literal
from hashmark.operators.frames import (
    aggregate,
    aggregate_columns,
    aggregate_records,
    with_columns,
    require_types,
)
from hashmark.schemas import DECLARED_FEATURE_COLUMNS

# Plays without a game or a team, such as stoppages, are dropped rather than validated.
HAS_KEYS = "game_id IS NOT NULL AND posteam IS NOT NULL"


@dataclass(frozen=True)
class Rule:
    """A single-column rule, violated when the SQL predicate `broken` is true (null passes)."""

    column: str
    kind: str
    broken: str

    @property
    def reason(self) -> str:
        """The reason code recorded on quarantined rows that violate this rule."""
        return f"{self.column}:{self.kind}"


def not_null(column: str) -> Rule:
    """Build a rule that rejects nulls. NaN passes."""
    return Rule(column, "not_null", f"{column} IS NULL")


def in_range(column: str, low: float, high: float) -> Rule:
    """Build a rule that requires values between `low` and `high`, inclusive. NaN fails."""
    return Rule(column, "in_range", f"{column} < {low} OR {column} > {high}")


def one_of(column: str, *allowed: str) -> Rule:
    """Build a rule that requires an exact match with one of the `allowed` values."""
    return Rule(
        column, "one_of", f"{column} NOT IN ({', '.join(map(text_literal, allowed))})"
    )


# Play columns that hold 0 or 1.
_BINARY_COLUMNS = (
    "success",
    "drive_ended_with_score",
    "interception",
    "fumble_lost",
    "complete_pass",
    "third_down_converted",
    "third_down_failed",
    "fourth_down_converted",
    "fourth_down_failed",
)

# The declared not-null, range and allowed-value rules for plays.
VALUE_RULES = (
    not_null("epa"),
    not_null("success"),
    in_range("epa", -10, 10),
    in_range("temp", -20, 130),
    in_range("wind", 0, 60),
    *(in_range(column, 0, 1) for column in _BINARY_COLUMNS),
    one_of("posteam_type", "home", "away"),
)
ALL_RULES = (*VALUE_RULES, Rule("game_id", "format", f"NOT {HAS_SEASON}"))


def any_violation_sql(rules: Sequence[Rule]) -> str:
    """Build a SQL predicate that is true when a row violates at least one rule."""
    return f"coalesce({' OR '.join(rule.broken for rule in rules)}, false)"


def filter_valid_plays(plays_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the plays that have non-null keys and pass every rule, unchanged."""
    return plays_df.filter(f"{HAS_KEYS} AND NOT {any_violation_sql(rules)}")


def get_quarantined_plays(plays_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the plays that have non-null keys and violate a rule, with all `reasons` sorted."""
    reasons_sql = ", ".join(
        f"if({rule.broken}, {text_literal(rule.reason)}, NULL)"
        for rule in sorted(rules, key=lambda rule: rule.reason)
    )
    invalid_df = plays_df.filter(f"{HAS_KEYS} AND {any_violation_sql(rules)}")
    return with_columns(invalid_df, reasons=f"concat_ws(',', {reasons_sql})")


def with_violation_mask(plays_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Drop plays with null keys and add `breaches`, a bitmask of violated rules (0 if valid)."""
    mask_sql = " | ".join(
        f"if({rule.broken}, {1 << bit}L, 0L)" for bit, rule in enumerate(rules)
    )
    return with_columns(plays_df.filter(HAS_KEYS), breaches=mask_sql)


def count_violations(
    plays_df: DataFrame, rules: Sequence[Rule], keys: Sequence[str] = ()
) -> DataFrame:
    """Count plays per group and `breaches` bitmask."""
    return aggregate(
        with_violation_mask(plays_df, rules),
        [*keys, "breaches"],
        n_rows="count(*)",
        first_play_id=(
            "min(play_id)" if "play_id" in plays_df.columns else "bigint(NULL)"
        ),
    )


def build_violation_report(
    violation_counts_df: DataFrame, rules: Sequence[Rule], keys: Sequence[str] = ()
) -> DataFrame:
    """Report checked and failed row counts and the first failing play per group and rule."""
    records = (
        {
            "column_name": text_literal(rule.column),
            "rule": text_literal(rule.kind),
            "n_checked": "coalesce(sum(n_rows), 0)",
            "n_failed": f"coalesce(sum(n_rows * getbit(breaches, {bit})), 0)",
            "first_play_id": f"min(CASE WHEN getbit(breaches, {bit}) = 1 THEN first_play_id END)",
        }
        for bit, rule in enumerate(rules)
    )
    return aggregate_records(violation_counts_df, keys, records)


def count_missing_features(features_df: DataFrame) -> DataFrame:
    """Count nulls and NaNs per season and declared feature; a column passes if it has neither."""
    require_types(
        features_df,
        {"season_year": "int", **DECLARED_FEATURE_COLUMNS},
        "The feature table",
    )
    missing_counts_df = aggregate_columns(
        features_df,
        ["season_year"],
        DECLARED_FEATURE_COLUMNS,
        lambda column: {
            "n_rows": "count(*)",
            "n_null": f"count(*) - count({column})",
            "n_nan": f"count_if(typeof({column}) = 'double' AND isnan(double({column})))",
        },
    )
    return with_columns(missing_counts_df, passed="n_null = 0 AND n_nan = 0")

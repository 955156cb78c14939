"""Jobs that validate plays and features against data quality rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hashmark.operators import rules
from hashmark.operators.rules import ALL_RULES, HAS_KEYS, VALUE_RULES
from hashmark.sources.datasets import read_dataset
from hashmark.sources.seasons import read_seasons
from hashmark.sources.storage import publish
from hashmark.workspace import run_concurrently


def validate_plays(
    spark: SparkSession,
    source: str,
    report_path: str,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Write and return the violation count for each null, range and membership rule."""
    violation_counts = rules.count_violations(
        read_seasons(spark, source, seasons), VALUE_RULES
    )
    return publish(
        rules.build_violation_report(violation_counts, VALUE_RULES), report_path
    )


def quarantine_plays(
    spark: SparkSession,
    source: str,
    output_folder: str,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Split plays into `accepted` and `quarantine`, and return quarantined rows with reasons.

    Rows with no game or team are excluded from both tables and counted in the `dropped` table.
    """
    plays = read_seasons(spark, source, seasons)
    dropped_count = plays.selectExpr(f"count_if(NOT ({HAS_KEYS})) AS n_dropped")
    _, quarantine, _ = run_concurrently(
        spark,
        lambda: publish(
            rules.filter_valid_plays(plays, ALL_RULES), f"{output_folder}/accepted"
        ),
        lambda: publish(
            rules.get_quarantined_plays(plays, ALL_RULES), f"{output_folder}/quarantine"
        ),
        lambda: publish(dropped_count, f"{output_folder}/dropped"),
    )
    return quarantine


def validate_features(spark: SparkSession, feature_path: str) -> DataFrame:
    """Validate a feature table's schema and count its nulls and NaNs per season and column."""
    return rules.count_missing_features(read_dataset(spark, feature_path))

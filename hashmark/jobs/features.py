"""Jobs that build feature tables from plays."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, expr

from hashmark.errors import QualityError
from hashmark.functions.games import HAS_SEASON
from hashmark.operators import rules
from hashmark.operators.corrections import get_current_plays
from hashmark.operators.features import (
    features_from_subtotals,
    play_subtotals,
    team_game_features,
)
from hashmark.operators.frames import aggregate
from hashmark.operators.history import latest_features
from hashmark.operators.profile import table_info
from hashmark.operators.rules import ALL_RULES, HAS_KEYS
from hashmark.sources.datasets import read_dataset
from hashmark.sources.seasons import (
    MAX_SEASONS,
    read_seasons,
    season_label,
    collect_seasons,
)
from hashmark.sources.storage import (
    atomic_folder,
    is_committed,
    publish,
    write_if_absent,
)
from hashmark.workspace import (
    checkpoint,
    collect_bounded,
    run_concurrently,
    map_concurrently,
    create_small_df,
)

logger = logging.getLogger(__name__)

_QUALITY_GATE_SCHEMA = """file_year int, n_checked bigint, n_failed bigint, published boolean,
    n_feature_rows bigint"""


def feature_table_path(output_folder: str, seasons: Sequence[int]) -> str:
    """Return the feature table path for the given seasons, such as `features_2020-2024`."""
    return f"{output_folder}/features_{season_label(seasons)}"


def build_features(
    spark: SparkSession,
    source: str,
    output_folder: str,
    seasons: Sequence[int] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build, validate and write team-game features for the given seasons, unless they exist.

    `source` is a path template with `{year}`, or a single table with a `file_year` column. Rows
    with a malformed game id, rule violations in the plays, and the features' missing-value counts
    and column types are written to `checks_<seasons>`. In `strict` mode, any violation or missing
    value fails the job and the feature table is not committed.
    """
    if seasons and is_committed(spark, feature_table_path(output_folder, seasons)):
        return read_dataset(spark, feature_table_path(output_folder, seasons))
    plays = read_seasons(spark, source, seasons)
    return store_features(
        plays, output_folder, seasons or collect_seasons(plays), strict
    )


def store_features(
    plays: DataFrame, output_folder: str, seasons: Sequence[int], strict: bool = False
) -> DataFrame:
    """Build, validate and write features from a DataFrame of plays. See `build_features`."""
    spark = plays.sparkSession
    path = feature_table_path(output_folder, seasons)
    if is_committed(spark, path):
        return read_dataset(spark, path)
    checks_dir = f"{output_folder}/checks_{season_label(seasons)}"
    # Group subtotals by violation mask so one scan feeds both the features and the rule report.
    subtotals, _ = run_concurrently(
        spark,
        lambda: checkpoint(
            play_subtotals(rules.with_violation_mask(plays, ALL_RULES), ["breaches"])
        ),
        lambda: publish(
            plays.filter(f"{HAS_KEYS} AND NOT {HAS_SEASON}"), f"{checks_dir}/malformed"
        ),
    )
    features = features_from_subtotals(subtotals)
    violations = rules.build_violation_report(subtotals, ALL_RULES)
    missing = rules.count_missing_features(features)
    with atomic_folder(spark, path) as staging_path:
        n_violations, n_missing, *_ = run_concurrently(
            spark,
            lambda: _publish_and_sum(
                violations, f"{checks_dir}/play_breaches", "n_failed"
            ),
            lambda: _publish_and_sum(
                missing, f"{checks_dir}/feature_gaps", "n_null + n_nan"
            ),
            lambda: publish(table_info(features), f"{checks_dir}/feature_columns"),
            lambda: features.write.parquet(staging_path),
        )
        if n_violations or n_missing:
            message = f"{n_violations} breaches in the plays, {n_missing} gaps in the features: {checks_dir}"
            if strict:
                raise QualityError(message)
            logger.warning(message)
    return spark.read.schema(features.schema).parquet(path)


def _publish_and_sum(report: DataFrame, path: str, count_expr: str) -> int:
    observation = Observation()
    publish(
        report.observe(observation, expr(f"coalesce(sum({count_expr}), 0) AS total")),
        path,
    )
    return observation.get["total"]


def build_clean_features(
    spark: SparkSession,
    source: str,
    output_folder: str,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Write `features` by season from current, valid plays, and invalid plays to `quarantine`."""
    current_plays = get_current_plays(read_seasons(spark, source, seasons))
    features = team_game_features(
        rules.filter_valid_plays(current_plays, ALL_RULES), count_as="n_plays"
    )
    published_features, _ = run_concurrently(
        spark,
        lambda: publish(features, f"{output_folder}/features", ["season_year"]),
        lambda: publish(
            rules.get_quarantined_plays(current_plays, ALL_RULES),
            f"{output_folder}/quarantine",
        ),
    )
    return published_features


def gate_seasons(
    spark: SparkSession,
    source: str,
    output_folder: str,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Write features for season files that pass all rules, and violation reports for the rest."""
    plays = read_seasons(spark, source, seasons)
    violation_counts = checkpoint(
        rules.count_violations(plays, ALL_RULES, ["file_year"])
    )
    counts = aggregate(
        violation_counts,
        ["file_year"],
        n_checked="sum(n_rows)",
        n_failed="sum(if(breaches = 0, 0, n_rows))",
    )
    season_stats = (
        plays.select("file_year").distinct().join(counts, "file_year", "left").fillna(0)
    )

    def process_season(season: Row) -> tuple:
        season_filter = col("file_year") == season.file_year
        if season.n_failed:
            report = rules.build_violation_report(
                violation_counts.filter(season_filter), ALL_RULES
            )
            publish(report, f"{output_folder}/breaches_{season.file_year}")
            return *season, False, 0
        path = feature_table_path(output_folder, [season.file_year])
        write_if_absent(team_game_features(plays.filter(season_filter)), path)
        return *season, True, read_dataset(spark, path).count()

    results = map_concurrently(
        spark, process_season, collect_bounded(season_stats, MAX_SEASONS, "seasons")
    )
    return create_small_df(spark, results, _QUALITY_GATE_SCHEMA)


def publish_latest_features(
    spark: SparkSession, feature_path: str, output_path: str
) -> DataFrame:
    """Overwrite the serving table with the latest features for each team."""
    return publish(latest_features(read_dataset(spark, feature_path)), output_path)

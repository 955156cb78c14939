"""Tests for jobs that read season files: ingestion, feature builds and the quality gate."""

import math
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from hashmark.errors import QualityError, SchemaError
from hashmark.jobs.features import build_clean_features, build_features, gate_seasons
from hashmark.jobs.quality import quarantine_plays, validate_plays
from hashmark.schemas import DECLARED_PLAY_COLUMNS
from hashmark.sources.datasets import read_dataset
from hashmark.sources.seasons import read_seasons, season_path
from hashmark.sources.storage import list_directory, table_path
from tests.awkward_tables import to_arrow_table, make_play

COMPLETE_PLAY_FIELDS = dict(pass_attempt=1, rush_attempt=1, roof="dome", surface="turf")


@pytest.fixture
def deliver(tmp_path):
    """Provide a writer that saves an optionally transformed season and returns the path template."""
    template = str(tmp_path / "{year}_plays.parquet")

    def write_season(year, plays, transform=lambda table: table):
        pq.write_table(
            transform(to_arrow_table("plays", plays)), season_path(template, year)
        )
        return template

    return write_season


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.mark.parametrize(
    ("reshape", "complaint"),
    [
        (
            lambda table: table.drop(["wind", "epa"]),
            "epa should be double but is missing; wind",
        ),
        (
            lambda table: table.drop(["temp"]).append_column("temp", [[1.5]]),
            "int but is double",
        ),
        (lambda table: table.append_column("extra", [[1]]), "differ in .'extra'"),
    ],
)
def test_read_seasons_rejects_schema_mismatch(spark, deliver, reshape, complaint):
    deliver(2020, [make_play(1)])
    with pytest.raises(SchemaError, match=complaint):
        read_seasons(spark, deliver(2021, [make_play(2)], reshape), [2020, 2021])


def test_read_seasons_ignores_column_order(spark, deliver):
    deliver(2020, [make_play(1, epa=1)])
    template = deliver(
        2021,
        [make_play(2, epa=2)],
        lambda table: table.select(table.column_names[::-1]),
    )
    plays_df = read_seasons(spark, template, [2020, 2021])
    assert sorted(plays_df.select("file_year", "epa").collect()) == [
        (2020, 1),
        (2021, 2),
    ]


def test_files_with_only_declared_columns_are_discovered_and_processed_in_row_order(
    spark, deliver, output
):
    plays = [make_play(2, roof="open"), make_play(1, roof="closed", wind=99)]
    template = deliver(
        2024, plays, lambda table: table.select(list(DECLARED_PLAY_COLUMNS))
    )
    assert build_features(spark, template, output).first().roof_type == "open"
    report_df = validate_plays(spark, template, f"{output}/report").filter(
        "n_failed > 0"
    )
    assert report_df.collect() == [("wind", "in_range", 2, 1, None)]


def test_build_features_names_output_by_season_range_and_reuses_it(
    spark, deliver, output
):
    deliver(
        2023,
        [
            make_play(1, epa=99),
            make_play(2, game_id="unknown"),
            make_play(3, posteam=None),
        ],
    )
    template = deliver(2024, [make_play(4, epa=1)])
    features_df = build_features(spark, template, output, [2023, 2024])
    assert [row.total_epa for row in features_df.collect()] == [100]
    checks_dir = f"{output}/checks_2023-2024"
    assert [
        row.play_id for row in read_dataset(spark, f"{checks_dir}/malformed").collect()
    ] == [2]
    violations_df = read_dataset(spark, f"{checks_dir}/play_breaches").filter(
        "n_failed > 0"
    )
    assert sorted(violations_df.collect()) == [
        ("epa", "in_range", 3, 1, 1),
        ("game_id", "format", 3, 1, 2),
    ]
    assert read_dataset(spark, f"{checks_dir}/feature_columns").count() == 25
    assert (
        build_features(spark, "gone_{year}", output, [2023, 2024]).first().total_epa
        == 100
    )


@pytest.mark.parametrize("fault", [{"epa": 11}, {"roof": None}, {"game_id": "unknown"}])
def test_strict_mode_writes_no_features_on_invalid_or_missing_values(
    spark, deliver, output, fault
):
    template = deliver(2024, [make_play(1, **COMPLETE_PLAY_FIELDS | fault)])
    with pytest.raises(QualityError):
        build_features(spark, template, output, [2024], strict=True)
    assert list_directory(spark, output) == ["checks_2024"]


@pytest.mark.parametrize("plays", [[], [make_play(1, **COMPLETE_PLAY_FIELDS)]])
def test_strict_mode_accepts_valid_season(spark, deliver, output, plays):
    features_df = build_features(
        spark, deliver(2024, plays), output, [2024], strict=True
    )
    assert features_df.count() == len(plays)
    assert "features_2024" in list_directory(spark, output)


def test_quality_gate_continues_after_failed_season(spark, deliver, output):
    deliver(2023, [make_play(1, wind=61), make_play(2)])
    results_df = gate_seasons(
        spark, deliver(2024, [make_play(3)]), output, [2023, 2024]
    )
    assert sorted(results_df.collect()) == [
        (2023, 2, 1, False, 0),
        (2024, 1, 0, True, 1),
    ]
    assert list_directory(spark, output) == ["breaches_2023", "features_2024"]


def test_nan_is_quarantined_even_when_parquet_statistics_omit_it(
    spark, deliver, output
):
    template = deliver(
        2024, [make_play(1, epa=-1), make_play(2, epa=math.nan), make_play(3, epa=1)]
    )
    assert [
        row.play_id for row in quarantine_plays(spark, template, output).collect()
    ] == [2]
    assert read_dataset(spark, f"{output}/accepted").count() == 2


def test_invalid_correction_is_quarantined_and_supersedes_older_version(
    spark, deliver, output
):
    corrected_at = datetime(2025, 1, 1, tzinfo=UTC)
    template = deliver(
        2024,
        [
            make_play(1, epa=1),
            make_play(1, epa=50, received_at=corrected_at),
            make_play(2, epa=3),
        ],
    )
    assert build_clean_features(spark, template, output, [2024]).first().total_epa == 3
    assert read_dataset(spark, f"{output}/quarantine").first().reasons == "epa:in_range"

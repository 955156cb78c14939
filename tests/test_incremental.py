"""Tests for incremental table updates with new, late-arriving and corrected plays."""

from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from hashmark.jobs import incremental
from hashmark.jobs.quality import validate_features
from hashmark.operators.corrections import get_current_plays
from hashmark.operators.features import team_game_features
from hashmark.sources.bucket_table import BucketTable
from hashmark.sources.datasets import read_dataset
from hashmark.sources.storage import table_path
from tests.awkward_tables import to_arrow_table, make_play
from tests.comparison import assert_same_rows
from tests.event_log import logged_events, rows_read, shuffle_bytes_written

LATER_TIMESTAMP = datetime(2025, 11, 2, tzinfo=UTC)


@pytest.fixture
def deliver(tmp_path):
    def write_batch(name, plays):
        pq.write_table(to_arrow_table("plays", plays), tmp_path / f"{name}.parquet")
        return str(tmp_path / f"{name}.parquet")

    return write_batch


def make_ten_weeks_of_plays():
    """Return ten plays for each of ten weekly games."""
    return [
        make_play(play_id, game_id=f"2024_{play_id // 10:02d}", epa=1)
        for play_id in range(100)
    ]


def list_parquet_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def run_full_build(spark, source):
    return team_game_features(get_current_plays(read_dataset(spark, source)), "n_plays")


def test_merge_reads_and_rewrites_only_affected_bucket(
    spark, deliver, tmp_path, files_read
):
    table = f"{tmp_path}/plays"
    incremental.merge_plays(
        spark, deliver("all", make_ten_weeks_of_plays()), table, ids_per_bucket=10
    )
    files_before = list_parquet_files(table)
    incremental.merge_plays(
        spark,
        deliver("one", [make_play(35, epa=7, received_at=LATER_TIMESTAMP)]),
        table,
    )
    assert (
        len(files_before),
        len(files_read),
        len(list_parquet_files(table) - files_before),
    ) == (10, 1, 1)
    assert read_dataset(spark, table).selectExpr("count(*)", "sum(epa)").first() == (
        100,
        106,
    )


def test_merge_does_not_shuffle_unchanged_plays(spark, deliver, tmp_path):
    table, rng = f"{tmp_path}/plays", Random(0)
    # Use random synthetic text so that it does not compress well.
    plays = [
        make_play(play_id, epa=1, play_text=rng.randbytes(1000).hex())
        for play_id in range(2000)
    ]
    changes = [
        make_play(35, epa=7, received_at=LATER_TIMESTAMP),
        plays[36],
        make_play(2000, epa=3, received_at=LATER_TIMESTAMP),
    ]
    incremental.merge_plays(spark, deliver("first", plays), table)
    with logged_events(spark, tmp_path) as events:
        incremental.merge_plays(spark, deliver("changes", changes), table)
    assert (
        0
        < shuffle_bytes_written(events)
        < sum(len(row["play_text"]) for row in plays) / 20
    )
    incremental.merge_plays(spark, deliver("all", plays + changes), f"{tmp_path}/whole")
    merged_df = read_dataset(spark, table)
    full_load_df = read_dataset(spark, f"{tmp_path}/whole")
    assert merged_df.columns == [
        *to_arrow_table("plays", []).column_names,
        "first_received_at",
    ]
    assert merged_df.selectExpr("count(*)", "sum(epa)").first() == (2001, 2009)
    assert_same_rows(merged_df.collect(), full_load_df.collect())


def test_merge_scans_stored_plays_at_most_twice(spark, deliver, tmp_path):
    table, rng = f"{tmp_path}/plays", Random(0)
    # Use random synthetic text so that it does not compress well.
    plays = [
        make_play(play_id, epa=1, play_text=rng.randbytes(1000).hex())
        for play_id in range(2000)
    ]
    incremental.merge_plays(spark, deliver("first", plays), table)
    with logged_events(spark, tmp_path) as events:
        incremental.merge_plays(
            spark,
            deliver("one", [make_play(35, epa=7, received_at=LATER_TIMESTAMP)]),
            table,
        )
    assert len(plays) < rows_read(events) < 2.1 * len(plays)
    assert read_dataset(spark, table).selectExpr("count(*)", "sum(epa)").first() == (
        2000,
        2006,
    )


@pytest.mark.parametrize("small_file_bytes", [0, incremental.SMALL_FILE_BYTES])
def test_merge_edge_cases_match_for_large_and_small_files(
    spark, tmp_path, monkeypatch, small_file_bytes
):
    monkeypatch.setattr(incremental, "SMALL_FILE_BYTES", small_file_bytes)
    batches = [
        [("a", 1, 5), ("b", 2, 5), ("c", None, 5), ("d", 3, None), ("e", 14, 5)],
        [
            (None, 1, 6),
            ("older", 2, 4),
            ("f", None, 7),
            ("e", 14, 5),
            *[("g", 25, 5)] * 2,
        ],
        [("h", 6, 8)],
        [],
    ]
    for batch_id, batch in enumerate(batches):
        batch_df = spark.createDataFrame(
            batch, "note string, play_id bigint, received_at bigint"
        )
        batch_df.coalesce(1).write.parquet(f"{tmp_path}/{batch_id}")
        incremental.merge_plays(
            spark, f"{tmp_path}/{batch_id}", f"{tmp_path}/t", ids_per_bucket=10
        )
    merged_df = read_dataset(spark, f"{tmp_path}/t")
    assert merged_df.columns == ["note", "play_id", "received_at", "first_received_at"]
    corrected = [(None, 1, 6, 5), ("b", 2, 5, 4), ("f", None, 7, 5)]
    unchanged = [("d", 3, None, None), ("e", 14, 5, 5), ("g", 25, 5, 5), ("h", 6, 8, 8)]
    assert_same_rows(merged_df.collect(), corrected + unchanged)


def test_merge_interrupted_between_writes_preserves_previous_plays(
    spark, deliver, tmp_path, monkeypatch
):
    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    monkeypatch.setattr(incremental, "SMALL_FILE_BYTES", 0)
    table = f"{tmp_path}/plays"
    changes_path = deliver(
        "changes",
        [
            make_play(play_id, epa=7, received_at=LATER_TIMESTAMP)
            for play_id in (35, 100)
        ],
    )
    incremental.merge_plays(spark, deliver("all", make_ten_weeks_of_plays()), table)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BucketTable, "replaced", raise_interrupted)
        incremental.merge_plays(spark, changes_path, table)
    assert read_dataset(spark, table).selectExpr("count(*)", "sum(epa)").first() == (
        100,
        100,
    )
    incremental.merge_plays(spark, changes_path, table)
    assert read_dataset(spark, table).selectExpr("count(*)", "sum(epa)").first() == (
        101,
        113,
    )


def test_moved_play_refreshes_only_old_and_new_games(
    spark, deliver, tmp_path, files_read
):
    table = f"{tmp_path}/features"
    incremental.refresh_features(
        spark, deliver("all", make_ten_weeks_of_plays()), table, ids_per_bucket=10
    )
    files_before = list_parquet_files(table)
    files_read.clear()
    changes_path = deliver(
        "moved", [make_play(35, game_id="2024_07", epa=5, received_at=LATER_TIMESTAMP)]
    )
    affected_keys_df = incremental.refresh_features(spark, changes_path, table)
    assert sorted(affected_keys_df.collect()) == [
        ("2024_03", "OWL"),
        ("2024_07", "OWL"),
    ]
    assert (
        len(files_before),
        len(files_read),
        len(list_parquet_files(table) - files_before),
    ) == (20, 5, 3)
    epa_by_game = dict(
        read_dataset(spark, table).select("game_id", "total_epa").collect()
    )
    assert epa_by_game == {
        f"2024_{week:02d}": {3: 9, 7: 15}.get(week, 10) for week in range(10)
    }

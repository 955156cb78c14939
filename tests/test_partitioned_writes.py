"""Tests for partitioned writes, which must not buffer a task's rows in memory."""

import pytest
from pyspark.errors import AnalysisException

from hashmark.sources import storage
from hashmark.sources.season_store import SeasonStore
from hashmark.streaming.plays import land_plays
from hashmark.workspace import map_concurrently
from tests.awkward_tables import make_play, write_tables
from tests.event_log import logged_events, count_sorts_per_write


def test_land_plays_partitions_by_season_without_sorting(spark, tmp_path):
    plays = [make_play(play_id, file_year=2020 + play_id % 3) for play_id in range(30)]
    source = storage.table_path(
        write_tables({"plays": plays + plays[:5]}, tmp_path), "plays"
    )
    with logged_events(spark, tmp_path) as events:
        landed_df = land_plays(spark, source, f"{tmp_path}/landed")
    assert count_sorts_per_write(events, "/landed/plays/") == [0]
    actual = sorted(landed_df.select("play_id", "file_year").collect())
    assert actual == [(play_id, 2020 + play_id % 3) for play_id in range(30)]


def test_concurrent_writes_skip_sort_and_restore_session_config(spark, tmp_path):
    df = spark.range(60).selectExpr("id", "2020 + id % 6 AS season_year")

    def write_datasets(writer_id):
        storage.publish(df, f"{tmp_path}/stored/plain{writer_id}", ["season_year"])
        SeasonStore(spark, f"{tmp_path}/stored/seasons{writer_id}").replace(df)

    with logged_events(spark, tmp_path) as events:
        map_concurrently(spark, write_datasets, range(3))
    assert count_sorts_per_write(events, "/stored/") == [0] * 6
    assert spark.conf.get(storage.OPEN_FILES_SETTING, None) is None


def test_write_preserves_rows_when_partitions_exceed_open_file_limit(spark, tmp_path):
    n_values = storage.OPEN_FILES + 3
    df = spark.range(3 * n_values, numPartitions=1).selectExpr(
        "id", f"id % {n_values} AS value"
    )
    written_df = storage.write_new(df, f"{tmp_path}/many", ["value"])
    assert sorted(written_df.collect()) == df.collect()


@pytest.mark.parametrize("own_limit", [None, "0"])
def test_failed_write_restores_session_open_file_limit(spark, tmp_path, own_limit):
    session = spark.newSession()
    if own_limit:
        session.conf.set(storage.OPEN_FILES_SETTING, own_limit)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        storage.write_partitioned(
            session.range(3).selectExpr("id", "1 AS n"), str(tmp_path), "id"
        )
    assert session.conf.get(storage.OPEN_FILES_SETTING, None) == own_limit

"""Tests that dataset writes are atomic and do not lose stored data."""

from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from hashmark.errors import SizeLimitError
from hashmark.sources import storage
from hashmark.sources.bucket_table import MAX_PARTS, BucketTable
from hashmark.sources.datasets import read_dataset
from hashmark.sources.merge_table import MergeTable, UpsertTable, totals_table
from hashmark.sources.season_store import SeasonStore
from hashmark.streaming.sinks import ParquetBatchSink
from hashmark.workspace import (
    collect_bounded,
    map_concurrently,
    get_shared_dir,
    stage,
    temporary_workspace,
)

FAILURE_MESSAGE = "stopped on purpose"


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "späte spiele")


def ids(df):
    return sorted(row.id for row in df.collect())


def inject_failure(df):
    """Return a DataFrame that raises an error when the row with id 9 is evaluated."""
    return df.withColumn(
        "id", expr(f"if(id = 9, raise_error('{FAILURE_MESSAGE}'), id)")
    )


def test_existing_dataset_is_not_overwritten(spark, path):
    assert storage.write_if_absent(spark.range(2), path)
    assert not storage.write_if_absent(spark.range(5), path)
    with pytest.raises(FileExistsError):
        storage.write_new(spark.range(5), path)
    assert ids(spark.read.parquet(path)) == [0, 1]


def test_readers_see_only_latest_published_version(spark, path):
    spark.range(3).write.parquet(path)
    for start in (5, 7):
        storage.publish(spark.range(start, start + 1), path)
        assert (
            ids(spark.read.parquet(path))
            == pd.read_parquet(path).id.tolist()
            == [start]
        )
    archived_dirs = sorted(Path(path).parent.glob(f"{storage.REPLACED}/*/*"))
    assert [ids(spark.read.parquet(str(directory))) for directory in archived_dirs] == [
        [0, 1, 2],
        [5],
    ]


def test_partially_renamed_dataset_is_rejected_and_rewritten(spark, path, monkeypatch):
    def fail_during_move(_, source, target):
        Path(source).rename(target)
        next(Path(target).glob("*.parquet")).unlink()
        raise OSError(FAILURE_MESSAGE)

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match=FAILURE_MESSAGE
    ):
        patched.setattr(storage, "_move", fail_during_move)
        storage.write_if_absent(spark.range(9), path)
    with pytest.raises(OSError, match="unfinished"):
        read_dataset(spark, path)
    assert storage.write_if_absent(spark.range(9), path)
    assert ids(read_dataset(spark, path)) == list(range(9))


@pytest.mark.parametrize(
    ("kept_bytes", "is_redone"), [(None, False), (50, True), (0, True)]
)
def test_single_file_is_rewritten_only_if_truncated(spark, path, kept_bytes, is_redone):
    Path(path).write_bytes(pd.DataFrame({"id": [4]}).to_parquet()[:kept_bytes])
    assert storage.write_if_absent(spark.range(1), path) == is_redone
    assert ids(read_dataset(spark, path)) == [0 if is_redone else 4]


def test_failed_write_preserves_previous_version(spark, path):
    storage.publish(spark.range(2), path)
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        storage.publish(inject_failure(spark.range(10)), path)
    assert ids(read_dataset(spark, path)) == [0, 1]


def test_empty_partitioned_dataset_is_readable(spark, path):
    storage.publish(spark.range(0).withColumn("part", lit(1)), path, ["part"])
    assert read_dataset(spark, path).collect() == []


def test_concurrent_appends_preserve_all_rows(spark, path):
    map_concurrently(
        spark, lambda n: storage.append_files(spark.range(n, n + 1), path), range(6)
    )
    assert ids(spark.read.parquet(path)) == list(range(6))


def test_exactly_one_concurrent_writer_creates_dataset(spark, path):
    def try_write(writer_id):
        with suppress(FileExistsError):
            storage.write_new(spark.range(writer_id, writer_id + 1), path)
            return writer_id

    successful_ids = [
        writer_id
        for writer_id in map_concurrently(spark, try_write, range(6))
        if writer_id is not None
    ]
    assert ids(spark.read.parquet(path)) == successful_ids
    assert len(successful_ids) == 1


def test_compaction_preserves_upserts_and_deletes(spark, path):
    table = UpsertTable(spark, path, ["id"], max_parts=3)
    expected = {}
    for batch in range(7):
        changes_df = spark.range(batch % 3, batch % 3 + 3).selectExpr(
            "id", f"{batch} AS batch"
        )
        table.upsert(changes_df, delete=f"id = {batch % 4}")
        for key in range(batch % 3, batch % 3 + 3):
            expected[key] = None if key == batch % 4 else batch
        assert dict(table.read().collect()) == {
            k: v for k, v in expected.items() if v is not None
        }


def test_small_batches_are_compacted_without_rewriting_large_part(spark, path):
    table = MergeTable(spark, path, lambda df: df.distinct(), {}, max_parts=3)
    table.merge(spark.range(50_000))
    (large_part,) = table.parts()
    for batch in range(5):
        table.merge(spark.range(49_998 + batch, 50_000 + batch))
        assert len(table.parts()) <= 3
    assert table.parts()[0] == large_part
    assert table.read().count() == 50_004


def test_failed_merge_preserves_previous_state(spark, path):
    table = totals_table(spark, path, ["id"])
    table.merge(spark.range(2).selectExpr("id", "1L AS n"), batch_id=0)
    batch_df = spark.range(10).selectExpr("id", "1L AS n")
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        table.merge(inject_failure(batch_df), batch_id=1)
    assert dict(table.read().collect()) == {0: 1, 1: 1}
    table.merge(batch_df, batch_id=1)
    table.merge(batch_df, batch_id=1)
    assert sum(row.n for row in read_dataset(spark, path).collect()) == 12


def test_replacing_season_preserves_other_partitions(spark, path):
    store = SeasonStore(spark, path)
    store.replace(spark.range(6).selectExpr("id", "int(2020 + id % 3) AS season_year"))
    replacement_df = spark.range(8, 10).selectExpr("id", "2021 AS season_year")
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        store.replace(inject_failure(replacement_df))
    assert ids(store.read()) == [0, 1, 2, 3, 4, 5]
    store.replace(replacement_df, seasons=[2021, 2022])
    assert ids(store.read()) == [0, 3, 8, 9]
    assert ids(spark.read.parquet(path)) == [0, 3, 8, 9]
    replaced_partitions = storage.list_directory(spark, f"{path}/{storage.REPLACED}")
    assert replaced_partitions == ["season=2021", "season=2022"]
    Path(path, "season=2021", storage.FINISHED).unlink()
    assert ids(store.read()) == [0, 1, 3, 4]


def test_bucket_changes_are_visible_only_after_commit(spark, path):
    BucketTable.open(spark, path, "id div 3").appended(spark.range(9)).commit(
        step="first"
    )
    table = BucketTable.open(spark, path)
    updated_table = table.replaced(["0", "1"], spark.range(4, 5))
    assert (ids(read_dataset(spark, path)), table.notes) == (
        list(range(9)),
        {"step": "first"},
    )
    updated_table.commit()
    assert ids(read_dataset(spark, path)) == [4, 6, 7, 8]
    assert updated_table.changed_since(table.version) == ["1"]
    with pytest.raises(FileExistsError):
        table.appended(spark.range(1)).commit()


def test_repeated_appends_trigger_bucket_compaction(spark, path):
    for row_id in range(MAX_PARTS + 2):
        BucketTable.open(spark, path).appended(spark.range(row_id, row_id + 1)).commit()
    assert ids(read_dataset(spark, path)) == list(range(MAX_PARTS + 2))
    assert len(read_dataset(spark, path).inputFiles()) == 2


def test_temporary_workspace_cleans_up_only_its_own_tables(spark):
    outer_df = stage(spark.range(1))
    with temporary_workspace(spark):
        temp_files = map_concurrently(
            spark, lambda n: stage(spark.range(n)).inputFiles()[0], [1, 2]
        )
    assert not any(storage.exists(spark, file) for file in temp_files)
    assert ids(outer_df) == [0]


def test_retry_completes_partially_written_batch(spark, path):
    sink = ParquetBatchSink(spark, path, "part")
    batch_df = spark.range(4).selectExpr("id", "id % 2 AS part")
    sink.append(batch_df.where("part = 0"), batch_id=0)
    sink.append(batch_df, batch_id=0)
    assert ids(sink.read("id bigint")) == [0, 1, 2, 3]


def test_intermediate_tables_are_staged_in_configured_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(shared_dir in file for file in stage(spark.range(3)).inputFiles())


def test_cluster_does_not_fall_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(SizeLimitError):
        collect_bounded(spark.range(4), 3, "things")

"""Jobs that incrementally update plays, features and spreads from new, late and corrected plays.

Plays are bucketed by id range, and features and spreads by game week. Each batch reads and
rewrites only the affected buckets, never the full history.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hashmark.functions.games import GAME_WEEK_HASH
from hashmark.operators.corrections import (
    get_changed_plays,
    get_current_plays,
    merge_versions,
)
from hashmark.operators.features import (
    HAS_VALID_KEYS,
    features_from_subtotals,
    play_subtotals,
)
from hashmark.operators.frames import with_columns, require_columns
from hashmark.operators.games import game_spreads
from hashmark.operators.joins import join_lookup
from hashmark.operators.prefilter import prefilter_by_keys
from hashmark.schemas import DECLARED_PLAY_COLUMNS, PLAY_VERSION_KEY, TEAM_GAME_KEY
from hashmark.sources.bucket_table import BucketTable
from hashmark.sources.datasets import read_dataset
from hashmark.sources.merge_table import drop_tombstones_and_metadata
from hashmark.sources.registry import ModelRegistry
from hashmark.sources.storage import size_in_bytes
from hashmark.workspace import stage

IDS_PER_BUCKET = 1 << 22
# A merge compacts existing play files below this size so that small files do not accumulate.
SMALL_FILE_BYTES = 1 << 20


def play_table(
    spark: SparkSession, path: str, ids_per_bucket: int = IDS_PER_BUCKET
) -> BucketTable:
    """Open the table that stores the current version of each play."""
    return BucketTable.open(spark, path, f"play_id div {ids_per_bucket:d}")


def _read_deliveries(
    spark: SparkSession, path: str, since: datetime | None, until: datetime | None
) -> DataFrame:
    plays = read_dataset(spark, path)
    received_at = col("received_at")
    require_columns(plays, PLAY_VERSION_KEY)
    plays = plays.filter(received_at >= since) if since else plays
    return plays.filter(received_at < until) if until else plays


def merge_plays(
    spark: SparkSession,
    plays_path: str,
    table_path: str,
    since: datetime | None = None,
    until: datetime | None = None,
    ids_per_bucket: int = IDS_PER_BUCKET,
) -> None:
    """Upsert the plays received in [`since`, `until`) into the table of current plays.

    The merge is idempotent and accepts batches in any order. `ids_per_bucket` only applies to a
    new table. Existing plays unaffected by the batch are copied without a shuffle. The same pass
    separates out plays with multiple versions, and only those are read again.
    """
    table = play_table(spark, table_path, ids_per_bucket)
    batch = with_columns(
        _read_deliveries(spark, plays_path, since, until),
        first_received_at="received_at",
    )
    buckets = table.buckets_of(batch)
    in_large_file = f"_metadata.file_size >= {SMALL_FILE_BYTES}"
    existing = with_columns(table.read(buckets, batch.schema), _stays=in_large_file)
    plays = existing.unionByName(with_columns(batch, _stays="false"))
    if all(
        size_in_bytes(spark, folder) < SMALL_FILE_BYTES
        for folder in table.folders(buckets)
    ):
        # There are no large files to copy, and a second part would double the small file count.
        table.replaced(buckets, merge_versions(plays.drop("_stays"))).commit()
        return
    part = table.new_part()

    def write_single_version_plays(df: DataFrame, is_duplicate: str) -> DataFrame:
        to_shuffle, to_copy = (
            df.filter(cond).drop("_stays") for cond in ("NOT _stays", "_stays")
        )
        return table.write_settled(part, to_shuffle, to_copy, pending=is_duplicate)

    table.replaced(
        buckets, merge_versions(plays, write_single_version_plays), settled=[part]
    ).commit()


def _rebuild_team_games(
    features: BucketTable,
    plays: BucketTable,
    play_buckets: list[str],
    affected_keys: DataFrame,
) -> None:
    """Recompute the affected team-games, recording each row's source buckets in `_play_buckets`."""
    join_keys = list(TEAM_GAME_KEY)
    weeks = features.buckets_of(affected_keys)
    if features.version:
        stale_features = features.read(weeks).join(
            affected_keys, join_keys, "left_semi"
        )
        play_buckets = play_buckets + plays.buckets_of(
            stale_features, listed="_play_buckets"
        )
    candidate_plays = with_columns(
        prefilter_by_keys(plays.read(play_buckets), join_keys, affected_keys),
        bucket=plays.bucket,
    )
    rebuilt = features_from_subtotals(
        play_subtotals(candidate_plays, ["bucket"]),
        "n_plays",
        _play_buckets="collect_set(bucket)",
    )
    changes = with_columns(
        affected_keys.join(rebuilt, join_keys, "left").select(rebuilt.columns),
        _deleted="n_plays IS NULL",
        _version=f"{features.version + 1}L",
    )
    unchanged = features.read(weeks, changes.schema).join(
        affected_keys, join_keys, "left_anti"
    )
    features.replaced(weeks, changes.unionByName(unchanged)).commit()


def refresh_features(
    spark: SparkSession,
    plays_path: str,
    table_path: str,
    since: datetime | None = None,
    until: datetime | None = None,
    ids_per_bucket: int = IDS_PER_BUCKET,
) -> DataFrame:
    """Apply a batch of plays to a feature table, and return the keys of the changed team-games.

    The batch contains the rows of `plays_path` received in [`since`, `until`). The first batch
    creates the table, which keeps its own copy of the current plays. A corrected play affects both
    its old and its new team-game, and a team-game with no remaining plays is deleted. The job is
    idempotent: if it is interrupted, rerun it with the same batch.
    """
    plays = play_table(spark, f"{table_path}/_plays", ids_per_bucket)
    features = BucketTable.open(spark, table_path, GAME_WEEK_HASH)
    batch = _read_deliveries(spark, plays_path, since, until)
    batch = batch.select(*PLAY_VERSION_KEY, *DECLARED_PLAY_COLUMNS)
    buckets = plays.buckets_of(batch)
    existing = plays.read(buckets, batch.schema)
    candidate_keys = get_changed_plays(existing, batch).selectExpr(
        "inline(array(old_place, new_place))"
    )
    candidate_keys = stage(candidate_keys.distinct())
    affected_keys = candidate_keys.filter(HAS_VALID_KEYS)
    if not features.version or not candidate_keys.isEmpty():
        merged = plays.replaced(buckets, get_current_plays(existing.unionByName(batch)))
        _rebuild_team_games(features, merged, buckets, affected_keys)
        # Commit the plays last so that a retry can still detect the batch's changes.
        merged.commit()
    return affected_keys


def refresh_spreads(
    spark: SparkSession,
    plays_path: str,
    table_path: str,
    spreads_path: str,
    registry: str,
    model_version: str = "1",
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Refresh a feature table, rescore the changed games, and return their ids.

    The spreads table records the last feature version it processed, so it also catches up after
    interrupted or feature-only refreshes. Changing the model version rescores every game.
    """
    model = ModelRegistry(spark, registry).load(model_version)
    refresh_features(spark, plays_path, table_path, since, until)
    features = BucketTable.open(spark, table_path)
    spreads = BucketTable.open(spark, spreads_path, GAME_WEEK_HASH)
    is_same_model = spreads.notes.get("model_version") == model_version
    last_scored_version = spreads.notes["features_version"] if is_same_model else 0
    weeks = features.changed_since(last_scored_version)
    df = features.read(weeks)
    game_ids = stage(
        df.filter(f"_version > {last_scored_version}").select("game_id").distinct()
    )
    if last_scored_version < features.version:
        team_games = join_lookup(
            drop_tombstones_and_metadata(df),
            game_ids,
            ["game_id"],
            ["posteam"],
            "left_semi",
        )
        rescored = game_spreads(model.score(team_games)).drop("pred_home", "pred_away")
        unchanged = spreads.read(weeks, rescored.schema).join(
            game_ids, "game_id", "left_anti"
        )
        refreshed = spreads.replaced(weeks, rescored.unionByName(unchanged))
        refreshed.commit(features_version=features.version, model_version=model_version)
    return game_ids

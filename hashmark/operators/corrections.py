"""Play versioning. A correction is a row with the same `play_id` and a later `received_at`."""

from functools import partial

from pyspark.sql import DataFrame

from hashmark.functions.quoting import identifier
from hashmark.operators.frames import aggregate, with_columns, require_columns
from hashmark.operators.prefilter import (
    UniqueRowWriter,
    prefilter_by_keys,
    reduce_duplicates,
)
from hashmark.schemas import PLAY_VERSION_KEY, TEAM_GAME_KEY


def _aggregate_latest_version(plays: DataFrame, **also: str) -> DataFrame:
    latest_exprs = {
        name: f"max_by({identifier(name)}, received_at)" for name in plays.columns
    }
    del latest_exprs["play_id"]
    return aggregate(plays, ["play_id"], **(latest_exprs | also))


def get_current_plays(plays: DataFrame) -> DataFrame:
    """Deduplicate plays, keeping the latest row of each. Only duplicates are shuffled, once."""
    require_columns(plays, PLAY_VERSION_KEY)
    return reduce_duplicates(plays, ["play_id"], _aggregate_latest_version)


def merge_versions(
    plays: DataFrame, write_unique: UniqueRowWriter | None = None
) -> DataFrame:
    """Deduplicate like `get_current_plays`, keeping each play's earliest `first_received_at`.

    The merge is idempotent and accepts its own output, so batches can be merged in any order.
    If given, `write_unique` handles the plays that need no merging, as in `reduce_duplicates`.
    """
    reducer = partial(
        _aggregate_latest_version, first_received_at="min(first_received_at)"
    )
    return reduce_duplicates(plays, ["play_id"], reducer, write_unique)


def get_changed_plays(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the plays that `incoming` inserts or updates, with their old and new team-game keys.

    The keys are returned as the structs `old_place` and `new_place`.
    """
    candidates = with_columns(
        prefilter_by_keys(existing, ["play_id"], incoming), stored_at="received_at"
    )
    key_struct = f"struct({', '.join(TEAM_GAME_KEY)})"
    changes = aggregate(
        candidates.unionByName(incoming, allowMissingColumns=True),
        ["play_id"],
        old_place=f"max_by({key_struct}, stored_at)",
        new_place=f"max_by({key_struct}, received_at)",
        is_same="max(stored_at) <=> max(received_at)",
    )
    return changes.filter("NOT is_same").drop("is_same")

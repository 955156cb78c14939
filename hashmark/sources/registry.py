"""File-based registry of points models.

A registry directory contains shared registered_models and model_trees tables, one subdirectory
with both tables per version, or a mix of the two. New versions are written atomically to their own
subdirectory, where known teams are stored in the model metadata and in a model_teams lookup table.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hashmark.errors import SizeLimitError
from hashmark.ml.model import PointsModel
from hashmark.ml.trees import LEAF, NODE_DTYPE, Ensemble
from hashmark.operators.encoding import Teams
from hashmark.schemas import TABLE_SCHEMAS
from hashmark.sources import storage
from hashmark.sources.storage import load_table, table_path
from hashmark.workspace import collect_bounded, map_concurrently, create_small_df

# Trees are sent to every scoring task, so their size is checked before loading.
MAX_VERSIONS = 1_000
MAX_NODES = 5_000_000
MAX_TEAMS = 5_000_000


class ModelRegistry:
    """Loads and registers the model versions stored in one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def expected_features(self) -> dict[str, list[str] | None]:
        """Map each version to its ordered feature names, or None if they were not recorded."""
        metadata_df = self._table(self._folders(), "registered_models", None)
        features_df = metadata_df.select("model_version", "features")
        return dict(collect_bounded(features_df, MAX_VERSIONS, "model versions"))

    def versions(self) -> list[str]:
        """Return all versions in lexicographic order."""
        return sorted(self.expected_features())

    def load(self, version: str) -> PointsModel:
        """Load one model version. Raises `LookupError` if it does not exist."""
        models = self.load_all([version])
        if not models:
            raise LookupError(
                f"There is no model version {version!r} in {self.folder}."
            )
        return models[version]

    def load_all(self, versions: Sequence[str] | None = None) -> dict[str, PointsModel]:
        """Load the models in `versions` (all by default), keyed by version."""
        folders, models = self._folders(versions), {}
        self._check_size(folders, versions)
        for folder in folders:
            models.update(self._load_from(folder, versions))
        return dict(sorted(models.items()))

    def register(
        self, model: PointsModel, reserved_versions: Iterable[str] = ()
    ) -> str:
        """Save a model and return its version, one above the highest existing or reserved one."""
        used_names = [
            *self.versions(),
            *storage.list_directory(self.spark, self.folder),
            *reserved_versions,
        ]
        version_numbers = [
            int(name) for name in used_names if name.isascii() and name.isdigit()
        ]
        version = str(max(version_numbers, default=0) + 1)
        tables = self._as_tables(model, version)
        with storage.atomic_folder(
            self.spark, f"{self.folder}/{version}"
        ) as staging_dir:
            map_concurrently(
                self.spark,
                lambda name: tables[name].write.parquet(table_path(staging_dir, name)),
                tables,
            )
        return version

    def _folders(self, versions: Sequence[str] | None = None) -> list[str]:
        names = storage.list_directory(self.spark, self.folder)
        version_names = [
            name
            for name in names
            if name.isdigit() and (versions is None or name in versions)
        ]
        version_dirs = (f"{self.folder}/{name}" for name in version_names)
        shared_dirs = [self.folder] if "registered_models.parquet" in names else []
        return shared_dirs + [
            folder
            for folder in version_dirs
            if storage.is_committed(self.spark, folder)
        ]

    def _table(
        self, folders: Sequence[str], name: str, versions: Sequence[str] | None
    ) -> DataFrame:
        paths = (table_path(folder, name) for folder in folders)
        df = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(*paths)
        return (
            df
            if versions is None
            else df.filter(col("model_version").isin(list(versions)))
        )

    def _check_size(
        self, folders: Sequence[str], versions: Sequence[str] | None
    ) -> None:
        """Raise `SizeLimitError` if the selected models, summed across folders, exceed a limit."""
        limits = {"versions": MAX_VERSIONS, "teams": MAX_TEAMS, "nodes": MAX_NODES}
        metadata_df = self._table(folders, "registered_models", versions)
        model_counts_df = metadata_df.selectExpr("1", "size(teams)", "0")
        node_counts_df = self._table(folders, "model_trees", versions).selectExpr(
            "0", "0", "size(nodes)"
        )
        totals = (
            model_counts_df.union(node_counts_df).toDF(*limits).groupBy().sum().first()
        )
        for (name, limit), total in zip(limits.items(), totals):
            if (total or 0) > limit:
                raise SizeLimitError(
                    f"The models have {total} {name}; load {limit} at most."
                )

    def _load_from(
        self, folder: str, versions: Sequence[str] | None
    ) -> dict[str, PointsModel]:
        metadata_rows = self._table([folder], "registered_models", versions).collect()
        trees = (
            self._table([folder], "model_trees", versions).toArrow().sort_by("tree_no")
        )
        models = {}
        for metadata in metadata_rows:
            model_trees = trees.filter(
                pc.equal(trees["model_version"], metadata.model_version)
            )
            models[metadata.model_version] = PointsModel(
                _ensemble_from_arrow(
                    metadata.base_score, model_trees["nodes"].combine_chunks()
                ),
                {bound.feature: (bound.low, bound.high) for bound in metadata.bounds},
                self._teams(folder, metadata),
                metadata.features,
            )
        return models

    def _teams(self, folder: str, metadata: Row) -> Teams:
        if storage.exists(self.spark, table_path(folder, "model_teams")):
            return load_table(self.spark, folder, "model_teams")
        return metadata.teams

    def _as_tables(self, model: PointsModel, version: str) -> dict[str, DataFrame]:
        ensemble = model.ensemble
        has_lookup = isinstance(model.teams, DataFrame)
        bounds = [(name, *limits) for name, limits in model.bounds.items()]
        features = list(model.features or ensemble.inputs)
        metadata = (
            version,
            ensemble.base_score,
            features,
            bounds,
            _team_list(model.teams),
        )
        tree_ids = range(1, len(ensemble.trees) + 1)
        schema = StructType.fromDDL(TABLE_SCHEMAS["model_trees"])
        trees = pa.table(
            [
                list(tree_ids),
                [version] * len(tree_ids),
                list(tree_ids),
                _trees_to_arrow(ensemble),
            ],
            schema.names,
        )
        return {
            "registered_models": create_small_df(
                self.spark, [metadata], TABLE_SCHEMAS["registered_models"]
            ),
            "model_trees": self.spark.createDataFrame(trees, schema).coalesce(1),
            **({"model_teams": model.teams} if has_lookup else {}),
        }


def _team_list(teams: Teams) -> list[str]:
    if not isinstance(teams, DataFrame):
        return list(teams)
    team_rows = collect_bounded(
        teams.select("posteam_id", "posteam"), MAX_TEAMS, "teams"
    )
    return [team for _, team in sorted(team_rows)]


def _ensemble_from_arrow(base_score: float, trees: pa.ListArray) -> Ensemble:
    """Deserialize an ensemble from Arrow, using the trees' split features as its inputs."""
    arrow_nodes = trees.flatten()
    features = arrow_nodes.field("feature").dictionary_encode()
    nodes = np.zeros(len(arrow_nodes), NODE_DTYPE)
    nodes["feature"] = features.indices.fill_null(LEAF)
    for name in NODE_DTYPE.names[1:]:
        nodes[name] = arrow_nodes.field(name).fill_null(0)
    end_offsets = np.cumsum(trees.value_lengths().to_numpy())
    inputs = tuple(features.dictionary.to_pylist())
    return Ensemble(inputs, base_score, tuple(np.split(nodes, end_offsets)[:-1]))


def _trees_to_arrow(ensemble: Ensemble) -> pa.ListArray:
    """Serialize trees to Arrow node lists. Leaves set only `leaf`; splits set all other fields."""
    nodes = np.concatenate([np.empty(0, NODE_DTYPE), *ensemble.trees])
    is_leaf = nodes["feature"] == LEAF
    fields = {
        name: pa.array(nodes[name].copy(), mask=~is_leaf if name == "leaf" else is_leaf)
        for name in NODE_DTYPE.names
    }
    fields["feature"] = pa.array(ensemble.inputs, "string").take(fields["feature"])
    offsets = np.cumsum([0, *map(len, ensemble.trees)], dtype="int32")
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields.values(), fields)
    )

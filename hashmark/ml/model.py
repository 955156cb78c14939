"""The points model and batch scoring.

Inputs are preprocessed with Spark expressions. Trees are evaluated on Arrow batches inside tasks,
because thousands of nested conditions exceed Spark's codegen limits. Scoring needs no shuffle.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, posexplode

from hashmark.functions.quoting import string_array_literal
from hashmark.ml.preparation import Preparation, input_expressions
from hashmark.ml.trees import Ensemble
from hashmark.operators.encoding import ROOF_PREFIX, UNSEEN_TEAM_ID, Teams, with_team_id
from hashmark.operators.frames import aggregate, with_columns
from hashmark.operators.ordering import over
from hashmark.operators.winsor import Bounds
from hashmark.schemas import TARGET
from hashmark.workspace import create_small_df


def _pack_inputs(expressions: Iterable[str]) -> Column:
    """Pack SQL expressions into a struct of doubles, which tasks receive in columnar form."""
    fields = [f"double({sql}) AS _{index}" for index, sql in enumerate(expressions)]
    return expr(f"struct({', '.join(fields or ['0D'])})")


def _unpack_inputs(inputs: pa.StructArray) -> list[np.ndarray]:
    return [field.to_numpy(zero_copy_only=False) for field in inputs.flatten()]


def predict_ensembles(scorers: Sequence[tuple[Ensemble, Mapping[str, str]]]) -> Column:
    """Return an array column with one prediction per (ensemble, input SQL by name) pair.

    Inputs shared by several ensembles are computed and passed to the UDF only once.
    """
    index_by_expr: dict[str, int] = {}
    layouts = [
        (
            ensemble,
            [
                index_by_expr.setdefault(inputs[name], len(index_by_expr))
                for name in ensemble.inputs
            ],
        )
        for ensemble, inputs in scorers
    ]

    @arrow_udf("array<double>")
    def predict(batch: pa.Array) -> pa.Array:
        columns = _unpack_inputs(batch)
        predictions = np.empty((len(batch), len(layouts)))
        for model_index, (ensemble, input_indices) in enumerate(layouts):
            predictions[:, model_index] = ensemble.predict(
                [columns[i] for i in input_indices], len(batch)
            )
        offsets = np.arange(len(batch) + 1, dtype="int32") * len(layouts)
        return pa.ListArray.from_arrays(offsets, predictions.ravel())

    return predict(_pack_inputs(index_by_expr))


@dataclass(frozen=True, eq=False)
class PointsModel:
    """Predicts a team's points in a game from its raw, stored feature row.

    `features` lists all training inputs, if known; the trees may use only a subset.
    """

    ensemble: Ensemble
    bounds: Bounds
    teams: Teams
    features: Sequence[str] | None = None

    @classmethod
    def of(cls, ensemble: Ensemble, preparation: Preparation) -> "PointsModel":
        """Build a model from an ensemble and the preprocessing it was trained with."""
        return cls(ensemble, preparation.bounds, preparation.teams, preparation.inputs)

    def mark_unseen(self, df: DataFrame) -> DataFrame:
        """Add `unseen_team` and `unseen_roof` flags for categories not seen during training."""
        roof_features = [
            name for name in self.features or () if name.startswith(ROOF_PREFIX)
        ]
        roof_expr = "roof_type" if "roof_type" in df.columns else "NULL"
        return with_columns(
            with_team_id(df, self.teams, "_team"),
            unseen_team=f"_team = {UNSEEN_TEAM_ID}",
            unseen_roof=f"array_contains({string_array_literal(roof_features)}, '{ROOF_PREFIX}' || {roof_expr}) IS FALSE",
        ).drop("_team")

    def inputs(self, df: DataFrame, team_id_column: str) -> dict[str, str]:
        """Return the SQL for each input. `team_id_column` must hold this model's team IDs."""
        return input_expressions(df, self.ensemble.inputs, self.bounds, team_id_column)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `predicted_points`, which is never null and does not depend on any score column."""
        return score_models(df, [self]).drop("model_no")


def unseen_category_report(flagged_df: DataFrame) -> DataFrame:
    """Count rows (`n_rows`) per unseen team and roof type in the output of `mark_unseen`."""
    roof_expr = "roof_type" if "roof_type" in flagged_df.columns else "string(NULL)"
    categories = flagged_df.selectExpr(
        f"""stack(2, 'posteam', posteam, unseen_team, 'roof_type', {roof_expr}, unseen_roof)
            AS (column_name, category, is_unseen)"""
    )
    return aggregate(
        categories.filter("is_unseen"), ["column_name", "category"], n_rows="count(*)"
    )


def score_models(df: DataFrame, models: Iterable[PointsModel]) -> DataFrame:
    """Return one row per input row and zero-based `model_no`, with `predicted_points`."""
    encoded_df = df.drop("predicted_points")
    team_id_columns = {}
    scorers = []
    for model in models:
        # Reuse one lookup for models that share the same team index.
        if id(model.teams) not in team_id_columns:
            team_id_columns[id(model.teams)] = f"_team{len(team_id_columns)}"
            encoded_df = with_team_id(
                encoded_df, model.teams, team_id_columns[id(model.teams)]
            )
        scorers.append(
            (model.ensemble, model.inputs(df, team_id_columns[id(model.teams)]))
        )
    predictions = posexplode(predict_ensembles(scorers)).alias(
        "model_no", "predicted_points"
    )
    return encoded_df.select("*", predictions).drop(*team_id_columns.values())


def score_versions(df: DataFrame, models: Mapping[str, PointsModel]) -> DataFrame:
    """Return one row per input row and `model_version`, with `predicted_points`."""
    scored = score_models(df, models.values())
    return with_columns(
        scored, model_version=f"{string_array_literal(models)}[model_no]"
    ).drop("model_no")


def error_curve(df: DataFrame, model: PointsModel) -> DataFrame:
    """Compute MAE and RMSE using only the first `n_trees` trees, for every tree count.

    Each task accumulates per-tree error sums, which avoids exploding the rows by tree.
    """
    ensemble = model.ensemble
    tree_count = len(model.ensemble.trees)
    schema = "n_trees int, n bigint, absolute double, squared double"

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(tree_count, "int64")
        absolute = np.zeros(tree_count)
        squared = np.zeros(tree_count)
        for batch in batches:
            n += len(batch)
            errors = ensemble.base_score - batch["actual"].to_numpy()
            for tree_index, leaf_values in enumerate(
                ensemble.leaves(_unpack_inputs(batch["inputs"]))
            ):
                errors += leaf_values
                absolute[tree_index] += np.abs(errors).sum()
                squared[tree_index] += errors @ errors
        n_trees = np.arange(1, tree_count + 1, dtype="int32")
        yield pa.record_batch(
            dict(n_trees=n_trees, n=n, absolute=absolute, squared=squared)
        )

    labelled_df = with_team_id(df.dropna(subset=[TARGET]), model.teams, "_team").select(
        _pack_inputs(model.inputs(df, "_team").values()).alias("inputs"),
        expr(f"double({TARGET}) AS actual"),
    )
    zero_totals = create_small_df(
        df.sparkSession, [(n + 1, 0, 0.0, 0.0) for n in range(tree_count)], schema
    )
    return aggregate(
        labelled_df.mapInArrow(sum_errors, schema).unionByName(zero_totals),
        ["n_trees"],
        n_rows="sum(n)",
        mae="try_divide(sum(absolute), sum(n))",
        rmse="sqrt(try_divide(sum(squared), sum(n)))",
    )


def split_importances(trees: DataFrame) -> DataFrame:
    """Rank the features of stored trees by the mean gain of their splits, per model version."""
    splits = trees.selectExpr("model_version", "inline(nodes)").filter(
        "feature IS NOT NULL"
    )
    gains = aggregate(
        splits,
        ["model_version", "feature"],
        n_splits="count(*)",
        total_gain="sum(gain)",
        importance="avg(gain)",
    )
    rank_expr = f"row_number() {over(['model_version'], ['importance DESC', 'feature'])} AS rank_no"
    return gains.selectExpr("*", rank_expr)

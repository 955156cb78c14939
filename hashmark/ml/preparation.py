"""Preprocess feature rows into model inputs. Shared by training and scoring."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hashmark.errors import SchemaError
from hashmark.functions.games import home_indicator
from hashmark.functions.numbers import clip_to_bounds
from hashmark.functions.quoting import identifier
from hashmark.operators import encoding, winsor
from hashmark.operators.encoding import IS_TURF, ROOF_PREFIX, has_roof
from hashmark.operators.frames import numeric_columns, require_columns
from hashmark.operators.winsor import CLIPPED_COLUMNS, LOWER, UPPER, Bounds
from hashmark.schemas import SCORE_COLUMNS, TARGET, TEAM_GAME_KEY
from hashmark.workspace import run_concurrently, stage

logger = logging.getLogger(__name__)

_EXCLUDED_INPUT_COLUMNS = {
    *TEAM_GAME_KEY,
    *SCORE_COLUMNS,
    TARGET,
    "is_home",
    "posteam_id",
}


def numeric_inputs(df: DataFrame) -> list[str]:
    """Return the numeric and boolean columns used directly as inputs, excluding keys and scores."""
    numeric_cols = numeric_columns(df, with_booleans=True)
    return [name for name in numeric_cols if name not in _EXCLUDED_INPUT_COLUMNS]


def input_expressions(
    df: DataFrame,
    input_names: Iterable[str],
    bounds: Bounds,
    team_id_column: str = "posteam_id",
) -> dict[str, str]:
    """Build a SQL expression per input. Missing values are null; unknown inputs default to 0."""
    columns = df.columns
    numeric_cols = numeric_inputs(df)

    def build_expression(name: str) -> str:
        if name == "posteam_id":
            return team_id_column
        if name == "is_home":
            return home_indicator(columns)
        if name == "is_turf" and "surface" in columns:
            return IS_TURF
        if name.startswith(ROOF_PREFIX) and "roof_type" in columns:
            return has_roof(name.removeprefix(ROOF_PREFIX))
        if name in numeric_cols:
            return clip_to_bounds(identifier(name), bounds.get(name))
        logger.warning("The rows do not provide the input %s; it is taken as 0", name)
        return "0"

    return {name: f"double({build_expression(name)})" for name in input_names}


@dataclass(frozen=True)
class ClippingConfig:
    """The columns to clip and the training set quantiles to use as bounds."""

    columns: Sequence[str] = CLIPPED_COLUMNS
    lower: float = LOWER
    upper: float = UPPER

    def __post_init__(self) -> None:
        winsor.validate_quantiles(self.lower, self.upper)


DEFAULT_CLIPPING = ClippingConfig()


@dataclass(frozen=True)
class Preparation:
    """Preprocessing state fitted on the training set before boosting: bounds and categories.

    `dropped` lists the columns that are not used directly as inputs.
    """

    inputs: tuple[str, ...]
    bounds: Bounds
    teams: DataFrame
    roofs: Sequence[str]
    dropped: Sequence[str]

    @classmethod
    def fit(
        cls, train_df: DataFrame, clipping: ClippingConfig = DEFAULT_CLIPPING
    ) -> "Preparation":
        """Fit on the training set. The target column is required but may contain nulls."""
        require_columns(train_df, [*TEAM_GAME_KEY, TARGET])
        numeric_cols = numeric_inputs(train_df)
        if not numeric_cols:
            raise SchemaError("The rows have no numeric column to use as an input.")
        bounds, teams, roofs = run_concurrently(
            train_df.sparkSession,
            lambda: winsor.collect_bounds(
                winsor.exact_bounds(
                    train_df, clipping.columns, clipping.lower, clipping.upper
                )
            ),
            lambda: stage(encoding.fit_team_index(train_df)),
            lambda: encoding.fit_roof_types(train_df),
        )
        flags = ["is_home", "is_turf"] if "surface" in train_df.columns else ["is_home"]
        input_names = [
            *numeric_cols,
            *flags,
            "posteam_id",
            *(ROOF_PREFIX + roof for roof in roofs),
        ]
        dropped = [name for name in train_df.columns if name not in input_names]
        return cls(tuple(dict.fromkeys(input_names)), bounds, teams, roofs, dropped)

    def apply(self, df: DataFrame) -> DataFrame:
        """Winsorize and encode the input columns, with roof types as a single `roof_flags` array."""
        measures = [name for name in numeric_inputs(df) if name != "season_year"]
        winsorized = winsor.winsorize(df, measures, self.bounds)
        return encoding.encode_categoricals(winsorized, self.teams, self.roofs)

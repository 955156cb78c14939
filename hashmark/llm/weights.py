"""Compute sizes and resolve weights for corpus sources."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle, islice

from pyspark.sql import DataFrame

from hashmark.operators.frames import aggregate
from hashmark.workspace import collect_bounded

SOURCE = "string(source) AS source"

# A mapping of source name to weight, or a sequence of weights cycled over the sources in order.
Weights = Mapping[str | None, float] | Sequence[float]


def get_source_sizes(
    df: DataFrame, size_column: str, max_sources: int
) -> dict[str | None, int]:
    """Sum `size_column` per source, with sources in code-point order and null last."""
    totals = aggregate(df, ["source"], total=f"sum({size_column})")
    sizes = dict(collect_bounded(totals, max_sources, "sources"))
    return {
        name: sizes[name]
        for name in sorted(sizes, key=lambda name: (name is None, name))
    }


def resolve_weights(sources: Sequence[str | None], weights: Weights) -> list[Fraction]:
    """Return one weight per source. Sources missing from a mapping default to 0."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(
        math.isfinite(weight) and weight >= 0 for weight in values
    ):
        raise ValueError(
            "Give at least one weight, and none that is negative or not finite."
        )
    if isinstance(weights, Mapping):
        return [Fraction(weights.get(source, 0)) for source in sources]
    return [Fraction(weight) for weight in islice(cycle(values), len(sources))]

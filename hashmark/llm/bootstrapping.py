"""Bootstrap personal identifiers from the shapes and context words of known ones.

A pattern is the one or two words before a mention, the two words after it, or its shape, such as
aa-99999. Patterns and the distinct values they match form a bipartite graph. In each round, a
pattern's confidence is the smoothed mean score of its values. Values matched by accepted patterns
are then scored, which can push more patterns over the thresholds in the next round.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from hashmark.llm.texts import with_columns_evaluated_once
from hashmark.operators.frames import aggregate, with_columns
from hashmark.operators.joins import join_lookup
from hashmark.operators.prefilter import Sieve
from hashmark.workspace import Stage

_PHRASE_KEY = ["first", "second"]
_PATTERN_KEY = ["side", *_PHRASE_KEY]
# When letters and digits alternate, as in a random key, their positions carry no information.
_VALUE_SHAPE = """if(value RLIKE '[0-9][A-Za-z]++[0-9]', regexp_replace(value, '[A-Za-z0-9]', 'x'),
    regexp_replace(regexp_replace(value, '[A-Za-z]', 'a'), '[0-9]', '9'))"""


@dataclass(frozen=True)
class PatternThresholds:
    """Thresholds for accepting a pattern during bootstrapping.

    Attributes:
        min_support: Minimum number of distinct personal values the pattern must match.
        min_confidence: Minimum pattern confidence.
        min_density: Minimum fraction of the phrase's corpus occurrences that are adjacent to a
            mention. This excludes generic phrases such as "of the". Shapes have no density
            check, so digit-only shapes are never accepted.
        damping: Maximum score of a discovered value. Seeds score 1.
        max_rounds: Maximum number of score propagation rounds.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    min_density: float = 0.1
    damping: float = 0.95
    max_rounds: int = 4


DEFAULT_PATTERN_THRESHOLDS = PatternThresholds()


def context_words(text_expr: str) -> str:
    """Return a SQL expression that extracts the lowercased runs of letters from `text_expr`."""
    return rf"regexp_extract_all(lower({text_expr}), '\\p{{L}}+', 0)"


def _count_phrases(
    texts: DataFrame, phrases: DataFrame, materialize: Stage
) -> DataFrame:
    """Count corpus occurrences of `phrases`, filtering out nearly all others before the shuffle."""
    bigrams = with_columns_evaluated_once(
        texts, words=context_words("text")
    ).selectExpr(
        "inline(arrays_zip(array_prepend(words, NULL), words)) AS (previous, second)"
    )
    occurrences = bigrams.selectExpr("explode(array('', previous)) AS first", "second")
    candidates = Sieve.of(phrases, _PHRASE_KEY, keep=materialize).caught(occurrences)
    return aggregate(candidates, _PHRASE_KEY, n_occurrences="count(*)")


def _build_pattern_graph(
    texts: DataFrame,
    mentions: DataFrame,
    thresholds: PatternThresholds,
    materialize: Stage,
) -> DataFrame:
    """Build the edges between each eligible `pattern` and the values it matches."""
    patterns_expr = f"""stack(3, 'before', '', get(before, 0), 'before', get(before, 1), get(before, 0),
        'after', get(after, 0), get(after, 1)) AS ({", ".join(_PATTERN_KEY)})"""
    occurrences = mentions.selectExpr("value", "is_seed", patterns_expr).dropna(
        subset=_PHRASE_KEY
    )
    edges = materialize(
        aggregate(
            occurrences, [*_PATTERN_KEY, "value"], is_seed="max(is_seed)", n="count(*)"
        )
    )
    pattern_counts = aggregate(
        edges, _PATTERN_KEY, n_values="count(*)", n_mentions="sum(n)"
    )
    eligible = materialize(
        pattern_counts.filter(f"n_values >= {thresholds.min_support}")
    )
    if not eligible.isEmpty():
        with_counts = eligible.join(
            _count_phrases(texts, eligible, materialize), _PHRASE_KEY
        )
        eligible = materialize(
            with_counts.filter(
                f"n_mentions >= {thresholds.min_density} * n_occurrences"
            )
        )
    context_edges = join_lookup(
        edges, eligible.select(*_PATTERN_KEY), _PATTERN_KEY, ["value"]
    )
    pattern_key_expr = f"concat_ws(' ', {', '.join(_PATTERN_KEY)}) AS pattern"
    shape_edges = mentions.filter(
        "is_seed IS NULL AND value RLIKE '[^0-9]'"
    ).selectExpr(f"concat('shape ', {_VALUE_SHAPE})", "value", "is_seed")
    return materialize(
        context_edges.selectExpr(pattern_key_expr, "value", "is_seed").union(
            shape_edges.distinct()
        )
    )


def discover_personal_values(
    texts: DataFrame,
    mentions: DataFrame,
    known_values: DataFrame,
    thresholds: PatternThresholds,
    materialize: Stage,
) -> DataFrame:
    """Return each `value` in `known_values` or matched by an accepted pattern, with its `score`.

    Each mention has a `value`, the nearest words `before` and `after` it, and `is_seed`: true for
    a seed, false for a value known not to be personal, and null for a candidate.
    """
    edges = _build_pattern_graph(texts, mentions, thresholds, materialize)
    value_scores = materialize(
        known_values.selectExpr("value", "1D AS score").dropna().distinct()
    )
    n_values = value_scores.count()
    for _ in range(0 if edges.isEmpty() else thresholds.max_rounds):
        scored_edges = with_columns(
            join_lookup(edges, value_scores, ["value"], ["pattern"], "left"),
            score="coalesce(double(is_seed), score, 0D)",
        )
        accepted_patterns = aggregate(
            scored_edges,
            ["pattern"],
            support="count_if(score > 0)",
            confidence="sum(score) / (count(*) + 1)",
        ).filter(
            f"support >= {thresholds.min_support} AND confidence >= {thresholds.min_confidence}"
        )
        matches = join_lookup(
            edges.filter("is_seed IS NULL"),
            materialize(accepted_patterns),
            ["pattern"],
            ["value"],
        )
        noisy_or_expr = f"{thresholds.damping} * (1 - exp(sum(log1p(-confidence))))"
        new_scores = aggregate(matches, ["value"], score=noisy_or_expr)
        value_scores = materialize(
            aggregate(
                value_scores.unionByName(new_scores), ["value"], score="max(score)"
            )
        )
        n_previous = n_values
        n_values = value_scores.count()
        if n_values == n_previous:
            break
    return value_scores

"""Classify URLs with rules, falling back to logistic regression on character n-grams."""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from hashmark.functions.quoting import identifier
from hashmark.llm.texts import with_columns_evaluated_once, collection_literal
from hashmark.operators.frames import aggregate, with_columns, require_columns
from hashmark.operators.joins import join_lookup
from hashmark.workspace import (
    collect_bounded,
    create_literal_df,
    stage,
    temporary_tables,
)

ALLOW, BLOCK = "allow", "block"
GRAM_LENGTHS = (3, 4, 5)
N_BUCKETS = 1 << 14
MAX_EXAMPLES = 20_000
# Maximum number of labels in a domain name.
MAX_LABELS = 127

_URL = "coalesce(string(url), '')"
_HOST = f"""translate(regexp_extract({_URL}, '://([^/?#]*)', 1),
    '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host"""
_PATH = f"regexp_extract({_URL}, '://[^/?#]*([^?#]*)', 1) AS path"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths prefixed by `path`."""

    verdict: str
    host: str
    path: str


def _with_features(df: DataFrame, n_buckets: int) -> DataFrame:
    """Add (bucket, value) `features`. Host and path are each L2-normalized; bucket 0 is the bias."""

    def hash_ngrams(column: str) -> str:
        ngrams = (
            f"regexp_extract_all(concat('^', {column}, '$'), '(?s)(?=(.{{{length}}})).', 1)"
            for length in GRAM_LENGTHS
        )
        bucket_expr = f"1 + int(pmod(xxhash64('{column}', gram), {n_buckets - 1}))"
        return f"array_distinct(transform(concat({', '.join(ngrams)}), gram -> {bucket_expr}))"

    def normalize(buckets: str) -> str:
        return f"transform({buckets}, b -> struct(b AS bucket, 1 / sqrt(size({buckets})) AS value))"

    hashed = with_columns_evaluated_once(
        df, of_host=hash_ngrams("host"), of_path=hash_ngrams("path")
    )
    feature_exprs = map(normalize, ("array(0)", "of_host", "of_path"))
    return with_columns_evaluated_once(
        hashed, features=f"concat({', '.join(feature_exprs)})"
    )


def _block_probability(weights: Sequence[float]) -> str:
    weights_literal = collection_literal(
        [round(weight, 6) or 0 for weight in weights], "array<double>"
    )
    margin = f"aggregate(features, 0D, (sum, f) -> sum + f.value * {weights_literal}[f.bucket])"
    return f"1 / (1 + exp(-{margin}))"


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram hash bucket."""

    weights: Sequence[float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        n_buckets: int = N_BUCKETS,
        penalty: float = 1e-3,
        max_steps: int = 40,
        tolerance: float = 2e-3,
        max_examples: int = MAX_EXAMPLES,
    ) -> "UrlModel":
        """Fit the model on the `url` and `blocked` columns with balanced class weights.

        Runs gradient descent with the Barzilai-Borwein step size, one aggregation per step, until
        the gradient norm is below `tolerance`. Inputs with more than `max_examples` distinct rows
        are sampled down to that size by hash. Unlabelled rows are ignored; with no labelled rows,
        the model predicts a probability of 0.5 for every URL.
        """
        require_columns(train_df, ["url", "blocked"])
        if penalty <= 0 or n_buckets < 2:
            raise ValueError(
                "The penalty must be positive, and there must be two buckets or more."
            )
        label_expr = "int(boolean(blocked)) AS label"
        distinct_df = train_df.selectExpr(_HOST, _PATH, label_expr).dropna().distinct()
        sample = distinct_df.orderBy(
            xxhash64(*distinct_df.columns), *distinct_df.columns
        ).limit(max_examples)
        with temporary_tables(train_df.sparkSession) as materialize:
            examples = materialize(
                _with_features(sample, n_buckets).select("label", "features")
            )
            # The sample is bounded, so each step can run as a single task without a shuffle.
            examples = examples.coalesce(1)
            class_counts = dict(aggregate(examples, ["label"], n="count(*)").collect())
            class_weight = f"0.5D / if(label = 1, {class_counts.get(1, 1)}, {class_counts.get(0, 1)})"

            def compute_gradient(weights: list[float]) -> list[float]:
                errors = with_columns_evaluated_once(
                    examples,
                    error=f"({_block_probability(weights)} - label) * {class_weight}",
                )
                terms = errors.selectExpr("error", "inline(features)")
                sums = dict(
                    aggregate(terms, ["bucket"], total="sum(error * value)").collect()
                )
                return [
                    sums.get(bucket, 0) + penalty * w
                    for bucket, w in enumerate(weights)
                ]

            weights, step_size = [0.0] * n_buckets, 1.0
            gradient = compute_gradient(weights)
            for _ in range(max_steps):
                if (gradient_norm := math.hypot(*gradient)) < tolerance:
                    break
                weights = [w - step_size * g for w, g in zip(weights, gradient)]
                prev_gradient, gradient = gradient, compute_gradient(weights)
                gradient_delta = [
                    old - new for old, new in zip(prev_gradient, gradient)
                ]
                curvature = math.hypot(*gradient_delta) / (step_size * gradient_norm)
                step_size = 1 / max(curvature, penalty)
        return cls(weights)


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching `rule` and its verdict as `ruled`; both are null if no rule matches.

    Runs one lookup join per distinct label count among the rule hosts.
    """
    require_columns(rules, UrlRule._fields)
    # Struct ordering defines precedence: the greatest struct wins, and 'block' sorts after 'allow'.
    rule_struct = """struct(length(host) + length(path) AS length, length(host) AS host_length,
        verdict AS ruled, path AS prefix, concat(host, path) AS rule)"""
    cleaned_rules = with_columns(
        rules.dropna(subset="host"), path="coalesce(string(path), '')"
    )
    is_valid = f"every((verdict IN ('{ALLOW}', '{BLOCK}')) IS TRUE)"
    rules_by_host = stage(
        aggregate(
            cleaned_rules,
            ["host"],
            rules=f"collect_set({rule_struct})",
            is_known=is_valid,
        )
    )
    label_counts = with_columns(rules_by_host, n_labels="size(split(host, '[.]'))")
    depths = aggregate(label_counts, ["n_labels"], is_known="every(is_known)")
    lookup = rules_by_host.selectExpr("host AS domain", "rules")
    best_match_expr = (
        "greatest(best, array_max(filter(rules, r -> startswith(path, r.prefix))))"
    )
    urls = urls.withColumn(
        "best", lit(None).cast(lookup.schema["rules"].dataType.elementType)
    )
    for depth in collect_bounded(
        depths, MAX_LABELS, "numbers of labels in the rules' hosts"
    ):
        if not depth.is_known:
            raise ValueError(f"A rule's verdict must be '{ALLOW}' or '{BLOCK}'.")
        keyed_urls = with_columns(
            urls, domain=f"substring_index(host, '.', -{depth.n_labels})"
        )
        joined = join_lookup(
            keyed_urls, lookup, ["domain"], ["key", "host", "path"], "left"
        )
        urls = with_columns(joined, best=best_match_expr).drop("domain", "rules")
    return urls.selectExpr("key", "host", "path", "inline(array(best))")


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] | DataFrame = (),
    threshold: float = 0.5,
    key: str = "page_id",
) -> DataFrame:
    """Return each row's `key`, `host`, `path`, matching `rule`, `verdict` and model `block_score`.

    The longest matching rule takes precedence; ties go to the longer host, then to block. If no
    rule matches, a score above `threshold` blocks the URL. ASCII letters in the host are lowercased.
    A null URL or one without `://` has an empty host and path, and long URLs are not truncated.
    Rows with null or duplicate keys are classified individually, other columns are ignored, and
    empty input produces empty output.

    `rules` may be a DataFrame with the fields of `UrlRule`, such as a list of millions of hosts. A
    null host matches nothing and a null path matches every path. The URLs are shuffled only if the
    rules are too large to broadcast.
    """
    require_columns(pages, [key, "url"])
    if not isinstance(rules, DataFrame):
        rules = create_literal_df(
            pages.sparkSession, rules, "verdict string, host string, path string"
        )
    parsed_urls = pages.selectExpr(f"{identifier(key)} AS key", _HOST, _PATH)
    scored = with_columns_evaluated_once(
        _with_features(_with_matching_rule(parsed_urls, rules), len(model.weights)),
        block_score=_block_probability(model.weights),
    )
    model_verdict = f"if(block_score > {threshold!r}D, '{BLOCK}', '{ALLOW}')"
    return scored.selectExpr(
        *(f"key AS {identifier(key)}", "host", "path", "rule"),
        *(f"coalesce(ruled, {model_verdict}) AS verdict", "block_score"),
    )

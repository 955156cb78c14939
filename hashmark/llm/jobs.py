"""Job entry points, one per corpus operator. Each reads Parquet and fully overwrites its output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hashmark.llm import (
    chat,
    packing,
    personal_data,
    quality_rules,
    token_counts,
    url_filter,
)
from hashmark.llm.bootstrapping import DEFAULT_PATTERN_THRESHOLDS, PatternThresholds
from hashmark.llm.exact_dedup import ExactDuplicates
from hashmark.llm.jaccard_join import JaccardJoin
from hashmark.llm.mixing import SourceMixture
from hashmark.llm.quality_classifier import QualityModel, text_statistics
from hashmark.llm.quality_rules import DEFAULT_LIMITS, QualityThresholds
from hashmark.sources.datasets import read_dataset
from hashmark.sources.storage import publish
from hashmark.workspace import stage, temporary_workspace


def drop_low_quality(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    trusted_path: str | None = None,
    limits: QualityThresholds = DEFAULT_LIMITS,
) -> DataFrame:
    """Keep documents that match a language profile of the trusted corpus (default: the input)."""
    docs = read_dataset(spark, docs_path)
    with temporary_workspace(spark):
        profiles = quality_rules.fit_language_profiles(
            read_dataset(spark, trusted_path or docs_path)
        )
        return publish(
            quality_rules.drop_low_quality(docs, profiles, limits), output_path
        )


def score_quality(
    spark: SparkSession,
    docs_path: str,
    labels_path: str,
    output_path: str,
    label: str = "quality",
) -> DataFrame:
    """Train a classifier on the 0/1 `label` column at `labels_path` and score all documents."""
    labels = (
        read_dataset(spark, labels_path).select("doc_id", label).toDF("doc_id", "label")
    )
    with temporary_workspace(spark):
        features = stage(text_statistics(read_dataset(spark, docs_path)))
        return publish(QualityModel.fit(features, labels).score(features), output_path)


def drop_copies(spark: SparkSession, docs_path: str, output_path: str) -> DataFrame:
    """Remove exact duplicates, keeping the document with the largest id for each text."""
    with temporary_workspace(spark):
        return publish(
            ExactDuplicates(read_dataset(spark, docs_path)).distinct(), output_path
        )


def drop_near_copies(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    threshold: float = 0.8,
    width: int = 5,
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each group."""
    with temporary_workspace(spark):
        similarity_join = JaccardJoin(read_dataset(spark, docs_path), threshold, width)
        return publish(similarity_join.distinct(), output_path)


def redact_personal_data(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    trust: PatternThresholds = DEFAULT_PATTERN_THRESHOLDS,
    known_path: str | None = None,
) -> DataFrame:
    """Redact personal data (PII), replacing each occurrence with its entity type.

    The optional table at `known_path` provides additional seeds, such as customer numbers, in its
    `value` column.
    """
    known_values = read_dataset(spark, known_path) if known_path else None
    with temporary_workspace(spark):
        redacted = personal_data.redact(
            read_dataset(spark, docs_path), known_values, trust
        )
        return publish(redacted, output_path)


def filter_urls(
    spark: SparkSession,
    pages_path: str,
    labelled_path: str,
    output_path: str,
    rules_path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each page's URL with a model trained on labelled (`url`, `blocked`) rows.

    Optional rules have `verdict`, `host` and `path` columns. A matching rule overrides the model.
    """
    pages = read_dataset(spark, pages_path)
    rules = read_dataset(spark, rules_path) if rules_path else ()
    with temporary_workspace(spark):
        model = url_filter.UrlModel.fit(read_dataset(spark, labelled_path))
        return publish(
            url_filter.filter_urls(pages, model, rules, threshold), output_path
        )


def count_tokens(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    tokenizer_path: str,
    cache_path: str,
) -> DataFrame:
    """Count the tokens in each document, tokenizing only texts that are not already cached."""
    docs = read_dataset(spark, docs_path)
    with temporary_workspace(spark):
        return publish(
            token_counts.count_tokens(docs, tokenizer_path, cache_path), output_path
        )


def mix_sources(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    weights: Sequence[float],
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each source to match `weights`, given in source name order."""
    with temporary_workspace(spark):
        mixture = SourceMixture(read_dataset(spark, docs_path), weights, seed=seed)
        return publish(mixture.documents(), output_path)


def format_chats(spark: SparkSession, events_path: str, output_path: str) -> DataFrame:
    """Convert a chat event log into training texts with loss spans."""
    with temporary_workspace(spark):
        return publish(chat.format_chats(read_dataset(spark, events_path)), output_path)


def pack_sequences(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    tokenizer_path: str,
    weights: Sequence[float] | None = None,
    window: int = packing.WINDOW,
    granule: int = 1,
    end_id: int = 0,
) -> DataFrame:
    """Pack token ids into sequences that each mix the sources in proportion to their weights."""
    docs = read_dataset(spark, docs_path)
    with temporary_workspace(spark):
        segments = packing.pack(docs, tokenizer_path, weights, window, granule, end_id)
        return publish(packing.assemble_sequences(segments, window), output_path)


JOBS = (
    drop_low_quality,
    score_quality,
    drop_copies,
    drop_near_copies,
    redact_personal_data,
    filter_urls,
    count_tokens,
    mix_sources,
    format_chats,
    pack_sequences,
)

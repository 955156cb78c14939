"""Token counting with a content-addressed cache, so that no text is tokenized twice."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hashmark.llm.batches import slice_text_batches
from hashmark.llm.texts import select_id_and_text
from hashmark.llm.tokenizing import SharedTokenizer
from hashmark.operators.frames import aggregate, with_columns
from hashmark.operators.joins import join_lookup
from hashmark.operators.prefilter import bitmap_semi_join
from hashmark.sources.storage import append_files, list_directory
from hashmark.workspace import stage, temporary_tables

_CACHE_SCHEMA = "digest binary, n_tokens bigint"

# Document key. Unlike the content digest, it distinguishes documents with the same text.
_DOC_KEY = "struct(doc_id, xxhash64(text) AS text_hash)"
_TOKEN_COUNT_SCHEMA = "holder struct<doc_id bigint, text_hash bigint>, n_tokens bigint"


def _content_digest(tokenizer: SharedTokenizer) -> str:
    """Build SQL for a digest that only matches for texts the tokenizer treats as identical."""
    normalized_text = r"regexp_replace(text, '\\s{2,}|[\\t-\\r]', ' ')"
    return (
        f"unhex(sha2({normalized_text if tokenizer.collapses_spaces else 'text'}, 256))"
    )


def _compute_token_counts(texts: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Compute `n_tokens` for each document key (`holder`)."""

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            _, offsets = tokenizer.encoder().encode(batch["text"])
            yield pa.record_batch(
                {"holder": batch["holder"], "n_tokens": np.diff(offsets)}
            )

    counts = texts.select("holder", "text").mapInArrow(
        count_batch_tokens, _TOKEN_COUNT_SCHEMA
    )
    return aggregate(counts, ["holder"], n_tokens="min(n_tokens)")


def _with_cached_counts(digests: DataFrame, cache_dir: str) -> DataFrame:
    spark = digests.sparkSession
    if not list_directory(spark, cache_dir):
        return with_columns(digests, n_tokens="bigint(NULL)")
    lookup_results = digests.join(
        spark.read.schema(_CACHE_SCHEMA).parquet(cache_dir), "digest", "left"
    )
    # Concurrent jobs may have appended duplicate entries.
    return lookup_results.dropDuplicates(["digest"])


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and a `was_cached` flag for each row.

    The cache at `cache_path` is keyed by digests of the tokenizer version and the normalized text.
    Only normalization that the tokenizer itself performs is applied. For each uncached digest, one
    document is tokenized without truncation or added tokens, and its count is appended. Entries
    are immutable, so jobs can safely share a cache or be rerun. Texts are tokenized without a
    shuffle, unless the bitmap prefilter cannot determine whether they are cache misses.

    Null texts are treated as empty and have no tokens. Rows with null or duplicate IDs are each
    counted. Other columns are ignored. Empty input returns no rows and leaves the cache unchanged.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer.read(spark, tokenizer_path)
    cache_dir = f"{cache_path}/tokenizer={tokenizer.version}"
    texts = with_columns(select_id_and_text(docs), holder=_DOC_KEY)
    hashed_texts = with_columns(
        texts, n_bytes="bigint(octet_length(text))", digest=_content_digest(tokenizer)
    )
    doc_metadata = stage(hashed_texts.select("holder", "n_bytes", "digest"))
    with temporary_tables(spark) as stage_temp:
        digests = aggregate(doc_metadata, ["digest"], holder="min(holder)")
        lookup_results = stage_temp(_with_cached_counts(digests, cache_dir))
        cache_misses = stage_temp(
            lookup_results.filter("n_tokens IS NULL").select("holder", "digest")
        )
        counts = lookup_results.filter("n_tokens IS NOT NULL").selectExpr(
            "digest", "n_tokens", "true AS was_cached"
        )
        if not cache_misses.isEmpty():
            uncached_texts = bitmap_semi_join(
                texts, ["holder"], cache_misses, doc_metadata, stage_temp
            )
            new_counts = stage_temp(
                cache_misses.join(
                    _compute_token_counts(uncached_texts, tokenizer), "holder"
                ).drop("holder")
            )
            append_files(new_counts, cache_dir)
            counts = counts.unionByName(with_columns(new_counts, was_cached="false"))
        counts = stage(counts)
    doc_counts = join_lookup(doc_metadata, counts, ["digest"], ["holder"])
    return doc_counts.select("holder.doc_id", "n_bytes", "n_tokens", "was_cached")

"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the table directory. Every stage except
the last preserves its input columns, regardless of their names, and every stage returns an empty
result for empty input. Long texts are always processed in full.
"""

from pyspark.sql import DataFrame, SparkSession

from hashmark.llm.exact_dedup import drop_exact_duplicates
from hashmark.llm.jaccard_join import JaccardJoin
from hashmark.llm.mixing import SourceMixture
from hashmark.llm.packing import pack
from hashmark.llm.quality_rules import drop_low_quality, fit_language_profiles
from hashmark.llm.queries import (
    PACKING_TOKENIZER,
    SOURCE_WEIGHTS,
    read_table,
    with_checksums,
)
from hashmark.llm.tokenizing import tokenizer_file
from hashmark.sources.storage import write_new
from hashmark.workspace import scratch_path, temporary_tables, temporary_workspace


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short or repetitive, or match no corpus language profile."""
    return drop_low_quality(docs, fit_language_profiles(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster, and all texts with no words."""
    return JaccardJoin(docs).distinct()


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, dropping texts with no words."""
    return SourceMixture(docs, SOURCE_WEIGHTS).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences that each preserve the input mixture.

    Duplicates and empty texts are included. Returns the segments with their token `ids`, which
    `assemble_sequences` turns into padded sequences.
    """
    return with_checksums(
        pack(docs, tokenizer_file(PACKING_TOKENIZER)), "queue_position", "ids"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output for the next."""
    docs = read_table(spark, sf_dir, "documents")
    output_path = scratch_path(spark, "packed")
    *intermediate_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with temporary_tables(spark) as materialize:
        for stage_fn in intermediate_stages:
            with temporary_workspace(spark):
                docs = materialize(stage_fn(spark, docs, sf_dir))
        with temporary_workspace(spark):
            return write_new(final_stage(spark, docs, sf_dir), output_path)

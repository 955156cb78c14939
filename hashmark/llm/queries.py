"""Named queries over a directory of corpus tables stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.llm.exact_dedup import ExactDuplicates
from hashmark.llm.jaccard_join import JaccardJoin
from hashmark.llm.mixing import SourceMixture
from hashmark.llm.packing import pack
from hashmark.llm.personal_data import find_personal_data
from hashmark.llm.quality_classifier import QualityModel, text_statistics
from hashmark.llm.quality_rules import fit_language_profiles, evaluate_quality
from hashmark.llm.token_counts import count_tokens
from hashmark.llm.tokenizing import tokenizer_file
from hashmark.operators.frames import with_columns
from hashmark.sources.storage import table_path
from hashmark.workspace import scratch_path, stage

# Default mixture weights, assigned cyclically to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_LIMIT = 2048
GOOD_FROM = 0.3
IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: documents, labels, pages or conversations."""
    return spark.read.parquet(table_path(data_dir, name))


def with_checksums(pieces: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select each packed piece's position and the CRC-32 checksum of its token IDs."""
    return pieces.selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "source", *extra_exprs),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences using the default mixture, one row per piece."""
    docs = read_table(spark, data_dir, "documents")
    return with_checksums(pack(docs, tokenizer_file(PACKING_TOKENIZER), SOURCE_WEIGHTS))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, with the text's SHA-256 for auditing."""
    docs = read_table(spark, data_dir, "documents")
    hashed_docs = with_columns(
        docs, text_sha256="sha2(coalesce(string(text), ''), 256)"
    )
    return ExactDuplicates(hashed_docs).report(carry=["text_sha256"])


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mixture."""
    return SourceMixture(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).report()


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens using a fresh cache, and flag documents over the context limit."""
    docs = read_table(spark, data_dir, "documents")
    cache_path = scratch_path(spark, "token-counts")
    return count_tokens(
        docs, tokenizer_file(COUNTING_TOKENIZER), cache_path
    ).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_LIMIT} AS over_limit"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against language profiles fitted on the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(docs, fit_language_profiles(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by 5-word shingle Jaccard similarity >= 0.8."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, a digest of its non-identifier spans, and all spans."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base_spans = serialize_spans("filter(spans, s -> s.kind != 'identifier')")
    count_exprs = (
        f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in ("email", "ip", "card", "phone")
    )
    return find_personal_data(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({base_spans}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training with a 20% holdout."""
    features = stage(text_statistics(read_table(spark, data_dir, "documents")))
    train_labels = read_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    model = QualityModel.fit(
        features, train_labels.selectExpr("doc_id", "quality AS label")
    )
    return model.score(features).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {GOOD_FROM}D) AS predicted",
    )

"""Test the named corpus queries and the corpus pipeline on the supplied tables."""

import re
import zlib
from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from hashmark.llm import queries, queries_sql
from hashmark.sources.storage import table_path
from hashmark.workspace import stage
from tests.comparison import assert_matches_sql
from tests.llm.corpus import documents, make_edge_case_documents, generate_text


@pytest.mark.parametrize("name", ["exact_duplicates", "near_duplicates"])
def test_query_matches_reference_sql(spark, medium_dir, name):
    result = getattr(queries, name)(spark, medium_dir)
    assert_matches_sql(result, getattr(queries_sql, name.upper()), medium_dir)


@pytest.mark.parametrize("name", ["mix_sources", "token_counts", "personal_data_spans"])
def test_query_has_one_row_per_document(spark, small_dir, name):
    expected = pd.read_parquet(table_path(small_dir, "documents")).doc_id
    assert sorted(getattr(queries, name)(spark, small_dir).toPandas().doc_id) == sorted(
        expected
    )


def test_access_tokens_are_the_only_identifiers_in_the_supplied_texts(
    spark, medium_dir
):
    docs = pd.read_parquet(table_path(medium_dir, "documents"))
    detections = queries.personal_data_spans(spark, medium_dir).toPandas().merge(docs)
    identifiers = [
        row.text[int(start) : int(end)]
        for row in detections.itertuples()
        for start, end in re.findall(r"identifier:(\d+):(\d+)", row.spans)
    ]
    assert identifiers
    assert identifiers == re.findall(
        r"(?i)\b[0-9a-f]{40}\b", " ".join(detections.text.dropna())
    )


def test_quality_rules_match_labels_for_texts_meeting_minimum_length(spark, medium_dir):
    labels = pd.read_parquet(table_path(medium_dir, "labels"))
    results = (
        queries.quality_verdicts(spark, medium_dir).where("n_words > 9").toPandas()
    )
    pass_rates = results.merge(labels).groupby("quality").kept.mean()
    assert pass_rates[0] < 0.05
    assert pass_rates[1] > 0.99


def test_classifier_is_accurate_on_holdout_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = pd.read_parquet(table_path(medium_dir, "labels"))
    holdout_mask = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    flipped_labels = labels.assign(quality=labels.quality ^ holdout_mask.astype(int))
    flipped_labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(table_path(medium_dir, "documents"))
    scores, flipped_label_scores = (
        queries.quality_scores(spark, data_dir).orderBy("doc_id").toPandas()
        for data_dir in (medium_dir, str(tmp_path))
    )
    pd.testing.assert_frame_equal(scores, flipped_label_scores)
    holdout = labels[holdout_mask].merge(scores)
    assert holdout.held_out.all()
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() > 0.9


def test_each_stage_transforms_edge_case_documents_and_preserves_schema(spark):
    # Synthetic rows: a near-duplicate of document 29 and a text corrupted with symbols.
    corrupted_text = generate_text(4, 99).replace(" ", "### ")
    injected_rows = [
        (400, generate_text(29, 223) + " more", "en", "s0"),
        (401, corrupted_text, "en"),
    ]
    docs, id_counts_by_stage = (
        stage(documents(spark, make_edge_case_documents() + injected_rows)),
        [],
    )
    for _, transform in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, stage(transform(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))
    filtered, exact_deduped, near_deduped, mixed = id_counts_by_stage
    assert set(filtered) == {*range(30), 108, 400, None, -(2**63), 2**63 - 1}
    assert filtered - exact_deduped == {0: 1, 1: 2, None: 1, -(2**63): 1}
    assert exact_deduped - near_deduped == {400: 1}
    assert set(mixed) <= set(near_deduped)
    assert max(mixed.values()) >= 3
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == mixed
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)


def test_pipeline_returns_no_pieces_for_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(table_path(str(tmp_path), "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

"""Test exact deduplication against a Python reference that groups by full text."""

from collections import Counter, defaultdict

import pytest

from hashmark.llm import exact_dedup
from hashmark.llm.exact_dedup import ExactDuplicates
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_documents

NEAR_DUPLICATES = [
    (201, "x" * 999 + "a"),
    (202, "x" * 999 + "b"),
    (203, "x" * 999 + "b"),
    (204, "one "),
]


@pytest.mark.parametrize("sieve_bits", [1, 1 << 28])
def test_groups_edge_case_documents_by_full_text(never_broadcasting, sieve_bits):
    rows = (
        make_edge_case_documents()
        + NEAR_DUPLICATES
        + [(1000 + n, "a hot text") for n in range(900)]
    )
    docs = documents(never_broadcasting, rows)
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    for doc_ids in groups.values():
        doc_ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)

    duplicates = ExactDuplicates(docs, sieve_bits=sieve_bits)
    expected = [
        (doc_id, doc_ids[0], len(doc_ids), rank == 0, "extra")
        for doc_ids in groups.values()
        for rank, doc_id in enumerate(doc_ids)
    ]
    assert_same_rows(duplicates.report(carry=["digest"]).collect(), expected)
    deduped_df = duplicates.distinct()
    assert deduped_df.columns == docs.columns
    actual = deduped_df.collect()
    assert set(actual) <= set(docs.collect())
    representatives = Counter((doc_ids[0], text) for text, doc_ids in groups.items())
    assert Counter((row.doc_id, row.text or "") for row in actual) == representatives


def test_skips_full_hash_for_texts_with_unique_length_or_prefix(spark, monkeypatch):
    guarded_hash_expr = (
        f"if(text LIKE 'lone%', raise_error('hashed'), {exact_dedup.FULL_HASH})"
    )
    monkeypatch.setattr(exact_dedup, "FULL_HASH", guarded_hash_expr)
    texts = ["lone by length", "lone a", "lone b", "twin c", "twin c"]
    duplicates = ExactDuplicates(documents(spark, list(enumerate(texts))))
    for deduped_df in (duplicates.report().filter("kept"), duplicates.distinct()):
        assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1, 2, 4]


def test_empty_input_returns_no_groups(spark):
    duplicates = ExactDuplicates(documents(spark, []))
    assert duplicates.report().collect() == duplicates.distinct().collect() == []

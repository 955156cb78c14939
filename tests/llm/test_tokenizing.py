"""Test the encoder and cached token counts against the upstream tokenizer libraries."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hashmark.llm import tokenizing
from hashmark.llm.token_counts import count_tokens
from hashmark.llm.tokenizing import Encoder, tokenizer_file
from hashmark.sources.storage import append_files
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_documents

BY_BYTES = "byte_bpe_50k.json"
BY_WORDS = "word_bpe_49k.json"
BY_PIECES = "piece_bpe_32k.model"
FRAGMENTS = [
    *"   \n\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000aé\u0301Σ競ह🏈7.'",
    "'s",
    "word",
]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|", *",!?$*(×÷ÿZ@[`{"]


def load_reference_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_file(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BY_BYTES, BY_WORDS, BY_PIECES])
def test_token_ids_match_reference_encoding_of_full_text(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_MEMO_BYTES", 5_000)
    path = Path(tokenizer_file(name))
    reference_encode = load_reference_encoder(name)
    encoder = Encoder(path.suffix, path.read_bytes())
    assert encoder.by_words == (name != BY_PIECES)

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
        actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
        assert actual == list(map(reference_encode, texts))

    assert_matches_reference()


@pytest.mark.parametrize("name", [BY_WORDS, BY_PIECES])
def test_token_counts_match_reference_for_edge_case_documents(
    never_broadcasting, tmp_path, name
):
    rows = make_edge_case_documents()
    encode = load_reference_encoder(name)
    counts_df = count_tokens(
        documents(never_broadcasting, rows), tokenizer_file(name), str(tmp_path)
    )
    texts = ((doc_id, text or "") for doc_id, text, *_ in rows)
    expected = [
        (doc_id, len(text.encode()), len(encode(text)), False) for doc_id, text in texts
    ]
    assert_same_rows(counts_df.collect(), expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def collect_counts(name, *texts):
        docs = documents(spark, list(enumerate(texts)))
        counts_df = count_tokens(docs, tokenizer_file(name), str(tmp_path))
        return [row[2:] for row in sorted(counts_df.collect())]

    assert collect_counts(BY_WORDS, "a cat", "a cat", "a\n\ncat") == [(2, False)] * 3
    (cache_dir,) = map(str, tmp_path.iterdir())
    assert spark.read.parquet(cache_dir).count() == 1
    append_files(spark.read.parquet(cache_dir), cache_dir)
    assert collect_counts(BY_WORDS, "a\tcat", "a big cat") == [(2, True), (3, False)]
    assert spark.read.parquet(cache_dir).count() == 3
    assert collect_counts(BY_BYTES, "a cat", "a\n\ncat") == [(2, False), (4, False)]


def test_empty_input_leaves_cache_empty(spark, tmp_path):
    assert count_tokens(
        documents(spark, []), tokenizer_file(BY_WORDS), str(tmp_path)
    ).isEmpty()
    assert not list(tmp_path.iterdir())

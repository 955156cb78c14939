"""Test the quality rules against a Python reference and the classifier against a NumPy reference."""

import unicodedata
from collections import Counter
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from hashmark.llm import quality_rules
from hashmark.llm.quality_classifier import QualityModel, text_statistics
from hashmark.llm.quality_rules import (
    drop_low_quality,
    fit_language_profiles,
    evaluate_quality,
)
from hashmark.workspace import create_small_df, stage
from tests.comparison import assert_same_rows
from tests.event_log import logged_events, shuffle_bytes_written
from tests.llm.corpus import (
    STOPWORDS,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)

# Synthetic text corruptions, each paired with the rule that should reject it.
CORRUPTIONS = [
    (lambda words: " ".join(word + "$$$" for word in words), "character_classes"),
    (lambda words: " | ".join(words), "character_classes"),
    (lambda words: " ".join(words).upper(), "character_classes"),
    (lambda words: " ".join(word for word in words if len(word) > 5), "common_words"),
    (lambda words: " ".join(words[:10] * 30), "repetitive"),
]


def clean(n):
    lang = ["en", "de"][n % 2]
    return 1000 + n, generate_text(n, 12 + 9 * n, lang), lang


def ruined(n):
    return (
        2000 + n,
        CORRUPTIONS[n % len(CORRUPTIONS)][0](split_words(generate_text(n, 400 + n))),
        "en",
    )


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def jensen_shannon_distance(p, q):
    def entropy(probs):
        return -sum(prob * np.log2(prob) for prob in probs if prob > 0)

    return np.sqrt(entropy(np.add(p, q) / 2) - (entropy(p) + entropy(q)) / 2)


@pytest.fixture(scope="module")
def references(spark):
    corrupted_duplicates = [(3000 + n, ruined(0)[1], "de") for n in range(100)]
    rows = [*map(clean, range(60)), *map(ruined, range(5)), *corrupted_duplicates]
    return fit_language_profiles(documents(spark, rows))


def test_edge_case_metrics_are_exact_and_only_base_rules_apply_without_profiles(spark):
    filler = [f"w{n}" for n in range(40)]
    texts = [
        "a\nb c\na\n \n \na \nb c\r\na <#>",
        "x " * 6,
        "a b c d e a b c d e f a b c d",
    ]
    texts += [" ".join([*"abcde", *filler[:n], *"abcde"]) for n in (39, 40)]
    rows = make_edge_case_documents() + list(
        enumerate([*texts, " ".join(filler[:9]), " ".join(filler[:10])])
    )
    results = evaluate_quality(documents(spark, rows), []).collect()
    assert_same_rows(
        [row[:7] for row in results],
        [(row[0], *compute_reference_metrics(row[1])) for row in rows],
    )
    assert all(row.kept != row.base_failed for row in results)


def test_rejects_corrupted_text_and_keeps_prose_regardless_of_language_label(
    spark, references
):
    top_words = {profile.lang: set(profile.words[:10]) for profile in references}
    assert top_words == {lang: set(words.split()) for lang, words in STOPWORDS.items()}
    exempt = [(1, "a$ b$ c$ d$ e$ f$ g$ h$ i$ j$", "en"), (2, ruined(3)[1], "fi")]
    mislabelled = [
        (3, generate_text(3, 300, "de"), "en"),
        (4, generate_text(4, 300), None),
    ]
    passing_rows = [*map(clean, range(60, 80)), *exempt, *mislabelled]
    docs = documents(spark, [*passing_rows, *map(ruined, range(5, 10))])
    reasons = dict(
        evaluate_quality(docs, references).select("doc_id", "reason").collect()
    )
    assert [reasons.pop(2005 + n) for n in range(5)] == [
        reason for _, reason in CORRUPTIONS
    ]
    assert set(reasons.values()) == {None}
    filtered_df = drop_low_quality(docs, references)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.collect(), docs.filter("doc_id < 2000").collect())


def test_distances_match_jensen_shannon_reference(spark, references):
    def get_character_class(character):
        if character.isspace() or "a" <= character <= "z":
            return int(character.isspace())
        return {"Lu": 2, "Ll": 3, "Lo": 3, "Nd": 4, "Po": 4}.get(
            unicodedata.category(character), 5
        )

    text = generate_text(5, 90) + " Été 競 42 = 🏈"
    en_profile = references[1]
    row = evaluate_quality(documents(spark, [(1, text)]), references).first()
    class_freqs = np.bincount(list(map(get_character_class, text))) / len(text)
    word_freqs = [
        split_words(text).count(word) / row.n_words for word in en_profile.words
    ]
    assert row.nearest_lang == "en"
    assert row.class_distance == pytest.approx(
        jensen_shannon_distance(class_freqs, en_profile.class_shares)
    )
    histogram = [*word_freqs, 1 - sum(word_freqs)]
    assert row.word_distance == pytest.approx(
        jensen_shannon_distance(histogram, en_profile.word_shares)
    )


def test_fitting_does_not_shuffle_rare_words(spark, tmp_path):
    rng = Random(0)
    # Generate random words so that nearly all occur only once.
    rare_words = ["".join(rng.choices(ascii_lowercase, k=12)) for _ in range(100_000)]
    rows = [(n, " the ".join(rare_words[n::20]), "en") for n in range(20)]
    docs = stage(documents(spark, rows, 1))
    with logged_events(spark, tmp_path) as events:
        (en_profile,) = fit_language_profiles(docs, n_common=1)
    assert (en_profile.words, en_profile.word_shares[0]) == (["the"], 99_980 / 199_980)
    assert 0 < shuffle_bytes_written(events) < sum(map(len, rare_words)) / 10


@pytest.mark.parametrize("n_slots", [1, 4096])
def test_common_word_counts_are_exact_regardless_of_position(
    spark, monkeypatch, n_slots
):
    monkeypatch.setattr(quality_rules, "WORD_SLOTS", n_slots)
    # Synthetic texts: words absent from every prefix are at least as frequent as those in all prefixes.
    suffix_rows = [
        (n, f"b c d e f g h i {n} a late late x! x! x!", "xx") for n in range(5)
    ]
    sparse_rows = [
        (None, f"{n} 1 2 3 4 5 6 7 8 twice {'ab'[n]}", "yy") for n in range(2)
    ]
    null_lang_rows = [(7, "0 " * 8 + "end " * 5000, None)]
    rows = (
        [row[:3] for row in make_edge_case_documents()]
        + 2 * suffix_rows
        + sparse_rows
        + null_lang_rows
    )
    profiles = fit_language_profiles(
        stage(documents(spark, rows)), n_common=3, min_documents=2
    )
    assert [profile.lang for profile in profiles] == ["en", "xx", "yy", None]
    for profile in profiles:
        texts = {text for _, text, lang in rows if lang == profile.lang}
        counts = Counter(word for text in texts for word in split_words(text))
        ranked = sorted(
            (-n, word) for word, n in counts.items() if n > 1 and word.isalpha()
        )[:3]
        assert profile.words == [word for _, word in ranked]
        assert profile.word_shares[:-1] == [-n / counts.total() for n, _ in ranked]


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, label int")


def test_scores_match_regularized_gaussian_reference_and_generalize(spark):
    rows = [
        *map(clean, range(60)),
        *map(ruined, range(40)),
        *make_edge_case_documents(),
    ]
    features_df = stage(text_statistics(documents(spark, rows)))
    labels = [(doc_id, int(doc_id < 2000)) for doc_id, *_ in rows[:100:2]]
    ignored_labels = [labels[0], (None, 1), (1001, None), (1003, 7), (9999, 0)]
    model = QualityModel.fit(
        features_df,
        create_labels_df(spark, labels + ignored_labels),
        pooling=0.2,
        shrinkage=0.3,
    )
    scored = model.score(features_df).collect()
    assert len(scored) == len(rows)
    assert all(0 <= score <= 1 for _, score in scored)
    scores = dict(scored)
    vectors = dict(features_df.collect())
    assert (
        np.mean(
            [(scores[doc_id] > 0.5) == (doc_id < 2000) for doc_id, *_ in rows[1:100:2]]
        )
        > 0.9
    )

    class_samples = [
        np.array([vectors[doc_id] for doc_id, y in labels if y == label])
        for label in (0, 1)
    ]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, ddof=0) for samples in class_samples
    ) / len(labels)
    variances = np.diag(np.vstack(class_samples).var(axis=0) + 1e-9)

    def compute_discriminant(vector, samples):
        covariance = (
            0.7 * (0.8 * np.cov(samples.T, ddof=0) + 0.2 * pooled_cov) + 0.3 * variances
        )
        centered = vector - samples.mean(axis=0)
        exponent = (
            centered @ np.linalg.inv(covariance) @ centered
            + np.linalg.slogdet(covariance)[1]
        )
        return np.log(len(samples) + 1) - exponent / 2

    for doc_id, *_ in rows[:100]:
        log_neg, log_pos = (
            compute_discriminant(vectors[doc_id], samples) for samples in class_samples
        )
        assert scores[doc_id] == pytest.approx(
            np.exp(log_pos - np.logaddexp(log_pos, log_neg)), rel=1e-5, abs=0
        )


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 1), (2, 0)], 0.5)]
)
def test_score_equals_prior_for_uninformative_labels(spark, known, score):
    features_df = text_statistics(documents(spark, [(1, None), (2, "")]))
    scored = (
        QualityModel.fit(features_df, create_labels_df(spark, known))
        .score(features_df)
        .collect()
    )
    assert [row.score for row in scored] == pytest.approx([score, score])


def test_empty_input_returns_no_profiles_verdicts_or_scores(spark):
    docs = documents(spark, [])
    assert fit_language_profiles(docs) == evaluate_quality(docs, []).collect() == []
    features_df = text_statistics(docs)
    assert (
        QualityModel.fit(features_df, create_labels_df(spark, []))
        .score(features_df)
        .collect()
        == []
    )

"""Test source mixing against a reference that allocates one block at a time."""

from collections import Counter
from fractions import Fraction

import pytest

from hashmark.llm.mixing import (
    SourceMixture,
    allocate_capped_targets,
    compute_shard_quotas,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)


@pytest.mark.parametrize(
    "votes", [[53.0, 24.0, 23.0], [1.0, 0.0, 1.0, 3.0], [900.0] + [1.5] * 40]
)
def test_shard_quotas_match_sainte_lague_apportionment(spark, votes):
    allocated = [0] * len(votes)
    quotas = Counter()
    offsets = {}
    for block in range(500):
        source = max(
            range(len(votes)),
            key=lambda source: votes[source] / (2 * allocated[source] + 1),
        )
        offsets.setdefault((block // 7, source), allocated[source])
        quotas[block // 7, source] += 1
        allocated[source] += 1
    expected = [(*key, offsets[key], quota) for key, quota in quotas.items()]
    assert_same_rows(compute_shard_quotas(spark, votes, 500, 7).collect(), expected)


def test_redistributes_excess_until_all_targets_are_within_caps():
    weights = list(map(Fraction, [5, 2, 1, 1, 0]))
    assert allocate_capped_targets(weights, [10, 40, 99, 99, 99], Fraction(100)) == [
        10,
        40,
        25,
        25,
        0,
    ]


def test_edge_case_sample_meets_targets_in_report_shards_and_documents(spark):
    rows = [*make_edge_case_documents(), (500, "", None, "wordless")]
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    mix = SourceMixture(docs, [5, 2, 1], block_words=8, shard_blocks=100)
    report = mix.report().collect()
    sizes = [
        (doc_id, len(split_words(text)), source) for doc_id, text, _, source in rows
    ]
    assert_same_rows([(row.doc_id, row.size, row.source) for row in report], sizes)
    assert all(0 <= row.taken <= 3 * row.size for row in report)

    def sum_by_key(records):
        counts = Counter()
        for *key, amount in records:
            counts[tuple(key)] += amount
        return +counts

    targets = {row.source: row.target for row in report}
    sampled_words = sum_by_key((row.source, row.taken) for row in report)
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in report))
    assert all(
        abs(sampled_words[source,] - target) <= 16 for source, target in targets.items()
    )

    expected = sum_by_key((row.doc_id, row.source, row.taken) for row in report)
    spans = mix.shards().collect()
    mixed_df = mix.documents()
    assert (
        sum_by_key((span.doc_id, span.source, span.n_words) for span in spans)
        == expected
    )
    assert all(
        sum_by_key((s.shard, s.n_words) for s in spans)[shard,] == 800
        for shard in range(30)
    )
    assert mixed_df.dtypes == docs.dtypes
    mixed_rows = mixed_df.collect()
    assert (
        sum_by_key(
            (row.doc_id, row.source, len(split_words(row.text))) for row in mixed_rows
        )
        == expected
    )
    assert all(row.n_chars == len(row.text) for row in mixed_rows)


def test_sampling_depends_on_seed_and_not_on_row_order(spark):
    rows = [(n, generate_text(n, 30), "en", "ab"[n % 2]) for n in range(40)]

    def sample(rows, n_partitions, seed):
        mix = SourceMixture(
            documents(spark, rows, n_partitions),
            {"a": 3, "b": 1},
            block_words=10,
            seed=seed,
        )
        return dict(mix.report().select("doc_id", "taken").collect())

    baseline = sample(rows, 3, seed=0)
    assert Counter(baseline.values()) == {60: 10, 30: 20, 0: 10}
    assert baseline == sample(rows[::-1], 5, seed=0) != sample(rows, 3, seed=1)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_returns_empty_sample(spark, rows):
    mix = SourceMixture(documents(spark, rows), [1])
    assert [row.taken for row in mix.report().collect()] == [0] * len(rows)
    assert mix.documents().collect() == mix.shards().collect() == []

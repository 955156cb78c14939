"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from hashmark.llm import jaccard_join
from hashmark.llm.components import connected_components
from hashmark.llm.jaccard_join import JaccardJoin
from hashmark.workspace import create_small_df, stage
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def find_similar_pairs(rows, threshold, width):
    """Return the Jaccard similarity of each pair that meets the threshold, keyed by row indices."""
    shingle_sets = [
        (i, shingle_set)
        for i, row in enumerate(rows)
        if (shingle_set := shingles(row[1], width))
    ]
    overlaps = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    )
    similarities = {
        (a, b): Fraction(overlap, size_sum - overlap)
        for a, b, overlap, size_sum in overlaps
    }
    return {
        pair: float(value) for pair, value in similarities.items() if value >= threshold
    }


def find_connected_components(rows, edges):
    """For each row, return the index of the row with the smallest ID in its connected component."""
    components = [{i} for i in range(len(rows))]
    for a, b in edges:
        if components[a] is not components[b]:
            for i in (merged := components[a] | components[b]):
                components[i] = merged
    return [
        min(component, key=lambda i: (rows[i][0] is None, rows[i][0]))
        for component in components
    ]


def make_near_duplicate_texts():
    """Apply small edits to a few seed texts so that many pairs fall near any similarity threshold."""
    rng, texts = random.Random(0), []
    for seed, (n_words, n_variants) in enumerate(
        [(90, 150), (40, 40), (300, 20), (8, 20)]
    ):
        variants = [split_words(generate_text(seed, n_words))]
        while len(variants) < n_variants:
            words = list(rng.choice(variants))
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(3)] = rng.choices(
                variants[0], k=rng.randrange(3)
            )
            variants.append(
                words + split_words(generate_text(9, 12)) * (rng.random() < 0.1)
            )
        texts += map(" ".join, variants)
    texts = list(dict.fromkeys(texts))
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


def test_clusters_edge_case_documents_and_keeps_one_per_component(spark):
    words = [f"w{n}" for n in range(15)]
    at_threshold = [" ".join(words[:n]) for n in (12, 14)]
    below_threshold = [" ".join(words[::-1][:n]) for n in (12, 15)]
    texts = [
        *at_threshold,
        *below_threshold,
        "É",
        "é",
        "A  b\nc",
        "a b C",
        generate_text(99, 30_000) + " more",
    ]
    rows = make_edge_case_documents() + list(enumerate(texts, start=300))
    docs = documents(spark, rows)
    roots = find_connected_components(rows, find_similar_pairs(rows, Fraction(4, 5), 5))
    join = JaccardJoin(docs)
    expected = [
        (row[0], len(shingles(row[1], 5)), rows[root][0])
        for row, root in zip(rows, roots)
    ]
    assert {(301, 10, 300), (303, 11, 303), (305, 1, 305), (307, 1, 306)} < set(
        expected
    )
    assert_same_rows(join.components().collect(), expected)
    deduped_df = join.distinct()
    assert deduped_df.columns == docs.columns
    representatives = Counter(rows[root][:2] for root in set(roots))
    assert Counter(row[:2] for row in deduped_df.collect()) == representatives
    assert dict(join.membership().drop("n_shingles").collect())[2**63 - 1] == -(2**63)


@pytest.mark.parametrize(
    ("threshold", "width", "anchors"), [("0.8", 5, 0), ("0.9", 2, 8)]
)
def test_chunked_join_finds_each_similar_pair_exactly_once(
    never_broadcasting, monkeypatch, threshold, width, anchors
):
    monkeypatch.setattr(jaccard_join, "ANCHORS", anchors)
    rows = make_near_duplicate_texts()
    edges = find_similar_pairs(rows, Fraction(threshold), width)
    join = JaccardJoin(
        documents(never_broadcasting, rows), float(threshold), width, 1500
    )
    pairs = [
        (*sorted([rows[a][0], rows[b][0]]), similarity)
        for (a, b), similarity in edges.items()
    ]
    assert_same_rows(join.pairs().collect(), pairs)
    expected = {
        row[0]: rows[root][0]
        for row, root in zip(rows, find_connected_components(rows, edges))
    }
    assert dict(join.components().drop("n_shingles").collect()) == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "")]])
def test_null_and_empty_texts_form_singleton_components(spark, rows):
    components = JaccardJoin(documents(spark, rows)).components()
    assert sorted(components.collect()) == [(doc_id, 0, doc_id) for doc_id, _ in rows]


def test_connected_components_converge_quickly_on_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(200), 200)
    checkpoints = []
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1500, leaf) for leaf in range(1000, 2000)),
    ]

    def checkpoint(df):
        checkpoints.append(df)
        return stage(df)

    components = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint"), checkpoint
    )
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(range(1001, 2000), 1000)
    assert dict(components.collect()) == expected
    assert len(checkpoints) <= 2 * 10

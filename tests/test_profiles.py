"""Tests for data profiles, correlations and alerts, using pandas as the reference."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from hashmark.jobs.profiling import profile_features, profile_plays
from hashmark.operators import alerts, profile
from hashmark.operators.associations import column_associations
from hashmark.operators.correlation import correlation_matrix
from hashmark.plans import profiles
from hashmark.sources.datasets import read_dataset
from hashmark.sources.storage import table_path


@pytest.fixture(scope="module")
def planted():
    """Return a pandas DataFrame with a column per alert condition and two clean control columns."""
    rng, n = np.random.default_rng(0), 3000
    base_values = rng.integers(1, 500, n)
    colour = rng.choice(["red", "green", "blue"], n)
    return pd.DataFrame(
        {
            "noise": rng.integers(1, 500, n),
            "side": rng.choice(["home", "away"], n),
            "plain": base_values,
            "falling": -np.exp(base_values / 200),
            "colour": colour,
            "shade": np.char.upper(colour),
            "by.colour": 100 * (colour == "red") + rng.integers(1, 50, n),
            "fixed": 7.0,
            "serial": [f"n{i}" for i in range(n)],
            "lopsided": rng.choice(["usual", "odd"], n, p=[0.98, 0.02]),
            "spiked": np.append(rng.integers(1, 9, n - 1), 10_000),
            "gappy": np.where(rng.random(n) < 0.1, np.nan, rng.integers(1, 9, n)),
            "sparse": rng.integers(0, 9, n),
        }
    )


def cramers_v(x, y):
    observed = pd.crosstab(x, y).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    chi_squared = ((observed - expected) ** 2 / expected).sum()
    return np.sqrt(chi_squared / observed.sum() / (min(observed.shape) - 1))


def test_each_injected_issue_triggers_only_its_expected_alerts(spark, planted):
    actual = alerts.profile_alerts(
        spark.createDataFrame(pa.table(planted)), ["serial"]
    ).collect()
    assert {(row.column_name, row.alert, row.other_column) for row in actual} == {
        ("falling", "spearman", "plain"),
        ("colour", "cramers_v", "shade"),
        ("colour", "cramers_v", "by.colour"),
        ("shade", "cramers_v", "by.colour"),
        ("fixed", "constant", None),
        ("serial", "unique", None),
        ("serial", "high_cardinality", None),
        ("lopsided", "imbalanced", None),
        ("spiked", "skewed", None),
        ("gappy", "missing", None),
        ("sparse", "zeros", None),
    }


def test_pairwise_feature_associations_match_pandas(spark, medium_dir):
    features = pd.read_parquet(table_path(medium_dir, "team_games"))
    spearman_corr = features.select_dtypes("number").corr("spearman")
    strengths = {
        row[:3]: row.strength
        for row in profiles.feature_associations(spark, medium_dir).collect()
    }
    for a, b in ((a, b) for a in spearman_corr for b in spearman_corr if a < b):
        assert strengths[a, b, "spearman"] == pytest.approx(
            spearman_corr[a][b], abs=1e-9
        )
    assert len(strengths) == 24 * 23 / 2
    for a, b in [("roof_type", "surface"), ("posteam", "surface")]:
        assert strengths[a, b, "cramers_v"] == pytest.approx(
            cramers_v(features[a], features[b])
        )


def test_associations_handle_high_cardinality_and_sparse_columns(never_broadcasting):
    ids = np.arange(3000)
    pdf = pd.DataFrame(
        {
            "all": ids,
            "top": np.where(ids >= 2985, ids, np.nan),
            "fixed": 1,
            "team": (ids % 300).astype(str),
            "league": (ids % 300 // 7).astype(str),
            "mood": np.random.default_rng(0).choice(list("abc"), 3000),
        }
    )
    associations = column_associations(
        never_broadcasting.createDataFrame(pa.table(pdf))
    ).collect()
    strengths = {row[:2]: row.strength for row in associations}
    assert len(strengths) == 15
    assert [strengths["all", "top"], strengths["league", "team"]] == pytest.approx(
        [1, 1]
    )
    assert strengths["mood", "team"] == pytest.approx(cramers_v(pdf.mood, pdf.team))
    assert strengths["all", "fixed"] is strengths["team", "fixed"] is None


def test_correlations_are_numerically_stable_with_large_offset_across_batches(spark):
    rng, n = np.random.default_rng(1), 45_000
    trend = np.linspace(0, 3, n)
    pdf = pd.DataFrame(
        {"a": trend + rng.normal(size=n), "b": rng.normal(size=n) - trend}
    )
    pdf.loc[rng.random(n) < 0.2, "a"] = np.nan
    pdf.loc[:12_000, "b"] = np.nan
    shifted_df = spark.createDataFrame(pa.table(pdf + 1e9)).coalesce(2)
    matrix = {
        row[:2]: row[2:] for row in correlation_matrix(shifted_df, ["a", "b"]).collect()
    }
    assert matrix["a", "b"] == (
        len(pdf.dropna()),
        pytest.approx(pdf.a.corr(pdf.b), abs=1e-6),
    )


def test_empty_table_profile_lists_columns(spark):
    empty_df = spark.createDataFrame([], "name string, size int")
    assert profile.table_info(empty_df).collect() == [
        ("name", "string", 0, 0, 2),
        ("size", "int", 0, 0, 2),
    ]
    assert profile.numeric_profile(empty_df).collect() == [
        ("size", *[0] * 5, *[None] * 12)
    ]
    assert correlation_matrix(empty_df, ["size"]).collect() == [
        ("size", "size", 0, None)
    ]


def test_null_patterns_handle_more_columns_than_bitmask_width(spark):
    columns = [f"c{i:02d}" for i in range(70)]
    df = spark.range(68, 72).selectExpr(
        *(f"nullif(id, {name[1:]}) AS {name}" for name in columns)
    )
    patterns = sorted(profile.null_patterns(df, [], columns).collect())
    assert patterns == [("", 0, 2, 0.5), ("c68", 1, 1, 0.25), ("c69", 1, 1, 0.25)]


@pytest.mark.parametrize("column", ["id % 3", "string(id % 3)"])
def test_full_profile_writes_all_sections(spark, tmp_path, column):
    spark.range(7).selectExpr(f"{column} AS only").write.parquet(
        f"{tmp_path}/games.parquet"
    )
    profile_features(
        spark, f"{tmp_path}/games.parquet", f"{tmp_path}/reports", with_alerts=True
    )
    (report_dir,) = (tmp_path / "reports").iterdir()
    assert re.fullmatch(r"games_profile_\d{4}-\d\d-\d\d", report_dir.name)
    sections = (
        "alerts correlations duplicates frequent_values histograms statistics".split()
    )
    assert sorted(path.name for path in report_dir.iterdir()) == sections
    assert read_dataset(spark, str(report_dir / "duplicates")).collect() == [(3, 4)]


def test_raw_profile_writes_one_table_per_season(spark, small_dir, tmp_path):
    for season in (2021, 2022):
        profile_plays(spark, table_path(small_dir, "plays"), str(tmp_path), [season])
    reports = map(pd.read_parquet, sorted(tmp_path.glob("plays_*_raw_profile_*")))
    assert [report.file_year.tolist() for report in reports] == [
        [2021] * 29,
        [2022] * 29,
    ]

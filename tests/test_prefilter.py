"""Tests for the bitmap semi-join, with bitmaps ranging from sparse to saturated."""

import pytest

from hashmark.operators import prefilter


@pytest.mark.parametrize("n_bits", [prefilter.SIEVE_BITS, 1024, 1])
def test_bitmap_semi_join_returns_exactly_matching_rows(
    never_broadcasting, monkeypatch, n_bits
):
    monkeypatch.setattr(prefilter, "SIEVE_BITS", n_bits)
    df = never_broadcasting.range(1000).selectExpr("id", "id % 500 AS key")
    keys_df = never_broadcasting.range(0, 900, 3).toDF("key")
    matched_df = prefilter.bitmap_semi_join(
        df, ["key"], keys_df.union(keys_df), df.select("key")
    )
    assert sorted(matched_df.collect()) == [
        (n, n % 500) for n in range(1000) if n % 500 % 3 == 0
    ]

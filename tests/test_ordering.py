"""Tests for block-wise running/trailing aggregates and quantiles against windows and sorting."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from hashmark.operators import winsor
from hashmark.operators.ordering import (
    BLOCK_COLUMN,
    with_block_id,
    with_running_aggregates,
    with_trailing_aggregates,
)
from hashmark.operators.quantiles import Distribution
from tests.comparison import assert_same_rows


@pytest.fixture(params=[1, 5, 40], ids="{} blocks".format)
def rows(spark, request):
    """Yield a DataFrame skewed on one key; with 40 blocks, a trailing window exceeds a block."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    yield spark.range(90).selectExpr(
        "element_at(array('hot', 'hot', 'hot', 'cold', NULL), int(pmod(hash(id), 5)) + 1) AS key",
        "id * 37 % 90 AS place",
        "if(id % 4 = 0, NULL, double(hash(id, 1) % 10)) AS amount",
    )
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def window(preceding):
    frame = f"ROWS BETWEEN {preceding} PRECEDING AND 1 PRECEDING"
    return f"OVER (PARTITION BY key ORDER BY place {frame})"


def test_running_aggregates_match_window_functions(rows):
    aggs = {name: (name, "amount") for name in ("sum", "min", "max")}
    over = window("UNBOUNDED")
    expected_df = rows.selectExpr(
        "*",
        f"coalesce(sum(amount) {over}, 0)",
        f"min(amount) {over}",
        f"max(amount) {over}",
    )
    assert_same_rows(
        with_running_aggregates(rows, ["key"], ["place"], **aggs).collect(),
        expected_df.collect(),
    )


def test_trailing_aggregates_match_window_functions(rows):
    actual_df = with_trailing_aggregates(
        rows, ["key"], ["place"], 5, {"amount": "avg(amount)", "n": "count(*)"}
    )
    expected_df = rows.selectExpr(
        "key", "place", f"avg(amount) {window(5)}", f"count(*) {window(5)}"
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_quantiles_match_sort_based_reference(rows):
    probs = [0, 0.01, 0.25, 1 / 3, 0.5, 0.95, 1]
    distribution = Distribution.of_columns(rows, ["place", "amount"])
    nearest, interpolated = (
        {row.column_name: row.quantiles for row in quantiles_df.collect()}
        for quantiles_df in (
            distribution.nearest(probs),
            distribution.interpolated(probs),
        )
    )
    for name in ("place", "amount"):
        values = sorted(value for (value,) in rows.select(name).dropna().collect())
        positions = [
            (len(values) - 1) * Fraction(str(prob)) + Fraction(1, 2) for prob in probs
        ]
        assert nearest[name] == [values[math.floor(position)] for position in positions]
        assert interpolated[name] == pytest.approx(np.quantile(values, probs))


def test_hot_key_is_distributed_across_all_blocks(spark):
    blocks_df = with_block_id(
        spark.range(3000).selectExpr("'hot' AS key", "id"), ["key"], ["id"]
    )
    block_sizes = [
        row["count"] for row in blocks_df.groupBy(BLOCK_COLUMN).count().collect()
    ]
    assert len(block_sizes) == 3
    assert max(block_sizes) < 1500


def test_quantile_position_rounds_half_up(spark):
    # In double precision, 50 * 0.29 is slightly less than 14.5.
    df = spark.createDataFrame(
        [(x,) for x in random.Random(0).sample(range(51), 51)], "x int"
    )
    assert winsor.exact_bounds(df, ["x", "absent"], 0.29, 0.99).collect() == [
        ("x", 51, 15, 50)
    ]

"""Tests that approximate results stay within their stated error bounds."""

import bisect
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from hashmark.operators import sketches
from hashmark.operators.requests import team_buckets
from hashmark.sources.storage import table_path


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_sorted_values(data_dir, table, columns, group_key_fn=lambda row: None):
    """Return sorted values by (group, column), excluding nulls and non-finite numbers."""
    values = defaultdict(list)
    for row in pq.read_table(table_path(data_dir, table)).to_pylist():
        for column in columns:
            is_valid = isinstance(row[column], str) or (
                row[column] is not None and math.isfinite(row[column])
            )
            values[group_key_fn(row), column] += [row[column]] if is_valid else []
    return {key: sorted(group_values) for key, group_values in values.items()}


def is_near_quantile(value, sorted_values, quantile, tolerance):
    min_rank = bisect.bisect_left(sorted_values, value)
    max_rank = bisect.bisect_right(sorted_values, value) - 1
    rank_error = len(sorted_values) * tolerance + 2
    return (
        min_rank <= max_rank
        and min_rank - rank_error
        <= (len(sorted_values) - 1) * quantile
        <= max_rank + rank_error
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    word_expr = "if(id % 100 = 0, '', if(id % 201 = 0, 'rare', string(id))) AS word"
    (row,) = sketches.estimate_frequent_values(
        spark.range(200_000).selectExpr(word_expr), ["word"]
    ).collect()
    assert (row.value, row.approx_count) == ("", pytest.approx(2000, abs=1000))


def test_team_names_are_evenly_distributed_across_buckets(spark):
    requests_df = spark.range(20_000).selectExpr(
        "'team' || id AS home_team", "id AS request_id"
    )
    bucket_stats_df = team_buckets(requests_df).selectExpr(
        "min(bucket)", "max(bucket)", "max(n_sharing) < 50"
    )
    assert bucket_stats_df.first() == (0, 999, True)

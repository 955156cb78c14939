"""Named queries over a directory that contains the standard tables as `<name>.parquet`.

Each query takes a SparkSession and that directory, and runs a job or operator with the defaults:
train on seasons before 2024, test on 2024, score 2025 and use model version '1'. Job output goes
to a new directory under the session's shared directory. Each module has a matching `_sql` module
with independent DuckDB SQL implementations, which the tests use as a reference.
"""

from datetime import UTC, datetime

SCORED_SEASON = 2025
SERVING_VERSION = "1"

# The timestamp that separates the initial load from later batches in the incremental queries.
INITIAL_LOAD_CUTOFF = datetime(2024, 11, 1, tzinfo=UTC)

"""Builders for small test tables. All names, text and malformed bodies are synthetic."""

import json
import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hashmark.schemas import DECLARED_PLAY_COLUMNS, TABLE_SCHEMAS

Rows = list[dict]

# Includes SQL metacharacters and two names that sort in the opposite order under UTF-16.
TEAMS = ["OWL"] * 6 + [
    "ELK",
    "YAK",
    "owl",
    " OWL",
    "",
    "O'X\\",
    "${spark.app.name}",
    "～",
    "🏈",
]
GAME_IDS = [
    f"{year}_{week:02d}_A_B" for year in range(2020, 2026) for week in range(1, 6)
]
INVALID_GAME_IDS = [
    None,
    "",
    "202_01",
    "20245_01",
    " 2024_01",
    "２０24_01",
    "2024",
    "x\n2024_01",
]
SIDES = ["home"] * 5 + ["away"] * 5 + ["HOME", "", None]
ROOFS = ["dome", "Dome", "outdoors", "a`b.c", "", None]
SURFACES = ["turf", "grass", "turf ", None]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
NUMERIC_STRINGS = ["3", " 4 ", "7.36e+02", ".5", "5.", "-0.25", "+1E1"] * 4
INVALID_NUMERIC_STRINGS = [
    "",
    "None",
    "NaN",
    "1d",
    "0,5",
    "1e999",
    "3\n",
    "\t3",
    "٣",
    "0x1p3",
    ".",
]
TIMESTAMPS = [
    datetime(year, month, 1, tzinfo=UTC) + timedelta(microseconds=offset)
    for year in range(2020, 2026)
    for month in (1, 11)
    for offset in (-1, 0, 86_400_000_000)
]


def to_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with a standard table's declared schema; missing fields are null."""
    columns_ddl = (
        TABLE_SCHEMAS[table_name]
        .replace("array<struct<", "struct(")
        .replace(">>", ")[]")
    )
    columns_ddl = columns_ddl.replace("array<string>", "string[]").replace(":", "")
    connection = duckdb.connect()
    connection.execute(f"CREATE TABLE shape ({columns_ddl})")
    fields = (
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in pa.table(connection.sql("FROM shape")).schema
    )
    return pa.Table.from_pylist(rows, pa.schema(fields))


def write_tables(tables: Mapping[str, Rows], data_dir: Path) -> str:
    """Write each table as one Parquet file and return the directory path."""
    for table_name, rows in tables.items():
        pq.write_table(
            to_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def make_play(play_id: int, **overrides: object) -> dict:
    """Build a play that passes all validation rules, then apply `overrides`."""
    zero_defaults = {
        name: 0 for name, dtype in DECLARED_PLAY_COLUMNS.items() if dtype != "string"
    }
    return {
        **zero_defaults,
        "play_id": play_id,
        "file_year": 2024,
        "received_at": datetime(2024, 9, 1, tzinfo=UTC),
        "game_id": "2024_01_ELK_OWL_1",
        "posteam": "OWL",
        "posteam_type": "home",
        **overrides,
    }

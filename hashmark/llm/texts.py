"""Spark SQL expressions and DataFrame helpers for text processing."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hashmark.functions.quoting import text_literal
from hashmark.operators.frames import require_columns

DOC_ID = "bigint(doc_id) AS doc_id"
TEXT = "coalesce(string(text), '') AS text"

# Whitespace means space and ASCII 9-13. Splitting is much faster than regex-matching words.
WORDS = r"array_remove(split(regexp_replace(text, '[\\t-\\r]', ' '), ' '), '')"


def select_id_and_text(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select `doc_id`, `text` (with nulls as empty strings) and any extra SQL expressions."""
    require_columns(docs, ["doc_id", "text"])
    return docs.selectExpr(DOC_ID, TEXT, *extra_exprs)


def with_original_row(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Like `select_id_and_text`, but also nest the row in `original` to avoid name collisions."""
    return select_id_and_text(docs, *extra_exprs, "struct(*) AS original")


def with_columns_evaluated_once(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add columns that are computed exactly once per row.

    Spark may inline a regular column into a downstream filter or lambda, which could re-split a
    text once per word, for example. It never inlines the output of a generator.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
    return df.select("*", expr(f"inline(array(struct({fields})))"))


def collection_literal(value: object, sql_type: str) -> str:
    """Build SQL for a list or mapping that Spark constant-folds into a single literal."""
    return f"from_json({text_literal(json.dumps(value))}, '{sql_type}')"

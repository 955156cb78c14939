"""Detect personal data (PII) with fixed regexes, then with contexts learned from their matches.

Valid email addresses, IP addresses, card numbers and phone numbers are the seeds. Other tokens
containing a digit or an @ are candidates. Candidates assigned to a sensitive field in any text, as
in `passport no: X1234567`, are also seeds; `bootstrapping` classifies the remaining candidates.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hashmark.functions.quoting import identifier, string_array_literal, text_literal
from hashmark.llm.bootstrapping import (
    DEFAULT_PATTERN_THRESHOLDS,
    PatternThresholds,
    context_words,
    discover_personal_values,
)
from hashmark.llm.texts import (
    with_columns_evaluated_once,
    select_id_and_text,
    with_original_row,
)
from hashmark.operators.frames import aggregate, with_columns
from hashmark.operators.joins import join_lookup
from hashmark.workspace import stage, temporary_tables

CONTEXT_CHARS = 64

# Names of form and config fields whose values are personal identifiers or credentials.
PERSONAL_FIELDS = (
    "password|passwd|passcode|secret|token",
    "(?:api|access|secret|private)[ _-]?key",
    "(?:account|customer|member|patient|passport|user)[ _-]?(?:id|no[.]?|number)",
    "iban|ssn|social security number",
)
_PERSONAL_FIELD_PATTERN = (
    rf"""(?i)(?<![a-z])(?:{"|".join(PERSONAL_FIELDS)})["']? *[:=] *["']?\z"""
)


class EntityType(NamedTuple):
    """An entity type, with its regex and a SQL predicate for whether a `value` is a seed."""

    name: str
    pattern: str
    is_seed: str


_DIGITS = "regexp_extract_all(reverse(value), '[0-9]', 0)"
_LUHN_DOUBLED_DIGIT = "2 * int(digit) % 10 + int(digit) div 5"
_LUHN_TERMS = f"transform({_DIGITS}, (digit, k) -> if(k % 2 = 0, int(digit), {_LUHN_DOUBLED_DIGIT}))"

# The patterns restrict where a match can start and avoid backtracking, so long runs of letters or
# digits are scanned in linear time without overflowing the stack.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    EntityType(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
        f"aggregate({_LUHN_TERMS}, 0L, (sum, term) -> sum + term) % 10 = 0",
    ),
    EntityType(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", f"size({_DIGITS}) BETWEEN 9 AND 15"
    ),
    EntityType(
        "identifier",
        r"(?<![\w@.+/-])(?:\(?[0-9]{2,}+\)?(?:[ -][0-9]{2,}+){2,}+(?![\w@])"
        r"|(?=[A-Za-z_.+/-]*+[0-9@])[\w@.+/-]{5,}[A-Za-z0-9])",
        "NULL",
    ),
)
_SPANS_TYPE = "array<struct<kind string, start bigint, end bigint>>"


def _with_matches(df: DataFrame) -> DataFrame:
    """Add `matches`, where `step` is the distance between consecutive match ends of one type."""
    patterns = [text_literal(entity_type.pattern) for entity_type in ENTITY_TYPES]
    df = with_columns_evaluated_once(df, searched="if(text RLIKE '[0-9@]', text, '')")
    value_exprs = {
        f"values{n}": f"regexp_extract_all(searched, {p}, 0)"
        for n, p in enumerate(patterns)
    }
    gap_exprs = {
        f"gaps{n}": f"if(size(values{n}) > 0, split(searched, {p}, -1), NULL)"
        for n, p in enumerate(patterns)
    }
    match_exprs = (
        f"""transform(values{n}, (value, k) -> struct({n} AS kind_no, k AS match_no, value AS value,
            length(gaps{n}[k]) + length(value) AS step, boolean({entity_type.is_seed}) AS is_seed,
            right(gaps{n}[k], {CONTEXT_CHARS}) RLIKE {text_literal(_PERSONAL_FIELD_PATTERN)} AS in_field,
            slice(reverse({context_words(f"right(gaps{n}[k], {CONTEXT_CHARS})")}), 1, 2) AS before,
            slice({context_words(f"left(gaps{n}[k + 1], {CONTEXT_CHARS})")}, 1, 2) AS after))"""
        for n, entity_type in enumerate(ENTITY_TYPES)
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(
            with_columns_evaluated_once(df, **value_exprs), **gap_exprs
        ),
        matches=f"concat({', '.join(match_exprs)})",
    )


def _extract_mentions(df: DataFrame) -> DataFrame:
    """Explode matches with `start` and `end`, dropping candidates that overlap a fixed pattern."""
    matches = df.selectExpr("row_no", "inline(matches)").repartition("row_no")
    with_ends = with_columns(
        matches, end="sum(step) OVER (PARTITION BY row_no, kind_no ORDER BY match_no)"
    )
    window_prefix = "OVER (PARTITION BY row_no ORDER BY start"
    with_bounds = with_columns(
        with_columns(with_ends, start="end - length(value)"),
        fixed_until=f"max(if(is_seed IS NULL, NULL, end)) {window_prefix})",
        fixed_from=f"min(if(is_seed IS NULL, NULL, start)) {window_prefix} DESC)",
    )
    no_overlap_sql = "(fixed_until > start OR fixed_from < end) IS NOT TRUE"
    return with_bounds.filter(f"is_seed IS NOT NULL OR {no_overlap_sql}").select(
        "row_no",
        "kind_no",
        "start",
        "end",
        "value",
        "is_seed",
        "in_field",
        "before",
        "after",
    )


def _get_declared_values(mentions: DataFrame, known: DataFrame | None) -> DataFrame:
    """Return candidate values assigned to a personal field in any text, plus the `known` values."""
    field_values = mentions.filter("in_field AND is_seed IS NULL").select("value")
    return (
        field_values
        if known is None
        else field_values.union(known.selectExpr("string(value)"))
    )


def find_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    trust: PatternThresholds = DEFAULT_PATTERN_THRESHOLDS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each row's `doc_id`, personal data `spans`, and the passthrough columns in `carry`.

    A span has a `kind`, a `start` and an exclusive `end` in code points. Spans are sorted by type
    in `ENTITY_TYPES` order and then by start. Matches of one type are leftmost and non-overlapping;
    those that fail validation are dropped and count as negative examples for their contexts.
    `known` may supply additional seeds, such as customer numbers, in a `value` column.

    A null or empty text has no spans, and long texts are searched in full. Rows with null or
    duplicate ids each get their own spans, and duplicates add no weight to a context. Other columns
    may have any name. Empty input gives an empty result.
    """
    passthrough_cols = {f"_{i}": identifier(name) for i, name in enumerate(carry)}
    texts = select_id_and_text(
        docs, *(f"{name} AS {alias}" for alias, name in passthrough_cols.items())
    )
    row_id_sql = "monotonically_increasing_id() AS row_no"
    doc_matches = stage(
        _with_matches(texts).selectExpr(
            row_id_sql, "doc_id", "matches", *passthrough_cols
        )
    )
    with temporary_tables(docs.sparkSession) as stage_temp:
        mentions = stage_temp(_extract_mentions(doc_matches))
        declared_values = _get_declared_values(mentions, known)
        learned_values = discover_personal_values(
            texts, mentions, declared_values, trust, stage_temp
        ).select("value")
        learned_mentions = join_lookup(
            mentions.filter("is_seed IS NULL"), learned_values, ["value"], ["row_no"]
        )
        sorted_spans_sql = "sort_array(collect_list(struct(kind_no, start, end)))"
        type_names = string_array_literal(
            entity_type.name for entity_type in ENTITY_TYPES
        )
        labeled_spans_sql = f"transform({sorted_spans_sql}, s -> ({type_names}[s.kind_no], s.start, s.end))"
        personal_mentions = mentions.filter("is_seed").unionByName(learned_mentions)
        spans = stage(
            aggregate(
                personal_mentions,
                ["row_no"],
                spans=f"cast({labeled_spans_sql} AS {_SPANS_TYPE})",
            )
        )
    return doc_matches.join(spans, "row_no", "left").selectExpr(
        "doc_id",
        f"coalesce(spans, cast(array() AS {_SPANS_TYPE})) AS spans",
        *(f"{alias} AS {name}" for alias, name in passthrough_cols.items()),
    )


def redact(
    docs: DataFrame,
    known: DataFrame | None = None,
    trust: PatternThresholds = DEFAULT_PATTERN_THRESHOLDS,
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with its entity type in brackets.

    Overlapping spans are merged and take the type of the earliest one. A null text stays null.
    """
    detected = find_personal_data(
        with_original_row(docs), known, trust, carry=["original"]
    )
    sorted_spans_sql = (
        "sort_array(transform(spans, s -> struct(s.start, s.end, s.kind)))"
    )
    redact_span_sql = """struct(if(s.start < done.upto, done.text, concat(
        done.text, substr(text, done.upto + 1, s.start - done.upto), '[', s.kind, ']')) AS text,
        greatest(done.upto, s.end) AS upto)"""
    redacted_text_sql = f"""aggregate({sorted_spans_sql}, struct('' AS text, 0L AS upto), (done, s) -> {redact_span_sql},
        done -> concat(done.text, substr(text, done.upto + 1)))"""
    row = col("original").withField("text", expr(redacted_text_sql))
    return (
        with_columns(detected, text="original.text")
        .select(row.alias("row"))
        .select("row.*")
    )

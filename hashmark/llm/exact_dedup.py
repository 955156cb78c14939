"""Exact text deduplication with progressive candidate filtering.

A text with a unique length cannot have a duplicate, and neither can one with a unique combination
of length and prefix. Only the candidates left after both filters are fully hashed and shuffled.
Each step passes its candidates to the next as a fixed-size broadcast bitmap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hashmark.functions.quoting import identifier
from hashmark.llm.texts import select_id_and_text, with_original_row
from hashmark.operators.frames import aggregate, with_columns
from hashmark.operators.joins import join_lookup
from hashmark.operators.prefilter import SIEVE_BITS, Sieve
from hashmark.workspace import Stage, stage, temporary_tables

PREFIX_CHARS = 256

FULL_HASH = "unhex(sha2(text, 256))"


class ExactDuplicates:
    """Groups identical texts in `docs` and keeps the row with the largest id in each group.

    Texts are compared in full, without normalization or truncation, except that null and empty
    texts form one group. Non-null ids take priority over null ids. If rows tie on text and id,
    exactly one is kept. Other columns may have any name, and empty input produces empty output.

    Args:
        prefix_chars: Number of leading characters hashed by the prefix filter.
        keep_largest: If false, keep the row with the smallest id instead.
        sieve_bits: Size of the prefilter bitmaps. An undersized bitmap causes more texts to be
            hashed but does not affect the result.

    Attributes:
        n_bytes: Total size of all texts in bytes.
    """

    def __init__(
        self,
        docs: DataFrame,
        prefix_chars: int = PREFIX_CHARS,
        keep_largest: bool = True,
        sieve_bits: int = SIEVE_BITS,
    ) -> None:
        self._docs = docs
        self._merit = "doc_id" if keep_largest else "~doc_id"
        self._head = {
            "length": "octet_length(text)",
            "prefix": f"xxhash64(left(text, {prefix_chars:d}))",
        }
        with temporary_tables(docs.sparkSession) as materialize:
            fingerprints = materialize(
                with_columns(select_id_and_text(docs), **self._head).select(*self._head)
            )
            self.n_bytes = fingerprints.selectExpr("coalesce(sum(length), 0)").first()[
                0
            ]
            same_length = Sieve.of_repeats(
                fingerprints, ["length"], sieve_bits, materialize
            ).caught(fingerprints)
            self._same_head = Sieve.of_repeats(
                same_length, list(self._head), sieve_bits
            )

    def report(self, carry: Sequence[str] = ()) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and the `carry` columns for each row."""
        passthrough = {
            f"_{index}": identifier(name) for index, name in enumerate(carry)
        }
        df = select_id_and_text(
            self._docs, *(f"{name} AS {alias}" for alias, name in passthrough.items())
        )
        hashed = stage(
            self._same_head.mark(with_columns(df, **self._head), "survives").selectExpr(
                "doc_id",
                "monotonically_increasing_id() AS row_no",
                f"if(survives, {FULL_HASH}, NULL) AS digest",
                *passthrough,
            )
        )
        candidates = hashed.filter("digest IS NOT NULL")
        winner_expr = f"max(struct({self._merit} AS merit, row_no, doc_id))"
        groups = stage(
            aggregate(candidates, ["digest"], group_size="count(*)", winner=winner_expr)
        )
        restored_columns = [f"{alias} AS {name}" for alias, name in passthrough.items()]
        grouped = join_lookup(candidates, groups, ["digest"], ["row_no"]).selectExpr(
            *("doc_id", "winner.doc_id AS keep_id", "group_size"),
            *("row_no = winner.row_no AS kept", *restored_columns),
        )
        unique_docs = hashed.filter("digest IS NULL")
        return grouped.union(
            unique_docs.selectExpr("doc_id", "doc_id", "1L", "true", *restored_columns)
        )

    def distinct(self, keep: Stage | None = None) -> DataFrame:
        """Return one unmodified row per text, breaking ties on id with a hash of the whole row.

        If the result will be read more than once, pass `keep` to materialize the shuffled part.
        """
        df = with_columns(with_original_row(self._docs), **self._head)
        candidates = self._same_head.caught(df).selectExpr(
            f"{FULL_HASH} AS digest",
            f"struct({self._merit}, xxhash64(to_json(original))) AS merit",
            "original",
        )
        deduplicated = aggregate(
            candidates, ["digest"], original="max_by(original, merit)"
        )
        deduplicated = deduplicated.select("original.*")
        unique_docs = self._same_head.passed(df).select("original.*")
        return unique_docs.union(keep(deduplicated) if keep else deduplicated)


def drop_exact_duplicates(docs: DataFrame, keep: Stage | None = None) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. See `ExactDuplicates`."""
    return ExactDuplicates(docs).distinct(keep)

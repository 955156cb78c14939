"""Small synthetic corpora with many edge cases."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hashmark.workspace import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = """original digest length prefix size draw words marks reason kept ids block row_no spans
    holder name position _0 _word _salt statistics host a.b""".split()

STOPWORDS = {
    "en": "the of and to a in is that it for",
    "de": "der die und in den von zu das mit für",
}


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences that mix synthetic words with the language's stopwords."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(STOPWORDS[lang].split())
        return "".join(rng.choices("ta ro mi ne ku sel an or ist ve".split(), k=3))

    sentences = (
        [generate_word() for _ in range(min(12, remaining))]
        for remaining in range(n_words, 0, -12)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def make_edge_case_documents() -> list[tuple]:
    """Build rows with nulls in each column, empty and huge texts, and duplicate texts, rows and IDs."""
    normal_rows = [
        (n, generate_text(n, 20 + 7 * n), "en", f"s{n % 3}") for n in range(30)
    ]
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "É\u00a0é \u2003 競技場 🏈\x00 x\u0085y",
    ]
    texts += [
        "a  <|endoftext|>b 's <|ENDOFTEXT|>\n\n c ",
        generate_text(99, 30_000),
        "z" * 70_000,
    ]
    edge_case_rows = [
        (100 + n, text, None, [None, "", "s0"][n % 3]) for n, text in enumerate(texts)
    ]
    duplicate_text_rows = [
        (doc_id, normal_rows[0][1], "en", "s1")
        for doc_id in (-(2**63), 2**63 - 1, None)
    ]
    duplicate_id_rows = [normal_rows[1]] * 2 + [
        (2, generate_text(77, 40), "en", "s2"),
        (None, generate_text(78, 40), "en", "s2"),
    ]
    return normal_rows + edge_case_rows + duplicate_text_rows + duplicate_id_rows


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from `rows`, adding every column in `CONFLICTING_COLUMNS`."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return (
        create_small_df(spark, padded_rows, DOCUMENT_SCHEMA)
        .repartition(n_partitions)
        .select("*", *extra_columns)
    )

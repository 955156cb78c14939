"""Test PII detection against reference Python regexes. All addresses and numbers are synthetic."""

import random
import re

from hashmark.llm.bootstrapping import PatternThresholds
from hashmark.llm.personal_data import find_personal_data, redact
from hashmark.workspace import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_documents


def get_reversed_digits(value):
    return [int(character) for character in reversed(value) if character.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(get_reversed_digits(value))
    )
    return 13 <= len(get_reversed_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(get_reversed_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"  ..-+@_(\n🏈é٣07",
    "a@b.c",
    "1.2.3.4",
    "256",
    "0000000000001",
    "+1 (555) 010-0199",
]
FRAGMENTS += ["4111 1111 1111 1111", "4222222222222", "x"]


def find_reference_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(
            pattern, text if re.search("[0-9@]", text or "") else ""
        )
        if is_valid(match[0])
    )


def detect_identifiers(spark, texts, **options):
    detections = find_personal_data(
        documents(spark, list(enumerate(texts))), **options
    ).collect()
    spans = (
        (texts[doc_id], span) for doc_id, doc_spans in detections for span in doc_spans
    )
    return {
        text[span.start : span.end] for text, span in spans if span.kind == "identifier"
    }


def test_builtin_patterns_return_leftmost_valid_matches(spark):
    rng = random.Random(0)
    rows = make_edge_case_documents() + [
        (n, "".join(rng.choices(FRAGMENTS, k=25))) for n in range(600)
    ]
    detections = find_personal_data(documents(spark, rows)).collect()
    builtin_spans = (
        (
            doc_id,
            repr(tuple(tuple(span) for span in spans if span.kind != "identifier")),
        )
        for doc_id, spans in detections
    )
    assert_same_rows(
        builtin_spans,
        [(doc_id, repr(find_reference_spans(text))) for doc_id, text, *_ in rows],
    )


def test_long_runs_avoid_stack_overflow_and_quadratic_time(spark):
    runs = [
        "7" * 300_000,
        "a" * 300_000,
        "1 " * 150_000,
        "a." * 150_000,
        "a@b.c " * 20_000,
    ]
    rows = [(doc_id, f"{run}, x@y.z") for doc_id, run in enumerate(runs)]
    detections = sorted(find_personal_data(documents(spark, rows)).collect())
    assert [len(row.spans) for row in detections] == [1, 1, 1, 1, 20_001]
    assert [row.spans[-1].end for row in detections] == [len(text) for _, text in rows]


def test_bootstraps_identifiers_from_seed_contexts_over_multiple_rounds(
    never_broadcasting,
):
    handles = [f"@owl_{n}" for n in range(4)]
    texts = [f"Reach me at user{n}@mail.invalid" for n in range(12)]
    texts += [f"reach me at {handle}" for handle in [*handles, "555 010 0199"]]
    texts += [f"Nickname: {handle}" for handle in [*handles, "elk-2077"]]
    texts += [f"Part of the 10.0.0.{n}" for n in range(9)] + [
        "Part of the 2024-release"
    ]
    texts += ["part of the whole " * 200, "Order 12345678", "Reach me at 999.1.1.1"]
    texts += ["Signed a@b.invalid"] * 50 + [f"Signed v{n}.0-beta" for n in range(2)]
    first_round = {*handles, "555 010 0199"}
    assert (
        detect_identifiers(
            never_broadcasting, texts, trust=PatternThresholds(max_rounds=1)
        )
        == first_round
    )
    assert detect_identifiers(never_broadcasting, texts) == first_round | {"elk-2077"}


def test_uses_known_values_as_seeds(spark):
    identifiers = [f"KD-4471{n}" for n in range(5)]
    known_df = create_small_df(
        spark, [(value,) for value in [*identifiers[:4], None]], "value string"
    )
    assert detect_identifiers(
        spark, [f"{n} is overdue" for n in identifiers], known=known_df
    ) == set(identifiers)


def test_learns_value_formats_from_pii_fields_except_plain_numbers(spark):
    secrets = [f"{random.Random(n).getrandbits(96):024x}" for n in range(6)]
    passports = [f"C{n}0471100" for n in range(5)]
    accounts = [f"7700{n}12" for n in range(4)]
    fields = [
        'API_KEY="{}"',
        "'password': '{}'",
        "secret = {}",
        "Token:{}",
        "access-key: {}",
    ]
    texts = [field.format(secret) for field, secret in zip(fields, secrets)] + [
        f"I pasted {secrets[5]} here"
    ]
    texts += [f"Passport no.: {n}" for n in passports[:4]] + [
        f"Found {passports[4]} on the bus"
    ]
    texts += [f"Account number: {n}" for n in accounts] + ["A town of 1234567 people"]
    texts += [
        "The secret 1990s-era plan",
        "subtoken = ab-12-cd",
        "Release v2.10.3 is out",
    ]
    assert detect_identifiers(spark, texts) == {*secrets, *passports, *accounts}


def test_redacts_overlapping_spans_once(spark):
    docs = documents(
        spark, [(1, "🏈 a@1.2.3.4 or +1 555 010 0199."), (2, "plain"), (3, None)]
    )
    redacted_df = redact(docs)
    assert redacted_df.columns == docs.columns
    texts_df = redacted_df.orderBy("doc_id").select("text")
    assert texts_df.collect() == [("🏈 [email] or [phone].",), ("plain",), (None,)]


def test_empty_input_returns_no_detections(spark):
    assert find_personal_data(documents(spark, [])).collect() == []

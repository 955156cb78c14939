"""Tests for request body parsing against Python's JSON parser. All bodies are synthetic."""

import json
import random
import re

from hashmark.operators.requests import REQUEST_FIELDS, parse_bodies

TEAM_FIELDS = '"home_team": "OWL", "away_team": ""'
FIELDS = [
    *(
        f'"spread": {value}'
        for value in ["-50", "5e1", "50.01", "1e999", "-0", "1E-400", "9" * 50]
    ),
    *(
        f'"spread": {value}'
        for value in ["NaN", "-Infinity", "01", "+1", ".5", "1.", "0x1"]
    ),
    *(
        f'"spread": "{value}"'
        for value in ["-3.5", "1e1", " 3", "3\\n", "+3", "03", "NaN", "", "51"]
    ),
    *(
        f'"spread": {value}'
        for value in ["null", "true", "[3]", '{"a": 1}', '"null"', '"\\u0033"']
    ),
    *(
        f'"location": {value}'
        for value in ["null", "7", "false", "{}", '"7"', "'x'", '"a\\qb"']
    ),
    '"location": "a\tb"',
    '"location": " \\"\\\\ \\u00e9 \\ud83c\\udfc8 %s "',
    '"location": {"a": 1, "a": 2}',
    '"location": {"a": 1, "a": 2}, "location": "last"',
    '"home_team": null',
    '"home_team": 5, "home_team": "ELK"',
    '"home\\u005fteam": "YAK"',
    '"Home_Team": 5, "SPREAD": 99',
    '"client": {"spread": 99, "spread": [{}], "home_team": 1}',
    '"client": [1,]',
    '"client": "\\x"',
    '"seal": {"a": 1}, "fault": "none", "items": 3',
    "spread: 3",
    "/* note */",
    "",
]
VALID_BODY = f"{{{TEAM_FIELDS}}}"
BODIES = [
    *(f"{{{TEAM_FIELDS}, {field}}}" for field in FIELDS),
    *(
        VALID_BODY + suffix
        for suffix in [
            "",
            " \r\n\t",
            "x",
            "}",
            "]",
            "]}",
            ",",
            VALID_BODY,
            f",{VALID_BODY}",
            "\0",
        ]
    ),
    *(
        prefix + VALID_BODY
        for prefix in ["\n ", "\ufeff", "\xa0", "1,", '{}], "items": [{}, ']
    ),
    *[
        None,
        "",
        " ",
        "null",
        "3",
        '""',
        '"OWL"',
        "{}",
        "[]",
        f"[{VALID_BODY}]",
        json.dumps(VALID_BODY),
    ],
]


def get_expected_parse_result(body):
    """Return the expected verdict for a request body, followed by its parsed fields if valid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        request = json.loads(body, parse_constant=reject_constant, parse_int=float)
    except (TypeError, ValueError):
        request = None
    if not isinstance(request, dict):
        return ["bad_json"]
    home, away, game, location, spread = map(request.get, REQUEST_FIELDS)
    if not (isinstance(home, str) and isinstance(away, str)):
        return ["bad_team"]
    if not (isinstance(game, str | None) and isinstance(location, str | None)):
        return ["bad_field"]
    if isinstance(spread, str) and re.fullmatch(
        r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", spread
    ):
        spread = float(spread)
    if not (spread is None or (isinstance(spread, float) and abs(spread) <= 50)):
        return ["bad_spread"]
    # UTF-8 cannot encode an unpaired surrogate, so it is replaced with a question mark.
    string_fields = [
        text and text.encode(errors="replace").decode()
        for text in (home, away, game, location)
    ]
    return ["ok", *string_fields, spread]


def corrupt_body(body, rng):
    """Replace a random slice of the body with a JSON fragment; either may be empty."""
    start = rng.randrange(len(body))
    fragment = rng.choice(["", "", *'{}[]",:\\ 0e-', "null", '"x":', "},{"])
    return body[:start] + fragment + body[start + rng.choice([0, 1, 1, 5, 999]) :]


def test_verdicts_and_fields_follow_standard_json(spark):
    rng = random.Random(3)
    bodies = BODIES + [corrupt_body(body, rng) for body in BODIES * 100 if body]
    parsed_df = parse_bodies(
        spark.createDataFrame([(body,) for body in bodies], "body string")
    )
    actual = {
        body: rest
        for body, *rest in parsed_df.select(
            "body", "verdict", *REQUEST_FIELDS
        ).collect()
    }
    mismatches = {
        body: row
        for body, row in actual.items()
        if row != (get_expected_parse_result(body) + [None] * 5)[:6]
    }
    assert mismatches == {}
    assert len({row[0] for row in actual.values()}) == 5

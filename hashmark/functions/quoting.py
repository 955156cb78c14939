"""Format Python values as SQL identifiers and literals."""

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Build a string literal, escaping `$` to prevent Spark's `${...}` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def string_array_literal(values: Iterable[str]) -> str:
    """Build an array literal that is typed as `array<string>` even when empty."""
    return f"cast(array({', '.join(map(text_literal, values))}) AS array<string>)"


def double_literal(number: float) -> str:
    """Build a double literal that round-trips to exactly `number`."""
    return f"double('{float(number)!r}')"

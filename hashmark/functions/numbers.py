"""SQL expressions for parsing numbers and handling null, NaN and infinite values."""

from hashmark.functions.quoting import double_literal

_DECIMAL_NUMBER = r"\A *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"
_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?\z"


def is_finite(number: str) -> str:
    """Test for a finite value, propagating null. Relies on Spark ordering NaN above infinity."""
    return f"abs(double({number})) < double('inf')"


def finite(number: str) -> str:
    """Cast to double, replacing NaN and infinities with null."""
    return f"if({is_finite(number)}, double({number}), NULL)"


def clip_to_bounds(number: str, bounds: tuple[float, float] | None) -> str:
    """Clip finite values to `bounds`. Non-finite values become null instead of being clipped."""
    if bounds is None:
        return finite(number)
    low, high = map(double_literal, bounds)
    return f"if({is_finite(number)}, least(greatest(double({number}), {low}), {high}), NULL)"


def parse_decimal(expr: str) -> str:
    """Parse a finite ASCII decimal number, allowing surrounding spaces. Invalid input yields null.

    This is stricter than a cast, which also accepts 'NaN', '1d' and hexadecimal numbers.
    """
    return _parse_matching(expr, _DECIMAL_NUMBER)


def parse_json_number(expr: str) -> str:
    """Parse a finite number in strict JSON syntax. Invalid input yields null."""
    return _parse_matching(expr, _JSON_NUMBER)


def _parse_matching(expr: str, pattern: str) -> str:
    return f"CASE WHEN {expr} RLIKE r'{pattern}' THEN {finite(f'try_cast({expr} AS double)')} END"

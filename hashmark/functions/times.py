"""SQL expressions for UTC date and time parts, independent of the session time zone."""

_HOUR_MICROS = 3_600_000_000


def utc_date(timestamp: str) -> str:
    """Extract the UTC date from a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_year(timestamp: str) -> str:
    """Extract the UTC year from a timestamp."""
    return f"year({utc_date(timestamp)})"


def utc_month_start(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its UTC month."""
    return f"trunc({utc_date(timestamp)}, 'month')"


def utc_hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = f"unix_micros({timestamp})"
    return f"timestamp_micros({micros} - pmod({micros}, {_HOUR_MICROS}))"

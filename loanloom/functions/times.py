"""Date and time expressions in UTC, independent of the session time zone."""

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_number(timestamp: str, period_micros: int) -> str:
    """Build an expression for the number of periods since the Unix epoch, rounded down."""
    micros = f"unix_micros({timestamp})"
    return f"(({micros} - pmod({micros}, {period_micros}L)) DIV {period_micros}L)"


def period_start(timestamp: str, period_micros: int) -> str:
    """Build an expression that floors the timestamp to the start of its epoch-aligned period."""
    return f"timestamp_micros({period_number(timestamp, period_micros)} * {period_micros}L)"


def utc_date(timestamp: str) -> str:
    """Build an expression for the timestamp's UTC date."""
    return (
        f"date_from_unix_date(CAST({period_number(timestamp, MICROS_PER_DAY)} AS INT))"
    )

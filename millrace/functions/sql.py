"""DuckDB equivalents of the parsing functions, shared by the reference queries that jobs are tested against.

All of these queries assume DuckDB's time zone is UTC.
"""


def trim(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def is_number(expr: str) -> str:
    """Return SQL that checks whether ``expr`` is a finite decimal number."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"(regexp_full_match({expr}, '{pattern}') AND coalesce(isfinite(try_cast({expr} AS DOUBLE)), false))"


def number(expr: str) -> str:
    """Return SQL that parses the decimal string ``expr`` as a finite double, or null if invalid."""
    return f"CASE WHEN {is_number(expr)} THEN try_cast({expr} AS DOUBLE) END"


def instant(expr: str, require_time: bool = False) -> str:
    """Return SQL that parses ``expr`` as an ISO 8601 timestamp, or null if invalid."""
    time_pattern = r"([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)"
    pattern = r"\d{4}-\d\d-\d\d" + time_pattern + ("" if require_time else "?")
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS TIMESTAMPTZ) END"

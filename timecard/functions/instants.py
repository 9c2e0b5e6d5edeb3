"""ISO-8601 instants with offsets, the hour on an event's own clock, and ISO output.

An instant is a string of the form YYYY-MM-DDTHH:MM:SS, an optional fraction,
and either 'Z' or a +HH:MM / -HH:MM offset. Anything else, including strings
without an offset and impossible calendar dates, is null. Spark's timestamp
parser alone is too lenient (it accepts a missing offset), so a pattern gates it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(c: str | Column) -> Column:
    """Parse an ISO-8601 string with offset to a UTC instant; null when malformed."""
    s = _col(c)
    return F.when(s.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(s))


def wall_clock_hour(iso: str | Column, parsed: str | Column) -> Column:
    """Hour written in the string (its own offset's clock), when the instant parses."""
    return F.when(_col(parsed).isNotNull(), F.substring(_col(iso), 12, 2).cast("int"))


def iso_with_offset(iso: str | Column, parsed: str | Column) -> Column:
    """The instant written as YYYY-MM-DDTHH:MM:SS±HH:MM in the string's own offset.

    The fraction is dropped and 'Z' is written as +00:00. Null when the
    instant does not parse.
    """
    s = _col(iso)
    offset = F.regexp_extract(s, r"(Z|[+-]\d{2}:\d{2})$", 1)
    offset = F.when(offset == "Z", F.lit("+00:00")).otherwise(offset)
    return F.when(_col(parsed).isNotNull(), F.concat(F.substring(s, 1, 19), offset))


def instant_sql(expr: str) -> str:
    """The same instant rule as a DuckDB expression, for reference queries."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})') "
        f"THEN TRY_CAST({expr} AS TIMESTAMPTZ) END)"
    )

"""Model text and term extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal run of two or more Unicode letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def event_text(summary: str = "summary", description: str = "description") -> Column:
    """Title, one space, then the body or ''; null when the title is null."""
    return F.concat(F.col(summary), F.lit(" "), F.coalesce(F.col(description), F.lit("")))


def terms(text: str | Column) -> Column:
    """Array of the terms of the lower-cased text; empty for a null text."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_extract_all(F.lower(t), F.lit(TERM_PATTERN), 0), F.array().cast("array<string>"))

"""A broadcast that checks the size first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension may have to be broadcast explicitly.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark `df` for broadcast when a count shows it has at most `max_rows` rows.

    Above the bound the frame is returned unmarked and the join shuffles as
    usual (the adaptive planner may still broadcast it from runtime sizes).
    The check reads at most max_rows + 1 rows.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df

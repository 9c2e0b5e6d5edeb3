"""Attendee-list fields, all as JVM-side array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDINALS = ["first", "second", "third", "fourth", "fifth"]


def attendee_count(attendees: str = "attendees") -> Column:
    """Number of list elements, counting those without an e-mail; 0 without a list."""
    return F.coalesce(F.size(F.col(attendees)), F.lit(0)).cast("int")


def attendee_list(attendees: str = "attendees") -> Column:
    """Non-null e-mails in list order joined by ', '; '' without a list."""
    return F.coalesce(F.array_join(F.col(f"{attendees}.email"), ", "), F.lit(""))


def nth_attendee(n: int, attendees: str = "attendees") -> Column:
    """E-mail at zero-based position n; '' past the end or without a list.

    An element present at n without an e-mail gives null.
    """
    a = F.col(attendees)
    return F.when(F.coalesce(F.size(a), F.lit(0)) > n, F.get(a, n)["email"]).otherwise(F.lit(""))


def nth_attendee_columns(attendees: str = "attendees") -> list[Column]:
    return [nth_attendee(i, attendees).alias(f"{name}_attendee") for i, name in enumerate(ORDINALS)]


def own_response(attendees: str = "attendees") -> Column:
    """The owner's own answer: 'accepted' without a list, else the first self entry's status.

    Null when no element has self true, including an empty list.
    """
    a = F.col(attendees)
    mine = F.filter(a, lambda x: x["self"].eqNullSafe(True))
    return F.when(a.isNull(), F.lit("accepted")).otherwise(F.get(mine, 0)["responseStatus"])

"""Date handling for ISO date text and UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MICROS_PER_DAY = 86_400_000_000


def iso_date(col: Column | str) -> Column:
    """Parse text as a ``YYYY-MM-DD`` calendar date, else NULL.

    Impossible dates (``2023-02-30``), other layouts (``31/12/2022``),
    one-digit fields (``2024-06-1``), surrounding spaces and the empty string
    all give NULL rather than an error or a lenient guess.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / MICROS_PER_DAY).cast("int"))


def as_of_date(as_of: str | None) -> Column:
    """The reference day of a rule: a fixed ISO date, or today when omitted."""
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")

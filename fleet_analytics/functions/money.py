"""Money values: exact decimals, narrowed to their target precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def to_decimal(col: Column | str, precision: int, scale: int) -> Column:
    """Cast to ``decimal(precision, scale)``; a value that doesn't fit is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(T.DecimalType(precision, scale))


def fits_decimal(col: Column | str, precision: int, scale: int) -> Column:
    """True when a non-NULL value fits ``decimal(precision, scale)``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | to_decimal(c, precision, scale).isNotNull()

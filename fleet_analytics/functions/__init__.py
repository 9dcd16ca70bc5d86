"""Column-level helpers: text comparison, strict dates and money fitting."""

from fleet_analytics.functions.dates import iso_date, utc_date
from fleet_analytics.functions.money import fits_decimal, to_decimal
from fleet_analytics.functions.text import ci, regroup_spellings, same_text

__all__ = ["ci", "fits_decimal", "iso_date", "regroup_spellings", "same_text", "to_decimal", "utc_date"]

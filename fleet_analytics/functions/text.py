"""Text comparison that ignores case and accents but not spaces.

Category values in the hire data are free text: ``Sedan``, ``sedan`` and
``SEDAN`` name one type, ``Coupé`` and ``Coupe`` another, while ``Sedan ``
(with a trailing space) is a different value.  Spark's ICU collation
``UNICODE_CI_AI`` gives exactly that equality, prefix and substring test, and
it runs inside the JVM with whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ci(col: Column | str) -> Column:
    """The column under the case- and accent-insensitive collation."""
    return F.collate(_as_column(col), CASE_ACCENT_INSENSITIVE)


def same_text(col: Column | str, value: str) -> Column:
    """``col`` equals ``value`` ignoring case and accents (NULL stays NULL)."""
    return ci(col) == F.lit(value)


def regroup_spellings(spellings: DataFrame, col: str, *aggs: Column) -> DataFrame:
    """Merge the spellings of one value into a group labelled by the smallest.

    ``spellings`` must already hold one row per exact spelling (a plain hash
    aggregate, cheap at any scale).  Grouping on a collated key cannot use the
    hash aggregate, so the collated regrouping is kept to this small table.
    The label is the smallest spelling in code-point order; NULL is its own
    group, labelled NULL.
    """
    return (
        spellings.groupBy(ci(col).alias("_spelling_group"))
        .agg(F.min(col).alias(col), *aggs)
        .drop("_spelling_group")
    )

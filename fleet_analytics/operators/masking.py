"""Copies of the personal tables that name nobody but join and count as before."""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_analytics import schema as S
from fleet_analytics.functions.dates import iso_date
from fleet_analytics.sources.database import HireDatabase

# Columns to mask by table.  ``card_number`` is one column over both of its tables.
PERSONAL_COLUMNS = {
    "rental_customer": ("customer_name", "customer_surname", "customer_phone", "customer_email"),
    "employee": ("employee_name", "employee_surname", "employee_phone", "employee_email"),
    "address": ("street_name",),
    "card": ("card_number",),
    "banking_information": ("card_number", "account_number"),
}
LONGEST = 22  # characters of a pseudonym, 132 bits, where the column has room for them
ATTEMPTS = 20


def pseudonym(name: str, width: int, secret: str, attempt: int) -> Column:
    """The value of column ``name`` as the start of a keyed digest; NULL stays NULL.

    The secret enters by its digest.  Spark's plans and logs show that digest, so they need
    the same care as the secret.
    """
    key = sha256(secret.encode()).hexdigest()
    keyed = F.concat(F.lit(f"{key}:{name}:{attempt}:"), F.col(name))
    return F.substring(F.base64(F.unhex(F.sha2(keyed, 256))), 1, min(width, LONGEST))


def clashing_columns(tables: dict[str, DataFrame], masks: dict[str, Column]) -> list[str]:
    """Columns in which two values share a pseudonym, or a pseudonym is also a value."""
    values = [
        tables[t].where(F.col(c).isNotNull()).select(F.lit(c).alias("name"), F.col(c).alias("value"), masks[c].alias("mask"))
        for t, columns in PERSONAL_COLUMNS.items()
        for c in columns
        if c in masks
    ]
    values = reduce(DataFrame.union, values).distinct()
    texts = [F.struct(F.col(c).alias("text"), F.lit(made).alias("made")) for c, made in (("value", 0), ("mask", 1))]
    texts = values.select("name", F.explode(F.array(*texts)).alias("one")).select("name", "one.*")
    uses = texts.groupBy("name", "text").agg(F.count(F.lit(1)).alias("uses"), F.sum("made").alias("made"))
    return [r.name for r in uses.where("uses > 1 AND made > 0").select("name").distinct().collect()]


def mask_personal(db: HireDatabase, secret: str) -> dict[str, DataFrame]:
    """The five personal tables with pseudonyms for names, contacts, streets and numbers.

    Equal values of a column get the same pseudonym and different values different ones.
    Narrow columns hold short pseudonyms, of which two may clash in a very large table; the
    whole column then takes the next series, so the same tables and secret always give the
    same result.  Birth dates keep their year only, and invalid ones become NULL.
    """
    tables = {name: db.raw(name) for name in PERSONAL_COLUMNS}
    width = {c: S.column(t, c).width for t, columns in PERSONAL_COLUMNS.items() for c in columns}
    masks, open_columns = {}, list(width)
    for attempt in range(ATTEMPTS):
        tried = {c: pseudonym(c, width[c], secret, attempt) for c in open_columns}
        open_columns = clashing_columns(tables, tried)
        masks |= {c: mask for c, mask in tried.items() if c not in open_columns}
        if not open_columns:
            break
    else:
        raise ValueError(f"too many different values for distinct pseudonyms: {', '.join(sorted(open_columns))}")
    masked = {t: rows.withColumns({c: masks[c] for c in PERSONAL_COLUMNS[t]}) for t, rows in tables.items()}
    year = F.trunc(iso_date("customer_date_of_birth"), "year")
    masked["rental_customer"] = masked["rental_customer"].withColumn("customer_date_of_birth", year)
    return masked

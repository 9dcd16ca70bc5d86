"""Customers over time: who comes back, and erasing those who don't."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_analytics.functions.dates import iso_date
from fleet_analytics.operators.deletes import clear_references
from fleet_analytics.sources.database import HireDatabase


def customer_retention(db: HireDatabase) -> DataFrame:
    """Per month of first rental, the share of customers renting in each later month.

    A customer's rentals are first reduced to the set of months they start in, which
    every map task combines, so an account with very many rentals costs no more than
    one with a few per month.  Rentals without a customer or a valid start date don't
    count; every status does.
    """
    month = F.trunc(iso_date("rental_start_date"), "month")
    started = db.current_rentals().where(F.col("customer_id").isNotNull()).select("customer_id", month.alias("month"))
    months = started.where(F.col("month").isNotNull()).groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    # All of a cohort's customers are active in its own month.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month",
        since.cast("int").alias("months_since"),
        size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / size).alias("retention"),
    )


def inactive_customers(db: HireDatabase, cutoff: str) -> DataFrame:
    """Customers whose rentals all ended before ``cutoff``, with the rows that name them.

    A rental without a valid end date keeps its customer, as does having no rental at
    all.  Returns ``customer_id``, ``customer_rows``, ``bank_rows`` and
    ``rentals_unlinked``.
    """
    rentals = db.current_rentals().select("customer_id", iso_date("rental_end_date").alias("end"))
    rentals = rentals.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals_unlinked"), F.count("end").alias("ended"), F.max("end").alias("last_end")
    )
    over = rentals.where((F.col("ended") == F.col("rentals_unlinked")) & (F.col("last_end") < F.lit(cutoff).cast("date")))
    rows = lambda table, name: db.raw(table).groupBy("customer_id").agg(F.count(F.lit(1)).alias(name))
    return (
        over.join(rows("rental_customer", "customer_rows"), "customer_id")
        .join(rows("banking_information", "bank_rows"), "customer_id", "left")
        .select("customer_id", "customer_rows", F.coalesce("bank_rows", F.lit(0)).alias("bank_rows"), "rentals_unlinked")
    )


def _unshared(column: str, gone: DataFrame, *kept: DataFrame) -> DataFrame:
    """Values of ``column`` that only rows in ``gone`` name."""
    values = gone.where(F.col(column).isNotNull()).select(column).distinct()
    for rows in kept:
        values = values.join(rows.select(column), column, "left_anti")
    return values


def erase_customers(db: HireDatabase, customers: DataFrame) -> dict[str, DataFrame]:
    """The tables without the given customers and what only they refer to.

    Their rentals stay, with the customer set to NULL and all other columns as they
    were, so revenue doesn't change.  A card goes if no remaining bank row names it, an
    address if no remaining customer and no branch does.  Cards and addresses that
    nobody named before stay.
    """
    people, banks = db.raw("rental_customer"), db.raw("banking_information")
    ids = customers.select("customer_id")
    kept_people, gone_people = (people.join(ids, "customer_id", how).select(*people.columns) for how in ("left_anti", "left_semi"))
    kept_banks, gone_banks = (banks.join(ids, "customer_id", how).select(*banks.columns) for how in ("left_anti", "left_semi"))
    cards = _unshared("card_number", gone_banks, kept_banks)
    addresses = _unshared("address_id", gone_people, kept_people, db.raw("branch"))
    return {
        "rental_customer": kept_people,
        "banking_information": kept_banks,
        "rental_transaction": clear_references(db.current_rentals(), "customer_id", ids, "customer_id"),
        "card": db.raw("card").join(cards, "card_number", "left_anti"),
        "address": db.raw("address").join(addresses, "address_id", "left_anti"),
    }

"""Searches and listings over the hire database.

Text predicates ignore case and accents but not spaces (``ci``).  Filters
are written before the joins they restrict, and Catalyst pushes them into
the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_analytics.functions.dates import as_of_date, iso_date
from fleet_analytics.functions.text import ci, same_text
from fleet_analytics.operators.versions import own_shuffle
from fleet_analytics.sources.database import HireDatabase

AVAILABLE = "Available"
RETURNED = "Returned"


def scan_vehicles(db: HireDatabase) -> DataFrame:
    """The typed vehicle table in declared column order."""
    return db.typed("vehicle")


def vehicle_preview(db: HireDatabase, n: int = 2) -> DataFrame:
    """The ``n`` cars with the smallest ids, without the make column.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own
    ``n`` smallest ids, so no full sort of the fleet takes place.
    """
    return db.typed("vehicle").drop("vehicle_make").orderBy("vehicle_id").limit(n)


def search_employees(db: HireDatabase, position: str = "Manager") -> DataFrame:
    """Staff whose position contains ``position``; by default the managers."""
    return (
        db.raw("employee")
        .where(ci("employee_position").contains(position))
        .select("employee_id", "employee_name", "employee_surname", "employee_phone", "employee_email")
    )


def search_customers(
    db: HireDatabase, prefix: str = "A", surname: str = "Brown", or_surname: str = "Wilson"
) -> DataFrame:
    """Customers with (name prefix AND surname) OR the other surname."""
    match = (ci("customer_name").startswith(prefix) & same_text("customer_surname", surname)) | same_text(
        "customer_surname", or_surname
    )
    return db.raw("rental_customer").where(match).select("customer_id", "customer_name", "customer_surname")


def available_vehicles(db: HireDatabase) -> DataFrame:
    """Cars with an availability row whose state is available (a semi join)."""
    available = db.raw("vehicle_availability").where(same_text("vehicle_availability", AVAILABLE))
    return (
        db.raw("vehicle")
        .join(available.select("vehicle_id"), "vehicle_id", "left_semi")
        .select("vehicle_id", "vehicle_type", "vehicle_colour")
    )


def one_row_per_customer(db: HireDatabase) -> DataFrame:
    """Name and surname for each customer id.

    A customer delivered twice may carry two spellings; the row with the
    smallest (name, surname), NULLs first, stands for the customer, so the
    choice is deterministic.
    """
    w = Window.partitionBy("customer_id", own_shuffle("customer_id")).orderBy(
        F.col("customer_name").asc_nulls_first(), F.col("customer_surname").asc_nulls_first()
    )
    return (
        db.raw("rental_customer")
        .select("customer_id", "customer_name", "customer_surname", F.row_number().over(w).alias("_pick"))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def overdue_rentals(db: HireDatabase, as_of: str | None = None, open_only: bool = False) -> DataFrame:
    """Current rentals that ended strictly before ``as_of``, with car and customer.

    Returned rentals count too unless ``open_only``.  A rental without a
    valid end date, a known car or a known customer is left out.  The join on
    the customer key meets one customer holding a large share of rentals;
    adaptive execution splits that skewed partition of the rental side.
    """
    due = db.current_rentals().select(
        "rental_id",
        "vehicle_id",
        "customer_id",
        "rental_status",
        iso_date("rental_end_date").alias("rental_end_date"),
    )
    due = due.where(F.col("rental_end_date") < as_of_date(as_of))
    if open_only:
        due = due.where(~F.coalesce(same_text("rental_status", RETURNED), F.lit(False)))
    cars = db.raw("vehicle").select("vehicle_id", "vehicle_type", "vehicle_colour")
    return (
        due.join(cars, "vehicle_id")
        .join(one_row_per_customer(db), "customer_id")
        .select(
            "rental_id", "rental_end_date", "vehicle_type", "vehicle_colour", "customer_name", "customer_surname"
        )
    )


def customer_rentals(db: HireDatabase, customer_id: int | None = None) -> DataFrame:
    """Rental history with car details, for every customer or for one."""
    rentals = db.current_rentals()
    customers = db.raw("rental_customer").select("customer_id")
    if customer_id is not None:
        rentals = rentals.where(F.col("customer_id") == F.lit(customer_id))
        customers = customers.where(F.col("customer_id") == F.lit(customer_id))
    cars = db.raw("vehicle").select("vehicle_id", "vehicle_type", "vehicle_colour")
    return (
        rentals.join(cars, "vehicle_id")
        .join(customers, "customer_id", "left_semi")
        .select(
            "rental_id",
            "customer_id",
            iso_date("rental_start_date").alias("rental_start_date"),
            iso_date("rental_end_date").alias("rental_end_date"),
            "vehicle_type",
            "vehicle_colour",
        )
    )


def search_vehicles(db: HireDatabase, type_text: str = "sedan", colour: str = "Red") -> DataFrame:
    """Cars whose type contains ``type_text`` or whose colour is ``colour``,
    one row per availability row of the car (cars without one are absent)."""
    cars = db.raw("vehicle").where(ci("vehicle_type").contains(type_text) | same_text("vehicle_colour", colour))
    return cars.join(db.raw("vehicle_availability"), "vehicle_id").select(
        "vehicle_id", "vehicle_type", "vehicle_colour", "vehicle_availability"
    )


def available_sedans(db: HireDatabase, vehicle_type: str = "Sedan") -> DataFrame:
    """Available cars whose whole type is ``vehicle_type``, with their price."""
    cars = db.raw("vehicle").where(same_text("vehicle_type", vehicle_type))
    available = db.raw("vehicle_availability").where(same_text("vehicle_availability", AVAILABLE))
    return cars.join(available, "vehicle_id").select(
        "vehicle_id", "vehicle_type", "vehicle_colour", "vehicle_rental_price"
    )


def employees_by_surname(db: HireDatabase) -> DataFrame:
    """All staff sorted by surname (ignoring case and accents, NULLs first), then id."""
    return (
        db.raw("employee")
        .select("employee_id", "employee_name", "employee_surname")
        .orderBy(ci("employee_surname").asc_nulls_first(), "employee_id")
    )

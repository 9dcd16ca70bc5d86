"""Named searches and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleet_analytics.functions.text import same_text
from fleet_analytics.operators import search as Q
from fleet_analytics.operators.views import publish_sql_names as publish_names, query_view
from fleet_analytics.plans.reports import REPORT_DAY
from fleet_analytics.plans.sql_text import AS_OF, CURRENT_RENTALS, ONE_ROW_PER_CUSTOMER, ci, iso_date
from fleet_analytics.sources.database import open_database


def publish_sql_names(spark: SparkSession, folder: str) -> DataFrame:
    """Publish tables and reports under their SQL names; list them with their rows."""
    return publish_names(open_database(spark, folder), REPORT_DAY)


def scan_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """The typed vehicle table."""
    return Q.scan_vehicles(open_database(spark, folder))


_TYPED_VEHICLE = """vehicle_id, vehicle_colour, vehicle_type, availabilty_id,
       TRY_CAST(vehicle_mileage AS DECIMAL(10,2)) AS vehicle_mileage,
       TRY_CAST(vehicle_rental_price AS DECIMAL(10,2)) AS vehicle_rental_price, maintenance_id"""

SCAN_VEHICLES_SQL = f"SELECT {_TYPED_VEHICLE}, vehicle_make FROM vehicle"


def vehicle_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first two cars by id."""
    return Q.vehicle_preview(open_database(spark, folder), 2)


VEHICLE_PREVIEW_SQL = f"SELECT {_TYPED_VEHICLE} FROM vehicle ORDER BY vehicle_id LIMIT 2"


def search_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Staff whose position contains 'Manager'."""
    return Q.search_employees(open_database(spark, folder), "Manager")


SEARCH_EMPLOYEES_SQL = f"""
SELECT employee_id, employee_name, employee_surname, employee_phone, employee_email
FROM employee WHERE contains({ci('employee_position')}, {ci("'Manager'")})
"""


def search_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers named A... Brown, and every Wilson."""
    return Q.search_customers(open_database(spark, folder), "A", "Brown", "Wilson")


SEARCH_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_name, customer_surname FROM rental_customer
WHERE (starts_with({ci('customer_name')}, {ci("'A'")}) AND {ci('customer_surname')} = {ci("'Brown'")})
   OR {ci('customer_surname')} = {ci("'Wilson'")}
"""


def available_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Cars whose state is available."""
    return Q.available_vehicles(open_database(spark, folder))


AVAILABLE_VEHICLES_SQL = f"""
SELECT vehicle_id, vehicle_type, vehicle_colour FROM vehicle
WHERE vehicle_id IN (SELECT vehicle_id FROM vehicle_availability
                     WHERE {ci('vehicle_availability')} = {ci("'Available'")})
"""


def overdue_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals past their end date on the reporting day, whatever their status."""
    return Q.overdue_rentals(open_database(spark, folder), REPORT_DAY)


def overdue_open_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals past their end date on the reporting day and not returned."""
    return Q.overdue_rentals(open_database(spark, folder), REPORT_DAY, open_only=True)


_OVERDUE = f"""
WITH {CURRENT_RENTALS}, {ONE_ROW_PER_CUSTOMER}
SELECT r.rental_id, {iso_date('r.rental_end_date')} AS rental_end_date, v.vehicle_type, v.vehicle_colour,
       c.customer_name, c.customer_surname
FROM cur r JOIN vehicle v ON v.vehicle_id = r.vehicle_id JOIN cust c ON c.customer_id = r.customer_id
WHERE {iso_date('r.rental_end_date')} < {AS_OF}
"""

OVERDUE_RENTALS_SQL = _OVERDUE

_RETURNED = ci("'Returned'")

OVERDUE_OPEN_RENTALS_SQL = _OVERDUE + f"  AND (r.rental_status IS NULL OR {ci('r.rental_status')} <> {_RETURNED})\n"


def customer_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Rental history with car details for all customers."""
    return Q.customer_rentals(open_database(spark, folder))


CUSTOMER_RENTALS_SQL = f"""
WITH {CURRENT_RENTALS}
SELECT r.rental_id, r.customer_id, {iso_date('r.rental_start_date')} AS rental_start_date,
       {iso_date('r.rental_end_date')} AS rental_end_date, v.vehicle_type, v.vehicle_colour
FROM cur r JOIN vehicle v ON v.vehicle_id = r.vehicle_id
WHERE r.customer_id IN (SELECT customer_id FROM rental_customer)
"""


def search_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Sedans of any kind, and red cars, with their availability."""
    return Q.search_vehicles(open_database(spark, folder), "sedan", "Red")


SEARCH_VEHICLES_SQL = f"""
SELECT v.vehicle_id, v.vehicle_type, v.vehicle_colour, a.vehicle_availability
FROM vehicle v JOIN vehicle_availability a ON a.vehicle_id = v.vehicle_id
WHERE contains({ci('v.vehicle_type')}, {ci("'sedan'")}) OR {ci('v.vehicle_colour')} = {ci("'Red'")}
"""


def available_sedans(spark: SparkSession, folder: str) -> DataFrame:
    """Available sedans with their price."""
    return Q.available_sedans(open_database(spark, folder), "Sedan")


AVAILABLE_SEDANS_SQL = f"""
SELECT v.vehicle_id, v.vehicle_type, v.vehicle_colour, v.vehicle_rental_price
FROM vehicle v JOIN vehicle_availability a ON a.vehicle_id = v.vehicle_id
WHERE {ci('v.vehicle_type')} = {ci("'Sedan'")} AND {ci('a.vehicle_availability')} = {ci("'Available'")}
"""


def employees_by_surname(spark: SparkSession, folder: str) -> DataFrame:
    """All staff sorted by surname."""
    return Q.employees_by_surname(open_database(spark, folder))


EMPLOYEES_BY_SURNAME_SQL = f"""
SELECT employee_id, employee_name, employee_surname FROM employee
ORDER BY {ci('employee_surname')} ASC NULLS FIRST, employee_id
"""


def available_red_sedans(spark: SparkSession, folder: str) -> DataFrame:
    """Available sedans that are red, read through the published view."""
    return query_view(open_database(spark, folder), "available_sedans", same_text("vehicle_colour", "Red"))


_RED = ci("'Red'")

AVAILABLE_RED_SEDANS_SQL = f"SELECT * FROM ({AVAILABLE_SEDANS_SQL}) WHERE {ci('vehicle_colour')} = {_RED}"

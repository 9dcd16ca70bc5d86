"""A small hire database built row by row, with results known by hand.

The rows are the hire database's example data.  Its names, phone numbers, e-mail
addresses, card and account numbers are invented and belong to nobody.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fleet_analytics import schema as S
from fleet_analytics.sources.database import HireDatabase

AS_OF = "2024-06-01"
T0 = dt.datetime(2024, 5, 20, 12, 0, tzinfo=dt.timezone.utc)


def D(x):
    return None if x is None else Decimal(x)


SEED = {
    "vehicle": [
        (301, "Red", "Sedan", None, D("5000.23"), D("350.00"), None, "Toyota"),
        (302, "Blue", "Compact", None, D("4050.00"), D("150.00"), None, "Hyundai"),
        (303, "Black", "SUV", None, D("7235.67"), D("250.00"), None, "Ford"),
    ],
    "address": [
        (1, "123 Main Street", "Johannesburg", "Gauteng", "2000"),
        (2, "456 Oak Avenue", "Cape Town", "Western Cape", "8001"),
        (3, "789 Elm Street", "Durban", "KwaZulu-Natal", "4001"),
    ],
    "branch": [
        (1, 1, "0111234567", "jhbbranch@example.com", 101, "Johannesburg Branch"),
        (2, 2, "0212345678", "ctbranch@example.com", 102, "Cape Town Branch"),
        (3, 3, "0313456789", "dbnbranch@example.com", 103, "Durban Branch"),
    ],
    "employee": [
        (101, "John", "Doe", "0111111111", "john.doe@example.com", "Manager", None),
        (102, "Jane", "Smith", "0212222222", "jane.smith@example.com", "Agent", None),
        (103, "Michael", "Johnson", "031333333", "michael.johnson@example.com", "Mechanic", None),
    ],
    "rental_customer": [
        (201, "Alice", "Brown", "0831112222", "alice.brown@example.com", 1, "1980-05-15", None, 101),
        (202, "David", "Wilson", "0822223333", "david.wilson@example.com", 2, "1992-10-20", None, 102),
        (203, "Sarah", "Taylor", "0843334444", "sarah.taylor@example.com", 3, "1975-12-30", None, 103),
    ],
    "rental_transaction": [
        (501, 201, 301, 101, "2024-05-01", "2024-05-07", D("0.00"), D("100.00"), "Returned", T0),
        (502, 202, 302, 102, "2024-05-10", "2024-05-15", D("0.00"), D("100.00"), "Returned", T0),
        (503, 203, 303, 103, "2024-05-05", "2024-05-12", D("0.00"), D("100.00"), "Not returned", T0),
    ],
    "vehicle_maintenance": [
        (601, 301, "Oil change", 103, "2024-05-01"),
        (602, 303, "Tire rotation", 103, "2024-05-05"),
    ],
    "vehicle_availability": [
        (401, 301, "Good", "Available"),
        (402, 302, "Excellent", "Available"),
        (403, 303, "Fair", "Not available"),
    ],
    "card": [("1234567812345678", "2026-12-31"), ("9876543210987654", "2025-06-30")],
    "banking_information": [
        (201, "ABC Bank", "1234567812345678", "1234567890", "Savings"),
        (202, "XYZ Bank", "9876543210987654", "9876543210", "Checking"),
    ],
    "staff_transfer": [],
    "rental_booking": [],
}


def frame(spark, table, rows):
    return spark.createDataFrame(rows, S.raw_schema(table))


def build(spark, **changes) -> HireDatabase:
    """The seed database, with some tables' rows replaced."""
    tables = dict(SEED)
    tables.update(changes)
    return HireDatabase(spark, frames={t: frame(spark, t, rows) for t, rows in tables.items()})

"""Building blocks for the reference SQL statements (DuckDB dialect)."""

from __future__ import annotations


def ci(expr: str) -> str:
    """Text compared ignoring case and accents but not spaces."""
    return f"lower(strip_accents({expr}))"


def iso_date(expr: str) -> str:
    """Text parsed only as a valid YYYY-MM-DD calendar date, else NULL."""
    return f"(CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_cast({expr} AS DATE) END)"


# Current rentals: the newest recorded version of each rental.
CURRENT_RENTALS = (
    "cur AS (SELECT * FROM rental_transaction "
    "QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY recorded_at DESC) = 1)"
)

# One name per customer id: the smallest (name, surname), NULLs first.
ONE_ROW_PER_CUSTOMER = (
    "cust AS (SELECT customer_id, customer_name, customer_surname FROM rental_customer "
    "QUALIFY row_number() OVER (PARTITION BY customer_id "
    "ORDER BY customer_name ASC NULLS FIRST, customer_surname ASC NULLS FIRST) = 1)"
)

AS_OF = "DATE '2024-06-01'"

"""Named report queries: demand, revenue and fleet state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleet_analytics.operators import reports as R
from fleet_analytics.plans.sql_text import AS_OF, CURRENT_RENTALS, ci, iso_date
from fleet_analytics.sources.database import open_database

# The reporting day of the named queries that depend on "today", fixed so
# that their results are reproducible.
REPORT_DAY = "2024-06-01"


def popular_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Current rentals per car type, most rented first (the flagship report)."""
    return R.popular_vehicles(open_database(spark, folder))


POPULAR_VEHICLES_SQL = f"""
WITH {CURRENT_RENTALS}
SELECT min(v.vehicle_type) AS vehicle_type, count(*) AS rental_count
FROM cur r JOIN vehicle v ON r.vehicle_id = v.vehicle_id
GROUP BY {ci('v.vehicle_type')}
ORDER BY rental_count DESC
"""


def rentals_per_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """Current rentals per car, most rented first."""
    return R.rentals_per_vehicle(open_database(spark, folder))


RENTALS_PER_VEHICLE_SQL = f"""
WITH {CURRENT_RENTALS}
SELECT v.vehicle_id, v.vehicle_type, count(*) AS rental_count
FROM cur r JOIN vehicle v ON r.vehicle_id = v.vehicle_id
GROUP BY v.vehicle_id, v.vehicle_type
ORDER BY rental_count DESC, v.vehicle_id
"""


def revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded cost of current rentals per start date."""
    return R.revenue_summary(open_database(spark, folder))


REVENUE_SUMMARY_SQL = f"""
WITH {CURRENT_RENTALS}
SELECT CAST(sum(rental_cost) AS DECIMAL(20,2)) AS total_revenue, {iso_date('rental_start_date')} AS rental_date
FROM cur
GROUP BY rental_date
"""


def revenue_over_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose revenue is strictly above 5000."""
    return R.revenue_over_threshold(open_database(spark, folder), 5000)


REVENUE_OVER_THRESHOLD_SQL = f"""
WITH {CURRENT_RENTALS}
SELECT {iso_date('rental_start_date')} AS rental_date, CAST(sum(rental_cost) AS DECIMAL(20,2)) AS total_revenue
FROM cur
GROUP BY rental_date
HAVING sum(rental_cost) > 5000
"""


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Grand total of recorded rental cost."""
    return R.total_revenue(open_database(spark, folder))


TOTAL_REVENUE_SQL = f"""
WITH {CURRENT_RENTALS}
SELECT CAST(sum(rental_cost) AS DECIMAL(20,2)) AS total_revenue FROM cur
"""


def revenue_in_period(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals and recorded revenue of the first quarter of 2024."""
    return R.revenue_in_period(open_database(spark, folder), "2024-01-01", "2024-03-31")


REVENUE_IN_PERIOD_SQL = f"""
WITH {CURRENT_RENTALS}
SELECT DATE '2024-01-01' AS from_day, DATE '2024-03-31' AS to_day, count(*) AS rental_count,
       CAST(sum(rental_cost) AS DECIMAL(20,2)) AS total_revenue
FROM cur WHERE {iso_date('rental_start_date')} BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""


def vehicle_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet-wide car count and rental price statistics."""
    return R.vehicle_price_stats(open_database(spark, folder))


# The exact decimal mean, rounded half up to six places, in integer
# arithmetic (DuckDB averages decimals as doubles).
def _exact_mean(x: str) -> str:
    cents = f"CAST({x} * 100 AS HUGEINT)"
    num = f"(2 * sum({cents}) * 10000 + count({x}))"
    neg = f"(2 * sum({cents}) * 10000 - count({x}))"
    den = f"(2 * count({x}))"
    return (
        f"CAST(CAST(CASE WHEN sum({cents}) >= 0 THEN {num} // {den} ELSE -((-{neg}) // {den}) END AS DECIMAL(38,0))"
        f" * 0.000001 AS DECIMAL(14,6))"
    )


VEHICLE_PRICE_STATS_SQL = f"""
WITH p AS (SELECT vehicle_rental_price AS price FROM vehicle)
SELECT count(*) AS vehicle_count, {_exact_mean('price')} AS avg_price,
       TRY_CAST(max(price) AS DECIMAL(10,2)) AS max_price, TRY_CAST(min(price) AS DECIMAL(10,2)) AS min_price
FROM p
"""


def rentals_with_avg_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Every current rental with the fleet-wide average cost beside it."""
    return R.rentals_with_avg_cost(open_database(spark, folder))


RENTALS_WITH_AVG_COST_SQL = f"""
WITH {CURRENT_RENTALS},
avg_cost AS (SELECT {_exact_mean('rental_cost')} AS a FROM cur)
SELECT rental_id, customer_id, (SELECT a FROM avg_cost) AS avg_salary FROM cur
"""


def rounded_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each car's rental price rounded to two places."""
    return R.rounded_prices(open_database(spark, folder), 2)


ROUNDED_PRICES_SQL = """
SELECT vehicle_id, TRY_CAST(round(vehicle_rental_price, 2) AS DECIMAL(11,2)) AS rounded_amount
FROM vehicle
"""


def rentals_in_year(spark: SparkSession, folder: str) -> DataFrame:
    """Current rentals that started in 2019."""
    return R.rentals_in_year(open_database(spark, folder), 2019)


RENTALS_IN_YEAR_SQL = f"""
WITH {CURRENT_RENTALS}, d AS (SELECT rental_id, {iso_date('rental_start_date')} AS rental_start_date FROM cur)
SELECT rental_id, rental_start_date, CAST(year(rental_start_date) AS INTEGER) AS rental_year
FROM d WHERE year(rental_start_date) = 2019
"""


def rental_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Each current rental's generated duration in days."""
    return R.rental_duration(open_database(spark, folder))


RENTAL_DURATION_SQL = f"""
WITH {CURRENT_RENTALS},
d AS (SELECT rental_id, {iso_date('rental_start_date')} AS s, {iso_date('rental_end_date')} AS e FROM cur)
SELECT rental_id, s AS rental_start_date, e AS rental_end_date,
       CAST(datediff('day', s, e) AS INTEGER) AS rental_duration_in_days
FROM d
"""


def vehicle_type_length(spark: SparkSession, folder: str) -> DataFrame:
    """Sedans and the length of their type's spelling."""
    return R.vehicle_type_length(open_database(spark, folder), "Sedan")


VEHICLE_TYPE_LENGTH_SQL = f"""
SELECT vehicle_id, vehicle_type, CAST(length(vehicle_type) AS INTEGER) AS name_length
FROM vehicle WHERE {ci('vehicle_type')} = {ci("'Sedan'")}
"""


def agent_rental_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current rentals and recorded cost per agent."""
    return R.agent_rental_counts(open_database(spark, folder))


AGENT_RENTAL_COUNTS_SQL = f"""
WITH {CURRENT_RENTALS},
a AS (SELECT agent_id, count(*) AS rental_count, CAST(sum(rental_cost) AS DECIMAL(20,2)) AS total_cost
      FROM cur WHERE agent_id IS NOT NULL GROUP BY agent_id)
SELECT a.agent_id, e.employee_name, e.employee_surname, a.rental_count, a.total_cost
FROM a LEFT JOIN employee e ON e.employee_id = a.agent_id
"""


def revenue_by_vehicle_type(spark: SparkSession, folder: str) -> DataFrame:
    """Current rentals and recorded revenue per car type."""
    return R.revenue_by_vehicle_type(open_database(spark, folder))


REVENUE_BY_VEHICLE_TYPE_SQL = f"""
WITH {CURRENT_RENTALS}
SELECT min(v.vehicle_type) AS vehicle_type, count(*) AS rental_count,
       CAST(sum(r.rental_cost) AS DECIMAL(20,2)) AS total_revenue
FROM cur r JOIN vehicle v ON r.vehicle_id = v.vehicle_id
GROUP BY {ci('v.vehicle_type')}
"""


def revenue_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Current rentals and spend per customer, biggest spenders first."""
    return R.revenue_per_customer(open_database(spark, folder))


REVENUE_PER_CUSTOMER_SQL = f"""
WITH {CURRENT_RENTALS}
SELECT customer_id, count(*) AS rental_count, CAST(sum(rental_cost) AS DECIMAL(20,2)) AS total_cost
FROM cur WHERE customer_id IS NOT NULL
GROUP BY customer_id
ORDER BY total_cost DESC NULLS LAST, customer_id
"""


def vehicles_never_rented(spark: SparkSession, folder: str) -> DataFrame:
    """Cars that no current rental names."""
    return R.vehicles_never_rented(open_database(spark, folder))


VEHICLES_NEVER_RENTED_SQL = f"""
WITH {CURRENT_RENTALS}
SELECT v.vehicle_id, v.vehicle_type FROM vehicle v
WHERE NOT EXISTS (SELECT 1 FROM cur r WHERE r.vehicle_id = v.vehicle_id)
"""


def rentals_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Current rentals per status, spellings merged."""
    return R.rentals_by_status(open_database(spark, folder))


RENTALS_BY_STATUS_SQL = f"""
WITH {CURRENT_RENTALS}
SELECT min(rental_status) AS rental_status, count(*) AS rental_count
FROM cur GROUP BY {ci('rental_status')}
"""


def fleet_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """One line per car with its state, services and rentals."""
    return R.fleet_status_report(open_database(spark, folder))


FLEET_STATUS_REPORT_SQL = f"""
WITH {CURRENT_RENTALS},
av AS (SELECT vehicle_id, vehicle_condition, vehicle_availability FROM vehicle_availability
       QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY availability_id) = 1),
sv AS (SELECT vehicle_id, count(DISTINCT maintenance_id) AS service_count,
              max({iso_date('maintanace_date')}) AS last_service_date
       FROM vehicle_maintenance GROUP BY vehicle_id),
rn AS (SELECT vehicle_id, count(*) AS rental_count FROM cur GROUP BY vehicle_id)
SELECT v.vehicle_id, v.vehicle_type, av.vehicle_condition, av.vehicle_availability,
       coalesce(sv.service_count, 0) AS service_count, sv.last_service_date,
       coalesce(rn.rental_count, 0) AS rental_count
FROM vehicle v
LEFT JOIN av ON av.vehicle_id = v.vehicle_id
LEFT JOIN sv ON sv.vehicle_id = v.vehicle_id
LEFT JOIN rn ON rn.vehicle_id = v.vehicle_id
"""


def vehicle_service_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each service event with its car type and mechanic."""
    return R.vehicle_service_history(open_database(spark, folder))


VEHICLE_SERVICE_HISTORY_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM vehicle_maintenance)
SELECT m.maintenance_id, m.vehicle_id, v.vehicle_type, m.maintanace_type,
       {iso_date('m.maintanace_date')} AS maintanace_date,
       e.employee_name AS mechanic_name, e.employee_surname AS mechanic_surname
FROM m LEFT JOIN vehicle v ON v.vehicle_id = m.vehicle_id
LEFT JOIN employee e ON e.employee_id = m.mechanic_id
"""


def branch_staff_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch: manager, city and head count."""
    return R.branch_staff_roster(open_database(spark, folder))


BRANCH_STAFF_ROSTER_SQL = """
SELECT b.branch_id, b.branch_name, m.employee_name AS manager_name, m.employee_surname AS manager_surname,
       a.city, (SELECT count(*) FROM employee e WHERE e.branch_id = b.branch_id) AS staff_count
FROM branch b
LEFT JOIN employee m ON m.employee_id = b.manager_id
LEFT JOIN address a ON a.address_id = b.address_id
"""


def expired_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose card on file expired before the reporting day."""
    return R.expired_cards(open_database(spark, folder), REPORT_DAY)


EXPIRED_CARDS_SQL = f"""
WITH c AS (SELECT card_number, {iso_date('expiration_date')} AS expiration_date FROM card)
SELECT b.customer_id, b.card_number, c.expiration_date
FROM banking_information b JOIN c ON c.card_number = b.card_number
WHERE c.expiration_date < {AS_OF}
"""


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals and recorded revenue per month of the start date."""
    return R.monthly_revenue(open_database(spark, folder))


MONTHLY_REVENUE_SQL = f"""
WITH {CURRENT_RENTALS}
SELECT CAST(date_trunc('month', {iso_date('rental_start_date')}) AS DATE) AS rental_month, count(*) AS rental_count,
       CAST(sum(rental_cost) AS DECIMAL(20,2)) AS total_revenue
FROM cur GROUP BY rental_month
"""


def branch_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals and recorded revenue per branch of the handling agent."""
    return R.branch_revenue(open_database(spark, folder))


BRANCH_REVENUE_SQL = f"""
WITH {CURRENT_RENTALS},
per_branch AS (SELECT e.branch_id, count(*) AS rental_count, CAST(sum(r.rental_cost) AS DECIMAL(20,2)) AS total_revenue
               FROM cur r LEFT JOIN employee e ON e.employee_id = r.agent_id GROUP BY e.branch_id)
SELECT p.branch_id, b.branch_name, p.rental_count, p.total_revenue
FROM per_branch p LEFT JOIN branch b ON b.branch_id = p.branch_id
"""

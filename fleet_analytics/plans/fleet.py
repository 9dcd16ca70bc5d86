"""Named fleet-management queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleet_analytics.operators import fleet as L
from fleet_analytics.plans.reports import REPORT_DAY
from fleet_analytics.plans.sql_text import AS_OF, CURRENT_RENTALS, ci, iso_date
from fleet_analytics.sources.database import open_database


WENT_OUT = f"coalesce({ci('rental_status')} NOT IN ('cancelled', 'reserved'), true)"


def vehicle_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Days on hire per car and month."""
    return L.vehicle_utilization(open_database(spark, folder))


VEHICLE_UTILIZATION_SQL = f"""
WITH {CURRENT_RENTALS},
r AS (SELECT vehicle_id, {iso_date('rental_start_date')} AS s, {iso_date('rental_end_date')} AS e
      FROM cur WHERE vehicle_id IS NOT NULL AND {WENT_OUT}),
m AS (SELECT vehicle_id, s, e,
             CAST(unnest(generate_series(date_trunc('month', s), date_trunc('month', e - 1), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM r WHERE e > s),
p AS (SELECT vehicle_id, month,
             CAST(sum(datediff('day', greatest(s, month), least(e, CAST(month + INTERVAL 1 MONTH AS DATE)))) AS BIGINT) AS hire_days
      FROM m GROUP BY vehicle_id, month)
SELECT p.vehicle_id, p.month, p.hire_days,
       CAST(datediff('day', p.month, CAST(p.month + INTERVAL 1 MONTH AS DATE)) AS INTEGER) AS days_in_month,
       p.hire_days / datediff('day', p.month, CAST(p.month + INTERVAL 1 MONTH AS DATE)) AS utilization
FROM p WHERE p.vehicle_id IN (SELECT vehicle_id FROM vehicle)
"""


def maintenance_due(spark: SparkSession, folder: str) -> DataFrame:
    """Cars not serviced in the 180 days before the reporting day."""
    return L.maintenance_due(open_database(spark, folder), REPORT_DAY, 180)


MAINTENANCE_DUE_SQL = f"""
WITH {CURRENT_RENTALS},
last AS (SELECT vehicle_id, max({iso_date('maintanace_date')}) AS d FROM vehicle_maintenance GROUP BY vehicle_id),
due AS (SELECT v.vehicle_id, v.vehicle_type, last.d AS last_service_date
        FROM vehicle v LEFT JOIN last ON last.vehicle_id = v.vehicle_id
        WHERE last.d IS NULL OR datediff('day', last.d, {AS_OF}) > 180)
SELECT due.vehicle_id, due.vehicle_type, due.last_service_date,
       CAST(datediff('day', due.last_service_date, {AS_OF}) AS INTEGER) AS days_since_service,
       (SELECT count(*) FROM cur r
        WHERE r.vehicle_id = due.vehicle_id AND {iso_date('r.rental_start_date')} <= {AS_OF} AND {WENT_OUT}
          AND (due.last_service_date IS NULL OR {iso_date('r.rental_start_date')} > due.last_service_date))
       AS rentals_since_service
FROM due
"""


def double_booked_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals that share a day with another rental of their car."""
    return L.double_booked_rentals(open_database(spark, folder))


DOUBLE_BOOKED_RENTALS_SQL = f"""
WITH {CURRENT_RENTALS},
r AS (SELECT rental_id, vehicle_id, {iso_date('rental_start_date')} AS s, {iso_date('rental_end_date')} AS e
      FROM cur WHERE vehicle_id IS NOT NULL AND coalesce({ci('rental_status')} <> 'cancelled', true)),
v AS (SELECT * FROM r WHERE e > s)
SELECT a.rental_id, a.vehicle_id, a.s AS rental_start_date, a.e AS rental_end_date, count(*) AS conflict_count
FROM v a JOIN v b ON a.vehicle_id = b.vehicle_id AND a.rental_id <> b.rental_id AND a.s < b.e AND b.s < a.e
GROUP BY ALL
"""

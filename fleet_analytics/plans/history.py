"""Named jobs over the recorded versions of rentals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleet_analytics.operators import history as H
from fleet_analytics.operators.tables import clustered_write
from fleet_analytics.plans.sql_text import iso_date
from fleet_analytics.sources.database import HireDatabase, open_database
from fleet_analytics.sources.store import TableStore, new_job_folder

HISTORY_ORDER = ["valid_to", "rental_id"]


def write_history(db: HireDatabase, store: TableStore) -> DataFrame:
    """Store the version history in order of ``valid_to``, publish it and read it back."""
    version = store.new_version()
    history = H.version_history(db.raw("rental_transaction"))
    clustered_write(history, store.table_path(version, "rental_history"), HISTORY_ORDER)
    store.publish(version, ["rental_history"])
    return store.read_version(version, "rental_history")


def rental_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded version of each rental, with its period of validity."""
    store = TableStore(spark, new_job_folder(spark, "rental_version_history"))
    return write_history(open_database(spark, folder), store)


_VERSIONS = """
versions AS (SELECT DISTINCT * FROM rental_transaction),
history AS (SELECT *, CAST(row_number() OVER w AS INTEGER) AS version_no, recorded_at AS valid_from,
                   lead(recorded_at) OVER w AS valid_to
            FROM versions WINDOW w AS (PARTITION BY rental_id ORDER BY recorded_at))"""

RENTAL_VERSION_HISTORY_SQL = f"""
WITH {_VERSIONS}
SELECT rental_id, version_no, valid_from, valid_to, customer_id, vehicle_id, agent_id,
       rental_start_date, rental_end_date, rental_cost, late_fee_rate, rental_status
FROM history
"""


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's revenue has moved since its books closed."""
    return H.revenue_restatements(H.version_history(open_database(spark, folder).raw("rental_transaction")))


REVENUE_RESTATEMENTS_SQL = f"""
WITH rows_seen AS (SELECT DISTINCT rental_id, recorded_at, rental_cost, {iso_date('rental_start_date')} AS day FROM rental_transaction),
months AS (SELECT DISTINCT CAST(date_trunc('month', day) AS DATE) AS month FROM rows_seen WHERE day IS NOT NULL),
at_close AS (SELECT m.month, r.rental_id, r.rental_cost, r.day
             FROM months m JOIN rows_seen r ON epoch_us(r.recorded_at) < epoch_us(CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP))
             QUALIFY row_number() OVER (PARTITION BY m.month, r.rental_id ORDER BY r.recorded_at DESC) = 1),
reported AS (SELECT month, count(*) AS n, sum(rental_cost) AS revenue FROM at_close
             WHERE date_trunc('month', day) = month GROUP BY month),
newest AS (SELECT * FROM rows_seen QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY recorded_at DESC) = 1),
now_ AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n, sum(rental_cost) AS revenue
         FROM newest WHERE day IS NOT NULL GROUP BY 1)
SELECT month, coalesce(reported.n, 0) AS reported_rentals,
       CAST(coalesce(reported.revenue, 0) AS DECIMAL(20,2)) AS reported_revenue,
       coalesce(now_.n, 0) AS current_rentals,
       CAST(coalesce(now_.revenue, 0) AS DECIMAL(20,2)) AS current_revenue,
       CAST(coalesce(now_.revenue, 0) - coalesce(reported.revenue, 0) AS DECIMAL(20,2)) AS restatement
FROM reported FULL JOIN now_ USING (month)
"""

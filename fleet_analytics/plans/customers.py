"""Named customer reports, and the jobs that erase or mask personal data."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession

from fleet_analytics.operators import customers as C
from fleet_analytics.operators.masking import mask_personal
from fleet_analytics.plans.sql_text import CURRENT_RENTALS, iso_date
from fleet_analytics.sources.database import HireDatabase, open_database
from fleet_analytics.sources.store import TableStore, new_job_folder

INACTIVE_SINCE = "2019-06-01"  # five years before the reporting day


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's new customers renting again in later months."""
    return C.customer_retention(open_database(spark, folder))


CUSTOMER_RETENTION_SQL = f"""
WITH {CURRENT_RENTALS},
r AS (SELECT customer_id, CAST(date_trunc('month', {iso_date('rental_start_date')}) AS DATE) AS month
      FROM cur WHERE customer_id IS NOT NULL AND {iso_date('rental_start_date')} IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM r GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention
FROM r JOIN c USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
"""


def purge_customers(db: HireDatabase, store: TableStore, cutoff: str) -> DataFrame:
    """Erase customers inactive since ``cutoff`` and publish the five changed tables.

    Returns one row per erased customer with the rows that named it, read back.
    """
    db.materialize_current_rentals()
    version = store.new_version()
    store.write(version, "purged_customers", C.inactive_customers(db, cutoff))
    purged = store.read_version(version, "purged_customers")
    tables = C.erase_customers(db, purged)
    store.write_all(version, tables)
    store.publish(version, ["purged_customers", *tables])
    return purged


def purge_inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the customers who haven't rented for five years, keeping their rentals."""
    store = TableStore(spark, new_job_folder(spark, "purge_inactive_customers"))
    return purge_customers(open_database(spark, folder), store, INACTIVE_SINCE)


PURGE_INACTIVE_CUSTOMERS_SQL = f"""
WITH {CURRENT_RENTALS},
over_ AS (SELECT customer_id, count(*) AS rentals_unlinked FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
          HAVING bool_and(coalesce({iso_date('rental_end_date')} < DATE '{INACTIVE_SINCE}', false)))
SELECT customer_id, (SELECT count(*) FROM rental_customer c WHERE c.customer_id = o.customer_id) AS customer_rows,
       (SELECT count(*) FROM banking_information b WHERE b.customer_id = o.customer_id) AS bank_rows, rentals_unlinked
FROM over_ o WHERE customer_id IN (SELECT customer_id FROM rental_customer)
"""


def mask_personal_data(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Write copies of the personal tables that name nobody, and return the customers.

    The same ``secret`` gives the same pseudonyms in every run.  Without one a new secret is
    drawn and kept nowhere, so nobody can recompute them.
    """
    store = TableStore(spark, new_job_folder(spark, "mask_personal_data"))
    tables = mask_personal(open_database(spark, folder), secret or token_hex(32))
    version = store.save(tables)
    return store.read_version(version, "rental_customer").drop("customer_age")

"""Named data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleet_analytics import schema as S
from fleet_analytics.operators import quality as Q
from fleet_analytics.plans.cleaning import clean_categories
from fleet_analytics.plans.sql_text import ci, iso_date
from fleet_analytics.sources.database import open_database
from fleet_analytics.sources.store import TableStore, new_job_folder


def status_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Category values spelt several ways."""
    return Q.status_spelling_variants(open_database(spark, folder))


def _sql_spellings() -> str:
    counts = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS spelling, count(*) AS row_count "
        f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"
        for t, c in S.CATEGORY_COLUMNS
    )
    return f"""
WITH counts AS ({counts}),
grouped AS (SELECT *, min(spelling) OVER w AS group_label, count(*) OVER w AS n
            FROM counts WINDOW w AS (PARTITION BY table_name, column_name, {ci('spelling')}))
SELECT table_name, column_name, spelling, group_label, row_count FROM grouped WHERE n > 1
"""


STATUS_SPELLING_VARIANTS_SQL = _sql_spellings()


def rental_feed_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals sent more than once in the feed."""
    return Q.rental_feed_duplicates(open_database(spark, folder).raw("rental_transaction"))


RENTAL_FEED_DUPLICATES_SQL = """
SELECT rental_id, count(*) AS row_count, count(DISTINCT recorded_at) AS version_count,
       count(*) - count(DISTINCT recorded_at) AS resent_rows
FROM rental_transaction GROUP BY rental_id HAVING count(*) > 1
"""


def late_arriving_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Rental rows captured more than 30 days after the rental ended."""
    return Q.late_arriving_rentals(open_database(spark, folder).raw("rental_transaction"), 30)


LATE_ARRIVING_RENTALS_SQL = f"""
WITH d AS (SELECT DISTINCT rental_id, recorded_at, {iso_date('rental_end_date')} AS rental_end_date,
                  CAST(datediff('day', {iso_date('rental_end_date')},
                                CAST(timezone('UTC', recorded_at) AS DATE)) AS INTEGER) AS days_late
           FROM rental_transaction)
SELECT * FROM d WHERE days_late > 30
"""


def standardise_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Replace spelling variants of category values by one spelling each."""
    store = TableStore(spark, new_job_folder(spark, "standardise_categories"))
    return clean_categories(open_database(spark, folder), store)


def _sql_spelling_changes() -> str:
    counts = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS old_value, trim({c}) AS spelling, count(*) AS row_count "
        f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"
        for t, c in S.CATEGORY_COLUMNS
    )
    return f"""
WITH counts AS ({counts}),
uses AS (SELECT table_name, column_name, spelling, sum(row_count) AS n FROM counts GROUP BY ALL),
best AS (SELECT table_name, column_name, {ci('spelling')} AS value, spelling AS new_value FROM uses
         QUALIFY row_number() OVER (PARTITION BY table_name, column_name, {ci('spelling')} ORDER BY n DESC, spelling) = 1)
SELECT table_name, column_name, old_value, new_value, row_count
FROM counts JOIN best USING (table_name, column_name) WHERE best.value = {ci('spelling')} AND old_value <> new_value
"""


STANDARDISE_CATEGORIES_SQL = _sql_spelling_changes()

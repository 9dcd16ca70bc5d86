"""Spark SQL over the registered tables and report views."""

from __future__ import annotations

from fleet_analytics.operators import reports as R
from fleet_analytics.operators import search as Q
from fleet_analytics.operators.views import register_tables, register_views
from fleet_analytics.sources.database import open_database
from tests.helpers import multiset, rows_of


def test_sql_over_registered_tables_matches_the_reports(spark, small_dir):
    db = open_database(spark, small_dir)
    register_tables(db, prefix="t_")
    register_views(db, prefix="v_")
    total = spark.sql("SELECT CAST(SUM(rental_cost) AS DECIMAL(20,2)) AS total_revenue FROM t_rental_transaction")
    assert rows_of(total) == rows_of(R.total_revenue(db))
    lengths = spark.sql(
        "SELECT vehicle_id, vehicle_type, char_length(vehicle_type) AS name_length FROM t_vehicle "
        "WHERE collate(vehicle_type, 'UNICODE_CI_AI') = 'Sedan'"
    )
    assert multiset(rows_of(lengths)) == multiset(rows_of(R.vehicle_type_length(db)))
    managers = spark.sql(
        "SELECT employee_id, employee_name, employee_surname, employee_phone, employee_email FROM t_employee "
        "WHERE contains(collate(employee_position, 'UNICODE_CI_AI'), 'Manager')"
    )
    assert multiset(rows_of(managers)) == multiset(rows_of(Q.search_employees(db)))
    red = spark.sql("SELECT * FROM v_available_sedans WHERE collate(vehicle_colour, 'UNICODE_CI_AI') = 'Red'")
    assert red.count() <= spark.table("v_available_sedans").count()
    per_type = spark.sql(
        "SELECT v.vehicle_type, COUNT(r.rental_id) AS n FROM t_rental_transaction r "
        "JOIN t_vehicle v ON r.vehicle_id = v.vehicle_id GROUP BY v.vehicle_type"
    )
    assert sum(r.n for r in per_type.collect()) == sum(r.rental_count for r in R.popular_vehicles(db).collect())

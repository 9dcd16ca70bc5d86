"""Generic table operations: validated appends, clustered writes, schema evolution."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleet_analytics import schema as S
from fleet_analytics.operators.tables import append_rows, clustered_write, insert_problems, scan_table
from fleet_analytics.plans.loading import add_column, read_evolved
from fleet_analytics.sources.store import TableStore, new_job_folder, write_parquet
from tests.seed import SEED, build


def test_scan_table_keeps_declared_order(spark):
    db = build(spark)
    for table in S.DATABASE_TABLES:
        df = scan_table(db, table)
        if table != "rental_transaction":
            assert df.columns == [c.name for c in S.TABLES[table]]
            assert df.count() == len(SEED[table])


def test_append_rejects_whole_batch_with_one_bad_row(spark):
    db = build(spark)
    path = new_job_folder(spark, "test_append_rows") + "/vehicle"
    write_parquet(db.raw("vehicle"), path)
    bad = spark.createDataFrame(
        [(304, "Green", "Van"), (301, "Red", "Sedan")], "vehicle_id long, vehicle_colour string, vehicle_type string"
    )
    problems = {(r.problem, r.detail) for r in append_rows(db, "vehicle", bad, path).collect()}
    assert problems == {("key already stored", "301")}
    assert spark.read.parquet(path).count() == 3
    good = spark.createDataFrame([(304, "Green", "Van")], "vehicle_id long, vehicle_colour string, vehicle_type string")
    assert append_rows(db, "vehicle", good, path).count() == 0
    back = spark.read.parquet(path)
    assert back.count() == 4
    assert back.where(F.col("vehicle_id") == 304).first().vehicle_make is None


def test_the_same_rows_are_appended_once(spark):
    db = build(spark)
    path = new_job_folder(spark, "test_append_twice") + "/vehicle"
    batch = spark.createDataFrame([(304, "Green", "Van")], "vehicle_id long, vehicle_colour string, vehicle_type string")
    assert append_rows(db, "vehicle", batch, path).count() == 0
    assert [(r.problem, r.detail) for r in append_rows(db, "vehicle", batch, path).collect()] == [("key already stored", "304")]
    assert spark.read.parquet(path).count() == 1


def test_insert_problems_cover_domains_duplicates_and_references(spark):
    db = build(spark)
    batch = spark.createDataFrame(
        [(601, 1, "2024-02-30", 700), (601, 1, "2024-02-01", None), (602, 2, None, None)],
        "rental_id long, customer_id long, rental_start_date string, vehicle_id long",
    )
    got = {(r.problem, r.detail) for r in insert_problems(db, "rental_transaction", batch).collect()}
    assert got == {
        ("domain", "rental_start_date"),
        ("key repeated in batch", "601"),
        ("unknown customer_id", "1"),
        ("unknown customer_id", "2"),
        ("unknown vehicle_id", "700"),
    }


def test_clustered_write_reads_back_unchanged(spark):
    db = build(spark)
    path = new_job_folder(spark, "test_clustered") + "/vehicle"
    clustered_write(db.raw("vehicle"), path, ["vehicle_rental_price"])
    back = spark.read.parquet(path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, db.raw("vehicle").collect()))


def test_added_column_reads_null_for_older_files(spark):
    db = build(spark)
    folder = new_job_folder(spark, "test_evolve")
    older = db.raw("vehicle").drop("vehicle_make").where(F.col("vehicle_id") != 303)
    write_parquet(older, f"{folder}/vehicle/a")
    write_parquet(db.raw("vehicle").where(F.col("vehicle_id") == 303), f"{folder}/vehicle/b")
    both = read_evolved(spark, f"{folder}/vehicle/*", "vehicle")
    assert {r.vehicle_id: r.vehicle_make for r in both.collect()} == {301: None, 302: None, 303: "Ford"}
    assert add_column(older, "vehicle_make", "string").columns == db.raw("vehicle").columns


def test_store_publishes_versions_atomically(spark):
    store = TableStore(spark, new_job_folder(spark, "test_store"))
    assert store.read("vehicle") is None
    store.save({"vehicle": spark.createDataFrame([(1,)], "vehicle_id long")})
    store.save({"vehicle": spark.createDataFrame([(2,)], "vehicle_id long")})
    version = store.new_version()
    store.write(version, "vehicle", spark.createDataFrame([(3,)], "vehicle_id long"))
    assert [r.vehicle_id for r in store.read("vehicle").collect()] == [2]
    assert os.path.basename(store.current_path("vehicle")) == "vehicle"
    stale = store.superseded_paths()
    assert len(stale) == 1 and stale[0] != store.current_path("vehicle")
    assert [r.vehicle_id for r in spark.read.parquet(stale[0]).collect()] == [1]


def test_load_stores_no_generated_column(spark, small_dir):
    from fleet_analytics.plans.loading import load_database
    from fleet_analytics.sources.database import open_database

    store = TableStore(spark, new_job_folder(spark, "test_load"))
    typed = load_database(open_database(spark, small_dir), store)
    assert "rental_duration_in_days" in typed.columns
    assert "rental_duration_in_days" not in spark.read.parquet(store.current_path("rental_transaction")).columns


def test_reports_run_on_loaded_tables(spark, small_dir):
    from fleet_analytics.operators import reports as R
    from fleet_analytics.operators import search as Q
    from fleet_analytics.plans.loading import load_database, open_loaded
    from fleet_analytics.sources.database import open_database
    from tests.helpers import multiset, rows_of

    raw = open_database(spark, small_dir)
    store = TableStore(spark, new_job_folder(spark, "test_loaded"))
    load_database(raw, store)
    loaded = open_loaded(store)
    for report in (R.popular_vehicles, R.revenue_summary, R.fleet_status_report, Q.customer_rentals, Q.available_sedans):
        assert multiset(rows_of(report(loaded))) == multiset(rows_of(report(raw))), report.__name__
    assert "Window" not in loaded.current_rentals()._jdf.queryExecution().executedPlan().toString()


def test_quarantine_sets_bad_rows_aside_and_loads_the_rest(spark):
    from decimal import Decimal

    from fleet_analytics.plans.loading import quarantine_database
    from tests.seed import T0

    addresses = SEED["address"] + [(4, "1 Long Road", "Durban", "KwaZulu-Natal", "20000")]
    rentals = SEED["rental_transaction"] + [
        (504, 201, 301, 101, "2024-02-30", None, Decimal("1.00"), Decimal("1000.00"), "Rented", T0)
    ]
    db = build(spark, address=addresses, rental_transaction=rentals)
    store = TableStore(spark, new_job_folder(spark, "test_quarantine"))
    report = {tuple(r) for r in quarantine_database(db, store).collect()}
    assert report == {
        ("address", "4", "postal_code", "20000"),
        ("rental_transaction", "504", "rental_start_date", "2024-02-30"),
        ("rental_transaction", "504", "late_fee_rate", "1000.00"),
    }
    assert sorted(r.address_id for r in store.read("address").collect()) == [1, 2, 3]
    assert [r.address_id for r in store.read("quarantine_address").collect()] == [4]
    assert sorted(r.rental_id for r in store.read("rental_transaction").collect()) == [501, 502, 503]
    assert store.read("quarantine_vehicle").count() == 0


def test_append_rows_fills_rental_defaults(spark):
    from decimal import Decimal

    db = build(spark)
    path = new_job_folder(spark, "test_append_rentals") + "/rental_transaction"
    write_parquet(db.raw("rental_transaction"), path)
    batch = spark.createDataFrame(
        [(504, 201, 302, 101, "2024-06-02", "2024-06-04", Decimal("150.00"))],
        "rental_id long, customer_id long, vehicle_id long, agent_id long, rental_start_date string, "
        "rental_end_date string, rental_cost decimal(12,2)",
    )
    assert append_rows(db, "rental_transaction", batch, path).count() == 0
    added = spark.read.parquet(path).where(F.col("rental_id") == 504).first()
    assert (added.late_fee_rate, added.rental_status, added.recorded_at) == (Decimal("100.00"), "Rented", None)
    explicit = batch.withColumn("rental_id", F.lit(505).cast("long")).withColumn("rental_status", F.lit(None).cast("string"))
    assert append_rows(db, "rental_transaction", explicit, path).count() == 0
    assert spark.read.parquet(path).where(F.col("rental_id") == 505).first().rental_status is None

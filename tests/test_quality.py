"""Data-quality reports on hand-made rows."""

from __future__ import annotations

import datetime as dt

from fleet_analytics import schema as S
from fleet_analytics.operators import quality as Q
from fleet_analytics.plans.quality import clean_categories
from fleet_analytics.sources.database import open_database
from fleet_analytics.sources.store import TableStore, new_job_folder
from tests.helpers import multiset, rows_of
from tests.seed import SEED, T0, D, build


def rental(rid, status, end="2024-05-02", recorded=T0):
    return (rid, None, None, None, "2024-05-01", end, D("1.00"), None, status, recorded)


def test_spelling_variants_group_case_and_accents_not_spaces(spark):
    rentals = [
        rental(1, "Returned"), rental(2, "returned"), rental(3, "RETURNED"), rental(4, "Returned "),
        rental(5, "Rented"), rental(6, None), rental(7, "Returned"),
    ]
    vehicles = SEED["vehicle"] + [
        (304, "Red", "Coupé", None, None, None, None, None),
        (305, "Red", "Coupe", None, None, None, None, None),
    ]
    db = build(spark, rental_transaction=rentals, vehicle=vehicles)
    got = {(r.table_name, r.column_name, r.spelling): (r.group_label, r.row_count)
           for r in Q.status_spelling_variants(db).collect()}
    assert got == {
        ("rental_transaction", "rental_status", "Returned"): ("RETURNED", 2),
        ("rental_transaction", "rental_status", "returned"): ("RETURNED", 1),
        ("rental_transaction", "rental_status", "RETURNED"): ("RETURNED", 1),
        ("vehicle", "vehicle_type", "Coupé"): ("Coupe", 1),
        ("vehicle", "vehicle_type", "Coupe"): ("Coupe", 1),
    }


def test_feed_duplicates_separate_versions_from_resends(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [rental(1, "Rented"), rental(1, "Rented"), rental(1, "Returned", recorded=later), rental(2, "Rented"),
            rental(3, "Rented"), rental(3, "Returned", recorded=later)]
    db = build(spark, rental_transaction=rows)
    got = {r.rental_id: (r.row_count, r.version_count, r.resent_rows)
           for r in Q.rental_feed_duplicates(db.raw("rental_transaction")).collect()}
    assert got == {1: (3, 2, 1), 3: (2, 2, 0)}


def test_late_rows_by_utc_capture_day(spark):
    captured = dt.datetime(2024, 6, 1, 23, 30, tzinfo=dt.timezone.utc)
    rows = [
        rental(1, "Returned", end="2024-05-02", recorded=captured),
        rental(1, "Returned", end="2024-05-02", recorded=captured),
        rental(2, "Returned", end="2024-05-01", recorded=captured),
        rental(3, "Returned", end="2024-05-03", recorded=captured),
        rental(4, "Returned", end="2024-02-30", recorded=captured),
        rental(5, "Returned", end=None, recorded=captured),
    ]
    db = build(spark, rental_transaction=rows)
    got = {(r.rental_id, r.days_late) for r in Q.late_arriving_rentals(db.raw("rental_transaction"), 30).collect()}
    assert got == {(2, 31)}


def test_canonical_spellings(spark):
    rows = [rental(i, s) for i, s in enumerate(
        ["Returned", "Returned", "returned", "RETURNED", "Returned ", "Rented", None, "Coupé", "coupe", "coupe"])]
    feed = build(spark, rental_transaction=rows).raw("rental_transaction")
    common = {r.rental_id: r.rental_status for r in Q.canonical_spellings(feed, "rental_status").collect()}
    assert common == {0: "Returned", 1: "Returned", 2: "Returned", 3: "Returned", 4: "Returned ", 5: "Rented",
                      6: None, 7: "coupe", 8: "coupe", 9: "coupe"}
    smallest = {r.rental_id: r.rental_status for r in Q.canonical_spellings(feed, "rental_status", "smallest").collect()}
    assert smallest[0] == "RETURNED" and smallest[7] == "Coupé" and smallest[6] is None
    assert Q.canonical_spellings(feed, "rental_status").columns == feed.columns


def test_category_values_take_the_most_frequent_spelling(spark):
    cars = [
        (i, None, kind, None, None, None, None, None)
        for i, kind in enumerate(["Sedan", " Sedan", "Sedan ", "SEDAN", "SEDAN", "coup\u00e9", "Coupe", "  ", None, "Van"])
    ]
    db = build(spark, vehicle=cars)
    store = TableStore(spark, new_job_folder(spark, "test_spellings"))
    changes = {r.old_value: (r.new_value, r.row_count) for r in clean_categories(db, store).collect() if r.column_name == "vehicle_type"}
    assert changes == {
        " Sedan": ("Sedan", 1), "Sedan ": ("Sedan", 1), "SEDAN": ("Sedan", 2), "coup\u00e9": ("Coupe", 1), "  ": ("", 1),
    }
    written = {r.vehicle_id: r.vehicle_type for r in store.read("vehicle").collect()}
    assert written == dict(enumerate(["Sedan"] * 5 + ["Coupe", "Coupe", "", None, "Van"]))


def test_cleaned_tables_keep_their_rows_and_need_no_more_cleaning(spark, small_dir):
    db = open_database(spark, small_dir)
    store = TableStore(spark, new_job_folder(spark, "test_spellings"))
    assert not clean_categories(db, store).isEmpty()
    tables = {table: store.read(table) for table, _ in S.CATEGORY_COLUMNS}
    categories = {name for _, name in S.CATEGORY_COLUMNS}
    for table, rows in tables.items():
        other = [c for c in rows.columns if c not in categories]
        assert multiset(rows_of(rows.select(other))) == multiset(rows_of(db.raw(table).select(other)))
    assert Q.spelling_changes(db.replace(**tables)).isEmpty()

"""The rental feed: merge laws of the batch upsert and restarts of the streams."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleet_analytics.operators import reports as R
from fleet_analytics.operators import search as Q
from fleet_analytics.plans.loading import merge_rental_feed
from fleet_analytics.sources.current_table import block_versions
from fleet_analytics.sources.database import open_database
from fleet_analytics.sources.store import new_job_folder
from fleet_analytics.streaming import feed as S
from tests.helpers import multiset, rows_of

AS_OF = "2024-06-01"


def test_merge_runs_in_any_split_and_order(spark, small_dir):
    db = open_database(spark, small_dir)
    feed = db.raw("rental_transaction").withColumn("_run", (F.rand(7) * 3).cast("int"))
    runs = [feed.where(F.col("_run") == i).drop("_run") for i in range(3)]
    expected = multiset(rows_of(db.current_rentals()))
    for order in ([0, 1, 2], [2, 0, 1]):
        table = new_job_folder(spark, "test_merge") + "/rental_current"
        for i in order:
            merged = merge_rental_feed(spark, table, runs[i], block_size=100)
        merged = merge_rental_feed(spark, table, runs[order[0]], block_size=100)
        assert multiset(rows_of(merged)) == expected


def test_merge_rewrites_only_touched_blocks(spark, small_dir):
    db = open_database(spark, small_dir)
    feed = db.raw("rental_transaction")
    table = new_job_folder(spark, "test_blocks") + "/rental_current"
    merge_rental_feed(spark, table, feed, block_size=100)
    before = block_versions(spark, table)
    assert len(before) == 1 and len(next(iter(before.values()))) > 3
    one_id = feed.agg(F.max("rental_id")).first()[0]
    newer = feed.where(F.col("rental_id") == one_id).withColumn("recorded_at", F.col("recorded_at") + F.expr("INTERVAL 1 DAY"))
    merged = merge_rental_feed(spark, table, newer.limit(1), block_size=100)
    after = block_versions(spark, table)
    first = next(iter(before))
    assert sorted(after[first]) == sorted(b for b in before[first] if b != one_id // 100)
    assert [blocks for version, blocks in after.items() if version != first] == [[one_id // 100]]
    assert merged.count() == db.current_rentals().count()
    assert merged.where(F.col("rental_id") == one_id).first().recorded_at > feed.where(F.col("rental_id") == one_id).agg(F.max("recorded_at")).first()[0]


def split_feed(small_dir, parts=4, seed=3):
    """Copy the feed into ``parts`` files of shuffled rows in a new landing folder."""
    table = pq.read_table(os.path.join(small_dir, "rental_transaction.parquet"))
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    landing = tempfile.mkdtemp(prefix="feed-landing-")
    files = []
    for i in range(parts):
        chunk = table.take(order[i::parts])
        path = os.path.join(landing, f"part-{i}.parquet")
        files.append((path, chunk))
    return landing, files


def test_streams_survive_stop_and_restart(spark, small_dir):
    db = open_database(spark, small_dir)
    landing, files = split_feed(small_dir)
    work = new_job_folder(spark, "test_streams")
    jobs = {
        "current": lambda s: S.keep_current_rentals(s, f"{work}/current", f"{work}/ck-current"),
        "revenue": lambda s: S.keep_daily_revenue(s, f"{work}/revenue", f"{work}/ck-revenue"),
        "alerts": lambda s: S.keep_overdue_alerts(s, db, f"{work}/alerts", f"{work}/ck-alerts", AS_OF),
    }
    for upto in (2, 4, 4):
        for path, chunk in files[:upto]:
            if not os.path.exists(path):
                pq.write_table(chunk, path)
        for start in jobs.values():
            start(S.feed_stream(spark, landing, max_files_per_trigger=1)).awaitTermination()

    assert multiset(rows_of(S.read_current_rentals(spark, f"{work}/current"))) == multiset(rows_of(db.current_rentals()))
    expected_revenue = R.revenue_summary(db).select("rental_date", "total_revenue")
    assert multiset(rows_of(S.read_daily_revenue(spark, f"{work}/revenue"))) == multiset(rows_of(expected_revenue))
    expected_alerts = Q.overdue_rentals(db, AS_OF, open_only=True)
    assert multiset(rows_of(S.read_overdue_alerts(spark, f"{work}/alerts"))) == multiset(rows_of(expected_alerts))
    batches = [d for d in os.listdir(f"{work}/revenue".replace("file:", "")) if d.startswith("batch_id=")]
    assert len(batches) == 4


def test_reports_read_a_stored_current_table(spark, small_dir):
    from fleet_analytics.sources.current_table import read_current_table

    table = new_job_folder(spark, "test_stored_current") + "/rental_current"
    merge_rental_feed(spark, table, open_database(spark, small_dir).raw("rental_transaction"))
    stored = open_database(spark, small_dir, current_rentals=read_current_table(spark, table))
    derived = open_database(spark, small_dir)
    for report in (R.popular_vehicles, R.revenue_summary, R.revenue_per_customer):
        assert multiset(rows_of(report(stored))) == multiset(rows_of(report(derived)))
    assert "Window" not in stored.current_rentals()._jdf.queryExecution().executedPlan().toString()


FEED_ARROW_SCHEMA = pa.schema(
    [
        ("rental_id", pa.int64()),
        ("customer_id", pa.int64()),
        ("vehicle_id", pa.int64()),
        ("agent_id", pa.int64()),
        ("rental_start_date", pa.string()),
        ("rental_end_date", pa.string()),
        ("rental_cost", pa.decimal128(12, 2)),
        ("late_fee_rate", pa.decimal128(12, 2)),
        ("rental_status", pa.string()),
        ("recorded_at", pa.timestamp("us", tz="UTC")),
    ]
)


def _write_feed_file(spark, path, rows):
    records = [dict(zip(FEED_ARROW_SCHEMA.names, r)) for r in rows]
    pq.write_table(pa.Table.from_pylist(records, schema=FEED_ARROW_SCHEMA), path)


def test_later_version_withdraws_alert_and_moves_revenue(spark):
    from tests.seed import T0, D, build

    db = build(spark)
    landing = tempfile.mkdtemp(prefix="feed-landing-")
    work = new_job_folder(spark, "test_withdraw")
    first = [
        (7, 201, 301, 101, "2024-05-01", "2024-05-10", D("10.00"), None, "Rented", T0),
        (8, 202, 302, 102, "2024-05-02", "2024-05-03", D("5.00"), None, "Rented", T0),
    ]
    later = T0 + dt.timedelta(days=20)
    second = [
        (7, 201, 301, 101, "2024-05-04", "2024-05-10", D("30.00"), None, "Returned", later),
        (8, 202, 302, 102, "2024-05-02", "2024-05-03", D("5.00"), None, "Rented", T0),
    ]

    def run():
        S.keep_overdue_alerts(S.feed_stream(spark, landing), db, f"{work}/alerts", f"{work}/ck-a", AS_OF).awaitTermination()
        S.keep_daily_revenue(S.feed_stream(spark, landing), f"{work}/rev", f"{work}/ck-r").awaitTermination()

    _write_feed_file(spark, f"{landing}/a.parquet", first)
    run()
    assert sorted(r.rental_id for r in S.read_overdue_alerts(spark, f"{work}/alerts").collect()) == [7, 8]
    _write_feed_file(spark, f"{landing}/b.parquet", second)
    run()
    assert [r.rental_id for r in S.read_overdue_alerts(spark, f"{work}/alerts").collect()] == [8]
    revenue = {r.rental_date.isoformat(): r.total_revenue for r in S.read_daily_revenue(spark, f"{work}/rev").collect()}
    assert revenue == {"2024-05-02": D("5.00"), "2024-05-04": D("30.00")}

    S.keep_current_rentals(S.feed_stream(spark, landing), f"{work}/cur", f"{work}/ck-c").awaitTermination()
    table = new_job_folder(spark, "test_compact") + "/rental_current"
    compacted = S.compact_current_rentals(spark, f"{work}/cur", table)
    compacted = {r.rental_id: r.rental_status for r in compacted.collect()}
    assert compacted == {7: "Returned", 8: "Rented"}

    _write_feed_file(spark, f"{landing}/c.parquet", [(10**8, 201, 301, 101, None, None, None, None, "Rented", T0)])
    S.keep_current_rentals(S.feed_stream(spark, landing), f"{work}/cur", f"{work}/ck-c").awaitTermination()
    assert S.compact_current_rentals(spark, f"{work}/cur", table).count() == 3
    blocks = [len(b) for b in block_versions(spark, table).values()]
    assert blocks == [1, 1]  # the second run rewrote only the new rental's block
    assert S.compact_current_rentals(spark, f"{work}/cur", table).count() == 3


def test_a_block_is_about_one_file(spark, small_dir):
    table = new_job_folder(spark, "test_files") + "/rental_current"
    merged = merge_rental_feed(spark, table, open_database(spark, small_dir).raw("rental_transaction"), block_size=100)
    blocks = sum(len(b) for b in block_versions(spark, table).values())
    assert len(merged.inputFiles()) <= blocks + 8


def test_replayed_batch_counts_once(spark):
    target = new_job_folder(spark, "test_replay") + "/out"
    write = S._batch_writer(target)
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    write(batch, 0)
    write(batch, 0)
    write(spark.createDataFrame([(3, "c")], "k long, v string"), 1)
    rows = sorted((r.batch_id, r.k) for r in S.read_committed(spark, target).collect())
    assert rows == [(0, 1), (0, 2), (1, 3)]


def test_superseded_blocks_are_listed_not_removed(spark, small_dir):
    from fleet_analytics.sources.current_table import superseded_block_paths

    feed = open_database(spark, small_dir).raw("rental_transaction")
    table = new_job_folder(spark, "test_superseded") + "/rental_current"
    merge_rental_feed(spark, table, feed, block_size=100)
    assert superseded_block_paths(spark, table) == []
    one_id = feed.agg(F.max("rental_id")).first()[0]
    newer = feed.where(F.col("rental_id") == one_id).withColumn("recorded_at", F.col("recorded_at") + F.expr("INTERVAL 1 DAY"))
    merge_rental_feed(spark, table, newer.limit(1), block_size=100)
    stale = superseded_block_paths(spark, table)
    block_dirs = [p for p in stale if "/blocks/" in p]
    assert len(block_dirs) == 1 and block_dirs[0].endswith(f"rental_block={one_id // 100}")
    assert len([p for p in stale if p.endswith("/manifest")]) == 1
    assert os.path.isdir(block_dirs[0].replace("file:", ""))

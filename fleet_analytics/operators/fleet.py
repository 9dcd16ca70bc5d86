"""Fleet management: how much each car is out on hire, which are booked twice, and
which are due a service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_analytics.functions.dates import as_of_date, iso_date
from fleet_analytics.functions.text import same_text
from fleet_analytics.sources.database import HireDatabase


def _went_out() -> Column:
    """True unless the rental is cancelled or only reserved; an unknown status counts."""
    kept_back = same_text("rental_status", "Cancelled") | same_text("rental_status", "Reserved")
    return ~F.coalesce(kept_back, F.lit(False))


def vehicle_utilization(db: HireDatabase) -> DataFrame:
    """Days each car spends on hire per calendar month.

    A current rental with a known car and valid dates occupies the half-open
    day range [start, end), the same days its generated duration counts.
    Cancelled and reserved rentals never left the yard and don't count.
    Each rental is spread over the months it touches (a short array per
    rental), the days of overlap are summed per car and month with a
    map-side combined aggregate, and set against the month's length.
    Overlapping rentals of one car can push the share above 1, which marks
    a double booking rather than being capped.
    """
    rentals = (
        db.current_rentals()
        .where(F.col("vehicle_id").isNotNull() & _went_out())
        .select(
            "vehicle_id",
            iso_date("rental_start_date").alias("start"),
            iso_date("rental_end_date").alias("end"),
        )
        .where(F.col("end") > F.col("start"))
    )
    months = F.sequence(
        F.trunc("start", "month"), F.trunc(F.date_sub("end", 1), "month"), F.expr("INTERVAL 1 MONTH")
    )
    spread = rentals.select("vehicle_id", "start", "end", F.explode(months).alias("month"))
    next_month = F.add_months("month", 1)
    overlap = F.datediff(F.least("end", next_month), F.greatest("start", "month"))
    per_month = spread.groupBy("vehicle_id", "month").agg(F.sum(overlap).cast("bigint").alias("hire_days"))
    known = db.raw("vehicle").select("vehicle_id")
    days_in_month = F.datediff(F.add_months("month", 1), "month")
    return per_month.join(known, "vehicle_id", "left_semi").select(
        "vehicle_id",
        "month",
        "hire_days",
        days_in_month.alias("days_in_month"),
        (F.col("hire_days") / days_in_month).alias("utilization"),
    )


def maintenance_due(db: HireDatabase, as_of: str | None = None, max_days: int = 180) -> DataFrame:
    """Cars never serviced, or last serviced more than ``max_days`` before ``as_of``.

    Services are reduced to each car's latest valid service date first.
    Rentals are counted per car and start day before they meet those, so no car
    brings more rows to the join than it has days.  Rentals that start after
    ``as_of`` haven't happened yet and don't count, nor do cancelled and
    reserved ones.
    """
    day = as_of_date(as_of)
    last = (
        db.raw("vehicle_maintenance")
        .groupBy("vehicle_id")
        .agg(F.max(iso_date("maintanace_date")).alias("last_service_date"))
    )
    cars = db.raw("vehicle").select("vehicle_id", "vehicle_type").join(last, "vehicle_id", "left")
    due = cars.where(
        F.col("last_service_date").isNull() | (F.datediff(day, "last_service_date") > F.lit(max_days))
    )
    started = db.current_rentals().where(_went_out()).select("vehicle_id", iso_date("rental_start_date").alias("start"))
    starts = started.where(F.col("start") <= day).groupBy("vehicle_id", "start").agg(F.count(F.lit(1)).alias("rentals"))
    since = (
        starts.join(due.select("vehicle_id", "last_service_date"), "vehicle_id")
        .where(F.col("last_service_date").isNull() | (F.col("start") > F.col("last_service_date")))
        .groupBy("vehicle_id")
        .agg(F.sum("rentals").alias("rentals_since_service"))
    )
    return due.join(since, "vehicle_id", "left").select(
        "vehicle_id",
        "vehicle_type",
        "last_service_date",
        F.datediff(day, "last_service_date").alias("days_since_service"),
        F.coalesce("rentals_since_service", F.lit(0)).alias("rentals_since_service"),
    )


def double_booked_rentals(db: HireDatabase) -> DataFrame:
    """Rentals whose car was out on another rental on one of their days.

    A rental occupies its car in the half-open day range [start, end).  Those it
    conflicts with are the car's rentals that start before its end, less those that end
    by its start, less itself.  So rentals are never paired: starts and ends are summed
    per car and day, running totals made over each car's days, and both looked up per
    rental.  A car with very many rentals has no more of these rows than days.
    Cancelled rentals don't count, nor do those without a car, two valid dates and an
    end after the start; an unknown status counts.
    """
    cancelled = F.coalesce(same_text("rental_status", "Cancelled"), F.lit(False))
    rentals = db.current_rentals().where(F.col("vehicle_id").isNotNull() & ~cancelled).select(
        "rental_id",
        "vehicle_id",
        iso_date("rental_start_date").alias("rental_start_date"),
        iso_date("rental_end_date").alias("rental_end_date"),
    )
    rentals = rentals.where(F.col("rental_end_date") > F.col("rental_start_date"))
    change = lambda day, started: F.struct(F.col(day).alias("day"), F.lit(started).alias("starts"), F.lit(1 - started).alias("ends"))
    changes = F.inline(F.array(change("rental_start_date", 1), change("rental_end_date", 0)))
    days = rentals.select("vehicle_id", changes).groupBy("vehicle_id", "day").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends")
    )
    so_far = Window.partitionBy("vehicle_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.select(
        "vehicle_id",
        "day",
        (F.sum("starts").over(so_far) - F.col("starts")).alias("started_before"),
        F.sum("ends").over(so_far).alias("ended_by"),
    )
    by_end = days.select("vehicle_id", F.col("day").alias("rental_end_date"), "started_before")
    by_start = days.select("vehicle_id", F.col("day").alias("rental_start_date"), "ended_by")
    conflicts = F.col("started_before") - F.col("ended_by") - 1
    return (
        rentals.join(by_end, ["vehicle_id", "rental_end_date"])
        .join(by_start, ["vehicle_id", "rental_start_date"])
        .select("rental_id", "vehicle_id", "rental_start_date", "rental_end_date", conflicts.alias("conflict_count"))
        .where(F.col("conflict_count") > 0)
    )

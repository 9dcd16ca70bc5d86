"""Reports over the hire database: demand, revenue and fleet state.

Aggregations that end on a car's type first count per ``vehicle_id``: that
partial aggregate runs map-side and shrinks the rental feed to one row per
car before the join with ``vehicle``, so the join and the type grouping see
fleet-sized inputs rather than feed-sized ones.  Type spellings are merged by
``regroup_spellings`` on the small per-spelling result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_analytics.functions.dates import as_of_date, iso_date
from fleet_analytics.functions.money import to_decimal
from fleet_analytics.functions.text import regroup_spellings, same_text
from fleet_analytics.sources.database import HireDatabase, with_rental_duration

REVENUE = "decimal(20,2)"


def rentals_per_car(db: HireDatabase) -> DataFrame:
    """Current rentals counted per car, with their summed recorded cost.

    ``cost_sum`` is NULL for a car whose rentals all have NULL costs.
    """
    return (
        db.current_rentals()
        .where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.count("rental_id").alias("rental_count"), F.sum("rental_cost").alias("cost_sum"))
    )


def _per_type(db: HireDatabase) -> DataFrame:
    cars = db.raw("vehicle").select("vehicle_id", "vehicle_type")
    return (
        rentals_per_car(db)
        .join(cars, "vehicle_id")
        .groupBy("vehicle_type")
        .agg(F.sum("rental_count").alias("rental_count"), F.sum("cost_sum").alias("cost_sum"))
    )


def popular_vehicles(db: HireDatabase) -> DataFrame:
    """Current rentals per car type, most rented first.

    Rentals of unknown or missing cars don't count; spellings of a type that
    differ only in case or accents form one group, labelled by the smallest
    spelling.  Types never rented are absent.
    """
    merged = regroup_spellings(_per_type(db), "vehicle_type", F.sum("rental_count").alias("rental_count"))
    return merged.orderBy(F.col("rental_count").desc())


def revenue_by_vehicle_type(db: HireDatabase) -> DataFrame:
    """Current rentals and their summed recorded cost per car type."""
    merged = regroup_spellings(
        _per_type(db),
        "vehicle_type",
        F.sum("rental_count").alias("rental_count"),
        F.sum("cost_sum").cast(REVENUE).alias("total_revenue"),
    )
    return merged.select("vehicle_type", "rental_count", "total_revenue")


def rentals_per_vehicle(db: HireDatabase) -> DataFrame:
    """Current rentals per individual car, most rented first, then by id."""
    cars = db.raw("vehicle").select("vehicle_id", "vehicle_type")
    return (
        rentals_per_car(db)
        .join(cars, "vehicle_id")
        .select("vehicle_id", "vehicle_type", "rental_count")
        .orderBy(F.col("rental_count").desc(), "vehicle_id")
    )


def revenue_summary(db: HireDatabase) -> DataFrame:
    """Recorded cost of current rentals summed per start date.

    Start text that isn't a valid date forms the NULL day; a day whose costs
    are all NULL has a NULL total; negative costs count as they are.
    """
    return (
        db.current_rentals()
        .groupBy(iso_date("rental_start_date").alias("rental_date"))
        .agg(F.sum("rental_cost").cast(REVENUE).alias("total_revenue"))
        .select("total_revenue", "rental_date")
    )


def revenue_over_threshold(db: HireDatabase, threshold: float | str = 5000) -> DataFrame:
    """Days whose total revenue is strictly above ``threshold``."""
    return (
        revenue_summary(db)
        .where(F.col("total_revenue") > F.lit(str(threshold)).cast(REVENUE))
        .select("rental_date", "total_revenue")
    )


def total_revenue(db: HireDatabase) -> DataFrame:
    """Grand total of the recorded cost of current rentals."""
    return db.current_rentals().agg(F.sum("rental_cost").cast(REVENUE).alias("total_revenue"))


def revenue_in_period(db: HireDatabase, from_day: str, to_day: str) -> DataFrame:
    """Rentals that start from ``from_day`` to ``to_day``, both included, and their recorded cost.

    One row, also when no rental starts in the period or it ends before it
    begins: a count of 0 and no revenue.
    """
    start = iso_date("rental_start_date")
    first, last = F.lit(from_day).cast("date"), F.lit(to_day).cast("date")
    return (
        db.current_rentals()
        .where((start >= first) & (start <= last))
        .agg(F.count(F.lit(1)).alias("rental_count"), F.sum("rental_cost").cast(REVENUE).alias("total_revenue"))
        .select(first.alias("from_day"), last.alias("to_day"), "rental_count", "total_revenue")
    )


def vehicle_price_stats(db: HireDatabase) -> DataFrame:
    """Fleet-wide car count and average, highest and lowest rental price.

    The count includes cars without a price.  The average is the exact
    decimal mean rounded half up to six places.  Every price counts in full;
    only the results are fitted to their types.
    """
    price = F.col("vehicle_rental_price")
    return db.raw("vehicle").agg(
        F.count(F.lit(1)).alias("vehicle_count"),
        to_decimal(F.avg(price), 14, 6).alias("avg_price"),
        to_decimal(F.max(price), 10, 2).alias("max_price"),
        to_decimal(F.min(price), 10, 2).alias("min_price"),
    )


def rentals_with_avg_cost(db: HireDatabase) -> DataFrame:
    """Every current rental beside the average cost of all current rentals.

    The average is an uncorrelated scalar subquery, computed once as a
    distributed aggregate; an unpartitioned window would pull every row into
    one task instead.  The column keeps its established name ``avg_salary``.
    """
    current = db.current_rentals()
    average = current.agg(to_decimal(F.avg("rental_cost"), 14, 6).alias("avg_cost")).scalar()
    return current.select("rental_id", "customer_id", average.alias("avg_salary"))


def rounded_prices(db: HireDatabase, scale: int = 2) -> DataFrame:
    """Each car's rental price rounded half away from zero to ``scale`` places."""
    rounded = F.round("vehicle_rental_price", scale)
    return db.raw("vehicle").select("vehicle_id", to_decimal(rounded, 11, 2).alias("rounded_amount"))


def rentals_in_year(db: HireDatabase, year: int = 2019) -> DataFrame:
    """Current rentals whose valid start date falls in ``year``."""
    start = iso_date("rental_start_date")
    lo = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    hi = F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    return (
        db.current_rentals()
        .select("rental_id", start.alias("rental_start_date"))
        .where((F.col("rental_start_date") >= lo) & (F.col("rental_start_date") < hi))
        .select("rental_id", "rental_start_date", F.year("rental_start_date").alias("rental_year"))
    )


def rental_duration(db: HireDatabase) -> DataFrame:
    """Each current rental's parsed dates and generated duration in days."""
    dates = db.current_rentals().select(
        "rental_id",
        iso_date("rental_start_date").alias("rental_start_date"),
        iso_date("rental_end_date").alias("rental_end_date"),
    )
    return with_rental_duration(dates)


def vehicle_type_length(db: HireDatabase, vehicle_type: str = "Sedan") -> DataFrame:
    """Cars of one type (ignoring case and accents) and the length of their spelling."""
    return (
        db.raw("vehicle")
        .where(same_text("vehicle_type", vehicle_type))
        .select("vehicle_id", "vehicle_type", F.char_length("vehicle_type").cast("int").alias("name_length"))
    )


def agent_rental_counts(db: HireDatabase) -> DataFrame:
    """Current rentals handled and cost recorded per agent, with the agent's name."""
    per_agent = (
        db.current_rentals()
        .where(F.col("agent_id").isNotNull())
        .groupBy("agent_id")
        .agg(F.count("rental_id").alias("rental_count"), F.sum("rental_cost").cast(REVENUE).alias("total_cost"))
    )
    staff = db.raw("employee").select(
        F.col("employee_id").alias("agent_id"), "employee_name", "employee_surname"
    )
    return per_agent.join(staff, "agent_id", "left").select(
        "agent_id", "employee_name", "employee_surname", "rental_count", "total_cost"
    )


def revenue_per_customer(db: HireDatabase) -> DataFrame:
    """Current rentals and recorded spend per customer, biggest spenders first.

    The per-customer sum is a hash aggregate with a map-side partial step, so
    an account holding a large share of all rentals is combined inside every
    map task before the shuffle and never lands whole in one task.
    """
    return (
        db.current_rentals()
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("rental_id").alias("rental_count"), F.sum("rental_cost").cast(REVENUE).alias("total_cost"))
        .orderBy(F.col("total_cost").desc_nulls_last(), "customer_id")
    )


def vehicles_never_rented(db: HireDatabase) -> DataFrame:
    """Cars that no current rental names."""
    rented = db.current_rentals().where(F.col("vehicle_id").isNotNull()).select("vehicle_id").distinct()
    return db.raw("vehicle").join(rented, "vehicle_id", "left_anti").select("vehicle_id", "vehicle_type")


def rentals_by_status(db: HireDatabase) -> DataFrame:
    """Current rentals per status, spellings merged ignoring case and accents."""
    per_spelling = db.current_rentals().groupBy("rental_status").agg(F.count("rental_id").alias("rental_count"))
    return regroup_spellings(per_spelling, "rental_status", F.sum("rental_count").alias("rental_count"))


def first_availability(db: HireDatabase) -> DataFrame:
    """Each car's availability row with the lowest ``availability_id``."""
    avail = db.raw("vehicle_availability")
    state = F.min_by(F.struct("vehicle_condition", "vehicle_availability"), "availability_id")
    return (
        avail.groupBy("vehicle_id")
        .agg(state.alias("_state"))
        .select("vehicle_id", "_state.vehicle_condition", "_state.vehicle_availability")
    )


def fleet_status_report(db: HireDatabase) -> DataFrame:
    """One line per car: condition, availability, service record and rentals.

    Each side is first reduced to one row per car (availability, services,
    rentals), so the final joins are car-to-car joins on ``vehicle_id``.
    """
    services = (
        db.raw("vehicle_maintenance")
        .groupBy("vehicle_id", "maintenance_id")
        .agg(F.max(iso_date("maintanace_date")).alias("last_date"))
        .groupBy("vehicle_id")
        .agg(F.count("maintenance_id").alias("service_count"), F.max("last_date").alias("last_service_date"))
    )
    rentals = rentals_per_car(db).select("vehicle_id", "rental_count")
    return (
        db.raw("vehicle")
        .select("vehicle_id", "vehicle_type")
        .join(first_availability(db), "vehicle_id", "left")
        .join(services, "vehicle_id", "left")
        .join(rentals, "vehicle_id", "left")
        .select(
            "vehicle_id",
            "vehicle_type",
            "vehicle_condition",
            "vehicle_availability",
            F.coalesce("service_count", F.lit(0)).alias("service_count"),
            "last_service_date",
            F.coalesce("rental_count", F.lit(0)).alias("rental_count"),
        )
    )


def vehicle_service_history(db: HireDatabase) -> DataFrame:
    """Each service event once, with its car's type and its mechanic's name."""
    events = db.raw("vehicle_maintenance").distinct()
    cars = db.raw("vehicle").select("vehicle_id", "vehicle_type")
    mechanics = db.raw("employee").select(
        F.col("employee_id").alias("mechanic_id"),
        F.col("employee_name").alias("mechanic_name"),
        F.col("employee_surname").alias("mechanic_surname"),
    )
    return (
        events.join(cars, "vehicle_id", "left")
        .join(mechanics, "mechanic_id", "left")
        .select(
            "maintenance_id",
            "vehicle_id",
            "vehicle_type",
            "maintanace_type",
            iso_date("maintanace_date").alias("maintanace_date"),
            "mechanic_name",
            "mechanic_surname",
        )
    )


def branch_staff_roster(db: HireDatabase) -> DataFrame:
    """Per branch: its manager's name, its city and its head count.

    The staff and address tables are first cut down to the rows branches
    name (semi joins against the branch list), so the outer joins that keep
    every branch only meet branch-sized inputs.
    """
    branches = db.raw("branch")
    staff = db.raw("employee")
    managers = staff.join(
        branches.select(F.col("manager_id").alias("employee_id")), "employee_id", "left_semi"
    ).select(
        F.col("employee_id").alias("manager_id"),
        F.col("employee_name").alias("manager_name"),
        F.col("employee_surname").alias("manager_surname"),
    )
    cities = db.raw("address").join(branches.select("address_id"), "address_id", "left_semi").select(
        "address_id", "city"
    )
    head_count = staff.where(F.col("branch_id").isNotNull()).groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("staff_count")
    )
    return (
        branches.join(managers, "manager_id", "left")
        .join(cities, "address_id", "left")
        .join(head_count, "branch_id", "left")
        .select(
            "branch_id",
            "branch_name",
            "manager_name",
            "manager_surname",
            "city",
            F.coalesce("staff_count", F.lit(0)).alias("staff_count"),
        )
    )


def expired_cards(db: HireDatabase, as_of: str | None = None) -> DataFrame:
    """Bank details whose card on file expired strictly before ``as_of``."""
    cards = db.raw("card").select("card_number", iso_date("expiration_date").alias("expiration_date"))
    expired = cards.where(F.col("expiration_date") < as_of_date(as_of))
    return db.raw("banking_information").join(expired, "card_number").select(
        "customer_id", "card_number", "expiration_date"
    )


def monthly_revenue(db: HireDatabase) -> DataFrame:
    """Current rentals and recorded cost per calendar month of the start date.

    Start text that isn't a valid date forms the NULL month.
    """
    month = F.trunc(iso_date("rental_start_date"), "month")
    return (
        db.current_rentals()
        .groupBy(month.alias("rental_month"))
        .agg(F.count("rental_id").alias("rental_count"), F.sum("rental_cost").cast(REVENUE).alias("total_revenue"))
    )


def branch_revenue(db: HireDatabase) -> DataFrame:
    """Current rentals and recorded cost per branch of the handling agent.

    Rentals are first summed per agent (a map-side combined aggregate), then
    the per-agent totals are joined to the staff table and summed per
    branch.  Rentals whose agent is missing, unknown or without a branch
    form the NULL branch.
    """
    per_agent = db.current_rentals().groupBy("agent_id").agg(
        F.count("rental_id").alias("n"), F.sum("rental_cost").alias("cost")
    )
    staff = db.raw("employee").select(F.col("employee_id").alias("agent_id"), "branch_id")
    per_branch = (
        per_agent.join(staff, "agent_id", "left")
        .groupBy("branch_id")
        .agg(F.sum("n").alias("rental_count"), F.sum("cost").cast(REVENUE).alias("total_revenue"))
    )
    names = db.raw("branch").select("branch_id", "branch_name")
    return per_branch.join(names, "branch_id", "left").select(
        "branch_id", "branch_name", "rental_count", "total_revenue"
    )

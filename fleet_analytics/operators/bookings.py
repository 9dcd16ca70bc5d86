"""Insert batches of new bookings into the rental table.

A booking batch omits the fee rate and the status, so the table's defaults
apply.  Batches are applied in ascending ``batch_id`` and a batch is
rejected whole when any of its rows is bad.  A row is bad on its own when
its rental id repeats inside the batch or is already stored, a date is not a
valid ISO date, the cost is negative, or a customer, car or agent it names
doesn't exist.  It is also bad when an earlier *accepted* batch already
inserted its rental id, so whether a batch is accepted can depend on the
batches before it.

That dependency is resolved without a driver loop over batches: every
decided batch settles the fate of the undecided batches that share a rental
id with it, round after round, as distributed aggregate and join steps.  Only
batches that share rental ids take part, and the number of rounds is the
length of the longest chain of such batches (usually one or two).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleet_analytics import schema as S
from fleet_analytics.functions.dates import iso_date
from fleet_analytics.functions.money import to_decimal

EARLIER_BATCH = "rental_id inserted by an earlier batch"

BOOKING_COLUMNS = (
    "rental_id",
    "batch_id",
    "customer_id",
    "vehicle_id",
    "agent_id",
    "rental_start_date",
    "rental_end_date",
    "rental_cost",
    "late_fee_rate",
    "rental_status",
)


def apply_defaults(batch: DataFrame) -> DataFrame:
    """Give a rental insert batch the table's defaults for omitted columns.

    Only columns the batch lacks get a default (fee rate 100.00, status
    'Rented'); a batch that supplies a column keeps its values, NULLs
    included.
    """
    out = batch
    if "late_fee_rate" not in batch.columns:
        out = out.withColumn("late_fee_rate", F.lit(S.DEFAULT_LATE_FEE_RATE).cast(T.DecimalType(5, 2)))
    if "rental_status" not in batch.columns:
        out = out.withColumn("rental_status", F.lit(S.DEFAULT_RENTAL_STATUS))
    return out


def _bad_date(col: str) -> Column:
    return F.col(col).isNotNull() & iso_date(col).isNull()


def _unknown(bookings: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Batches holding a non-NULL ``column`` value that ``parent`` lacks."""
    values = bookings.where(F.col(column).isNotNull()).select("batch_id", column).distinct()
    keys = parent.select(F.col(key).alias(column)).distinct()
    return values.join(keys, column, "left_anti").select("batch_id").distinct()


def batch_problems(
    bookings: DataFrame, stored_ids: DataFrame, customers: DataFrame, vehicles: DataFrame, employees: DataFrame
) -> DataFrame:
    """Reasons each batch fails on its own rows: ``(batch_id, reason)``."""
    in_batch = (
        bookings.groupBy("batch_id", "rental_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("batch_id", F.lit("rental_id repeated in batch").alias("reason"))
    )
    stored = bookings.join(stored_ids.select("rental_id").distinct(), "rental_id", "left_semi").select(
        "batch_id", F.lit("rental_id already stored").alias("reason")
    )
    row_checks = bookings.select(
        "batch_id",
        F.array_compact(
            F.array(
                F.when(_bad_date("rental_start_date") | _bad_date("rental_end_date"), F.lit("invalid date")),
                F.when(F.col("rental_cost") < 0, F.lit("negative rental_cost")),
            )
        ).alias("_reasons"),
    ).select("batch_id", F.explode("_reasons").alias("reason"))
    references = [
        _unknown(bookings, "customer_id", customers, "customer_id").withColumn("reason", F.lit("unknown customer")),
        _unknown(bookings, "vehicle_id", vehicles, "vehicle_id").withColumn("reason", F.lit("unknown vehicle")),
        _unknown(bookings, "agent_id", employees, "employee_id").withColumn("reason", F.lit("unknown agent")),
    ]
    out = in_batch.unionByName(stored).unionByName(row_checks)
    for r in references:
        out = out.unionByName(r)
    return out.distinct()


def _reliable_checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint()


def resolve_batches(bookings: DataFrame, problems: DataFrame, checkpoint=_reliable_checkpoint) -> DataFrame:
    """Decide every batch: ``(batch_id, accepted, reason)``.

    Each round works per rental id with hash aggregates (the earliest
    accepted and the earliest undecided batch holding it), which combine
    map-side even when one rental id fills many batches.  An undecided
    batch is rejected when an accepted batch before it holds one of its
    rental ids, and accepted when it is the earliest undecided batch for
    all of its rental ids and no earlier batch holding them was accepted.
    The earliest undecided batch always gets decided, so the rounds end.

    ``checkpoint`` cuts the lineage between rounds; by default the status is
    checkpointed to the shared checkpoint folder, so the plan stays small
    and a lost executor doesn't replay earlier rounds.
    """
    batches = bookings.select("batch_id").distinct()
    failing = problems.groupBy("batch_id").agg(F.concat_ws("; ", F.sort_array(F.collect_set("reason"))).alias("reason"))
    members = bookings.select("rental_id", "batch_id").distinct()
    # Rental ids held by more than one batch link those batches.
    linked_ids = members.groupBy("rental_id").agg(F.count(F.lit(1)).alias("_batches")).where(F.col("_batches") > 1)
    shared = members.join(linked_ids.select("rental_id"), "rental_id", "left_semi")
    linked = shared.select("batch_id").distinct().withColumn("_linked", F.lit(True))
    status = (
        batches.join(failing, "batch_id", "left")
        .join(linked, "batch_id", "left")
        .select(
            "batch_id",
            F.when(F.col("reason").isNotNull(), F.lit(False))
            .when(F.col("_linked").isNull(), F.lit(True))
            .alias("accepted"),
            "reason",
        )
    )
    while True:
        status = checkpoint(status)
        if status.where(F.col("accepted").isNull()).limit(1).count() == 0:
            return status
        held = shared.join(status, "batch_id")
        per_rental = held.groupBy("rental_id").agg(
            F.min(F.when(F.col("accepted"), F.col("batch_id"))).alias("_first_accepted"),
            F.min(F.when(F.col("accepted").isNull(), F.col("batch_id"))).alias("_first_undecided"),
        )
        verdict = (
            held.where(F.col("accepted").isNull())
            .join(per_rental, "rental_id")
            .groupBy("batch_id")
            .agg(
                F.bool_or(F.col("_first_accepted") < F.col("batch_id")).alias("_blocked"),
                F.bool_and(
                    (F.col("_first_undecided") == F.col("batch_id"))
                    & (F.col("_first_accepted").isNull() | (F.col("_first_accepted") > F.col("batch_id")))
                ).alias("_free"),
            )
        )
        status = status.join(verdict, "batch_id", "left").select(
            "batch_id",
            F.when(F.col("accepted").isNotNull(), F.col("accepted"))
            .when(F.coalesce("_blocked", F.lit(False)), F.lit(False))
            .when(F.coalesce("_free", F.lit(False)), F.lit(True))
            .alias("accepted"),
            F.when(F.col("accepted").isNull() & F.coalesce("_blocked", F.lit(False)), F.lit(EARLIER_BATCH))
            .otherwise(F.col("reason"))
            .alias("reason"),
        )


def typed_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings with parsed dates, the cost fitted and the table's defaults."""
    typed = apply_defaults(bookings).select(
        "rental_id",
        "batch_id",
        "customer_id",
        "vehicle_id",
        "agent_id",
        iso_date("rental_start_date").alias("rental_start_date"),
        iso_date("rental_end_date").alias("rental_end_date"),
        to_decimal("rental_cost", 10, 2).alias("rental_cost"),
        "late_fee_rate",
        "rental_status",
    )
    return typed.select(*BOOKING_COLUMNS)

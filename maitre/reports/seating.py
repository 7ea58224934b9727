"""Seating and occupancy reports. A party occupies its tables for two hours (end-exclusive)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, expr, to_date

from maitre.functions.times import DAY, HOUR, MINUTE, epoch_micros, time_bucket
from maitre.operators.best_fit import allocate_best_fit
from maitre.operators.changes import Tables
from maitre.operators.claims import count_overlaps, first_come_first_served
from maitre.operators.joins import skew_join
from maitre.operators.scans import hot_slices, scan
from maitre.runtime.scratch import materialize
from maitre.sources.warehouse import open_tables
from maitre.views import active_reservations

SEATING_DURATION = 2 * HOUR
# Exceeds any stored count, so a table of unknown size fits any party and (when negated) a party of
# unknown size fits any table.
_UNKNOWN_COUNT_SENTINEL = 2**31


def double_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find active reservations that overlap on a table, which is not validated at booking time."""
    claims = materialize(_get_table_claims(open_tables(spark, source_dir)))
    return (
        count_overlaps(claims, SEATING_DURATION)
        .filter("overlaps > 0")
        .selectExpr(
            "resource AS table_id",
            "claim AS reservation_id",
            "planned_visit_at",
            "overlaps AS conflicts",
            "first_other AS first_other_id",
        )
    )


def resolve_table_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve table conflicts between active reservations in ascending id order.

    Reports whether each reservation is kept and, if not, which one displaced it. A displaced
    reservation releases all of its tables, so it cannot block others.
    """
    tables = open_tables(spark, source_dir)
    resolved_claims = first_come_first_served(
        materialize(_get_table_claims(tables)), SEATING_DURATION
    )
    displaced = resolved_claims.filter("winner != claim").toDF(
        "reservation_id", "displaced_by"
    )
    return (
        active_reservations(tables)
        .join(displaced, "reservation_id", "left")
        .selectExpr("reservation_id", "displaced_by IS NULL AS kept", "displaced_by")
    )


def reseat_displaced_reservations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Propose the smallest available table that fits each displaced reservation, if there is one.

    All allocations can be applied together without creating a double booking. Tables of unknown
    size are considered last, and parties with fewer than one guest are not allocated a table.
    """
    tables = open_tables(spark, source_dir)
    claims = materialize(_get_table_claims(tables))
    rejected_claims = materialize(
        first_come_first_served(claims, SEATING_DURATION).filter("winner != claim")
    )
    accepted_claims = skew_join(claims, rejected_claims, "claim", "left_anti").select(
        "resource", "at"
    )
    columns = ["reservation_id", "planned_visit_at", "guests_count"]
    reservations = active_reservations(tables).select(*columns)
    displaced = materialize(
        reservations.join(rejected_claims, expr("reservation_id = claim"), "left_semi")
    )
    requests = displaced.filter("guests_count >= 1 OR guests_count IS NULL").select(
        col("reservation_id").alias("request"),
        epoch_micros("planned_visit_at").alias("at"),
        expr(f"coalesce(guests_count, -{_UNKNOWN_COUNT_SENTINEL}L) AS need"),
    )
    seat_counts = tables["restaurant_table"].selectExpr("id AS table_id", "seats_count")
    capacities = seat_counts.selectExpr(
        "table_id AS resource", f"nvl(seats_count, {_UNKNOWN_COUNT_SENTINEL}L) AS size"
    )
    allocations = allocate_best_fit(
        requests, capacities, accepted_claims, SEATING_DURATION
    ).toDF("reservation_id", "table_id")
    return displaced.join(
        skew_join(allocations, seat_counts, "table_id"), "reservation_id", "left"
    )


def peak_booked_guests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily arrivals, peak concurrent guests at any arrival and when the peak first occurs.

    Intended for staffing. Includes parties still seated from before midnight.
    """
    seating_intervals = (
        active_reservations(open_tables(spark, source_dir))
        .filter("guests_count >= 1")
        .selectExpr(
            "guests_count AS size",
            "planned_visit_at AS comes",
            f"planned_visit_at + INTERVAL {SEATING_DURATION} MICROSECONDS AS goes",
        )
        .withColumn("midnight", expr("CAST(to_date(goes) AS TIMESTAMP_NTZ)"))
    )
    # Emit a carry-over event for intervals that span midnight, so days are computed independently.
    events = (
        seating_intervals.selectExpr("""stack(3,
                comes, size, true,
                IF(midnight > comes, midnight, NULL), size, false,
                goes, -size, false
            ) AS (moment, change, arrives)""")
        .filter("moment IS NOT NULL")
        .withColumns({"visit_date": to_date("moment"), "at": epoch_micros("moment")})
    )
    timeline = events.groupBy("visit_date", "moment", "at").agg(
        expr("sum(change) AS change"),
        expr("count_if(arrives) AS parties"),
        expr("sum(IF(arrives, change, 0)) AS guests"),
    )
    slices = hot_slices(events, ["visit_date"], "at")
    running_total_agg = {"seated": (F.sum, col("change"))}
    return (
        scan(timeline, ["visit_date"], "at", before=running_total_agg, slices=slices)
        .filter("parties > 0")
        .withColumn("seated", expr("coalesce(seated, 0) + change"))
        .groupBy("visit_date")
        .agg(
            F.sum("parties").alias("parties"),
            F.sum("guests").alias("guests"),
            F.max("seated").alias("peak_guests"),
            expr("max_by(moment, struct(seated, -at)) AS peak_at"),
        )
    )


def table_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily arrivals and booked minutes per table, counting overlapping time once.

    Time is bucketed into slots of ``SEATING_DURATION``. A table is occupied from the start of a
    slot until the previous slot's last party leaves, and from the slot's first arrival to its end.
    This avoids sorting the bookings.
    """
    offset = f"pmod(at, {SEATING_DURATION})"
    bucketed_claims = _get_table_claims(open_tables(spark, source_dir)).withColumn(
        "own", time_bucket("at", SEATING_DURATION)
    )
    slots = (
        bucketed_claims.selectExpr(
            "resource AS table_id",
            f"stack(2, own, 0L, {SEATING_DURATION} - {offset}, own + 1, {offset}, 0L) AS (slot, head, tail)",
        )
        .groupBy("table_id", "slot")
        .agg(
            expr("count_if(tail > 0) AS arrivals"),
            expr(f"least(max(head) + max(tail), {SEATING_DURATION}) AS held"),
        )
    )
    day = date_from_unix_date(time_bucket("slot", DAY // SEATING_DURATION).cast("int"))
    return (
        slots.filter("held > 0")
        .groupBy("table_id", day.alias("visit_date"))
        .agg(
            F.sum("arrivals").alias("arrivals"),
            (F.sum("held") / MINUTE).alias("booked_minutes"),
        )
    )


def _get_table_claims(tables: Tables) -> DataFrame:
    assignments = tables["reservation_tables"].filter("table_id IS NOT NULL").distinct()
    bookings = skew_join(
        assignments, active_reservations(tables), "reservation_id", "inner"
    )
    return bookings.select(
        col("reservation_id").alias("claim"),
        col("table_id").alias("resource"),
        epoch_micros("planned_visit_at").alias("at"),
        "planned_visit_at",
    )

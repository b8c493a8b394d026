"""Booking changes from the request log: cancellations, boarding marks,
reviews and new bookings.

Competing requests on one key are resolved in request order (time, then id):
the first eligible request changes the row and later ones see the change.
That is a grouped ``min`` joined back by key, never a per-key replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.functions.text import text_in, text_is, text_key
from faregrid.operators.waitlist import promote_waiting
from faregrid.plans.sequencing import first_eligible, request_position, sequence_rows
from faregrid.sources.request_log import (as_date, as_long, as_money, path_id, requests_at,
                                          with_body_fields)

CANCEL_PATTERN = r"^/api/bookings/([0-9]+)/cancel$"
MARK_PATTERN = r"^/api/bookings/([0-9]+)/mark-used$"
REVIEW_PATTERN = r"^/api/bookings/([0-9]+)/review$"
BOOK_PATH = "/api/bookings"


def _staff(users: DataFrame, name: str) -> DataFrame:
    return users.filter(text_in("role", "staff", "admin")).select(
        F.col("user_id").alias("actor_id"), F.lit(True).alias(name))


def cancellations(log: DataFrame) -> DataFrame:
    reqs = requests_at(log, method="PUT", prefix="/api/bookings/", pattern=CANCEL_PATTERN)
    return reqs.select("request_id", "ts", F.col("user_id").alias("actor_id"),
                       path_id(CANCEL_PATTERN).alias("booking_id"))


def cancel_bookings(requests: DataFrame, bookings: DataFrame, users: DataFrame,
                    waitlist: DataFrame) -> DataFrame:
    """Outcome of every cancellation and the waiting entry it promotes.

    The booking's owner, or any staff or admin, may cancel. The first such
    request cancels a confirmed booking; later ones find it not confirmed.
    Each cancellation, in request order, promotes the oldest still-waiting
    entry of the booking's trip and date.
    """
    b = bookings.select("booking_id", F.col("user_id").alias("_owner"),
                        F.col("status").alias("_status"), "schedule_id", "journey_date")
    rows = requests.join(b, "booking_id", "left").join(_staff(users, "_staff"), "actor_id", "left")
    allowed = (F.col("_owner").isNotNull() & F.col("actor_id").isNotNull()
               & ((F.col("_owner") == F.col("actor_id"))
                  | F.coalesce(F.col("_staff"), F.lit(False))))
    rows = first_eligible(rows.withColumn("_allowed", allowed), ["booking_id"],
                          F.col("_allowed"))
    cancelled = (F.col("_allowed") & text_is("_status", "confirmed")
                 & (request_position() == F.col("_first")))
    rows = rows.withColumn("outcome", F.when(~F.col("_allowed"), F.lit("not_found"))
                           .when(cancelled, F.lit("cancelled"))
                           .otherwise(F.lit("not_confirmed")))
    promoted = promote_waiting(rows.filter(F.col("outcome") == "cancelled"), waitlist)
    promoted = promoted.select(F.col("trigger_request_id").alias("request_id"),
                               F.col("waitlist_id").alias("promoted_waitlist_id"))
    return rows.join(promoted, "request_id", "left").select(
        "request_id", "booking_id", "outcome", "promoted_waitlist_id", "ts", "actor_id",
        F.col("_owner").alias("owner_id"), "schedule_id", "journey_date")


def apply_cancellations(bookings, schedules, waitlist, outcomes):
    """Next snapshots of bookings, schedules (seats returned) and waitlist."""
    done = outcomes.filter(F.col("outcome") == "cancelled")
    gone = done.select("booking_id", F.lit(True).alias("_gone"))
    new_bookings = (bookings.join(gone, "booking_id", "left")
                    .withColumn("status", F.when(F.col("_gone"), F.lit("cancelled"))
                                .otherwise(F.col("status"))).drop("_gone"))
    seats = done.groupBy("schedule_id").agg(F.count(F.lit(1)).alias("_freed"))
    new_schedules = (schedules.join(seats, "schedule_id", "left")
                     .withColumn("available_seats", (F.col("available_seats")
                                 + F.coalesce("_freed", F.lit(0))).cast("int")).drop("_freed"))
    promoted = done.filter(F.col("promoted_waitlist_id").isNotNull()).select(
        F.col("promoted_waitlist_id").alias("waitlist_id"), F.col("ts").alias("_at"))
    new_waitlist = (waitlist.join(promoted, "waitlist_id", "left")
                    .withColumn("status", F.when(F.col("_at").isNotNull(), F.lit("notified"))
                                .otherwise(F.col("status")))
                    .withColumn("notified_at", F.coalesce("_at", "notified_at")).drop("_at"))
    return new_bookings, new_schedules, new_waitlist


def boarding_marks(log: DataFrame) -> DataFrame:
    reqs = requests_at(log, method="PUT", prefix="/api/bookings/", pattern=MARK_PATTERN)
    return reqs.select("request_id", "ts", F.col("user_id").alias("actor_id"),
                       path_id(MARK_PATTERN).alias("booking_id"))


def mark_boarded(marks: DataFrame, bookings: DataFrame, users: DataFrame) -> DataFrame:
    """Bookings marked as boarded by staff: used flag set, time of the last mark."""
    counting = (marks.join(_staff(users, "_staff"), "actor_id", "left_semi")
                .join(bookings.select("booking_id"), "booking_id", "left_semi"))
    return counting.groupBy("booking_id").agg(
        F.lit(True).alias("is_used"), F.max("ts").alias("used_at"))


def apply_boarding(bookings: DataFrame, marked: DataFrame) -> DataFrame:
    m = marked.select("booking_id", F.col("used_at").alias("_at"))
    return (bookings.join(m, "booking_id", "left")
            .withColumn("is_used", F.col("is_used") | F.col("_at").isNotNull())
            .withColumn("used_at", F.coalesce("_at", "used_at")).drop("_at"))


def review_requests(log: DataFrame) -> DataFrame:
    reqs = with_body_fields(
        requests_at(log, method="POST", prefix="/api/bookings/", pattern=REVIEW_PATTERN),
        "rating", "tags", "comment")
    number = F.trim("rating").try_cast("double")
    whole = number.isNotNull() & (number == F.floor(number)) & number.between(1, 5)
    tags = F.from_json(F.col("tags"), "array<string>")
    return reqs.select(
        "request_id", "ts", "user_id", path_id(REVIEW_PATTERN).alias("booking_id"),
        F.when(whole, number.cast("int")).alias("rating"),
        F.coalesce(F.array_join(tags, ","), F.lit("")).alias("tags"), "comment")


def add_reviews(reviews: DataFrame, bookings: DataFrame) -> DataFrame:
    """Outcome of every review; the first acceptable review of a booking wins."""
    b = bookings.select("booking_id", F.col("user_id").alias("_owner"),
                        F.col("status").alias("_status"), F.col("journey_date").alias("_jd"),
                        F.col("rating").alias("_rated"))
    rows = reviews.join(b, "booking_id", "left")
    owned = F.coalesce(F.col("_owner") == F.col("user_id"), F.lit(False))
    confirmed = text_is("_status", "confirmed")
    travelled = ~(F.col("_jd") > F.to_date("ts"))
    reason = (F.when(F.col("rating").isNull(), F.lit("invalid_rating"))
              .when(~owned, F.lit("not_found"))
              .when(~confirmed, F.lit("not_confirmed"))
              .when(~travelled, F.lit("not_travelled"))
              .when(F.col("_rated").isNotNull(), F.lit("already_reviewed")))
    rows = first_eligible(rows.withColumn("_reason", reason), ["booking_id"],
                          F.col("_reason").isNull())
    outcome = (F.when(F.col("_reason").isNotNull(), F.col("_reason"))
               .when(request_position() == F.col("_first"), F.lit("reviewed"))
               .otherwise(F.lit("already_reviewed")))
    ok = outcome == "reviewed"
    return rows.select("request_id", "booking_id", outcome.alias("outcome"),
                       F.when(ok, F.col("rating")).alias("rating"),
                       F.when(ok, F.col("tags")).alias("tags"), "user_id", "comment", "ts")


def apply_reviews(bookings: DataFrame, outcomes: DataFrame) -> DataFrame:
    r = outcomes.filter(F.col("outcome") == "reviewed").select(
        "booking_id", F.col("rating").alias("_r"))
    return (bookings.join(r, "booking_id", "left")
            .withColumn("rating", F.coalesce("_r", "rating")).drop("_r"))


def review_rows(outcomes: DataFrame) -> DataFrame:
    """Review rows for accepted reviews, numbered in request order."""
    accepted = outcomes.filter(F.col("outcome") == "reviewed")
    numbered = sequence_rows(accepted, ["ts", "request_id"], name="review_id")
    return numbered.select("review_id", "booking_id", "user_id", "rating", "tags", "comment")


def booking_requests(log: DataFrame) -> DataFrame:
    reqs = with_body_fields(requests_at(log, BOOK_PATH, method="POST"),
                            "scheduleID", "seatNumber", "journeyDate", "totalFare",
                            "paymentMethod", "boardingStop", "droppingStop")
    return reqs.select(
        "request_id", "ts", "user_id", as_long("scheduleID").alias("schedule_id"),
        F.col("seatNumber").alias("seat_number"), as_date("journeyDate").alias("journey_date"),
        as_money("totalFare").try_cast("decimal(10,2)").alias("total_fare"),
        F.coalesce(F.col("paymentMethod"), F.lit("bkash")).alias("payment_method"),
        F.col("boardingStop").alias("boarding_stop"), F.col("droppingStop").alias("dropping_stop"))


def book_tickets(requests: DataFrame, schedules: DataFrame, bookings: DataFrame,
                 holds: DataFrame) -> DataFrame:
    """Outcome of every booking request.

    Checks in order: required fields (invalid); the trip exists (not_found);
    another rider holds the seat at request time, after lazy expiry (held);
    the trip is sold out (sold_out); the seat already has a live booking, or
    was booked earlier in this run (taken). The first request per seat that
    passes the per-request checks wins the seat; winners are then admitted
    per trip in request order while seats remain. The fare is taken from
    the request.
    """
    seat = ["schedule_id", "_seat"]
    valid = (F.col("user_id").isNotNull() & F.col("schedule_id").isNotNull()
             & F.col("seat_number").isNotNull() & F.col("journey_date").isNotNull()
             & F.col("total_fare").isNotNull() & (F.col("total_fare") != 0))
    trips = schedules.select("schedule_id", "available_seats", F.lit(True).alias("_trip"))
    live = (bookings.filter(~text_is("status", "cancelled"))
            .select("schedule_id", text_key("seat_number").alias("_seat")).distinct()
            .withColumn("_taken", F.lit(True)))
    reqs = (requests.withColumn("_seat", text_key("seat_number")).withColumn("_valid", valid)
            .join(trips, "schedule_id", "left").join(live, seat, "left"))
    # Another rider's hold still valid at request time. Per seat, keep the
    # latest-ending hold (holder, end) and the latest end among the other
    # holders: a request by the first holder is blocked by the second end,
    # anyone else's by the first. Two aggregates, one row per seat, no pairs.
    h = holds.filter(text_is("status", "active")).select(
        "schedule_id", text_key("seat_number").alias("_seat"),
        "journey_date", F.col("user_id").alias("_holder"), F.col("expires_at").alias("_end"))
    day = [*seat, "journey_date"]
    top = h.groupBy(*day).agg(F.max_by("_holder", "_end").alias("_top_holder"),
                               F.max("_end").alias("_top_end"))
    runner = (h.join(top, day).filter(~F.col("_holder").eqNullSafe(F.col("_top_holder")))
              .groupBy(*day).agg(F.max("_end").alias("_other_end")))
    reqs = reqs.join(top, day, "left").join(runner, day, "left")
    blocking = (F.when(F.col("user_id").eqNullSafe(F.col("_top_holder")), F.col("_other_end"))
                .otherwise(F.col("_top_end")))
    reqs = reqs.withColumn("_held", F.when(blocking >= F.col("ts"), F.lit(True)))
    reason = (F.when(~F.col("_valid"), F.lit("invalid"))
              .when(F.col("_trip").isNull(), F.lit("not_found"))
              .when(F.col("_held").isNotNull(), F.lit("held")))
    reqs = reqs.withColumn("_reason", reason)
    reqs = first_eligible(reqs, seat, F.col("_reason").isNull() & F.col("_taken").isNull())
    winner = (F.col("_reason").isNull() & F.col("_taken").isNull()
              & (request_position() == F.col("_first")))
    reqs = reqs.withColumn("_winner", winner)
    ranked = sequence_rows(reqs.filter("_winner").select("request_id", "ts", "schedule_id"),
                           ["ts", "request_id"], ["schedule_id"], "_rank")
    reqs = reqs.join(ranked.select("request_id", "_rank"), "request_id", "left")
    admitted = F.col("_winner") & (F.col("_rank") <= F.col("available_seats"))
    # The trip is full from the request that takes its last seat onwards.
    full_from = (reqs.filter(admitted & (F.col("_rank") == F.col("available_seats")))
                 .select("schedule_id", request_position().alias("_full_from")))
    reqs = reqs.join(full_from, "schedule_id", "left").withColumn("_admitted", admitted)
    sold_out = (F.col("available_seats") <= 0) | (
        F.col("_full_from").isNotNull() & (request_position() > F.col("_full_from")))
    outcome = (F.when(F.col("_reason").isNotNull(), F.col("_reason"))
               .when(F.col("_admitted"), F.lit("booked"))
               .when(sold_out | F.col("_winner"), F.lit("sold_out"))
               .otherwise(F.lit("taken")))
    return reqs.select("request_id", "ts", "user_id", "schedule_id", "seat_number",
                       "journey_date", "total_fare", "payment_method", "boarding_stop",
                       "dropping_stop", outcome.alias("outcome"))


def new_bookings(outcomes: DataFrame, bookings: DataFrame) -> DataFrame:
    """Booking rows for admitted requests, with new ids and reference codes."""
    from faregrid.sources.sinks import append_with_keys

    booked = outcomes.filter(F.col("outcome") == "booked")
    rows = append_with_keys(bookings, booked, "booking_id", ["ts", "request_id"])
    return rows.select(
        "booking_id", "user_id", "schedule_id", "seat_number", "total_fare", "journey_date",
        F.lit("confirmed").alias("status"), F.col("ts").alias("booked_at"),
        F.format_string("BK-%d-%06d", F.year("ts"), F.col("booking_id")).alias("ref_code"),
        "boarding_stop", "dropping_stop", F.lit(None).cast("int").alias("rating"),
        F.lit(False).alias("is_used"), F.lit(None).cast("timestamp_ntz").alias("used_at"),
        "request_id", "payment_method")


def release_booked_holds(holds: DataFrame, booked: DataFrame) -> DataFrame:
    """Holds of the booking rider on the booked seat become released."""
    b = booked.select("schedule_id", text_key("seat_number").alias("_seat"), "journey_date", "user_id",
                      F.lit(True).alias("_rel")).distinct()
    return (holds.withColumn("_seat", text_key("seat_number"))
            .join(b, ["schedule_id", "_seat", "journey_date", "user_id"], "left")
            .withColumn("status", F.when(F.col("_rel"), F.lit("released"))
                        .otherwise(F.col("status")))
            .select(*holds.columns))


def take_seats(schedules: DataFrame, booked: DataFrame) -> DataFrame:
    """Trips with one seat less for each new booking."""
    taken = booked.groupBy("schedule_id").agg(F.count(F.lit(1)).alias("_taken"))
    return (schedules.join(taken, "schedule_id", "left")
            .withColumn("available_seats", (F.col("available_seats") - F.coalesce("_taken", F.lit(0)))
                        .cast("int")).select(*schedules.columns))


"""Notifications: fan-out from job outcomes, and inbox maintenance.

Notification metadata is JSON text built with ``to_json(struct(...))``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.plans.sequencing import sequence_rows
from faregrid.sources.request_log import path_id, requests_at
from faregrid.sources.sinks import append_with_keys

NOTIFICATION_COLUMNS = ["user_id", "type", "message", "meta", "is_read", "created_at",
                        "source_request_id"]
SENT_ORDER = ["created_at", "source_request_id", "type", "user_id"]


def _note(df: DataFrame, user, kind: str, message, meta: list) -> DataFrame:
    return df.select(
        F.col(user).cast("long").alias("user_id"),
        F.lit(kind).alias("type"), message.alias("message"),
        F.to_json(F.struct(*meta)).alias("meta"), F.lit(False).alias("is_read"),
        F.col("ts").alias("created_at"), F.col("request_id").alias("source_request_id"))


def promoted_riders(cancelled: DataFrame, waitlist: DataFrame) -> DataFrame:
    """The waiting riders whom cancellations moved up, with their trips."""
    return (cancelled.filter(F.col("promoted_waitlist_id").isNotNull())
            .select("request_id", "ts", F.col("promoted_waitlist_id").alias("waitlist_id"))
            .join(waitlist.select("waitlist_id", "user_id", "schedule_id", "journey_date"), "waitlist_id"))


def fan_out(booked: DataFrame | None = None, cancelled: DataFrame | None = None,
            promoted: DataFrame | None = None, listed: DataFrame | None = None,
            bought: DataFrame | None = None, swapped: DataFrame | None = None) -> DataFrame:
    """Notification rows for job outcomes, without ids.

    - ``booked``: new bookings (booking_id, user_id, seat_number, ts, request_id)
      -> booking_confirmed to the rider.
    - ``cancelled``: cancellation outcomes -> booking_cancelled to the owner.
    - ``promoted``: promoted waitlist entries (user_id, schedule_id,
      journey_date, ts, request_id) -> waitlist_notified.
    - ``listed``: listing outcomes -> transfer_listed to the seller.
    - ``bought``: purchase outcomes -> transfer_completed to buyer and seller.
    - ``swapped``: accepted swap decisions -> transfer_completed to both.
    """
    parts = []
    if booked is not None:
        parts.append(_note(booked, "user_id", "booking_confirmed",
                           F.format_string("Booking %d confirmed, seat %s", F.col("booking_id"),
                                           F.col("seat_number")),
                           [F.col("booking_id").alias("bookingID"),
                            F.col("seat_number").alias("seat")]))
    if cancelled is not None:
        done = cancelled.filter(F.col("outcome") == "cancelled")
        parts.append(_note(done, "owner_id", "booking_cancelled",
                           F.format_string("Booking %d cancelled", F.col("booking_id")),
                           [F.col("booking_id").alias("bookingID")]))
    if promoted is not None:
        parts.append(_note(promoted, "user_id", "waitlist_notified",
                           F.lit("A seat is available on your waitlisted trip"),
                           [F.col("schedule_id").alias("scheduleID"),
                            F.col("journey_date").cast("string").alias("journeyDate")]))
    if listed is not None:
        done = listed.filter(F.col("outcome") == "listed")
        parts.append(_note(done, "user_id", "transfer_listed",
                           F.format_string("Booking %d listed", F.col("booking_id")),
                           [F.col("booking_id").alias("bookingID"),
                            F.col("asking_price").alias("askingPrice")]))
    if bought is not None:
        done = bought.filter(F.col("outcome") == "bought")
        for party in ("buyer_id", "seller_id"):
            parts.append(_note(done, party, "transfer_completed",
                               F.format_string("Ticket transfer for listing %d completed",
                                               F.col("listing_id")),
                               [F.col("listing_id").alias("listingID"),
                                F.col("price").alias("price")]))
    if swapped is not None:
        done = swapped.filter(F.col("outcome") == "accepted")
        for party in ("actor_id", "buyer_id"):
            parts.append(_note(done, party, "transfer_completed",
                               F.format_string("Swap for listing %d completed",
                                               F.col("listing_id")),
                               [F.col("listing_id").alias("listingID"),
                                F.col("transfer_id").alias("transferID")]))
    return reduce(DataFrame.unionByName, parts)


def build_notifications(**outcomes: DataFrame) -> DataFrame:
    """The rows of ``fan_out``, numbered in time order."""
    numbered = sequence_rows(fan_out(**outcomes), SENT_ORDER, name="notification_id")
    return numbered.select("notification_id", *NOTIFICATION_COLUMNS)


def send_notifications(stored: DataFrame, **outcomes: DataFrame) -> DataFrame:
    """The next notifications table: the stored rows and those of ``fan_out``.

    A notification is known by its rider, type, message and the time of the request that
    caused it. One that is stored already isn't sent again, so a job may run twice.
    """
    known_by = ["user_id", "type", "message", "created_at"]
    new = fan_out(**outcomes).filter(F.col("user_id").isNotNull())
    sent = stored.join(new.select(*known_by), known_by, "left_semi").select(*known_by)
    numbered = append_with_keys(stored, new.join(sent, known_by, "left_anti"), "notification_id", SENT_ORDER)
    return stored.unionByName(numbered.select(*stored.columns))


READ_ONE = r"^/api/notifications/([0-9]+)/read$"


def inbox_actions(log: DataFrame) -> DataFrame:
    """Inbox actions from the log: read one, read all, clear all."""
    reqs = requests_at(log, prefix="/api/notifications/")
    kind = (F.when((F.col("method") == "PUT") & F.col("path").rlike(READ_ONE), F.lit("read_one"))
            .when((F.col("method") == "PUT") & (F.col("path") == "/api/notifications/read-all"),
                  F.lit("read_all"))
            .when((F.col("method") == "DELETE") & (F.col("path") == "/api/notifications/clear"),
                  F.lit("clear")))
    return reqs.select("request_id", "ts", "user_id", kind.alias("action"),
                       path_id(READ_ONE).alias("notification_id")).filter(
        F.col("action").isNotNull() & F.col("user_id").isNotNull())


def maintain_inbox(notifications: DataFrame, actions: DataFrame) -> DataFrame:
    """Next notifications snapshot after the owners' inbox actions.

    A read-one marks the owner's notification read; read-all marks every
    notification of the user created up to the request read; clear deletes
    every notification of the user created up to the request.
    """
    one = (actions.filter(F.col("action") == "read_one")
           .select("notification_id", "user_id").distinct().withColumn("_mine", F.lit(True)))
    per_user = actions.filter(F.col("action").isin("read_all", "clear")).groupBy("user_id").agg(
        F.max(F.when(F.col("action") == "read_all", F.col("ts"))).alias("_read_upto"),
        F.max(F.when(F.col("action") == "clear", F.col("ts"))).alias("_clear_upto"))
    rows = (notifications.join(one, ["notification_id", "user_id"], "left")
            .join(per_user, "user_id", "left"))
    cleared = F.coalesce(F.col("created_at") <= F.col("_clear_upto"), F.lit(False))
    read = (F.col("is_read") | F.coalesce(F.col("_mine"), F.lit(False))
            | F.coalesce(F.col("created_at") <= F.col("_read_upto"), F.lit(False)))
    return rows.filter(~cleared).withColumn("is_read", read).select(*notifications.columns)

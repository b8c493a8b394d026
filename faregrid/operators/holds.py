"""Seat holds: lazy expiry, releases, and the per-seat hold replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.functions.text import text_is, text_key
from faregrid.operators.reports import lazily_expired
from faregrid.sources.request_log import as_date, as_long, path_id, requests_at, with_body_fields

HOLD_PATH = "/api/holds"
RELEASE_PATTERN = r"^/api/holds/([0-9]+)$"
HOLD_MINUTES = 15


def expire_holds(holds: DataFrame, as_of) -> DataFrame:
    """Next snapshot of seat holds at ``as_of``: active holds whose expiry is
    before it become expired; every other row is unchanged."""
    return lazily_expired(holds, as_of).select(
        "hold_id", "schedule_id", "seat_number", "journey_date", "user_id", "status",
        "expires_at")


def hold_releases(log: DataFrame) -> DataFrame:
    reqs = requests_at(log, method="DELETE", prefix="/api/holds/", pattern=RELEASE_PATTERN)
    return reqs.select("request_id", "ts", F.col("user_id").alias("actor_id"),
                       path_id(RELEASE_PATTERN).alias("hold_id"))


def release_holds(releases: DataFrame, holds: DataFrame) -> DataFrame:
    """The owner's hold becomes released, whatever its status."""
    owners = holds.select("hold_id", F.col("user_id").alias("_owner"))
    ok = F.coalesce(F.col("_owner") == F.col("actor_id"), F.lit(False))
    return releases.join(owners, "hold_id", "left").select(
        "request_id", "hold_id", F.when(ok, F.lit("released")).otherwise(F.lit("not_found"))
        .alias("outcome"))


def apply_releases(holds: DataFrame, outcomes: DataFrame) -> DataFrame:
    done = (outcomes.filter(F.col("outcome") == "released").select("hold_id").distinct()
            .withColumn("_rel", F.lit(True)))
    return (holds.join(done, "hold_id", "left")
            .withColumn("status", F.when(F.col("_rel"), F.lit("released"))
                        .otherwise(F.col("status"))).drop("_rel"))


def hold_requests(log: DataFrame) -> DataFrame:
    """Logged hold requests with parsed seat key (see ``hold_lifecycle``)."""
    reqs = with_body_fields(requests_at(log, HOLD_PATH, method="POST"),
                            "scheduleID", "seatNumber", "journeyDate")
    return reqs.select(
        "request_id", "ts", "user_id", as_long("scheduleID").alias("schedule_id"),
        F.col("seatNumber").alias("seat_number"), as_date("journeyDate").alias("journey_date"),
        text_key("seatNumber").alias("seat_key"))


def booked_seat_times(bookings: DataFrame) -> DataFrame:
    """Earliest time each seat (schedule, seat key) got a live booking."""
    return (bookings.filter(~text_is("status", "cancelled"))
            .groupBy("schedule_id", text_key("seat_number").alias("seat_key"))
            .agg(F.min("booked_at").alias("booked_from")))


def hold_requests_stream(log: DataFrame) -> DataFrame:
    """``hold_requests`` over a stream already deduplicated by request_id."""
    reqs = with_body_fields(requests_at(log, HOLD_PATH, method="POST", dedupe=False),
                            "scheduleID", "seatNumber", "journeyDate")
    return reqs.select(
        "request_id", "ts", "event_time", "user_id", as_long("scheduleID").alias("schedule_id"),
        F.col("seatNumber").alias("seat_number"), as_date("journeyDate").alias("journey_date"),
        text_key("seatNumber").alias("seat_key"))


def stored_seat_holds(holds: DataFrame) -> DataFrame:
    """The active holds of each seat as arrays, lowest id first; ends in microseconds."""
    end = F.unix_micros(F.to_timestamp_ltz(F.col("expires_at").cast("string")))
    one = F.struct("hold_id", "user_id", end.alias("end"))
    seats = (holds.filter(text_is("status", "active") & F.col("expires_at").isNotNull())
             .groupBy("schedule_id", text_key("seat_number").alias("seat_key"), "journey_date")
             .agg(F.array_sort(F.collect_list(one)).alias("h")))
    return seats.select("schedule_id", "seat_key", "journey_date", F.col("h.hold_id").alias("holds"),
                        F.col("h.user_id").alias("riders"), F.col("h.end").alias("ends"))


def apply_placed_holds(holds: DataFrame, requests: DataFrame, outcomes: DataFrame, as_of) -> DataFrame:
    """The next seat holds: new and extended ones, and those that lapsed by ``as_of`` expired."""
    from faregrid.sources.sinks import append_with_keys

    ends = outcomes.filter("hold IS NOT NULL").groupBy("hold").agg(F.max("expires_at").alias("_end"))
    kept = (holds.join(ends, F.col("hold_id") == F.col("hold"), "left")
            .withColumn("expires_at", F.coalesce("_end", "expires_at")).select(*holds.columns))
    made = (requests.join(ends, -F.col("request_id") == F.col("hold"))
            .withColumns({"status": F.lit("active"), "expires_at": F.col("_end")}))
    new = append_with_keys(holds, made, "hold_id", ["ts", "request_id"]).select(*holds.columns)
    return expire_holds(kept.unionByName(new), as_of)

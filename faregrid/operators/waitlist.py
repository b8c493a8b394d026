"""Waitlists: joining and leaving queues, and promoting waiting riders.

A queue is (schedule_id, journey_date). Ranks inside a queue use the
range-partitioned ``running_count``/``sequence_rows``, so a very long queue
is not funnelled through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.functions.text import text_is
from faregrid.plans.sequencing import first_eligible, request_position, sequence_rows
from faregrid.sources.request_log import (as_date, as_long, path_id, requests_at,
                                          with_body_fields)

QUEUE = ["schedule_id", "journey_date"]
JOIN_PATH = "/api/waitlist"
LEAVE_PATTERN = r"^/api/waitlist/([0-9]+)$"


def waitlist_joins(log: DataFrame) -> DataFrame:
    reqs = with_body_fields(requests_at(log, JOIN_PATH, method="POST"),
                            "scheduleID", "journeyDate")
    return reqs.select("request_id", "ts", "user_id",
                       as_long("scheduleID").alias("schedule_id"),
                       as_date("journeyDate").alias("journey_date"))


def join_waitlist(joins: DataFrame, waitlist: DataFrame) -> DataFrame:
    """Outcome and position of every logged waitlist join.

    A rider already waiting in the queue (in the table, or joined earlier in
    this run) is rejected; the first join per rider and queue is accepted and
    takes the next position after the queue's waiting entries and the joins
    accepted before it.
    """
    valid = (F.col("user_id").isNotNull() & F.col("schedule_id").isNotNull()
             & F.col("journey_date").isNotNull())
    waiting = waitlist.filter(text_is("status", "waiting"))
    already = waiting.select("user_id", *QUEUE).distinct().withColumn("_waiting", F.lit(True))
    sizes = waiting.groupBy(*QUEUE).agg(F.count(F.lit(1)).alias("_size"))
    rows = joins.withColumn("_valid", valid).join(already, ["user_id", *QUEUE], "left")
    rows = first_eligible(rows, ["user_id", *QUEUE], F.col("_valid"))
    joined = (F.col("_valid") & F.col("_waiting").isNull()
              & (request_position() == F.col("_first")))
    rows = rows.withColumn("_joined", joined)
    accepted = sequence_rows(rows.filter("_joined").select("request_id", "ts", *QUEUE),
                             ["ts", "request_id"], QUEUE, "_rank")
    accepted = accepted.join(sizes, QUEUE, "left").select(
        "request_id", (F.coalesce("_size", F.lit(0)) + F.col("_rank")).cast("int")
        .alias("position"))
    outcome = (F.when(~F.col("_valid"), F.lit("invalid"))
               .when(F.col("_joined"), F.lit("joined"))
               .otherwise(F.lit("already_waiting")))
    return (rows.join(accepted, "request_id", "left")
            .select("request_id", "user_id", "schedule_id", "journey_date",
                    outcome.alias("outcome"), "position", "ts"))


def joined_entries(outcomes: DataFrame, waitlist: DataFrame) -> DataFrame:
    """New waitlist rows for accepted joins, with new ids in request order."""
    from faregrid.sources.sinks import append_with_keys

    new = outcomes.filter(F.col("outcome") == "joined").select(
        "request_id", "ts", *QUEUE, "user_id", F.lit("waiting").alias("status"),
        F.col("ts").alias("added_at"), F.lit(None).cast("timestamp_ntz").alias("notified_at"))
    return append_with_keys(waitlist, new, "waitlist_id", ["ts", "request_id"]).select(
        "waitlist_id", *QUEUE, "user_id", "status", "added_at", "notified_at")


def waitlist_exits(log: DataFrame) -> DataFrame:
    reqs = requests_at(log, method="DELETE", prefix="/api/waitlist/", pattern=LEAVE_PATTERN)
    return reqs.select("request_id", "ts", F.col("user_id").alias("actor_id"),
                       path_id(LEAVE_PATTERN).alias("waitlist_id"))


def leave_waitlist(exits: DataFrame, waitlist: DataFrame) -> DataFrame:
    """The owner's entry becomes cancelled, whatever its status."""
    owners = waitlist.select("waitlist_id", F.col("user_id").alias("_owner"))
    rows = exits.join(owners, "waitlist_id", "left")
    ok = F.coalesce(F.col("_owner") == F.col("actor_id"), F.lit(False))
    return rows.select("request_id", "waitlist_id",
                       F.when(ok, F.lit("cancelled")).otherwise(F.lit("not_found"))
                       .alias("outcome"))


def apply_exits(waitlist: DataFrame, outcomes: DataFrame) -> DataFrame:
    gone = outcomes.filter(F.col("outcome") == "cancelled").select("waitlist_id").distinct()
    gone = gone.withColumn("_gone", F.lit(True))
    return (waitlist.join(gone, "waitlist_id", "left")
            .withColumn("status", F.when(F.col("_gone"), F.lit("cancelled"))
                        .otherwise(F.col("status"))).drop("_gone"))


def promote_waiting(triggers: DataFrame, waitlist: DataFrame, per_trigger: int = 1) -> DataFrame:
    """Waiting entries promoted by triggers, in trigger order per queue.

    ``triggers`` has request_id, ts and the queue columns, one row per event
    that frees places (a cancellation frees one, a new resale listing
    alerts five). The k-th trigger of a queue promotes the waiting entries
    ranked (k-1)*per_trigger+1 .. k*per_trigger by time added, ties by id.
    Returns waitlist_id, trigger request_id and trigger ts.
    """
    ranked_triggers = sequence_rows(triggers.select("request_id", "ts", *QUEUE),
                                    ["ts", "request_id"], QUEUE, "_k")
    waiting = sequence_rows(
        waitlist.filter(text_is("status", "waiting")).select("waitlist_id", "added_at", *QUEUE),
        ["added_at", "waitlist_id"], QUEUE, "_rank")
    slots = waiting.withColumn("_k", F.floor((F.col("_rank") - 1) / per_trigger) + 1)
    return slots.join(ranked_triggers, [*QUEUE, "_k"]).select(
        "waitlist_id", *QUEUE, F.col("request_id").alias("trigger_request_id"),
        F.col("ts").alias("trigger_ts"))


def apply_promotions(waitlist: DataFrame, promoted: DataFrame, status: str) -> DataFrame:
    p = promoted.select("waitlist_id", F.col("trigger_ts").alias("_at"))
    return (waitlist.join(p, "waitlist_id", "left")
            .withColumn("status", F.when(F.col("_at").isNotNull(), F.lit(status))
                        .otherwise(F.col("status")))
            .withColumn("notified_at", F.coalesce("_at", "notified_at")).drop("_at"))

"""Read-only reports: booking, listing and transfer histories, holds, queues,
dashboard figures and the notification inbox.

Per-user reports run for all users at once and keep the user key, so a caller
filters afterwards. Top-n reports use ``orderBy().limit()``, which Spark plans
as a distributed top-k (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.functions.money import display_fee, display_payout
from faregrid.functions.text import full_name, text_in, text_is, text_key
from faregrid.plans.sequencing import running_count
from faregrid.sources.request_log import path_id, requests_at


def _at(as_of):
    return F.lit(as_of).cast("timestamp_ntz")


def _trip_details(bookings, schedules, routes, vehicles):
    return (bookings
            .join(schedules.select("schedule_id", "route_id", "vehicle_id", "departure_time",
                                   "arrival_time"), "schedule_id")
            .join(routes.select("route_id", "origin", "destination"), "route_id")
            .join(vehicles.select("vehicle_id", "vehicle_name", F.col("type").alias("vehicle_type")),
                  "vehicle_id"))


def booking_history(bookings, schedules, routes, vehicles) -> DataFrame:
    """Every user's bookings with trip, route and vehicle, newest first."""
    return (_trip_details(bookings, schedules, routes, vehicles)
            .select("user_id", "booking_id", "seat_number", "total_fare",
                    F.col("status").alias("booking_status"), "booked_at", "journey_date",
                    "ref_code", "schedule_id", "origin", "destination", "vehicle_name",
                    "vehicle_type", "departure_time", "arrival_time")
            .orderBy("user_id", F.col("booked_at").desc(), F.col("booking_id").desc()))


def booking_report_rows(bookings, schedules, routes, vehicles, users) -> DataFrame:
    """The booking report: one row per booking with passenger and trip."""
    owners = users.select(F.col("user_id"), full_name("first_name", "last_name")
                          .alias("passenger_name"), F.col("email").alias("passenger_email"))
    return (_trip_details(bookings, schedules, routes, vehicles).join(owners, "user_id")
            .select("booking_id", "user_id", "passenger_name", "passenger_email", "origin",
                    "destination", "departure_time", "journey_date", "seat_number",
                    "total_fare", "status", "vehicle_name", "ref_code", "booked_at"))


LOOKUP_PATTERN = r"^/api/bookings/([0-9]+)$"


def booking_lookups(log: DataFrame) -> DataFrame:
    """Logged single-booking lookups: request_id, viewer_id, booking_id."""
    return requests_at(log, method="GET", prefix="/api/bookings/", pattern=LOOKUP_PATTERN).select(
        "request_id", F.col("user_id").alias("viewer_id"),
        path_id(LOOKUP_PATTERN).alias("booking_id"))


def booking_report(lookups, bookings, schedules, routes, vehicles, users) -> DataFrame:
    """Answer each lookup with the report row when the viewer may see it:
    the viewer's email matches the passenger's, or the viewer is staff or
    admin. Unknown viewers and bookings give no row."""
    viewers = users.select(F.col("user_id").alias("viewer_id"),
                           text_key("email").alias("viewer_email_key"),
                           text_in("role", "staff", "admin").alias("viewer_is_staff"))
    report = booking_report_rows(bookings, schedules, routes, vehicles, users)
    rows = lookups.join(viewers, "viewer_id").join(report, "booking_id")
    visible = F.coalesce(F.col("viewer_email_key") == text_key("passenger_email"),
                         F.lit(False)) | F.col("viewer_is_staff")
    return rows.filter(visible).select(
        "request_id", "viewer_id", "booking_id", "passenger_name", "passenger_email",
        "origin", "destination", "departure_time", "journey_date", "seat_number",
        "total_fare", "status", "vehicle_name", "ref_code")


def latest_bookings(bookings, schedules, routes, vehicles, users, n: int = 100) -> DataFrame:
    """The ``n`` most recent bookings with passenger, trip and vehicle."""
    people = users.select("user_id", full_name("first_name", "last_name")
                          .alias("passenger_name"), "email")
    return (_trip_details(bookings, schedules, routes, vehicles).join(people, "user_id")
            .select("booking_id", "booked_at", "user_id", "passenger_name", "email", "origin",
                    "destination", "departure_time", "journey_date", "seat_number",
                    "total_fare", "status", "vehicle_name")
            .orderBy(F.col("booked_at").desc(), F.col("booking_id").desc()).limit(n))


def _listing_trips(listings, bookings, schedules, routes):
    return (listings
            .join(bookings.select("booking_id", "schedule_id", "seat_number", "journey_date",
                                  "total_fare"), "booking_id")
            .join(schedules.select("schedule_id", "route_id", "departure_time"), "schedule_id")
            .join(routes.select("route_id", "origin", "destination"), "route_id"))


def seller_listings(listings, bookings, schedules, routes) -> DataFrame:
    """Every seller's listings of any status, with trip and displayed fees."""
    return (_listing_trips(listings, bookings, schedules, routes)
            .select("seller_id", "listing_id", "booking_id", "listing_type", "asking_price",
                    "status", "listed_at", "expires_at", "origin", "destination",
                    "journey_date", "departure_time", "seat_number",
                    display_fee("asking_price").alias("fee_display"),
                    display_payout("asking_price").alias("payout_display"))
            .orderBy("seller_id", F.col("listed_at").desc(), F.col("listing_id").desc()))


def _transfer_rows(transfers, listings, bookings, schedules, routes, users):
    names = users.select("user_id", full_name("first_name", "last_name").alias("name"))
    trips = _listing_trips(listings.select("listing_id", "booking_id", "seller_id",
                                           "listing_type", "asking_price"),
                           bookings, schedules, routes)
    return (transfers.join(trips, "listing_id")
            .join(names.withColumnRenamed("user_id", "buyer_id")
                  .withColumnRenamed("name", "buyer_name"), "buyer_id")
            .join(names.withColumnRenamed("user_id", "seller_id")
                  .withColumnRenamed("name", "seller_name"), "seller_id"))


def transfer_history(transfers, listings, bookings, schedules, routes, users) -> DataFrame:
    """Every buyer's transfers with listing, route and both parties."""
    return (_transfer_rows(transfers, listings, bookings, schedules, routes, users)
            .select("buyer_id", "transfer_id", "listing_id", "seller_id", "buyer_name",
                    "seller_name", "listing_type", "asking_price", "origin", "destination",
                    "journey_date", "payment_status", "transfer_status", "platform_fee",
                    "seller_receives", "requested_at", "completed_at")
            .orderBy("buyer_id", F.col("requested_at").desc(), F.col("transfer_id").desc()))


def latest_transfers(transfers, listings, bookings, schedules, routes, users,
                     n: int = 100) -> DataFrame:
    """The ``n`` most recent transfers across all buyers."""
    return (_transfer_rows(transfers, listings, bookings, schedules, routes, users)
            .select("transfer_id", "requested_at", "listing_id", "buyer_id", "buyer_name",
                    "seller_id", "seller_name", "origin", "destination", "asking_price",
                    "transfer_status", "payment_status")
            .orderBy(F.col("requested_at").desc(), F.col("transfer_id").desc()).limit(n))


SWAP_PREFIX = "SWAP:"


def offered_booking_id(ref="payment_ref") -> F.Column:
    """Digits right after ``SWAP:`` (``SWAP:12x:`` gives 12); null if none."""
    digits = F.regexp_extract(F.col(ref), r"^SWAP:([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("long"))


def swap_message(ref="payment_ref") -> F.Column:
    """Text after the second colon of a swap reference; empty if none."""
    return F.regexp_extract(F.col(ref), r"(?s)^SWAP:[^:]*:(.*)$", 1)


def swap_inbox(transfers, listings, bookings, schedules, routes, users) -> DataFrame:
    """Each seller's pending swap offers with the offering buyer and the
    offered booking id parsed from the payment reference."""
    offers = transfers.filter(text_is("transfer_status", "pending")
                              & F.col("payment_ref").startswith(SWAP_PREFIX))
    trips = _listing_trips(listings.select("listing_id", "booking_id", "seller_id"),
                           bookings, schedules, routes)
    buyers = users.select(F.col("user_id").alias("buyer_id"),
                          full_name("first_name", "last_name").alias("buyer_name"))
    return (offers.join(trips, "listing_id").join(buyers, "buyer_id")
            .select("seller_id", "transfer_id", "listing_id",
                    F.col("booking_id").alias("seller_booking_id"), "buyer_id", "buyer_name",
                    offered_booking_id().alias("offered_booking_id"),
                    swap_message().alias("message"), "origin", "destination",
                    "journey_date", "seat_number", "requested_at")
            .orderBy("seller_id", F.col("requested_at").desc(), F.col("transfer_id").desc()))


def lazily_expired(holds: DataFrame, as_of) -> DataFrame:
    """Holds as they stand at ``as_of``: active holds whose expiry is before
    ``as_of`` read as expired (expiring exactly at ``as_of`` stays active).
    Other rows and the spelling of other statuses are unchanged."""
    expired = text_is("status", "active") & (F.col("expires_at") < _at(as_of))
    return holds.withColumn("status", F.when(expired, F.lit("expired"))
                            .otherwise(F.col("status")))


def active_holds(holds, schedules, routes, vehicles, as_of) -> DataFrame:
    """Holds still active at ``as_of`` with trip details, soonest expiry first."""
    live = lazily_expired(holds, as_of).filter(text_is("status", "active"))
    return (live
            .join(schedules.select("schedule_id", "route_id", "vehicle_id", "departure_time"),
                  "schedule_id")
            .join(routes.select("route_id", "origin", "destination"), "route_id")
            .join(vehicles.select("vehicle_id", "vehicle_name"), "vehicle_id")
            .select("hold_id", "user_id", "schedule_id", "seat_number", "journey_date",
                    "expires_at", "origin", "destination", "departure_time", "vehicle_name")
            .orderBy("user_id", "expires_at", "hold_id"))


def booked_seats(bookings: DataFrame) -> DataFrame:
    """Per trip, the sorted seat numbers of bookings that are not cancelled."""
    live = bookings.filter(~text_is("status", "cancelled"))
    return (live.groupBy("schedule_id")
            .agg(F.sort_array(F.collect_list("seat_number")).alias("seats"))
            .select("schedule_id", "seats", F.size("seats").cast("int").alias("seat_count")))


def waitlist_positions(waitlist: DataFrame) -> DataFrame:
    """Queue position of every entry and the next free position of its queue.

    position counts the waiting entries of the queue with an id at or below
    the entry's own; it is computed for every entry, so non-waiting entries
    may get 0 or share a number. The running count is range-partitioned, so
    a very long queue is spread over many tasks.
    """
    queue = ["schedule_id", "journey_date"]
    waiting = text_is("status", "waiting")
    ranked = running_count(waitlist, ["waitlist_id"], queue, waiting, "position")
    sizes = waitlist.groupBy(*queue).agg(
        (F.count_if(waiting) + 1).cast("long").alias("next_position"))
    return ranked.join(sizes, queue).select(
        "waitlist_id", "user_id", "schedule_id", "journey_date", "status", "position",
        "next_position")


def admin_dashboard(users, bookings, routes, listings, as_of) -> DataFrame:
    """One-row operations summary for the day of ``as_of``.

    Each figure is an aggregate over one table, combined as scalar subqueries.
    Revenue is the sum of today's confirmed bookings (there is no payments
    table); cancellations are bookings made today that are now cancelled.
    """
    today = F.to_date(_at(as_of))
    made_today = F.to_date(F.col("booked_at")) == today
    spark = users.sparkSession
    figures = [
        users.agg(F.count_if(text_is("role", "passenger") & F.col("is_active")))
        .scalar().alias("active_passengers"),
        bookings.agg(F.count_if(made_today)).scalar().alias("bookings_today"),
        routes.agg(F.count_if(F.col("is_active"))).scalar().alias("active_routes"),
        bookings.agg(F.count_if(made_today & text_is("status", "cancelled")))
        .scalar().alias("cancellations_today"),
        bookings.agg(F.coalesce(F.sum(F.when(made_today & text_is("status", "confirmed"),
                                             F.col("total_fare"))),
                                F.lit(0).cast("decimal(20,2)")))
        .scalar().alias("revenue_today"),
        listings.agg(F.count_if(text_is("status", "open"))).scalar().alias("open_listings"),
    ]
    return spark.range(1).select(*figures).select(
        F.col("active_passengers").cast("long"), F.col("bookings_today").cast("long"),
        F.col("active_routes").cast("long"), F.col("cancellations_today").cast("long"),
        F.col("revenue_today").cast("decimal(20,2)"), F.col("open_listings").cast("long"))


def daily_revenue(bookings: DataFrame) -> DataFrame:
    """Revenue per booking day from bookings that are confirmed now."""
    return (bookings.filter(text_is("status", "confirmed"))
            .groupBy(F.to_date("booked_at").alias("booking_date"))
            .agg(F.sum("total_fare").cast("decimal(20,2)").alias("revenue"),
                 F.count(F.lit(1)).alias("bookings_counted")))


def booking_notifications(bookings: DataFrame) -> DataFrame:
    """Stand-in notification rows, one per booking, for stores that keep no
    notifications table: type booking_confirmed, read when cancelled."""
    return bookings.select(
        F.col("booking_id").alias("notification_id"), "user_id",
        F.lit("booking_confirmed").alias("type"),
        F.col("booked_at").alias("created_at"),
        text_is("status", "cancelled").alias("is_read"),
        F.format_string('{"bookingID": %d}', F.col("booking_id")).alias("meta"))


def notification_inbox(notifications: DataFrame, n: int = 30) -> DataFrame:
    """Each user's latest ``n`` notifications with parsed metadata and the
    unread count within those ``n``.

    ``row_number() <= n`` is planned with a partial group limit before the
    shuffle, so a user with a huge history ships at most ``n`` rows per task.
    """
    latest = Window.partitionBy("user_id").orderBy(F.col("created_at").desc(),
                                                   F.col("notification_id").desc())
    kept = notifications.withColumn("_rank", F.row_number().over(latest)).filter(
        F.col("_rank") <= n)
    per_user = Window.partitionBy("user_id")
    meta = F.when(F.trim(F.coalesce(F.col("meta"), F.lit(""))) == "", F.lit("{}")).otherwise(
        F.col("meta"))
    return kept.select(
        "user_id", "notification_id", "type", "created_at", "is_read",
        F.get_json_object(meta, "$.bookingID").try_cast("long").alias("meta_booking_id"),
        F.count_if(~F.col("is_read")).over(per_user).cast("long").alias("unread_count"))


def latest_notifications(notifications: DataFrame, users: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest notifications with recipient name and email."""
    people = users.select("user_id", full_name("first_name", "last_name").alias("user_name"),
                          "email")
    return (notifications.join(people, "user_id")
            .select("notification_id", "user_id", "type", "created_at", "is_read",
                    "user_name", "email")
            .orderBy(F.col("created_at").desc(), F.col("notification_id").desc()).limit(n))

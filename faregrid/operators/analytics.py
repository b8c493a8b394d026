"""Operational analytics over bookings, trips, holds, queues and listings.

All of these are grouped aggregates: Spark combines partial aggregates on the
map side before the shuffle, so a hot key (a popular trip, an agency account)
costs one shuffled row per map task rather than all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.functions.text import text_in, text_is, text_key
from faregrid.operators.catalog import is_live


def _ratio(num, den):
    return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den).cast("double"))


def route_load_factor(schedules, vehicles, bookings) -> DataFrame:
    """Live bookings against vehicle capacity for every trip."""
    live = (bookings.filter(is_live()).groupBy("schedule_id")
            .agg(F.count(F.lit(1)).alias("live_bookings")))
    trips = schedules.join(vehicles.select("vehicle_id", F.col("total_seats").alias("capacity")),
                           "vehicle_id")
    return (trips.join(live, "schedule_id", "left")
            .select("schedule_id", "route_id", "journey_date",
                    F.coalesce("live_bookings", F.lit(0)).cast("long").alias("live_bookings"),
                    "capacity")
            .withColumn("load_factor", _ratio("live_bookings", "capacity")))


def _live_by_trip(bookings, schedules, cols):
    return (bookings.filter(is_live())
            .join(schedules.select("schedule_id", *cols), "schedule_id"))


def route_revenue_daily(bookings, schedules) -> DataFrame:
    """Tickets and fare revenue per route and (the trip's) journey date."""
    rows = (bookings.filter(is_live()).select("schedule_id", "total_fare")
            .join(schedules.select("schedule_id", "route_id", "journey_date"), "schedule_id"))
    return rows.groupBy("route_id", "journey_date").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("total_fare").cast("decimal(20,2)").alias("revenue"))


def cancellation_rates(bookings, schedules) -> DataFrame:
    """Share of bookings cancelled per route and journey month."""
    rows = (bookings.select("schedule_id", "status", "journey_date")
            .join(schedules.select("schedule_id", "route_id"), "schedule_id"))
    return (rows.groupBy("route_id", F.trunc("journey_date", "month").alias("journey_month"))
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.count_if(text_is("status", "cancelled")).alias("cancelled"))
            .withColumn("cancel_rate", _ratio("cancelled", "bookings")))


def no_show_report(bookings, schedules, as_of) -> DataFrame:
    """Confirmed passengers of departed trips who never boarded."""
    departed = schedules.filter(F.col("departure_time") < F.lit(as_of).cast("timestamp_ntz"))
    rows = (bookings.filter(text_is("status", "confirmed")).select("schedule_id", "is_used")
            .join(departed.select("schedule_id", "route_id", "journey_date"), "schedule_id"))
    return (rows.groupBy("route_id", "journey_date")
            .agg(F.count(F.lit(1)).alias("confirmed"),
                 F.count_if(F.col("is_used")).alias("boarded"))
            .withColumn("no_shows", F.col("confirmed") - F.col("boarded"))
            .withColumn("no_show_rate", _ratio("no_shows", "confirmed")))


def rider_activity(bookings, schedules) -> DataFrame:
    """Lifetime booking activity per user."""
    rows = bookings.join(schedules.select("schedule_id", "route_id"), "schedule_id", "left")
    live = is_live()
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(live).alias("live"),
        F.count_if(~live).alias("cancelled"),
        F.count_if(F.col("is_used")).alias("trips_taken"),
        F.coalesce(F.sum(F.when(live, F.col("total_fare"))),
                   F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("spend"),
        F.min("booked_at").alias("first_booked_at"),
        F.max("booked_at").alias("last_booked_at"),
        F.count_distinct("route_id").alias("distinct_routes"))


def signup_cohorts(users, bookings) -> DataFrame:
    """Monthly signup cohorts and how many of each book in each later month."""
    cohort = users.select("user_id", F.trunc("created_at", "month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = (bookings.select("user_id", F.trunc("booked_at", "month").alias("month"))
              .join(cohort, "user_id")
              .withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
              .filter(F.col("month_offset") >= 0))
    active = months.groupBy("cohort_month", "month_offset").agg(
        F.count_distinct("user_id").alias("active_riders"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "active_riders", "cohort_size")


def seat_conflicts(bookings) -> DataFrame:
    """Seats held by two or more live bookings of the same trip."""
    rows = bookings.filter(is_live()).select(
        "schedule_id", F.upper(F.rtrim("seat_number")).alias("seat_key"), "booking_id")
    return (rows.groupBy("schedule_id", "seat_key")
            .agg(F.count(F.lit(1)).alias("live_bookings"),
                 F.sort_array(F.collect_list("booking_id")).alias("booking_ids"))
            .filter(F.col("live_bookings") >= 2))


def duplicate_emails(users) -> DataFrame:
    """Groups of accounts sharing an email once case and surrounding spaces
    are ignored. Keys with a single account are dropped right after the
    (partially aggregated) count, before any id lists are built."""
    keyed = users.select("user_id", "is_active",
                         F.lower(F.trim("email")).alias("email_key")).filter(
        F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    shared = (keyed.groupBy("email_key").agg(F.count(F.lit(1)).alias("accounts"))
              .filter(F.col("accounts") >= 2))
    return (keyed.join(shared, "email_key", "left_semi")
            .groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.sort_array(F.collect_list("user_id")).alias("user_ids"),
                 F.count_if(F.col("is_active")).alias("active_accounts")))


def top_routes_monthly(bookings, schedules, n: int = 10) -> DataFrame:
    """The ``n`` routes with the most live bookings in each booking month."""
    rows = (bookings.filter(is_live()).select("schedule_id", "booked_at")
            .join(schedules.select("schedule_id", "route_id"), "schedule_id"))
    counts = rows.groupBy(F.trunc("booked_at", "month").alias("month"), "route_id").agg(
        F.count(F.lit(1)).alias("bookings"))
    w = Window.partitionBy("month").orderBy(F.col("bookings").desc(), F.col("route_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n).select("month", "rank", "route_id", "bookings"))


def resale_outcomes(listings, transfers, bookings) -> DataFrame:
    """How resale and swap listings end, per listing type."""
    fares = bookings.select("booking_id", "total_fare")
    sold = (transfers.filter(text_is("transfer_status", "completed")
                             & F.col("completed_at").isNotNull())
            .groupBy("listing_id").agg(F.min("completed_at").alias("_sold_at")))
    rows = listings.join(fares, "booking_id", "left").join(sold, "listing_id", "left")
    transferred = text_is("status", "transferred")
    hours = (F.timestamp_diff("MICROSECOND", F.col("listed_at"), F.col("_sold_at"))
             / F.lit(3_600_000_000.0))
    return rows.groupBy("listing_type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(text_is("status", "open")).alias("open"),
        F.count_if(transferred).alias("transferred"),
        F.count_if(text_is("status", "cancelled")).alias("cancelled"),
        F.avg(F.when(F.col("total_fare") > 0, F.col("asking_price").cast("double")
                     / F.col("total_fare").cast("double"))).alias("avg_price_ratio"),
        F.avg(F.when(transferred & F.col("_sold_at").isNotNull(), hours))
        .alias("avg_hours_to_sale"))


def waitlist_conversion(waitlist, bookings) -> DataFrame:
    """Per queue: entries, waiting, notified, and notified riders who then booked."""
    notified = text_in("status", "notified", "marketplace_notified")
    entries = waitlist.withColumn("_notified", notified)
    candidates = entries.filter(F.col("_notified") & F.col("notified_at").isNotNull()).select(
        "waitlist_id", "schedule_id", "user_id", "notified_at")
    # Latest live booking per (trip, rider), aggregated before the join so an
    # account with many bookings on one trip adds one row, not many.
    latest = (bookings.filter(is_live()).groupBy("schedule_id", "user_id")
              .agg(F.max("booked_at").alias("_last_booked")))
    converted = (candidates.join(latest, ["schedule_id", "user_id"])
                 .filter(F.col("_last_booked") >= F.col("notified_at"))
                 .select("waitlist_id", F.lit(True).alias("_converted")))
    return (entries.join(converted, "waitlist_id", "left")
            .groupBy("schedule_id", "journey_date")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_if(text_is("status", "waiting")).alias("waiting"),
                 F.count_if(F.col("_notified")).alias("notified"),
                 F.count_if(F.coalesce(F.col("_converted"), F.lit(False))).alias("converted")))


def route_ratings(bookings, schedules) -> DataFrame:
    """Rider ratings (1 to 5) per route."""
    rows = (bookings.filter(F.col("rating").between(1, 5)).select("schedule_id", "rating")
            .join(schedules.select("schedule_id", "route_id"), "schedule_id"))
    return rows.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.count_if(F.col("rating") == 5).alias("five_star"),
        F.count_if(F.col("rating") == 1).alias("one_star"))


def departure_hour_demand(bookings, schedules) -> DataFrame:
    """Live bookings by departure weekday (1 = Monday) and hour."""
    rows = (bookings.filter(is_live()).select("schedule_id")
            .join(schedules.select("schedule_id", "departure_time"), "schedule_id"))
    return (rows.groupBy(F.weekday("departure_time").cast("int").alias("_wd"),
                         F.hour("departure_time").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.count_distinct("schedule_id").alias("trips"))
            .select((F.col("_wd") + 1).cast("int").alias("weekday"), "hour", "bookings", "trips",
                    _ratio("bookings", "trips").alias("avg_per_trip")))


def bulk_buyers(bookings, n: int = 20) -> DataFrame:
    """Accounts with more than ``n`` live bookings on one booking day."""
    return (bookings.filter(is_live())
            .groupBy("user_id", F.to_date("booked_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.count_distinct("schedule_id").alias("distinct_schedules"),
                 F.sum("total_fare").cast("decimal(20,2)").alias("spend"))
            .filter(F.col("bookings") > n))


def hold_conversion(holds, bookings) -> DataFrame:
    """Share of holds followed, within the hold, by a booking of the same
    seat by the same rider."""
    b = bookings.select("schedule_id", "user_id", text_key("seat_number").alias("_seat"),
                        "booked_at")
    h = holds.select("hold_id", "schedule_id", "user_id",
                     text_key("seat_number").alias("_seat"), "expires_at")
    hit = (h.join(b, ["schedule_id", "user_id", "_seat"])
           .filter((F.col("booked_at") >= F.col("expires_at") - F.expr("INTERVAL 15 MINUTES"))
                   & (F.col("booked_at") <= F.col("expires_at")))
           .select("hold_id").distinct().withColumn("_hit", F.lit(True)))
    return (h.join(hit, "hold_id", "left").groupBy("schedule_id")
            .agg(F.count(F.lit(1)).alias("holds"),
                 F.count_if(F.coalesce(F.col("_hit"), F.lit(False))).alias("converted"))
            .withColumn("conversion_rate", _ratio("converted", "holds")))


def seat_count_drift(schedules, vehicles, bookings) -> DataFrame:
    """Trips whose stored available seats differ from capacity minus live bookings."""
    load = route_load_factor(schedules, vehicles, bookings)
    rows = (schedules.select("schedule_id", "available_seats")
            .join(load.select("schedule_id", "live_bookings", "capacity"), "schedule_id")
            .withColumn("expected_available",
                        (F.col("capacity") - F.col("live_bookings")).cast("long")))
    return (rows.filter(F.col("available_seats") != F.col("expected_available"))
            .select("schedule_id", "available_seats", "expected_available",
                    (F.col("available_seats") - F.col("expected_available")).cast("long")
                    .alias("drift")))


def approx_fare_quantiles(bookings, schedules, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile live fare per route.

    ``percentile_approx`` keeps a mergeable quantile sketch per route, so the
    aggregate combines map-side; ``accuracy`` bounds the rank error at
    1/accuracy of the route's rows.
    """
    rows = (bookings.filter(is_live()).select("schedule_id", "total_fare")
            .join(schedules.select("schedule_id", "route_id"), "schedule_id"))
    return rows.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.percentile_approx(F.col("total_fare").cast("double"), [0.5, 0.9], accuracy)
        .alias("_q")).select("route_id", "tickets", F.col("_q")[0].alias("median_fare"),
                             F.col("_q")[1].alias("p90_fare"))


def segment_occupancy(bookings, schedules, route_stops) -> DataFrame:
    """Riders on each stop-to-stop leg of every trip day.

    A live booking rides from its boarding stop to its dropping stop (the
    route's first and last stops when not given); names match ignoring case
    and trailing spaces, the lowest matching stop order wins, and the drop
    stop must come after the boarding stop. Each booking covers the legs
    between them (a handful per route, so the explode is bounded); bookings
    whose stops are not on the route are left out. One row per (route,
    journey date, leg) with riders.
    """
    stops = route_stops.select("route_id", "stop_order", "stop_name",
                               text_key("stop_name").alias("_name"))
    ends = stops.groupBy("route_id").agg(F.min("stop_order").alias("_first"),
                                        F.max("stop_order").alias("_last"))
    rides = (bookings.filter(is_live()).select("booking_id", "schedule_id",
                                               text_key("boarding_stop").alias("_board"),
                                               text_key("dropping_stop").alias("_drop"))
             .join(schedules.select("schedule_id", "route_id", "journey_date"), "schedule_id")
             .join(ends, "route_id"))
    board = (rides.join(stops.select("route_id", F.col("_name").alias("_board"),
                                     F.col("stop_order").alias("_b")), ["route_id", "_board"],
                        "left")
             .groupBy("booking_id", "route_id", "journey_date", "_drop", "_first", "_last",
                      "_board")
             .agg(F.min("_b").alias("_b")))
    board = board.withColumn("board_order", F.when(F.col("_board").isNull(), F.col("_first"))
                             .otherwise(F.col("_b"))).filter(F.col("board_order").isNotNull())
    drop = (board.join(stops.select("route_id", F.col("_name").alias("_drop"),
                                    F.col("stop_order").alias("_d")), ["route_id", "_drop"],
                       "left")
            .filter(F.col("_drop").isNull() | (F.col("_d") > F.col("board_order")))
            .groupBy("booking_id", "route_id", "journey_date", "board_order", "_drop", "_last")
            .agg(F.min("_d").alias("_d")))
    legs = (drop.withColumn("drop_order", F.when(F.col("_drop").isNull(), F.col("_last"))
                            .otherwise(F.col("_d")))
            .filter(F.col("drop_order") > F.col("board_order"))
            .withColumn("leg_from", F.explode(F.sequence("board_order",
                                                         F.col("drop_order") - 1))))
    riders = legs.groupBy("route_id", "journey_date", "leg_from").agg(
        F.count(F.lit(1)).alias("riders"))
    names = stops.select("route_id", F.col("stop_order").alias("leg_from"),
                         F.col("stop_name").alias("from_stop"))
    nxt = stops.select("route_id", (F.col("stop_order") - 1).alias("leg_from"),
                       F.col("stop_name").alias("to_stop"))
    return (riders.join(names.dropDuplicates(["route_id", "leg_from"]), ["route_id", "leg_from"],
                        "left")
            .join(nxt.dropDuplicates(["route_id", "leg_from"]), ["route_id", "leg_from"], "left")
            .select("route_id", "journey_date", F.col("leg_from").alias("leg_order"),
                    "from_stop", "to_stop", "riders"))

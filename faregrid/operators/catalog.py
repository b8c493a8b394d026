"""Catalog listings: routes, vehicles, users, promo codes, trips and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.functions.text import text_is


def active_label(flag="is_active"):
    return F.when(F.col(flag), F.lit("active")).otherwise(F.lit("inactive"))


def route_catalog(routes: DataFrame) -> DataFrame:
    """Every route with an active/inactive label and a ``distance`` alias."""
    return routes.select(
        "route_id", "origin", "destination", F.col("distance_km").alias("distance"),
        "distance_km", "is_active", active_label().alias("status"), "base_fare",
        "estimated_duration").orderBy(F.col("route_id").desc())


def vehicle_catalog(vehicles: DataFrame) -> DataFrame:
    """Every vehicle with an active/inactive label and a ``vehicle_type`` alias."""
    return vehicles.select(
        "vehicle_id", "vehicle_name", "type", F.col("type").alias("vehicle_type"),
        "total_seats", "amenities", "is_active", active_label().alias("status"),
        "registration_number", "class").orderBy(F.col("vehicle_id").desc())


def user_directory(users: DataFrame) -> DataFrame:
    """Contact and status columns of every user, newest account first.

    Identity and personal details (nid, gender, dob, address) are left out.
    """
    return users.select(
        "user_id", "first_name", "last_name", "email", "phone", "role", "district",
        "created_at", "is_active").orderBy(F.col("created_at").desc(), F.col("user_id").desc())


def usable_promo_filter(as_of) -> F.Column:
    """Active, unexpired at ``as_of`` (expiring exactly then is unusable) and
    under the usage limit (a null used count with a limit is unusable)."""
    at = as_of if isinstance(as_of, F.Column) else F.lit(as_of).cast("timestamp_ntz")
    return (F.coalesce(F.col("is_active"), F.lit(False))
            & (F.col("expires_at").isNull() | (F.col("expires_at") > at))
            & (F.col("usage_limit").isNull()
               | F.coalesce(F.col("used_count") < F.col("usage_limit"), F.lit(False))))


def usable_promos(promo_codes: DataFrame, as_of) -> DataFrame:
    """Promo codes usable at ``as_of``."""
    return promo_codes.filter(usable_promo_filter(as_of)).select(
        "code", "discount_type", "discount_value", "expires_at", "usage_limit", "used_count")


def promo_catalog(promo_codes: DataFrame) -> DataFrame:
    """Every promo code, newest first."""
    return promo_codes.orderBy(F.col("created_at").desc(), F.col("code").asc())


def schedule_board(schedules: DataFrame, routes: DataFrame, vehicles: DataFrame) -> DataFrame:
    """All trips with route ends and vehicle, by journey date then departure."""
    return (schedules
            .join(routes.select("route_id", "origin", "destination"), "route_id")
            .join(vehicles.select("vehicle_id", "vehicle_name", "type"), "vehicle_id")
            .select("schedule_id", "route_id", "vehicle_id", "departure_time",
                    "arrival_time", "journey_date", "fare", "available_seats", "status",
                    "origin", "destination", "vehicle_name", "type")
            .orderBy("journey_date", "departure_time", "schedule_id"))


def duration_minutes(start, end) -> F.Column:
    """Minutes between two times, rounded half up."""
    micros = F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))
    return F.floor((micros + F.lit(30_000_000)) / F.lit(60_000_000)).cast("long")


def trip_availability(schedules: DataFrame, vehicles: DataFrame,
                      vehicle_type: str | None = None) -> DataFrame:
    """Seat band and travel-time text of every trip, as the booking page shows.

    ``vehicle_type`` keeps trips whose vehicle type equals it exactly.
    """
    trips = schedules.join(vehicles.select("vehicle_id", F.col("type").alias("vehicle_type")),
                           "vehicle_id")
    if vehicle_type is not None:
        trips = trips.filter(F.col("vehicle_type") == vehicle_type)
    minutes = F.col("duration_minutes")
    return (trips.withColumn("duration_minutes", duration_minutes("departure_time", "arrival_time"))
            .select(
                "schedule_id", "vehicle_type", "available_seats",
                F.when(F.col("available_seats") == 0, F.lit("sold_out"))
                .when(F.col("available_seats").between(1, 5), F.lit("low"))
                .otherwise(F.lit("available")).alias("band"),
                "duration_minutes",
                F.when(minutes >= 60, F.format_string(
                    "%dh %dm", F.floor(minutes / 60).cast("long"), F.pmod(minutes, F.lit(60))))
                .otherwise(F.format_string("%dm", minutes)).alias("duration_text")))


def stop_pair_fares(route_stops: DataFrame) -> DataFrame:
    """Every bookable stop-to-stop segment of every route with fare and minutes.

    The pairs are an equi-join on ``route_id`` with ``drop > board``; a
    route's stops are a short, fixed list, so the pairs per route are few.
    """
    b = route_stops.filter(F.col("is_pickup_point")).alias("b")
    d = route_stops.filter(F.col("is_drop_point")).alias("d")
    return b.join(d, (F.col("b.route_id") == F.col("d.route_id"))
                  & (F.col("d.stop_order") > F.col("b.stop_order"))).select(
        F.col("b.route_id").alias("route_id"),
        F.col("b.stop_order").alias("board_order"),
        F.col("d.stop_order").alias("drop_order"),
        F.col("b.stop_name").alias("board_stop"),
        F.col("d.stop_name").alias("drop_stop"),
        (F.col("d.fare_from_origin") - F.col("b.fare_from_origin"))
        .cast("decimal(11,2)").alias("fare"),
        (F.col("d.minutes_from_origin") - F.col("b.minutes_from_origin"))
        .cast("int").alias("minutes"))


def is_live(status="status") -> F.Column:
    """A booking that still holds its seat: anything but cancelled."""
    return ~text_is(status, "cancelled")

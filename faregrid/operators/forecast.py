"""Forecast how many seats each route sells on each day of the coming timetable.

Riders book trips, so a day's demand is its number of trips times the seats that a trip of
the route sells. That rate is learnt from past days and, for routes with few trips,
drawn towards the rate of all routes. Weekdays and the latest weeks scale it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.functions.text import text_is

#: A route's own rate weighs as much as the common one after so many trips.
TRIPS_TO_TRUST = 10
#: Effects of weekdays and of the latest weeks count in full only far beyond so many seats.
SEATS_TO_TRUST = 200
HISTORY_DAYS, HORIZON_DAYS, RECENT_DAYS = 28, 14, 28


def daily_demand(bookings: DataFrame, schedules: DataFrame) -> DataFrame:
    """Trips and live bookings of each route and journey date; bookings are counted before they meet trips."""
    sold = (bookings.filter(~text_is("status", "cancelled")).groupBy("schedule_id").agg(F.count(F.lit(1)).alias("seats")))
    return (schedules.join(sold, "schedule_id", "left").groupBy("route_id", "journey_date")
            .agg(F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("seats"), F.lit(0)).alias("seats")))


def route_demand_forecast(bookings: DataFrame, schedules: DataFrame, routes: DataFrame,
                          cutoff: dt.date | None = None) -> DataFrame:
    """Forecast and actual seats of each active route for the fourteen days from ``cutoff`` on.

    The default cutoff is 28 days before the last journey date. Only bookings for journeys before the
    cutoff are learnt from; of later days only the timetable is used. Routes without
    trips in the past get the common rate, days without trips 0.
    """
    if cutoff is None:
        last = schedules.agg(F.max("journey_date")).first()[0]
        cutoff = (last or dt.date.max) - dt.timedelta(days=HISTORY_DAYS)
    day = F.lit(cutoff)
    demand = daily_demand(bookings, schedules)
    past = demand.filter(F.col("journey_date") < day)
    common = past.agg(F.sum("seats") / F.sum("trips")).scalar()
    own = past.groupBy("route_id").agg(F.sum("seats").alias("route_seats"), F.sum("trips").alias("route_trips"))
    shrunk = ((F.coalesce("route_seats", F.lit(0)) + TRIPS_TO_TRUST * common)
              / (F.coalesce("route_trips", F.lit(0)) + TRIPS_TO_TRUST))
    expected = past.join(own, "route_id").withColumn("expected", F.col("trips") * shrunk)
    effect = (F.sum("seats") + SEATS_TO_TRUST) / (F.sum("expected") + SEATS_TO_TRUST)
    weekdays = expected.groupBy(F.weekday("journey_date").alias("weekday")).agg(effect.alias("weekday_effect"))
    recent = expected.filter(F.col("journey_date") >= F.date_sub(day, RECENT_DAYS)).agg(effect).scalar()
    days = F.explode(F.sequence(day, F.date_add(day, HORIZON_DAYS - 1)))
    rows = (routes.filter("is_active").select("route_id", days.alias("journey_date"))
            .join(demand, ["route_id", "journey_date"], "left").join(own, "route_id", "left")
            .withColumn("weekday", F.weekday("journey_date")).join(weekdays, "weekday", "left"))
    forecast = (F.coalesce("trips", F.lit(0)) * shrunk * F.coalesce("weekday_effect", F.lit(1.0))
                * F.coalesce(recent, F.lit(1.0)))
    return rows.select("route_id", "journey_date", F.coalesce(forecast, F.lit(0.0)).alias("forecast"),
                       F.coalesce("seats", F.lit(0)).alias("actual"))

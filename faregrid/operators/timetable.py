"""Timetable generation: the next fourteen days of trips for active routes.

Every active route gets three daily slots; a slot already served by a trip
that is not cancelled (same route, date and departure hour) is skipped. The
candidates come from exploding day and slot sequences per route (no cross
join), and the skip is one anti join on (route, date, hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.functions.text import text_is

DAYS_AHEAD = 14
# Daily departure slots: hour of day and fare factor as (numerator, denominator).
SLOTS = [(7, 1, 1), (14, 1, 1), (22, 9, 10)]
DEFAULT_BASE_FARE = 500
TRIP_MINUTES = 360


def assign_vehicles(routes: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Each active route takes the active vehicle at position route_id mod n
    (vehicles by id, from 0). No rows when there is no active vehicle.

    The fleet is a fixed-size dimension table, so numbering it with one
    window is bounded; the fleet size is a scalar subquery and the route
    lookup an equi-join on the position.
    """
    fleet = vehicles.filter(F.col("is_active")).select("vehicle_id", "total_seats")
    numbered = fleet.withColumn("_pos", F.row_number().over(Window.orderBy("vehicle_id")) - 1)
    size = fleet.agg(F.count(F.lit(1))).scalar()
    placed = routes.filter(F.col("is_active")).select(
        "route_id", F.when(size > 0, F.pmod(F.col("route_id"), F.greatest(size, F.lit(1))))
        .alias("_pos"))
    return placed.join(numbered, "_pos").select("route_id", "vehicle_id", "total_seats")


def route_base_fares(routes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Per active route: the sum of its positive schedule fares in cents and
    their count (any status), kept as integers so the rounding is exact."""
    positive = (schedules.filter(F.col("fare") > 0)
                .groupBy("route_id").agg((F.sum("fare") * 100).cast("long").alias("_cents"),
                                         F.count(F.lit(1)).alias("_trips")))
    return routes.filter(F.col("is_active")).select("route_id").join(positive, "route_id", "left")


def _slot_fare(num: int, den: int) -> F.Column:
    """round(base x num/den / 10) x 10, halves up, base = cents / (100 x trips),
    or the default base fare for routes without priced trips."""
    cents, trips = F.col("_cents"), F.col("_trips")
    tens = F.floor((cents * num + trips * (500 * den)) / (trips * (1000 * den)))
    default = (DEFAULT_BASE_FARE * num * 10 // den + 50) // 100 * 10
    return (F.when(trips > 0, tens * 10).otherwise(F.lit(default))).cast("decimal(10,2)")


def timetable_candidates(routes, vehicles, schedules, as_of) -> DataFrame:
    """Every (route, day, slot) of the next fourteen days with its trip
    fields and whether an existing trip already serves it."""
    start = F.to_date(F.lit(as_of).cast("timestamp_ntz"))
    fleet = assign_vehicles(routes, vehicles)
    fares = route_base_fares(routes, schedules)
    slots = F.array(*[F.struct(F.lit(h).alias("hour"), F.lit(n).alias("num"),
                               F.lit(d).alias("den")) for h, n, d in SLOTS])
    cand = (fleet.join(fares, "route_id")
            .withColumn("_day", F.explode(F.sequence(F.lit(1), F.lit(DAYS_AHEAD))))
            .withColumn("_slot", F.explode(slots))
            .withColumn("journey_date", F.date_add(start, F.col("_day")))
            .withColumn("_hour", F.col("_slot.hour")))
    fare = None
    for _, num, den in SLOTS:
        pick = (F.col("_slot.num") == num) & (F.col("_slot.den") == den)
        fare = F.when(pick, _slot_fare(num, den)) if fare is None else fare.when(
            pick, _slot_fare(num, den))
    departure = F.make_timestamp_ntz(F.year("journey_date"), F.month("journey_date"),
                                     F.dayofmonth("journey_date"), F.col("_hour"), F.lit(0),
                                     F.lit(0))
    cand = cand.select(
        "route_id", "vehicle_id", departure.alias("departure_time"),
        F.timestamp_add("MINUTE", F.lit(TRIP_MINUTES), departure).alias("arrival_time"),
        "journey_date", fare.alias("fare"), F.col("total_seats").alias("available_seats"),
        F.lit("scheduled").alias("status"), "_hour")
    served = (schedules.filter(~text_is("status", "cancelled"))
              .select("route_id", "journey_date", F.hour("departure_time").alias("_hour"))
              .distinct().withColumn("_served", F.lit(True)))
    return cand.join(served, ["route_id", "journey_date", "_hour"], "left").withColumn(
        "skipped", F.coalesce(F.col("_served"), F.lit(False))).drop("_served", "_hour")


def generate_timetable(routes, vehicles, schedules, as_of) -> DataFrame:
    """New trips for the next fourteen days (skipped slots left out)."""
    return (timetable_candidates(routes, vehicles, schedules, as_of)
            .filter(~F.col("skipped")).drop("skipped"))


def generation_summary(routes, vehicles, schedules, as_of) -> DataFrame:
    """Slots created and skipped by one generation run."""
    cand = timetable_candidates(routes, vehicles, schedules, as_of)
    return cand.agg(F.count_if(~F.col("skipped")).alias("created"),
                    F.count_if(F.col("skipped")).alias("skipped"))


def append_timetable(schedules: DataFrame, new_trips: DataFrame) -> DataFrame:
    """The schedules table with the new trips appended under new ids."""
    from faregrid.sources.sinks import append_with_keys

    keyed = append_with_keys(schedules, new_trips, "schedule_id", ["route_id", "departure_time"])
    return schedules.unionByName(keyed.select(*schedules.columns))

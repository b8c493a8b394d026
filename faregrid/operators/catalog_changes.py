"""Admin inserts, overwrites and deactivations of schedules, routes and
vehicles.

A request table has ``request_id``, ``ts``, ``action`` (insert, update or
deactivate, null from someone who is no admin), the target id for updates and
deactivations, and the fields; :func:`catalog_requests` reads them from a log.
Overwrites of one id apply in request order, so the last one decides each
row's final values (``max_by`` over the request position); a deactivation
changes only the active flag. Inserts get new
ids above the current maximum in request order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.functions.text import text_in, text_is
from faregrid.plans.sequencing import request_position
from faregrid.sources.request_log import as_date, as_long, path_id, requests_at, with_body_fields
from faregrid.sources.sinks import append_with_keys

INACTIVE_WORDS = ["inactive", "blocked", "0", "false"]
ACTIONS = {"POST": "insert", "PUT": "update", "DELETE": "deactivate"}
#: For each table its key, and for each field of a request the body's name for it and its type.
FIELDS = {
    "schedules": ("schedule_id", {
        "route_id": ("routeID", "bigint"), "vehicle_id": ("vehicleID", "bigint"),
        "departure_time": ("departureTime", "timestamp_ntz"), "arrival_time": ("arrivalTime", "timestamp_ntz"),
        "journey_date": ("journeyDate", "date"), "fare": ("fare", "decimal(10,2)"),
        "available_seats": ("availableSeats", "int"), "status": ("status", "string")}),
    "routes": ("route_id", {
        "origin": ("Origin", "string"), "destination": ("Destination", "string"),
        "distance_km": ("DistanceKM", "decimal(8,2)"), "distance": ("Distance", "decimal(8,2)"),
        "base_fare": ("BaseFare", "decimal(10,2)"), "estimated_duration": ("EstimatedDuration", "decimal(8,2)"),
        "is_active": ("Status", "string")}),
    "vehicles": ("vehicle_id", {
        "vehicle_name": ("VehicleName", "string"), "vehicle_type": ("VehicleType", "string"), "type": ("Type", "string"),
        "total_seats": ("TotalSeats", "int"), "amenities": ("Amenities", "string"),
        "registration_number": ("RegistrationNumber", "string"), "class": ("Class", "string"),
        "is_active": ("Status", "string")}),
}


def catalog_requests(log: DataFrame, users: DataFrame, table: str) -> DataFrame:
    """The logged inserts, overwrites and deactivations of schedules, routes or vehicles.

    Fields that are absent, blank or unparseable are null. Trips are deactivated by
    another job, which looks at their bookings, so their deletions are left out.
    """
    key, fields = FIELDS[table]
    methods = ["POST", "PUT"] if table == "schedules" else list(ACTIONS)
    pattern = rf"^/api/{table}/([0-9]+)$"
    reqs = requests_at(log, prefix=f"/api/{table}").filter(
        F.col("method").isin(methods) & F.when(F.col("method") == "POST", F.col("path") == f"/api/{table}")
        .otherwise(F.col("path").rlike(pattern)))
    admins = users.filter(text_is("role", "admin")).select("user_id", F.lit(True).alias("_admin"))
    # The log's own status gives way to the body's.
    reqs = with_body_fields(reqs.join(admins, "user_id", "left").drop("status"), *[name for name, _ in fields.values()])
    typed = {"bigint": as_long, "date": as_date, "string": F.col}
    action = F.coalesce(*[F.when(F.col("method") == m, a) for m, a in ACTIONS.items()])
    return reqs.select("request_id", "ts", F.when(F.col("_admin"), action).alias("action"), path_id(pattern).alias(key), *[
        (typed[kind](name) if kind in typed else F.trim(name).try_cast(kind)).alias(field)
        for field, (name, kind) in fields.items()])


def active_from_text(c) -> F.Column:
    """Routes and vehicles are active unless the value says inactive,
    blocked, 0 or false (ignoring case); a missing value means active."""
    return ~text_in(c, *INACTIVE_WORDS)


def _apply(table: DataFrame, key: str, checked: DataFrame, fields: list,
           flag: str | None = None) -> tuple:
    """Outcome rows and the next snapshot for checked requests.

    ``checked`` carries ``outcome`` and the typed target ``fields``. The last
    update of an id sets its fields; a deactivation sets only ``flag``, so
    the flag follows whichever of the two came last.
    """
    updates = checked.filter(F.col("outcome") == "updated")
    last = updates.groupBy(key).agg(
        F.max_by(F.struct(*fields), request_position()).alias("_new"))
    current = table.join(last, key, "left").select(
        key, *[F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
               for c in table.columns if c != key])
    if flag is not None:
        toggles = (checked.filter(F.col("outcome").isin("updated", "deactivated"))
                   .groupBy(key).agg(F.max_by(F.col(flag), request_position()).alias("_flag")))
        current = current.join(toggles, key, "left").withColumn(
            flag, F.coalesce(F.col("_flag"), F.col(flag))).drop("_flag")
    inserted = append_with_keys(table, checked.filter(F.col("outcome") == "inserted"), key,
                                ["ts", "request_id"])
    snapshot = current.select(*table.columns).unionByName(inserted.select(*table.columns))
    outcomes = checked.join(inserted.select("request_id", F.col(key).alias("_new_id")),
                            "request_id", "left").withColumn(
        key, F.coalesce(F.col("_new_id"), F.col(key))).drop("_new_id")
    return outcomes.select("request_id", key, "action", "outcome"), snapshot


def upsert_schedules(requests: DataFrame, schedules: DataFrame):
    """Insert trips, or overwrite every column of a trip by id (status
    defaults to scheduled); an update of an unknown id is rejected."""
    known = schedules.select("schedule_id", F.lit(True).alias("_known"))
    rows = requests.join(known, "schedule_id", "left").withColumn(
        "status", F.coalesce(F.col("status"), F.lit("scheduled")))
    required = ["route_id", "vehicle_id", "departure_time", "arrival_time", "journey_date",
                "fare", "available_seats"]
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    outcome = (F.when(F.col("action").isNull(), F.lit("forbidden")).when(~F.col("action").isin("insert", "update"), F.lit("invalid"))
               .when(missing, F.lit("invalid"))
               .when(F.col("action") == "insert", F.lit("inserted"))
               .when(F.col("_known").isNull(), F.lit("unknown_id"))
               .otherwise(F.lit("updated")))
    fields = [c for c in schedules.columns if c != "schedule_id"]
    return _apply(schedules, "schedule_id", rows.withColumn("outcome", outcome), fields)


def upsert_routes(requests: DataFrame, routes: DataFrame):
    """Insert, overwrite or deactivate routes. Both ends are required; the
    distance is distance_km, else distance, else 0; activity follows
    ``active_from_text``."""
    known = routes.select("route_id", F.lit(True).alias("_known"), F.struct(
        *[F.col(c) for c in routes.columns if c != "route_id"]).alias("_old"))
    rows = requests.join(known, "route_id", "left")
    deactivate = F.col("action") == "deactivate"
    rows = rows.select(
        "request_id", "ts", "action", "route_id", "_known",
        F.when(deactivate, F.col("_old.origin")).otherwise(F.col("origin")).alias("origin"),
        F.when(deactivate, F.col("_old.destination")).otherwise(F.col("destination"))
        .alias("destination"),
        F.when(deactivate, F.col("_old.distance_km")).otherwise(
            F.coalesce("distance_km", "distance", F.lit(0).cast("decimal(8,2)")))
        .cast("decimal(8,2)").alias("distance_km"),
        F.when(deactivate, F.lit(False)).otherwise(active_from_text("is_active"))
        .alias("is_active"),
        F.when(deactivate, F.col("_old.base_fare")).otherwise(F.col("base_fare"))
        .alias("base_fare"),
        F.when(deactivate, F.col("_old.estimated_duration"))
        .otherwise(F.col("estimated_duration")).alias("estimated_duration"))
    outcome = (F.when(F.col("action").isNull(), F.lit("forbidden")).when(~F.col("action").isin("insert", "update", "deactivate"), F.lit("invalid"))
               .when(F.col("action") != "insert",
                     F.when(F.col("_known").isNull(), F.lit("unknown_id"))
                     .when(deactivate, F.lit("deactivated"))
                     .when(F.col("origin").isNull() | F.col("destination").isNull(),
                           F.lit("invalid"))
                     .otherwise(F.lit("updated")))
               .when(F.col("origin").isNull() | F.col("destination").isNull(), F.lit("invalid"))
               .otherwise(F.lit("inserted")))
    fields = [c for c in routes.columns if c != "route_id"]
    return _apply(routes, "route_id", rows.withColumn("outcome", outcome), fields, "is_active")


def upsert_vehicles(requests: DataFrame, vehicles: DataFrame):
    """Insert, overwrite or deactivate vehicles. Name, type (vehicle_type,
    else type) and non-zero seats are required."""
    known = vehicles.select("vehicle_id", F.lit(True).alias("_known"), F.struct(
        *[F.col(c) for c in vehicles.columns if c != "vehicle_id"]).alias("_old"))
    rows = requests.join(known, "vehicle_id", "left")
    deactivate = F.col("action") == "deactivate"

    def keep(c, new):
        return F.when(deactivate, F.col(f"_old.{c}")).otherwise(new).alias(c)

    rows = rows.select(
        "request_id", "ts", "action", "vehicle_id", "_known",
        keep("vehicle_name", F.col("vehicle_name")),
        keep("type", F.coalesce("vehicle_type", "type")),
        keep("total_seats", F.col("total_seats")),
        keep("amenities", F.col("amenities")),
        F.when(deactivate, F.lit(False)).otherwise(active_from_text("is_active"))
        .alias("is_active"),
        keep("registration_number", F.col("registration_number")),
        keep("class", F.col("class")))
    incomplete = (F.col("vehicle_name").isNull() | F.col("type").isNull()
                  | F.coalesce(F.col("total_seats") == 0, F.lit(True)))
    outcome = (F.when(F.col("action").isNull(), F.lit("forbidden")).when(~F.col("action").isin("insert", "update", "deactivate"), F.lit("invalid"))
               .when(F.col("action") != "insert",
                     F.when(F.col("_known").isNull(), F.lit("unknown_id"))
                     .when(deactivate, F.lit("deactivated"))
                     .when(incomplete, F.lit("invalid"))
                     .otherwise(F.lit("updated")))
               .when(incomplete, F.lit("invalid"))
               .otherwise(F.lit("inserted")))
    fields = [c for c in vehicles.columns if c != "vehicle_id"]
    return _apply(vehicles, "vehicle_id", rows.withColumn("outcome", outcome), fields,
                  "is_active")

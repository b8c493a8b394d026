"""Declared schemas of the ticketing tables.

Keys are 64-bit, money is decimal(10,2) and stored times carry no zone
(``timestamp_ntz``). ``OLD_NAMES`` lists the alternative column names that
older deployments used; they are accepted at load time.
"""

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)

MONEY = DecimalType(10, 2)
MEASURE = DecimalType(8, 2)
TS = TimestampNTZType()


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS = {
    "users": _schema(
        ("user_id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
        ("email", StringType()), ("phone", StringType()), ("nid", StringType()),
        ("gender", StringType()), ("dob", DateType()), ("district", StringType()),
        ("address", StringType()), ("role", StringType()), ("is_active", BooleanType()),
        ("created_at", TS)),
    "routes": _schema(
        ("route_id", LongType()), ("origin", StringType()), ("destination", StringType()),
        ("distance_km", MEASURE), ("is_active", BooleanType()), ("base_fare", MONEY),
        ("estimated_duration", MEASURE)),
    "route_stops": _schema(
        ("route_id", LongType()), ("stop_order", IntegerType()), ("stop_name", StringType()),
        ("minutes_from_origin", IntegerType()), ("fare_from_origin", MONEY),
        ("is_pickup_point", BooleanType()), ("is_drop_point", BooleanType())),
    "vehicles": _schema(
        ("vehicle_id", LongType()), ("vehicle_name", StringType()), ("type", StringType()),
        ("total_seats", IntegerType()), ("amenities", StringType()),
        ("is_active", BooleanType()), ("registration_number", StringType()),
        ("class", StringType())),
    "promo_codes": _schema(
        ("code", StringType()), ("description", StringType()),
        ("discount_type", StringType()), ("discount_value", MONEY), ("expires_at", TS),
        ("usage_limit", IntegerType()), ("used_count", IntegerType()),
        ("is_active", BooleanType()), ("created_at", TS)),
    "schedules": _schema(
        ("schedule_id", LongType()), ("route_id", LongType()), ("vehicle_id", LongType()),
        ("departure_time", TS), ("arrival_time", TS), ("journey_date", DateType()),
        ("fare", MONEY), ("available_seats", IntegerType()), ("status", StringType())),
    "bookings": _schema(
        ("booking_id", LongType()), ("user_id", LongType()), ("schedule_id", LongType()),
        ("seat_number", StringType()), ("total_fare", MONEY), ("journey_date", DateType()),
        ("status", StringType()), ("booked_at", TS), ("ref_code", StringType()),
        ("boarding_stop", StringType()), ("dropping_stop", StringType()),
        ("rating", IntegerType()), ("is_used", BooleanType()), ("used_at", TS)),
    "seat_holds": _schema(
        ("hold_id", LongType()), ("schedule_id", LongType()), ("seat_number", StringType()),
        ("journey_date", DateType()), ("user_id", LongType()), ("status", StringType()),
        ("expires_at", TS)),
    "waitlist": _schema(
        ("waitlist_id", LongType()), ("schedule_id", LongType()),
        ("journey_date", DateType()), ("user_id", LongType()), ("status", StringType()),
        ("added_at", TS), ("notified_at", TS)),
    "ticket_listings": _schema(
        ("listing_id", LongType()), ("booking_id", LongType()), ("seller_id", LongType()),
        ("asking_price", MONEY), ("listing_type", StringType()),
        ("want_description", StringType()), ("note", StringType()),
        ("status", StringType()), ("listed_at", TS), ("expires_at", TS)),
    "ticket_transfers": _schema(
        ("transfer_id", LongType()), ("listing_id", LongType()), ("buyer_id", LongType()),
        ("payment_ref", StringType()), ("payment_status", StringType()),
        ("transfer_status", StringType()), ("platform_fee", MONEY),
        ("seller_receives", MONEY), ("requested_at", TS), ("completed_at", TS)),
    "api_requests": _schema(
        ("request_id", LongType()), ("ts", TS), ("client", StringType()),
        ("user_id", LongType()), ("method", StringType()), ("path", StringType()),
        ("status", IntegerType()), ("body", StringType())),
    "payments": _schema(
        ("booking_id", LongType()), ("amount", MONEY), ("method", StringType()),
        ("status", StringType()), ("paid_at", TS)),
    "notifications": _schema(
        ("notification_id", LongType()), ("user_id", LongType()), ("type", StringType()),
        ("message", StringType()), ("meta", StringType()), ("is_read", BooleanType()),
        ("created_at", TS)),
    "ticket_exchange": _schema(
        ("exchange_id", LongType()), ("requester_id", LongType()), ("receiver_id", LongType()),
        ("booking_id_from", LongType()), ("booking_id_to", LongType()), ("status", StringType()),
        ("requested_at", TS), ("resolved_at", TS), ("admin_note", StringType())),
}

# A second log, of actions that the first one lacks; it keeps no status.
SCHEMAS["action_requests"] = SCHEMAS["api_requests"]

# Alternative column names accepted per table: stored name -> declared name.
# Routes once stored fare and duration, vehicles reg_number and vehicle_class.
OLD_NAMES = {
    "routes": {"fare": "base_fare", "duration": "estimated_duration"},
    "vehicles": {"reg_number": "registration_number", "vehicle_class": "class"},
}

# Parent references checked when the raw tables are ingested:
# (table, column, parent table, parent key).
REFERENCES = [
    ("schedules", "route_id", "routes", "route_id"),
    ("schedules", "vehicle_id", "vehicles", "vehicle_id"),
    ("route_stops", "route_id", "routes", "route_id"),
    ("bookings", "schedule_id", "schedules", "schedule_id"),
    ("bookings", "user_id", "users", "user_id"),
    ("seat_holds", "schedule_id", "schedules", "schedule_id"),
    ("seat_holds", "user_id", "users", "user_id"),
    ("waitlist", "schedule_id", "schedules", "schedule_id"),
    ("waitlist", "user_id", "users", "user_id"),
    ("ticket_listings", "booking_id", "bookings", "booking_id"),
    ("ticket_listings", "seller_id", "users", "user_id"),
    ("ticket_transfers", "listing_id", "ticket_listings", "listing_id"),
    ("ticket_transfers", "buyer_id", "users", "user_id"),
    ("api_requests", "user_id", "users", "user_id"),
]

# The tables that ingest takes over.
TABLE_NAMES = [name for name in SCHEMAS
               if name not in ("payments", "action_requests", "notifications", "ticket_exchange")]

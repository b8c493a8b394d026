"""Loading: declared schemas, older column names, request-log fields."""

import datetime as dt
from decimal import Decimal

from faregrid.sources import request_log
from faregrid.sources.tables import conform


def test_routes_accept_older_names_ignoring_case(spark):
    # Made-up route rows using the older column names.
    df = spark.createDataFrame(
        [(1, "A", "B", Decimal("10.00"), True, Decimal("500.00"), Decimal("360.00"))],
        "ROUTE_ID long, Origin string, destination string, distance_km decimal(8,2), "
        "is_active boolean, Fare decimal(10,2), DURATION decimal(8,2)")
    row = conform(df, "routes").first()
    assert row.route_id == 1 and row.base_fare == Decimal("500.00")
    assert row.estimated_duration == Decimal("360.00")


def test_vehicles_accept_older_names_and_fill_missing(spark):
    df = spark.createDataFrame([(7, "Coach 7", "bus", 40, True, "DHA-1", "AC")],
                               "vehicle_id long, vehicle_name string, type string, "
                               "total_seats int, is_active boolean, reg_number string, "
                               "Vehicle_Class string")
    row = conform(df, "vehicles").first()
    assert row.registration_number == "DHA-1" and row["class"] == "AC"
    assert row.amenities is None


def test_body_fields_missing_rules(spark):
    rows = [(1, '{"a": "x", "b": "  ", "c": null, "d": 12}'), (2, "not json"), (3, None)]
    df = spark.createDataFrame(rows, "request_id long, body string")
    got = {r.request_id: (r.a, r.b, r.c, r.d)
           for r in request_log.with_body_fields(df, "a", "b", "c", "d").collect()}
    assert got == {1: ("x", None, None, "12"), 2: (None,) * 4, 3: (None,) * 4}


def test_typed_fields(spark):
    df = spark.createDataFrame([("2026-03-05", "12", "12x", "3.5")],
                               "d string, n string, bad string, m string")
    row = df.select(request_log.as_date("d").alias("d"), request_log.as_long("n").alias("n"),
                    request_log.as_long("bad").alias("bad"),
                    request_log.as_money("m").alias("m")).first()
    assert row.d == dt.date(2026, 3, 5) and row.n == 12 and row.bad is None
    assert row.m == Decimal("3.50")

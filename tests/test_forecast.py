"""The demand forecast: better than the mean of the past, and blind to the future."""

import datetime as dt

import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from faregrid.operators.forecast import daily_demand, route_demand_forecast
from faregrid.sources.tables import Tables


@pytest.mark.parametrize("size", ["0.001", "0.01", "0.1"])
def test_forecast_beats_the_mean(spark, size):
    t = Tables(spark, sf_dir(size))
    rows = route_demand_forecast(t.bookings, t.schedules, t.routes).collect()
    assert len(rows) == 14 * t.routes.filter("is_active").count()
    assert all(r.forecast >= 0 for r in rows)
    cutoff = min(r.journey_date for r in rows)
    seen = daily_demand(t.bookings, t.schedules).filter(F.col("journey_date") < cutoff).collect()
    days = (cutoff - min(r.journey_date for r in seen)).days
    total = {}
    for r in seen:
        total[r.route_id] = total.get(r.route_id, 0) + r.seats
    error = lambda guess: sum(abs(guess(r) - r.actual) for r in rows) / len(rows)
    assert error(lambda r: r.forecast) < 0.6 * error(lambda r: total.get(r.route_id, 0) / days)


def test_bookings_after_the_cutoff_change_nothing(spark):
    t = Tables(spark, sf_dir("0.01"))
    cutoff = dt.date(2026, 2, 20)
    later = t.schedules.filter(F.col("journey_date") >= cutoff).select("schedule_id")
    before = t.bookings.join(later, "schedule_id", "left_anti").select(*t.bookings.columns)
    guess = lambda b: {(r.route_id, r.journey_date): round(r.forecast, 9)
                       for r in route_demand_forecast(b, t.schedules, t.routes, cutoff).collect()}
    assert guess(t.bookings) == guess(before)

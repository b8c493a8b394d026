"""Jobs that build on what other jobs wrote, and rules on made-up requests."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from conftest import sf_dir

from faregrid.operators import admin, bookings, notifications, pricing, resale
from faregrid.plans import snapshots
from faregrid.sources.schemas import SCHEMAS
from faregrid.sources.tables import Tables

NOON = dt.datetime(2026, 3, 1, 12)


def log_of(spark, *requests):
    """A made-up request log; each request is (method, path, user, body)."""
    rows = [(i + 1, NOON + dt.timedelta(minutes=i), "c", user, method, path, 200, json.dumps(body))
            for i, (method, path, user, body) in enumerate(requests)]
    return spark.createDataFrame(rows, SCHEMAS["api_requests"])


def row_of(table, **values):
    return tuple(values.get(f.name) for f in SCHEMAS[table].fields)


def test_a_second_timetable_run_adds_nothing(spark, scratch_dir):
    location = sf_dir("0.001")
    out = os.path.join(scratch_dir, "first")
    snapshots.apply_timetable(spark, location, out)
    both = [out, location]
    assert Tables(spark, both).schedules.count() > Tables(spark, location).schedules.count()
    again = snapshots.apply_timetable(spark, both, os.path.join(scratch_dir, "second"))
    assert spark.read.parquet(again["outcomes"]).count() == 0


def test_bookings_take_seats_and_release_holds(spark, scratch_dir):
    location = sf_dir("0.001")
    out = os.path.join(scratch_dir, "booked")
    paths = snapshots.apply_bookings(spark, location, out)
    new, old = Tables(spark, [out, location]), Tables(spark, location)
    booked = spark.read.parquet(paths["outcomes"]).filter("outcome = 'booked'").count()
    seats = lambda t: t.schedules.selectExpr("sum(available_seats)").first()[0]
    assert new.bookings.count() == old.bookings.count() + booked
    assert seats(new) == seats(old) - booked
    assert new.seat_holds.count() == old.seat_holds.count()
    for job in (snapshots.apply_swap_offers, snapshots.apply_swap_decisions,
                snapshots.apply_listing_cancellations):
        written = job(spark, [out, location], os.path.join(scratch_dir, job.__name__))
        assert spark.read.parquet(written["bookings"]).count() == new.bookings.count()


def test_holds_block_only_their_own_day(spark):
    # A made-up trip whose seat another rider holds for one of two days.
    day, other = dt.date(2026, 3, 5), dt.date(2026, 3, 6)
    ask = lambda d, seat: ("POST", "/api/bookings", 1, {
        "scheduleID": 7, "seatNumber": seat, "journeyDate": str(d), "totalFare": 100})
    log = log_of(spark, ask(day, "A1"), ask(other, "A2"))
    trips = spark.createDataFrame([row_of("schedules", schedule_id=7, available_seats=5)],
                                  SCHEMAS["schedules"])
    holds = spark.createDataFrame(
        [row_of("seat_holds", hold_id=i, schedule_id=7, seat_number=s, journey_date=day, user_id=2,
                status="active", expires_at=NOON + dt.timedelta(hours=1))
         for i, s in enumerate(["A1", "A2"])], SCHEMAS["seat_holds"])
    none = spark.createDataFrame([], SCHEMAS["bookings"])
    requests = bookings.booking_requests(log)
    assert requests.count() == 2
    got = {r.seat_number: r.outcome
           for r in bookings.book_tickets(requests, trips, none, holds).collect()}
    assert got == {"A1": "held", "A2": "booked"}


def test_prices_and_expiry_of_listings(spark):
    sell = lambda booking, price: ("POST", resale.SELL_PATH, 1, {
        "bookingID": booking, "askingPrice": price, "expiresAt": "2026-03-04 10:00:00"})
    log = log_of(spark, sell(1, 150_000_000), sell(2, 10 ** 15), sell(3, 400))
    own = spark.createDataFrame(
        [row_of("bookings", booking_id=i, user_id=1, status="confirmed", total_fare=Decimal(500),
                journey_date=dt.date(2026, 3, 9)) for i in (1, 2, 3)],
        SCHEMAS["bookings"])
    none = spark.createDataFrame([], SCHEMAS["ticket_listings"])
    out = resale.list_tickets(resale.listing_requests(log), own, none)
    assert {r.booking_id: r.outcome for r in out.collect()} == {
        1: "price_too_high", 2: "price_too_high", 3: "listed"}
    assert resale.new_listing_rows(out, none).first().expires_at == dt.datetime(2026, 3, 4, 10)


def test_promo_requests(spark):
    made = {"code": "big", "discountType": "flat", "discountValue": 5, "usageLimit": 3_000_000_000}
    log = log_of(spark, ("POST", admin.PROMO_PATH, 1, made),
                 ("POST", admin.PROMO_PATH, 1, made | {"usageLimit": 30}),
                 ("GET", admin.PROMO_USE_PATH, 1, {"code": "big"}),
                 ("GET", pricing.PROMO_CHECK_PATH, 1, {"code": "big", "fare": 9}))
    users = spark.createDataFrame([row_of("users", user_id=1, role="admin")], SCHEMAS["users"])
    codes = spark.createDataFrame([], SCHEMAS["promo_codes"])
    out = admin.add_promos(admin.promo_creations(log), users, codes).orderBy("request_id").collect()
    assert [(r.outcome, r.usage_limit) for r in out] == [("invalid", None), ("created", 30)]
    assert admin.promo_uses(log).count() == pricing.promo_checks(log).count() == 0


def test_payments_follow_bookings_and_cancellations(spark, scratch_dir):
    from faregrid.plans import changes

    location = sf_dir("0.01")
    booked = spark.read.parquet(snapshots.apply_bookings(spark, location, f"{scratch_dir}/a")["payments"])
    old = spark.read.parquet(f"{location}/payments.parquet")
    assert booked.count() == old.count() + changes.record_payments(spark, location).count() > old.count()
    refunds = changes.refund_payments(spark, location)
    paid = spark.read.parquet(snapshots.apply_cancellations(spark, location, f"{scratch_dir}/b")["payments"])
    assert paid.join(refunds, ["booking_id", "paid_at"]).filter("status = 'refunded'").count() == refunds.count() > 0
    assert paid.count() == old.count()


def test_a_folder_belongs_to_one_job(spark, scratch_dir):
    import pytest

    location = sf_dir("0.001")
    first = snapshots.apply_waitlist_exits(spark, location, f"{scratch_dir}/out")
    assert snapshots.apply_waitlist_exits(spark, location, f"{scratch_dir}/out") == first
    with pytest.raises(FileExistsError):
        snapshots.apply_waitlist_joins(spark, location, f"{scratch_dir}/out")


@pytest.mark.parametrize("job, types", [
    (snapshots.apply_bookings, {"booking_confirmed"}),
    (snapshots.apply_cancellations, {"booking_cancelled", "waitlist_notified"}),
    (snapshots.apply_listings, {"transfer_listed"}),
    (snapshots.apply_purchases, {"transfer_completed"})])
def test_jobs_notify_riders_once(spark, scratch_dir, job, types):
    location = sf_dir("0.01")
    old, out = Tables(spark, location).notifications, f"{scratch_dir}/first"
    paths = job(spark, location, out)
    notes = Tables(spark, [out, location]).notifications
    new = notes.join(old, "notification_id", "left_anti")
    assert {r.type for r in new.select("type").distinct().collect()} <= types and new.count() > 0
    assert notes.count() == old.count() + new.count() == notes.select("notification_id").distinct().count()
    # The same outcomes once more, on top of what was sent.
    outcomes = spark.read.parquet(paths["outcomes"])
    kind = {"apply_cancellations": "cancelled", "apply_listings": "listed", "apply_purchases": "bought"}
    if job.__name__ in kind:
        again = notifications.send_notifications(notes, **{kind[job.__name__]: outcomes})
        assert again.count() == notes.count()

"""Jobs that apply logged requests to the stored tables.

Each returns the per-request outcome (or per-key result) as a DataFrame; the
``apply_*`` helpers of the operators build the next table snapshots, which a
pipeline writes to a new folder (Parquet has no in-place update).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregrid.operators import admin, bookings, holds, resale, waitlist
from faregrid.plans.defaults import DEFAULT_AS_OF
from faregrid.sources.tables import Tables


def mark_boarded(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return bookings.mark_boarded(bookings.boarding_marks(t.api_requests), t.bookings, t.users)


def cancel_bookings(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    out = bookings.cancel_bookings(bookings.cancellations(t.api_requests), t.bookings, t.users,
                                   t.waitlist)
    return out.select("request_id", "booking_id", "outcome", "promoted_waitlist_id")


def add_reviews(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    out = bookings.add_reviews(bookings.review_requests(t.api_requests), t.bookings)
    return out.select("request_id", "booking_id", "outcome", "rating", "tags")


def book_tickets(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    out = bookings.book_tickets(bookings.booking_requests(t.api_requests), t.schedules,
                                t.bookings, t.seat_holds)
    made = bookings.new_bookings(out, t.bookings).select("request_id", "booking_id", "ref_code")
    return out.join(made, "request_id", "left").select(
        "request_id", "user_id", "schedule_id", "seat_number", "journey_date", "total_fare", "outcome",
        "booking_id", "ref_code")


def join_waitlist(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    out = waitlist.join_waitlist(waitlist.waitlist_joins(t.api_requests), t.waitlist)
    return out.drop("ts")


def leave_waitlist(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return waitlist.leave_waitlist(waitlist.waitlist_exits(t.api_requests), t.waitlist)


def release_holds(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return holds.release_holds(holds.hold_releases(t.api_requests), t.seat_holds)


def expire_holds(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return holds.expire_holds(Tables(spark, location).seat_holds, as_of)


def list_tickets(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    out = resale.list_tickets(resale.listing_requests(t.api_requests), t.bookings,
                              t.ticket_listings)
    return out.select("request_id", "booking_id", "listing_type", "outcome", "asking_price",
                      "platform_fee", "seller_receives")


def buy_listings(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    out = resale.buy_listings(resale.purchase_requests(t.api_requests), t.ticket_listings,
                              t.ticket_transfers)
    return out.select("request_id", "listing_id", "buyer_id", "outcome", "price",
                      "platform_fee", "seller_receives")


def offer_swaps(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    out = resale.offer_swaps(resale.swap_offer_requests(t.api_requests), t.bookings,
                             t.ticket_listings)
    return out.select("request_id", "listing_id", "offered_booking_id", "outcome", "payment_ref")


def cancel_listings(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return resale.cancel_listings(resale.listing_cancellations(t.api_requests),
                                  t.ticket_listings, t.bookings)


def resolve_swaps(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    out = resale.resolve_swaps(resale.swap_decisions(t.api_requests), t.ticket_transfers,
                               t.ticket_listings, t.bookings)
    return out.select("request_id", "transfer_id", "listing_id", "action", "outcome")


def update_users(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return admin.update_users(admin.user_toggles(t.api_requests), t.users)


def retire_schedules(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return admin.retire_schedules(admin.schedule_deletions(t.api_requests), t.users,
                                  t.schedules, t.bookings)


def add_promos(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    out = admin.add_promos(admin.promo_creations(t.api_requests), t.users, t.promo_codes)
    return out.drop("ts")


def record_promo_usage(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return admin.record_promo_usage(admin.promo_uses(t.api_requests), t.promo_codes)


def match_accounts(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return admin.match_accounts(t.api_requests, t.users)


def generate_timetable(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """New trips of the next fourteen days (before they get ids)."""
    from faregrid.operators import timetable

    t = Tables(spark, location)
    return timetable.generate_timetable(t.routes, t.vehicles, t.schedules, as_of)


def generation_summary(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from faregrid.operators import timetable

    t = Tables(spark, location)
    return timetable.generation_summary(t.routes, t.vehicles, t.schedules, as_of)


def single_use_codes(spark: SparkSession, location: str) -> DataFrame:
    """Verdict of every logged code check against table-backed codes."""
    from faregrid.operators import accounts

    return accounts.single_use_codes(accounts.code_events(Tables(spark, location).api_requests))


def onboard_users(spark: SparkSession, location: str, require_code: bool = False) -> DataFrame:
    """Outcome of every logged registration and staff account.

    With ``require_code`` a rider must have verified a one-time code for the contact; the
    codes of both logs count.
    """
    from pyspark.sql import functions as F

    from faregrid.operators import accounts
    from faregrid.streaming.machines import CodeVerification
    from faregrid.streaming.replay import replay_batch

    t = Tables(spark, location)
    codes = None
    if require_code:
        events = accounts.code_events(t.api_requests.unionByName(t.action_requests))
        codes = replay_batch(events.filter(F.col("key").isNotNull()), ["key"], CodeVerification, accounts.CODE_OUTPUT)
    out = accounts.onboard_users(accounts.registrations(
        ("api_requests", t.api_requests), ("action_requests", t.action_requests)), t.users, codes, require_code)
    return out.select("log", "request_id", "outcome", "user_id", "role")


def build_notifications(spark: SparkSession, location: str) -> DataFrame:
    """Notifications fanned out from the booking, cancellation, listing,
    purchase and swap jobs run over the same log."""
    from pyspark.sql import functions as F

    from faregrid.operators import notifications

    t = Tables(spark, location)
    log = t.api_requests
    booked = bookings.new_bookings(
        bookings.book_tickets(bookings.booking_requests(log), t.schedules, t.bookings,
                              t.seat_holds), t.bookings).withColumn("ts", F.col("booked_at"))
    cancelled = bookings.cancel_bookings(bookings.cancellations(log), t.bookings, t.users,
                                         t.waitlist)
    promoted = notifications.promoted_riders(cancelled, t.waitlist)
    listed = resale.list_tickets(resale.listing_requests(log), t.bookings, t.ticket_listings)
    bought = resale.buy_listings(resale.purchase_requests(log), t.ticket_listings,
                                 t.ticket_transfers)
    swapped = resale.resolve_swaps(resale.swap_decisions(log), t.ticket_transfers,
                                   t.ticket_listings, t.bookings)
    return notifications.build_notifications(booked=booked, cancelled=cancelled, promoted=promoted,
                                             listed=listed, bought=bought, swapped=swapped)


def maintain_inbox(spark: SparkSession, location: str) -> DataFrame:
    """The stored notifications after their owners' logged inbox actions."""
    from faregrid.operators import notifications

    t = Tables(spark, location)
    return notifications.maintain_inbox(t.notifications, notifications.inbox_actions(t.action_requests))


def _exchanges(t: Tables) -> DataFrame:
    from faregrid.operators import exchanges

    return exchanges.replay_exchanges(t.action_requests, t.ticket_exchange, t.bookings, t.users)


def request_exchanges(spark: SparkSession, location: str) -> DataFrame:
    """Outcome of every logged request to exchange seats."""
    return _exchanges(Tables(spark, location)).filter("kind = 'ask'").select(
        "request_id", "requester_id", "receiver_id", "booking_id_from", "booking_id_to", "outcome")


def resolve_exchanges(spark: SparkSession, location: str) -> DataFrame:
    """Outcome of every logged decision on an exchange, with the seats after an approval."""
    return _exchanges(Tables(spark, location)).filter("kind = 'decide'").select(
        "request_id", "exchange_id", "booking_id_from", "booking_id_to", "outcome", "seat_from", "seat_to")


def exchange_report(spark: SparkSession, location: str) -> DataFrame:
    """All exchanges as they stand after the logged requests: once overall, without a
    ``party_id``, and once for each party."""
    from pyspark.sql import functions as F

    from faregrid.operators import exchanges

    t = Tables(spark, location)
    books, after = exchanges.apply_exchanges(t.bookings, t.ticket_exchange, _exchanges(t))
    report = lambda **how: exchanges.exchange_report(after, books, t.users, t.schedules, t.routes, **how)
    overall = report().withColumn("party_id", F.lit(None).cast("long"))
    newest = [F.col("party_id").asc_nulls_first(), F.desc("requested_at"), F.desc("exchange_id")]
    return report(per_user=True).unionByName(overall).orderBy(*newest)


def _upsert(spark: SparkSession, location: str, table: str) -> DataFrame:
    from faregrid.operators import catalog_changes

    t = Tables(spark, location)
    requests = catalog_changes.catalog_requests(t.action_requests, t.users, table)
    return getattr(catalog_changes, f"upsert_{table}")(requests, t.load(table))[0]


def upsert_schedules(spark: SparkSession, location: str) -> DataFrame:
    """Outcome of every logged insert or overwrite of a trip."""
    return _upsert(spark, location, "schedules")


def upsert_routes(spark: SparkSession, location: str) -> DataFrame:
    """Outcome of every logged insert, overwrite or deactivation of a route."""
    return _upsert(spark, location, "routes")


def upsert_vehicles(spark: SparkSession, location: str) -> DataFrame:
    """Outcome of every logged insert, overwrite or deactivation of a vehicle."""
    return _upsert(spark, location, "vehicles")


def refund_payments(spark: SparkSession, location: str) -> DataFrame:
    """The payments that logged cancellations return, as ``snapshots.apply_cancellations`` writes them."""
    from faregrid.operators import payments

    t = Tables(spark, location)
    cancelled = bookings.cancel_bookings(bookings.cancellations(t.api_requests), t.bookings, t.users, t.waitlist)
    return payments.refund_payments(cancelled, t.payments)


def record_payments(spark: SparkSession, location: str) -> DataFrame:
    """A payment for each booking that logged requests create, as ``snapshots.apply_bookings`` writes them."""
    from faregrid.operators import payments

    t = Tables(spark, location)
    booked = bookings.book_tickets(bookings.booking_requests(t.api_requests), t.schedules, t.bookings, t.seat_holds)
    return payments.record_payments(bookings.new_bookings(booked, t.bookings))

"""Jobs that apply logged requests and write the next table snapshots.

Each job computes its outcomes once (persisted, since every snapshot reads
them), builds the next version of each table it changes, and writes the
outcomes and those tables under ``out`` (one folder per table) with
``write_once``: a folder already committed by an earlier, interrupted run is
kept, a partial one is left alone and written afresh beside it, so a rerun
writes no row twice. The returned paths name the committed copies. A folder belongs
to the job that first wrote to it; another job there stops with an error.

The next job reads them with ``location=[out, location]``: changed tables come
from ``out``, the others from where they were.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from faregrid.operators import (accounts, admin, bookings, holds, notifications, payments, resale,
                                timetable, waitlist)
from faregrid.plans.defaults import DEFAULT_AS_OF
from faregrid.session import run_folder
from faregrid.sources.sinks import claim_folder, write_once
from faregrid.sources.tables import Tables, table_path


def write_snapshots(spark: SparkSession, out: str, tables: dict) -> dict:
    """Write every DataFrame of ``tables`` under ``out``; return the paths.

    The outcomes come last, so a folder that has them has the whole set.
    """
    tables = dict(sorted(tables.items(), key=lambda item: item[0] == "outcomes"))
    return {name: write_once(spark, df, table_path(out, name))
            for name, df in tables.items()}


def _run(spark, out, job, outcomes: DataFrame, build) -> dict:
    out = out or run_folder(spark, job)
    claim_folder(spark, out, job)
    outcomes = outcomes.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_snapshots(spark, out, {"outcomes": outcomes, **build(outcomes)})
    finally:
        outcomes.unpersist()


def apply_cancellations(spark: SparkSession, location: str, out: str | None = None) -> dict:
    t = Tables(spark, location)
    outcomes = bookings.cancel_bookings(bookings.cancellations(t.api_requests), t.bookings,
                                        t.users, t.waitlist)

    def build(o):
        b, s, w = bookings.apply_cancellations(t.bookings, t.schedules, t.waitlist, o)
        refunds = payments.refund_payments(o, t.payments)
        promoted = notifications.promoted_riders(o, t.waitlist)
        return {"bookings": b, "schedules": s, "waitlist": w, "payments": payments.apply_refunds(t.payments, refunds),
                "notifications": notifications.send_notifications(t.notifications, cancelled=o, promoted=promoted)}
    return _run(spark, out, "cancel_bookings", outcomes, build)


def apply_bookings(spark: SparkSession, location: str, out: str | None = None) -> dict:
    """New bookings, the trips with fewer seats, and the riders' holds released."""
    t = Tables(spark, location)
    outcomes = bookings.book_tickets(bookings.booking_requests(t.api_requests), t.schedules,
                                     t.bookings, t.seat_holds)

    def build(o):
        booked = o.filter("outcome = 'booked'")
        made = bookings.new_bookings(o, t.bookings)
        return {"bookings": t.bookings.unionByName(made.select(*t.bookings.columns)),
                "payments": t.payments.unionByName(payments.record_payments(made).drop("request_id")),
                "notifications": notifications.send_notifications(
                    t.notifications, booked=made.withColumnRenamed("booked_at", "ts")),
                "schedules": bookings.take_seats(t.schedules, booked),
                "seat_holds": bookings.release_booked_holds(t.seat_holds, booked)}
    return _run(spark, out, "book_tickets", outcomes, build)


def apply_boarding_marks(spark: SparkSession, location: str, out: str | None = None) -> dict:
    t = Tables(spark, location)
    marked = bookings.mark_boarded(bookings.boarding_marks(t.api_requests), t.bookings, t.users)
    return _run(spark, out, "mark_boarded", marked,
                lambda m: {"bookings": bookings.apply_boarding(t.bookings, m)})


def apply_reviews(spark: SparkSession, location: str, out: str | None = None) -> dict:
    t = Tables(spark, location)
    outcomes = bookings.add_reviews(bookings.review_requests(t.api_requests), t.bookings)
    return _run(spark, out, "add_reviews", outcomes, lambda o: {
        "bookings": bookings.apply_reviews(t.bookings, o),
        "booking_reviews": bookings.review_rows(o)})


def apply_waitlist_joins(spark: SparkSession, location: str, out: str | None = None) -> dict:
    t = Tables(spark, location)
    outcomes = waitlist.join_waitlist(waitlist.waitlist_joins(t.api_requests), t.waitlist)
    return _run(spark, out, "join_waitlist", outcomes, lambda o: {
        "waitlist": t.waitlist.unionByName(waitlist.joined_entries(o, t.waitlist))})


def apply_waitlist_exits(spark: SparkSession, location: str, out: str | None = None) -> dict:
    t = Tables(spark, location)
    outcomes = waitlist.leave_waitlist(waitlist.waitlist_exits(t.api_requests), t.waitlist)
    return _run(spark, out, "leave_waitlist", outcomes,
                lambda o: {"waitlist": waitlist.apply_exits(t.waitlist, o)})


def apply_hold_releases(spark: SparkSession, location: str, out: str | None = None) -> dict:
    t = Tables(spark, location)
    outcomes = holds.release_holds(holds.hold_releases(t.api_requests), t.seat_holds)
    return _run(spark, out, "release_holds", outcomes,
                lambda o: {"seat_holds": holds.apply_releases(t.seat_holds, o)})


def apply_hold_expiry(spark: SparkSession, location: str, out: str | None = None,
                      as_of=DEFAULT_AS_OF) -> dict:
    t = Tables(spark, location)
    out = out or run_folder(spark, "expire_holds")
    return write_snapshots(spark, out, {"seat_holds": holds.expire_holds(t.seat_holds, as_of)})


def apply_listings(spark: SparkSession, location: str, out: str | None = None) -> dict:
    t = Tables(spark, location)
    outcomes = resale.list_tickets(resale.listing_requests(t.api_requests), t.bookings,
                                   t.ticket_listings)

    def build(o):
        alerted = resale.listing_alerts(o, t.waitlist)
        return {"ticket_listings": t.ticket_listings.unionByName(
                    resale.new_listing_rows(o, t.ticket_listings)),
                "bookings": resale.apply_listings(t.bookings, o),
                "notifications": notifications.send_notifications(t.notifications, listed=o),
                "waitlist": waitlist.apply_promotions(t.waitlist, alerted,
                                                      "marketplace_notified")}
    return _run(spark, out, "list_tickets", outcomes, build)


def apply_purchases(spark: SparkSession, location: str, out: str | None = None) -> dict:
    t = Tables(spark, location)
    outcomes = resale.buy_listings(resale.purchase_requests(t.api_requests), t.ticket_listings,
                                   t.ticket_transfers)

    def build(o):
        listings, books, transfers = resale.apply_purchases(
            t.ticket_listings, t.bookings, t.ticket_transfers, o)
        return {"ticket_listings": listings, "bookings": books, "ticket_transfers": transfers,
                "notifications": notifications.send_notifications(t.notifications, bought=o)}
    return _run(spark, out, "buy_listings", outcomes, build)


def apply_swap_offers(spark: SparkSession, location: str, out: str | None = None) -> dict:
    t = Tables(spark, location)
    outcomes = resale.offer_swaps(resale.swap_offer_requests(t.api_requests), t.bookings,
                                  t.ticket_listings)

    def build(o):
        books, transfers = resale.apply_offers(t.bookings, t.ticket_transfers, o)
        return {"bookings": books, "ticket_transfers": transfers}
    return _run(spark, out, "offer_swaps", outcomes, build)


def apply_swap_decisions(spark: SparkSession, location: str, out: str | None = None) -> dict:
    t = Tables(spark, location)
    outcomes = resale.resolve_swaps(resale.swap_decisions(t.api_requests), t.ticket_transfers,
                                    t.ticket_listings, t.bookings)

    def build(o):
        listings, books, transfers = resale.apply_swap_decisions(
            t.ticket_listings, t.bookings, t.ticket_transfers, o)
        return {"ticket_listings": listings, "bookings": books, "ticket_transfers": transfers,
                "notifications": notifications.send_notifications(t.notifications, swapped=o)}
    return _run(spark, out, "resolve_swaps", outcomes, build)


def apply_listing_cancellations(spark: SparkSession, location: str, out: str | None = None) -> dict:
    t = Tables(spark, location)
    outcomes = resale.cancel_listings(resale.listing_cancellations(t.api_requests),
                                      t.ticket_listings, t.bookings)

    def build(o):
        listings, books = resale.apply_listing_cancellations(t.ticket_listings, t.bookings, o)
        return {"ticket_listings": listings, "bookings": books}
    return _run(spark, out, "cancel_listings", outcomes, build)


def apply_timetable(spark: SparkSession, location: str, out: str | None = None,
                    as_of=DEFAULT_AS_OF) -> dict:
    t = Tables(spark, location)
    new = timetable.generate_timetable(t.routes, t.vehicles, t.schedules, as_of)
    return _run(spark, out, "generate_timetable", new,
                lambda n: {"schedules": timetable.append_timetable(t.schedules, n)})


def apply_registrations(spark: SparkSession, location: str, out: str | None = None) -> dict:
    t = Tables(spark, location)
    regs = accounts.registrations(("api_requests", t.api_requests),
                                  ("action_requests", t.action_requests))
    return _run(spark, out, "onboard_users", accounts.onboard_users(regs, t.users), lambda o: {
        "users": t.users.unionByName(accounts.new_user_rows(o).select(*t.users.columns))})


def apply_user_updates(spark: SparkSession, location: str, out: str | None = None) -> dict:
    t = Tables(spark, location)
    updates = admin.update_users(admin.user_toggles(t.api_requests), t.users)
    return _run(spark, out, "update_users", updates,
                lambda u: {"users": admin.apply_user_updates(t.users, u)})


def apply_retirements(spark: SparkSession, location: str, out: str | None = None) -> dict:
    t = Tables(spark, location)
    outcomes = admin.retire_schedules(admin.schedule_deletions(t.api_requests), t.users,
                                      t.schedules, t.bookings)
    return _run(spark, out, "retire_schedules", outcomes,
                lambda o: {"schedules": admin.apply_retirements(t.schedules, o)})


def apply_promo_changes(spark: SparkSession, location: str, out: str | None = None) -> dict:
    t = Tables(spark, location)
    created = admin.add_promos(admin.promo_creations(t.api_requests), t.users, t.promo_codes)
    usage = admin.record_promo_usage(admin.promo_uses(t.api_requests), t.promo_codes)

    def build(o):
        with_new = t.promo_codes.unionByName(admin.created_promo_rows(o))
        return {"promo_codes": admin.apply_promo_usage(with_new, usage), "promo_usage": usage}
    return _run(spark, out, "add_promos", created, build)

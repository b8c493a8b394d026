"""Report and analytics jobs over the stored tables.

Each function takes ``(spark, location)`` (plus optional parameters with
defaults) and returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregrid.operators import analytics, catalog, payments, pricing, reports, tickets
from faregrid.plans.defaults import DEFAULT_AS_OF
from faregrid.sources.tables import Tables


def route_catalog(spark: SparkSession, location: str) -> DataFrame:
    return catalog.route_catalog(Tables(spark, location).routes)


def vehicle_catalog(spark: SparkSession, location: str) -> DataFrame:
    return catalog.vehicle_catalog(Tables(spark, location).vehicles)


def user_directory(spark: SparkSession, location: str) -> DataFrame:
    return catalog.user_directory(Tables(spark, location).users)


def usable_promos(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return catalog.usable_promos(Tables(spark, location).promo_codes, as_of)


def promo_catalog(spark: SparkSession, location: str) -> DataFrame:
    return catalog.promo_catalog(Tables(spark, location).promo_codes)


def schedule_board(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return catalog.schedule_board(t.schedules, t.routes, t.vehicles)


def trip_availability(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return catalog.trip_availability(t.schedules, t.vehicles)


def stop_pair_fares(spark: SparkSession, location: str) -> DataFrame:
    return catalog.stop_pair_fares(Tables(spark, location).route_stops)


def booking_history(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return reports.booking_history(t.bookings, t.schedules, t.routes, t.vehicles)


def booking_report(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return reports.booking_report(reports.booking_lookups(t.api_requests), t.bookings,
                                  t.schedules, t.routes, t.vehicles, t.users)


def latest_bookings(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return reports.latest_bookings(t.bookings, t.schedules, t.routes, t.vehicles, t.users)


def seller_listings(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return reports.seller_listings(t.ticket_listings, t.bookings, t.schedules, t.routes)


def transfer_history(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return reports.transfer_history(t.ticket_transfers, t.ticket_listings, t.bookings,
                                    t.schedules, t.routes, t.users)


def latest_transfers(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return reports.latest_transfers(t.ticket_transfers, t.ticket_listings, t.bookings,
                                    t.schedules, t.routes, t.users)


def swap_inbox(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return reports.swap_inbox(t.ticket_transfers, t.ticket_listings, t.bookings, t.schedules,
                              t.routes, t.users)


def active_holds(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return reports.active_holds(t.seat_holds, t.schedules, t.routes, t.vehicles, as_of)


def booked_seats(spark: SparkSession, location: str) -> DataFrame:
    return reports.booked_seats(Tables(spark, location).bookings)


def waitlist_positions(spark: SparkSession, location: str) -> DataFrame:
    return reports.waitlist_positions(Tables(spark, location).waitlist)


def admin_dashboard(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return reports.admin_dashboard(t.users, t.bookings, t.routes, t.ticket_listings, as_of)


def daily_revenue(spark: SparkSession, location: str) -> DataFrame:
    return reports.daily_revenue(Tables(spark, location).bookings)


def payment_revenue(spark: SparkSession, location: str) -> DataFrame:
    return payments.payment_revenue(Tables(spark, location).payments)


def payment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return payments.payment_reconciliation(t.payments, t.bookings)


def notification_inbox(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return reports.notification_inbox(reports.booking_notifications(t.bookings))


def latest_notifications(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return reports.latest_notifications(reports.booking_notifications(t.bookings), t.users)


def settle_fees(spark: SparkSession, location: str) -> DataFrame:
    return pricing.settle_fees(Tables(spark, location).ticket_listings)


def resale_quotes(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return pricing.resale_quotes(t.bookings, t.schedules, t.routes, as_of)


def marketplace(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return pricing.marketplace(t.ticket_listings, t.bookings, t.schedules, t.routes, as_of)


def quote_promos(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return pricing.quote_promos(pricing.promo_checks(t.api_requests), t.promo_codes)


def ticket_manifest(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return tickets.ticket_manifest(t.bookings, t.schedules, t.routes, t.vehicles, t.users, as_of)


def board_passengers(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return tickets.board_passengers(tickets.ticket_scans(t.api_requests), t.bookings).drop("ts")


def recent_scans(spark: SparkSession, location: str, n: int = 10) -> DataFrame:
    t = Tables(spark, location)
    return tickets.recent_scans(tickets.board_passengers(tickets.ticket_scans(t.api_requests),
                                                         t.bookings), n)


def route_load_factor(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return analytics.route_load_factor(t.schedules, t.vehicles, t.bookings)


def route_revenue_daily(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return analytics.route_revenue_daily(t.bookings, t.schedules)


def cancellation_rates(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return analytics.cancellation_rates(t.bookings, t.schedules)


def no_show_report(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return analytics.no_show_report(t.bookings, t.schedules, as_of)


def rider_activity(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return analytics.rider_activity(t.bookings, t.schedules)


def signup_cohorts(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return analytics.signup_cohorts(t.users, t.bookings)


def seat_conflicts(spark: SparkSession, location: str) -> DataFrame:
    return analytics.seat_conflicts(Tables(spark, location).bookings)


def duplicate_emails(spark: SparkSession, location: str) -> DataFrame:
    return analytics.duplicate_emails(Tables(spark, location).users)


def top_routes_monthly(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return analytics.top_routes_monthly(t.bookings, t.schedules)


def resale_outcomes(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return analytics.resale_outcomes(t.ticket_listings, t.ticket_transfers, t.bookings)


def waitlist_conversion(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return analytics.waitlist_conversion(t.waitlist, t.bookings)


def route_ratings(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return analytics.route_ratings(t.bookings, t.schedules)


def departure_hour_demand(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return analytics.departure_hour_demand(t.bookings, t.schedules)


def bulk_buyers(spark: SparkSession, location: str, n: int = 20) -> DataFrame:
    return analytics.bulk_buyers(Tables(spark, location).bookings, n)


def hold_conversion(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return analytics.hold_conversion(t.seat_holds, t.bookings)


def seat_count_drift(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return analytics.seat_count_drift(t.schedules, t.vehicles, t.bookings)


def approx_fare_quantiles(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return analytics.approx_fare_quantiles(t.bookings, t.schedules)


def segment_occupancy(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return analytics.segment_occupancy(t.bookings, t.schedules, t.route_stops)


def seller_payouts(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return payments.seller_payouts(t.ticket_transfers, t.ticket_listings)


def route_demand_forecast(spark: SparkSession, location: str, cutoff=None) -> DataFrame:
    """Seats that each active route is expected to sell in the fortnight from ``cutoff`` on."""
    from faregrid.operators import forecast

    t = Tables(spark, location)
    return forecast.route_demand_forecast(t.bookings, t.schedules, t.routes, cutoff)

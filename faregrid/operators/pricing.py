"""Resale pricing, fee settlement, the marketplace and promo quotes.

Money stays in decimals throughout. Fees are 5% of a price: the ledger keeps
cents (payout = price - fee, so the two always add up) while users are shown
5% and 95% each rounded to whole units on their own (510 shows 26 and 485).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.functions.money import (WHOLE, dec, display_fee, display_payout,
                                      ledger_fee, ledger_payout, round_away,
                                      round_half_up)
from faregrid.functions.text import text_key, text_is
from faregrid.operators.catalog import usable_promo_filter
from faregrid.sources.request_log import as_money, requests_at, with_body_fields

HOUR_MICROS = 3_600_000_000

# Share of the price suggested for resale by hours left before departure:
# (at least this many hours, factor), checked from the top.
DECAY_STEPS = [(24, "1.00"), (12, "0.80"), (6, "0.60"), (3, "0.40"), (1, "0.25")]
DECAY_FLOOR = "0.10"


def decay_factor(micros_left: Column) -> Column:
    """Time-decay factor for a price, from microseconds left."""
    expr = None
    for hours, factor in DECAY_STEPS:
        cond = micros_left >= F.lit(hours * HOUR_MICROS)
        expr = F.when(cond, dec(factor)) if expr is None else expr.when(cond, dec(factor))
    return expr.otherwise(dec(DECAY_FLOOR))


def settle_fees(listings: DataFrame) -> DataFrame:
    """Platform fee and seller payout of every listing, ledger and display."""
    return listings.select(
        "listing_id", "asking_price",
        ledger_fee("asking_price").alias("ledger_fee"),
        ledger_payout("asking_price").alias("ledger_payout"),
        display_fee("asking_price").alias("display_fee"),
        display_payout("asking_price").alias("display_payout"))


def _at(as_of):
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")


def resale_quotes(bookings, schedules, routes, as_of) -> DataFrame:
    """Resale suggestion for every booking from the hours left at ``as_of``.

    The suggestion decays the fare paid and rounds halves up (at least 1);
    hours_left is rounded half up and clamped at 0; the displayed fee split
    uses the undecayed fare.
    """
    rows = (bookings.select("booking_id", "user_id", "schedule_id", "total_fare", "journey_date")
            .join(schedules.select("schedule_id", "route_id", "departure_time"), "schedule_id")
            .join(routes.select("route_id"), "route_id"))
    departure = F.coalesce(F.col("departure_time"), F.col("journey_date").cast("timestamp_ntz"))
    left = F.timestamp_diff("MICROSECOND", _at(as_of), departure)
    half_up = F.lit(0.5).cast("double")
    hours = F.floor(left / F.lit(float(HOUR_MICROS)) + half_up)
    return rows.select(
        "booking_id", "user_id", F.col("total_fare").alias("original_fare"),
        F.greatest(hours, F.lit(0)).cast("long").alias("hours_left"),
        F.greatest(round_half_up(F.col("total_fare") * decay_factor(left)), F.lit(1))
        .cast(WHOLE).alias("suggested_price"),
        round_half_up(F.col("total_fare") * dec("0.05")).cast(WHOLE).alias("fee_display"),
        round_half_up(F.col("total_fare") * dec("0.95")).cast(WHOLE).alias("payout_display"))


def marketplace(listings, bookings, schedules, routes, as_of,
                origin: str | None = None, destination: str | None = None,
                journey_date=None) -> DataFrame:
    """Open, unexpired listings for trips on or after ``as_of``'s date.

    hours_until_departure counts hour boundaries crossed (both ends truncated
    to the hour); the suggested price decays the asking price by fractional
    hours left, halves away from zero, at least 1. Optional filters narrow by
    city (ignoring case and trailing spaces) and journey date.
    """
    at = _at(as_of)
    open_now = (text_is("status", "open")
                & (F.col("expires_at").isNull() | (F.col("expires_at") > at)))
    rows = (listings.filter(open_now)
            .join(bookings.select("booking_id", "schedule_id", "seat_number", "journey_date"),
                  "booking_id")
            .filter(F.col("journey_date") >= F.to_date(at))
            .join(schedules.select("schedule_id", "route_id", "departure_time"), "schedule_id")
            .join(routes.select("route_id", "origin", "destination"), "route_id"))
    if origin is not None:
        rows = rows.filter(text_key("origin") == origin.rstrip(" ").lower())
    if destination is not None:
        rows = rows.filter(text_key("destination") == destination.rstrip(" ").lower())
    if journey_date is not None:
        rows = rows.filter(F.col("journey_date") == F.lit(journey_date).cast("date"))
    left = F.timestamp_diff("MICROSECOND", at, F.col("departure_time"))
    crossed = F.timestamp_diff("HOUR", F.date_trunc("hour", at),
                               F.date_trunc("hour", F.col("departure_time")))
    return rows.select(
        "listing_id", "booking_id", "seller_id", "listing_type", "asking_price", "origin",
        "destination", "journey_date", "departure_time", "seat_number",
        crossed.cast("long").alias("hours_until_departure"),
        F.greatest(round_away(F.col("asking_price") * decay_factor(left)), F.lit(1))
        .cast(WHOLE).alias("suggested_price"),
        display_fee("asking_price").alias("fee_display"),
        display_payout("asking_price").alias("payout_display"),
    ).orderBy("journey_date", "departure_time", "listing_id")


PROMO_CHECK_PATH = "/api/promo/validate"


def promo_checks(log: DataFrame) -> DataFrame:
    """Logged promo-code checks: request_id, ts, code (upper-cased, trimmed), fare."""
    checks = with_body_fields(requests_at(log, PROMO_CHECK_PATH, method="POST"), "code", "fare")
    return checks.select("request_id", "ts", F.upper(F.trim("code")).alias("code"),
                         as_money("fare").alias("fare"))


def quote_promos(checks: DataFrame, promo_codes: DataFrame) -> DataFrame:
    """Price every check against the codes usable at its request time.

    Percent codes take round(fare x value / 100), halves up, uncapped (the
    final fare may go negative); other types take min(value, fare).
    """
    promos = promo_codes.select(
        text_key("code").alias("_key"), "discount_type", "discount_value",
        "is_active", "expires_at", "usage_limit", "used_count")
    matched = checks.join(promos, text_key("code") == F.col("_key"), "left")
    usable = F.col("_key").isNotNull() & usable_promo_filter(F.col("ts"))
    best = (matched.withColumn("_usable", usable)
            .groupBy("request_id", "code", "fare")
            .agg(F.max_by(F.struct("discount_type", "discount_value"),
                          F.col("_usable").cast("int")).alias("_p"),
                 F.max(F.col("_usable").cast("int")).alias("_ok")))
    percent = F.col("_p.discount_type") == "percent"
    value = F.col("_p.discount_value")
    fare = F.col("fare")
    discount = F.when(percent, F.floor((fare * value + F.lit(50)) / F.lit(100))).otherwise(
        F.least(value, fare))
    outcome = (F.when(F.col("code").isNull(), F.lit("missing_code"))
               .when(fare.isNull(), F.lit("missing_fare"))
               .when(F.col("_ok") == 1, F.lit("valid"))
               .otherwise(F.lit("invalid")))
    valid = outcome == "valid"
    return best.select(
        "request_id", "code", outcome.alias("outcome"),
        F.when(valid, discount).cast("decimal(12,2)").alias("discount"),
        F.when(valid, fare - discount).cast("decimal(12,2)").alias("final_fare"))

"""Ticket resale and swaps: listing, buying, offering, deciding, cancelling.

Rules are checked in the order the ticketing service checks them; a request
fails with its first failing rule. Where a rule depends on earlier requests
of the same run (a booking already listed, a listing already sold), the
first request per key that passes every other rule wins (``first_eligible``)
and later ones see the changed status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.functions.money import ledger_fee, ledger_payout
from faregrid.functions.text import text_in, text_is
from faregrid.operators.reports import offered_booking_id
from faregrid.operators.waitlist import promote_waiting
from faregrid.plans.sequencing import first_eligible, request_position
from faregrid.sources.request_log import as_long, path_id, requests_at, with_body_fields

SELL_PATH = "/api/transfer/list"
SWAP_LIST_PATH = "/api/transfer/list-swap"
BUY_PATTERN = r"^/api/transfer/request/([0-9]+)$"
OFFER_PATTERN = r"^/api/transfer/swap-request/([0-9]+)$"
CANCEL_PATTERN = r"^/api/transfer/cancel/([0-9]+)$"
ALERTS_PER_LISTING = 5


def listing_requests(log: DataFrame) -> DataFrame:
    reqs = with_body_fields(
        requests_at(log, method="POST", prefix="/api/transfer/list").filter(
            F.col("path").isin(SELL_PATH, SWAP_LIST_PATH)),
        "bookingID", "askingPrice", "wantDescription", "note", "expiresAt")
    return reqs.select(
        "request_id", "ts", "user_id", as_long("bookingID").alias("booking_id"),
        F.when(F.col("path") == SELL_PATH, F.lit("sell")).otherwise(F.lit("swap"))
        .alias("listing_type"),
        F.trim("askingPrice").try_cast("decimal(38,2)").alias("_price"),
        F.col("wantDescription").alias("want_description"),
        "note", F.when(F.col("path") == SELL_PATH, F.col("expiresAt").try_cast("timestamp_ntz"))
        .alias("expires_at"))


def list_tickets(requests: DataFrame, bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """Outcome of every sale or swap listing request."""
    b = bookings.select("booking_id", F.col("user_id").alias("_owner"),
                        F.col("status").alias("_status"), F.col("journey_date").alias("_jd"),
                        F.col("total_fare").alias("_fare"), "schedule_id", "journey_date")
    pending = (listings.filter(~text_in("status", "cancelled", "transferred"))
               .select("booking_id").distinct().withColumn("_listed", F.lit(True)))
    sell = F.col("listing_type") == "sell"
    price = F.when(sell, F.col("_price")).otherwise(F.lit(0).cast("decimal(38,2)"))
    rows = (requests.withColumn("asking_price", price.try_cast("decimal(10,2)"))
            .join(b, "booking_id", "left").join(pending, "booking_id", "left"))
    invalid = (F.col("booking_id").isNull() | F.col("user_id").isNull()
               | (sell & ~F.coalesce(F.col("_price") > 0, F.lit(False))))
    found = F.coalesce(F.col("_owner") == F.col("user_id"), F.lit(False))
    static = (F.when(invalid, F.lit("invalid"))
              .when(~found, F.lit("not_found"))
              .when(~text_is("_status", "confirmed"), F.lit("not_confirmed")))
    later = (F.when(F.col("_jd") < F.to_date("ts"), F.lit("departed"))
             .when((sell & (F.col("_price") > F.col("_fare"))) | F.col("asking_price").isNull(),
                   F.lit("price_too_high"))
             .when(F.col("_listed").isNotNull(), F.lit("already_listed")))
    rows = rows.withColumn("_static", static).withColumn("_later", later)
    rows = first_eligible(rows, ["booking_id"],
                          F.col("_static").isNull() & F.col("_later").isNull())
    outcome = (F.when(F.col("_static").isNotNull(), F.col("_static"))
               .when(F.col("_first").isNotNull() & (request_position() > F.col("_first")),
                     F.lit("not_confirmed"))
               .when(F.col("_later").isNotNull(), F.col("_later"))
               .otherwise(F.lit("listed")))
    ok = outcome == "listed"
    return rows.select(
        "request_id", "booking_id", "listing_type", outcome.alias("outcome"),
        F.when(ok, F.col("asking_price")).alias("asking_price"),
        F.when(ok, ledger_fee("asking_price")).alias("platform_fee"),
        F.when(ok, ledger_payout("asking_price")).alias("seller_receives"),
        "ts", "user_id", "schedule_id", "journey_date", "want_description", "note",
        "expires_at")


def listing_alerts(outcomes: DataFrame, waitlist: DataFrame) -> DataFrame:
    """Waiting entries alerted by new listings: five per listing, oldest first."""
    return promote_waiting(outcomes.filter(F.col("outcome") == "listed"), waitlist,
                           ALERTS_PER_LISTING)


def purchase_requests(log: DataFrame) -> DataFrame:
    reqs = with_body_fields(
        requests_at(log, method="POST", prefix="/api/transfer/request/", pattern=BUY_PATTERN),
        "paymentRef")
    return reqs.select("request_id", "ts", F.col("user_id").alias("buyer_id"),
                       path_id(BUY_PATTERN).alias("listing_id"),
                       F.col("paymentRef").alias("payment_ref"))


def buy_listings(requests: DataFrame, listings: DataFrame, transfers: DataFrame) -> DataFrame:
    """Outcome of every purchase; the first acceptable buyer wins a listing.

    Type and expiry are not checked, so a swap listing sells at its price 0.
    """
    l = listings.select("listing_id", F.col("seller_id").alias("_seller"),
                        F.col("status").alias("_status"), F.col("asking_price").alias("_price"),
                        "booking_id")
    held = (transfers.filter(text_in("transfer_status", "pending", "completed"))
            .select("listing_id", "buyer_id").distinct().withColumn("_dup", F.lit(True)))
    rows = requests.join(l, "listing_id", "left").join(held, ["listing_id", "buyer_id"], "left")
    static = (F.when(F.col("payment_ref").isNull() | F.col("buyer_id").isNull(), F.lit("invalid"))
              .when(F.col("_seller").isNull() & F.col("_status").isNull(), F.lit("not_found"))
              .when(~text_is("_status", "open"), F.lit("not_open")))
    later = (F.when(F.col("buyer_id") == F.col("_seller"), F.lit("own_listing"))
             .when(F.col("_dup").isNotNull(), F.lit("duplicate")))
    rows = rows.withColumn("_static", static).withColumn("_later", later)
    rows = first_eligible(rows, ["listing_id"],
                          F.col("_static").isNull() & F.col("_later").isNull())
    outcome = (F.when(F.col("_static").isNotNull(), F.col("_static"))
               .when(F.col("_first").isNotNull() & (request_position() > F.col("_first")),
                     F.lit("not_open"))
               .when(F.col("_later").isNotNull(), F.col("_later"))
               .otherwise(F.lit("bought")))
    ok = outcome == "bought"
    return rows.select(
        "request_id", "listing_id", "buyer_id", outcome.alias("outcome"),
        F.when(ok, F.col("_price")).alias("price"),
        F.when(ok, ledger_fee("_price")).alias("platform_fee"),
        F.when(ok, ledger_payout("_price")).alias("seller_receives"),
        "ts", F.col("_seller").alias("seller_id"), "booking_id", "payment_ref")


def swap_offer_requests(log: DataFrame) -> DataFrame:
    reqs = with_body_fields(
        requests_at(log, method="POST", prefix="/api/transfer/swap-request/",
                    pattern=OFFER_PATTERN), "offeredBookingID", "message")
    return reqs.select("request_id", "ts", "user_id", path_id(OFFER_PATTERN).alias("listing_id"),
                       as_long("offeredBookingID").alias("offered_booking_id"), "message")


def offer_swaps(requests: DataFrame, bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """Outcome of every swap offer; an offered booking is locked by its first
    acceptable offer."""
    b = bookings.select(F.col("booking_id").alias("offered_booking_id"),
                        F.col("user_id").alias("_owner"), F.col("status").alias("_bstatus"))
    l = listings.select("listing_id", F.col("seller_id").alias("_seller"),
                        F.col("status").alias("_lstatus"), F.lit(True).alias("_listing"))
    rows = requests.join(b, "offered_booking_id", "left").join(l, "listing_id", "left")
    static = (F.when(F.col("user_id").isNull() | F.col("offered_booking_id").isNull(),
                     F.lit("invalid"))
              .when(~F.coalesce(F.col("_owner") == F.col("user_id"), F.lit(False)),
                    F.lit("not_found"))
              .when(~text_is("_bstatus", "confirmed"), F.lit("not_confirmed")))
    later = (F.when(F.col("_listing").isNull(), F.lit("listing_not_found"))
             .when(~text_is("_lstatus", "open"), F.lit("not_open"))
             .when(F.col("user_id") == F.col("_seller"), F.lit("own_listing")))
    rows = rows.withColumn("_static", static).withColumn("_later", later)
    rows = first_eligible(rows, ["offered_booking_id"],
                          F.col("_static").isNull() & F.col("_later").isNull())
    outcome = (F.when(F.col("_static").isNotNull(), F.col("_static"))
               .when(F.col("_first").isNotNull() & (request_position() > F.col("_first")),
                     F.lit("not_confirmed"))
               .when(F.col("_later").isNotNull(), F.col("_later"))
               .otherwise(F.lit("offered")))
    ref = F.concat(F.lit("SWAP:"), F.col("offered_booking_id").cast("string"), F.lit(":"),
                   F.coalesce(F.col("message"), F.lit("")))
    return rows.select("request_id", "listing_id", "offered_booking_id",
                       outcome.alias("outcome"),
                       F.when(outcome == "offered", ref).alias("payment_ref"),
                       "ts", "user_id")


def listing_cancellations(log: DataFrame) -> DataFrame:
    reqs = requests_at(log, method="DELETE", prefix="/api/transfer/cancel/",
                       pattern=CANCEL_PATTERN)
    return reqs.select("request_id", "ts", F.col("user_id").alias("actor_id"),
                       path_id(CANCEL_PATTERN).alias("listing_id"))


def cancel_listings(requests: DataFrame, listings: DataFrame, bookings: DataFrame) -> DataFrame:
    """Sellers cancel open listings; a listed booking returns to confirmed.
    Pending swap offers on the listing are left as they are."""
    l = listings.select("listing_id", F.col("seller_id").alias("_seller"),
                        F.col("status").alias("_status"), "booking_id")
    b = bookings.select("booking_id", F.col("status").alias("_bstatus"))
    rows = requests.join(l, "listing_id", "left").join(b, "booking_id", "left")
    mine = F.coalesce(F.col("_seller") == F.col("actor_id"), F.lit(False))
    rows = first_eligible(rows.withColumn("_mine", mine), ["listing_id"], F.col("_mine"))
    cancelled = mine & text_is("_status", "open") & (request_position() == F.col("_first"))
    outcome = (F.when(~mine, F.lit("not_found")).when(cancelled, F.lit("cancelled"))
               .otherwise(F.lit("not_open")))
    after = F.when(text_is("_bstatus", "listed"), F.lit("confirmed")).otherwise(F.col("_bstatus"))
    return rows.select("request_id", "listing_id", outcome.alias("outcome"),
                       F.when(F.col("_status").isNotNull(), F.col("booking_id")).alias("booking_id"),
                       F.when(outcome == "cancelled", after).alias("booking_status_after"))


DECISION_PATTERN = r"^/api/transfer/swap-request/([0-9]+)$"


def swap_decisions(log: DataFrame) -> DataFrame:
    reqs = with_body_fields(
        requests_at(log, method="PUT", prefix="/api/transfer/swap-request/",
                    pattern=DECISION_PATTERN), "action")
    return reqs.select("request_id", "ts", F.col("user_id").alias("actor_id"),
                       path_id(DECISION_PATTERN).alias("transfer_id"),
                       F.lower(F.trim("action")).alias("action"))


def resolve_swaps(decisions: DataFrame, transfers: DataFrame, listings: DataFrame,
                  bookings: DataFrame) -> DataFrame:
    """Outcome of every seller decision on a pending swap offer.

    A decision counts when the actor is the listing's seller, the offer is a
    pending ``SWAP:`` transfer and the action is accept or decline (else
    invalid / not_found / not_pending). Accepting also needs the listing to
    be open. Per listing the first counting accept wins: it is ``accepted``,
    its rivals are cancelled, and decisions on the listing after it find
    nothing pending. A decline before the winning accept declines its offer;
    the first decision per offer settles it.
    """
    offers = (transfers.filter(F.col("payment_ref").startswith("SWAP:"))
              .select("transfer_id", "listing_id", "buyer_id",
                      F.col("transfer_status").alias("_tstatus"),
                      offered_booking_id().alias("offered_booking_id")))
    l = listings.select("listing_id", F.col("seller_id").alias("_seller"),
                        F.col("status").alias("_lstatus"),
                        F.col("booking_id").alias("listing_booking_id"))
    rows = decisions.join(offers, "transfer_id", "left").join(l, "listing_id", "left")
    static = (F.when(~F.col("action").isin("accept", "decline"), F.lit("invalid"))
              .when(~F.coalesce(F.col("_seller") == F.col("actor_id"), F.lit(False)),
                    F.lit("not_found"))
              .when(~text_is("_tstatus", "pending"), F.lit("not_pending"))
              .when((F.col("action") == "accept") & ~text_is("_lstatus", "open"),
                    F.lit("not_open")))
    rows = rows.withColumn("_static", static)
    # First counting decision per offer, and first counting accept per listing.
    rows = first_eligible(rows, ["transfer_id"], F.col("_static").isNull(), "_first_offer")
    first_of_offer = request_position() == F.col("_first_offer")
    rows = first_eligible(rows, ["listing_id"], F.col("_static").isNull() & first_of_offer
                          & (F.col("action") == "accept"), "_first_accept")
    settled_before = (F.col("_first_accept").isNotNull()
                      & (request_position() > F.col("_first_accept")))
    outcome = (F.when(F.col("_static").isNotNull(), F.col("_static"))
               .when(~first_of_offer | settled_before, F.lit("not_pending"))
               .when(F.col("action") == "accept", F.lit("accepted"))
               .otherwise(F.lit("declined")))
    return rows.select("request_id", "transfer_id", "listing_id", "action",
                       outcome.alias("outcome"), "ts", "actor_id", "buyer_id",
                       "offered_booking_id", "listing_booking_id")


def swap_changes(outcomes: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per-transfer status changes implied by the decisions: accepted offers
    complete, declined offers and rivals of accepted ones are cancelled."""
    accepted = outcomes.filter(F.col("outcome") == "accepted")
    declined = outcomes.filter(F.col("outcome") == "declined").select(
        "transfer_id", F.lit("cancelled").alias("new_status"), "ts")
    rivals = (transfers.filter(text_is("transfer_status", "pending")
                               & F.col("payment_ref").startswith("SWAP:"))
              .select("transfer_id", "listing_id")
              .join(accepted.select("listing_id", F.col("transfer_id").alias("_won"), "ts"),
                    "listing_id")
              .filter(F.col("transfer_id") != F.col("_won"))
              .select("transfer_id", F.lit("cancelled").alias("new_status"), "ts"))
    done = accepted.select("transfer_id", F.lit("completed").alias("new_status"), "ts")
    changes = done.unionByName(declined).unionByName(rivals)
    return changes.groupBy("transfer_id").agg(F.min_by("new_status", "ts").alias("new_status"),
                                              F.min("ts").alias("changed_at"))




def _status_update(table: DataFrame, key: str, changes: DataFrame, extra: dict | None = None):
    """``table`` with ``status`` (and ``extra`` columns) replaced for the keys
    in ``changes`` (one row per key: key, _new_status, extra columns)."""
    out = table.join(changes, key, "left").withColumn(
        "status", F.coalesce(F.col("_new_status"), F.col("status")))
    for col, src in (extra or {}).items():
        out = out.withColumn(col, F.coalesce(F.col(src), F.col(col)))
    return out.select(*table.columns)


def new_listing_rows(outcomes: DataFrame, listings: DataFrame) -> DataFrame:
    """Open listing rows for accepted listing requests, with new ids."""
    from faregrid.sources.sinks import append_with_keys

    made = outcomes.filter(F.col("outcome") == "listed").select(
        "request_id", "ts", "booking_id", F.col("user_id").alias("seller_id"), "asking_price",
        "listing_type", "want_description", "note", F.lit("open").alias("status"),
        F.col("ts").alias("listed_at"), "expires_at")
    return append_with_keys(listings, made, "listing_id", ["ts", "request_id"]).select(
        *listings.columns)


def apply_listings(bookings: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Bookings locked as listed by accepted listing requests."""
    locked = outcomes.filter(F.col("outcome") == "listed").select(
        "booking_id", F.lit("listed").alias("_new_status"))
    return _status_update(bookings, "booking_id", locked)


def apply_purchases(listings, bookings, transfers, outcomes):
    """Next listings (transferred), bookings (moved to the buyer, confirmed)
    and transfers (a completed, paid transfer per purchase, new ids)."""
    from faregrid.sources.sinks import append_with_keys

    bought = outcomes.filter(F.col("outcome") == "bought")
    new_listings = _status_update(listings, "listing_id", bought.select(
        "listing_id", F.lit("transferred").alias("_new_status")))
    moved = bought.select("booking_id", F.lit("confirmed").alias("_new_status"),
                          F.col("buyer_id").alias("_owner"))
    new_bookings = _status_update(bookings, "booking_id", moved, {"user_id": "_owner"})
    made = bought.select(
        "request_id", "ts", "listing_id", "buyer_id", "payment_ref",
        F.lit("paid").alias("payment_status"), F.lit("completed").alias("transfer_status"),
        "platform_fee", "seller_receives", F.col("ts").alias("requested_at"),
        F.col("ts").alias("completed_at"))
    added = append_with_keys(transfers, made, "transfer_id", ["ts", "request_id"])
    return new_listings, new_bookings, transfers.unionByName(added.select(*transfers.columns))


def apply_offers(bookings, transfers, outcomes):
    """Next bookings (offered ones locked as listed) and transfers (a pending
    swap offer per accepted request, new ids)."""
    from faregrid.sources.sinks import append_with_keys

    offered = outcomes.filter(F.col("outcome") == "offered")
    new_bookings = _status_update(bookings, "booking_id", offered.select(
        F.col("offered_booking_id").alias("booking_id"), F.lit("listed").alias("_new_status")))
    made = offered.select(
        "request_id", "ts", "listing_id", F.col("user_id").alias("buyer_id"), "payment_ref",
        F.lit("pending").alias("payment_status"), F.lit("pending").alias("transfer_status"),
        F.lit(None).cast("decimal(10,2)").alias("platform_fee"),
        F.lit(None).cast("decimal(10,2)").alias("seller_receives"),
        F.col("ts").alias("requested_at"), F.lit(None).cast("timestamp_ntz").alias("completed_at"))
    added = append_with_keys(transfers, made, "transfer_id", ["ts", "request_id"])
    return new_bookings, transfers.unionByName(added.select(*transfers.columns))


def apply_listing_cancellations(listings, bookings, outcomes):
    """Next listings (cancelled) and bookings (listed ones back to confirmed)."""
    done = outcomes.filter(F.col("outcome") == "cancelled")
    new_listings = _status_update(listings, "listing_id", done.select(
        "listing_id", F.lit("cancelled").alias("_new_status")))
    new_bookings = _status_update(bookings, "booking_id", done.select(
        "booking_id", F.col("booking_status_after").alias("_new_status")))
    return new_listings, new_bookings


def apply_swap_decisions(listings, bookings, transfers, outcomes):
    """Next listings, bookings and transfers after the swap decisions.

    Accepting swaps owners (the listing's booking goes to the offering buyer,
    the offered booking to the seller), confirms both, completes the offer
    and marks the listing transferred; rivals are cancelled and their offered
    bookings unlocked; a declined offer unlocks its booking.
    """
    changes = swap_changes(outcomes, transfers)
    new_transfers = (transfers.join(changes, "transfer_id", "left")
                     .withColumn("transfer_status", F.coalesce("new_status", "transfer_status"))
                     .withColumn("completed_at", F.when(F.col("new_status") == "completed",
                                                        F.col("changed_at"))
                                 .otherwise(F.col("completed_at")))
                     .select(*transfers.columns))
    accepted = outcomes.filter(F.col("outcome") == "accepted")
    new_listings = _status_update(listings, "listing_id", accepted.select(
        "listing_id", F.lit("transferred").alias("_new_status")))
    owners = accepted.select(
        F.explode(F.array(
            F.struct(F.col("listing_booking_id").alias("booking_id"),
                     F.col("buyer_id").alias("_owner")),
            F.struct(F.col("offered_booking_id").alias("booking_id"),
                     F.col("actor_id").alias("_owner")))).alias("o")).select("o.*")
    unlocked = (changes.filter(F.col("new_status") == "cancelled")
                .join(transfers.select("transfer_id", offered_booking_id().alias("booking_id")),
                      "transfer_id").select("booking_id").distinct())
    updates = (owners.withColumn("_new_status", F.lit("confirmed"))
               .unionByName(unlocked.select("booking_id", F.lit(None).cast("long").alias("_owner"),
                                            F.lit("confirmed").alias("_new_status")))
               .groupBy("booking_id").agg(F.max("_owner").alias("_owner"),
                                          F.first("_new_status").alias("_new_status")))
    new_bookings = _status_update(bookings, "booking_id", updates, {"user_id": "_owner"})
    return new_listings, new_bookings, new_transfers

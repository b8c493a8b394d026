"""What riders paid: revenue per payment day, and payments against bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.functions.money import ledger_fee
from faregrid.functions.text import text_is


def _amount(status: str):
    return F.coalesce(F.sum(F.when(text_is("status", status), F.col("amount"))),
                      F.lit(0)).cast("decimal(20,2)")


def payment_revenue(payments: DataFrame) -> DataFrame:
    """Paid and refunded amounts per payment day; a refund leaves the day it was paid."""
    return (payments.filter(F.col("paid_at").isNotNull())
            .groupBy(F.to_date("paid_at").alias("payment_date"))
            .agg(_amount("paid").alias("revenue"), _amount("refunded").alias("refunded"),
                 F.count_if(text_is("status", "paid")).alias("payments_counted")))


def payment_reconciliation(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Bookings whose payments differ from what is owed, for the finance desk.

    A live booking owes its fare, a cancelled or unknown one nothing. Both tables
    meet in one aggregation per booking, so payments are summed before the shuffle.
    Of repeated bookings the one with the lowest status and fare counts.
    """
    owed = F.when(text_is("status", "cancelled"), F.lit(0)).otherwise(
        F.coalesce("total_fare", F.lit(0))).cast("decimal(20,2)")
    money = "decimal(20,2)"
    booked = bookings.select("booking_id", F.struct("status", owed.alias("owed")).alias("_b"),
                             F.lit(0).cast(money).alias("_paid"))
    paid = payments.filter(text_is("status", "paid")).select(
        "booking_id", F.lit(None).cast(booked.schema["_b"].dataType).alias("_b"),
        F.col("amount").cast(money).alias("_paid"))
    each = booked.unionByName(paid).groupBy("booking_id").agg(
        F.min("_b").alias("_b"), F.coalesce(F.sum("_paid"), F.lit(0)).cast(money).alias("paid"))
    return (each.withColumn("expected", F.coalesce("_b.owed", F.lit(0)).cast(money))
            .filter("paid != expected")
            .select("booking_id", F.col("_b.status").alias("booking_status"), "expected", "paid",
                    (F.col("paid") - F.col("expected")).cast(money).alias("difference")))


def refund_payments(cancellations: DataFrame, payments: DataFrame) -> DataFrame:
    """The payments that cancelled bookings return, each with the request that cancelled the booking.

    ``cancellations`` are outcomes of cancellation requests. Payments that were refunded
    before give no row, and those of bookings cancelled earlier stay as they are.
    """
    done = cancellations.filter("outcome = 'cancelled'").select("booking_id", "request_id")
    owed = payments.filter(~text_is("status", "refunded")).dropDuplicates(["booking_id", "paid_at"])
    return owed.join(done, "booking_id").select("booking_id", "paid_at", "request_id", "amount")


def apply_refunds(payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """The next payments, with these refunds."""
    paid_back = refunds.select("booking_id", "paid_at", F.lit("refunded").alias("_status"))
    return (payments.join(paid_back, ["booking_id", "paid_at"], "left")
            .withColumn("status", F.coalesce("_status", "status")).select(*payments.columns))


def record_payments(new_bookings: DataFrame) -> DataFrame:
    """A payment of the fare for each new booking, at the time of the booking."""
    return new_bookings.select("booking_id", F.col("total_fare").alias("amount"), F.col("payment_method").alias("method"),
                               F.lit("paid").alias("status"), F.col("booked_at").alias("paid_at"), "request_id")


def seller_payouts(transfers: DataFrame, listings: DataFrame) -> DataFrame:
    """What the platform owes each seller for the tickets resold in each month.

    Swaps are no sales. A sale without a stored fee or payout gets them from its price.
    """
    swap = F.coalesce(F.col("payment_ref").startswith("SWAP:"), F.lit(False))
    sold = (transfers.filter(text_is("transfer_status", "completed") & text_is("payment_status", "paid") & ~swap)
            .join(listings.select("listing_id", "seller_id", "asking_price"), "listing_id"))
    fee = F.coalesce("platform_fee", ledger_fee("asking_price"))
    total = lambda c: F.sum(c).cast("decimal(20,2)")
    return (sold.groupBy("seller_id", F.trunc(F.coalesce("completed_at", "requested_at"), "month").alias("payout_month"))
            .agg(F.count(F.lit(1)).alias("tickets"), total(F.col("asking_price")).alias("price"), total(fee).alias("fees"),
                 total(F.coalesce(F.col("seller_receives"), F.col("asking_price") - fee)).alias("payout")))

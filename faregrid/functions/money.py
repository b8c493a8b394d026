"""Money arithmetic in exact decimals.

Two rounding rules appear in the ticketing system: half away from zero
(``round_away``, Spark's ``round`` on decimals) and half up towards positive
infinity (``round_half_up``). They differ only for negative halves.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from faregrid.functions.text import col

# Platform fee on resale, as a fraction of the price.
FEE_RATE = Decimal("0.05")
PAYOUT_RATE = Decimal("0.95")

WHOLE = DecimalType(12, 0)
CENTS = DecimalType(10, 2)


def dec(value) -> Column:
    """A decimal literal with exactly the digits written."""
    d = Decimal(str(value))
    scale = max(-d.as_tuple().exponent, 0)
    precision = max(len(d.as_tuple().digits), scale + 1)
    return F.lit(d).cast(DecimalType(precision, scale))


def round_away(c, scale: int = 0) -> Column:
    """Round halves away from zero."""
    return F.round(col(c), scale)


def round_half_up(c) -> Column:
    """Round to a whole number, halves towards positive infinity."""
    return F.floor(col(c) + dec("0.5"))


def ledger_fee(price) -> Column:
    """Fee in cents: 5% of the price, halves away from zero."""
    return round_away(col(price) * dec(FEE_RATE), 2).cast(CENTS)


def ledger_payout(price) -> Column:
    """What the seller receives: the price minus the ledger fee."""
    return (col(price) - ledger_fee(price)).cast(CENTS)


def display_fee(price) -> Column:
    """Fee shown to users: 5% of the price in whole units, halves away from zero."""
    return round_away(col(price) * dec(FEE_RATE), 0).cast(WHOLE)


def display_payout(price) -> Column:
    """Payout shown to users: 95% of the price in whole units, rounded on its own."""
    return round_away(col(price) * dec(PAYOUT_RATE), 0).cast(WHOLE)

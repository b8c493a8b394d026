"""Fee arithmetic properties over generated prices."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from faregrid.operators import pricing

PRICES = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"),
                     places=2, allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(PRICES, min_size=1, max_size=200))
def test_fee_and_payout_add_up(spark, prices):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(prices)],
                               "listing_id long, asking_price decimal(10,2)")
    for r in pricing.settle_fees(df).collect():
        assert r.ledger_fee + r.ledger_payout == r.asking_price
        fee = (r.asking_price * Decimal("0.05")).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert r.ledger_fee == fee
        whole = (r.asking_price * Decimal("0.05")).quantize(Decimal("1"), ROUND_HALF_UP)
        assert r.display_fee == whole
        payout = (r.asking_price * Decimal("0.95")).quantize(Decimal("1"), ROUND_HALF_UP)
        assert r.display_payout == payout


def test_display_split_rounds_each_part(spark):
    df = spark.createDataFrame([(1, Decimal("510.00")), (2, Decimal("0.70"))],
                               "listing_id long, asking_price decimal(10,2)")
    got = {r.listing_id: r for r in pricing.settle_fees(df).collect()}
    assert (got[1].display_fee, got[1].display_payout) == (26, 485)
    assert got[2].ledger_fee == Decimal("0.04")

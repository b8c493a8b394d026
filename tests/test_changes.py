"""Jobs that apply logged requests, against SQL statements of their rules."""

from pathlib import Path

import pytest
from conftest import assert_same_rows, sf_dir

import faregrid
from faregrid.plans import changes

OPERATORS = Path(faregrid.__file__).parent / "operators"

NAMES = [
    "mark_boarded", "leave_waitlist", "release_holds", "expire_holds", "record_promo_usage",
    "match_accounts", "retire_schedules", "cancel_bookings", "join_waitlist", "list_tickets",
    "buy_listings", "offer_swaps", "cancel_listings", "add_reviews", "add_promos",
    "update_users",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_change_matches_sql(spark, name, sf):
    location = sf_dir(sf) if sf != "odd" else str(Path(sf_dir("0.01")).parent / "odd")
    sql = (OPERATORS / f"{name}.sql").read_text()
    assert_same_rows(getattr(changes, name)(spark, location), location, sql)

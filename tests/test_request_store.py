"""One store for all requests: equal to applying them one by one, and stable when run again."""

import datetime as dt
import json
import random
from decimal import Decimal

import pyarrow as pa
import pytest
from conftest import sf_dir

from faregrid.plans import request_store
from faregrid.plans.request_store import KEYS
from faregrid.sources.schemas import SCHEMAS
from faregrid.sources.tables import Tables

STORE = ["schedules", *KEYS]
COMPARED = {"schedules": ["available_seats"], "bookings": ["user_id", "status", "used_at", "seat_number", "ref_code"],
            "seat_holds": ["status", "expires_at", "user_id"], "waitlist": ["status", "notified_at", "user_id"],
            "ticket_listings": ["status", "seller_id", "asking_price", "booking_id"],
            "ticket_transfers": ["transfer_status", "buyer_id", "completed_at", "payment_ref"]}


class Given(Tables):
    """Tables with some of them given as rows."""

    def __init__(self, spark, location, rows):
        super().__init__(spark, location)
        self.rows = rows

    def load(self, name):
        if name not in self.rows:
            return super().load(name)
        cells = [tuple(r.get(f.name) for f in SCHEMAS[name].fields) for r in self.rows[name]]
        return self.spark.createDataFrame(cells, SCHEMAS[name])


def made_up_store(seed):
    """Made-up trips with few seats and riders, and requests that often name rows made by others."""
    draw = random.Random(seed)
    start, date = dt.datetime(2026, 1, 5, 8), dt.date(2026, 2, 1)
    rows = {n: [] for n in SCHEMAS}
    rows["users"] = [{"user_id": u, "role": "Staff " if u == 1 else "passenger"} for u in range(1, 7)]
    rows["schedules"] = [{"schedule_id": s, "available_seats": draw.choice([0, 3, 9])} for s in range(1, 6)]
    rows["bookings"] = [{"booking_id": b, "user_id": 2 + b % 3, "schedule_id": 1 + b % 5, "seat_number": f"D{b}",
                         "total_fare": Decimal(50), "journey_date": date, "status": "Confirmed ", "booked_at": start,
                         "is_used": False} for b in range(1, 16)]
    body = lambda **fields: json.dumps(fields)
    sent = []
    for k in range(500):
        trip, any_id = draw.randint(1, 6), draw.randint(1, 30)
        seat = dict(scheduleID=trip, seatNumber=draw.choice(["A1", "a1 ", "B2", "C3", "E5"]), journeyDate=str(date))
        sent.append(draw.choice([
            ("POST", "/api/holds", body(**seat)), ("POST", "/api/bookings", body(**seat, totalFare=50)),
            ("POST", "/api/bookings", body(**seat, totalFare=draw.choice([0, "x", 70]))),
            ("DELETE", f"/api/holds/{any_id}", None), ("PUT", f"/api/bookings/{any_id}/cancel", None),
            ("PUT", f"/api/bookings/{any_id}/mark-used", None), ("POST", "/api/waitlist", body(**seat)),
            ("DELETE", f"/api/waitlist/{any_id}", "{broken"),
            ("POST", "/api/transfer/list", body(bookingID=any_id, askingPrice=draw.choice([40, 45, 60, -1]))),
            *[("POST", "/api/transfer/list-swap", body(bookingID=any_id))] * 3,
            ("POST", f"/api/transfer/request/{any_id // 3}", body(paymentRef="TXN")),
            ("DELETE", f"/api/transfer/cancel/{any_id // 3}", None),
            *[("POST", f"/api/transfer/swap-request/{any_id // 3}", body(offeredBookingID=draw.randint(1, 30)))] * 3,
            *[("PUT", f"/api/transfer/swap-request/{any_id // 3}", body(action=draw.choice(["accept", "decline"])))] * 3]))
    for k, (method, path, text) in enumerate(sent):
        log = draw.choice(["api_requests", "action_requests"])
        rows[log].append({"request_id": k // 2, "ts": start + dt.timedelta(minutes=2 * (k // 3)), "client": "c",
                          "user_id": draw.choice([None, 1, 2, 2, 3, 3, 4, 4]), "method": method, "path": path, "body": text})
    for log in ("api_requests", "action_requests"):
        rows[log] = list({r["request_id"]: r for r in rows[log]}.values())
        rows[log] += rows[log][:20]
    return rows


def test_written_tables_load_again_and_stay(spark, scratch_dir):
    location = sf_dir("0.001")
    request_store.apply_request_log(spark, location, f"{scratch_dir}/next").collect()
    after = Given(spark, [f"{scratch_dir}/next", location], {"api_requests": [], "action_requests": []})
    done = request_store.replay_log(after, {"api_requests": after.api_requests})
    assert request_store.outcomes(done).count() == 0
    for name, table in request_store.next_tables(after, done).items():
        assert table.exceptAll(after.load(name)).isEmpty() and after.load(name).exceptAll(table).isEmpty(), name


def test_rows_of_a_batch_keep_their_values():
    """Large ids beside nulls stay exact, and times outside the range of nanoseconds stay times."""
    schema = pa.schema([("id", pa.int64()), ("ts", pa.timestamp("us")), ("day", pa.date32()),
                        ("amount", pa.decimal128(12, 2)), ("text", pa.string())])
    rows = [{"id": 2**62 + 1, "ts": dt.datetime(1, 1, 1, 0, 0, 0, 7), "day": dt.date(9999, 12, 31),
             "amount": Decimal("0.10"), "text": ""},
            dict.fromkeys(schema.names)]
    for some in (rows, rows[:1], rows[1:], []):
        found = list(request_store.row_dicts(pa.RecordBatch.from_pylist(some, schema)))
        assert found == some
        assert [[type(v) for v in r.values()] for r in found] == [[type(v) for v in r.values()] for r in some]

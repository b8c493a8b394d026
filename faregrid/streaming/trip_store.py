"""One trip's rows, changed by one request after the other.

A trip's seats, holds, queues, listings and swap offers depend on each other, so its
requests are applied in order. What a request changes on another trip leaves as a
letter; :mod:`faregrid.plans.request_store` delivers letters and replays until none changes.

Rows and requests come as dictionaries of the columns in ``COLUMNS``; what the
columns mean for a kind of row is said where the row is read.
"""

from __future__ import annotations

import heapq
import re
from datetime import timedelta
from itertools import count

HOLD_MINUTES = 15
ALERTS_PER_LISTING = 5
#: An offer is judged in two places: where the offered booking is, and where the listing is.
GIVE, TAKE = 0, 1
COLUMNS = ("home bigint, ts timestamp_ntz, log string, request_id bigint, part int, kind string,"
           " id bigint, user_id bigint, other bigint, seat string, day date, amount decimal(12,2),"
           " text string, at timestamp_ntz")
NAMES = [c.split()[0] for c in COLUMNS.split(", ")]


def offered_booking(ref: str | None) -> int | None:
    found = re.match(r"SWAP:([0-9]{1,18})", ref or "")
    return int(found[1]) if found else None


class TripStore:
    """The rows of one trip; ``apply`` takes its requests and letters in order."""

    def __init__(self, home: int):
        self.home, self.out, self.changed = home, [], {}
        self.free = None
        self.tables = {t: {} for t in ("bookings", "seat_holds", "waitlist", "ticket_listings", "ticket_transfers")}
        self.on_seat, self.holds_on, self.queues, self.waiting = {}, {}, {}, {}
        self.listings_of, self.offers_on = {}, {}
        self.failed, self.named, self.order = {}, {}, count()

    def load(self, e: dict) -> None:
        """Take in a stored row; its ``kind`` is the table."""
        if e["kind"] == "schedules":
            self.free = e["other"]
        else:
            self._add(e["kind"], e["id"], dict(e, status=(e["text"] or "").rstrip(" ").lower()))

    def _add(self, table: str, key, row: dict) -> dict:
        row["key"], row["table"] = key, table
        self.tables[table][key] = row
        if table == "bookings":
            self.on_seat.setdefault(row["seat"], []).append(row)
        elif table == "seat_holds":
            self.holds_on.setdefault((row["seat"], row["day"]), []).append(row)
        elif table == "waitlist":
            if row["status"] == "waiting":
                heapq.heappush(self.queues.setdefault(row["day"], []), (row["at"], next(self.order), row))
                self._count_waiting(row, 1)
        elif table == "ticket_listings":
            self.listings_of.setdefault(row["other"], []).append(row)
        else:
            self.offers_on.setdefault(row["other"], []).append(row)
        return row

    def _count_waiting(self, row: dict, n: int) -> None:
        rider = (row["user_id"], row["day"])
        self.waiting[rider] = self.waiting.get(rider, 0) + n

    def _new(self, table: str, e: dict, **values) -> dict:
        """A row that request ``e`` creates; later requests know its id from a letter."""
        made = (e["log"], e["request_id"])
        row = dict(e, id=self.named.get(made), created=True, **values)
        return self._change(self._add(table, row["id"] if row["id"] is not None else made, row))

    def _change(self, row: dict, **values) -> dict:
        if row["table"] == "waitlist" and row["status"] == "waiting" and values.get("status", "waiting") != "waiting":
            self._count_waiting(row, -1)
        row.update(values)
        self.changed[row["table"], row["key"]] = row
        return row

    def _emit(self, e: dict, kind: str, **values) -> None:
        self.out.append({**dict.fromkeys(NAMES), "home": self.home, "ts": e["ts"], "log": e["log"],
                         "request_id": e["request_id"], "part": e["part"], "kind": kind, **values})

    def _tell(self, e: dict, user: int | None, about: str, **values) -> None:
        """A notification for a user."""
        if user is not None:
            self._emit(e, "note", user_id=user, text=about, **values)

    def apply(self, e: dict) -> None:
        verdict = getattr(self, "_" + e["kind"])(e)
        if verdict:
            self._emit(e, "outcome", text=verdict, seat=e["kind"])

    def finish(self) -> list[dict]:
        """Everything this trip has to say: outcomes, letters, notifications and changed rows."""
        for (table, _), row in self.changed.items():
            made = row.get("created", False)
            self._emit(row, f"{'new' if made else 'row'} {table}", id=row["id"], user_id=row["user_id"],
                       other=row["other"], amount=row["amount"], text=row["status"],
                       at=row.get("done") if table in ("bookings", "waitlist") else row["at"])
        if self.free is not None:
            self._emit(dict.fromkeys(NAMES), "row schedules", id=self.home, other=self.free)
        return self.out

    # Letters.

    def _born(self, e: dict) -> None:
        """The id of the row that this request creates."""
        self.named[e["log"], e["request_id"]] = e["id"]

    def _refused(self, e: dict) -> None:
        """The other place refuses an offer."""
        self.failed[e["log"], e["request_id"], e["other"]] = e["text"]

    def _hand(self, e: dict) -> None:
        """A swap elsewhere gives a booking of this trip a new owner, or unlocks it."""
        booking = self.tables["bookings"].get(e["id"])
        if booking and e["user_id"] is not None:
            self._change(booking, user_id=e["user_id"], status="confirmed")
        elif booking and booking["status"] == "listed":
            self._change(booking, status="confirmed")

    # Requests. A request whose text is "invalid" lacks a field.

    def _hold(self, e: dict) -> str:
        if e["text"] == "invalid":
            return "invalid"
        if any(b["status"] != "cancelled" and b["at"] <= e["ts"] for b in self.on_seat.get(e["seat"], ())):
            return "booked"
        live = [h for h in self.holds_on.get((e["seat"], e["day"]), ())
                if h["status"] == "active" and h["at"] is not None and h["at"] >= e["ts"]]
        if any(h["user_id"] != e["user_id"] for h in live):
            return "rejected"
        until = e["ts"] + timedelta(minutes=HOLD_MINUTES)
        if live:
            self._change(live[0], at=until)
            return "extended"
        self._new("seat_holds", e, status="active", at=until)
        return "created"

    def _release(self, e: dict) -> str:
        hold = self.tables["seat_holds"].get(e["id"])
        if not hold or e["user_id"] is None or hold["user_id"] != e["user_id"]:
            return "not_found"
        self._change(hold, status="released")
        return "released"

    def _book(self, e: dict) -> str:
        if e["text"] == "invalid":
            return "invalid"
        if self.free is None:
            return "not_found"
        holds = self.holds_on.get((e["seat"], e["day"]), ())
        if any(h["status"] == "active" and h["at"] is not None and h["at"] >= e["ts"]
               and h["user_id"] != e["user_id"] for h in holds):
            return "held"
        if self.free <= 0:
            return "sold_out"
        if any(b["status"] != "cancelled" for b in self.on_seat.get(e["seat"], ())):
            return "taken"
        self.free -= 1
        self._new("bookings", e, status="confirmed", at=e["ts"])
        for hold in holds:
            if hold["user_id"] == e["user_id"]:
                self._change(hold, status="released")
        self._tell(e, e["user_id"], "booking_confirmed", seat=e["seat"])
        return "booked"

    def _next_waiting(self, day):
        queue = self.queues.get(day, [])
        while queue:
            row = heapq.heappop(queue)[2]
            if row["status"] == "waiting":
                return row

    def _cancel(self, e: dict) -> str:
        """``other`` is 1 if the user is staff."""
        booking = self.tables["bookings"].get(e["id"])
        if not booking or e["user_id"] is None or not (e["other"] or booking["user_id"] == e["user_id"]):
            return "not_found"
        if booking["status"] != "confirmed":
            return "not_confirmed"
        self._change(booking, status="cancelled")
        if self.free is not None:
            self.free += 1
        self._tell(e, booking["user_id"], "booking_cancelled", id=e["id"])
        promoted = self._next_waiting(booking["day"])
        if promoted:
            self._change(promoted, status="notified", done=e["ts"])
            self._tell(e, promoted["user_id"], "waitlist_notified", id=self.home, day=booking["day"])
        return "cancelled"

    def _mark(self, e: dict) -> str:
        booking = self.tables["bookings"].get(e["id"])
        if not booking or not e["other"]:
            return "ignored"
        self._change(booking, done=e["ts"])
        return "boarded"

    def _join(self, e: dict) -> str:
        if e["text"] == "invalid":
            return "invalid"
        if self.waiting.get((e["user_id"], e["day"])):
            return "already_waiting"
        self._new("waitlist", e, status="waiting", at=e["ts"])
        return "joined"

    def _leave(self, e: dict) -> str:
        entry = self.tables["waitlist"].get(e["id"])
        if not entry or e["user_id"] is None or entry["user_id"] != e["user_id"]:
            return "not_found"
        self._change(entry, status="cancelled")
        return "cancelled"

    def _list(self, e: dict) -> str:
        """``seat`` is the type of listing and ``amount`` its price, null if it is too large to store."""
        booking = self.tables["bookings"].get(e["id"])
        if e["text"] == "invalid":
            return "invalid"
        if not booking or booking["user_id"] != e["user_id"]:
            return "not_found"
        if booking["status"] != "confirmed":
            return "not_confirmed"
        if booking["day"] < e["ts"].date():
            return "departed"
        if e["amount"] is None or (e["seat"] == "sell" and e["amount"] > booking["amount"]):
            return "price_too_high"
        if any(l["status"] not in ("cancelled", "transferred") for l in self.listings_of.get(e["id"], ())):
            return "already_listed"
        self._new("ticket_listings", e, status="open", other=e["id"])
        self._change(booking, status="listed")
        self._tell(e, e["user_id"], "transfer_listed", id=e["id"], amount=e["amount"])
        for _ in range(ALERTS_PER_LISTING):
            waiting = self._next_waiting(booking["day"])
            if waiting:
                self._change(waiting, status="marketplace_notified", done=e["ts"])
        return "listed"

    def _buy(self, e: dict) -> str:
        listing = self.tables["ticket_listings"].get(e["id"])
        if e["text"] == "invalid":
            return "invalid"
        if not listing:
            return "not_found"
        if listing["status"] != "open":
            return "not_open"
        if listing["user_id"] == e["user_id"]:
            return "own_listing"
        if any(t["user_id"] == e["user_id"] and t["status"] in ("pending", "completed")
               for t in self.offers_on.get(e["id"], ())):
            return "duplicate"
        self._new("ticket_transfers", e, status="completed", other=e["id"], amount=listing["amount"], at=e["ts"])
        self._change(listing, status="transferred")
        booking = self.tables["bookings"].get(listing["other"])
        if booking:
            self._change(booking, user_id=e["user_id"], status="confirmed")
        for user in (e["user_id"], listing["user_id"]):
            self._tell(e, user, "transfer_completed", id=e["id"], amount=listing["amount"])
        return "bought"

    def _close(self, e: dict) -> str:
        listing = self.tables["ticket_listings"].get(e["id"])
        if not listing or e["user_id"] is None or listing["user_id"] != e["user_id"]:
            return "not_found"
        if listing["status"] != "open":
            return "not_open"
        self._change(listing, status="cancelled")
        booking = self.tables["bookings"].get(listing["other"])
        if booking and booking["status"] == "listed":
            self._change(booking, status="confirmed")
        return "cancelled"

    def _offer(self, e: dict) -> str:
        """``id`` is the offered booking where that is, and the listing where that is."""
        own = self._give(e) if e["part"] == GIVE else self._take(e)
        if own != "offered":
            self._emit(e, "refused", other=1 - e["part"], text=own)
        return own

    def _give(self, e: dict) -> str:
        if e["text"] == "invalid":
            return "invalid"
        booking = self.tables["bookings"].get(e["id"])
        if not booking or booking["user_id"] != e["user_id"]:
            return "not_found"
        if booking["status"] != "confirmed":
            return "not_confirmed"
        if (e["log"], e["request_id"], GIVE) not in self.failed:
            self._change(booking, status="listed")
        return "offered"

    def _take(self, e: dict) -> str:
        listing = self.tables["ticket_listings"].get(e["id"])
        if not listing:
            return "listing_not_found"
        if listing["status"] != "open":
            return "not_open"
        if listing["user_id"] == e["user_id"]:
            return "own_listing"
        if (e["log"], e["request_id"], TAKE) not in self.failed:
            self._new("ticket_transfers", e, status="pending", other=e["id"], at=None)
        return "offered"

    def _resolve(self, e: dict) -> str:
        """``text`` is accept, decline or invalid; a stored offer's ``seat`` is its reference."""
        offer = self.tables["ticket_transfers"].get(e["id"])
        listing = offer and self.tables["ticket_listings"].get(offer["other"])
        if e["text"] == "invalid":
            return "invalid"
        if not listing or not (offer["seat"] or "").startswith("SWAP:") or listing["user_id"] != e["user_id"]:
            return "not_found"
        if offer["status"] != "pending":
            return "not_pending"
        offered = offered_booking(offer["seat"])
        if e["text"] == "decline":
            self._change(offer, status="cancelled")
            self._emit(e, "hand", id=offered)
            return "declined"
        if listing["status"] != "open":
            return "not_open"
        if offered is None:
            return "invalid"
        self._change(offer, status="completed", at=e["ts"])
        self._change(listing, status="transferred")
        booking = self.tables["bookings"].get(listing["other"])
        if booking:
            self._change(booking, user_id=offer["user_id"], status="confirmed")
        self._emit(e, "hand", id=offered, user_id=e["user_id"])
        for rival in self.offers_on[offer["other"]]:
            if rival["status"] == "pending":
                self._change(rival, status="cancelled")
                self._emit(e, "hand", id=offered_booking(rival["seat"]))
        for user in (offer["user_id"], e["user_id"]):
            self._tell(e, user, "transfer_completed", id=offer["other"])
        return "accepted"

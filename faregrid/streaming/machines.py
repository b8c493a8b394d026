"""Per-key state machines replayed over events in time order.

Each machine is a small pure-Python transition function: ``step(state,
event) -> (state, output)``. The same function drives the batch replay
(sorted groups) and the streaming replay (state kept by Spark between
micro-batches), so both forms give the same outcomes.

Times are ``datetime`` values without zone.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

#: What ``matters_until`` returns for a state that is worth nothing; None is for one worth keeping.
NEVER = datetime.min
EPOCH = datetime(1970, 1, 1)

LOCK_FAILURES = 5
LOCK_MINUTES = 15
CODE_TTL_MINUTES = 5
CODE_MAX_CHECKS = 5
HOLD_MINUTES = 15


class LoginLockout:
    """Per email: the fifth failure locks for 15 minutes.

    While locked, attempts are blocked and not counted. At or after the lock
    end the count and lock reset first. A success clears the count; time
    alone never does.
    """

    output_fields = ["request_id", "email_key", "outcome", "attempts_left", "minutes_remaining"]
    state_fields = "failures int, locked_until timestamp_ntz"

    @staticmethod
    def initial():
        return {"failures": 0, "locked_until": None}

    @staticmethod
    def step(state, e):
        ts = e["ts"]
        out = {"request_id": e["request_id"], "email_key": e["key"], "outcome": None,
               "attempts_left": None, "minutes_remaining": None}
        until = state["locked_until"]
        if until is not None and ts < until:
            out["outcome"] = "blocked"
            out["minutes_remaining"] = math.ceil((until - ts).total_seconds() / 60)
            return state, out
        if until is not None:
            state = {"failures": 0, "locked_until": None}
        if e["success"]:
            out["outcome"] = "success"
            return {"failures": 0, "locked_until": None}, out
        failures = state["failures"] + 1
        if failures < LOCK_FAILURES:
            out["outcome"] = "failed"
            out["attempts_left"] = LOCK_FAILURES - failures
            return {"failures": failures, "locked_until": None}, out
        out["outcome"] = "locked"
        out["attempts_left"] = 0
        out["minutes_remaining"] = LOCK_MINUTES
        return {"failures": failures, "locked_until": ts + timedelta(minutes=LOCK_MINUTES)}, out

    @staticmethod
    def matters_until(state):
        """A lock that has ended leaves nothing to keep, nor does an email without failures."""
        return state["locked_until"] or (NEVER if state["failures"] == 0 else None)


class CodeVerification:
    """Per contact: one-time codes issued, checked and used.

    A new code replaces the old. A check finds no code, an expired code
    (older than five minutes; deleted), a sixth check (deleted even if
    right), a mismatch, or the right code (marked verified). A use consumes
    a verified code and otherwise changes nothing.
    """

    output_fields = ["request_id", "contact_key", "action", "outcome"]
    state_fields = "code string, issued_at timestamp_ntz, checks int, verified boolean"

    @staticmethod
    def initial():
        return {"code": None, "issued_at": None, "checks": 0, "verified": False}

    @staticmethod
    def step(state, e):
        out = {"request_id": e["request_id"], "contact_key": e["key"], "action": e["action"],
               "outcome": None}
        empty = CodeVerification.initial()
        action, ts = e["action"], e["ts"]
        if action == "issue":
            out["outcome"] = "issued"
            return {"code": e["code"], "issued_at": ts, "checks": 0, "verified": False}, out
        if action == "check":
            if state["code"] is None:
                out["outcome"] = "none"
                return state, out
            if ts - state["issued_at"] > timedelta(minutes=CODE_TTL_MINUTES):
                out["outcome"] = "expired"
                return empty, out
            checks = state["checks"] + 1
            if checks > CODE_MAX_CHECKS:
                out["outcome"] = "too_many"
                return empty, out
            if e["code"] != state["code"]:
                out["outcome"] = "mismatch"
                return dict(state, checks=checks), out
            out["outcome"] = "verified"
            return dict(state, checks=checks, verified=True), out
        if state["code"] is not None and state["verified"]:
            out["outcome"] = "consumed"
            return empty, out
        out["outcome"] = "not_verified"
        return state, out

    @staticmethod
    def matters_until(state):
        """A contact without a stored code has nothing to keep."""
        return NEVER if state["code"] is None else None


class HoldLifecycle:
    """Per seat (trip, seat, date): hold requests in time order.

    A seat with a live booking made at or before the request is ``booked``.
    Otherwise another rider's unexpired hold rejects, the rider's own hold is
    extended, or a new hold is created; holds last 15 minutes and are still
    valid at their exact expiry.
    """

    output_fields = ["request_id", "user_id", "schedule_id", "seat_number", "journey_date",
                     "outcome", "expires_at"]
    state_fields = "holder long, expires_at timestamp_ntz"

    @staticmethod
    def initial():
        return {"holder": None, "expires_at": None}

    @staticmethod
    def step(state, e):
        ts, user = e["ts"], e["user_id"]
        out = {k: e[k] for k in ("request_id", "user_id", "schedule_id", "seat_number",
                                 "journey_date")}
        out["expires_at"] = None
        booked_from = e["booked_from"]
        if booked_from is not None and booked_from <= ts:
            out["outcome"] = "booked"
            return state, out
        live = state["expires_at"] is not None and state["expires_at"] >= ts
        if live and state["holder"] != user:
            out["outcome"] = "rejected"
            return state, out
        out["outcome"] = "extended" if live else "created"
        out["expires_at"] = ts + timedelta(minutes=HOLD_MINUTES)
        return {"holder": user, "expires_at": out["expires_at"]}, out

    @staticmethod
    def matters_until(state):
        """After a seat's hold has ended there can only be new holds."""
        return state["expires_at"] or NEVER


class SeatHolds:
    """Per seat (trip, seat, date): all its holds, the stored ones first.

    The first hold that hasn't lapsed decides: another rider's rejects a request, the
    rider's own is extended. Without one, a booking made by then blocks the
    seat, else a new hold follows the others. ``hold`` tells which one a request made or
    extended: a stored hold's id, or the negative id of the request that made it.
    """

    output_fields = ["request_id", "outcome", "expires_at", "hold"]
    state_fields = "holds array<bigint>, riders array<bigint>, ends array<bigint>"

    @staticmethod
    def initial():
        return {"holds": [], "riders": [], "ends": []}

    @staticmethod
    def step(state, e):
        out = {"request_id": e["request_id"], "outcome": None, "expires_at": None, "hold": None}
        now = (e["ts"] - EPOCH) // timedelta(microseconds=1)
        live = [i for i, end in enumerate(state["ends"]) if end >= now]
        if live and state["riders"][live[0]] != e["user_id"]:
            return state, out | {"outcome": "rejected"}
        if not live and e["booked_from"] is not None and e["booked_from"] <= e["ts"]:
            return state, out | {"outcome": "booked"}
        # What has lapsed stays so, as requests come in time order.
        kept = {name: [values[i] for i in live] for name, values in state.items()}
        until = e["ts"] + timedelta(minutes=HOLD_MINUTES)
        end = now + HOLD_MINUTES * 60_000_000
        if live:
            kept["ends"][0] = end
            return kept, out | {"outcome": "extended", "expires_at": until, "hold": kept["holds"][0]}
        return ({"holds": [-e["request_id"]], "riders": [e["user_id"]], "ends": [end]},
                out | {"outcome": "created", "expires_at": until, "hold": -e["request_id"]})

    @staticmethod
    def matters_until(state):
        return EPOCH + timedelta(microseconds=max(state["ends"])) if state["ends"] else NEVER

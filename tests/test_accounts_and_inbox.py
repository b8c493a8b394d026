"""Table-backed codes, registrations, notification fan-out and inbox actions."""

import datetime as dt
import json
import re

import duckdb
from conftest import sf_dir
from pyspark.sql import functions as F

from faregrid.operators import notifications, reports
from faregrid.plans import changes

ISSUE = {"/api/auth/send-register-otp", "/api/auth/send-otp"}


def expected_codes(location):
    """Plain replay of the table-backed code rules."""
    rows = duckdb.sql(f"SELECT DISTINCT request_id, ts, path, body FROM "
                      f"read_parquet('{location}/api_requests.parquet') WHERE method = 'POST' "
                      f"AND path IN ('/api/auth/send-register-otp', '/api/auth/send-otp', "
                      f"'/api/auth/verify-otp') ORDER BY ts, request_id").fetchall()
    latest, used, out = {}, set(), {}

    def field(body, name):
        try:
            v = json.loads(body).get(name) if body else None
        except ValueError:
            return None
        return None if v is None or (isinstance(v, str) and not v.strip()) else str(v)

    for request_id, ts, path, body in rows:
        contact = field(body, "email") or field(body, "phone")
        if contact is None:
            continue
        key = re.sub(r"\s+", "", contact.lower())
        if not key:
            continue
        if path in ISSUE:
            latest[key] = (request_id, field(body, "code"), ts)
            continue
        entered = field(body, "otp")
        if key not in latest:
            out[request_id] = "none"
            continue
        issue_id, code, at = latest[key]
        if entered is None or entered != code:
            out[request_id] = "mismatch"
        elif ts >= at + dt.timedelta(minutes=5):
            out[request_id] = "expired"
        elif issue_id in used:
            out[request_id] = "used"
        else:
            used.add(issue_id)
            out[request_id] = "verified"
    return out


def test_single_use_codes_match_plain_replay(spark):
    location = sf_dir("0.01")
    got = {r.request_id: r.outcome for r in changes.single_use_codes(spark, location).collect()}
    assert got == expected_codes(location)


def test_new_accounts_on_made_up_requests(spark):
    from faregrid.operators import accounts
    from faregrid.sources.schemas import SCHEMAS

    # Made-up people; user 1 is an admin, user 2 is not.
    name = {"firstName": "Ada", "lastName": "Test"}
    asked = [(None, accounts.REGISTER_PATH, name | {"email": "A@x.test "}),
             (None, accounts.REGISTER_PATH, name | {"email": "a@x.test"}),
             (None, accounts.REGISTER_PATH, {"email": "b@x.test"}),
             (None, accounts.REGISTER_PATH, name), (None, accounts.REGISTER_PATH, name | {"phone": "1"}),
             (2, accounts.STAFF_PATH, name), (1, accounts.STAFF_PATH, name | {"phone": "1"}),
             (1, accounts.STAFF_PATH, name | {"email": "c@x.test", "role": "Staff"}),
             (1, accounts.STAFF_PATH, name | {"email": "d@x.test", "role": "staff"})]
    log = spark.createDataFrame(
        [(i, dt.datetime(2026, 1, 1), "c", user, "POST", path, None, json.dumps(body))
         for i, (user, path, body) in enumerate(asked)], SCHEMAS["action_requests"])
    users = spark.createDataFrame([(1, "Admin "), (2, "staff")], "user_id long, role string").withColumn(
        "email", F.lit(None).cast("string"))
    out = accounts.onboard_users(accounts.registrations(("action_requests", log)), users)
    got = [(r.outcome, r.user_id, r.role) for r in out.orderBy("request_id").collect()]
    no = lambda reason: (reason, None, None)
    assert got == [("created", 3, "passenger"), no("email_taken"), no("no_name"), no("no_contact"),
                   ("created", 4, "passenger"), no("forbidden"), no("no_contact"), no("bad_role"),
                   ("created", 5, "staff")]


def test_new_accounts_are_written_to_users(spark, scratch_dir):
    from faregrid.plans import snapshots

    location = sf_dir("0.001")
    paths = snapshots.apply_registrations(spark, location, scratch_dir + "/users")
    made = spark.read.parquet(paths["outcomes"]).filter("outcome = 'created'")
    users = spark.read.parquet(paths["users"])
    assert made.count() > 0 and made.join(users, ["user_id", "role"]).count() == made.count()


def test_notifications_follow_outcomes(spark):
    location = sf_dir("0.01")
    notes = changes.build_notifications(spark, location)
    ids = notes.select("notification_id")
    assert ids.count() == ids.distinct().count()
    bought = changes.buy_listings(spark, location).filter(F.col("outcome") == "bought").count()
    cancelled = changes.cancel_bookings(spark, location).filter(
        F.col("outcome") == "cancelled").count()
    counts = {r.type: r["count"] for r in notes.groupBy("type").count().collect()}
    assert counts.get("booking_cancelled", 0) == cancelled
    assert counts.get("transfer_completed", 0) >= 2 * bought
    assert notes.filter(F.col("meta").isNull()).count() == 0


def test_inbox_actions_on_made_up_requests(spark):
    # Made-up inbox actions for two invented users.
    t0 = dt.datetime(2026, 2, 1, 12, 0)
    inbox = spark.createDataFrame(
        [(1, 10, "booking_confirmed", t0, False, "{}"),
         (2, 10, "booking_confirmed", t0 + dt.timedelta(hours=2), False, "{}"),
         (3, 20, "booking_confirmed", t0, False, "{}"),
         (4, 20, "booking_confirmed", t0, False, "{}")],
        "notification_id long, user_id long, type string, created_at timestamp_ntz, "
        "is_read boolean, meta string")
    actions = spark.createDataFrame(
        [(1, t0 + dt.timedelta(hours=1), 10, "read_all", None),
         (2, t0 + dt.timedelta(hours=1), 20, "read_one", 1),
         (3, t0 + dt.timedelta(hours=1), 20, "clear", None)],
        "request_id long, ts timestamp_ntz, user_id long, action string, notification_id long")
    got = {r.notification_id: r.is_read
           for r in notifications.maintain_inbox(inbox, actions).collect()}
    assert got == {1: True, 2: False}


def test_stand_in_notifications_parse_their_meta(spark):
    notes = reports.booking_notifications(
        spark.read.parquet(f"{sf_dir('0.001')}/bookings.parquet"))
    inbox = reports.notification_inbox(notes)
    assert inbox.filter("meta_booking_id != notification_id").count() == 0

"""Exchanges, inboxes and catalog changes from the log of actions, against plain replays."""

import json

import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from faregrid.operators import catalog_changes
from faregrid.plans import changes
from faregrid.sources.tables import Tables


def logged(t):
    rows = {r.request_id: r for r in t.action_requests.collect()}
    return sorted(rows.values(), key=lambda r: (r.ts, r.request_id))


def same(text, value):
    return text is not None and text.rstrip(" ").lower() == value


def whole(value):
    return int(value) if value is not None and str(value).strip().isdigit() else None


def test_exchange_report_lists_each_party(spark):
    rows = changes.exchange_report(spark, sf_dir("0.01"))
    overall = rows.filter("party_id IS NULL").count()
    assert overall >= 150 and rows.count() == overall + rows.filter("party_id IS NOT NULL").count()
    assert rows.filter("party_id NOT IN (requester_id, receiver_id)").count() == 0


def test_inbox_actions_change_the_stored_notifications(spark):
    t = Tables(spark, sf_dir("0.01"))
    notes = {n.notification_id: n.asDict() for n in t.notifications.collect()}
    for r in logged(t):
        mine = [n for n in notes.values() if n["user_id"] == r.user_id]
        if r.path == "/api/notifications/read-all":
            [n.update(is_read=True) for n in mine if n["created_at"] <= r.ts]
        elif r.path == "/api/notifications/clear":
            [notes.pop(n["notification_id"]) for n in mine if n["created_at"] <= r.ts]
        elif r.path.startswith("/api/notifications/"):
            [n.update(is_read=True) for n in mine if n["notification_id"] == int(r.path.split("/")[3])]
    got = {n.notification_id: n.is_read for n in changes.maintain_inbox(spark, sf_dir("0.01")).collect()}
    assert got == {k: n["is_read"] for k, n in notes.items()}
    assert len(got) < t.notifications.count()


@pytest.mark.parametrize("table", ["schedules", "routes", "vehicles"])
def test_catalog_changes_follow_the_log(spark, table):
    t = Tables(spark, sf_dir("0.01"))
    requests = catalog_changes.catalog_requests(t.action_requests, t.users, table)
    out, after = getattr(catalog_changes, f"upsert_{table}")(requests, t.load(table))
    key = after.columns[0]
    counts = {r.outcome: r["count"] for r in out.groupBy("outcome").count().collect()}
    assert counts["inserted"] > 0 and counts["updated"] > 0 and counts["forbidden"] > 0
    assert after.count() == t.load(table).count() + counts["inserted"]
    assert after.select(key).distinct().count() == after.count()
    wanted = [r for r in logged(t) if r.path.startswith(f"/api/{table}") and (table, r.method) != ("schedules", "DELETE")]
    assert out.count() == len(wanted)
    if table != "schedules":
        # The last change of each row decides whether it is active.
        last = out.join(requests.select("request_id", "ts"), "request_id").filter(
            "outcome IN ('updated', 'deactivated')").groupBy(key).agg(F.max_by("outcome", "ts").alias("o"))
        assert after.join(last.filter("o = 'deactivated'"), key).filter("is_active").count() == 0


def test_verified_codes_can_be_required(spark):
    plain = {(r.log, r.request_id): r.outcome for r in changes.onboard_users(spark, sf_dir("0.01")).collect()}
    strict = {(r.log, r.request_id): r.outcome
              for r in changes.onboard_users(spark, sf_dir("0.01"), require_code=True).collect()}
    assert set(plain) == set(strict) and "not_verified" in strict.values()
    assert "not_verified" not in plain.values()
    made = [k for k, o in strict.items() if o == "created"]
    assert made and len(made) < sum(o == "created" for o in plain.values())

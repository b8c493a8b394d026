"""Properties of jobs without a SQL statement: idempotence, invariants,
approximation bounds, and the skew-safe numbering."""

import json
import os
from pathlib import Path

import duckdb
from conftest import sf_dir
from pyspark.sql import Window
from pyspark.sql import functions as F

from faregrid.operators import bookings as booking_ops
from faregrid.operators import resale, timetable
from faregrid.plans import changes, ingest, reads
from faregrid.plans.defaults import DEFAULT_AS_OF
from faregrid.plans.sequencing import running_count
from faregrid.sources.tables import Tables


def test_running_count_matches_window_with_a_hot_group(spark):
    df = spark.range(0, 50_000).select(
        F.when(F.col("id") < 30_000, F.lit(0)).otherwise(F.col("id") % 7).alias("g"),
        "id", ((F.col("id") * 13) % 5 == 0).alias("f"))
    got = running_count(df, ["id"], ["g"], F.col("f"), "rc")
    w = Window.partitionBy("g").orderBy("id")
    check = got.withColumn("want", F.sum(F.when(F.col("f"), 1).otherwise(0)).over(w))
    assert check.filter("rc != want").count() == 0
    assert check.count() == 50_000


def test_timetable_second_run_adds_nothing(spark):
    t = Tables(spark, sf_dir("0.01"))
    new = timetable.generate_timetable(t.routes, t.vehicles, t.schedules, DEFAULT_AS_OF)
    assert new.count() > 0
    extended = timetable.append_timetable(t.schedules, new)
    ids = extended.select("schedule_id")
    assert ids.distinct().count() == ids.count() == t.schedules.count() + new.count()
    again = timetable.generate_timetable(t.routes, t.vehicles, extended, DEFAULT_AS_OF)
    assert again.count() == 0
    summary = timetable.generation_summary(t.routes, t.vehicles, extended, DEFAULT_AS_OF).first()
    assert summary.created == 0 and summary.skipped > 0


def test_ingest_rerun_writes_nothing_twice(spark, scratch_dir):
    location = str(Path(sf_dir("0.01")).parent / "odd")
    out = os.path.join(scratch_dir, "clean")
    first = {r.table_name: r for r in ingest.ingest_tables(spark, location, out).collect()}
    second = {r.table_name: r for r in ingest.ingest_tables(spark, location, out).collect()}
    assert first == second
    for name, row in first.items():
        assert row.rows_written == row.rows_read - row.duplicates_dropped - row.rows_quarantined
        assert ingest.ingested_table(spark, out, name).count() == row.rows_written
    log = first["api_requests"]
    raw = duckdb.sql(f"SELECT count(*), count(DISTINCT request_id) FROM "
                     f"read_parquet('{location}/api_requests.parquet')").fetchall()[0]
    assert log.rows_read == raw[0] and log.duplicates_dropped == raw[0] - raw[1]


def test_fare_quantiles_rank_error(spark):
    location = sf_dir("0.01")
    got = {r.route_id: r for r in reads.approx_fare_quantiles(spark, location).collect()}
    fares = duckdb.sql(
        f"SELECT s.route_id, list_sort(list(CAST(b.total_fare AS DOUBLE))) FROM "
        f"read_parquet('{location}/bookings.parquet') b JOIN "
        f"read_parquet('{location}/schedules.parquet') s USING (schedule_id) "
        f"WHERE lower(rtrim(b.status)) <> 'cancelled' GROUP BY 1").fetchall()
    for route, values in fares:
        n = len(values)
        assert got[route].tickets == n
        for q, est in ((0.5, got[route].median_fare), (0.9, got[route].p90_fare)):
            exact_rank = next(i for i, _ in enumerate(values, 1) if i / n >= q)
            ranks = [i for i, v in enumerate(values, 1) if v == est]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_booking_requests_never_double_sell(spark):
    location = sf_dir("0.01")
    t = Tables(spark, location)
    out = booking_ops.book_tickets(booking_ops.booking_requests(t.api_requests), t.schedules,
                                   t.bookings, t.seat_holds)
    booked = out.filter(F.col("outcome") == "booked")
    per_seat = booked.groupBy("schedule_id", F.lower(F.rtrim("seat_number"))).count()
    assert per_seat.filter("count > 1").count() == 0
    live = (t.bookings.filter(F.lower(F.rtrim("status")) != "cancelled")
            .select("schedule_id", F.lower(F.rtrim("seat_number")).alias("s")))
    clash = booked.select("schedule_id", F.lower(F.rtrim("seat_number")).alias("s")).join(
        live, ["schedule_id", "s"])
    assert clash.count() == 0
    per_trip = booked.groupBy("schedule_id").count().join(t.schedules, "schedule_id")
    assert per_trip.filter(F.col("count") > F.greatest("available_seats", F.lit(0))).count() == 0
    assert out.count() == out.select("request_id").distinct().count()


def test_swap_decisions_accept_at_most_one_offer_per_listing(spark):
    out = changes.resolve_swaps(spark, sf_dir("0.01"))
    accepted = out.filter(F.col("outcome") == "accepted")
    assert accepted.groupBy("listing_id").count().filter("count > 1").count() == 0
    assert out.count() == out.select("request_id").distinct().count()
    t = Tables(spark, sf_dir("0.01"))
    changed = resale.swap_changes(resale.resolve_swaps(
        resale.swap_decisions(t.api_requests), t.ticket_transfers, t.ticket_listings,
        t.bookings), t.ticket_transfers)
    assert changed.count() == changed.select("transfer_id").distinct().count()


def test_running_last_matches_window_with_a_hot_group(spark):
    from faregrid.plans.sequencing import running_last

    df = spark.range(0, 40_000).select(
        F.when(F.col("id") < 25_000, F.lit(1)).otherwise(F.col("id") % 5).alias("g"), "id")
    value = F.when(F.col("id") % 97 == 3, F.col("id") * 10)
    got = running_last(df, ["id"], ["g"], value, "last_v")
    w = Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    check = got.withColumn("want", F.last(value, ignorenulls=True).over(w))
    assert check.filter(~F.col("last_v").eqNullSafe(F.col("want"))).count() == 0


def test_purchase_snapshots_move_tickets(spark):
    t = Tables(spark, sf_dir("0.01"))
    out = resale.buy_listings(resale.purchase_requests(t.api_requests), t.ticket_listings,
                              t.ticket_transfers)
    listings, bookings_next, transfers = resale.apply_purchases(
        t.ticket_listings, t.bookings, t.ticket_transfers, out)
    bought = out.filter(F.col("outcome") == "bought")
    moved = bought.join(bookings_next, "booking_id").filter(
        (F.col("user_id") != F.col("buyer_id")) | (F.col("status") != "confirmed"))
    assert moved.count() == 0
    assert transfers.count() == t.ticket_transfers.count() + bought.count()
    assert transfers.select("transfer_id").distinct().count() == transfers.count()
    assert listings.count() == t.ticket_listings.count()


def test_swap_snapshots_keep_every_booking_once(spark):
    t = Tables(spark, sf_dir("0.01"))
    out = resale.resolve_swaps(resale.swap_decisions(t.api_requests), t.ticket_transfers,
                               t.ticket_listings, t.bookings)
    _, bookings_next, transfers = resale.apply_swap_decisions(
        t.ticket_listings, t.bookings, t.ticket_transfers, out)
    assert bookings_next.count() == t.bookings.count()
    assert transfers.count() == t.ticket_transfers.count()


def test_snapshot_jobs_write_consistent_tables(spark, scratch_dir):
    from faregrid.plans import snapshots

    location = sf_dir("0.01")
    paths = snapshots.apply_cancellations(spark, location, os.path.join(scratch_dir, "c"))
    b = spark.read.parquet(paths["bookings"])
    assert b.count() == spark.read.parquet(f"{location}/bookings.parquet").count()
    cancelled = spark.read.parquet(paths["outcomes"]).filter("outcome = 'cancelled'")
    assert b.join(cancelled.select("booking_id"), "booking_id").filter(
        "status != 'cancelled'").count() == 0
    again = snapshots.apply_cancellations(spark, location, os.path.join(scratch_dir, "c"))
    assert spark.read.parquet(again["bookings"]).count() == b.count()
    t_paths = snapshots.apply_timetable(spark, location, os.path.join(scratch_dir, "t"))
    grown = spark.read.parquet(t_paths["schedules"])
    assert grown.select("schedule_id").distinct().count() == grown.count()
    for job in (snapshots.apply_listings, snapshots.apply_purchases,
                snapshots.apply_promo_changes, snapshots.apply_waitlist_joins):
        written = job(spark, location, os.path.join(scratch_dir, job.__name__))
        assert all(spark.read.parquet(p).count() >= 0 for p in written.values())


def test_accepted_swaps_exchange_owners(spark):
    t = Tables(spark, sf_dir("0.01"))
    out = resale.resolve_swaps(resale.swap_decisions(t.api_requests), t.ticket_transfers,
                               t.ticket_listings, t.bookings)
    _, after, _ = resale.apply_swap_decisions(t.ticket_listings, t.bookings,
                                              t.ticket_transfers, out)
    accepted = out.filter("outcome = 'accepted'").collect()
    owners_before = {r.booking_id: r.user_id for r in t.bookings.collect()}
    owners_after = {r.booking_id: r.user_id for r in after.collect()}
    for r in accepted:
        mine, theirs = r.listing_booking_id, r.offered_booking_id
        if mine in owners_before and theirs in owners_before:
            assert owners_after[mine] == r.buyer_id
            assert owners_after[theirs] == r.actor_id
            if (owners_before[mine], owners_before[theirs]) == (r.actor_id, r.buyer_id):
                assert {owners_after[mine], owners_after[theirs]} == {r.actor_id, r.buyer_id}


def test_write_once_leaves_partial_folders_alone(spark, scratch_dir):
    from faregrid.sources.sinks import committed_copy, write_once

    target = os.path.join(scratch_dir, "t")
    os.makedirs(os.path.join(target, "_temporary"))
    left = os.path.join(target, "_temporary", "partial.txt")
    with open(left, "w") as f:
        f.write("left by a stopped run")
    df = spark.range(5)
    written = write_once(spark, df, target)
    assert written != target and os.path.exists(left)
    assert write_once(spark, df, target) == written == committed_copy(spark, target)
    assert spark.read.parquet(written).count() == 5


def test_booking_holds_rule_matches_direct_check(spark):
    t = Tables(spark, sf_dir("0.01"))
    out = booking_ops.book_tickets(booking_ops.booking_requests(t.api_requests), t.schedules,
                                   t.bookings, t.seat_holds).collect()
    holds = [(h.schedule_id, h.seat_number.rstrip(" ").lower(), h.user_id, h.expires_at)
             for h in t.seat_holds.collect() if h.status.rstrip(" ").lower() == "active"]
    by_seat = {}
    for sched, seat, user, end in holds:
        by_seat.setdefault((sched, seat), []).append((user, end))
    for r in out:
        if r.outcome in ("invalid", "not_found"):
            continue
        key = (r.schedule_id, r.seat_number.rstrip(" ").lower())
        held = any(u != r.user_id and end >= r.ts for u, end in by_seat.get(key, []))
        assert (r.outcome == "held") == held, r


def test_segment_occupancy_matches_plain_count(spark):
    from collections import Counter

    location = sf_dir("0.01")
    got = {(r.route_id, r.journey_date, r.leg_order): r.riders
           for r in reads.segment_occupancy(spark, location).collect()}
    con = duckdb.connect()
    stops = {}
    for route, order, name in con.sql(f"SELECT route_id, stop_order, stop_name FROM "
                                      f"read_parquet('{location}/route_stops.parquet')").fetchall():
        stops.setdefault(route, []).append((order, name.rstrip(" ").lower()))
    trips = dict(((s, (r, d)) for s, r, d in con.sql(
        f"SELECT schedule_id, route_id, journey_date FROM "
        f"read_parquet('{location}/schedules.parquet')").fetchall()))
    want = Counter()
    for sched, status, board, drop in con.sql(
            f"SELECT schedule_id, status, boarding_stop, dropping_stop FROM "
            f"read_parquet('{location}/bookings.parquet')").fetchall():
        if status.rstrip(" ").lower() == "cancelled" or sched not in trips:
            continue
        route, day = trips[sched]
        orders = sorted(stops.get(route, []))
        if not orders:
            continue
        if board is None:
            b = orders[0][0]
        else:
            hits = [o for o, n in orders if n == board.rstrip(" ").lower()]
            if not hits:
                continue
            b = hits[0]
        if drop is None:
            d = orders[-1][0]
        else:
            hits = [o for o, n in orders if n == drop.rstrip(" ").lower() and o > b]
            if not hits:
                continue
            d = hits[0]
        for leg in range(b, d):
            want[(route, day, leg)] += 1
    assert got == dict(want)

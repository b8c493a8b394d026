"""Apply all logged seat, ticket, waitlist and resale requests in one order to one store.

The store is cut by trip: nearly every request touches the rows of one trip only, so
trips are replayed beside each other (:mod:`faregrid.streaming.trip_store`). Three things
reach across: the two places of a swap offer, a swap's effect on the offered booking, and
the ids of new rows, which count up over all trips. They travel as letters. A first replay
assumes that there are none; each further one repeats only the trips whose letters changed. Requests
are settled from the earliest on, so this ends, after as many replays as the longest
chain of requests that wait for another trip, however large the tables are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from faregrid.functions.money import ledger_fee, ledger_payout
from faregrid.functions.text import text_in, text_key
from faregrid.plans.sequencing import sequence_rows
from faregrid.session import run_folder, ship_package
from faregrid.sources.request_log import as_date, as_long, as_money, with_body_fields
from faregrid.sources.tables import Tables, table_path
from faregrid.streaming.trip_store import COLUMNS, GIVE, NAMES, TAKE, TripStore

#: Kind, method, path, name of the action, and the table whose id the request names.
KINDS = [
    ("hold", "POST", r"^/api/holds$", "hold_lifecycle", None),
    ("release", "DELETE", r"^/api/holds/[0-9]+$", "release_holds", "seat_holds"),
    ("book", "POST", r"^/api/bookings$", "book_tickets", None),
    ("cancel", "PUT", r"^/api/bookings/[0-9]+/cancel$", "cancel_bookings", "bookings"),
    ("mark", "PUT", r"^/api/bookings/[0-9]+/mark-used$", "mark_boarded", "bookings"),
    ("join", "POST", r"^/api/waitlist$", "join_waitlist", None),
    ("leave", "DELETE", r"^/api/waitlist/[0-9]+$", "leave_waitlist", "waitlist"),
    ("list", "POST", r"^/api/transfer/list(-swap)?$", "list_tickets", "bookings"),
    ("buy", "POST", r"^/api/transfer/request/[0-9]+$", "buy_listings", "ticket_listings"),
    ("offer", "POST", r"^/api/transfer/swap-request/[0-9]+$", "offer_swaps", "ticket_listings"),
    ("resolve", "PUT", r"^/api/transfer/swap-request/[0-9]+$", "resolve_swaps", "ticket_transfers"),
    ("close", "DELETE", r"^/api/transfer/cancel/[0-9]+$", "cancel_listings", "ticket_listings"),
]
KEYS = {"bookings": "booking_id", "seat_holds": "hold_id", "waitlist": "waitlist_id",
        "ticket_listings": "listing_id", "ticket_transfers": "transfer_id"}
REQUEST = ["log", "request_id"]
ORDER = ["ts", *REQUEST]
#: Letters of one moment: a row's id comes before its request, a refusal too, a swap's effect after it.
PLACES_IN_LINE = {"born": -2, "refused": -1, "hand": 9}


def _written(df: DataFrame, job: str) -> DataFrame:
    path = run_folder(df.sparkSession, f"request-store-{job}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_requests(logs: dict[str, DataFrame], users: DataFrame) -> DataFrame:
    """The requests of all kinds from some logs, once each, with their parsed fields.

    ``logs`` maps a name to a log. Both logs are read once, with the paths filtered in the scan.
    """
    rows = None
    for name, log in logs.items():
        prefixes = [F.col("path").startswith(f"/api/{p}") for p in ("holds", "bookings", "waitlist", "transfer/")]
        some = log.filter(prefixes[0] | prefixes[1] | prefixes[2] | prefixes[3]).withColumn("log", F.lit(name))
        rows = some if rows is None else rows.unionByName(some)
    kind = F.coalesce(*[F.when((F.col("method") == m) & F.col("path").rlike(p), k) for k, m, p, _, _ in KINDS])
    rows = rows.withColumn("kind", kind).filter("kind IS NOT NULL").dropDuplicates(REQUEST)
    rows = with_body_fields(rows, "scheduleID", "seatNumber", "journeyDate", "totalFare", "paymentMethod",
                            "boardingStop", "droppingStop", "bookingID", "askingPrice", "wantDescription",
                            "note", "expiresAt", "paymentRef", "offeredBookingID", "message", "action")
    staff = users.filter(text_in("role", "staff", "admin")).select("user_id", F.lit(1).cast("long").alias("staff"))
    sell = F.col("path") == "/api/transfer/list"
    number = as_long(F.regexp_extract("path", r"/([0-9]+)", 1))
    return rows.join(staff, "user_id", "left").select(
        *ORDER, "kind", "user_id", "staff", number.alias("number"), sell.alias("sell"),
        as_long("scheduleID").alias("schedule_id"), F.col("seatNumber").alias("seat_number"),
        as_date("journeyDate").alias("journey_date"), as_money("totalFare").try_cast("decimal(10,2)").alias("total_fare"),
        F.coalesce("paymentMethod", F.lit("bkash")).alias("payment_method"),
        F.col("boardingStop").alias("boarding_stop"), F.col("droppingStop").alias("dropping_stop"),
        as_long("bookingID").alias("booking_id"), F.trim("askingPrice").try_cast("decimal(38,2)").alias("price"),
        F.col("wantDescription").alias("want_description"), "note",
        F.when(sell, F.col("expiresAt").try_cast("timestamp_ntz")).alias("expires_at"),
        F.col("paymentRef").alias("payment_ref"), as_long("offeredBookingID").alias("offered"), "message",
        F.lower(F.trim("action")).alias("decision"))


def _events(requests: DataFrame) -> DataFrame:
    """Requests as the columns that a trip's store reads, with the table and id that each names."""
    is_ = lambda *kinds: F.col("kind").isin(*kinds)
    lacks = lambda *names: F.greatest(*[F.col(n).isNull() for n in names], F.lit(False))
    price = F.when(F.col("sell"), F.col("price")).otherwise(F.lit(0))
    no_price = F.col("sell") & ~F.coalesce(F.col("price") > 0, F.lit(False))
    trip = ("schedule_id", "journey_date", "user_id")
    invalid = ((is_("hold", "book") & lacks(*trip, "seat_number"))
               | (is_("book") & ~F.coalesce(F.col("total_fare") != 0, F.lit(False))) | (is_("join") & lacks(*trip))
               | (is_("list") & (lacks("booking_id", "user_id") | no_price)) | (is_("buy") & lacks("payment_ref", "user_id"))
               | (is_("offer") & lacks("user_id", "offered"))
               | (is_("resolve") & ~F.coalesce(F.col("decision").isin("accept", "decline"), F.lit(False))))
    table = F.coalesce(*[F.when(is_(k), t) for k, _, _, _, t in KINDS if t])
    swap_ref = F.concat(F.lit("SWAP:"), F.col("offered").cast("string"), F.lit(":"), F.coalesce("message", F.lit("")))
    base = requests.select(
        *ORDER, "kind", F.when(is_("hold", "book", "join"), F.col("schedule_id")).alias("home"),
        F.when(is_("list"), F.col("booking_id")).otherwise(F.col("number")).alias("id"), "user_id",
        F.col("staff").alias("other"),
        F.when(is_("list"), F.when(F.col("sell"), "sell").otherwise("swap")).when(is_("buy"), F.col("payment_ref"))
        .when(is_("offer"), swap_ref).otherwise(text_key("seat_number")).alias("seat"),
        F.col("journey_date").alias("day"),
        F.when(is_("list"), price.try_cast("decimal(10,2)")).otherwise(F.col("total_fare")).cast("decimal(12,2)").alias("amount"),
        F.when(invalid, "invalid").otherwise(F.col("decision")).alias("text"), F.lit(None).cast("timestamp_ntz").alias("at"),
        "offered", table.alias("table"))
    both = F.when(is_("offer"), F.array(F.lit(GIVE), F.lit(TAKE))).otherwise(F.array(F.lit(0)))
    give = is_("offer") & (F.col("part") == GIVE)
    return (base.withColumn("part", F.explode(both))
            .withColumn("table", F.when(give, "bookings").otherwise(F.col("table")))
            .withColumn("id", F.when(give, F.col("offered")).otherwise(F.col("id"))).select(*NAMES, "table"))


def _state(t: Tables) -> DataFrame:
    """The stored rows as the columns that a trip's store reads, each with its trip as home."""
    def rows(df, table, **values):
        given = {"kind": F.lit(table), **values}
        types = dict(c.split() for c in COLUMNS.split(", "))
        return df.select(*[given.get(n, F.lit(None)).cast(types[n]).alias(n) for n in NAMES])

    c = F.col
    trips = t.bookings.select("booking_id", "schedule_id")
    # A listing of an unknown booking has a home of its own.
    listings = t.ticket_listings.join(trips, "booking_id", "left").withColumn(
        "home", F.coalesce("schedule_id", -1 - c("listing_id")))
    offers = t.ticket_transfers.join(listings.select("listing_id", "home"), "listing_id")
    parts = [
        rows(t.schedules, "schedules", home=c("schedule_id"), id=c("schedule_id"), other=c("available_seats")),
        rows(t.bookings, "bookings", home=c("schedule_id"), id=c("booking_id"), user_id=c("user_id"),
             seat=text_key("seat_number"), day=c("journey_date"), amount=c("total_fare"), text=c("status"), at=c("booked_at")),
        rows(t.seat_holds, "seat_holds", home=c("schedule_id"), id=c("hold_id"), user_id=c("user_id"),
             seat=text_key("seat_number"), day=c("journey_date"), text=c("status"), at=c("expires_at")),
        rows(t.waitlist, "waitlist", home=c("schedule_id"), id=c("waitlist_id"), user_id=c("user_id"),
             day=c("journey_date"), text=c("status"), at=c("added_at")),
        rows(listings, "ticket_listings", home=c("home"), id=c("listing_id"), user_id=c("seller_id"), other=c("booking_id"),
             seat=c("listing_type"), amount=c("asking_price"), text=c("status"), at=c("listed_at")),
        rows(offers, "ticket_transfers", home=c("home"), id=c("transfer_id"), user_id=c("buyer_id"), other=c("listing_id"),
             seat=c("payment_ref"), text=c("transfer_status"), at=c("completed_at"))]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def row_dicts(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch as ``to_pylist`` gives them, converted a column at a time, which is several times faster."""
    columns = [c.to_pandas(integer_object_nulls=True, timestamp_as_object=True).tolist() for c in batch.columns]
    names = batch.schema.names
    return (dict(zip(names, row)) for row in zip(*columns))


def _replay(rows: DataFrame) -> DataFrame:
    """Replay the trips of some rows: stored rows first, then requests and letters in order.

    Each task walks its sorted trips one after the other and holds the rows of one.
    """
    schema = to_arrow_schema(rows.schema)
    flush = 10_000

    def run(batches):
        store, out = None, []
        for batch in batches:
            for e in row_dicts(batch):
                if store is None or store.home != e["home"]:
                    out += store.finish() if store else []
                    store = TripStore(e["home"])
                if e["ts"] is None:
                    store.load(e)
                else:
                    store.apply(e)
                if len(out) > flush:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out = []
        out += store.finish() if store else []
        yield pa.RecordBatch.from_pylist(out, schema)

    ship_package(rows.sparkSession)
    return (rows.repartition("home").sortWithinPartitions("home", F.col("ts").asc_nulls_first(), *REQUEST, "part", "kind", "id")
            .mapInArrow(run, rows.schema))


def _numbered(results: DataFrame) -> DataFrame:
    """New rows in request order: ``table``, ``number`` from 1 on, and the request that creates each."""
    new = results.filter(F.col("kind").startswith("new ")).select(
        F.substring("kind", 5, 99).alias("table"), "home", *ORDER)
    return sequence_rows(new, ORDER, ["table"], "number")


@dataclass
class Replayed:
    """What a replay of the log leaves: all results, the requests, and new rows with their ids."""
    results: DataFrame
    requests: DataFrame
    new_ids: DataFrame
    replays: int


def replay_log(t: Tables, logs: dict[str, DataFrame]) -> Replayed:
    """Replay all requests of some logs until every trip knows what the others do to it."""
    spark = t.spark
    requests = _written(store_requests(logs, t.users), "requests")
    state = _written(_state(t), "state")
    places = state.filter("kind != 'schedules'").select(F.col("kind").alias("table"), "id", F.col("home").alias("place"))
    top = {r.kind: r.top for r in state.groupBy("kind").agg(F.max("id").alias("top")).collect()}
    tops = F.coalesce(*[F.when(F.col("table") == k, F.lit(top.get(k, 0))) for k in KEYS])
    # A request for unknown rows has a home where nothing is found.
    nowhere = F.lit(-(1 << 40)) - F.col("request_id")
    events = _written(_events(requests).join(places, ["table", "id"], "left")
                      .withColumn("home", F.coalesce("home", "place")).select(*NAMES, "table"), "events")
    # These may name rows that the log itself creates.
    late = events.filter(F.col("home").isNull() & (F.col("id") > tops))
    some_late = not late.isEmpty()
    fixed = events.join(late.select(*REQUEST, "part"), [*REQUEST, "part"], "left_anti") if some_late else events
    fixed = fixed.withColumn("home", F.coalesce("home", nowhere)).select(*NAMES)
    rows = _written(state.select(*NAMES).unionByName(fixed), "rows")

    def deliver(results: DataFrame | None) -> DataFrame:
        """All letters and late requests, each with the trip that it goes to."""
        waiting = late.withColumn("home", nowhere)
        if results is None:
            return waiting.select(*NAMES)
        born = None
        if some_late:
            known = _written(_numbered(results).withColumn("new_id", tops + F.col("number")), "numbers")
            found = known.select("table", F.col("new_id").alias("id"), F.col("home").alias("place"))
            waiting = (late.join(found, ["table", "id"], "left")
                       .withColumn("home", F.coalesce("place", nowhere)))
            wanted = late.select("table", F.col("id").alias("new_id")).distinct()
            born = known.join(wanted, ["table", "new_id"]).select(
                "home", *ORDER, F.lit("born").alias("kind"), F.col("new_id").alias("id"))
        offers = (fixed.filter("kind = 'offer'").select("home", *REQUEST, "part")
                  .unionByName(waiting.filter("kind = 'offer'").select("home", *REQUEST, "part")))
        refused = results.filter("kind = 'refused'").select(*ORDER, "kind", F.col("other").cast("int").alias("part"),
                                                            "other", "text").join(offers, [*REQUEST, "part"]).drop("part")
        owned = places.filter("table = 'bookings'").select("id", F.col("place").alias("home"))
        if some_late:
            owned = owned.unionByName(found.filter("table = 'bookings'").select("id", F.col("place").alias("home")))
        hands = results.filter("kind = 'hand'").select(*ORDER, "kind", "id", "user_id").join(owned, "id")
        letters = hands.unionByName(refused, allowMissingColumns=True)
        if born is not None:
            letters = letters.unionByName(born, allowMissingColumns=True)
        line = F.coalesce(*[F.when(F.col("kind") == k, F.lit(v)) for k, v in PLACES_IN_LINE.items()])
        letters = letters.withColumn("part", line).unionByName(waiting.select(*NAMES), allowMissingColumns=True)
        return letters.select(*NAMES)

    letters = _written(deliver(None), "letters")
    busy = fixed.select("home").unionByName(letters.select("home")).distinct()
    results = _written(_replay(rows.unionByName(letters).join(busy, "home", "left_semi").select(*NAMES)), "results")
    replays = 1
    while True:
        now = _written(deliver(results), "letters")
        changed = _written(now.exceptAll(letters).unionByName(letters.exceptAll(now)).select("home").distinct(), "changed")
        if changed.isEmpty():
            return Replayed(results, requests, _written(_numbered(results).withColumn("new_id", tops + F.col("number")),
                                                        "numbers"), replays)
        again = _replay(rows.unionByName(now).join(changed, "home", "left_semi").select(*NAMES))
        results = _written(results.join(changed, "home", "left_anti").select(*NAMES).unionByName(again), "results")
        letters, replays = now, replays + 1


def outcomes(done: Replayed) -> DataFrame:
    """One row for each request: ``log``, ``request_id``, ``action`` and ``outcome``.

    An offer fails for what the offered booking lacks first, then for the listing.
    """
    names = F.create_map(*[F.lit(x) for k, _, _, action, _ in KINDS for x in (k, action)])
    said = done.results.filter("kind = 'outcome'")
    failed = F.min(F.when(F.col("text") != "offered", F.struct("part", "text")))["text"]
    return (said.groupBy(*REQUEST).agg(F.first("seat").alias("kind"), failed.alias("failed"))
            .select(*REQUEST, names[F.col("kind")].alias("action"), F.coalesce("failed", F.lit("offered")).alias("outcome")))


def _changed(done: Replayed, table: str) -> DataFrame:
    return done.results.filter(F.col("kind") == f"row {table}").select(
        F.col("id").alias("_id"), F.col("user_id").alias("_user"), F.col("other").alias("_other"),
        F.col("text").alias("_text"), F.col("at").alias("_at"))


def _created(done: Replayed, table: str) -> DataFrame:
    """New rows of a table: their ids, how they stand at the end, and the requests that made them."""
    ends = done.results.filter(F.col("kind") == f"new {table}").select(
        *REQUEST, F.col("user_id").alias("_user"), F.col("amount").alias("_amount"), F.col("text").alias("_text"),
        F.col("at").alias("_at"))
    ids = done.new_ids.filter(F.col("table") == table).select(*REQUEST, "new_id")
    return ends.join(ids, REQUEST).join(done.requests, REQUEST)


def next_tables(t: Tables, done: Replayed) -> dict[str, DataFrame]:
    """The next version of every table of the store, and the notifications that the requests cause."""
    c, none = F.col, F.lit(None)

    def follow(table: str, key: str, status: str, changes: dict[str, Column], new: dict[str, Column]) -> DataFrame:
        """Changed rows keep the spelling of a status that stays the same."""
        old = getattr(t, table)
        text = F.when(text_key(status) != c("_text"), c("_text")).otherwise(c(status))
        changes = {status: F.coalesce(text, status), **changes}
        kept = old.join(_changed(done, table), c(key) == c("_id"), "left").select(
            *[changes.get(n, c(n)).cast(old.schema[n].dataType).alias(n) for n in old.columns])
        new = {key: c("new_id"), status: c("_text"), **new}
        return kept.unionByName(_created(done, table).select(
            *[new.get(n, none).cast(old.schema[n].dataType).alias(n) for n in old.columns]))

    trip = {"schedule_id": c("schedule_id"), "journey_date": c("journey_date")}
    owner = F.coalesce("_user", "user_id")
    code = F.format_string("BK-%d-%06d", F.year("ts"), c("new_id"))
    price = F.when(c("kind") == "buy", c("_amount"))
    seats = _changed(done, "schedules")
    return {
        "bookings": follow("bookings", "booking_id", "status", {
            "user_id": owner, "is_used": c("is_used") | c("_at").isNotNull(), "used_at": F.coalesce("_at", "used_at")},
            {**trip, "user_id": c("_user"), "seat_number": c("seat_number"), "total_fare": c("total_fare"), "booked_at": c("ts"),
             "ref_code": code, "boarding_stop": c("boarding_stop"), "dropping_stop": c("dropping_stop"),
             "is_used": c("_at").isNotNull(), "used_at": c("_at")}),
        "seat_holds": follow("seat_holds", "hold_id", "status", {"expires_at": F.coalesce("_at", "expires_at")},
                             {**trip, "seat_number": c("seat_number"), "user_id": c("_user"), "expires_at": c("_at")}),
        "waitlist": follow("waitlist", "waitlist_id", "status", {"notified_at": F.coalesce("_at", "notified_at")},
                           {**trip, "user_id": c("_user"), "added_at": c("ts"), "notified_at": c("_at")}),
        "ticket_listings": follow("ticket_listings", "listing_id", "status", {}, {
            "booking_id": c("booking_id"), "seller_id": c("_user"), "asking_price": c("_amount"),
            "listing_type": F.when(c("sell"), "sell").otherwise("swap"), "want_description": c("want_description"),
            "note": c("note"), "listed_at": c("ts"), "expires_at": c("expires_at")}),
        "ticket_transfers": follow("ticket_transfers", "transfer_id", "transfer_status", {
            "completed_at": F.coalesce("_at", "completed_at"),
            "payment_status": F.when((c("_text") == "completed") & (text_key("transfer_status") != "completed"), "paid")
            .otherwise(c("payment_status"))},
            {"listing_id": c("number"), "buyer_id": c("_user"), "requested_at": c("ts"), "completed_at": c("_at"),
             "payment_ref": F.when(c("kind") == "buy", c("payment_ref")).otherwise(F.concat(
                 F.lit("SWAP:"), c("offered").cast("string"), F.lit(":"), F.coalesce("message", F.lit("")))),
             "payment_status": F.when(c("_text") == "completed", "paid").otherwise("pending"),
             "platform_fee": ledger_fee(price), "seller_receives": ledger_payout(price)}),
        "schedules": t.schedules.join(seats, c("schedule_id") == c("_id"), "left").select(
            *[F.coalesce(c("_other").cast("int"), n).alias(n) if n == "available_seats" else c(n) for n in t.schedules.columns]),
        "notifications": t.notifications.unionByName(_notifications(t, done)),
    }


def _notifications(t: Tables, done: Replayed) -> DataFrame:
    """What riders and sellers are told, numbered in request order after the stored notifications."""
    booked = done.new_ids.filter("table = 'bookings'").select(*REQUEST, "new_id")
    notes = (done.results.filter("kind = 'note'").join(booked, REQUEST, "left")
             .withColumn("subject", F.coalesce("id", "new_id")))
    about = F.col("text")
    message = (F.when(about == "booking_confirmed", F.format_string("Booking %d confirmed, seat %s", "subject", F.upper("seat")))
               .when(about == "booking_cancelled", F.format_string("Booking %d cancelled", "subject"))
               .when(about == "waitlist_notified", F.lit("A seat is available on your waitlisted trip"))
               .when(about == "transfer_listed", F.format_string("Booking %d listed", "subject"))
               .otherwise(F.format_string("Ticket transfer for listing %d completed", "subject")))
    named = (F.when(about == "waitlist_notified", "scheduleID").when(about == "transfer_completed", "listingID")
             .otherwise("bookingID"))
    told = F.map_filter(F.create_map(named, F.col("subject").cast("string"), F.lit("seat"), F.upper("seat"),
                                     F.lit("journeyDate"), F.col("day").cast("string"), F.lit("price"),
                                     F.col("amount").cast("string")), lambda _, v: v.isNotNull())
    top = t.notifications.agg(F.coalesce(F.max("notification_id"), F.lit(0))).first()[0]
    numbered = sequence_rows(notes.withColumns({"message": message, "meta": F.to_json(told)}),
                             [*ORDER, "text", "user_id", "subject"], name="number")
    return numbered.select((F.col("number") + top).alias("notification_id"), "user_id", about.alias("type"), "message", "meta",
                           F.lit(False).alias("is_read"), F.col("ts").alias("created_at"))


def apply_request_log(spark: SparkSession, location: str | list[str], out: str | None = None) -> DataFrame:
    """Apply both request logs to the stored tables and write the next version of each.

    The tables go under ``out``, a fresh folder by default; the next run reads ``[out, location]``.
    Returns the outcome of every request.
    """
    t = Tables(spark, location)
    done = replay_log(t, {"api_requests": t.api_requests, "action_requests": t.action_requests})
    out = out or run_folder(spark, "apply_request_log")
    for name, table in next_tables(t, done).items():
        table.write.parquet(table_path(out, name))
    return outcomes(done)

"""Account activity from the request log: login attempts and one-time codes.

These are analyses of what happened (which attempts were blocked, which code
checks passed); they authenticate nobody.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.functions.text import text_is, text_key
from faregrid.sources.request_log import requests_at, with_body_fields

LOGIN_PATH = "/api/auth/login"
ISSUE_PATHS = ["/api/auth/send-register-otp", "/api/auth/send-otp"]
CHECK_PATH = "/api/auth/verify-otp"
USE_PATHS = ["/api/auth/register", "/api/auth/reset-password"]

LOGIN_OUTPUT = ("request_id long, email_key string, outcome string, attempts_left int, "
                "minutes_remaining int")
CODE_OUTPUT = "request_id long, contact_key string, action string, outcome string"


def login_attempts(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Logins keyed by lower-cased email (white space kept); success is 200."""
    reqs = with_body_fields(requests_at(log, LOGIN_PATH, method="POST", dedupe=dedupe), "email")
    return reqs.select("request_id", "ts", F.lower("email").alias("key"),
                       (F.col("status") == 200).alias("success"),
                       *[c for c in ["event_time"] if c in log.columns])


def invalid_logins(attempts: DataFrame) -> DataFrame:
    return attempts.filter(F.col("key").isNull()).select(
        "request_id", F.lit(None).cast("string").alias("email_key"),
        F.lit("invalid").alias("outcome"), F.lit(None).cast("int").alias("attempts_left"),
        F.lit(None).cast("int").alias("minutes_remaining"))


def code_events(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Code issue, check and use events keyed by contact (email else phone,
    lower-cased, all white space removed)."""
    paths = [*ISSUE_PATHS, CHECK_PATH, *USE_PATHS]
    selected = log.filter(F.col("path").isin(paths) & (F.col("method") == "POST"))
    if dedupe:
        selected = selected.dropDuplicates(["request_id"])
    reqs = with_body_fields(selected, "email", "phone", "code", "otp")
    action = (F.when(F.col("path").isin(ISSUE_PATHS), F.lit("issue"))
              .when(F.col("path") == CHECK_PATH, F.lit("check")).otherwise(F.lit("use")))
    contact = F.regexp_replace(F.lower(F.coalesce("email", "phone")), r"\s+", "")
    return reqs.select(
        "request_id", "ts", F.when(contact != "", contact).alias("key"), action.alias("action"),
        F.when(F.col("path") == CHECK_PATH, F.col("otp")).otherwise(F.col("code")).alias("code"),
        *[c for c in ["event_time"] if c in log.columns])


def invalid_code_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("key").isNull()).select(
        "request_id", F.lit(None).cast("string").alias("contact_key"), "action",
        F.lit("invalid").alias("outcome"))


CODE_TTL_MINUTES = 5


def single_use_codes(events: DataFrame, ttl_minutes: int = CODE_TTL_MINUTES) -> DataFrame:
    """Table-backed one-time codes: verdict of every code check.

    Each issue stores a code row for the contact that expires ``ttl_minutes``
    later (ended at the exact expiry instant). A check is held against the
    latest code issued to the contact before it: 'none' without one,
    'mismatch' when the entered code differs, 'expired' at or after expiry,
    'used' when an earlier check already used that code, else 'verified'.
    There is no attempt limit. The latest code is found with an as-of
    lookup (``running_last`` over the contact's events in order).
    """
    from faregrid.plans.sequencing import first_eligible, request_position, running_last

    rows = events.filter(F.col("key").isNotNull() & F.col("action").isin("issue", "check"))
    issue = F.col("action") == "issue"
    latest = F.when(issue, F.struct(F.col("request_id").alias("id"), F.col("code").alias("code"),
                                    F.col("ts").alias("at")))
    rows = running_last(rows.select("request_id", "ts", "key", "action", "code"),
                        ["ts", "request_id"], ["key"], latest, "_issue")
    rows = rows.select("request_id", "ts", "key", "action", "code",
                       F.col("_issue.id").alias("issue_id"),
                       F.col("_issue.code").alias("issued_code"),
                       F.col("_issue.at").alias("issued_at"))
    checks = rows.filter(F.col("action") == "check")
    expired = F.col("ts") >= F.timestamp_add("MINUTE", F.lit(ttl_minutes), F.col("issued_at"))
    reason = (F.when(F.col("issue_id").isNull(), F.lit("none"))
              .when(F.coalesce(F.col("code") != F.col("issued_code"), F.lit(True)),
                    F.lit("mismatch"))
              .when(expired, F.lit("expired")))
    checks = first_eligible(checks.withColumn("_reason", reason), ["issue_id"],
                            F.col("_reason").isNull())
    outcome = (F.when(F.col("_reason").isNotNull(), F.col("_reason"))
               .when(request_position() == F.col("_first"), F.lit("verified"))
               .otherwise(F.lit("used")))
    return checks.select("request_id", F.col("key").alias("email_key"),
                         outcome.alias("outcome"), F.col("issue_id").alias("issue_request_id"))


REGISTER_PATH = "/api/auth/register"
STAFF_PATH = "/api/admin/users"


def registrations(*logs: tuple[str, DataFrame]) -> DataFrame:
    """New accounts that riders (role null) or admins ask for, from named request logs."""
    parts = []
    for name, log in logs:
        wanted = log.filter(F.col("path").isin(REGISTER_PATH, STAFF_PATH))
        reqs = with_body_fields(requests_at(wanted, method="POST"),
                                "firstName", "lastName", "email", "phone", "role")
        parts.append(reqs.select(
            F.lit(name).alias("log"), "request_id", "ts", F.col("user_id").alias("actor_id"),
            (F.col("path") == STAFF_PATH).alias("staff"), F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"), "email", "phone",
            F.when(F.col("path") == STAFF_PATH, F.col("role")).otherwise("passenger").alias("role")))
    return reduce(DataFrame.unionByName, parts)


def onboard_users(regs: DataFrame, users: DataFrame, code_outcomes: DataFrame | None = None,
                  require_code: bool = False) -> DataFrame:
    """Outcome of every request for a new account, with new user ids.

    The first rule that fails decides: only admins create staff ('forbidden');
    both names ('no_name'); an email, or for riders a phone ('no_contact'); staff are
    'staff' or 'admin' ('bad_role'); with ``require_code`` a rider's registration
    consumed a verified code ('not_verified'); the email is new, also among earlier
    requests ('email_taken'). Credentials are not stored.
    """
    from faregrid.plans.sequencing import first_eligible, request_position
    from faregrid.sources.sinks import append_with_keys

    admins = users.filter(text_is("role", "admin")).select(
        F.col("user_id").alias("actor_id"), F.lit(True).alias("_admin")).distinct()
    taken = (users.filter(F.col("email").isNotNull()).select(text_key("email").alias("_key"))
             .distinct().withColumn("_taken", F.lit(True)))
    rows = (regs.withColumn("_key", text_key("email"))
            .join(admins, "actor_id", "left").join(taken, "_key", "left"))
    staff = F.col("staff")
    reason = (F.when(staff & F.col("_admin").isNull(), F.lit("forbidden"))
              .when(F.col("first_name").isNull() | F.col("last_name").isNull(), F.lit("no_name"))
              .when(F.col("email").isNull() & (staff | F.col("phone").isNull()), F.lit("no_contact"))
              .when(staff & ~F.coalesce(F.col("role").isin("staff", "admin"), F.lit(False)),
                    F.lit("bad_role")))
    if require_code:
        verified = code_outcomes.filter(F.col("outcome") == "consumed").select(
            "request_id", F.lit(True).alias("_verified"))
        rows = rows.join(verified, "request_id", "left")
        reason = reason.when(~staff & F.col("_verified").isNull(), F.lit("not_verified"))
    reason = reason.when(F.col("_taken").isNotNull(), F.lit("email_taken"))
    # Requests of one moment are taken in order of log and id.
    rows = rows.withColumns({"_reason": reason, "_id": F.col("request_id"),
                             "request_id": F.struct("log", "request_id")})
    rows = first_eligible(rows, ["_key"], F.col("_reason").isNull())
    fresh = F.col("_key").isNull() | (request_position() == F.col("_first"))
    outcome = (F.when(F.col("_reason").isNotNull(), F.col("_reason"))
               .when(fresh, F.lit("created")).otherwise(F.lit("email_taken")))
    decided = rows.withColumns({"outcome": outcome, "request_id": F.col("_id")})
    created = append_with_keys(users, decided.filter("outcome = 'created'").select(
        "log", "request_id", "ts"), "user_id", ["ts", "log", "request_id"])
    return decided.join(created.drop("ts"), ["log", "request_id"], "left").select(
        "log", "request_id", "outcome", "user_id",
        F.when(F.col("outcome") == "created", F.col("role")).alias("role"),
        "email", "phone", "ts", "first_name", "last_name")


def new_user_rows(outcomes: DataFrame) -> DataFrame:
    """Users rows for created accounts (credentials are not stored)."""
    return outcomes.filter(F.col("outcome") == "created").select(
        "user_id", "first_name", "last_name", "email", "phone",
        *[F.lit(None).cast(t).alias(c) for c, t in [("nid", "string"), ("gender", "string"),
                                                   ("dob", "date"), ("district", "string"),
                                                   ("address", "string")]],
        "role", F.lit(True).alias("is_active"),
        F.col("ts").alias("created_at"))

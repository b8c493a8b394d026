"""Admin changes applied from the request log: user roles and flags,
schedule retirement, promo creation and promo usage counts.

Every job returns one outcome row per request and has a companion that
builds the next snapshot of the table it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.functions.text import text_in, text_key
from faregrid.plans.sequencing import first_eligible, request_position
from faregrid.sources.request_log import (as_long, as_money, path_id, requests_at,
                                          with_body_fields)


TOGGLE_PATTERN = r"^/api/admin/users/([0-9]+)/toggle$"
ROLES = ["passenger", "staff", "admin"]
TRUE_WORDS = ["active", "1", "true"]


def user_toggles(log: DataFrame) -> DataFrame:
    reqs = with_body_fields(requests_at(log, method="PUT", prefix="/api/admin/users/",
                                        pattern=TOGGLE_PATTERN), "field", "value")
    return reqs.select("request_id", "ts", F.col("user_id").alias("actor_id"),
                       path_id(TOGGLE_PATTERN).alias("target_id"), "field", "value")


def update_users(toggles: DataFrame, users: DataFrame) -> DataFrame:
    """Final role and active flag of every user touched by an applied change.

    Only admins' requests apply. ``role`` sets one of passenger, staff or
    admin (other values are ignored); ``status`` sets the flag from the
    value; anything else flips the flag. In request order the final flag is
    the last ``status`` value (or the stored flag) flipped once per later
    toggle, so it is computed from two aggregates instead of a replay.
    """
    admins = users.filter(F.col("role") == "admin").select(F.col("user_id").alias("actor_id"))
    kind = (F.when(F.col("field") == "role", F.lit("role"))
            .when(F.col("field") == "status", F.lit("status"))
            .otherwise(F.lit("flip")))
    applied = (toggles.join(admins, "actor_id", "left_semi")
               .withColumn("_kind", kind)
               .filter((F.col("_kind") != "role") | F.col("value").isin(ROLES))
               .withColumn("_pos", request_position()))
    last = applied.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("applied"),
        F.max(F.when(F.col("_kind") == "role", F.struct("_pos", "value"))).alias("_role"),
        F.max(F.when(F.col("_kind") == "status",
                     F.struct("_pos", F.coalesce(F.lower("value").isin(TRUE_WORDS), F.lit(False))
                               .alias("v"))))
        .alias("_status"))
    flips = (applied.filter(F.col("_kind") == "flip")
             .join(last.select("target_id", "_status"), "target_id")
             .filter(F.col("_status").isNull() | (F.col("_pos") > F.col("_status._pos")))
             .groupBy("target_id").agg(F.count(F.lit(1)).alias("_flips")))
    state = (users.select(F.col("user_id").alias("target_id"), "role", "is_active")
             .join(last, "target_id").join(flips, "target_id", "left"))
    base = F.coalesce(F.col("_status.v"), F.col("is_active"))
    odd = F.pmod(F.coalesce(F.col("_flips"), F.lit(0)), F.lit(2)) == 1
    return state.select(
        F.col("target_id").alias("user_id"),
        F.coalesce(F.col("_role.value"), F.col("role")).alias("role"),
        F.when(odd, ~base).otherwise(base).alias("is_active"),
        F.col("applied").cast("long"))


def apply_user_updates(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Next users snapshot with the final roles and flags applied."""
    u = updates.select("user_id", F.col("role").alias("_role"), F.col("is_active").alias("_act"))
    return (users.join(u, "user_id", "left")
            .withColumn("role", F.coalesce("_role", "role"))
            .withColumn("is_active", F.when(F.col("_role").isNotNull(), F.col("_act"))
                        .otherwise(F.col("is_active")))
            .drop("_role", "_act"))


RETIRE_PATTERN = r"^/api/schedules/([0-9]+)$"


def schedule_deletions(log: DataFrame) -> DataFrame:
    reqs = requests_at(log, method="DELETE", prefix="/api/schedules/", pattern=RETIRE_PATTERN)
    return reqs.select("request_id", "ts", F.col("user_id").alias("actor_id"),
                       path_id(RETIRE_PATTERN).alias("schedule_id"))


def retire_schedules(deletions: DataFrame, users: DataFrame, schedules: DataFrame,
                     bookings: DataFrame) -> DataFrame:
    """Outcome of every admin schedule deletion.

    A trip with any booking (of any status) is cancelled instead of removed;
    otherwise the first admin request deletes an existing trip and later
    ones find nothing.
    """
    admin = users.filter(F.col("role") == "admin").select(
        F.col("user_id").alias("actor_id"), F.lit(True).alias("_admin"))
    booked = bookings.select("schedule_id").distinct().withColumn("_booked", F.lit(True))
    exists = schedules.select("schedule_id", F.lit(True).alias("_exists"))
    rows = (deletions.join(admin, "actor_id", "left").join(booked, "schedule_id", "left")
            .join(exists, "schedule_id", "left"))
    is_admin = F.coalesce(F.col("_admin"), F.lit(False))
    rows = first_eligible(rows, ["schedule_id"], is_admin & F.col("_exists").isNotNull()
                          & F.col("_booked").isNull())
    outcome = (F.when(~is_admin, F.lit("forbidden"))
               .when(F.col("_booked").isNotNull(), F.lit("cancelled"))
               .when(F.col("_exists").isNotNull() & (request_position() == F.col("_first")),
                     F.lit("deleted"))
               .otherwise(F.lit("not_found")))
    return rows.select("request_id", "schedule_id", outcome.alias("outcome"))


def apply_retirements(schedules: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Next schedules snapshot: cancelled trips updated, deleted trips removed."""
    done = outcomes.groupBy("schedule_id").agg(
        F.max((F.col("outcome") == "cancelled").cast("int")).alias("_cancel"),
        F.max((F.col("outcome") == "deleted").cast("int")).alias("_delete"))
    return (schedules.join(done, "schedule_id", "left")
            .filter(F.coalesce(F.col("_delete"), F.lit(0)) == 0)
            .withColumn("status", F.when(F.col("_cancel") == 1, F.lit("cancelled"))
                        .otherwise(F.col("status")))
            .drop("_cancel", "_delete"))


PROMO_PATH = "/api/promo"


def promo_creations(log: DataFrame) -> DataFrame:
    reqs = with_body_fields(requests_at(log, PROMO_PATH, method="POST"),
                            "code", "discountType", "discountValue", "usageLimit")
    return reqs.select(
        "request_id", "ts", F.col("user_id").alias("actor_id"),
        F.upper(F.trim("code")).alias("code"), F.col("discountType").alias("discount_type"),
        as_money("discountValue").try_cast("decimal(10,2)").alias("discount_value"),
        as_long("usageLimit").alias("usage_limit"))


def add_promos(creations: DataFrame, users: DataFrame, promo_codes: DataFrame) -> DataFrame:
    """Outcome of every admin promo creation; the first of equal codes wins.

    A usage limit beyond what the promo table can store makes a request invalid.
    """
    admin = users.filter(F.col("role") == "admin").select(
        F.col("user_id").alias("actor_id"), F.lit(True).alias("_admin"))
    existing = promo_codes.select(text_key("code").alias("_key")).distinct().withColumn(
        "_exists", F.lit(True))
    rows = (creations.withColumn("_key", text_key("code"))
            .join(admin, "actor_id", "left").join(existing, "_key", "left"))
    is_admin = F.coalesce(F.col("_admin"), F.lit(False))
    invalid = (F.col("code").isNull() | F.col("discount_type").isNull()
               | F.col("discount_value").isNull() | (F.col("discount_value") == 0)
               | (F.col("usage_limit").isNotNull() & F.col("usage_limit").try_cast("int").isNull()))
    rows = first_eligible(rows, ["_key"], is_admin & ~invalid & F.col("_exists").isNull())
    outcome = (F.when(~is_admin, F.lit("forbidden"))
               .when(invalid, F.lit("invalid"))
               .when(F.col("_exists").isNull() & (request_position() == F.col("_first")),
                     F.lit("created"))
               .otherwise(F.lit("duplicate")))
    created = outcome == "created"
    return rows.select(
        "request_id", "code", outcome.alias("outcome"),
        F.when(created, F.col("discount_type")).alias("discount_type"),
        F.when(created, F.col("discount_value")).cast("decimal(10,2)").alias("discount_value"),
        F.when(created & (F.col("usage_limit") != 0), F.col("usage_limit"))
        .try_cast("int").alias("usage_limit"),
        "ts")


def created_promo_rows(outcomes: DataFrame) -> DataFrame:
    """New promo_codes rows for the created codes."""
    return outcomes.filter(F.col("outcome") == "created").select(
        "code", F.lit(None).cast("string").alias("description"), "discount_type",
        "discount_value", F.lit(None).cast("timestamp_ntz").alias("expires_at"),
        "usage_limit", F.lit(0).alias("used_count"), F.lit(True).alias("is_active"),
        F.col("ts").alias("created_at"))


PROMO_USE_PATH = "/api/promo/use"


def promo_uses(log: DataFrame) -> DataFrame:
    reqs = with_body_fields(requests_at(log, PROMO_USE_PATH, method="POST"), "code")
    return reqs.select("request_id", "ts", F.upper(F.trim("code")).alias("code"))


def record_promo_usage(uses: DataFrame, promo_codes: DataFrame) -> DataFrame:
    """Uses per promo code and its used count afterwards; no validity check."""
    counts = (uses.filter(F.col("code").isNotNull())
              .groupBy(text_key("code").alias("_key")).agg(F.count(F.lit(1)).alias("uses")))
    return (promo_codes.withColumn("_key", text_key("code")).join(counts, "_key")
            .select("code", F.col("uses").cast("long"),
                    (F.coalesce(F.col("used_count"), F.lit(0)) + F.col("uses"))
                    .cast("int").alias("used_count_after")))


def apply_promo_usage(promo_codes: DataFrame, usage: DataFrame) -> DataFrame:
    u = usage.select("code", F.col("used_count_after"))
    return (promo_codes.join(u, "code", "left")
            .withColumn("used_count", F.coalesce("used_count_after", "used_count"))
            .drop("used_count_after"))


LOGIN_PATH = "/api/auth/login"
RESET_CODE_PATH = "/api/auth/send-otp"


def match_accounts(log: DataFrame, users: DataFrame) -> DataFrame:
    """Tag logins and reset-code requests with whether an active account has
    that email (ignoring case and trailing spaces)."""
    reqs = with_body_fields(
        distinct_paths(log, [LOGIN_PATH, RESET_CODE_PATH]), "email")
    known = (users.filter(F.col("is_active") & F.col("email").isNotNull())
             .select(text_key("email").alias("_key")).distinct()
             .withColumn("_found", F.lit(True)))
    return (reqs.withColumn("_key", text_key("email")).join(known, "_key", "left")
            .select("request_id", "path", "email",
                    F.coalesce(F.col("_found"), F.lit(False)).alias("account_found")))


def distinct_paths(log: DataFrame, paths: list) -> DataFrame:
    from faregrid.sources.request_log import distinct_requests

    return distinct_requests(log.filter(F.col("path").isin(paths) & (F.col("method") == "POST")))


def staff_actor(users: DataFrame, name: str = "_staff") -> DataFrame:
    """Users whose role is staff or admin (ignoring case and trailing spaces)."""
    return users.filter(text_in("role", "staff", "admin")).select(
        F.col("user_id").alias("actor_id"), F.lit(True).alias(name))


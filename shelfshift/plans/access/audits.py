"""Audits of the request log and change feeds against the role policy."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lit,
    struct,
    when,
)

from shelfshift.functions.clock import start_of_day, to_minute_index, to_period_index
from shelfshift.functions.literals import is_listed, literal_text, parse_date
from shelfshift.model import EXTRACT_DATE
from shelfshift.operators.joins import lookup_join
from shelfshift.plans.access.policy import (
    PERMISSION,
    effective_permissions,
    entries,
    memberships,
    permissions,
    with_verdict,
)
from shelfshift.sources.tables import Database, Source, open_database

_SENSITIVE_COLUMNS = ("birth_date", "hire_date")


def _evaluate_requests(db: Database, *extra_columns: str) -> DataFrame:
    """Add access decisions to the request log. Duplicates are kept so callers can filter first."""
    requests = db.access_requests.select(
        "request_id",
        "principal",
        "action",
        "object_name",
        "column_name",
        *extra_columns,
    )
    return with_verdict(requests, permissions(db.access_policy))


def audit_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return each logged request with its access decision and the reason."""
    return _evaluate_requests(open_database(spark, source)).distinct()


def unused_permissions(
    spark: SparkSession, source: Source, today: date = EXTRACT_DATE, idle_days: int = 30
) -> DataFrame:
    """Return permissions unused in the ``idle_days`` before ``today``, as candidates to revoke."""
    db = open_database(spark, source)
    usage = db.access_requests.groupBy(*PERMISSION).agg(
        F.max("requested_at").alias("last_used_at")
    )
    last_used_at = col("last_used_at")
    is_idle = last_used_at.isNull() | (
        last_used_at < start_of_day(today - timedelta(days=idle_days))
    )
    return (
        effective_permissions(spark, db).join(usage, PERMISSION, "left").filter(is_idle)
    )


def new_deny_impact(
    spark: SparkSession,
    source: Source,
    role_name: str = "manager",
    action: str = "select",
    object_name: str = "latest_shift_end",
    schema_name: str | None = None,
    column_name: str | None = None,
) -> DataFrame:
    """Count each principal's allowed requests that a proposed deny rule would have blocked.

    The rule denies ``role_name`` the ``action`` on ``object_name`` or, if ``schema_name`` is given,
    on that entire schema. ``column_name`` restricts the rule to one column.
    """
    db = open_database(spark, source)
    objects = entries(db.access_policy, "object")
    in_scope = (
        col("schema_name") == schema_name
        if schema_name
        else col("object_name") == object_name
    )
    denied_objects = (
        objects.filter(in_scope)
        .select("object_name", lit(True).alias("barred"))
        .distinct()
    )
    members = memberships(db.access_policy).filter(col("role_name") == role_name)
    allowed = _evaluate_requests(db, "requested_at").filter("allowed")
    is_blocked = col("barred") & (col("action") == action)
    if column_name is not None:
        is_blocked &= col("column_name") == column_name
    return (
        lookup_join(
            lookup_join(allowed, members, "principal", "semi").distinct(),
            denied_objects,
            "object_name",
        )
        .groupBy("principal")
        .agg(
            count_if(is_blocked).alias("lost_count"),
            count("*").alias("allowed_count"),
            F.max(when(is_blocked, col("requested_at"))).alias("last_lost_at"),
        )
        .filter("lost_count > 0")
    )


def denied_request_bursts(
    spark: SparkSession, source: Source, pause_minutes: int = 5, min_requests: int = 5
) -> DataFrame:
    """Sessionize each principal's denied requests into bursts with no gap over ``pause_minutes``.

    Requests in the same time bucket of that length always belong to the same burst. The log is
    therefore pre-aggregated by bucket, so the rows sorted per principal are bounded by the time
    span rather than the request volume.
    """
    time_bucket = to_period_index(to_minute_index("requested_at"), pause_minutes).alias(
        "slot"
    )
    time_bounds = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    denials_by_object = (
        _evaluate_requests(open_database(spark, source), "requested_at")
        .filter("NOT allowed AND principal IS NOT NULL")
        .groupBy("principal", time_bucket, "object_name")
        .agg(
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
            count_distinct("request_id").alias("requests"),
        )
    )
    principal_window = Window.partitionBy("principal").orderBy("slot")
    gap = col("first_at") - lag("last_at").over(principal_window)
    burst_ids = (
        denials_by_object.groupBy("principal", "slot")
        .agg(*time_bounds)
        .withColumn("starts_run", gap > lit(pause_minutes).cast("interval minute"))
        .select(
            "principal",
            "slot",
            count_if("starts_run").over(principal_window).alias("run"),
        )
    )
    return (
        lookup_join(denials_by_object, burst_ids, ["principal", "slot"])
        .groupBy("principal", "run")
        .agg(
            *time_bounds,
            F.sum("requests").alias("request_count"),
            count_distinct("object_name").alias("object_count"),
        )
        .filter(col("request_count") >= min_requests)
        .drop("run")
    )


def protected_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return birth and hire date edits by principals with a role denied updates to that column.

    Each edit is compared with the stored value. Unparseable dates are treated as null.
    """
    db = open_database(spark, source)
    deny_rules = (
        entries(db.access_policy, "deny")
        .filter("action = 'update' AND object_name = 'employees'")
        .select("role_name", "column_name")
        .distinct()
    )
    denied_columns = lookup_join(
        memberships(db.access_policy), deny_rules, "role_name", "inner"
    )
    updates = db.master_changes.filter("table_name = 'employees' AND action = 'update'")
    stored_values = db.employees.select("employee_id", *_SENSITIVE_COLUMNS)
    edits = [
        struct(
            lit(name).alias("column_name"),
            is_listed(name).alias("listed"),
            col(name).alias("old_value"),
            parse_date(literal_text(name)).alias("new_value"),
        )
        for name in _SENSITIVE_COLUMNS
    ]
    changed_values = (
        lookup_join(updates, stored_values, "employee_id", "inner")
        .select("change_id", "employee_id", "principal", inline(array(*edits)))
        .filter("listed AND old_value IS DISTINCT FROM new_value")
    )
    return (
        lookup_join(
            changed_values, denied_columns, ["principal", "column_name"], "semi"
        )
        .select(
            "change_id",
            "column_name",
            "employee_id",
            "principal",
            "old_value",
            "new_value",
        )
        .distinct()
    )

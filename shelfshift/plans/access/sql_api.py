"""SQL functions exposing the five reports that the access policy grants by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shelfshift.operators.joins import all_not_null, lookup_join
from shelfshift.plans.inventory.reports import (
    stock_matrix,
    build_stock_labels,
    compute_stock_totals,
)
from shelfshift.plans.roster.duty import build_bookings
from shelfshift.plans.roster.reports import employee_shifts_corrected, latest_shift_end
from shelfshift.session import get_task_count
from shelfshift.sources.tables import Database, Source, open_database

# Avoid LIMIT in function bodies: under LATERAL, Spark would apply it globally instead of per call.
_FUNCTION_DEFINITIONS = (
    """product_total(id BIGINT) RETURNS BIGINT
       RETURN SELECT max(total) FROM shelfshift_product_total WHERE product_id = id""",
    """product_label(id BIGINT) RETURNS STRING
       RETURN SELECT max(label) FROM shelfshift_product_label WHERE product_id = id""",
    """stock_matrix() RETURNS TABLE
       RETURN SELECT * FROM shelfshift_stock_matrix""",
    """latest_shift_end(id BIGINT) RETURNS TABLE
       RETURN SELECT employee_id, end_ts FROM shelfshift_latest_shift_end WHERE employee_id = id""",
)
_CORRECTED_SHIFTS_SQL = """employee_shifts(id BIGINT) RETURNS TABLE
    RETURN SELECT employee_id, begin_ts, end_ts FROM shelfshift_employee_shifts
           WHERE employee_id = id"""
# Join the argument as a one-row table. Under LATERAL, Spark would pull a filter above the last
# join and replicate all shifts for every employee before filtering to the requested id.
_STANDARD_SHIFTS_SQL = """employee_shifts(id BIGINT) RETURNS TABLE
    RETURN SELECT employee_id, begin_ts, end_ts
           FROM (SELECT begin_ts, end_ts, explode(sequence(0, last_part)) AS part
                 FROM (SELECT id AS holder_id) JOIN shelfshift_held_shifts USING (holder_id))
           JOIN shelfshift_employee_parts USING (part)"""

_RESULTS_SQL = """
    SELECT object_name, argument, product_total(argument) AS total, NULL AS label, NULL AS end_ts
    FROM {calls} WHERE object_name = 'product_total'
    UNION ALL
    SELECT object_name, argument, NULL, product_label(argument), NULL
    FROM {calls} WHERE object_name = 'product_label'
    UNION ALL
    SELECT object_name, argument, NULL, NULL, latest.end_ts
    FROM (SELECT * FROM {calls} WHERE object_name = 'latest_shift_end'),
         LATERAL latest_shift_end(argument) AS latest
"""


def _build_shift_views(
    spark: SparkSession, db: Database, corrected: bool
) -> dict[str, DataFrame]:
    """Build the views that back ``employee_shifts``.

    The standard report cross joins the requested employee's shifts with all employees. Employees
    are hashed into one bucket per task, and the shifts are replicated to each bucket.
    """
    if corrected:
        return {"employee_shifts": employee_shifts_corrected(spark, db)}
    bucket_count = get_task_count(spark)
    employees = db.employees.selectExpr(
        "employee_id", f"pmod(hash(employee_id), {bucket_count}) AS part"
    )
    bookings = build_bookings(db.shift_assignments, db.shifts).withColumnRenamed(
        "employee_id", "holder_id"
    )
    bookings = bookings.withColumn("last_part", lit(bucket_count - 1))
    return {"employee_parts": employees, "held_shifts": bookings}


def register_functions(
    spark: SparkSession, source: Source, corrected: bool = False
) -> None:
    """Register the reports as temporary SQL functions in the session.

    ``product_total(id)`` and ``product_label(id)`` are scalar functions. ``stock_matrix()``,
    ``latest_shift_end(id)`` and ``employee_shifts(id)`` are table-valued and support ``LATERAL``.
    Spark inlines the calls and rewrites correlated arguments as joins.
    """
    db = open_database(spark, source)
    views = {
        "product_total": compute_stock_totals(db.stock_levels),
        "product_label": build_stock_labels(db, corrected),
        "stock_matrix": stock_matrix(spark, db),
        "latest_shift_end": latest_shift_end(spark, db),
        **_build_shift_views(spark, db, corrected),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(f"shelfshift_{name}")
    for definition in (
        *_FUNCTION_DEFINITIONS,
        _CORRECTED_SHIFTS_SQL if corrected else _STANDARD_SHIFTS_SQL,
    ):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def sql_functions(spark: SparkSession, source: Source) -> DataFrame:
    """Register the SQL functions and evaluate every logged call that returns a single value.

    Calls are deduplicated, so each function is evaluated once per distinct argument.
    """
    db = open_database(spark, source)
    register_functions(spark, db)
    function_name = col("object_name")
    argument = when(function_name == "latest_shift_end", col("employee_id")).otherwise(
        col("product_id")
    )
    requests = db.access_requests.filter(
        function_name.isin("product_total", "product_label", "latest_shift_end")
    ).select("request_id", "object_name", argument.alias("argument"))
    calls = requests.drop("request_id").filter(all_not_null("argument")).distinct()
    results = spark.sql(_RESULTS_SQL, calls=calls)
    return lookup_join(requests.distinct(), results, ["object_name", "argument"]).drop(
        "argument"
    )

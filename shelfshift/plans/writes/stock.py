"""Apply the stock change feed to the stock table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from shelfshift.model import ACCEPTED, EXTRACT_DATE, STOCK_LEVELS
from shelfshift.operators.claims import failed_claims, resource, build_resource_claims
from shelfshift.operators.joins import (
    all_not_null,
    is_true,
    lookup_join,
    flag_key_exists,
    union_all,
)
from shelfshift.plans.inventory.levels import (
    STOCK_KEY,
    to_stock_rows,
    merge_stock_changes,
    filter_known_stock_keys,
    quantity_in_range,
    sets_quantity,
    filter_valid_changes,
)
from shelfshift.plans.quality.rules import (
    first_by_precedence,
    first_violation_kind,
    with_parents,
)
from shelfshift.session import checkpoint
from shelfshift.sources.outputs import Output
from shelfshift.sources.tables import Source, open_database


def append_stock(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Insert new stock rows statement by statement, and return each statement's ``outcome``.

    The outcome is the highest-precedence violation in any row: ``null``, ``value`` (an invalid
    quantity), ``reference`` (an unknown warehouse or product) or ``duplicate`` (a key that already
    exists, repeats in the statement, or was inserted by an earlier one); otherwise ``accepted``.
    Publishes ``stock_levels`` with the accepted rows appended, and the rest as ``quarantine``.
    """
    db = open_database(spark, source)
    inserts = db.stock_changes.filter("action = 'insert'").distinct()
    flagged = flag_key_exists(
        with_parents(inserts, STOCK_LEVELS, db),
        db.stock_levels.select(*STOCK_KEY).distinct(),
        STOCK_KEY,
        "held",
    )
    violation = coalesce(
        first_violation_kind(STOCK_LEVELS, EXTRACT_DATE), when(col("held"), "duplicate")
    )
    validated = checkpoint(flagged.select(*inserts.columns, violation.alias("fault")))

    has_duplicate_keys = count("*") > count_distinct(*STOCK_KEY)
    statement_violation = coalesce(
        first_by_precedence("fault", ["null", "value", "reference", "duplicate"]),
        when(has_duplicate_keys, "duplicate"),
    )
    statements = checkpoint(
        validated.groupBy("statement_id").agg(
            statement_violation.alias("outcome"), count("*").alias("row_count")
        )
    )
    candidates = lookup_join(
        validated, statements.filter(all_not_null("outcome")), "statement_id", "anti"
    )
    claims = build_resource_claims(
        candidates.selectExpr("statement_id AS turn", *STOCK_KEY), resource(*STOCK_KEY)
    )
    conflicts = failed_claims(claims).selectExpr(
        "turn AS statement_id", "'duplicate' AS lost"
    )
    outcome = coalesce("outcome", "lost", lit(ACCEPTED)).alias("outcome")
    outcomes = checkpoint(
        statements.join(conflicts.distinct(), "statement_id", "left").select(
            "statement_id", outcome, "row_count"
        )
    )

    resolved = lookup_join(validated, outcomes.drop("row_count"), "statement_id")
    is_accepted = col("outcome") == ACCEPTED
    appended = union_all(
        [db.stock_levels, resolved.filter(is_accepted).select(*STOCK_LEVELS.columns)]
    )
    Output(spark, output_dir).publish(
        {"stock_levels": appended, "quarantine": resolved.filter(~is_accepted)}
    )
    return outcomes


def merge_stock(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest valid change for each warehouse and product into the stock table.

    Publishes the new ``stock_levels``, and the invalid changes with a ``reason`` as ``quarantine``.
    Later runs into the same directory resume from two state tables: ``stock``, which also records
    each key's latest applied change, and ``deleted_pairs``, whose tombstones stop a late-arriving
    change from restoring a deleted key.
    """
    db = open_database(spark, source)
    output = Output(spark, output_dir)
    levels = db.stock_levels
    if output.versions:
        levels = union_all([output.read("stock"), output.read("deleted_pairs")])
    merged = checkpoint(
        merge_stock_changes(
            levels, filter_known_stock_keys(filter_valid_changes(db.stock_changes), db)
        )
    )
    reason = (
        when(~col("storage_id_found"), "unknown_warehouse")
        .when(~col("product_id_found"), "unknown_product")
        .when(sets_quantity() & ~is_true(quantity_in_range()), "bad_quantity")
        .when(~sets_quantity() & (col("action") != "delete"), "unknown_action")
    )
    invalid = (
        with_parents(db.stock_changes, STOCK_LEVELS, db)
        .select(*db.stock_changes.columns, reason.alias("reason"))
        .filter(all_not_null("reason"))
        .distinct()
    )
    active = merged.filter("quantity IS NOT NULL")
    tombstones = merged.filter("quantity IS NULL")
    state = {"stock": active, "deleted_pairs": tombstones}
    output.publish(
        {"stock_levels": to_stock_rows(active), "quarantine": invalid, **state}
    )
    return output.read("stock").drop("changed_at")

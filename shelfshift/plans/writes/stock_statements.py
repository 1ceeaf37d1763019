"""Replay the full stock change feed in time order, applying each statement atomically.

A statement's outcome depends on earlier statements only through which of its keys exist. Each
statement is therefore reduced to a precondition and a final state per key, and the holdings
operator resolves outcomes from those. One ordered scan over the accepted rows then computes the
stock levels and quantity deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from shelfshift.model import ACCEPTED, EXTRACT_DATE, STOCK_LEVELS
from shelfshift.operators.claims import resource, build_resource_claims
from shelfshift.operators.holdings import HOLDING_COLUMNS, STORED_TURN, failed_holdings
from shelfshift.operators.joins import all_not_null, lookup_join, union_all
from shelfshift.operators.numbering import add_row_numbers
from shelfshift.operators.ordered import running_max, add_running_aggregates
from shelfshift.operators.pruning import BloomFilter
from shelfshift.operators.repeats import without_repeats
from shelfshift.plans.inventory.levels import (
    STOCK_KEY,
    to_stock_rows,
    aggregate_stock_levels,
)
from shelfshift.plans.quality.rules import (
    violates_any,
    first_by_precedence,
    null_rules,
    first_violation_kind,
    value_rules,
    with_parents,
)
from shelfshift.session import scratch_table, run_concurrently
from shelfshift.sources.outputs import Output
from shelfshift.sources.tables import Database, Source, open_database

_VIOLATION_KINDS = ["null", "value", "reference", "duplicate"]


def _sequence_statements(changes: DataFrame) -> DataFrame:
    statements = changes.groupBy("statement_id").agg(
        F.min("changed_at").alias("changed_at"), count("*").alias("row_count")
    )
    return add_row_numbers(
        scratch_table(statements), ["changed_at", "statement_id"], "turn"
    )


def _filter_outcome_relevant_rows(changes: DataFrame) -> DataFrame:
    """Keep rows that can affect an outcome. Valid updates never fail, add a key or remove one."""
    rules = {**null_rules(STOCK_LEVELS), **value_rules(STOCK_LEVELS, EXTRACT_DATE)}
    return changes.filter((col("action") != "update") | violates_any(rules))


def _with_violations(changes: DataFrame, db: Database) -> DataFrame:
    """Add violations: ``fault`` always applies, ``if_held`` only if the key predates the statement."""
    validated = with_parents(changes, STOCK_LEVELS, db).withColumn(
        "own", first_violation_kind(STOCK_LEVELS, EXTRACT_DATE)
    )
    row_violation = "CASE action WHEN 'insert' THEN own WHEN 'update' THEN nullif(own, 'reference') END"
    columns = ["statement_id", "change_id", "action", *STOCK_KEY, "quantity"]
    insert_or_delete = expr(
        "if(action != 'update', struct(change_id, action = 'insert' AS present), NULL)"
    )
    # Materialize the input: the scan reads it twice, and it is a small subset of the feed.
    history = add_running_aggregates(
        scratch_table(validated.selectExpr(*columns, f"{row_violation} AS own")),
        ["statement_id", *STOCK_KEY],
        ["change_id"],
        before={"earlier": running_max(insert_or_delete)},
    )
    violation_if_exists = "coalesce(own, if(action = 'insert', 'duplicate', NULL))"
    return history.selectExpr(
        *columns,
        f"CASE WHEN earlier.present THEN {violation_if_exists} WHEN action = 'insert' THEN own END AS fault",
        f"if(earlier IS NULL, {violation_if_exists}, NULL) AS if_held",
    )


def _find_rejected_statements(
    validated: DataFrame, opening_stock: DataFrame
) -> DataFrame:
    """Return the ``turn``, ``statement_id`` and ``outcome`` of each rejected statement."""
    statement_key = ["turn", "statement_id"]
    known_failures = validated.filter(all_not_null("fault")).select(
        *statement_key, "fault"
    )
    preconditions = validated.filter(all_not_null("if_held")).selectExpr(
        *statement_key, *STOCK_KEY, "if_held AS fault"
    )
    relevant_stock = opening_stock.join(
        preconditions.select(*STOCK_KEY).distinct(), STOCK_KEY, "semi"
    )
    final_states = (
        union_all([relevant_stock, validated.filter("action != 'update'")])
        .groupBy("turn", *STOCK_KEY)
        .agg(expr("max_by(action = 'insert', change_id) AS present"))
    )
    claim_rows = union_all([preconditions, final_states]).filter(
        all_not_null(*STOCK_KEY)
    )
    claims = build_resource_claims(
        claim_rows,
        resource(*STOCK_KEY),
        needs=all_not_null("fault"),
        takes=col("present"),
    )
    claims = claims.withColumns({"holder": col("resource"), "sees_own": lit(True)})
    conflicts = failed_holdings(
        claims.select(*HOLDING_COLUMNS, "statement_id", "fault"), known_failures
    )
    failures = known_failures.union(conflicts.select(*statement_key, "fault"))
    return failures.groupBy(*statement_key).agg(
        first_by_precedence("fault", _VIOLATION_KINDS).alias("outcome")
    )


def _apply_accepted_changes(accepted: DataFrame, opening_stock: DataFrame) -> DataFrame:
    """Return the accepted rows that take effect, with the resulting ``level`` and delta (``step``)."""
    events = union_all([opening_stock, accepted])
    order_by = ["turn", "change_id"]
    level = expr("if(action != 'delete', bigint(quantity), NULL) AS level")
    insert_or_delete = when(col("action") != "update", struct(*order_by, "action"))
    history = add_running_aggregates(
        events.filter(all_not_null(*STOCK_KEY)).select(
            *STOCK_KEY, *order_by, "action", level
        ),
        STOCK_KEY,
        order_by,
        before={
            "decisive": running_max(insert_or_delete),
            "previous": running_max(struct(*order_by, "level")),
        },
    )
    delta = "coalesce(level, 0) - if(action = 'insert', 0, previous.level) AS step"
    effective = history.filter("action = 'insert' OR decisive.action = 'insert'")
    is_opening_stock = col("turn").eqNullSafe(STORED_TURN)
    return effective.filter(~is_opening_stock).selectExpr(
        *STOCK_KEY, *order_by, "level", delta
    )


def replay_stock_statements(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply stock inserts, updates and deletes statement by statement, and return a summary of each.

    Statements run in order of their earliest ``changed_at``, and their rows by change id. An update
    or delete of a missing key is skipped without validation. The ``outcome`` is the
    highest-precedence violation in the remaining rows: ``null``, ``value``, or for an insert
    ``reference`` or ``duplicate``; otherwise ``accepted``. ``applied_count`` and ``unit_change``
    give an accepted statement's number of applied rows and net quantity change. Publishes the final
    ``stock_levels``, and all rows of the rejected statements as ``quarantine``.
    """
    db = open_database(spark, source)
    changes = db.stock_changes.filter("action IN ('insert', 'update', 'delete')")
    changes = scratch_table(without_repeats(changes, "change_id"))
    statements, validated, opening_stock = run_concurrently(
        spark,
        lambda: scratch_table(_sequence_statements(changes)),
        lambda: _with_violations(_filter_outcome_relevant_rows(changes), db),
        lambda: scratch_table(aggregate_stock_levels(db.stock_levels)),
    )
    statement_order = statements.select("statement_id", "turn")
    validated = scratch_table(lookup_join(validated, statement_order, "statement_id"))
    opening_stock = opening_stock.withColumns(
        {"turn": lit(STORED_TURN), "change_id": lit(0), "action": lit("insert")}
    )
    rejections = scratch_table(_find_rejected_statements(validated, opening_stock))
    outcomes = statements.drop("changed_at").join(
        rejections.drop("statement_id"), "turn", "left"
    )
    accepted = lookup_join(changes, outcomes, "statement_id").filter("outcome IS NULL")
    accepted = scratch_table(accepted.select(*opening_stock.columns))
    applied = scratch_table(_apply_accepted_changes(accepted, opening_stock))

    latest_level = F.max(struct("turn", "change_id", "level"))["level"].alias(
        "quantity"
    )
    levels = union_all([opening_stock.withColumnRenamed("quantity", "level"), applied])
    levels = (
        levels.groupBy(*STOCK_KEY).agg(latest_level).filter(all_not_null("quantity"))
    )
    prefiltered = BloomFilter.of(rejections.select("statement_id")).filter(
        changes, ["statement_id"]
    )
    quarantine = lookup_join(
        prefiltered, rejections.drop("turn"), "statement_id", "inner"
    )
    Output(spark, output_dir).publish(
        {"stock_levels": to_stock_rows(levels), "quarantine": quarantine}
    )

    totals = applied.groupBy("turn").agg(
        count("*").alias("rows"), F.sum("step").alias("units")
    )
    return outcomes.join(totals, "turn", "left").select(
        "statement_id",
        coalesce("outcome", lit(ACCEPTED)).alias("outcome"),
        "row_count",
        zeroifnull("rows").alias("applied_count"),
        zeroifnull("units").alias("unit_change"),
    )

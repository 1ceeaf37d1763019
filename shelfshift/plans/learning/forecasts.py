"""Crew size and stockout forecasts, each scored on a one-week holdout set."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    greatest,
    hour,
    least,
    lit,
    log2,
    weekday,
    when,
    zeroifnull,
)

from shelfshift.functions.clock import MINUTES_PER_DAY, start_of_day, minutes_between
from shelfshift.model import EXTRACT_DATE
from shelfshift.operators.joins import all_not_null, is_true
from shelfshift.operators.ordered import (
    running_max,
    running_min,
    add_running_aggregates,
    total,
)
from shelfshift.plans.inventory.levels import STOCK_KEY, filter_valid_changes
from shelfshift.plans.learning.factors import predict_by_factors
from shelfshift.plans.roster.duty import ASSIGNMENT_KEY, has_valid_length
from shelfshift.session import checkpoint
from shelfshift.sources.tables import Source, open_database

_WEEK = timedelta(days=7)

# Each stage is (features, smoothing). A factor moves halfway from 1 to its unsmoothed value when
# the group's predicted total equals the smoothing constant.
_CREW_STAGES = (
    (["storage_id"], 2),
    (["weekday", "day_part"], 50),
    (["storage_id", "hour"], 30),
)
_SELL_OUT_STAGES = ((["fill", "pace"], 2), (["size", "pace"], 2))


def forecast_crew_size(
    spark: SparkSession, source: Source, today: date = EXTRACT_DATE
) -> DataFrame:
    """Return actual and predicted crew sizes for the staffed shifts in the week before ``today``.

    The model is trained on earlier shifts. It fits a baseline crew size per warehouse, network-wide
    effects of weekday and time of day, and a per-warehouse effect of the start hour.
    """
    db = open_database(spark, source)
    crew_sizes = (
        db.shift_assignments.filter(all_not_null(*ASSIGNMENT_KEY))
        .groupBy("shift_id")
        .agg(count_distinct("employee_id").alias("crew_size"))
    )
    begin = col("begin_ts")
    shifts = db.shifts.filter(
        has_valid_length() & all_not_null("storage_id") & (begin < start_of_day(today))
    )
    examples = shifts.join(crew_sizes, "shift_id").withColumns(
        {
            "weekday": weekday(begin),
            "hour": hour(begin),
            "day_part": floor(hour(begin) / 6),
        }
    )
    is_training = begin < start_of_day(today - _WEEK)
    predictions = predict_by_factors(
        checkpoint(examples), col("crew_size"), is_training, _CREW_STAGES, 1
    )
    return predictions.select(
        "shift_id", "crew_size", col("prediction").alias("predicted_size")
    )


def _log2_bucket(value: Column) -> Column:
    return floor(log2(value))


def predict_stock_out(
    spark: SparkSession, source: Source, today: date = EXTRACT_DATE
) -> DataFrame:
    """Return the ``risk`` of a stockout within a week of each stock change, and the actual outcome.

    The holdout set is the latest week whose outcomes are known by ``today``. Training ends a week
    before it starts, to prevent label leakage. Features use only the (warehouse, product) pair's
    history: the quantity's magnitude, its ratio to the running peak, and the update frequency.
    """
    changed_at = col("changed_at")
    quantity = col("quantity")
    changes = filter_valid_changes(open_database(spark, source).stock_changes).filter(
        all_not_null("quantity")
    )
    # Stockouts sort first on timestamp ties, so the next stockout is always strictly later.
    history = add_running_aggregates(
        changes.distinct(),
        STOCK_KEY,
        ["changed_at", "quantity", "change_id"],
        before={
            "peak": running_max(quantity),
            "reports": total(lit(1)),
            "first_at": running_min(changed_at),
        },
        after={"next_out": running_min(when(quantity == 0, changed_at))},
    )
    history_days = minutes_between("first_at", changed_at) / MINUTES_PER_DAY
    is_training = changed_at < start_of_day(today - 3 * _WEEK)
    is_holdout = (changed_at >= start_of_day(today - 2 * _WEEK)) & (
        changed_at < start_of_day(today - _WEEK)
    )
    examples = history.filter((quantity > 0) & (is_training | is_holdout)).select(
        "change_id",
        "changed_at",
        is_true(col("next_out") <= changed_at + lit(_WEEK)).alias("sold_out"),
        _log2_bucket(quantity).alias("size"),
        floor(8 * quantity / greatest("peak", quantity)).alias("fill"),
        zeroifnull(_log2_bucket(1 + 64 * col("reports") / (history_days + 3))).alias(
            "pace"
        ),
    )
    target = col("sold_out").cast("int")
    predictions = predict_by_factors(
        checkpoint(examples), target, is_training, _SELL_OUT_STAGES, 0
    )
    return predictions.select(
        "change_id", "sold_out", least("prediction", lit(1.0)).alias("risk")
    )

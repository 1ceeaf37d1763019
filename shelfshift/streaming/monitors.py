"""Running counts over the stock feed and the request log.

There is no watermark, because every row must be counted exactly once, however late it arrives. State
is kept in two published tables: the counts, and the ``seen_ids`` used to deduplicate each batch.
Both are sorted by time, so a batch reads only the state for its event times, not the full history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    unix_date,
)

from shelfshift.functions.clock import hour_start, to_minute_index
from shelfshift.operators.joins import BROADCAST_BYTES, is_true, size_in_bytes
from shelfshift.plans.access.policy import PERMISSION, permissions, with_verdict
from shelfshift.plans.inventory.levels import quantity_in_range, sets_quantity
from shelfshift.session import checkpoint, measured, scratch_table
from shelfshift.sources.tables import open_database
from shelfshift.streaming.runner import KeyedState, KeyedTable, follow, read_stream

_NUM_BUCKETS = 32


def _maintain_deduplicated_counts(
    stream: DataFrame,
    id_column: str,
    count_fn: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    output_dir: str | None,
) -> DataFrame:
    """Deduplicate ``stream`` by id and accumulate the results of ``count_fn`` in ``table``.

    Duplicates within a batch are combined map-side, so they do not skew the shuffle. A redelivered
    row has the same ``minute`` as the original, so only the ids seen in those minutes are read.
    """
    seen_ids = KeyedTable("seen_ids", [id_column, "minute"], col("minute"))
    state = KeyedState(stream.sparkSession, output_dir, table, seen_ids)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deduped = checkpoint(batch.distinct())
        if state.output.versions:
            deduped = checkpoint(
                deduped.join(state.revisions(seen_ids, deduped), id_column, "anti")
            )
        counts = count_fn(deduped)
        if state.output.versions:
            sums = [
                F.sum(name).alias(name)
                for name in counts.columns
                if name not in table.keys
            ]
            previous_counts = state.current(table, among=deduped)
            counts = counts.unionByName(previous_counts).groupBy(*table.keys).agg(*sums)
        state.revise(
            {table: counts, seen_ids: deduped.select(*seen_ids.keys)}, batch_id
        )

    follow(stream, state.output, process_batch)
    return state.current(table)


def stream_stock_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the ``stock_activity`` table of change counts per warehouse and day.

    Counts total changes, stockouts, invalid quantities, and changes received over an hour late.
    """
    table = KeyedTable(
        "stock_activity", ["storage_id", "change_date"], unix_date("change_date")
    )
    changes = read_stream(spark, data_dir, "stock_changes", files_per_batch).select(
        "change_id",
        "storage_id",
        to_minute_index("changed_at").alias("minute"),
        col("changed_at").cast("date").alias("change_date"),
        (sets_quantity() & (col("quantity") == 0)).alias("zero"),
        (sets_quantity() & ~is_true(quantity_in_range())).alias("bad"),
        expr("received_at > changed_at + INTERVAL 1 HOUR").alias("late"),
    )

    def count_changes(df: DataFrame) -> DataFrame:
        return df.groupBy(*table.keys).agg(
            count("*").alias("change_count"),
            *(
                count_if(flag).alias(f"{flag}_count")
                for flag in ("zero", "bad", "late")
            ),
        )

    return _maintain_deduplicated_counts(
        changes, "change_id", count_changes, table, output_dir
    )


def _evaluate_requests(
    requests: DataFrame, permissions_df: DataFrame, size: int
) -> DataFrame:
    """Evaluate a batch of requests against the permissions.

    Streaming queries may run without adaptive execution, so skew from a hot login is not handled
    automatically. Broadcast the permissions if their ``size`` allows; otherwise use a salted join.
    """
    if size <= BROADCAST_BYTES:
        return with_verdict(requests, broadcast(permissions_df))
    return with_verdict(
        requests.withColumn("lane", pmod(F.hash("request_id"), lit(_NUM_BUCKETS))),
        permissions_df.withColumn("lane", explode(lit(list(range(_NUM_BUCKETS))))).hint(
            "merge"
        ),
        keys=[*PERMISSION, "lane"],
    )


def stream_request_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``hourly_requests``, and return the logins and hours with denied requests."""
    table = KeyedTable(
        "hourly_requests", ["principal", "hour_start"], to_minute_index("hour_start")
    )
    permissions_df = permissions(open_database(spark, data_dir).access_policy)
    permissions_df, size = measured(
        scratch_table, permissions_df, size_in_bytes(permissions_df)
    )
    requests = (
        read_stream(spark, data_dir, "access_requests", files_per_batch)
        .withColumn("hour_start", hour_start("requested_at"))
        .withColumn("minute", to_minute_index("requested_at"))
        .select("request_id", "minute", "hour_start", *PERMISSION, "column_name")
    )

    def count_requests(df: DataFrame) -> DataFrame:
        return (
            _evaluate_requests(df, permissions_df, size)
            .groupBy(*table.keys)
            .agg(
                count("*").alias("request_count"),
                count_if(~col("allowed")).alias("refused_count"),
            )
        )

    hourly_counts = _maintain_deduplicated_counts(
        requests, "request_id", count_requests, table, output_dir
    )
    return hourly_counts.filter("refused_count > 0")

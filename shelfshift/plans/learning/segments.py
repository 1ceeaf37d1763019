"""Cluster warehouses by assortment, the set of products they have in stock.

Lloyd's k-means is implemented as joins between (assortment, product) entries and a centroid table
with one row per product. Assortments and centroids are never materialized as whole vectors, so the
catalogue can be any size. Several runs with different initializations share the same joins.
"""

from __future__ import annotations

import json
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    bit_xor,
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    posexplode,
    shiftrightunsigned,
    sqrt,
    to_json,
    xxhash64,
)

from shelfshift.operators.joins import lookup_join, union_all
from shelfshift.operators.numbering import add_row_numbers
from shelfshift.plans.inventory.levels import STOCK_KEY, filter_known_stock_keys
from shelfshift.session import ScratchWorkspace, measured, scratch_table
from shelfshift.sources.tables import Source, open_database

# A run has converged when at most this fraction of warehouses is closer to another centroid.
MAX_MISASSIGNED_FRACTION = 0.01

_INIT_RUNS = range(4)


def cluster_warehouses(
    spark: SparkSession, source: Source, clusters: int = 6
) -> DataFrame:
    """Assign each warehouse with stock to one of ``clusters`` groups with similar assortments.

    An assortment is a unit vector with equal weight on each product in stock, so clustering depends
    on product mix rather than size. ``distance`` is measured to the cluster's centroid. Fewer
    clusters are returned only if there are fewer distinct assortments. Iteration stops when at
    least 99% of the warehouses are assigned to their nearest centroid.
    """
    db = open_database(spark, source)
    with ScratchWorkspace(spark) as workspace:
        in_stock = filter_known_stock_keys(
            db.stock_levels.filter("quantity > 0"), db
        ).select(*STOCK_KEY)
        in_stock = workspace.table(in_stock.distinct())
        digest = array(*(bit_xor(xxhash64(lit(seed), "product_id")) for seed in (0, 1)))
        warehouses = workspace.table(
            in_stock.groupBy("storage_id").agg(
                digest.alias("digest"), count("*").alias("size")
            )
        )
        assortments, assortment_count = workspace.counted(
            warehouses.groupBy("digest", "size").agg(
                F.min("storage_id").alias("range_id"), count("*").alias("weight")
            )
        )
        entries = in_stock.withColumnRenamed("storage_id", "range_id")
        if assortment_count <= clusters:
            numbered = add_row_numbers(assortments, ["range_id"], "own", start=0)
            seeded = numbered.withColumn(
                "labels", array_repeat(col("own").cast("int"), len(_INIT_RUNS))
            )
        else:
            seeded = _with_initial_labels(assortments, clusters)
        cluster_assignments = _fit_k_means(
            seeded.select(*assortments.columns, "labels"),
            entries,
            min(assortment_count, clusters),
            workspace,
        )
        return scratch_table(
            lookup_join(warehouses, cluster_assignments, "digest").selectExpr(
                "storage_id", "size AS product_count", "cluster_no", "distance"
            )
        )


def _with_initial_labels(assortments: DataFrame, k: int) -> DataFrame:
    """Add per-run ``labels``: a cluster index for a weighted sample of ``k`` seeds, otherwise -1."""

    def sample_seeds(run: int) -> DataFrame:
        uniform = (
            shiftrightunsigned(xxhash64(lit(run), "range_id"), 12) + 0.5
        ) / 2.0**52
        sampled = assortments.orderBy(-log(uniform) / col("weight"), "range_id").limit(
            k
        )
        return sampled.select(lit(run), "range_id").toDF("start", "range_id")

    seeds = sorted(union_all(map(sample_seeds, _INIT_RUNS)).collect())
    seed_positions = (
        array_position(
            lit([seed for seed_run, seed in seeds if seed_run == run]), col("range_id")
        )
        for run in _INIT_RUNS
    )
    return assortments.withColumn(
        "labels", array(*((pos - 1).cast("int") for pos in seed_positions))
    )


def _fit_k_means(
    assortments: DataFrame, entries: DataFrame, k: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Reassign assortments to their nearest centroid until the lowest-cost run converges.

    An empty cluster is reseeded with the assortment furthest from its centroid. Reassignment and
    reseeding both lower the cost, so the loop terminates.
    """
    if not k:
        return assortments.selectExpr("digest", "0 AS cluster_no", "0d AS distance")
    columns = assortments.columns
    assortments = workspace.table(assortments)
    assigned_dist = [f"get(distances[{run}], labels[{run}])" for run in _INIT_RUNS]
    min_dist = [f"array_min(distances[{run}])" for run in _INIT_RUNS]
    is_nearest = [
        f"({assigned_dist[run]} <= {min_dist[run]} + 1e-7) IS TRUE"
        for run in _INIT_RUNS
    ]
    summary_exprs = (
        f"""struct(sum(weight * coalesce(pow({assigned_dist[run]}, 2), 2)) AS cost,
                   sum(if({is_nearest[run]}, 0, weight)) <= {MAX_MISASSIGNED_FRACTION} * sum(weight)
                       AND min(labels[{run}]) >= 0 AS finished,
                   max(struct({min_dist[run]}, range_id)).range_id AS outlier)"""
        for run in _INIT_RUNS
    )
    summary = to_json(array(*map(expr, summary_exprs)))
    while True:
        members = assortments.select(
            "weight", posexplode("labels").alias("start", "label")
        )
        totals = (
            members.filter("label >= 0")
            .groupBy("start", "label")
            .sum("weight")
            .collect()
        )
        cluster_sizes = {(run, label): size for run, label, size in sorted(totals)}
        assortments, run_stats = measured(
            workspace.table,
            _with_distances(assortments, entries, cluster_sizes, k, workspace),
            summary,
        )
        run_stats = json.loads(run_stats)
        empty_clusters = {
            run: c
            for run, c in product(_INIT_RUNS, range(k))
            if (run, c) not in cluster_sizes
        }
        best_run = min(
            _INIT_RUNS, key=lambda run: (run in empty_clusters, run_stats[run]["cost"])
        )
        if best_run not in empty_clusters and run_stats[best_run]["finished"]:
            return assortments.selectExpr(
                "digest",
                f"labels[{best_run}] AS cluster_no",
                f"{assigned_dist[best_run]} AS distance",
            )

        labels = []
        for run in _INIT_RUNS:
            nearest_label = (
                f"int(array_position(distances[{run}], {min_dist[run]})) - 1"
            )
            label = f"if({is_nearest[run]}, labels[{run}], {nearest_label})"
            reseeded_label = f"if(range_id = {run_stats[run]['outlier']}, {empty_clusters.get(run)}, {label})"
            labels.append(expr(reseeded_label if run in empty_clusters else label))
        assortments = assortments.withColumn("labels", array(*labels)).select(*columns)


def _with_distances(
    assortments: DataFrame,
    entries: DataFrame,
    cluster_sizes: dict,
    k: int,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Add ``distances`` by run and cluster: sqrt(1 - 2 x.c + c.c) for unit vector x, centroid c."""
    centroid_cols = {
        centroid: "c_{}_{}".format(*centroid) for centroid in cluster_sizes
    }
    coordinates = (
        expr(
            f"sum(if(labels[{run}] = {c}, weight / sqrt(size), 0)) / {cluster_sizes[run, c]} AS {name}"
        )
        for (run, c), name in centroid_cols.items()
    )
    weighted_entries = lookup_join(entries, assortments, "range_id", "inner")
    squared_norms = array(
        *(expr(f"sum({name} * {name})") for name in centroid_cols.values())
    )
    centroids, squared_norms = measured(
        workspace.table,
        weighted_entries.groupBy("product_id").agg(*coordinates),
        squared_norms,
    )

    coordinate_sums = lookup_join(entries, centroids, "product_id").groupBy("range_id")
    coordinate_sums = coordinate_sums.agg(
        *(F.sum(name).alias(name) for name in centroid_cols.values())
    )
    distances = {
        centroid: sqrt(
            greatest(1 + squared_norm - expr(f"2 * {name} / sqrt(size)"), lit(0.0))
        )
        for (centroid, name), squared_norm in zip(centroid_cols.items(), squared_norms)
    }
    distances_by_run = (
        array(*(distances.get((run, c), lit(None)) for c in range(k)))
        for run in _INIT_RUNS
    )
    return assortments.join(coordinate_sums, "range_id").select(
        *assortments.columns, array(*distances_by_run).alias("distances")
    )

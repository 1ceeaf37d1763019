"""A multiplicative model over categorical features, fitted stagewise using only aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, try_divide, when, zeroifnull

from shelfshift.operators.joins import lookup_join
from shelfshift.session import checkpoint, measured


def predict_by_factors(
    examples: DataFrame,
    target: Column,
    is_training: Column,
    stages: Sequence[tuple[Sequence[str], float]],
    fallback: float,
) -> DataFrame:
    """Return the holdout examples with a ``prediction`` of the non-negative ``target``.

    Predictions start at the training mean, or at ``fallback`` if there are no training rows. Each
    stage groups by its features and scales each group's predictions by the ratio of the observed
    total to the currently predicted total. The stage's smoothing constant is added to both totals,
    shrinking the factors of sparse groups towards 1. Fitting runs on one aggregated row per feature
    combination, and features must not be null. Only the targets of training rows are used.
    """
    features = list(
        dict.fromkeys(name for group_cols, _ in stages for name in group_cols)
    )
    groups = examples.groupBy(*features).agg(
        count_if(is_training).alias("examples"),
        zeroifnull(F.sum(when(is_training, target))).alias("observed"),
    )
    groups, mean = measured(
        checkpoint, groups, try_divide(F.sum("observed"), F.sum("examples"))
    )
    groups = groups.withColumn(
        "prediction", lit(float(fallback if mean is None else mean))
    )
    for group_cols, smoothing in stages:
        expected = F.sum(col("prediction") * col("examples"))
        factors = groups.groupBy(*group_cols).agg(
            ((F.sum("observed") + smoothing) / (expected + smoothing)).alias("factor")
        )
        adjusted = lookup_join(groups, factors, group_cols).withColumn(
            "prediction", expr("prediction * factor")
        )
        groups = checkpoint(adjusted.drop("factor"))
    return lookup_join(
        examples.filter(~is_training), groups.select(*features, "prediction"), features
    )

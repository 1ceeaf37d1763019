"""Anomaly scores that compare each login's requests with those of its peers in the same role."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    explode,
    expr,
    hour,
    lit,
    log2,
    struct,
    to_json,
    when,
)

from shelfshift.operators.joins import all_not_null, lookup_join
from shelfshift.plans.access.policy import memberships
from shelfshift.session import checkpoint
from shelfshift.sources.tables import Source, open_database

_FEATURE_KEY = ["aspect", "value"]


def _count_daily_features(requests: DataFrame) -> DataFrame:
    """Count ``requests`` per login and day for each ``use`` (action and object) and each ``hour``."""
    operation = to_json(struct("action", "object_name"))
    features = create_map(
        lit("use"), operation, lit("hour"), hour("requested_at").cast("string")
    )
    return (
        requests.filter(all_not_null("principal"))
        .select("request_id", "principal", "requested_at", "action", "object_name")
        .distinct()
        .select("*", explode(features).alias(*_FEATURE_KEY))
        .groupBy(
            "principal",
            col("requested_at").cast("date").alias("request_date"),
            *_FEATURE_KEY,
        )
        .agg(count("*").alias("requests"))
    )


def _compute_login_shares(daily_counts: DataFrame) -> DataFrame:
    """Compute each feature value's ``share`` of a login's requests."""
    counts = daily_counts.groupBy("principal", *_FEATURE_KEY).agg(
        F.sum("requests").alias("requests")
    )
    totals = counts.groupBy("principal", "aspect").agg(F.sum("requests").alias("total"))
    counts_with_totals = lookup_join(counts, totals, ["principal", "aspect"])
    return counts_with_totals.selectExpr(
        "principal", *_FEATURE_KEY, "requests / total AS share"
    )


def _compute_excess_surprisal(shares: DataFrame, role_members: DataFrame) -> DataFrame:
    """Compute surprisal minus the role's entropy, in ``bits``, per login and feature value."""
    login_count = shares.agg(count_distinct("principal")).scalar()
    global_weights = shares.groupBy(*_FEATURE_KEY).agg(F.sum("share").alias("votes"))
    prior = global_weights.select(
        *_FEATURE_KEY, (col("votes") / login_count).alias("prior")
    )

    # Logins without a role form a single peer group.
    member_shares = lookup_join(shares, role_members, "principal").fillna(
        "", ["role_name"]
    )
    role_weights = member_shares.groupBy("role_name", *_FEATURE_KEY).agg(
        F.sum("share").alias("votes")
    )
    total_weight = F.sum("votes")
    role_stats = role_weights.groupBy("role_name", "aspect").agg(
        total_weight.alias("voters"),
        (log2(total_weight) - F.sum(col("votes") * log2("votes")) / total_weight).alias(
            "entropy"
        ),
    )
    profiles = lookup_join(
        lookup_join(role_weights, role_stats, ["role_name", "aspect"]),
        prior,
        _FEATURE_KEY,
    )
    likelihood = expr("(greatest(votes - share, 0) + prior) / voters")
    return (
        lookup_join(member_shares, profiles, ["role_name", *_FEATURE_KEY])
        .groupBy("principal", *_FEATURE_KEY)
        .agg(F.min(-log2(likelihood) - col("entropy")).alias("bits"))
    )


def unusual_access_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a daily anomaly score for each login, relative to its role.

    A role's profile is its request distribution over operations (action and object) and over hours.
    Members are weighted equally, regardless of request volume. Scoring is leave-one-out: a login's
    own contribution is replaced by the average of all logins, so repeating a behaviour cannot make
    it look normal. A login with several roles gets the lowest score among them per feature value.

    ``use_bits`` and ``hour_bits`` are the day's mean surprisal minus the role's entropy: about 0 is
    typical, and each additional bit means twice as rare. ``score`` is their sum, shrunk towards 0
    for days with very few requests.
    """
    db = open_database(spark, source)
    daily_counts = checkpoint(_count_daily_features(db.access_requests))
    surprisal = _compute_excess_surprisal(
        checkpoint(_compute_login_shares(daily_counts)), memberships(db.access_policy)
    )

    def sum_for_feature(feature: str, value_sql: str) -> Column:
        return F.sum(when(col("aspect") == feature, expr(value_sql)))

    request_count = sum_for_feature("hour", "requests")
    return (
        lookup_join(daily_counts, surprisal, ["principal", *_FEATURE_KEY])
        .groupBy("principal", "request_date")
        .agg(
            request_count.alias("request_count"),
            (sum_for_feature("use", "requests * bits") / request_count).alias(
                "use_bits"
            ),
            (sum_for_feature("hour", "requests * bits") / request_count).alias(
                "hour_bits"
            ),
        )
        .withColumn(
            "score",
            expr("(use_bits + hour_bits) * request_count / (request_count + 2)"),
        )
    )

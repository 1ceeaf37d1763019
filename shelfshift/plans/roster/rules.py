"""The two scheduling rules, each with a standard and a corrected variant.

**Overlap (error 51001).** An incoming shift must not begin or end within another shift in the same
warehouse, bounds inclusive. This allows a shift that strictly contains another; the corrected
rule rejects any two shifts that overlap or share an endpoint.

**Rest (error 51002).** A new assignment must not begin within 479 minutes, before or after, of the
end of one of the employee's existing shifts, nor end that close to its start. This allows overlaps
of eight hours or more; the corrected rule requires a 480-minute gap between any two shifts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from shelfshift.functions.clock import MINUTES_PER_DAY, to_period_index
from shelfshift.model import MIN_REST_MINUTES
from shelfshift.operators.claims import resource, build_interval_claims
from shelfshift.operators.intervals import (
    count_covering_intervals,
    flag_nearby_peers,
    flag_nearby_intervals,
)
from shelfshift.operators.joins import all_not_null, union_all
from shelfshift.operators.pruning import BloomFilter
from shelfshift.plans.roster.duty import ASSIGNMENT_KEY
from shelfshift.session import measured

# Largest gap, in minutes, that still violates the rest rule.
MAX_REST_CONFLICT_GAP = MIN_REST_MINUTES - 1

_MAX_ENUMERATED_DAYS = 366
# Sentinel day buckets, lower than any real day index.
_SOME_DAY, _EVERY_DAY = -(2**40), -(2**41)


def explode_endpoints(shifts: DataFrame, facing: bool = False) -> DataFrame:
    """Explode shifts with non-null bounds into ``at`` rows: ``side`` 0 for begin, 1 for end.

    ``facing`` swaps the sides, so that joining on ``side`` compares a begin with an end.
    """
    bounds = array("end", "begin") if facing else array("begin", "end")
    return shifts.filter(all_not_null("begin", "end")).select(
        "*", posexplode(bounds).alias("side", "at")
    )


def to_point_intervals(endpoints: DataFrame) -> DataFrame:
    """Convert endpoints to zero-length intervals, keeping shift bounds as ``shift_begin/end``."""
    renamed = endpoints.withColumnsRenamed(
        {"begin": "shift_begin", "end": "shift_end", "at": "begin"}
    )
    return renamed.withColumn("end", col("begin"))


def start_day_bucket() -> Column:
    """Return the start day index for intervals up to one day long, and null otherwise."""
    is_short_interval = F.abs(col("end") - col("begin")) <= MINUTES_PER_DAY
    return when(
        is_short_interval, to_period_index(least("begin", "end"), MINUTES_PER_DAY)
    )


def day_bucket_range(max_gap: int) -> tuple[Column, Column]:
    """Return the :func:`start_day_bucket` bounds for intervals within ``max_gap`` of each row."""
    first_minute = least("begin", "end") - max_gap - MINUTES_PER_DAY
    last_minute = greatest("begin", "end") + max_gap
    return to_period_index(first_minute, MINUTES_PER_DAY), to_period_index(
        last_minute, MINUTES_PER_DAY
    )


def mark_near(
    existing: DataFrame, incoming: DataFrame, key: str, max_gap: int = 0
) -> DataFrame:
    """Flag as ``near`` the intervals possibly within ``max_gap`` of an incoming one for their key.

    A Bloom filter holds the (key, day) pairs that the writes can affect. Existing intervals are
    probed during the scan, which prunes most of the history before the more expensive checks, even
    when a key's writes are far apart. Matching falls back to the key alone for intervals with a null
    bound or longer than a day, and for keys with an incoming interval longer than a year.
    """
    first_day, last_day = day_bucket_range(max_gap)
    days = when(
        last_day - first_day <= _MAX_ENUMERATED_DAYS, sequence(first_day, last_day)
    )
    days = days.when(isnotnull(first_day), array(lit(_EVERY_DAY))).otherwise(array())
    affected_buckets = incoming.select(
        key, explode(array_append(days, _SOME_DAY)).alias("day")
    )
    bloom_filter, wildcard_count = measured(
        BloomFilter.of, affected_buckets, count_if(col("day") == _EVERY_DAY)
    )

    day = coalesce(start_day_bucket(), lit(_SOME_DAY))
    flagged = bloom_filter.mark(existing, [key, day], "_by_day")
    is_near = col("_by_day")
    if wildcard_count:
        flagged = bloom_filter.mark(flagged, [key, lit(_EVERY_DAY)], "_by_key")
        is_near |= col("_by_key")
    return flagged.select(
        *existing.columns, (all_not_null(key) & is_near).alias("near")
    )


def filter_near(
    existing: DataFrame, incoming: DataFrame, key: str, max_gap: int = 0
) -> DataFrame:
    return mark_near(existing, incoming, key, max_gap).filter("near").drop("near")


def _find_nearby_intervals(
    incoming: DataFrame, existing: DataFrame, key: str, max_gap: int
) -> DataFrame:
    """Return incoming intervals within ``max_gap`` of an existing one or a peer in their ``turn``."""
    existing_flags = flag_nearby_intervals(
        incoming, existing, [key], "_reached", max_gap
    )
    peer_flags = flag_nearby_peers(
        incoming, ["turn", key], "shift_id", "_reached", max_gap
    )
    return existing_flags.union(peer_flags).filter("_reached")


def overlap_violators(
    incoming: DataFrame, existing: DataFrame, corrected: bool = False
) -> DataFrame:
    """Return the ``turn`` and ``shift_id`` of incoming shifts that violate the overlap rule.

    Incoming shifts must be valid. Each is checked against the rest of its ``turn`` and against
    ``existing``, which must not contain its previous version. The result may contain duplicates.
    """
    existing = existing.select("storage_id", "shift_id", "begin", "end")
    if corrected:
        return _find_nearby_intervals(incoming, existing, "storage_id", 0).select(
            "turn", "shift_id"
        )
    all_shifts = union_all([incoming, existing])
    # Check each endpoint twice: against existing shifts, and within its own turn, where it always
    # matches its own shift.
    scope = expr("if(own = 1, turn, 0)")
    endpoints = explode_endpoints(incoming).withColumn("own", explode(lit([0, 1])))
    shifts = all_shifts.withColumn("own", all_not_null("turn").cast("int"))
    coverage_counts = count_covering_intervals(
        endpoints.withColumn("scope", scope),
        shifts.withColumn("scope", scope),
        ["storage_id", "own", "scope"],
        "shifts",
    )
    return coverage_counts.filter("shifts > own").select("turn", "shift_id")


def rest_violators(
    incoming: DataFrame, existing: DataFrame, corrected: bool = False
) -> DataFrame:
    """Return the ``turn`` and assignment key of incoming bookings that violate the rest rule.

    The standard rule checks incoming bookings against ``existing`` ones only. The corrected rule
    also checks them against each other, so an assignment key must not repeat within a turn or
    appear in both inputs. The result may contain duplicates.
    """
    existing = existing.select(*ASSIGNMENT_KEY, "begin", "end")
    if corrected:
        return _find_nearby_intervals(
            incoming, existing, "employee_id", MAX_REST_CONFLICT_GAP
        ).select("turn", *ASSIGNMENT_KEY)
    flagged = flag_nearby_intervals(
        to_point_intervals(explode_endpoints(incoming)),
        to_point_intervals(explode_endpoints(existing, facing=True)),
        ["employee_id", "side"],
        "too_near",
        MAX_REST_CONFLICT_GAP,
    )
    return flagged.filter("too_near").select("turn", *ASSIGNMENT_KEY)


def _explode_claim_ranges(df: DataFrame, key: str, *range_specs: str) -> DataFrame:
    """Emit a row per spec, a SQL list of label, first and last minute, ``needs`` and ``takes``."""
    stack_expr = f"stack({len(range_specs)}, {', '.join(range_specs)}) AS (name, first, last, needs, takes)"
    ranges = (
        df.filter(all_not_null("begin", "end"))
        .selectExpr("*", stack_expr)
        .filter("first <= last")
    )
    return ranges.withColumn("name", resource("name", key))


def build_overlap_ranges(shifts: DataFrame, corrected: bool = False) -> DataFrame:
    """Express the overlap rule as minute ranges from ``first`` to ``last``.

    A shift reserves (``takes``) its whole span. The standard rule requires (``needs``) only its
    endpoints to be free.
    """
    if corrected:
        return _explode_claim_ranges(
            shifts, "storage_id", "'floor', begin, end, true, true"
        )
    return _explode_claim_ranges(
        shifts,
        "storage_id",
        "'floor', begin, begin, true, false",
        "'floor', end, end, true, false",
        "'floor', begin, end, false, true",
    )


def build_rest_ranges(bookings: DataFrame, corrected: bool = False) -> DataFrame:
    """Express the rest rule as minute ranges.

    Under the standard rule a booking requires both endpoints to be free. It blocks other bookings
    from beginning near its end or ending near its start. Under the corrected rule it requires and
    reserves its whole span plus the following rest period.
    """
    if corrected:
        return _explode_claim_ranges(
            bookings,
            "employee_id",
            f"'duty', begin, end + {MAX_REST_CONFLICT_GAP}, true, true",
        )
    return _explode_claim_ranges(
        bookings,
        "employee_id",
        "'begins', begin, begin, true, false",
        "'ends', end, end, true, false",
        f"'begins', end - {MAX_REST_CONFLICT_GAP}, end + {MAX_REST_CONFLICT_GAP}, false, true",
        f"'ends', begin - {MAX_REST_CONFLICT_GAP}, begin + {MAX_REST_CONFLICT_GAP}, false, true",
    )


def build_overlap_claims(shifts: DataFrame) -> DataFrame:
    """Build interval claims for the standard overlap rule."""
    return _ranges_to_claims(build_overlap_ranges(shifts))


def build_rest_claims(bookings: DataFrame) -> DataFrame:
    """Build interval claims for the standard rest rule."""
    return _ranges_to_claims(build_rest_ranges(bookings))


def _ranges_to_claims(ranges: DataFrame) -> DataFrame:
    columns = map(col, ("name", "first", "last", "needs", "takes"))
    return build_interval_claims(ranges, *columns).drop("name", "first", "last")

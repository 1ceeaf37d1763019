"""Match URLs against large allowlists and blocklists using only DataFrame operations.

A rule is a regex plus the tokens that every matching URL must contain. Each rule is indexed by
whichever of its tokens appears in the fewest URLs. Joining on a URL's tokens then yields a few
candidate rules, and only their regexes are evaluated.

A rules table has ``rule``, ``kind``, ``action``, ``regex`` and ``tokens``. Build one with
:func:`build_site_rules` or :func:`build_pattern_rules`; the results can be unioned.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    struct,
    translate,
    zeroifnull,
)

from shelfshift.llm.text import null_to_empty
from shelfshift.operators.joins import broadcast_if_small, lookup_join, size_in_bytes
from shelfshift.session import ScratchWorkspace, measured, scratch_table

ALLOW, BLOCK = "allow", "block"
SITE, PATTERN = "site", "pattern"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Added to every URL's tokens as the join key for rules that have no tokens.
_WILDCARD_TOKEN = ""


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, group_index)


def _address(url: Column) -> Column:
    """Concatenate the lowercased host, the path and the query for rule matching."""
    return concat(
        _lower_ascii(_extract_url_part(url, 1)),
        _extract_url_part(url, 2),
        _extract_url_part(url, 3),
    )


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"(\p{Punct})", r"\\$1")


def _extract_complete_tokens(pattern: Column) -> Column:
    """Extract the alphanumeric tokens that cannot be part of a longer token in a matching URL."""
    token_regex = lit(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])")
    return regexp_extract_all(_lower_ascii(pattern), token_regex, 0)


def _build_rules(
    df: DataFrame, kind: str, rule: Column, regex: Column, tokens: Column
) -> DataFrame:
    return df.filter(col("action").isin(ALLOW, BLOCK) & rule.isNotNull()).select(
        rule.alias("rule"),
        lit(kind).alias("kind"),
        "action",
        regex.alias("regex"),
        tokens.alias("tokens"),
    )


def build_site_rules(df: DataFrame) -> DataFrame:
    """Build rules from ``action``, ``host`` and ``path``, each named by its host plus path.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. A null
    path is treated as empty. Rows with a null host or an action other than allow or block are
    dropped.
    """
    host = _lower_ascii("host")
    path = null_to_empty("path")
    regex = concat(
        lit(r"\A(?:[^/?]*\.)?"),
        _escape_regex(host),
        lit(r"(?![^/?])"),
        _escape_regex(path),
    )
    tokens = _extract_complete_tokens(concat(lit("."), host, lit("/"), path))
    return _build_rules(df, SITE, concat(host, path), regex, tokens)


def build_pattern_rules(df: DataFrame) -> DataFrame:
    """Build rules from ``action`` and ``pattern`` that match anywhere in the host, path and query.

    ``*`` matches any text, and ``^`` matches a non-alphanumeric character or either end. Matching
    is ASCII case-insensitive. Invalid rows are dropped as in :func:`build_site_rules`.
    """
    regex = _escape_regex(col("pattern"))
    # Atomic groups match each segment between wildcards at its earliest position without
    # backtracking. This loses no matches and keeps the time linear in the URL length.
    regex = replace(regex, lit(r"\*"), lit(")(?>.*?"))
    regex = replace(regex, lit(r"\^"), lit(r"(?:\A|[^a-z0-9]|\z)"))
    regex = concat(lit(r"(?is)\A(?>.*?"), regex, lit(")"))
    return _build_rules(
        df, PATTERN, col("pattern"), regex, _extract_complete_tokens(col("pattern"))
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Set each rule's ``token`` join key to its least frequent token in ``url_tokens``.

    Ties go to the longer token, and then to the one that sorts first.
    """
    rule_tokens = rules.withColumn("token", explode_outer("tokens")).fillna(
        {"token": _WILDCARD_TOKEN}
    )
    distinct_tokens = rule_tokens.select("token").distinct()
    distinct_tokens, size_bytes = measured(
        scratch_table, distinct_tokens, size_in_bytes(distinct_tokens)
    )
    matched_tokens = lookup_join(
        url_tokens, broadcast_if_small(distinct_tokens, size_bytes), "token", "semi"
    )
    sort_key = struct(zeroifnull("count"), -length("token"), "token")
    return (
        lookup_join(rule_tokens, matched_tokens.groupBy("token").count(), "token")
        .groupBy("rule", "kind", "action", "regex")
        .agg(min_by("token", sort_key).alias("token"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the highest-priority matching ``rule``, its
    ``rule_kind``, and the ``verdict``.

    Site rules take precedence over patterns, then longer rules, then block over allow, then the
    rule that sorts last. If no rule matches, the verdict is ``default``. A URL that is null or
    lacks ``://`` has an empty host and path. All rows are preserved, including duplicates; each
    distinct normalized URL is evaluated once, whatever its length. Empty input gives empty output,
    and existing columns with any of the five names are replaced.
    """
    url = col("row.url")
    normalized = pages.select(struct("*").alias("row")).withColumn(
        "address", _address(url)
    )
    address_tokens = split(_lower_ascii("address"), "[^a-z0-9]+")
    token = explode(array_union(address_tokens, lit([_WILDCARD_TOKEN])))
    priority = struct(col("kind") == SITE, length("rule"), "action", "rule", "kind")

    with ScratchWorkspace(pages.sparkSession) as workspace:
        url_tokens = workspace.table(
            normalized.select("address").distinct()
        ).withColumn("token", token)
        index = index_rules(rules, url_tokens)
        index, size_bytes = measured(workspace.table, index, size_in_bytes(index))
        best_matches = scratch_table(
            lookup_join(
                url_tokens, broadcast_if_small(index, size_bytes), "token", "inner"
            )
            .filter(rlike("address", "regex"))
            .groupBy("address")
            .agg(F.max(priority).alias("winner"))
        )

    added_columns = {
        "host": _lower_ascii(_extract_url_part(url, 1)),
        "path": _extract_url_part(url, 2),
        "rule": col("winner.rule"),
        "rule_kind": col("winner.kind"),
        "verdict": coalesce("winner.action", lit(default)),
    }
    passthrough_columns = {
        name: col("row")[name]
        for name in pages.columns
        if name.lower() not in added_columns
    }
    classified = lookup_join(normalized, best_matches, "address")
    return classified.select(
        *(
            column.alias(name)
            for name, column in (passthrough_columns | added_columns).items()
        )
    )

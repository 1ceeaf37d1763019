"""Validation rules from :mod:`shelfshift.model`, as predicates that are true on violation.

A rule is violated only when it evaluates to false, so nulls pass every rule except ``null``. Rules
are named ``<column>:<violation>``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    get,
    isnull,
    lit,
    when,
)

from shelfshift.functions.clock import age_on, day_literal
from shelfshift.functions.text import trimmed_length
from shelfshift.model import (
    EMPLOYEES,
    MAX_SHIFT_MINUTES,
    MIN_AGE,
    MIN_SHIFT_MINUTES,
    SHIFTS,
    Field,
    Table,
)
from shelfshift.operators.joins import all_not_null, is_true, flag_key_exists
from shelfshift.plans.roster.duty import shift_minutes
from shelfshift.sources.tables import Database

Rules = Mapping[str, Column]


def out_of_range(field: Field) -> Column:
    low, high = (lit(str(bound)).cast(field.type) for bound in field.bounds)
    return ~col(field.name).between(low, high)


def null_rules(table: Table) -> Rules:
    return {
        f"{field.name}:null": isnull(field.name)
        for field in table.fields
        if field.required
    }


def value_rules(table: Table, as_of_date: date) -> Rules:
    """Return the rules that depend only on a row's own values."""
    rules = {}
    for field in table.fields:
        if field.max_length:
            rules[f"{field.name}:blank"] = trimmed_length(field.name) == 0
            rules[f"{field.name}:too_long"] = (
                trimmed_length(field.name) > field.max_length
            )
        if field.bounds:
            rules[f"{field.name}:out_of_range"] = out_of_range(field)
    if table is EMPLOYEES:
        rules["birth_date:underage"] = (
            age_on("birth_date", day_literal(as_of_date)) < MIN_AGE
        )
    if table is SHIFTS:
        rules["end_ts:bad_length"] = ~shift_minutes().between(
            MIN_SHIFT_MINUTES, MAX_SHIFT_MINUTES
        )
    return rules


def with_parents(df: DataFrame, table: Table, db: Database) -> DataFrame:
    """Flag whether each foreign key exists in its parent table, for use by :func:`parent_rules`."""
    for field in table.foreign_keys:
        df = flag_key_exists(df, db[field.parent], field.name, f"{field.name}_found")
    return df


def parent_rules(table: Table) -> Rules:
    return {
        f"{field.name}:unknown": all_not_null(field.name) & ~col(f"{field.name}_found")
        for field in table.foreign_keys
    }


def violates_any(rules: Rules) -> Column:
    return is_true(reduce(or_, rules.values(), lit(False)))


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, such as a row's violated rules."""
    names = (
        when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return array_remove(array(*names), "")


def first_violation_kind(table: Table, as_of_date: date) -> Column:
    """Return a row's first violation kind (``null``, ``value``, ``reference``), or null if valid."""
    return (
        when(violates_any(null_rules(table)), "null")
        .when(violates_any(value_rules(table, as_of_date)), "value")
        .when(violates_any(parent_rules(table)), "reference")
    )


def first_by_precedence(column: str, precedence: Sequence[str]) -> Column:
    """Aggregate a group's values of ``column`` to the one that comes first in ``precedence``."""
    names = lit(list(precedence))
    return get(names, F.min(array_position(names, col(column))).cast("int") - 1)

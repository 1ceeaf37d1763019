"""Apply the read policy to file exports, for consumers who have folder access instead of a login.

Each distinct projection of an object is exported once, as ``<object>-<column>-<column>...``,
regardless of how many roles share it. The ``entitlements`` table maps roles to exports. Exports
and entitlements are published together, so a more restrictive policy takes effect atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    size,
    when,
)

from shelfshift.model import STORED_TABLES
from shelfshift.operators.joins import lookup_join, union_all
from shelfshift.plans.access.policy import role_permissions
from shelfshift.plans.inventory.reports import stock_matrix
from shelfshift.session import checkpoint
from shelfshift.sources.outputs import Output
from shelfshift.sources.tables import Source, open_database

STOCK_REPORT = "stock_matrix"
EXPORTED_COLUMNS = {
    **{table.name: table.columns for table in STORED_TABLES},
    STOCK_REPORT: ["product_name", "storage_address", "quantity"],
}


def resolve_entitlements(policy: DataFrame) -> DataFrame:
    """Return the ``export`` name for each ``role_name`` and each ``object_name`` it may select."""
    object_name = col("object_name")
    columns = coalesce(
        *(
            when(object_name == name, lit(cols))
            for name, cols in EXPORTED_COLUMNS.items()
        )
    )
    allowed_cols = array_except(columns, "denied_columns")
    return (
        role_permissions(policy)
        .filter(
            expr("action = 'select' AND granted AND NOT denied")
            & (size(allowed_cols) > 0)
        )
        .select(
            "role_name",
            object_name,
            concat_ws("-", object_name, allowed_cols).alias("export"),
        )
    )


def publish_role_extracts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export the tables and stock report that each role may select, excluding denied columns.

    Returns row and non-null value counts per role, object and column, read back from the output.
    Only serve exports from the latest version, as :func:`role_extract` does.
    """
    db = open_database(spark, source)
    entitlements = checkpoint(resolve_entitlements(db.access_policy))
    # Safe to collect: there are fewer than 200 possible projections, regardless of the policy.
    exports = {
        name: name.split("-")
        for (name,) in entitlements.select("export").distinct().collect()
    }
    if any(name == STOCK_REPORT for name, *_ in exports.values()):
        db = db.replacing(**{STOCK_REPORT: stock_matrix(spark, db)})
    tables = {
        export: db[name].select(*columns)
        for export, (name, *columns) in exports.items()
    }
    output = Output(spark, output_dir).publish({**tables, "entitlements": entitlements})

    def compute_export_counts(export: str) -> DataFrame:
        df = output.read(export)
        counts = map_from_arrays(lit(df.columns), array(*map(count, df.columns)))
        return df.agg(count("*").alias("row_count"), counts.alias("counts")).select(
            lit(export).alias("export"),
            "row_count",
            explode("counts").alias("column_name", "value_count"),
        )

    schema_template = entitlements.selectExpr(
        "export", "0L row_count", "'' column_name", "0L value_count"
    )
    counts = union_all([schema_template.limit(0), *map(compute_export_counts, exports)])
    return lookup_join(output.read("entitlements"), counts, "export", "inner").select(
        "role_name", "object_name", "column_name", "row_count", "value_count"
    )


def role_extract(
    spark: SparkSession, folder: str, role_name: str, object_name: str
) -> DataFrame:
    """Read a role's latest extract of an object, or raise ``PermissionError`` if not entitled."""
    output = Output(spark, folder)
    is_requested = (col("role_name") == role_name) & (col("object_name") == object_name)
    entitlement = output.read("entitlements").filter(is_requested).first()
    if entitlement is None:
        raise PermissionError(f"The role {role_name} may not select from {object_name}")
    return output.read(entitlement.export)

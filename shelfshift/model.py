"""The data model: stored tables and their constraints, change feeds and access control tables.

products <- stock_levels -> warehouses <- shifts <- shift_assignments -> employees -> job_positions
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

# The date the extracts were taken, used as the default as-of date for jobs.
EXTRACT_DATE = date(2024, 2, 1)

# Business limits. All ranges are inclusive.
MIN_SHIFT_MINUTES = 480
MAX_SHIFT_MINUTES = 1440
MIN_REST_MINUTES = 480
MIN_AGE = 18
QUANTITY_RANGE = (0, 32767)
SALARY_RANGE = (10000, 200000)
WEIGHT_RANGE = (Decimal("0.01"), Decimal("99999.99"))
DIMENSION_RANGE = (Decimal("0.01"), Decimal("999.99"))
TIME_RANGE = ("1900-01-01 00:00:00", "2079-06-06 23:59:00")

# Outcomes of a write.
ACCEPTED = "accepted"
DENIED = "denied"
CONSTRAINT_ERROR = "constraint"
OVERLAP_ERROR = "51001"
REST_ERROR = "51002"


@dataclass(frozen=True)
class Field:
    """A column of a stored table and its constraints.

    A string with a ``max_length`` must also be non-blank. ``parent`` marks a foreign key and names
    the referenced table, whose key column has the same name. ``stored_type`` is the narrower type
    used after validation, where extracts need a wider one to hold invalid values.
    """

    name: str
    type: str
    required: bool = True
    unique: bool = False
    max_length: int | None = None
    bounds: tuple | None = None
    parent: str | None = None
    stored_type: str | None = None


@dataclass(frozen=True)
class Table:
    """A stored table definition. Single-column primary keys are auto-incremented."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def id(self) -> str:
        """The first primary key column."""
        return self.key[0]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def attributes(self) -> list[Field]:
        """The user-entered columns: all except primary and foreign keys."""
        return [
            field
            for field in self.fields
            if field.name not in self.key and not field.parent
        ]

    @property
    def unique_column(self) -> str | None:
        return next((field.name for field in self.fields if field.unique), None)


PRODUCTS = Table(
    "products",
    key=("product_id",),
    fields=(
        Field("product_id", "bigint"),
        Field("product_name", "string", max_length=50, unique=True),
        Field("weight", "decimal(7,2)", bounds=WEIGHT_RANGE),
        Field("length", "decimal(5,2)", bounds=DIMENSION_RANGE),
        Field("height", "decimal(5,2)", bounds=DIMENSION_RANGE),
        Field("width", "decimal(5,2)", bounds=DIMENSION_RANGE),
    ),
)
WAREHOUSES = Table(
    "warehouses",
    key=("storage_id",),
    fields=(
        Field("storage_id", "bigint"),
        Field("storage_address", "string", max_length=255, unique=True),
    ),
)
STOCK_LEVELS = Table(
    "stock_levels",
    key=("storage_id", "product_id"),
    fields=(
        Field("storage_id", "bigint", parent="warehouses"),
        Field("product_id", "bigint", parent="products"),
        Field("quantity", "int", bounds=QUANTITY_RANGE, stored_type="smallint"),
    ),
)
JOB_POSITIONS = Table(
    "job_positions",
    key=("position_id",),
    fields=(
        Field("position_id", "bigint"),
        Field("position_name", "string", required=False, max_length=50),
        Field("salary", "decimal(9,2)", required=False, bounds=SALARY_RANGE),
    ),
)
EMPLOYEES = Table(
    "employees",
    key=("employee_id",),
    fields=(
        Field("employee_id", "bigint"),
        Field("last_name", "string", max_length=50),
        Field("first_name", "string", max_length=50),
        Field("birth_date", "date"),
        Field("hire_date", "date"),
        Field("position_id", "bigint", parent="job_positions"),
    ),
)
SHIFTS = Table(
    "shifts",
    key=("shift_id",),
    fields=(
        Field("shift_id", "bigint"),
        Field("begin_ts", "timestamp_ntz", bounds=TIME_RANGE),
        Field("end_ts", "timestamp_ntz", bounds=TIME_RANGE),
        Field("storage_id", "bigint", parent="warehouses"),
    ),
)
SHIFT_ASSIGNMENTS = Table(
    "shift_assignments",
    key=("employee_id", "shift_id"),
    fields=(
        Field("employee_id", "bigint", parent="employees"),
        Field("shift_id", "bigint", parent="shifts"),
    ),
)

# In dependency order: parent tables come before their children.
STORED_TABLES = (
    PRODUCTS,
    WAREHOUSES,
    STOCK_LEVELS,
    JOB_POSITIONS,
    EMPLOYEES,
    SHIFTS,
    SHIFT_ASSIGNMENTS,
)
# Tables with a single-column surrogate key. These are the targets of master_changes.
MASTER_TABLES = tuple(table for table in STORED_TABLES if len(table.key) == 1)

SCHEMAS = {
    **{table.name: table.schema for table in STORED_TABLES},
    "stock_changes": """
        change_id bigint, statement_id bigint, changed_at timestamp_ntz,
        received_at timestamp_ntz, principal string, action string,
        storage_id bigint, product_id bigint, quantity int""",
    "roster_changes": """
        change_id bigint, batch_no int, statement_id bigint, changed_at timestamp_ntz,
        principal string, table_name string, action string,
        shift_id bigint, storage_id bigint, begin_ts timestamp_ntz, end_ts timestamp_ntz,
        employee_id bigint, old_employee_id bigint, old_shift_id bigint""",
    "master_changes": """
        change_id bigint, statement_id bigint, changed_at timestamp_ntz,
        principal string, table_name string, action string,
        product_id bigint, storage_id bigint, position_id bigint, employee_id bigint,
        shift_id bigint, literals array<struct<name: string, value: string>>""",
    "access_policy": """
        entry_id bigint, entry_kind string, role_name string, principal string, action string,
        schema_name string, object_name string, object_kind string, column_name string""",
    "access_requests": """
        request_id bigint, requested_at timestamp_ntz, principal string, action string,
        object_name string, column_name string, product_id bigint, employee_id bigint""",
}


def get_child_tables(parent: Table) -> list[Table]:
    """Return the tables with a foreign key to ``parent``."""
    return [
        table
        for table in STORED_TABLES
        if any(field.parent == parent.name for field in table.fields)
    ]

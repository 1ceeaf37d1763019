"""Tests for lookup tables, strict publishing, role extracts and archiving. Roles and logins are fictional."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfshift import Output, open_database
from shelfshift.cli import REJECTED_STATUS, main
from shelfshift.operators.joins import lookup_join
from shelfshift.plans.inventory.reports import product_total
from shelfshift.plans.publishing.archive import archive_roster
from shelfshift.plans.publishing.extracts import publish_role_extracts, role_extract
from shelfshift.plans.publishing.lookups import look_up, publish_lookup_tables
from shelfshift.plans.publishing.strict import (
    WriteRejected,
    publish_or_fail,
    publish_upload,
)
from shelfshift.plans.roster.reports import latest_shift_end
from shelfshift.plans.writes.stock import merge_stock
from shelfshift.plans.writes.uploads import delete_assignments
from shelfshift.sources import layouts
from shelfshift.sources.layouts import LOOKUP_LAYOUTS
from tests.support import (
    assert_same_rows,
    march_time,
    make_change,
    get_file_io_bytes,
    make_assignment,
    collect_plan_metrics,
    make_shift,
)
from tests.test_reruns import stopped
from tests.test_worked_examples import _make_warehouse_tables


def _open_updated_database(spark, data, output_dir):
    return open_database(spark, data.folder).replacing(
        **Output(spark, output_dir).input_tables()
    )


def test_lookups_return_exactly_the_matching_rows(spark, data, tmp_path):
    publish_lookup_tables(spark, data.folder, tmp_path)
    source_db = open_database(spark, data.folder)
    published_db = _open_updated_database(spark, data, tmp_path)
    for name, layout in LOOKUP_LAYOUTS.items():
        assert_same_rows(published_db[name], source_db[name])
        assert Output(spark, tmp_path).read(name).columns == source_db[name].columns
        sample_keys = [key for (key,) in source_db[name].select(layout.key()).take(1)]
        for key in [*sample_keys, None, -7]:
            expected = source_db[name].filter(layout.key().eqNullSafe(key))
            assert_same_rows(look_up(spark, tmp_path, name, key), expected)


def test_lookup_on_large_tables_prunes_most_files_and_rows(
    spark, tmp_path, monkeypatch
):
    num_rows = 600_000
    monkeypatch.setattr(layouts, "ROWS_PER_BUCKET", num_rows // 8)
    begin_expr = (
        "TIMESTAMP_NTZ '2020-01-01' + make_interval(0, 0, 0, pmod(hash(id), 700))"
    )
    df = spark.range(num_rows).selectExpr(
        "id",
        "if(id % 3 = 0, 0, pmod(xxhash64(id), 50000)) AS key",
        f"{begin_expr} AS begin_ts",
    )
    tables = {
        "stock_levels": df.selectExpr("id storage_id", "key product_id", "1 quantity"),
        "shift_assignments": df.selectExpr("key employee_id", "id shift_id"),
        "shifts": df.selectExpr(
            "id shift_id", "begin_ts", "begin_ts end_ts", "key storage_id"
        ),
    }
    publish_lookup_tables(spark, tables, tmp_path)
    id_columns = {"products": "product_id", "employees": "employee_id"}
    db = Output(spark, tmp_path).input_tables() | {
        n: spark.range(9).toDF(id_columns[n]) for n in id_columns
    }
    files = list(Path(tmp_path).rglob("part-*.parquet"))

    for build_query in (
        lambda: look_up(spark, tmp_path, "shift_assignments", 7),
        lambda: look_up(spark, tmp_path, "shifts", 202102),
        lambda: product_total(spark, db, 7),
    ):
        rows, rows_scanned = collect_plan_metrics(spark, build_query, ("Scan parquet",))
        _, files_read = collect_plan_metrics(
            spark, build_query, ("Scan parquet",), "numFiles"
        )
        assert (
            rows
            and sum(rows_scanned) < num_rows / 20
            and sum(files_read) <= 3 < len(files) / 10
        )
    assert_same_rows(
        latest_shift_end(spark, db, 7), latest_shift_end(spark, db | tables, 7)
    )
    for file in files:
        if "stock_levels" in str(file):
            product_ids = pq.read_table(file)["product_id"].to_pylist()
            assert (
                product_ids == sorted(product_ids) and len(product_ids) < num_rows / 4
            )


@pytest.mark.parametrize(
    "job, name, columns",
    [
        (
            merge_stock,
            "stock_levels",
            ["id storage_id", "key product_id", "1 quantity"],
        ),
        (delete_assignments, "shift_assignments", ["key employee_id", "id shift_id"]),
    ],
)
def test_lookup_on_write_job_output_prunes_most_rows(
    spark, empty, tmp_path, job, name, columns
):
    num_rows = 600_000
    df = spark.range(num_rows, numPartitions=4).selectExpr(
        "id", "pmod(xxhash64(id), 5000) AS key"
    )
    db = open_database(spark, empty.folder).replacing(**{name: df.selectExpr(*columns)})
    job(spark, db, tmp_path)
    rows, rows_scanned = collect_plan_metrics(
        spark, lambda: look_up(spark, tmp_path, name, 2500), ("Scan parquet",)
    )
    assert_same_rows(rows, db.look_up(name, 2500))
    assert rows and sum(rows_scanned) < num_rows / 20


def test_lookup_tables_are_replaced_atomically(spark, messy, empty, tmp_path):
    publish_lookup_tables(spark, messy.folder, tmp_path)
    with stopped("before"):
        publish_lookup_tables(spark, empty.folder, tmp_path)
    assert _open_updated_database(spark, empty, tmp_path).shifts.count() == len(
        messy["shifts"]
    )
    publish_lookup_tables(spark, empty.folder, tmp_path)
    assert _open_updated_database(spark, messy, tmp_path).shifts.isEmpty()


@pytest.fixture
def uploads(make_data):
    """Upload 1 reschedules shift 1 and staffs a new shift in its slot. The others violate a rule."""
    rows = [
        (1, "shifts", "update", make_shift(1, "20 08:00", "20 16:00")),
        (1, "shifts", "insert", make_shift(20, "09 08:00", "09 16:00")),
        (1, "shift_assignments", "insert", make_assignment(1, 20)),
        (2, "shifts", "insert", make_shift(21, "20 16:00", "21 00:00")),
        (2, "shifts", "insert", make_shift(22, "25 08:00", "25 16:00")),
        (2, "shift_assignments", "insert", make_assignment(99, 22)),
        (3, "shifts", "insert", make_shift(23, "20 23:59", "21 08:00")),
        (3, "shift_assignments", "insert", make_assignment(2, 23)),
        (3, "shift_assignments", "insert", make_assignment(5, 23)),
    ]
    feed = [
        make_change(table, action, batch_no=n, **row) for n, table, action, row in rows
    ]
    return make_data(**_make_warehouse_tables(), roster_changes=feed + feed).folder


def test_strict_publish_is_atomic_and_raises_on_violations(spark, uploads, tmp_path):
    with stopped("before"):
        publish_upload(spark, uploads, 1, tmp_path)
    assert not Output(spark, tmp_path).versions
    for _ in range(2):
        assert_same_rows(
            publish_upload(spark, uploads, 1, tmp_path), [(1, "published", 0, 10, 21)]
        )

    for batch_no, code, violation in [(2, "51001", (None, 21)), (3, "51002", (2, 23))]:
        with pytest.raises(WriteRejected, match=code) as exc_info:
            publish_upload(spark, uploads, batch_no, tmp_path)
        assert (exc_info.value.code, exc_info.value.count) == (code, 1)
        assert_same_rows(
            exc_info.value.violations.select("employee_id", "shift_id"), [violation]
        )
    with pytest.raises(LookupError):
        publish_upload(spark, uploads, 4, tmp_path)
    assert len(Output(spark, tmp_path).versions) == 1


def test_cli_fails_and_saves_violations_for_rejected_upload(
    spark, uploads, tmp_path, capsys
):
    output_dir = str(tmp_path / "roster")
    save_dir = str(tmp_path / "offenders")
    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                "publish_upload",
                uploads,
                "--batch-no=2",
                "--output-dir",
                output_dir,
                "--save",
                save_dir,
            ]
        )
    assert (
        exc_info.value.code == REJECTED_STATUS
        and "constraint" in capsys.readouterr().err
    )
    assert_same_rows(spark.read.parquet(save_dir).select("employee_id"), [(99,)])
    assert not Path(output_dir).exists()


def test_validation_uses_current_times_of_rescheduled_shift(spark, make_data):
    rows = [
        ("shifts", "update", make_shift(1, "20 08:00", "20 16:00")),
        ("shifts", "update", make_shift(1, "25 08:00", "25 16:00")),
        ("shifts", "insert", make_shift(2, "20 08:00", "20 16:00")),
        ("shifts", "insert", make_shift(3, "25 16:00", "26 00:00")),
        ("shifts", "insert", make_shift(4, "15 08:00", "15 16:00")),
        ("shift_assignments", "insert", make_assignment(1, 7)),
        ("shift_assignments", "insert", make_assignment(1, 8)),
    ]
    other_warehouse_shifts = [
        make_shift(7, "01 17:00", "02 01:00", 2),
        make_shift(8, "25 17:00", "26 01:00", 2),
    ]
    data = make_data(
        warehouses=[dict(storage_id=1)],
        employees=[dict(employee_id=1)],
        shifts=[
            make_shift(1, "01 08:00", "01 16:00"),
            make_shift(9, "03 08:00", "17 08:00"),
            *other_warehouse_shifts,
        ],
        shift_assignments=[make_assignment(1, 1)],
        roster_changes=[
            make_change(*operation, batch_no=n, **row)
            for n, (*operation, row) in enumerate(rows)
        ],
    )
    outcomes = publish_or_fail(spark, data.folder).select("batch_no", "outcome")
    expected = ["published"] * 3 + ["51001", "51001", "published", "51002"]
    assert_same_rows(outcomes, enumerate(expected))


def _generate_long_history(spark, num_rows: int) -> dict:
    """Generate daily shifts for 500 warehouses up to March 1st, with one employee per shift."""
    begin_expr = (
        "TIMESTAMP_NTZ '2024-03-01 08:00' - make_interval(0, 0, 0, int(id DIV 500))"
    )
    df = spark.range(num_rows, numPartitions=1).selectExpr(
        "xxhash64(id) AS shift_id",
        f"{begin_expr} AS begin_ts",
        f"{begin_expr} + INTERVAL 8 HOURS AS end_ts",
        "id % 500 AS storage_id",
        "id % 250000 AS employee_id",
    )
    return {
        "shifts": df.drop("employee_id"),
        "shift_assignments": df.select("employee_id", "shift_id"),
    }


def _parquet_size_bytes(folder) -> int:
    return sum(file.stat().st_size for file in Path(folder).rglob("part-*.parquet"))


def test_small_strict_publish_avoids_full_history_scan(spark, make_data, tmp_path):
    feed = [
        make_change(
            "shifts", "insert", batch_no=1, **make_shift(1, "09 08:00", "09 16:00")
        ),
        make_change(
            "shifts", "insert", batch_no=2, **make_shift(2, "01 23:59", "02 08:00")
        ),
        make_change("shift_assignments", "insert", batch_no=2, **make_assignment(1, 2)),
    ]
    parent_tables = dict(
        warehouses=[dict(storage_id=1)], employees=[dict(employee_id=1)]
    )
    db = open_database(spark, make_data(**parent_tables, roster_changes=feed).folder)

    def measure_bytes_read(num_rows: int) -> int:
        output_dir = tmp_path / str(num_rows)
        publish_upload(
            spark,
            db.replacing(**_generate_long_history(spark, num_rows)),
            1,
            output_dir,
        )
        bytes_before, _ = get_file_io_bytes(spark)
        with pytest.raises(WriteRejected, match="51002"):
            publish_upload(spark, db, 2, output_dir)
        return get_file_io_bytes(spark)[0] - bytes_before

    small_scan_bytes = measure_bytes_read(250_000)
    large_scan_bytes = measure_bytes_read(2_000_000)
    assert (
        large_scan_bytes < 2 * small_scan_bytes
        and large_scan_bytes < _parquet_size_bytes(tmp_path / "2000000") / 10
    )


def _make_policy_rule(kind: str, role_name: str, **scope) -> dict:
    return dict(entry_kind=kind, role_name=role_name, action="select", **scope)


def test_extracts_exclude_denied_data_and_reflect_stricter_policy(
    spark, make_data, tmp_path
):
    policy = [
        dict(
            entry_kind="object",
            schema_name="staff",
            object_name=name,
            object_kind="table",
        )
        for name in ("job_positions", "shift_assignments")
    ]
    policy += [
        _make_policy_rule("grant", role, schema_name="staff")
        for role in ("hr", "audit", "../desk")
    ]
    policy += [
        _make_policy_rule("deny", "../desk", schema_name="staff", column_name="salary")
    ]
    permissive_data = make_data(**_make_warehouse_tables() | dict(access_policy=policy))
    policy += [
        _make_policy_rule("deny", role, object_name="job_positions")
        for role in ("hr", "audit")
    ]
    restrictive_data = make_data(
        **_make_warehouse_tables() | dict(access_policy=policy)
    )

    def list_extract_files(role_name: str) -> list[str]:
        return role_extract(spark, tmp_path, role_name, "job_positions").inputFiles()

    assert publish_role_extracts(spark, permissive_data.folder, tmp_path).count() == 14
    assert spark.read.parquet(*list_extract_files("../desk")).columns == [
        "position_id",
        "position_name",
    ]
    with stopped("before"):
        publish_role_extracts(spark, restrictive_data.folder, tmp_path)
    assert list_extract_files("hr") == list_extract_files("audit")

    publish_role_extracts(spark, restrictive_data.folder, tmp_path)
    with pytest.raises(PermissionError):
        list_extract_files("hr")
    exported_files = Path(Output(spark, tmp_path).latest.folder).rglob("part-*.parquet")
    assert all("salary" not in pq.read_schema(file).names for file in exported_files)


def test_archiving_preserves_all_rows_and_keeps_latest_shifts_live(
    spark, messy, tmp_path
):
    source_db = open_database(spark, messy.folder)

    def archive_and_count(source, cutoff_day: str) -> int:
        archive_roster(spark, source, tmp_path, march_time(f"{cutoff_day} 00:00"))
        output = Output(spark, tmp_path)
        live_db = _open_updated_database(spark, messy, tmp_path)
        shifts, assignments = map(
            output.read_all, ("archived_shifts", "archived_assignments")
        )
        assert_same_rows(shifts.union(live_db.shifts), source_db.shifts)
        assert_same_rows(
            assignments.union(live_db.shift_assignments), source_db.shift_assignments
        )
        assert_same_rows(
            assignments,
            lookup_join(source_db.shift_assignments, shifts, "shift_id", "semi"),
        )
        assert_same_rows(
            latest_shift_end(spark, live_db), latest_shift_end(spark, source_db)
        )
        return shifts.count()

    first_count = archive_and_count(source_db, "05")
    with stopped("before"):
        archive_roster(spark, source_db, tmp_path, march_time("30 00:00"))
    assert archive_and_count(source_db, "02") == first_count
    second_count = archive_and_count(source_db, "10")
    assert (
        0
        < first_count
        < second_count
        < archive_and_count(_open_updated_database(spark, messy, tmp_path), "30")
    )


def test_archiving_live_roster_avoids_full_archive_scan(spark, make_data, tmp_path):
    live_data = make_data(
        shifts=[make_shift(1, "09 08:00", "09 16:00")],
        shift_assignments=[make_assignment(1, 1)],
    )
    db = open_database(spark, live_data.folder)
    archive_roster(
        spark,
        db.replacing(**_generate_long_history(spark, 200_000)),
        tmp_path,
        march_time("05 00:00"),
    )

    bytes_before, _ = get_file_io_bytes(spark)
    assert_same_rows(
        archive_roster(spark, db, tmp_path, march_time("20 00:00")),
        [(1, "archived", 1)],
    )
    assert (
        get_file_io_bytes(spark)[0] - bytes_before < _parquet_size_bytes(tmp_path) / 10
    )


def test_shift_is_archivable_eight_hours_after_both_begin_and_end(spark, make_data):
    shifts = [
        make_shift(1, "09 08:00", "09 22:00"),
        make_shift(2, "09 08:00", "09 22:01"),
    ]
    shifts += [
        make_shift(3, "09 23:00", "08 08:00"),
        make_shift(4, "01 08:00", "01 16:00"),
    ]
    shifts += [
        dict(shifts[-1], shift_id=5),
        dict(shifts[-1], shift_id=6, begin_ts=None),
    ]
    data = make_data(
        employees=[dict(employee_id=1)],
        shifts=shifts,
        shift_assignments=[
            make_assignment(1, 4),
            make_assignment(1, 5),
            make_assignment(7, 1),
            make_assignment(7, 1),
            make_assignment(None, 1),
        ],
    )
    statuses = ["archived", "live", "live", "latest", "latest", "live"]
    assert_same_rows(
        archive_roster(spark, data.folder, cutoff=march_time("10 06:00")),
        zip(range(1, 7), statuses, [3, 0, 0, 1, 1, 0]),
    )

"""Tests for the CLI and the scratch storage used for intermediate results."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from shelfshift.cli import JOBS, main
from shelfshift.session import ScratchWorkspace, get_shared_folder
from tests.support import assert_same_rows, make_change


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["--help"])
    help_text = capsys.readouterr().out
    assert exc_info.value.code == 0 and all(name in help_text for name in JOBS)


def test_required_job_parameter_becomes_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["employee_shifts", "anywhere"])
    assert "--employee-id" in capsys.readouterr().err


def test_after_option_reads_merged_stock_and_fails_without_input_tables(
    spark, make_data, tmp_path
):
    stock_rows = [
        dict(storage_id=1, product_id=n, quantity=q)
        for n, q in [(1, 5), *[(2, 2**31 - 1)] * 3]
    ]
    data = make_data(
        warehouses=[dict(storage_id=1)],
        products=[dict(product_id=1), dict(product_id=2)],
        stock_levels=stock_rows,
        stock_changes=[
            make_change("stock_levels", "update", **stock_rows[0] | dict(quantity=9))
        ],
    )
    merged_dir, staged_dir, totals_dir = (
        str(tmp_path / name) for name in ("merged", "staged", "totals")
    )
    main(["merge_stock", data.folder, "--output-dir", merged_dir])
    main(["product_total", data.folder, "--after", merged_dir, "--save", totals_dir])
    assert_same_rows(spark.read.parquet(totals_dir), [(1, 9), (2, 3 * (2**31 - 1))])

    main(["stage_shift_literals", data.folder, "--output-dir", staged_dir])
    with pytest.raises(FileNotFoundError, match="no table"):
        main(["product_total", data.folder, "--after", staged_dir])


def test_workspace_cleans_up_its_tables_on_exit(spark):
    with ScratchWorkspace(spark) as workspace:
        df, num_rows = workspace.counted(spark.range(5))
        files = [Path(name.removeprefix("file://")) for name in df.inputFiles()]
        assert num_rows == df.count() == 5 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert Path(get_shared_folder(spark).removeprefix("file:")).exists()


def test_shared_folder_is_under_session_checkpoint_dir(spark):
    folder = get_shared_folder(spark)
    assert Path(folder.removeprefix("file:")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert get_shared_folder(spark) == folder


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)

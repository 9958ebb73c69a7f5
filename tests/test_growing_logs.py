"""Tests for incremental refreshes of changing result files. All results and malformed lines are synthetic."""

import gzip
import os
from unittest import mock

import pytest

from casesift.plans.growing_logs import FileReports, refresh_result_files
from casesift.plans.logs import salvage_result_files
from casesift.sources.keyed import KeyedTable
from casesift.sources.tables import read_table
from tests.comparing import assert_rows_equal
from tests.test_damaged_logs import MALFORMED_LINES, make_log_line

BEST_CONFIG_COLUMNS = ("file_name", "n_short", "n_accepted", "arch", "roc_auc")


@pytest.fixture
def files(tmp_path):
    (input_dir := tmp_path / "files").mkdir()
    return input_dir


@pytest.fixture
def reports(spark, tmp_path) -> FileReports:
    return FileReports(spark, str(tmp_path / "reports"))


@pytest.fixture
def refresh(spark, files, reports):
    return lambda: refresh_result_files(spark, str(files), reports.output)


def test_incremental_refresh_matches_full_reload_after_appends_rewrites_and_deletes(
    spark, files, reports, refresh, tmp_path
):
    higher_auc_line = make_log_line(arch="4_1", roc_auc="0.9")
    (files / "grows 100%.csv").write_text(f"{make_log_line()}\n{higher_auc_line[:20]}")
    (files / "restarts.csv").write_text(
        "\n".join([make_log_line(), higher_auc_line, *MALFORMED_LINES])
    )
    (files / "stays.val_results.csv").write_text(
        "\n".join([make_log_line(), *MALFORMED_LINES, *MALFORMED_LINES])
    )
    for name in ("goes.csv", "is emptied.csv", "is blanked.csv"):
        (files / name).write_text(f"{make_log_line()}\n0,val")
    assert ("grows 100%.csv", 1, 1, "2_1", 0.8) in refresh().select(
        *BEST_CONFIG_COLUMNS
    ).collect()

    with (files / "grows 100%.csv").open("a") as log:
        log.write(higher_auc_line[20:])
    (files / "restarts.csv").write_text(make_log_line(roc_auc="0.5"))
    (files / "goes.csv").unlink()
    (files / "is emptied.csv").write_text("")
    (files / "is blanked.csv").write_text("\n")
    (files / "comes.csv").write_text(make_log_line(arch='"a\nb"'))
    summary = refresh().collect()

    full_reload_dir = str(tmp_path / "afresh")
    assert len(summary) == 4
    assert_rows_equal(salvage_result_files(spark, str(files), full_reload_dir), summary)
    assert_rows_equal(
        reports.ranking(), read_table(spark, f"{full_reload_dir}/ranking").collect()
    )
    quarantine_df = read_table(spark, f"{full_reload_dir}/quarantine")
    assert_rows_equal(
        reports.quarantine(),
        quarantine_df.groupBy(quarantine_df.columns).count().collect(),
    )


def test_refresh_skips_unchanged_files(files, refresh, monkeypatch):
    monkeypatch.setattr("casesift.sources.file_changes.NAMES_PER_BATCH", 1)
    (gzip_file := files / "old.csv.gz").write_bytes(
        gzip.compress(make_log_line().encode())
    )
    refresh()
    # Corrupt the file so that any read would fail, but preserve its size and modification time.
    original_stat = gzip_file.stat()
    gzip_file.write_bytes(b"x" * original_stat.st_size)
    os.utime(gzip_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    (files / "new.csv").write_text('0,val,"2_')
    (files / "newer.csv").write_text(make_log_line(arch="1"))
    expected = [
        ("old.csv.gz", 0, 1, "2_1", 0.8),
        ("new.csv", 1, 0, None, None),
        ("newer.csv", 0, 1, "1", 0.8),
    ]
    assert_rows_equal(refresh().select(*BEST_CONFIG_COLUMNS), expected)


def test_refresh_recovers_from_failure_and_skips_merge_when_up_to_date(
    files, reports, refresh
):
    assert refresh().collect() == []
    (files / "a.csv").write_text(f"{make_log_line()}\n0,val")
    with mock.patch(
        "casesift.plans.growing_logs.summarise_files", side_effect=OSError
    ), pytest.raises(OSError):
        refresh()
    assert reports.ranking().collect() == reports.quarantine().collect() == []

    refresh()
    with mock.patch.object(KeyedTable, "merge") as mock_merge:
        assert_rows_equal(
            refresh().select(*BEST_CONFIG_COLUMNS), [("a.csv", 1, 1, "2_1", 0.8)]
        )
    mock_merge.assert_not_called()
    assert_rows_equal(reports.quarantine(), [("a.csv", "short", "0,val", 1)])

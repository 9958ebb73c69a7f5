"""Tests for result files and logs with malformed lines. All results and malformed lines are synthetic."""

import pytest
from pyspark.sql import functions as F

from casesift.operators.experiments import RESULT_COLUMNS
from casesift.plans.logs import (
    salvage_result_files,
    search_report,
    single_search_report,
)
from casesift.sources.tables import read_table
from tests.comparing import assert_rows_equal

CELLS = dict(
    zip(
        RESULT_COLUMNS[2:],
        "0,val,2_1,0.01,1,10000,0,0.8,0.7,0.9,0.8,9,1,3,7".split(","),
    )
)


def make_log_line(**overrides: str) -> str:
    return ",".join((CELLS | overrides).values())


VALID_LINES = [
    make_log_line(),
    make_log_line(),
    make_log_line(
        fold="1.0", n_iter=" 1e4", roc_auc=".6", sens="", spec="NaN", tp='"7"'
    ),
]
MALFORMED_LINES = {
    "0,val,2_1,0.01,1,10000,0,0.": "short",
    '0,val,"2_': "short",
    "\0\0\0": "short",
    make_log_line(cost="0.5"): "long",
    make_log_line() + ",0,0,0,0": "long",
    "0,val,2_1,0.0" + make_log_line(): "long",
    **{
        make_log_line(n_iter=text): "unreadable"
        for text in ("10000.7", "1e-30", "1e19", "inf", "0x10", "1_0")
    },
    **{
        make_log_line(roc_auc=text): "unreadable"
        for text in ("0.8.1", "?", "1d", "-", "０", "0.8\t")
    },
    make_log_line(fold="0.5"): "unreadable",
    make_log_line(fold="3000000000"): "unreadable",
    make_log_line(tn="9007199254740993.5"): "unreadable",
}


def test_malformed_lines_are_counted_per_file_quarantined_and_excluded_from_means(
    spark, tmp_path
):
    input_dir = tmp_path / "files"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    (input_dir / "a.val_results.csv").write_text(
        "\r\n".join([",".join(CELLS), *MALFORMED_LINES, "", *VALID_LINES])
    )
    (input_dir / "a.train_results.csv").write_text(
        "\n".join(
            [make_log_line(), make_log_line(n_iter="9007199254740993.0", cost="inf")]
        )
    )
    (input_dir / "lost.val_results.csv").write_text("0,val")
    expected = [
        ("a.val_results.csv", 3, 3, 15, 3, "2_1", 0.01, 1.0, 10_000, 0.0, 2, 0.7),
        ("a.train_results.csv", 1, 0, 0, 1, "2_1", 0.01, 1.0, 2**53 + 1, 0.0, 1, 0.8),
        ("lost.val_results.csv", 1, 0, 0, 0, *[None] * 7),
    ]
    assert_rows_equal(salvage_result_files(spark, str(input_dir), output_dir), expected)

    ranking_df = single_search_report(
        spark, str(input_dir / "a.val_results.csv"), output_dir
    )
    assert_rows_equal(
        ranking_df.select("n_rows", "roc_auc", "sens", "tp"), [(2, 0.7, 0.7, 7.0)]
    )
    quarantined = [
        ("a.val_results.csv", reason, text) for text, reason in MALFORMED_LINES.items()
    ]
    assert_rows_equal(read_table(spark, f"{output_dir}/quarantine"), quarantined)


def test_search_report_excludes_malformed_lines_from_log_with_header(spark, tmp_path):
    lines = [f"7,fine,{text}," for text in (*VALID_LINES, *MALFORMED_LINES)]
    (tmp_path / "log.csv").write_text("\n".join([",".join(RESULT_COLUMNS), *lines]))
    ranking_df = search_report(spark, str(tmp_path / "log.csv"), str(tmp_path))
    assert_rows_equal(
        ranking_df.select("search_id", "dataset", "n_rows", "roc_auc"),
        [(7, "val", 2, 0.7)],
    )
    reason_counts_df = (
        read_table(spark, str(tmp_path / "quarantine"))
        .groupBy("reason")
        .agg(F.count("*"))
    )
    assert_rows_equal(reason_counts_df, [("short", 3), ("long", 3), ("unreadable", 15)])


def test_search_report_rejects_log_with_reordered_columns(spark, tmp_path):
    (tmp_path / "log.csv").write_text(",".join(reversed(RESULT_COLUMNS)))
    with pytest.raises(Exception, match="another kind of log"):
        search_report(spark, str(tmp_path / "log.csv"))

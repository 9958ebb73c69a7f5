"""Tests for importing tables from CSV files with headers. All files and malformed records are synthetic."""

import csv
import math
import random
from datetime import date, datetime
from pathlib import Path

import pytest
from casesift.plans.imports import import_csv_table
from casesift.session import defaults
from casesift.sources.tables import read_table
from tests.comparing import assert_rows_equal


def write_input_files(base_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (file := base_dir / "files" / name).parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode())
    return str(base_dir / "files")


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    header = 'arch.,"acc, all",reason'
    files = {
        "a/log.csv": f'\ufeff{header}\r\n2_1,0.5,"say ""a,b"""\r\n\r\n{header}\r\n1,?,""\r\n',
        "b/log.csv": "\n Reason ,ARCH.,\n,1,7\n,1,7\n",
        "c.csv": "arch.,ac",
        "d.csv": "",
    }
    df = import_csv_table(spark, write_input_files(tmp_path, files))
    assert df.dtypes == [
        ("arch.", "string"),
        ("acc, all", "double"),
        ("reason", "string"),
        ("_c2", "bigint"),
    ]
    assert_rows_equal(
        df,
        [
            ("2_1", 0.5, 'say "a,b"', None),
            ("1", None, "", None),
            *[("1", None, None, 7)] * 2,
        ],
    )


def test_schema_inference_picks_narrowest_lossless_type(spark, tmp_path):
    timestamps = "2024-01-02", "2024-01-02 03:04", "2024-01-02T03:04:05.000006"
    columns = {
        "whole": ("bigint", {" +7 ": 7, str(2**63 - 1): 2**63 - 1, "NaN": None}),
        "decimal": ("double", {"7": 7.0, ".5e1": 5.0, "-inf": -math.inf}),
        "zeros": ("string", {"7": "7", "007": "007", "?": "?"}),
        "huge": ("string", {"7": "7", str(2**63): str(2**63), "": None}),
        "day": ("date", {"2024-02-29": date(2024, 2, 29), "?": None, "": None}),
        "time": (
            "timestamp_ntz",
            {text: datetime.fromisoformat(text) for text in timestamps},
        ),
        "flag": ("boolean", {"TRUE": True, "false": False, "": None}),
        "mixed": ("string", {"1": "1", "true": "true", "2024-01-02": "2024-01-02"}),
    }
    lines = [columns, *zip(*(cells for _, cells in columns.values()))]
    df = import_csv_table(
        spark,
        write_input_files(tmp_path, {"types.csv": "\n".join(map(",".join, lines))}),
    )
    assert df.dtypes == [(name, dtype) for name, (dtype, _) in columns.items()]
    assert_rows_equal(df, zip(*(cells.values() for _, cells in columns.values())))


def test_large_file_is_partitioned_and_malformed_lines_are_quarantined_with_line_numbers(
    spark, tmp_path
):
    malformed_lines = {
        "1,0.": ("short", None),
        "1,0.5,2024-01-01,a,b": ("long", None),
        "1.5,0.5,2024-01-01,a": ("unreadable", ["id"]),
        "1,0.8.1,2024-02-30,a": ("unreadable", ["auc", "day"]),
        "1,2d,2024-01,a": ("unreadable", ["auc", "day"]),
        '1,0.5,2024-01-01,"cut': ("unreadable", ["note"]),
    }
    rng = random.Random(0)
    notes = ("".join(rng.choices('ab ,"é', k=rng.randint(1, 9))) for _ in range(5_000))
    rows = [
        (i, rng.random(), date(2024, 1, 1 + i % 31), note)
        for i, note in enumerate(notes)
    ]
    with open(file := tmp_path / "large.csv", "w", newline="") as stream:
        csv.writer(stream).writerows([("id", "auc", "day", "note"), *rows])
    lines = file.read_text().splitlines()
    for line in [*malformed_lines] * 10:
        lines.insert(rng.randint(1, len(lines)), line)
    file.write_text("\n".join(lines))

    with defaults(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        assert spark.read.text(str(file)).rdd.getNumPartitions() > 8
        assert_rows_equal(
            import_csv_table(spark, str(file), types="ID long", output=str(tmp_path)),
            rows,
        )
    quarantined = [
        ("large.csv", line_no, *malformed_lines[line], line)
        for line_no, line in enumerate(lines, 1)
        if line in malformed_lines
    ]
    assert_rows_equal(read_table(spark, str(tmp_path / "quarantine")), quarantined)
    column_stats_df = read_table(spark, str(tmp_path / "columns")).select(
        "name", "type", "n_unreadable"
    )
    assert_rows_equal(
        column_stats_df,
        [
            ("id", "bigint", 10),
            ("auc", "double", 20),
            ("day", "date", 20),
            ("note", "string", 10),
        ],
    )


@pytest.mark.parametrize(
    ("junk_share", "kind", "n_rows"), [(0.05, "bigint", 19), (0.04, "string", 20)]
)
def test_column_falls_back_to_string_when_invalid_fraction_exceeds_threshold(
    spark, tmp_path, junk_share, kind, n_rows
):
    df = import_csv_table(
        spark,
        write_input_files(tmp_path, {"a.csv": "n\n" + "1\n" * 19 + "2d"}),
        junk_share=junk_share,
    )
    assert (df.dtypes, df.count()) == ([("n", kind)], n_rows)


@pytest.mark.parametrize(
    ("text", "types", "problem"),
    [
        ("a,A\n1,2", "", "repeats the names a"),
        ("a\n1", "b long", "No file has the columns b"),
        ("a\n1", "a binary", "not as binary"),
        ("a,b\n", "", "declare the columns"),
    ],
)
def test_invalid_header_or_schema_raises(spark, tmp_path, text, types, problem):
    with pytest.raises(ValueError, match=problem):
        import_csv_table(spark, write_input_files(tmp_path, {"a.csv": text}), types)


def test_header_only_file_returns_empty_df_with_declared_schema(spark, tmp_path):
    df = import_csv_table(
        spark, write_input_files(tmp_path, {"a.csv": "a,b\n"}), "a int, b date"
    )
    assert (df.dtypes, df.collect()) == ([("a", "int"), ("b", "date")], [])

"""Tests for joins and reruns on the co-bucketed case, list and score tables."""

import re

import pytest
from pyspark.sql import DataFrame

from casesift.operators.frames import create_local_df
from casesift.plans import scores_sql, splitting_sql, stored
from casesift.sources.buckets import append_bucketed, read_bucketed, write_bucketed
from casesift.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_rows_equal


@pytest.fixture(scope="module")
def store(spark, awkward_tables, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("stored") / "it's a store")
    stored.store_study(spark, awkward_tables, store_dir, buckets=5)
    return store_dir


def get_case_id_join_plans(df: DataFrame, capsys) -> list[str]:
    """Return the physical plan subtree of each join on ``case_id``."""
    df.explain()
    lines = capsys.readouterr().out.strip().splitlines()
    depths = [*(re.search(r"\w", line).start() for line in lines), 0]
    return [
        "\n".join(
            lines[
                start : next(
                    end
                    for end in range(start + 1, len(depths))
                    if depths[end] <= depths[start]
                )
            ]
        )
        for start, line in enumerate(lines)
        if "Join [case_id" in line
    ]


@pytest.mark.parametrize(
    "job", [stored.stored_fold_rows, stored.stored_alignment, stored.fold_metrics]
)
def test_bucketed_tables_join_without_exchange(spark, store, capsys, job):
    join_plans = get_case_id_join_plans(job(spark.newSession(), store), capsys)
    assert join_plans and all(
        "Exchange" not in plan and plan.count("Bucketed: true") >= 2
        for plan in join_plans
    )


def test_bucketed_fold_rows_and_alignment_match_reference_sql(
    spark, store, awkward_tables
):
    assert_matches_sql(
        stored.stored_fold_rows(spark, store), splitting_sql.FOLD_ROWS, awkward_tables
    )
    aligned_df = stored.stored_alignment(spark, store).select(
        "case_id", "model", "status"
    )
    assert_matches_sql(
        aligned_df,
        f"SELECT case_id, model, status FROM ({scores_sql.ALIGNED_SCORES})",
        awkward_tables,
    )
    assert (
        len(read_bucketed(spark, store)["cases"].inputFiles()) == 5
        and not spark.catalog.listTables()
    )


def test_rerun_overwrites_all_tables_atomically(spark, tmp_path):
    def get_row_counts() -> dict[str, int]:
        return {
            name: df.count() for name, df in read_bucketed(spark, str(tmp_path)).items()
        }

    write_bucketed({"a": spark.range(3), "b": spark.range(4)}, str(tmp_path), "id", 2)
    failing_df = spark.range(8).where("assert_true(id < 7, 'stopped') IS NULL")
    with pytest.raises(Exception, match="stopped"):
        write_bucketed({"a": spark.range(9), "b": failing_df}, str(tmp_path), "id", 2)
    assert get_row_counts() == {"a": 3, "b": 4}
    write_bucketed({"a": spark.range(0), "b": spark.range(6)}, str(tmp_path), "id", 3)
    assert get_row_counts() == {"a": 0, "b": 6}


def test_appended_scores_are_deduplicated_and_join_without_exchange(
    spark, tmp_path, capsys
):
    store_dir = str(tmp_path)
    schema = "case_id long, model string, score double"
    cases_df = spark.range(40).selectExpr("id AS case_id", "int(id % 2) AS disease")
    initial_rows = [(case_id, "a", 0.25) for case_id in range(30)]
    new_rows = [(case_id, "b", 0.75) for case_id in range(20, 50)]
    stored.store_tables(
        cases_df,
        cases_df.selectExpr("case_id", "0 AS fold"),
        create_local_df(spark, initial_rows, schema),
        store_dir,
        5,
    )
    initial_files = set(read_bucketed(spark, store_dir)["scores"].inputFiles())

    batch_df = create_local_df(
        spark, [*new_rows, *new_rows, (0, "a", 0.99)], schema.replace("long", "int")
    )
    stored.append_scores(batch_df, store_dir)
    assert stored.find_new_scores(batch_df, store_dir).isEmpty()
    scores_df = read_bucketed(spark, store_dir)["scores"]
    assert initial_files < set(scores_df.inputFiles())
    assert_rows_equal(
        scores_df.groupBy("case_id").count(),
        [(case_id, 1 + (20 <= case_id < 30)) for case_id in range(50)],
    )

    aligned_df = stored.stored_alignment(spark, store_dir)
    (join_plan,) = get_case_id_join_plans(aligned_df, capsys)
    assert "Exchange" not in join_plan and join_plan.count("Bucketed: true") == 2
    expected = [
        (*row, "matched" if row[0] < 40 else "no_case")
        for row in initial_rows + new_rows
    ]
    assert_rows_equal(
        aligned_df.select("case_id", "model", "score", "status"), expected
    )


def test_append_compacts_table_with_too_many_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("casesift.sources.buckets.MOST_PARTS_OF_A_TABLE", 2)
    write_bucketed({"a": spark.range(3), "b": spark.range(1)}, str(tmp_path), "id", 2)
    for start in (3, 6):
        append_bucketed(spark.range(start, start + 3), str(tmp_path), "a")
    assert_rows_equal(
        read_table(spark, str(tmp_path / "layout")).select("name"), [("a",), ("b",)]
    )
    assert_rows_equal(read_bucketed(spark, str(tmp_path))["a"], zip(range(9)))

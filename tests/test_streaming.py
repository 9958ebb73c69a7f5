"""Tests that streaming results are independent of input batching and restarts."""

import os
import shutil
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from casesift.operators.experiments import HYPERPARAMS
from casesift.plans.inputs_sql import ACCEPTED_EXAMS, HAS_INVALID_CELL
from casesift.sources.keyed import KeyedTable
from casesift.streaming import exams, monitors, results_sql
from tests.comparing import assert_matches_sql

JOBS = [
    (exams.stream_exam_intake, "exams", results_sql.DAILY_INTAKE),
    (exams.stream_score_exams, "exams", results_sql.SITE_EXAM_SCORES),
    (exams.stream_chi_square, "exams", results_sql.CATEGORY_TESTS),
    (monitors.stream_leaderboard, "fold_results", results_sql.LEADERBOARD),
    (monitors.stream_daily_metrics, "case_scores", results_sql.DAILY_METRICS),
]


def copy_table_incrementally(
    source_dir: str, table: str, data_dir: Path, count: int = 3
):
    """Copy a table into a new data directory as ``count`` files, yielding each file's index once it is written."""
    (data_dir / f"{table}.parquet").mkdir(parents=True)
    for static_table in ("net_inputs", "net_weights"):
        shutil.copy(f"{source_dir}/{static_table}.parquet", data_dir)
    arrow_table = pq.read_table(f"{source_dir}/{table}.parquet")
    rows_per_file = arrow_table.num_rows // max(count, 1) + 1
    for file_index in range(count):
        # Files must appear atomically, so write to a name that Spark ignores and then rename.
        temp_path = data_dir / f"{table}.parquet" / "_arriving"
        pq.write_table(
            arrow_table.slice(file_index * rows_per_file, rows_per_file), temp_path
        )
        # Backdate each file's mtime a year before the previous one, as if it were restored from an archive.
        os.utime(temp_path, (time.time() - file_index * 365 * 86_400,) * 2)
        temp_path.rename(temp_path.with_name(f"{file_index}.parquet"))
        yield file_index


def simulate_crash_before_commit(output_dir: Path, batch_id: int) -> None:
    """Delete a batch's checkpoint commit files to simulate a crash between writing and committing it."""
    for commit_file in output_dir.glob(f"checkpoints/*/commits/*{batch_id}*"):
        commit_file.unlink()


@pytest.mark.parametrize(
    ("job", "table", "sql"), JOBS, ids=[job.__name__ for job, _, _ in JOBS]
)
def test_restarts_do_not_lose_or_duplicate_rows(
    spark, awkward_tables, tmp_path, job, table, sql
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for batch_id in copy_table_incrementally(awkward_tables, table, data_dir):
        assert_matches_sql(
            job(spark, str(data_dir), str(output_dir)), sql, str(data_dir)
        )
        if batch_id == 1:
            simulate_crash_before_commit(output_dir, batch_id)


@pytest.mark.parametrize(
    ("job", "table"),
    [job[:2] for job in JOBS],
    ids=[job.__name__ for job, _, _ in JOBS],
)
def test_job_starts_with_empty_source(spark, small_tables, tmp_path, job, table):
    list(copy_table_incrementally(small_tables, table, tmp_path, count=0))
    assert job(spark, str(tmp_path)).collect() == []


def test_running_ingestion_stores_valid_exams_and_quarantines_invalid(
    spark, awkward_tables, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    queries = []
    try:
        for _ in copy_table_incrementally(awkward_tables, "exams", data_dir, count=2):
            queries = queries or exams.start_exam_ingestion(
                spark, str(data_dir), output_dir, every="200 milliseconds"
            )
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_matches_sql(
        exams.get_daily_counts_table(spark, output_dir).read(),
        results_sql.DAILY_INTAKE,
        awkward_tables,
    )
    accepted_df = exams.read_accepted_exams(spark, output_dir).drop(
        "examined_at", "received_at"
    )
    assert_matches_sql(
        accepted_df, f"WITH {ACCEPTED_EXAMS} SELECT * FROM accepted", awkward_tables
    )
    quarantined_df = exams.read_quarantined_exams(spark, output_dir).drop(
        "junk_columns"
    )
    assert_matches_sql(
        quarantined_df,
        f"SELECT DISTINCT * FROM exams WHERE {HAS_INVALID_CELL}",
        awkward_tables,
    )


def test_only_changed_searches_are_reranked(spark, medium_tables, tmp_path):
    log_dir = tmp_path / "fold_results.parquet"
    output_dir = tmp_path / "output"
    list(copy_table_incrementally(medium_tables, "fold_results", tmp_path, count=1))
    n_searches = monitors.stream_leaderboard(
        spark, str(tmp_path), str(output_dir)
    ).count()
    rerun_df = (
        spark.read.parquet(str(log_dir))
        .where("dataset = 'val'")
        .dropna(subset=list(HYPERPARAMS))
        .limit(1)
    )
    pq.write_table(
        rerun_df.withColumn("roc_auc", F.lit(0.123)).toArrow(),
        log_dir / "rerun.parquet",
    )

    leaderboard_df = monitors.stream_leaderboard(spark, str(tmp_path), str(output_dir))
    assert_matches_sql(leaderboard_df, results_sql.LEADERBOARD, str(tmp_path))
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in output_dir.glob("leaderboard/**/*.parquet")
    )
    assert n_searches > 1 and rows_written == n_searches + 1


def test_micro_batch_reads_state_only_for_affected_search(
    spark, medium_tables, tmp_path, monkeypatch
):
    log_dir = tmp_path / "fold_results.parquet"
    output_dir = str(tmp_path / "output")
    list(copy_table_incrementally(medium_tables, "fold_results", tmp_path, count=1))
    top_config_df = (
        monitors.stream_leaderboard(spark, str(tmp_path), output_dir)
        .orderBy(F.desc("n_configs"))
        .limit(1)
    )
    # Add a synthetic rerun with an AUC low enough to rank the top config below another from the previous batch.
    top_results_df = (
        spark.read.parquet(str(log_dir))
        .where("dataset = 'val'")
        .join(top_config_df, ["search_id", *HYPERPARAMS], "left_semi")
    )
    pq.write_table(
        top_results_df.limit(1).withColumn("roc_auc", F.lit(0.0)).toArrow(),
        log_dir / "rerun.parquet",
    )

    with monkeypatch.context() as patch:
        patch.setattr(
            KeyedTable, "_rows", lambda *_: pytest.fail("A batch read a stored table")
        )
        [progress] = monitors.start_search_monitor(
            spark, str(tmp_path), output_dir
        ).recentProgress
    assert progress.numInputRows == 1 and [
        state.numRowsUpdated for state in progress.stateOperators
    ] == [1, 1, 1]
    assert (
        0
        < sum(
            state.customMetrics["rocksdbGetCount"] for state in progress.stateOperators
        )
        <= 3
    )
    leaderboard_df = monitors.get_leaderboard_table(spark, output_dir).read()
    assert_matches_sql(leaderboard_df, results_sql.LEADERBOARD, str(tmp_path))
    assert leaderboard_df.join(top_config_df, ["search_id", *HYPERPARAMS]).isEmpty()

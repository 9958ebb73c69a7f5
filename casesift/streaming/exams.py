"""Streaming jobs over incoming exams.

Each takes the data directory, an ``output`` directory that also holds its checkpoints, and an optional trigger
interval ``every`` to keep it running. Restarting on the same output neither loses nor duplicates rows.
The ``stream_*`` functions process all available data once and return the stored result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casesift.functions.cells import any_invalid, binary_label, count_missing
from casesift.operators.cleaning import (
    filter_accepted_cases,
    parse_cases,
    filter_rejected_cases,
)
from casesift.operators.scoring import Model, score_cases
from casesift.operators.significance import chi_square
from casesift.operators.tally import is_observed, count_column_values
from casesift.plans.networks import load_exam_model
from casesift.roles import EXAM_LAYOUT
from casesift.sources.keyed import KeyedTable
from casesift.sources.tables import resolve_output_dir
from casesift.streaming.runtime import (
    read_table_stream,
    run,
    deduplicate_within_batches,
)

LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"


def _read_exam_stream(spark: SparkSession, data_dir: str, *unneeded: str) -> DataFrame:
    raw_df = deduplicate_within_batches(
        read_table_stream(spark, data_dir, "exams").drop(*unneeded), ["case_id"]
    )
    return parse_cases(raw_df, EXAM_LAYOUT).drop(*unneeded).dropDuplicates(["case_id"])


def _read_accepted_case_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_accepted_cases(
        _read_exam_stream(spark, data_dir, "examined_at", "received_at", "raw_cells"),
        EXAM_LAYOUT,
    )


def get_daily_counts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of counts per examination day, maintained by ``start_exam_ingestion``."""
    schema = "day date, n_accepted long, n_rejected long, n_with_gaps long, n_late long"
    return KeyedTable(spark, f"{output}/daily_counts", schema, keys=["day"])


def get_category_counts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of class counts per feature level, maintained by ``start_category_tests``."""
    return KeyedTable(
        spark,
        f"{output}/counts",
        "feature string, value double, n0 long, n1 long",
        ["feature", "value"],
    )


def get_category_tests_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of chi-square test results, maintained by ``start_category_tests``."""
    schema = "feature string, n long, dof int, statistic double, p double"
    return KeyedTable(spark, f"{output}/tests", schema, keys=["feature"])


def read_accepted_exams(spark: SparkSession, output: str) -> DataFrame:
    """Read the exams accepted by ``start_exam_ingestion``, parsed as numbers with nulls for missing values."""
    return filter_accepted_cases(
        _read_ingested_exams(spark, output, "cases"), EXAM_LAYOUT
    )


def read_quarantined_exams(spark: SparkSession, output: str) -> DataFrame:
    """Read the exams rejected by ``start_exam_ingestion``, with raw values and the names of their invalid columns."""
    return filter_rejected_cases(
        _read_ingested_exams(spark, output, "quarantine"), EXAM_LAYOUT
    )


def _read_ingested_exams(spark: SparkSession, output: str, kept_in: str) -> DataFrame:
    return (
        spark.read.parquet(f"{output}/exams")
        .where(F.col("kept_in") == kept_in)
        .drop("kept_in")
    )


def start_exam_ingestion(
    spark: SparkSession, data_dir: str, output: str, every: str | None = None
) -> list[StreamingQuery]:
    """Append new exams to ``exams``, partitioned into cases and quarantine, and update ``daily_counts``.

    Both partitions share one file sink, so a batch commits to both or to neither. The counts query reads from
    that sink, which avoids keeping a second copy of the deduplication state.
    """
    kept_in = F.when(any_invalid(EXAM_LAYOUT.cells), "quarantine").otherwise("cases")
    exams_df = _read_exam_stream(spark, data_dir).withColumn("kept_in", kept_in)
    exams_writer = (
        exams_df.writeStream.format("parquet")
        .partitionBy("kept_in")
        .option("path", f"{output}/exams")
    )
    ingestion_query = run(spark, exams_writer, f"{output}/checkpoints/exams", every)

    is_accepted = F.col("kept_in") == "cases"
    daily_counts_df = (
        spark.readStream.schema(exams_df.schema)
        .parquet(f"{output}/exams")
        .groupBy(F.to_date("examined_at").alias("day"))
        .agg(
            F.count_if(is_accepted).alias("n_accepted"),
            F.count_if(~is_accepted).alias("n_rejected"),
            F.count_if(is_accepted & (count_missing(EXAM_LAYOUT.cells) > 0)).alias(
                "n_with_gaps"
            ),
            F.count_if(
                F.col("received_at")
                > F.col("examined_at") + F.expr(LATE_ARRIVAL_THRESHOLD)
            ).alias("n_late"),
        )
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        get_daily_counts_table(batch_df.sparkSession, output).merge(batch_df)

    counts_writer = daily_counts_df.writeStream.outputMode("update").foreachBatch(
        upsert_batch
    )
    return [
        ingestion_query,
        run(spark, counts_writer, f"{output}/checkpoints/daily_counts", every),
    ]


def start_exam_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str,
    model: Model,
    every: str | None = None,
) -> StreamingQuery:
    """Append each new accepted exam's score and predicted class to ``scores``."""
    scores_df = score_cases(
        _read_accepted_case_stream(spark, data_dir), model, ["case_id", "site_id"]
    )
    writer = scores_df.writeStream.format("parquet").option("path", f"{output}/scores")
    return run(spark, writer, f"{output}/checkpoints/scores", every)


def start_category_tests(
    spark: SparkSession, data_dir: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain class ``counts`` per categorical feature level, and recompute the chi-square ``tests`` every batch."""
    labelled_df = _read_accepted_case_stream(spark, data_dir).dropna(
        subset=[EXAM_LAYOUT.outcome]
    )
    counts_df = count_column_values(
        labelled_df, EXAM_LAYOUT.roles.categorical, binary_label(EXAM_LAYOUT.outcome)
    )

    def upsert_counts_and_tests(batch_df: DataFrame, _: int) -> None:
        counts_table = get_category_counts_table(batch_df.sparkSession, output)
        counts_table.merge(batch_df.where(is_observed()))
        tests_df = chi_square(counts_table.read(), ["feature"]).withColumn(
            "n", F.col("n0") + F.col("n1")
        )
        get_category_tests_table(batch_df.sparkSession, output).merge(tests_df)

    writer = counts_df.writeStream.outputMode("complete").foreachBatch(
        upsert_counts_and_tests
    )
    return run(spark, writer, f"{output}/checkpoints/tests", every)


def stream_exam_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the available exams, and return daily counts of accepted, rejected, incomplete and late exams."""
    output = resolve_output_dir(spark, output, "stream_exam_intake")
    start_exam_ingestion(spark, data_dir, output)
    return get_daily_counts_table(spark, output).read()


def stream_score_exams(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the available exams with the saved exam model, and return all scores so far."""
    output = resolve_output_dir(spark, output, "stream_score_exams")
    start_exam_scoring(spark, data_dir, output, load_exam_model(spark, data_dir))
    return spark.read.schema(
        "case_id long, site_id long, score double, predicted int"
    ).parquet(f"{output}/scores")


def stream_chi_square(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the chi-square tests with the available exams and return them. Missing values are not imputed."""
    output = resolve_output_dir(spark, output, "stream_chi_square")
    start_category_tests(spark, data_dir, output)
    return get_category_tests_table(spark, output).read()


JOBS = (stream_exam_intake, stream_score_exams, stream_chi_square)

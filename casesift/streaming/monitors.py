"""Streaming jobs that monitor the experiment log and incoming scores. They are run like those in ``exams``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casesift.functions.columns import nan_to_null
from casesift.operators.experiments import RESULT_COLUMNS, filter_valid_rows
from casesift.operators.metrics import METRICS_SCHEMA, evaluate
from casesift.plans.inputs import SCORE_KEYS, filter_valid_scores
from casesift.sources.keyed import KeyedTable
from casesift.sources.tables import resolve_output_dir
from casesift.streaming.leaders import LEADER_SCHEMA, stream_leader_updates
from casesift.streaming.runtime import read_table_stream, deduplicate_stream, run


def get_leaderboard_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of each search's best configuration so far, maintained by ``start_search_monitor``."""
    return KeyedTable(
        spark,
        f"{output}/leaderboard",
        f"search_id long, {LEADER_SCHEMA}",
        keys=["search_id"],
    )


def daily_metrics(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of metrics per model and day, maintained by ``start_score_monitor``."""
    schema = f"model string, day date, {METRICS_SCHEMA}"
    return KeyedTable(spark, f"{output}/daily_metrics", schema, keys=["model", "day"])


def start_search_monitor(
    spark: SparkSession, data_dir: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each search's best configuration into ``leaderboard``. A batch updates only the searches it contains."""
    log_df = read_table_stream(spark, data_dir, "fold_results").where(
        nan_to_null("roc_auc").isNotNull()
    )
    results_df = deduplicate_stream(filter_valid_rows(log_df, ["val"]), RESULT_COLUMNS)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        get_leaderboard_table(batch_df.sparkSession, output).merge(batch_df)

    writer = (
        stream_leader_updates(results_df)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return run(spark, writer, f"{output}/checkpoints/leaders", every)


def start_score_monitor(
    spark: SparkSession, data_dir: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_metrics``. A late-arriving score updates the day it was scored, no matter how late it is."""
    deduplicated_df = deduplicate_stream(
        filter_valid_scores(read_table_stream(spark, data_dir, "case_scores")),
        SCORE_KEYS,
    )
    scores_df = deduplicated_df.withColumn("day", F.to_date("scored_at"))

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        daily_metrics(batch_df.sparkSession, output).merge(batch_df)

    writer = (
        evaluate(scores_df, ["model", "day"])
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return run(spark, writer, f"{output}/checkpoints/daily_metrics", every)


def stream_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the available experiment log records, and return each search's best configuration so far."""
    output = resolve_output_dir(spark, output, "stream_leaderboard")
    start_search_monitor(spark, data_dir, output)
    return get_leaderboard_table(spark, output).read()


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the available scores, and return each model's confusion counts and rates by day."""
    output = resolve_output_dir(spark, output, "stream_daily_metrics")
    start_score_monitor(spark, data_dir, output)
    return daily_metrics(spark, output).read()


JOBS = (stream_leaderboard, stream_daily_metrics)

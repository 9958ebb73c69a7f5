"""Access to a study's tables, each a Parquet file or directory named ``<table>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from casesift.operators.experiments import RESULT_SCHEMA
from casesift.roles import EXAM_LAYOUT
from casesift.sources.paths import require_path

# Schemas of the tables that grow incrementally. Streaming reads need them before any file has arrived.
STREAM_SCHEMAS = {
    "exams": "case_id long, site_id long, examined_at timestamp_ntz, received_at timestamp_ntz, "
    + ", ".join(f"{cell} string" for cell in EXAM_LAYOUT.cells),
    "case_scores": "case_id long, model string, score double, outcome int, scored_at timestamp_ntz",
    "fold_results": f"{RESULT_SCHEMA}, logged_at timestamp_ntz",
}


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = f"{data_dir}/{name}.parquet"
    require_path(spark, path, f"table {name}")
    return path


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(resolve_table_path(spark, data_dir, name))

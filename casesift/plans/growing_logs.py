"""Incremental refresh of reports on standalone result files that running searches append to in place.

A refresh reads only the changed files, but reads each one in full: a previously truncated line may now be
complete, and a restarted search may have rewritten its file.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casesift.operators.experiments import HYPERPARAMS_SCHEMA
from casesift.operators.metrics import METRICS
from casesift.plans.logs import rank_configs_by_file, summarise_files
from casesift.sources.csv_records import ACCEPTED, RECORD_STATUSES
from casesift.sources.deliveries import validate_input_path
from casesift.sources.file_changes import (
    FINGERPRINT_SCHEMA,
    FileChanges,
    detect_file_changes,
)
from casesift.sources.keyed import KeyedTable
from casesift.sources.result_logs import ResultFiles
from casesift.sources.scratch import Workspace
from casesift.sources.tables import resolve_output_dir

_COUNTS_SCHEMA = ", ".join(f"n_{status} long" for status in RECORD_STATUSES)
_MEANS_SCHEMA = ", ".join(f"{metric} double" for metric in METRICS)

# Per table: the schema after the file name and fingerprint columns, and the key columns that identify a row within a file.
_TABLE_SPECS = {
    "summary": (
        f"{_COUNTS_SCHEMA}, {HYPERPARAMS_SCHEMA}, n_rows long, roc_auc double",
        (),
    ),
    "ranking": (
        f"{HYPERPARAMS_SCHEMA}, n_rows long, {_MEANS_SCHEMA}, rank int",
        ("rank",),
    ),
    "quarantine": ("reason string, raw_line string, n_lines long", ("raw_line",)),
}


@dataclass(frozen=True)
class FileReports:
    """The report tables that ``refresh_result_files`` maintains in ``output``.

    Every row carries its source file's fingerprint (``stamp``) at read time. The summary is written last and commits
    the current fingerprints, so no report mixes two versions of a file, and the next refresh completes an interrupted one.
    """

    spark: SparkSession
    output: str

    def summary(self) -> DataFrame:
        """Return the stored summary, equivalent to the result of ``salvage_result_files``."""
        return (
            self._table("summary").read().where("n_accepted IS NOT NULL").drop("stamp")
        )

    def ranking(self) -> DataFrame:
        """Return the stored ranking, equivalent to the result of ``single_search_report``."""
        return self._current("ranking")

    def quarantine(self) -> DataFrame:
        """Return each file's distinct malformed lines, with their ``reason`` and occurrence count ``n_lines``."""
        return self._current("quarantine")

    def stamps(self) -> DataFrame:
        return self._table("summary").read().select("file_name", "stamp")

    def replace(
        self, changes: FileChanges, records: DataFrame, workspace: Workspace
    ) -> None:
        """Replace the changed files' report rows with results recomputed from ``records``."""
        status = F.col("status")
        fingerprints = F.broadcast(changes.stamps)
        ranking = workspace.materialize(rank_configs_by_file(records))
        malformed = records.where(status != ACCEPTED).groupBy(
            "file_name", status.alias("reason"), "raw_line"
        )
        self._table("quarantine").merge(
            malformed.agg(F.count("*").alias("n_lines")).join(fingerprints, "file_name")
        )
        self._table("ranking").merge(ranking.join(fingerprints, "file_name"))
        summary = changes.stamps.join(
            summarise_files(records, ranking), "file_name", "left"
        )
        self._table("summary").merge(summary)

    def _table(self, name: str) -> KeyedTable:
        schema, keys = _TABLE_SPECS[name]
        return KeyedTable(
            self.spark,
            f"{self.output}/{name}",
            f"{FINGERPRINT_SCHEMA}, {schema}",
            ["file_name", *keys],
        )

    def _current(self, name: str) -> DataFrame:
        return (
            self._table(name)
            .read()
            .join(self.stamps(), ["file_name", "stamp"], "left_semi")
            .drop("stamp")
        )


def refresh_result_files(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Run ``salvage_result_files`` incrementally, reading only the files changed since the last run on ``output``.

    New, appended and rewritten files are reprocessed, and deleted files are removed from the reports. A file with the
    same size and modification time is treated as unchanged. ``FileReports`` reads the stored summary, ranking and quarantine.
    """
    validate_input_path(spark, path, "result files")
    reports = FileReports(
        spark, resolve_output_dir(spark, output, "refresh_result_files")
    )
    # These files are listed after being fingerprinted, so a fingerprint is never newer than the lines read for it.
    files = ResultFiles(spark, path)
    with Workspace() as listing_workspace:
        for changes in detect_file_changes(reports.stamps(), path, listing_workspace):
            with Workspace() as workspace:
                reports.replace(
                    changes, files.scan(workspace, changes.files), workspace
                )
    return reports.summary()


JOBS = (refresh_result_files,)

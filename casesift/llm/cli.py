"""Command-line interface for the corpus jobs: ``python -m casesift.llm JOB INPUT [options]``."""

import argparse
from collections.abc import Sequence

from casesift.cli import run_job
from casesift.llm import jobs, serving

JOBS = {job.__name__: job for job in (*jobs.JOBS, *serving.JOBS)}


def main(argv: Sequence[str] | None = None) -> None:
    run_job(
        argparse.ArgumentParser(
            prog="casesift.llm", description="Prepare a text corpus on Spark."
        ),
        JOBS,
        argv,
    )

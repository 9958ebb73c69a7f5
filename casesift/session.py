"""Spark session setup with this library's recommended settings. Any other session works too."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# HotSpot won't JIT-compile methods over 8,000 bytes. A stage that parses every field of a case can exceed
# that limit, and then runs about twice as fast if Spark falls back from whole-stage to per-operator codegen.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

DEFAULT_SETTINGS = {
    **CODEGEN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Jobs have many stages in common, so caching their generated classes avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_MODE_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    # Training runs one short Python stage per step, and loopback TCP adds about 40 ms to each.
    "spark.python.unix.domain.socket.enabled": "true",
}

_BATCH_BYTES = 4 << 20


def arrow_batch_settings(width: int) -> dict[str, str]:
    """Return Arrow settings that limit batches by row count, for rows of about ``width`` numeric values.

    With any byte limit below the maximum, Spark measures the batch after each row, which costs more than the row itself.
    """
    return {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(
            max(1, min(10_000, _BATCH_BYTES // (8 * max(1, width))))
        ),
    }


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("casesift").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_MODE_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any keys that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

"""Run a function in every task of a barrier stage, with all-reduce between the tasks.

``BarrierTaskContext.allGather`` takes a full second per call, far longer than a whole Spark job. Tasks instead exchange
sums through small files in the shared directory, which takes a fraction of a millisecond when it is mounted.
"""

import os
import pickle
import struct
import time
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import BarrierTaskContext
from pyspark.sql import DataFrame, SparkSession

from casesift.sources.paths import create_temp_dir, get_mounted_path
from casesift.sources.scratch import new_scratch_path, get_shared_dir

# Maximum number of children per task in the reduction tree.
TREE_FAN_IN = 16

# Spark aborts the whole stage when a task is lost. This timeout covers a directory that is not actually shared.
TIMEOUT_SECONDS = 300

# Message header: sequence number, payload length and checksum. Lets a reader detect stale or incomplete messages.
_HEADER_FORMAT = "<qqq"


class BarrierStageError(RuntimeError):
    """Raised when a barrier task or its executor fails. Spark does not retry a barrier result stage."""


class AllReduce:
    """Per-task all-reduce endpoint. Sums are reduced up a tree in a fixed order, then the total is broadcast down.

    A message is never overwritten before it is read, because a task only sends again after receiving a reply.
    """

    def __init__(self, folder: str, rank: int, size: int, fan_in: int):
        self._folder = folder
        self._rank = rank
        self._size = size
        self._turn = 0
        self._swaps = 0
        self._parent = (rank - 1) // fan_in
        self._children = range(size)[rank * fan_in + 1 :][:fan_in]

    def __call__(self, local_values: np.ndarray) -> np.ndarray:
        """Sum a 1-D array across all tasks. Every task receives a bitwise identical result."""
        self._turn += 1
        total = sum(
            (self._receive(f"up-{child}") for child in self._children), local_values
        )
        if self._rank:
            self._send(f"up-{self._rank}", total)
            total = self._receive(f"down-{self._parent}")
        if self._children:
            self._send(f"down-{self._rank}", total)
        return total

    def part(self, length: int, rank: int | None = None) -> slice:
        """Return the slice of a vector assigned to ``rank``, which defaults to this task."""
        rank = self._rank if rank is None else rank
        return slice(length * rank // self._size, length * (rank + 1) // self._size)

    def part_of_sum(self, matrix: np.ndarray) -> np.ndarray:
        """Reduce-scatter: sum a matrix across all tasks and return this task's ``part`` of each row.

        Each task reads only about one matrix's worth of data.
        """
        prefix = self._next_swap()
        tasks = range(self._size)
        for task in tasks:
            self._send(
                f"{prefix}-{self._rank}-{task}",
                matrix[:, self.part(matrix.shape[1], task)].ravel(),
            )
        return sum(
            self._receive(f"{prefix}-{task}-{self._rank}") for task in tasks
        ).reshape(len(matrix), -1)

    def joined(self, shard: np.ndarray) -> np.ndarray:
        """All-gather: concatenate every task's ``part`` into full rows."""
        prefix = self._next_swap()
        self._send(f"{prefix}-{self._rank}", shard.ravel())
        return np.hstack(
            [
                self._receive(f"{prefix}-{task}").reshape(len(shard), -1)
                for task in range(self._size)
            ]
        )

    def _next_swap(self) -> str:
        """Start the next exchange and return its file prefix.

        Files are double-buffered: receiving from all tasks in one exchange proves they have all read the previous one.
        """
        self._turn, self._swaps = self._turn + 1, self._swaps + 1
        return f"swap-{self._swaps % 2}"

    def _send(self, name: str, values: np.ndarray) -> None:
        with open(
            os.open(f"{self._folder}/{name}", os.O_WRONLY | os.O_CREAT, 0o666), "wb"
        ) as file:
            file.write(
                struct.pack(
                    _HEADER_FORMAT, self._turn, values.nbytes, zlib.crc32(values)
                )
                + values.tobytes()
            )

    def _receive(self, name: str) -> np.ndarray:
        """Poll for a message, reopening the file each time because a network file system may serve cached data."""
        start_time = time.monotonic()
        while (elapsed := time.monotonic() - start_time) < TIMEOUT_SECONDS:
            with (
                suppress(FileNotFoundError, struct.error),
                open(f"{self._folder}/{name}", "rb") as file,
            ):
                seq_num, length, checksum = struct.unpack(
                    _HEADER_FORMAT, file.read(struct.calcsize(_HEADER_FORMAT))
                )
                if (
                    seq_num == self._turn
                    and zlib.crc32(payload := file.read(length)) == checksum
                ):
                    return np.frombuffer(payload)
            time.sleep(min(elapsed / 16, 0.1))
        raise TimeoutError(
            f"No message {name} arrived in {self._folder}; do all executors share that folder?"
        )


def get_barrier_slots(spark: SparkSession) -> int:
    """Return the current number of barrier task slots; 0 with dynamic allocation or no mounted shared directory."""
    context = spark.sparkContext
    uses_dynamic_allocation = (
        context.getConf().get("spark.dynamicAllocation.enabled", "false").lower()
        == "true"
    )
    if uses_dynamic_allocation or not get_mounted_path(spark, get_shared_dir(spark)):
        return 0
    scheduler = context._jsc.sc()
    return scheduler.maxNumConcurrentTasks(
        scheduler.resourceProfileManager().defaultResourceProfile()
    )


def run_barrier_stage[T](
    df: DataFrame,
    size: int,
    task_fn: Callable[[Iterator[pa.RecordBatch], AllReduce], T],
) -> T:
    """Run ``task_fn`` concurrently on each of the ``size`` partitions of ``df``.

    Every task must return the same result, which must consist of plain values and arrays.
    """
    spark, fan_in = df.sparkSession, TREE_FAN_IN
    folder = new_scratch_path(spark, "lockstep")
    cleanup = create_temp_dir(spark, folder)
    mounted_path = get_mounted_path(spark, folder)

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = BarrierTaskContext.get().partitionId()
        result = task_fn(batches, AllReduce(mounted_path, rank, size, fan_in))
        if rank == 0:
            yield pa.record_batch({"result": [pickle.dumps(result)]})

    try:
        [row] = df.mapInArrow(run_task, "result binary", barrier=True).collect()
    except Py4JJavaError as error:
        if "barrier" not in (reason := error.java_exception.getMessage() or "").lower():
            raise
        raise BarrierStageError(reason) from error
    finally:
        cleanup()
    return pickle.loads(row.result)

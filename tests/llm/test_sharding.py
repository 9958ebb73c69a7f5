"""Tests for the Feistel permutation and the shard assignment built on it."""

import hashlib
import random
import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from casesift.llm import jobs
from casesift.llm.feistel import Permutation
from casesift.llm.shard_batches import assign_training_batches
from casesift.llm.sharding import assign_shards, read_shard, write_shards
from casesift.sources.catalog import load
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df


def reference_permuted_index(index: int, size: int, seed: int) -> int:
    """Apply the Feistel permutation to a single index using plain Python integers."""
    half_modulus = next(2**bits for bits in range(1, 33) if 4**bits >= size)
    while True:
        left, right = divmod(index, half_modulus)
        for round_idx in range(8):
            mixed = (
                right
                + int(
                    hashlib.sha256(f"{seed}:{round_idx}".encode()).hexdigest()[:16], 16
                )
            ) % 2**64
            mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9 % 2**64
            mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB % 2**64
            left, right = right, left ^ (mixed ^ mixed >> 31) % half_modulus
        if (index := right * half_modulus + left) < size:
            return index


@given(st.integers(0, 1100), st.integers())
def test_permutation_is_invertible_for_any_size(size, seed):
    permutation = Permutation(size, seed)
    positions = permutation.forward(np.arange(size))
    assert (
        sorted(positions)
        == permutation.backward(positions).tolist()
        == list(range(size))
    )


@pytest.mark.parametrize("size", [1, 2, 17, 4**8, 4**8 + 1, 10**11, 2**63 - 1])
def test_permutation_matches_reference(size):
    indices = [
        0,
        size - 1,
        *(random.Random(seed).randrange(size) for seed in range(20)),
    ]
    assert Permutation(size, 7).forward(indices).tolist() == [
        reference_permuted_index(index, size, 7) for index in indices
    ]


@pytest.mark.parametrize("number", [-1, 10])
def test_out_of_range_index_raises(number):
    with pytest.raises(ValueError, match="from 0 to 9"):
        Permutation(10, 0).forward([number])


def test_positions_are_uncorrelated_across_adjacent_indices_and_seeds():
    first, second = (
        Permutation(48_000, seed).forward(np.arange(48_000)) for seed in (0, 1)
    )
    correlations = np.corrcoef([np.arange(48_000), first, second, np.roll(first, 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.02
    # A source of 4,800 consecutive rows should spread evenly over 24 shards, about 200 rows each.
    assert (
        150 < np.bincount(first[:4_800] % 24).min()
        and np.bincount(first[:4_800] % 24).max() < 250
    )


def test_assignment_ignores_row_order_and_partitioning_with_null_and_duplicate_ids(
    spark,
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "b"),
        (None, None),
        (3, "other"),
        *[(50, "copy")] * 30,
    ]
    baseline_df = assign_shards(make_documents_df(spark, rows, 1), 7, seed=3).rows
    assert_rows_equal(
        assign_shards(make_documents_df(spark, rows[::-1], 5), 7, seed=3).rows,
        baseline_df.collect(),
    )
    assert_rows_equal(baseline_df.select("doc_id", "text"), rows)
    positions = {
        row.row_number: 7 * row.slot + row.shard for row in baseline_df.collect()
    }
    assert positions == {
        index: reference_permuted_index(index, len(rows), 3)
        for index in range(len(rows))
    }


def test_written_shards_are_sorted_by_slot_and_reads_can_resume(spark, tmp_path):
    sharded = assign_shards(
        make_documents_df(
            spark, [(10 * index, f"text {index}") for index in range(103)]
        ),
        4,
        seed=1,
    )
    write_shards(sharded, str(tmp_path / "shards"), rows_per_file=10)
    for shard in range(4):
        tables = [
            pq.read_table(file)
            for file in sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        ]
        slots = range(len(range(shard, 103, 4)))
        assert [len(table) for table in tables] == [10, 10, len(slots) - 20]
        texts = [text for table in tables for text in table["text"].to_pylist()]
        assert texts == [
            f"text {index}" for index in sharded.layout.rows_in(shard, slots)
        ]
    resumed_df = read_shard(spark, str(tmp_path / "shards"), shard=3, first_slot=18)
    assert [row.text for row in resumed_df.collect()] == texts[18:]


def test_empty_corpus_writes_readable_empty_shards(spark, tmp_path):
    write_shards(
        assign_shards(make_documents_df(spark, []), 4), str(tmp_path / "shards")
    )
    assert read_shard(spark, str(tmp_path / "shards"), 0).collect() == []
    assert_rows_equal(
        jobs.verify_shards(spark, str(tmp_path / "shards")),
        [(shard, *[0] * 5, True) for shard in range(4)],
    )


def test_verify_shards_detects_missing_duplicate_and_misplaced_files(spark, tmp_path):
    source_dir = tmp_path / "shards"
    copy_dir = tmp_path / "copy"
    write_shards(
        assign_shards(spark.range(103).toDF("doc_id"), 5, seed=2**70),
        str(source_dir),
        rows_per_file=15,
    )
    missing_file, duplicate_file = (
        min(source_dir.glob(f"shard={shard}/*.parquet")) for shard in (0, 1)
    )
    shutil.copytree(
        source_dir,
        copy_dir,
        ignore=shutil.ignore_patterns(missing_file.name, "shard=4"),
    )
    for shard in (1, 2):
        shutil.copy(duplicate_file, copy_dir / f"shard={shard}" / "again.parquet")
    expected_failures = [
        (0, 21, 6, 15, 0, 0),
        (1, 21, 36, 0, 15, 0),
        (2, 21, 36, 0, 0, 15),
        (4, 20, 0, 20, 0, 0),
    ]
    assert_rows_equal(
        jobs.verify_shards(spark, str(copy_dir)),
        [(3, 20, 20, 0, 0, 0, True), *[(*row, False) for row in expected_failures]],
    )


def test_assignment_and_export_jobs_agree_on_every_document(
    spark, small_tables, tmp_path
):
    doc_rows = sorted(
        load(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    expected = []
    for index, (doc_id, text) in enumerate(doc_rows):
        slot, shard = divmod(reference_permuted_index(index, len(doc_rows), 0), 24)
        expected.append(
            (
                doc_id,
                len(text.encode()) + 8,
                zlib.crc32(text.encode()),
                "rows",
                shard,
                slot,
                None,
            )
        )
    assignment_df = jobs.shard_assignment(spark, small_tables)
    assert_rows_equal(assignment_df, expected)
    assert set(Counter(row[4] for row in expected).values()) == {
        len(doc_rows) // 24,
        len(doc_rows) // 24 + 1,
    }

    path = str(tmp_path / "shards")
    columns = ["doc_id", "shard", "slot"]
    assert_rows_equal(
        jobs.export_shards(spark, small_tables, path), [(len(doc_rows), 24, 0)]
    )
    assert_rows_equal(
        spark.read.parquet(path).select(columns),
        assignment_df.select(columns).collect(),
    )


def test_null_text_counts_as_zero_bytes(spark, tmp_path):
    make_documents_df(spark, [(1, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows_equal(
        jobs.shard_assignment(spark, str(tmp_path)), [(1, 8, 0, "rows", 0, 0, None)]
    )


def test_batches_follow_permutation_order_regardless_of_shard_and_worker_count(
    spark, tmp_path
):
    def expected_batches(n_workers: int, steps: range) -> list[tuple]:
        assignments = [
            (doc_id, *divmod(reference_permuted_index(doc_id, 103, 1), 10))
            for doc_id in range(103)
        ]
        return [
            (doc_id, step, offset % n_workers, offset // n_workers)
            for doc_id, step, offset in assignments
            if step in steps
        ]

    docs = spark.range(103).selectExpr(
        "id AS doc_id", "string(NULL) AS text", "'own' AS Step"
    )
    columns = ["doc_id", "step", "worker", "position"]
    path = str(tmp_path / "shards")
    assert_rows_equal(
        assign_training_batches(assign_shards(docs, 24, seed=1), 10, 4).select(columns),
        expected_batches(4, range(11)),
    )

    write_shards(assign_shards(docs, 3, seed=1), path)
    replayed_df = jobs.replay_batches(
        spark, path, batch_size=10, workers=3, first_step=4, steps=2
    )
    assert_rows_equal(replayed_df.select(columns), expected_batches(3, range(4, 6)))
    assert (
        "GreaterThanOrEqual(slot,13), LessThanOrEqual(slot,19)"
        in replayed_df._jdf.queryExecution().simpleString()
    )
    assert (
        jobs.replay_batches(spark, path, batch_size=10, first_step=11).collect() == []
    )
    with pytest.raises(ValueError, match="a row for each"):
        jobs.replay_batches(spark, path, batch_size=2, workers=3)

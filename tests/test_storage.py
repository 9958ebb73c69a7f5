"""Tests for table, log and model storage, and for collect and broadcast size limits."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from casesift.operators.experiments import STANDARD_ARCHITECTURES, list_architectures
from casesift.operators.frames import (
    broadcast_if_small,
    collect_bounded,
    join_skewed,
    create_local_df,
    repartition_if_small,
)
from casesift.plans.logs import (
    current_results,
    merge_results,
    quarantined_results,
    single_search_report,
)
from casesift.session import defaults
from casesift.sources.catalog import load
from casesift.sources.keyed import KeyedTable
from casesift.sources.models import read_model, read_networks, networks_to_dataframe
from casesift.sources.paths import matching
from casesift.sources.scratch import Workspace, get_shared_dir
from casesift.sources.tables import read_table, write_table
from casesift.training.network import Network, Shape
from tests.comparing import LARGE_TABLE_SETTINGS, assert_rows_equal


def make_fake_cluster_session(checkpoint_dir):
    """Return a stub SparkSession that appears to run on YARN."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_dir_on_cluster_requires_checkpoint_dir():
    assert (
        get_shared_dir(make_fake_cluster_session("hdfs:///shared/")) == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session(None))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_only_small_tables_get_broadcast_hint(spark, monkeypatch, capsys):
    monkeypatch.setattr("casesift.operators.frames.BROADCAST_ROWS", 5)
    for num_rows, expect_hint in ((5, True), (6, False)):
        broadcast_if_small(spark.range(num_rows)).explain(extended=True)
        assert ("strategy=broadcast" in capsys.readouterr().out) == expect_hint


def test_skew_join_does_not_shuffle_hot_keys(spark, monkeypatch):
    monkeypatch.setattr("casesift.operators.frames.BROADCAST_ROWS", 10)
    skewed_df = spark.range(3_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id"
    )
    joined_df = join_skewed(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert_rows_equal(
        joined_df,
        [
            (row_id, row_id, 1) if row_id % 3 else (-1, row_id, 1_000)
            for row_id in range(3_000)
        ],
    )
    with defaults(spark, LARGE_TABLE_SETTINGS):
        assert (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("n"))
            .agg(F.max("n"))
            .first()[0]
            < 500
        )


def test_single_row_group_file_is_repartitioned_despite_many_splits(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    pq.write_table(spark.range(10_000).toArrow(), tmp_path / "a b.parquet")
    split_bytes = (tmp_path / "a b.parquet").stat().st_size // (2 * cores)
    with defaults(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        df = repartition_if_small(spark.read.parquet(str(tmp_path / "a b.parquet")))
        assert df.select(F.spark_partition_id()).distinct().count() == cores


def test_failed_write_preserves_existing_table(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        write_table(
            spark.range(8).where("assert_true(id < 7, 'stopped') IS NULL"),
            str(tmp_path),
        )
    assert read_table(spark, str(tmp_path)).count() == 3
    write_table(spark.range(5), str(tmp_path))
    assert read_table(spark, str(tmp_path)).count() == 5


def test_workspace_deletes_materialized_tables_on_exit(spark):
    with Workspace() as workspace:
        (file,) = workspace.materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert matching(spark, file)
    assert not matching(spark, file)


def count_rows_on_disk(directory: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def test_small_merge_writes_only_batch_rows(spark, medium_tables, tmp_path):
    log_df = load(spark, medium_tables, "fold_results").withColumn(
        "search_id", F.pmod(F.xxhash64("logged_at"), F.lit(50))
    )
    merge_results(log_df, str(tmp_path))
    initial_count = count_rows_on_disk(tmp_path)
    merge_results(log_df.dropna().dropDuplicates(["search_id"]), str(tmp_path))
    assert initial_count > 5_000 and count_rows_on_disk(tmp_path) == initial_count + 50


def test_repeated_upserts_keep_latest_values_and_bound_read_cost(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), "id long, value int", keys=["id"])
    expected = {}
    listed_paths = []
    assert table.read().collect() == []
    for batch_id in range(1, 35):
        batch = dict.fromkeys([None, batch_id % 5, 100 + batch_id], -batch_id)
        table.merge(create_local_df(spark, batch.items(), table.schema))
        expected |= batch
    assert len(table.superseded()) == 30

    def spy_matching(session, pattern: str) -> list[str]:
        listed_paths.extend(matching(session, pattern))
        return matching(session, pattern)

    monkeypatch.setattr("casesift.sources.keyed.matching", spy_matching)
    current_df = table.read()
    assert_rows_equal(current_df, expected.items())
    assert (
        len({Path(file).parent for file in current_df.inputFiles()}) == 4
        and len(listed_paths) < 16
    )
    assert_rows_equal(
        table.read(among=spark.range(2)), [(0, expected[0]), (1, expected[1])]
    )


def test_failed_merge_preserves_existing_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id long", keys=["id"])
    table.merge(spark.range(10))
    failing_table = replace(
        table, resolve=lambda df: df.where("assert_true(id < 19, 'stopped') IS NULL")
    )
    with pytest.raises(Exception, match="stopped"):
        failing_table.merge(spark.range(10, 20))
    assert table.read().count() == 10
    table.merge(spark.range(5, 20))
    assert table.read().count() == 20


def test_merged_results_are_independent_of_batching(spark, awkward_tables, tmp_path):
    log_df = load(spark, awkward_tables, "fold_results")
    merge_results(log_df, str(tmp_path / "whole"))
    batch_col = F.pmod(F.xxhash64(*log_df.columns), F.lit(3))
    for batch_id in (2, 0, 2, 1):
        merge_results(log_df.where(batch_col == batch_id), str(tmp_path / "parts"))
    for get_table in (current_results, quarantined_results):
        expected = get_table(spark, str(tmp_path / "whole")).read().collect()
        assert expected
        assert_rows_equal(get_table(spark, str(tmp_path / "parts")).read(), expected)


def test_list_architectures_sorts_by_complexity(spark):
    log_df = spark.createDataFrame(
        [(arch,) for arch in sorted(STANDARD_ARCHITECTURES * 2)], "arch string"
    )
    assert tuple(list_architectures(log_df)) == STANDARD_ARCHITECTURES


def test_network_round_trips_through_dataframe(spark):
    network = Network.random(Shape(3, (4, 2)), scale=1, seed=0)
    restored = read_networks(networks_to_dataframe(spark, {"net": network}))["net"]
    assert restored.shape == network.shape and np.array_equal(
        restored.weights, network.weights
    )


def test_read_networks_rejects_missing_weight(spark):
    weights_df = networks_to_dataframe(
        spark, {"net": Network.random(Shape(3, (2,)), scale=1, seed=0)}
    )
    with pytest.raises(ValueError, match="not fully connected"):
        read_networks(weights_df.where("NOT (layer = 1 AND unit = 0 AND input = 1)"))


def test_saved_inputs_must_match_first_layer(spark, small_tables):
    with pytest.raises(ValueError, match="takes inputs 0 to 2"):
        read_model(
            Network.random(Shape(3), scale=1, seed=0),
            load(spark, small_tables, "net_inputs"),
        )


def test_single_search_report_reads_raw_csv_files(spark, tmp_path):
    # Synthetic results: one file with a header, and one headerless file with an extra cost column.
    header = "fold,dataset,layers,init,alpha,steps,reg,auc,sens,spec,acc,tn,fp,fn,tp"
    val_lines = [
        "0,val/test,1,0.01,1,10000.0,0,0.75,,0.5,0.75,1,1,0,2",
        "1.0,val/test,1,0.01,1,1e4,0,0.25,nan,0.5,0.25,1,1,2,0",
    ]
    (tmp_path / "val.csv").write_text("\n".join([header, *val_lines, val_lines[0]]))
    (tmp_path / "train.csv").write_text(
        "0,train,1,0.01,1,10000.0,0,1,1,1,1,2.0,0,0,2,0.1"
    )
    ranking_df = single_search_report(
        spark, str(tmp_path / "*.csv"), str(tmp_path / "report")
    )
    assert read_table(spark, str(tmp_path / "report" / "auc_pivot")).columns[-2:] == [
        "reg",
        "auc_1",
    ]
    actual_df = ranking_df.select(
        "file_name", "arch", "n_iter", "n_rows", "roc_auc", "sens"
    )
    assert_rows_equal(
        actual_df,
        [
            ("val.csv", "1", 10_000, 2, 0.5, None),
            ("train.csv", "1", 10_000, 1, 1.0, 1.0),
        ],
    )
    top_configs_df = read_table(spark, str(tmp_path / "report" / "top_configs")).select(
        "file_name", "rank"
    )
    assert_rows_equal(top_configs_df, [("val.csv", 1), ("train.csv", 1)])

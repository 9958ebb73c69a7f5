"""Tests for the overhead of packing synthetic cases into training blocks."""

import pytest
from pyspark.sql import functions as F

from casesift.training import blocks
from casesift.training.blocks import TrainingSet
from tests.brute_force import make_noisy_classification, make_vector_df


@pytest.mark.parametrize(("width", "rows"), [(3, 10_000), (1_024, 512)])
def test_arrow_batches_are_limited_by_row_count_not_bytes(
    spark, monkeypatch, width, rows
):
    conf_keys = [
        f"spark.sql.execution.arrow.max{unit}PerBatch" for unit in ("Bytes", "Records")
    ]
    original_conf = [spark.conf.get(key, None) for key in conf_keys]
    captured_conf = []
    cache_blocks = blocks.cache_blocks

    def spy_cache_blocks(packed):
        captured_conf.extend(map(spark.conf.get, conf_keys))
        return cache_blocks(packed)

    monkeypatch.setattr(blocks, "cache_blocks", spy_cache_blocks)
    with TrainingSet(
        make_vector_df(spark, *make_noisy_classification(20, width)), width
    ) as data:
        assert data.sizes[0].n == 20
    assert (
        captured_conf == [str(2**31 - 1), str(rows)]
        and [spark.conf.get(key, None) for key in conf_keys] == original_conf
    )


def test_repartition_by_cohort_does_not_evaluate_features(spark):
    failing_features = F.array(F.raise_error("A vector was built").cast("double"))
    df = spark.range(10).withColumns(
        {"features": failing_features, "label": F.lit(1.0), "cohorts": F.array("id")}
    )
    df = df.withColumns(
        {"membership": F.xxhash64("cohorts"), "digest": F.xxhash64("features")}
    )
    assert blocks._repartition_by_cohort(df, 1, "id", None).select("id").count() == 10

"""Tests for the CLI and the Spark ML estimator."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from casesift.cli import main
from casesift.sources.tables import read_table
from casesift.training.estimator import NetworkClassifier
from casesift.training.network import Network, Shape
from tests import brute_force
from tests.brute_force import make_noisy_classification, make_vector_df


def test_cli_exits_with_error_message_on_missing_input(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["explore_case_files", str(tmp_path / "nothing")])
    assert "Cannot find the case files" in capsys.readouterr().err


def test_estimator_matches_reference_after_pipeline_save_and_load(spark, tmp_path):
    vectors, labels = make_noisy_classification(200, 2)
    df = make_vector_df(spark, vectors, labels).selectExpr(
        "case_id", "label AS ill", "features[0] x", "features[1] y"
    )
    classifier = NetworkClassifier(
        labelCol="ill",
        hiddenLayers=[3],
        activation="relu",
        initScale=0.5,
        maxIter=5,
        regParam=2,
        threshold=0.4,
    )
    assembler = VectorAssembler(inputCols=["x", "y"], outputCol="features")
    Pipeline(stages=[assembler, classifier]).fit(df).save(str(tmp_path / "model"))
    scored_rows = (
        PipelineModel.load(str(tmp_path / "model"))
        .transform(df)
        .orderBy("case_id")
        .collect()
    )

    shape, weights = Network.random(Shape(2, (3,)), 0.5, seed=10)
    layers, _ = brute_force.train(
        shape.layers(weights), vectors, labels, 1, 5, reg=2, activation="relu"
    )
    expected = brute_force.scores(layers, vectors, "relu")
    assert [row.score for row in scored_rows] == pytest.approx(expected)
    assert np.array_equal([row.prediction for row in scored_rows], expected > 0.4)


def test_estimator_accepts_array_features_and_scores_single_row(spark):
    cases_df = make_vector_df(spark, [[-1.0], [1.0]], [0, 1])
    assert (
        NetworkClassifier(maxIter=2)
        .fit(cases_df)
        .transform(cases_df.where("label = 1"))
        .first()
        .prediction
        == 1
    )

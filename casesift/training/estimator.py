"""A ``pyspark.ml`` estimator for the network, usable on any DataFrame or in an ML ``Pipeline``."""

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters, shared
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casesift.functions.activations import DECISION_THRESHOLD, predicted
from casesift.functions.columns import quoted
from casesift.operators.scoring import compute_scores
from casesift.operators.splits import DEFAULT_SEED
from casesift.sources.scratch import materialize
from casesift.training.blocks import TrainingSet
from casesift.training.descent import Fit, run_gradient_descent, settled
from casesift.training.network import Network, Shape


def _make_param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _NetworkParams(
    shared.HasFeaturesCol,
    shared.HasPredictionCol,
    shared.HasProbabilityCol,
    shared.HasThreshold,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    hiddenLayers = _make_param(
        "hiddenLayers",
        "the number of units in each hidden layer",
        TypeConverters.toListInt,
    )
    activation = _make_param(
        "activation",
        "the activation of hidden units: tanh or relu",
        TypeConverters.toString,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            hiddenLayers=[],
            activation="tanh",
            threshold=DECISION_THRESHOLD,
            probabilityCol="score",
        )
        self._set(**params)

    def _shape(self, width: int) -> Shape:
        shape = Shape(width, tuple(self.getOrDefault(self.hiddenLayers)))
        return shape.with_activation(self.getOrDefault(self.activation))

    def _vectors(self, dataset: DataFrame) -> Column:
        col_name = self.getFeaturesCol()
        is_ml_vector = isinstance(dataset.schema[col_name].dataType, VectorUDT)
        return (
            vector_to_array(F.col(quoted(col_name)))
            if is_ml_vector
            else F.col(quoted(col_name)).cast("array<double>")
        )


class NetworkModel(_NetworkParams, Model):
    """A trained network that appends columns for the probability of class 1 and the predicted class."""

    width = _make_param("width", "the number of inputs", TypeConverters.toInt)
    weights = _make_param(
        "weights",
        "all weights, unit by unit with the bias first",
        TypeConverters.toListFloat,
    )
    costs = _make_param(
        "costs",
        "the training cost after every tenth step and the last",
        TypeConverters.toListFloat,
    )

    @property
    def network(self) -> Network:
        return Network(
            self._shape(self.getOrDefault(self.width)),
            np.array(self.getOrDefault(self.weights)),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        score = compute_scores([self.network], vector=self._vectors(dataset))[0]
        scored_df = dataset.withColumn(self.getProbabilityCol(), score)
        prediction = predicted(
            F.col(quoted(self.getProbabilityCol())), self.getThreshold()
        )
        return scored_df.withColumn(self.getPredictionCol(), prediction.cast("double"))


class NetworkClassifier(
    _NetworkParams,
    Estimator,
    shared.HasLabelCol,
    shared.HasMaxIter,
    shared.HasRegParam,
    shared.HasSeed,
    shared.HasStepSize,
):
    """A binary classifier with tanh or ReLU hidden layers, trained by full-batch gradient descent.

    Features are arrays or ML vectors and are not scaled; labels are 0 or 1. The cost is the mean cross-entropy
    plus ``regParam`` / (2 * rows) times the sum of the squared weights.
    """

    initScale = _make_param(
        "initScale",
        "the standard deviation of the starting weights",
        TypeConverters.toFloat,
    )
    stopEarly = _make_param(
        "stopEarly",
        "whether to stop once the cost has settled",
        TypeConverters.toBoolean,
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(
            initScale=0.01,
            stopEarly=False,
            maxIter=100,
            regParam=0.0,
            stepSize=1.0,
            seed=DEFAULT_SEED,
        )

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        label = F.col(quoted(self.getLabelCol())).alias("label")
        case_id = F.monotonically_increasing_id().alias("case_id")
        cases_df = materialize(
            dataset.select(case_id, self._vectors(dataset).alias("features"), label)
        )
        first_row = cases_df.select(F.size("features")).first()
        if not (first_row and first_row[0]):
            raise ValueError("Training needs rows with feature vectors")
        (width,) = first_row
        initial_network = Network.random(
            self._shape(width), self.getOrDefault(self.initScale), self.getSeed()
        )
        fit = Fit(
            initial_network, self.getStepSize(), self.getMaxIter(), self.getRegParam()
        )
        with TrainingSet(cases_df, width) as data:
            run_gradient_descent(
                data, [fit], settled if self.getOrDefault(self.stopEarly) else None
            )
        model = NetworkModel(
            width=width, weights=fit.network.weights, costs=list(fit.history.values())
        )
        return self._copyValues(model)

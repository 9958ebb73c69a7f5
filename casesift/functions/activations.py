"""Column expressions for activation functions, their derivatives, cross-entropy loss and class prediction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to a probability before taking its log, so that the loss stays finite for a wrong score of exactly 0 or 1.
LOG_LOSS_EPSILON = 1e-20

DECISION_THRESHOLD = 0.5


def sigmoid(z: Column) -> Column:
    return 1 / (1 + F.exp(-z))


def relu(z: Column) -> Column:
    return F.when(z <= 0, 0.0).otherwise(z)


# Maps each name to (activation, derivative). The derivative takes the activation's output, not its input.
ACTIVATIONS = {
    "sigmoid": (sigmoid, lambda output: output * (1 - output)),
    "tanh": (F.tanh, lambda output: 1 - output * output),
    "relu": (relu, lambda output: (output > 0).cast("double")),
}


def _likelihood(score: Column, label: Column) -> Column:
    return F.when(label == 1, score).when(label == 0, 1 - score) + LOG_LOSS_EPSILON


def log_loss(score: Column, label: Column) -> Column:
    """Return the cross-entropy of a probability against a 0/1 label. The maximum is about 46.05."""
    return 0.0 - F.log(_likelihood(score, label))


def log_loss_derivative(score: Column, label: Column) -> Column:
    """Return the derivative of ``log_loss`` with respect to the score."""
    return (1 - 2 * label) / _likelihood(score, label)


def predicted(score: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return the predicted class: 1 if the score is strictly above the threshold, otherwise 0."""
    return (score > threshold).cast("int")

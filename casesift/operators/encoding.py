"""One-hot encoding and vector assembly for model inputs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casesift.functions.columns import quoted
from casesift.operators.frames import collect_bounded, create_local_df
from casesift.operators.tally import is_observed
from casesift.roles import ColumnRoles

# Each level becomes a column, so a feature with one level per row (such as an ID) indicates misconfigured roles.
MAX_LEVELS = 10_000


class Input(NamedTuple):
    """A model input: an unmodified quantitative feature, or the indicator for one level of a categorical feature."""

    feature: str
    level: float | str | None = None

    @property
    def name(self) -> str:
        if self.level is None:
            return self.feature
        is_integer = isinstance(self.level, float) and self.level.is_integer()
        return f"{self.feature}_{int(self.level) if is_integer else self.level}"

    def encoded(self) -> "Input":
        """Return an input that reads this input's column from the output of ``encode``."""
        return Input(self.name)

    def column(self) -> Column:
        """Return the input's column expression. An indicator is 0 for missing values, as for any other level."""
        source = F.col(quoted(self.feature))
        return (
            source if self.level is None else source.eqNullSafe(self.level).cast("int")
        )


def fit_indicators(
    value_counts: DataFrame, features: Sequence[str], drop_first: bool = False
) -> list[Input]:
    """Return one indicator per observed level, sorted within each feature. ``drop_first`` omits the lowest level."""
    observed_levels = value_counts.where(
        F.col("feature").isin(*features) & is_observed()
    ).select("feature", "value", "text")
    levels = {feature: set() for feature in features}
    for feature, value, text in collect_bounded(
        observed_levels, MAX_LEVELS, "levels of categorical features"
    ):
        levels[feature].add(text if value is None else value)
    return [
        Input(feature, level)
        for feature in features
        for level in sorted(levels[feature])[int(drop_first) :]
    ]


def fit_inputs(
    value_counts: DataFrame, roles: ColumnRoles, drop_first: bool = False
) -> list[Input]:
    """Return the quantitative inputs, followed by the indicators for the categorical features."""
    return [
        *map(Input, roles.quantitative),
        *fit_indicators(value_counts, roles.categorical, drop_first),
    ]


def encode(
    cases: DataFrame, inputs: Sequence[Input], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_cols``, followed by one named column per input."""
    return cases.select(
        *passthrough_cols,
        *[model_input.column().alias(model_input.name) for model_input in inputs],
    )


def build_input_vector(inputs: Sequence[Input], element_type: str = "double") -> Column:
    """Assemble the inputs into a single array column, computed from the unencoded features."""
    return F.array(
        *[model_input.column().cast(element_type) for model_input in inputs]
    ).cast(f"array<{element_type}>")


def create_inputs_df(spark: SparkSession, inputs: Sequence[Input]) -> DataFrame:
    """Create a DataFrame with each input's name, position, feature and numeric level."""
    rows = [
        (model_input.name, position, *model_input)
        for position, model_input in enumerate(inputs)
    ]
    return create_local_df(
        spark, rows, "input_name string, input int, feature string, level double"
    )

"""Project per-token values from one tokenisation to the other using the groups from ``align_tokens``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casesift.llm.batches import column


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


# Each function pools a group's source values into the value assigned to each of its ``n`` target tokens.
_POOLING_FUNCTIONS = {
    "sum": lambda values, n: _array_sum(values) / n,
    "mean": lambda values, _: _array_sum(values) / F.size(values),
    "max": lambda values, _: F.array_max(values),
    "first": lambda values, _: values[0],
}


def project_token_values(
    aligned: DataFrame,
    values_col: str,
    result_col: str,
    source: str = "a",
    how: str = "sum",
) -> DataFrame:
    """Project an array of per-token values from the ``source`` side onto the other side's tokens as ``result_col``.

    'sum' splits a group's total evenly, so cumulative log probabilities match at every shared boundary. Use 'mean' for
    weights, 'max' for masks and 'first' for labels. A null value makes its group's sum and mean null.

    A null array yields null, a text without tokens yields an empty array, and a length mismatch raises an error.
    No shuffle is required. All rows and columns are preserved, except that an existing ``result_col`` is overwritten.
    """
    if source not in ("a", "b") or how not in _POOLING_FUNCTIONS:
        raise ValueError(
            f"Values come from side a or b, and are carried by one of {', '.join(_POOLING_FUNCTIONS)}"
        )
    values = column(values_col)
    target = "b" if source == "a" else "a"
    source_ends = F.col(f"{source}_ends")
    target_ends = F.col(f"{target}_ends")

    def project_group(source_end: Column, group_index: Column) -> Column:
        source_start, target_start = (
            F.zeroifnull(F.get(ends, group_index - 1))
            for ends in (source_ends, target_ends)
        )
        n = target_ends[group_index] - target_start
        return F.array_repeat(
            _POOLING_FUNCTIONS[how](
                F.slice(values, source_start + 1, source_end - source_start), n
            ),
            n,
        )

    lengths_match = F.array_size(values) == F.size(f"{source}_ids")
    length_error = F.raise_error(
        f"{values_col} must have a value for each token of side {source}"
    )
    return aligned.withColumn(
        result_col,
        F.when(lengths_match, F.flatten(F.transform(source_ends, project_group))).when(
            ~lengths_match, length_error
        ),
    )

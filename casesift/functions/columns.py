"""Column expression helpers shared across operators."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """Format a finite number as a full-precision SQL double literal."""
    return f"({float(value)!r}D)"


def is_finite(column: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(column) < math.inf


def all_finite(vector: Column | str) -> Column:
    """Return true for an array of finite numbers without nulls. Unlike ``forall``, this supports codegen."""
    # array_min and array_max skip nulls, but array_contains returns null if there is no match and an element is null.
    has_no_nulls = ~F.array_contains(vector, math.inf)
    return (
        has_no_nulls & is_finite(F.array_min(vector)) & is_finite(F.array_max(vector))
    )


def nan_to_null(column: Column | str) -> Column:
    return F.nanvl(column, F.lit(None).cast("double"))


def zero_below(column: Column, threshold: float) -> Column:
    """Replace negligible values, those below ``threshold``, with zero. Nulls are preserved."""
    return F.when(column < threshold, 0.0).otherwise(column)


def round_half_even(column: Column, decimals: int) -> Column:
    """Round the binary value half to even, as NumPy does. ``bround`` rounds the decimal representation instead."""
    scale = 10.0**decimals
    exceeds_precision = F.abs(column) * scale >= 2.0**53
    return F.when(exceeds_precision, column).otherwise(F.rint(column * scale) / scale)


def architecture_label(hidden_layers: Column | str) -> Column:
    """Format hidden layer sizes plus the output unit as a label: ``[2, 2]`` is ``2_2_1``, ``[]`` is ``1``."""
    return F.array_join(F.array_append(hidden_layers, 1).cast("array<string>"), "_")

"""Parse string cells as numbers.

After trimming spaces, a cell is *missing* if it is null or one of ``MISSING_MARKERS``, a *number* if
it is a finite ASCII decimal with optional sign, fraction and exponent, and otherwise *invalid*.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from casesift.functions.columns import quoted

# Strings that are treated as missing values.
MISSING_MARKERS = ("", "?", "NaN")

# Spark's cast also accepts "2d", "Infinity" and hexadecimal. Allowing only these characters restricts it to decimals.
_DECIMAL_CHARACTERS = "0.123456789 e+-E"


def _parse_sql(name: str) -> str:
    """Build the SQL expression that parses a string column as a double.

    Checking the characters and casting takes half the time of a regular expression.
    ``find_in_set`` generates less code than ``IN``, and adding zero normalises -0 to 0.
    """
    cell = quoted(name)
    is_present = f"find_in_set(trim({cell}), '{','.join(MISSING_MARKERS)}') = 0"
    number = f"if(trim(LEADING '{_DECIMAL_CHARACTERS}' FROM {cell}) = '', try_cast({cell} AS DOUBLE) + 0D, NULL)"
    return f"if({is_present}, coalesce({number}, double('NaN')), NULL)"


def _any_not_finite(exprs: Iterable[str]) -> Column:
    abs_exprs = [f"abs({expr})" for expr in exprs]
    return (
        F.expr(f"greatest(0D, {', '.join(abs_exprs)}) >= double('Infinity')")
        if abs_exprs
        else F.lit(False)
    )


def parse_cell(name: str) -> Column:
    """Parse a string column as a double. Missing values become null and invalid values become non-finite."""
    return F.expr(_parse_sql(name))


def any_invalid(parsed_cols: Sequence[str]) -> Column:
    """Return whether any of the parsed columns holds an invalid value."""
    return _any_not_finite(map(quoted, parsed_cols))


def any_raw_invalid(raw_cols: Sequence[str]) -> Column:
    """Return whether any of the raw string columns holds an invalid value."""
    return _any_not_finite(map(_parse_sql, raw_cols))


def junk_columns(parsed_cols: Sequence[str]) -> Column:
    """Return an array of the names of the parsed columns that hold an invalid value."""
    return F.array_compact(
        F.array(*[F.when(any_invalid([name]), F.lit(name)) for name in parsed_cols])
    )


def count_missing(parsed_cols: Sequence[str]) -> Column:
    """Count the missing values per row across the parsed columns."""
    return F.expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in parsed_cols))


def binary_label(outcome_col: str) -> Column:
    """Binarise the outcome: 0 stays 0, any other grade becomes 1, and an unknown outcome stays null."""
    return (F.col(quoted(outcome_col)) != 0).cast("int")

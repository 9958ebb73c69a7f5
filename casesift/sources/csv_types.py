"""Schema inference over all cells of a CSV column, and casting of the cells to the inferred type.

Spark's own inference falls back to string for a whole column if one cell is malformed. Here a column keeps its type
up to a given fraction of invalid cells, so that the malformed lines can be quarantined instead.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from casesift.functions.cells import MISSING_MARKERS
from casesift.sources.csv_records import parse_number

WHOLE = LongType()
DECIMAL = DoubleType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
TEXT = StringType()
SUPPORTED_TYPES = (IntegerType(), WHOLE, DECIMAL, FLAG, DATE, TIME, TEXT)

# Regex for each kind of cell; the first match wins. A "code" is a digit string that a numeric cast would alter.
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "whole": "[+-]?(0|[1-9][0-9]*+)",
    "code": "[+-]?[0-9]++",
    "decimal": r"[+-]?([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?|(?i:-?inf(inity)?)",
    "date": _DATE_PATTERN,
    "time": _DATE_PATTERN + r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?",
    "flag": "(?i:true|false)",
}

# Kinds that can share a column, widest first. The first kind present in the column determines its type.
_TYPE_FAMILIES = (
    {"decimal": DECIMAL, "code": TEXT, "whole": WHOLE},
    {"time": TIME, "date": DATE},
    {"flag": FLAG},
)


def _matches_type_pattern(col_name: str, kind: str) -> Column:
    return F.trim(col_name).rlike(rf"\A({_TYPE_PATTERNS[kind]})\z")


def is_present(col_name: str) -> Column:
    """Return false for nulls and for the missing-value markers used in non-string columns."""
    return F.coalesce(
        ~F.lower(F.trim(col_name)).isin([marker.lower() for marker in MISSING_MARKERS]),
        F.lit(False),
    )


def _classify_cell(col_name: str) -> Column:
    """Return each cell's kind. Cheap prechecks limit the work to about one regex match per cell."""
    text = F.trim(col_name)
    is_word = text >= "A"
    has_colon = text.contains(":")
    size = F.octet_length(text)
    is_plain = ~(is_word | has_colon | text.contains("."))
    prechecks = {
        "whole": is_plain,
        "code": is_plain,
        "decimal": ~has_colon & (~is_word | (size >= len("inf"))),
    }
    prechecks |= {
        "date": size == len("2024-01-01"),
        "time": ~is_word,
        "flag": size >= len("true"),
    }
    matches = {
        kind: prechecks[kind] & _matches_type_pattern(col_name, kind)
        for kind in _TYPE_PATTERNS
    }
    matches["whole"] &= F.trim(col_name).try_cast(WHOLE).isNotNull()
    return F.coalesce(
        *[F.when(condition, kind) for kind, condition in matches.items()], F.lit("text")
    )


def _choose_type(kind_counts: Counter, max_invalid_ratio: float) -> DataType:
    for family in _TYPE_FAMILIES:
        n_matching = sum(kind_counts[kind] for kind in family)
        if (
            n_matching
            and kind_counts.total() - n_matching
            <= max_invalid_ratio * kind_counts.total()
        ):
            return next(
                data_type for kind, data_type in family.items() if kind_counts[kind]
            )
    return TEXT


def infer_types(
    df: DataFrame, columns: Sequence[str], max_invalid_ratio: float
) -> list[DataType]:
    """Infer, in one scan, the narrowest type that parses all but ``max_invalid_ratio`` of each string column.

    Missing values are ignored, and a column with no other values stays a string. One decimal widens integers to
    doubles, and one timestamp widens dates to timestamps. Integers stay strings if any has leading zeros or
    overflows 64 bits.
    """
    if not 0 <= max_invalid_ratio < 0.5:
        raise ValueError(
            f"The share of junk must be at least 0 and below a half, not {max_invalid_ratio}"
        )
    kind_counts = [Counter() for _ in columns]
    if columns:
        present_df = df.select(
            F.posexplode(F.array(*columns)).alias("place", "cell")
        ).where(is_present("cell"))
        # Collects at most one row per column and kind.
        for col_index, kind, n in (
            present_df.groupBy("place", _classify_cell("cell")).count().collect()
        ):
            kind_counts[col_index][kind] = n
    return [_choose_type(counts, max_invalid_ratio) for counts in kind_counts]


def cast_cell(col_name: str, data_type: DataType) -> Column:
    """Cast a string column to one of ``SUPPORTED_TYPES``, returning null for missing or unparseable values."""
    if data_type not in SUPPORTED_TYPES:
        type_names = ", ".join(
            supported.simpleString() for supported in SUPPORTED_TYPES
        )
        raise ValueError(
            f"A column can be read as {type_names}, not as {data_type.simpleString()}"
        )
    if data_type == TEXT:
        return F.col(col_name)
    if isinstance(data_type, NumericType):
        return parse_number(StructField(col_name, data_type))
    # Check the pattern first: Spark's casts also accept values like "2024-03" and "y", which truncated lines can leave.
    kind = {DATE: "date", TIME: "time", FLAG: "flag"}[data_type]
    return F.when(
        _matches_type_pattern(col_name, kind), F.trim(col_name).try_cast(data_type)
    )

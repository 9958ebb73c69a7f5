"""Rule-based quality filtering. Compiles a table of thresholds into one native Spark expression, with no shuffle."""

from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casesift.functions.columns import quoted
from casesift.operators.frames import collect_bounded

MAX_RULES = 200

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
_ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\r?\z"

# The most frequent function words of English, German, Spanish and French.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be at by this from or are have not
    der die das und zu den von mit ist nicht ein eine für auf dem des sich im als auch
    de la que el en y los se del las un por con no una su para es al lo
    le les et des une du est qui dans pour pas sur au ce il avec par à
    """.split())


class Rule(NamedTuple):
    """A document fails if the metric named by ``measure`` is outside ``[minimum, maximum]``. None means unbounded."""

    measure: str
    minimum: float | None = None
    maximum: float | None = None


PROSE_RULES = (
    Rule("n_words", 50, 100_000),
    Rule("mean_word_length", 3, 10),
    Rule("symbol_ratio", maximum=0.1),
    Rule("stop_word_ratio", minimum=0.05),
    Rule("repeat_word_ratio", maximum=0.5),
    Rule("duplicate_line_ratio", maximum=0.5),
    Rule("bullet_line_ratio", maximum=0.9),
    Rule("ellipsis_line_ratio", maximum=0.3),
)

_COUNT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# Maps each ratio metric to its (numerator, denominator).
_RATIO_METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _count_matching(items: Column, condition: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, condition))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Sorting makes duplicate trigrams adjacent."""

    def build_trigram(third_word: Column, start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", words[start], words[start + 1], third_word).alias("text"),
            start.alias("start"),
        )

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return (trigram.text == F.get(trigrams, index - 1).text) | (
                trigram.text == F.get(trigrams, index + 1).text
            )

        positions = F.transform(
            F.filter(trigrams, is_duplicate),
            lambda trigram: F.sequence(trigram.start, trigram.start + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return _let(
        F.sort_array(F.transform(F.slice(words, 3, F.size(words)), build_trigram)),
        count_covered_words,
    )


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    def build_counts(tokenized: Column) -> Column:
        words, lines = tokenized.words, tokenized.lines
        counts = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            _count_matching(words, lambda word: F.lower(word).isin(sorted(stop_words))),
            _count_repeated_words(words),
            F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_matching(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN)),
            _count_matching(lines, lambda line: line.rlike(_ELLIPSIS_LINE_PATTERN)),
        )
        return F.struct(
            *[
                value.cast("long").alias(name)
                for name, value in zip(_COUNT_METRICS, counts, strict=True)
            ]
        )

    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return _let(F.struct(words.alias("words"), lines.alias("lines")), build_counts)


def _violates_rule(rule: Rule, counts: Column) -> Column:
    if rule.measure in _RATIO_METRICS:
        numerator, denominator = _RATIO_METRICS[rule.measure]
        value = F.coalesce(
            F.try_divide(counts[numerator], counts[denominator]), F.lit(0.0)
        )
    elif rule.measure in _COUNT_METRICS:
        value = counts[rule.measure]
    else:
        raise ValueError(
            f"Unknown measure {rule.measure!r}; choose from {', '.join([*_COUNT_METRICS, *_RATIO_METRICS])}"
        )
    return (value < F.lit(rule.minimum)) | (value > F.lit(rule.maximum))


def apply_rules(
    docs: DataFrame,
    rules: Iterable[Rule] | DataFrame = PROSE_RULES,
    text_col: str = "text",
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the full text's count metrics, ``failed_rules`` (the violated metrics) and ``kept`` (true if none failed).

    ``rules`` may also be a DataFrame with the fields of ``Rule`` as columns. Words are split on ASCII whitespace. Lines
    are split on line feeds and blank lines are ignored; a duplicate line is one that equals an earlier line. Bounds are
    inclusive. Null text is treated as empty, so its counts and ratios are 0.

    All rows (including duplicates) and columns are preserved, except that existing columns named like an output column
    are replaced. Empty input returns an empty DataFrame.
    """
    if isinstance(rules, DataFrame):
        rules = collect_bounded(rules.select(*Rule._fields), MAX_RULES, "quality rules")
    rules = [Rule(*rule) for rule in rules]

    def evaluate_rules(counts: Column) -> Column:
        violations = F.array(
            *[F.when(_violates_rule(rule, counts), rule.measure) for rule in rules]
        ).cast("array<string>")
        failed_rules = F.filter(violations, lambda metric: metric.isNotNull())
        status_cols = failed_rules.alias("failed_rules"), (
            F.size(failed_rules) == 0
        ).alias("kept")
        return F.array(
            F.struct(
                *[counts[name].alias(name) for name in _COUNT_METRICS], *status_cols
            )
        )

    # Expanding with inline_outer evaluates the expression once per row, even if the caller later filters on its fields.
    result_cols = F.inline_outer(
        _let(
            _compute_text_counts(
                F.coalesce(F.col(quoted(text_col)), F.lit("")), stop_words
            ),
            evaluate_rules,
        )
    )
    return docs.select(
        *map(quoted, docs.drop(*_COUNT_METRICS, "failed_rules", "kept").columns),
        result_cols,
    )

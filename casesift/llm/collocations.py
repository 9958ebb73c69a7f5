"""Collocation mining: find phrases that, at every split point, occur far more often than if their parts were independent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casesift.llm.phrase_counts import PhraseCounts, count_phrases
from casesift.operators.frames import broadcast_if_small, join_skewed
from casesift.operators.ordered import (
    materialize_sorted,
    row_number,
    with_window_columns,
)
from casesift.sources.scratch import Workspace

MIN_COUNT = 100
MAX_WORDS = 5

# The score is the lift (observed / expected count) times 1000. Decimals keep the products from overflowing 64 bits.
_SCORE_SQL = "(1000 * CAST(a AS DECIMAL(19)) * n) div (CAST(l AS DECIMAL(19)) * r)"


def _take_words(count: Column) -> Column:
    """Take ``count`` words from the start of ``phrase``, or from the end if ``count`` is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), count)


def _find_min_score_splits(candidates_df: DataFrame, counts: PhraseCounts) -> DataFrame:
    """Find the lowest-scoring split of each candidate phrase.

    Returns the phrase count ``a``, the language's total word count ``n``, and the split's position ``cut``, left and
    right part counts ``l`` and ``r``, and ``score``.
    """
    split_pos, length = F.col("cut"), F.col("length")
    splits_df = candidates_df.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), length - 1))
    )
    exploded_parts = F.posexplode(
        F.array(_take_words(split_pos), _take_words(split_pos - length))
    ).alias("side", "part")
    parts_df = splits_df.select(
        "lang", "phrase", F.col("count").alias("a"), "cut", exploded_parts
    )
    part_counts_df = counts.phrases.select(
        "lang", F.col("phrase").alias("part"), "count"
    )
    side_counts = [
        F.max(F.when(F.col("side") == side, F.col("count"))).alias(name)
        for side, name in enumerate("lr")
    ]
    return (
        join_skewed(parts_df, part_counts_df, ["lang", "part"])
        .groupBy("lang", "phrase", "a", "cut")
        .agg(*side_counts)
        .join(
            broadcast_if_small(counts.totals.withColumnRenamed("n_words", "n")), "lang"
        )
        .groupBy("lang", "phrase", "a", "n")
        .agg(
            F.min(F.struct(F.expr(_SCORE_SQL).alias("score"), "cut", "l", "r")).alias(
                "weakest"
            )
        )
        .select("lang", "phrase", "a", "n", "weakest.*")
    )


def _aggregate_extensions(candidates_df: DataFrame) -> DataFrame:
    """Count each phrase's one-word left and right extensions, and return their maximum frequency as ``highest``."""
    subphrases = F.posexplode(
        F.array(_take_words(1 - F.col("length")), _take_words(F.col("length") - 1))
    )
    subphrases_df = candidates_df.where("length > 2").select(
        "lang", "count", subphrases.alias("side", "phrase")
    )
    return subphrases_df.groupBy("lang", "phrase").agg(
        F.count_if(F.col("side") == 0).alias("left_extensions"),
        F.count_if(F.col("side") == 1).alias("right_extensions"),
        F.max("count").alias("highest"),
    )


def score_phrases(counts: PhraseCounts, absorbed_percent: int = 100) -> DataFrame:
    """Score the counted phrases of two or more words.

    A phrase with count ``a``, split into parts with counts ``l`` and ``r``, scores floor(1000 a n / (l r)), where ``n``
    is the total word count of its language. ``score`` is the minimum over all splits, and ``cut`` is the first split
    with that score. A phrase is dropped if it is subsumed by a longer counted phrase with at least ``absorbed_percent``
    percent of its count. Counts never increase with length, so checking one-word extensions is sufficient.
    """
    candidates_df = counts.phrases.where("length > 1")
    scored_df = _find_min_score_splits(candidates_df, counts).join(
        _aggregate_extensions(candidates_df), ["lang", "phrase"], "left"
    )
    is_subsumed = 100 * F.col("highest") >= absorbed_percent * F.col("a")
    filtered_df = scored_df.where(~is_subsumed.eqNullSafe(True)).fillna(0)
    return filtered_df.select(
        "lang",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
        "cut",
        "left_extensions",
        "right_extensions",
    )


def mine_collocations(
    docs_df: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    absorbed_percent: int = 100,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Count a corpus's phrases, score them with ``score_phrases``, and add a 1-based ``rank`` within each language.

    Phrases are ranked by descending score, then descending count, then ascending UTF-8 byte order. Texts are never
    truncated, and null texts are treated as empty. A null language becomes ``und``, and duplicate rows are all counted.
    Other columns are ignored, and empty input produces no rows.
    """
    counts = count_phrases(docs_df, min_count, max_words, text_col, lang_col)
    with Workspace() as workspace:
        scored_df = workspace.materialize(score_phrases(counts, absorbed_percent))
        sorted_df = materialize_sorted(
            scored_df, ["lang"], [F.desc("score"), F.desc("a"), "phrase"]
        )
    return with_window_columns(sorted_df, ["lang"], rank=row_number()).select(
        "lang", "rank", *scored_df.columns[1:]
    )

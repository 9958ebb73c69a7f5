"""Score documents with a Stupid Backoff n-gram model (Brants et al., 2007)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casesift.llm.batches import column
from casesift.llm.ngram_counts import (
    Block,
    NgramSpec,
    summarise_documents,
    materialize_blocks,
)
from casesift.llm.words import list_array, places_of
from casesift.sources.scratch import Workspace, materialize

ORDER = 3
BACKOFF_FACTOR = 0.4


def _sum_scores(
    block: Block, order: int, backoff: float, n_corpus_words: int, leave_one_out: bool
) -> list:
    n_words = np.diff(block.offsets)
    positions = places_of(block.offsets)
    match_lengths = np.zeros(len(positions), np.int8)

    def match_ngrams(n: int) -> np.ndarray:
        occurrences = block.occurrences(NgramSpec(n))
        counts = np.zeros(len(positions))
        counts[occurrences.ends] = (
            occurrences.in_corpus - occurrences.in_document * leave_one_out
        )
        match_lengths[counts > 0] = n
        return counts

    counts = match_ngrams(1)
    scores = (
        np.maximum(counts, backoff)
        / np.maximum(n_corpus_words - n_words * leave_one_out, 1)[block.owners]
    )
    for n in range(2, order + 1):
        context_counts, counts = np.roll(counts, 1), match_ngrams(n)
        scores[positions >= n - 1] *= backoff
        np.divide(
            counts,
            context_counts,
            out=scores,
            where=(counts > 0) & (context_counts > 0),
        )

    match_counts = np.bincount(
        block.owners * (order + 1) + match_lengths, minlength=len(n_words) * (order + 1)
    )
    log10_scores = np.bincount(block.owners, np.log10(scores), len(n_words))
    return [
        n_words,
        log10_scores,
        list_array(
            np.arange(0, len(match_counts) + 1, order + 1), pa.array(match_counts)
        ),
    ]


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF_FACTOR,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score the full text of each document against the n-gram counts of the entire ``corpus``.

    Without a corpus, scoring is leave-one-out over ``docs``: a row's own n-grams are excluded, but those of its
    duplicates still count. Words are split on ASCII whitespace, and only A-Z are lowercased. A word's score is
    count(n-gram) / count(its first n - 1 words) for the longest known n-gram ending at that word, multiplied by
    ``backoff`` for each longer n-gram available at that position. A unigram match scores its relative frequency, and
    an out-of-vocabulary word scores ``backoff`` times the frequency of a word seen once.

    Returns one row per input row: ``doc_id`` (null and duplicate ids included), ``n_words``, the total ``log10_score``,
    ``perplexity``, and ``matches``, a histogram of words by longest known n-gram length, starting at 0.
    A null or empty text has score 0 and a null perplexity. Other columns are ignored; empty input gives no rows.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("The order must be positive and the backoff factor in (0, 1]")
    with Workspace() as workspace:
        blocks = materialize_blocks(docs, column(id_col), column(text_col), workspace)
        corpus_blocks = (
            None
            if corpus is None
            else materialize_blocks(corpus, F.lit(0), column(text_col), workspace)
        )
        n_corpus_words = (corpus_blocks or blocks).n_words
        leave_one_out = corpus is None
        scores_df = summarise_documents(
            blocks,
            [NgramSpec(n) for n in range(order, 0, -1)],
            lambda block: _sum_scores(
                block, order, backoff, n_corpus_words, leave_one_out
            ),
            "n_words long, log10_score double, matches array<long>",
            workspace,
            corpus_blocks,
        )
        perplexity = F.pow(10.0, F.try_divide(-F.col("log10_score"), "n_words")).alias(
            "perplexity"
        )
        return materialize(
            scores_df.select("doc_id", "n_words", "log10_score", perplexity, "matches")
        )

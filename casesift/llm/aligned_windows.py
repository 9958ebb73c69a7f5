"""Split aligned texts into windows that fit both models' context lengths and cover the same bytes for both.

Splitting each side independently by token count would give the teacher and the student different passages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casesift.llm.batches import column

_END_OFFSET_COLUMNS = ("group_ends", "a_ends", "b_ends")


def _group_start(ends_col: str, group_idx: Column) -> Column:
    return F.zeroifnull(F.get(ends_col, group_idx - 1))


def split_into_windows(
    aligned_df: DataFrame, max_a_tokens: int, max_b_tokens: int, id_col: str = "doc_id"
) -> DataFrame:
    """Split the output of ``align_tokens`` at group boundaries into the fewest windows within both token limits.

    Returns one row per window: ``doc_id``, the zero-based ``window`` index, the ``start`` byte offset, and the window's
    ``a_ids``, ``b_ids`` and end offsets, so that ``project_token_values`` works on the result. A group that exceeds a
    limit is not split, but gets its own window with ``fits`` set to false. No tokens are dropped, regardless of text
    length, and no shuffle is needed.

    Texts without tokens, rows with null arrays and empty input produce no rows. Rows with null or duplicate ids are
    split independently. Other columns are dropped to avoid copying them into every window.
    """
    if min(max_a_tokens, max_b_tokens) < 1:
        raise ValueError("A window must hold at least one token of either side")

    def span_length(ends_col: str, start: Column, stop: Column) -> Column:
        return _group_start(ends_col, stop) - _group_start(ends_col, start)

    def fits(start: Column, stop: Column) -> Column:
        return (span_length("a_ends", start, stop) <= max_a_tokens) & (
            span_length("b_ends", start, stop) <= max_b_tokens
        )

    def add_group(starts: Column, group_idx: Column) -> Column:
        return F.when(fits(F.element_at(starts, -1), group_idx + 1), starts).otherwise(
            F.array_append(starts, group_idx)
        )

    def build_window(start: Column, index: Column) -> Column:
        stop = F.coalesce(F.get("firsts", index + 1), n_groups)

        def slice_ids(side: str) -> Column:
            ends_col = f"{side}_ends"
            return F.slice(
                f"{side}_ids",
                _group_start(ends_col, start) + 1,
                span_length(ends_col, start, stop),
            ).alias(f"{side}_ids")

        def rebase_ends(ends_col: str) -> Column:
            window_ends = F.slice(ends_col, start + 1, stop - start)
            return F.transform(
                window_ends, lambda end: end - _group_start(ends_col, start)
            ).alias(ends_col)

        metadata = (
            index.alias("window"),
            _group_start("group_ends", start).alias("start"),
            fits(start, stop).alias("fits"),
        )
        return F.struct(
            *metadata, *map(slice_ids, "ab"), *map(rebase_ends, _END_OFFSET_COLUMNS)
        )

    n_groups = F.array_size("group_ends")
    remaining_groups = F.slice(F.sequence(F.lit(1), n_groups), 1, n_groups - 1)
    window_starts = F.aggregate(
        remaining_groups, F.lit([0]).cast("array<int>"), add_group
    ).alias("firsts")
    texts_df = aligned_df.where(n_groups > 0).select(
        column(id_col).alias("doc_id"),
        "a_ids",
        "b_ids",
        *_END_OFFSET_COLUMNS,
        window_starts,
    )
    return texts_df.select("doc_id", F.inline(F.transform("firsts", build_window)))

import json
import math
import random
from collections import defaultdict
from itertools import accumulate, chain, combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casesift.llm.bin_search import best_fit, improve_packing, pack_lengths
from casesift.llm.packing import assemble_sequences, pack_pieces
from casesift.llm.token_pieces import tokenize_into_pieces
from casesift.operators.frames import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose, tokenizer_file


def test_local_search_uses_fewer_bins_than_best_fit():
    initial_bins = best_fit([5, 4, 3, 3, 3, 2], 10)
    assert len(initial_bins) == 3
    assert sorted(map(sorted, improve_packing(initial_bins, 10))) == [
        [2, 3, 5],
        [3, 3, 4],
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=30))
def test_local_search_preserves_items_and_reaches_local_optimum(lengths):
    bins = improve_packing([[length] for length in lengths], 30)
    assert sorted(chain(*bins)) == sorted(lengths) and all(
        0 < sum(items) <= 30 for items in bins
    )

    def subset_sums(items: list[int]) -> set[int]:
        return {
            sum(subset) for size in range(3) for subset in combinations(items, size)
        }

    for target_bin, source_bin in permutations(bins, 2):
        deltas = {
            added - removed
            for added in subset_sums(source_bin)
            for removed in subset_sums(target_bin)
        }
        assert not any(
            delta > 0 and sum(source_bin) < sum(target_bin) + delta <= 30
            for delta in deltas
        )


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the minimum bin count, using a bitmask DP that minimizes (bin count, last bin's fill) per subset."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(lengths)):
        candidates = [
            (*best[subset ^ 1 << item], length)
            for item, length in enumerate(lengths)
            if subset >> item & 1
        ]
        best.append(
            min(
                (n, fill + last) if fill + last <= capacity else (n + 1, last)
                for n, fill, last in candidates
            )
        )
    return best[-1][0]


def test_packing_is_near_optimal_on_small_inputs():
    cases = [
        [random.Random(f"{case}:{item}").randint(15, 55) for item in range(11)]
        for case in range(200)
    ]
    extra_bins = [
        len(pack_lengths(lengths, 100)) - optimal_bin_count(lengths, 100)
        for lengths in cases
    ]
    assert set(extra_bins) <= {0, 1} and sum(extra_bins) <= 4


def test_leftover_pieces_are_packed_across_groups(spark):
    packed = pack_pieces(
        spark.range(1_000).selectExpr("10 AS length"), 100, group_pieces=50
    )
    assert [size for _, size in packed.groupBy("sequence_id").count().collect()] == [
        10
    ] * 100


def assert_chunks_match_tokenizer_ids(
    spark, path: str, texts: list, capacity: int
) -> None:
    pieces_by_doc = defaultdict(list)
    for row in (
        tokenize_into_pieces(
            make_documents_df(spark, enumerate(texts)), path, capacity, end_id=2
        )
        .orderBy("piece")
        .collect()
    ):
        pieces_by_doc[row.doc_id].append(row)
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        ids, pieces = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ], pieces_by_doc[doc_id]
        assert [row.piece for row in pieces] == list(
            range(math.ceil(len(ids) / capacity))
        )
        assert [0, *accumulate(row.length for row in pieces)] == [
            *(row.start for row in pieces),
            len(ids),
        ]
        assert all(row.length == capacity for row in pieces[1:])
        assert all(
            np.frombuffer(row.ids, "<u4").tolist()
            == ids[row.start : row.start + row.length]
            for row in pieces
        )


def test_piece_ids_match_tokenizer(spark):
    rng = random.Random(0)
    parts = [
        *"  \n\n\r\t\u00a0\u2003\u3000\x85\x1cé😀'1.",
        "'s",
        "word",
        "<|endoftext|>",
    ]
    texts = [*EDGE_CASE_TEXTS, prose(rng, 5_000), " a" * 15, " a" * 16, " a" * 31]
    texts += ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1500)]
    assert_chunks_match_tokenizer_ids(
        spark, tokenizer_file("byte_bpe_50k.json"), texts, capacity=16
    )


def test_context_dependent_tokenizer_encodes_whole_texts(spark, tmp_path):
    config = json.loads(
        Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")).to_str()
    )
    config["normalizer"] = {"type": "Strip", "strip_left": True, "strip_right": True}
    (tmp_path / "stripping.json").write_text(json.dumps(config))
    assert_chunks_match_tokenizer_ids(
        spark, str(tmp_path / "stripping.json"), [" one two\nthree ", None], capacity=3
    )


def test_groups_are_packed_contiguously_with_little_padding(spark):
    rng = random.Random(1)
    lengths = [rng.randint(15, 50) for _ in range(2000)] + [33] * 1000 + [100] * 5
    pieces = create_local_df(
        spark, enumerate(lengths), "number long, length int"
    ).repartition(4)
    packed = pack_pieces(pieces, 100, group_pieces=1000).orderBy("offset").collect()
    assert sorted((row.number, row.length) for row in packed) == list(
        enumerate(lengths)
    )

    sequence_lengths = defaultdict(int)
    for row in packed:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 100
    assert len(sequence_lengths) < min(
        len(best_fit(sorted(lengths, reverse=True), 100)), 1.02 * sum(lengths) / 100
    )


def test_null_and_empty_pieces_are_unassigned_and_oversized_pieces_raise(spark):
    packed = pack_pieces(
        create_local_df(spark, [(None,), (0,), (3,), (3,)], "length int"), 8
    ).collect()
    assert {(row.length, row.offset) for row in packed} == {
        (None, None),
        (0, None),
        (3, 0),
        (3, 3),
    }
    with pytest.raises(ValueError, match="longer than a sequence"):
        pack_pieces(create_local_df(spark, [(9,)], "length int"), 8)


def test_sequences_are_assembled_in_offset_order(spark):
    pieces = tokenize_into_pieces(
        make_documents_df(spark, [(1, " a"), (2, " a a")]),
        tokenizer_file("byte_bpe_50k.json"),
        8,
        2,
    )
    (sequence,) = assemble_sequences(pack_pieces(pieces, 8)).collect()
    assert (sequence.doc_ids, sequence.lengths) == ([2, 1], [3, 2])
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [257, 257, 2, 257, 2]


def test_assemble_sequences_handles_null_doc_ids_and_empty_input(spark):
    packed = pack_pieces(
        tokenize_into_pieces(
            make_documents_df(spark, [(None, None)] * 2),
            tokenizer_file("byte_bpe_50k.json"),
            8,
            2,
        ),
        8,
    )
    assert [
        (row.doc_ids, row.lengths) for row in assemble_sequences(packed).collect()
    ] == [([None, None], [1, 1])]
    assert assemble_sequences(packed.where("false")).collect() == []

"""Tests that compare token alignment with set intersection and with the tokenizer libraries run on whole texts."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casesift.llm import jobs
from casesift.llm.aligned_windows import split_into_windows
from casesift.llm.shared_cuts import group_offsets, find_overlapping_tokens
from casesift.llm.token_alignment import align_tokens
from casesift.llm.token_values import project_token_values
from casesift.sources.catalog import load
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose, tokenizer_file

TOKENIZER_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@cache
def libraries() -> (
    tuple[Tokenizer, sentencepiece.SentencePieceProcessor, dict[str, int]]
):
    tokenizer_a = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILES[0]))
    tokenizer_a.encode_special_tokens = True
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    char_to_byte = {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }
    return (
        tokenizer_a,
        sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_file(TOKENIZER_FILES[1])
        ),
        char_to_byte,
    )


def reference_alignment(
    text: str | None,
) -> tuple[list[tuple[list[int], list[int]]], list[tuple[int, int]]]:
    """Align the two tokenizations byte by byte and return each group's A and B ids and each link's id pair."""
    tokenizer_a, tokenizer_b, char_to_byte = libraries()
    a_ids = tokenizer_a.encode(" " + (text or ""), add_special_tokens=False).ids
    b_ids = tokenizer_b.encode(text or "")
    a = [
        bytes(map(char_to_byte.get, tokenizer_a.id_to_token(token_id)))
        for token_id in a_ids
    ]
    pieces = [
        (tokenizer_b.is_byte(token_id), tokenizer_b.id_to_piece(token_id))
        for token_id in b_ids
    ]
    b = [
        bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        for is_byte, piece in pieces
    ]
    if not text or not b"".join(a) == b"".join(b) == f" {text}".encode():
        return [], []
    byte_to_token = (
        [token_idx for token_idx, token in enumerate(tokens) for _ in token]
        for tokens in (a, b)
    )
    links = list(dict.fromkeys(zip(*byte_to_token)))
    groups = []
    for prev_link, (a_idx, b_idx) in pairwise([(-1, -1), *links]):
        if a_idx != prev_link[0] and b_idx != prev_link[1]:
            groups.append(([], []))
        groups[-1][0].extend(a_ids[prev_link[0] + 1 : a_idx + 1])
        groups[-1][1].extend(b_ids[prev_link[1] + 1 : b_idx + 1])
    return groups, [(a_ids[a_idx], b_ids[b_idx]) for a_idx, b_idx in links]


def reference_report(rows: list[tuple]) -> list[tuple]:
    alignments = [reference_alignment(text) for _, text in rows]
    counts = Counter(link for _, links in alignments for link in links)
    max_counts = Counter()
    report = []
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for (doc_id, _), (groups, links) in zip(rows, alignments):
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        scores = sum(counts[link] == max_counts[link[1]] for link in links), sum(
            map(counts.get, links)
        )
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        report.append((doc_id, *token_counts, len(groups), len(links), *scores, digest))
    return report


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    parts = "a The 's 'll 12345 é 漢字 😀 ... ==== <s> </s> <unk> <0x41> <|endoftext|>".split()
    parts += "   \n\n\t\r\x00\xa0\x85"
    fuzzed = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(300)]
    texts = [*EDGE_CASE_TEXTS, " ", "a▁b", "▁", prose(rng, 60_000, "fr"), *fuzzed]
    return [
        *enumerate(texts),
        (None, "no id"),
        (None, None),
        (7, "the same id"),
        (7, "the same id"),
    ]


@given(
    st.sets(st.integers(1, 80)),
    st.sets(st.integers(1, 80)),
    st.lists(st.integers(0, 81), max_size=4),
)
def test_groups_end_at_shared_boundaries_and_links_cover_all_overlaps(
    a_ends, b_ends, text_ends
):
    text_offsets = sorted([0, *text_ends, 81])
    a, b = (np.array(sorted({*ends, *text_offsets})) for ends in (a_ends, b_ends))
    a_idx, b_idx = group_offsets(a, b, np.searchsorted(a, text_offsets))
    assert a[a_idx].tolist() == b[b_idx].tolist() == sorted(set(a) & set(b))
    pairs = [
        (i, j)
        for i in range(len(a) - 1)
        for j in range(len(b) - 1)
        if a[i] < b[j + 1] and b[j] < a[i + 1]
    ]
    assert list(zip(*find_overlapping_tokens(a, b))) == pairs


def test_long_text_without_shared_boundaries_is_one_group():
    a = np.arange(0, 2_000_001, 2)
    b = np.array([0, *range(1, 2_000_000, 2), 2_000_000])
    a_idx, b_idx = group_offsets(a, b, np.array([0, len(a) - 1]))
    assert a_idx.tolist() == [0, len(a) - 1] and b_idx.tolist() == [0, len(b) - 1]


def test_end_offsets_split_ids_and_bytes_into_groups(spark, rows):
    tokenizer_a = libraries()[0]
    for row in align_tokens(
        make_documents_df(spark, rows), *map(tokenizer_file, TOKENIZER_FILES)
    ).collect():
        groups, links = reference_alignment(row.text)
        sides = (row.a_ids, row.a_ends), (row.b_ids, row.b_ends)
        assert (
            list(
                zip(
                    *(
                        [ids[start:end] for start, end in pairwise([0, *ends])]
                        for ids, ends in sides
                    )
                )
            )
            == groups
        )
        assert row.group_ends == list(
            accumulate(
                len("".join(map(tokenizer_a.id_to_token, ids))) for ids, _ in groups
            )
        )
        assert {(link.a_id, link.b_id): link.n for link in row.links} == Counter(links)


@pytest.mark.parametrize("broadcast_rows", [500_000, 20])
def test_alignment_job_matches_reference_on_edge_case_texts(
    spark, rows, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("casesift.operators.frames.BROADCAST_ROWS", broadcast_rows)
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        jobs.token_alignment(spark, str(tmp_path)), reference_report(rows)
    )


def test_alignment_and_vocabulary_jobs_match_reference_on_stored_documents(
    spark, small_tables
):
    rows = load(spark, small_tables, "documents").select("doc_id", "text").collect()
    assert_rows_equal(jobs.token_alignment(spark, small_tables), reference_report(rows))
    mapping_rows = jobs.vocabulary_map(spark, small_tables).collect()
    link_counts = Counter(
        link for _, text in rows for link in reference_alignment(text)[1]
    )
    assert {(row.a_id, row.b_id): row["count"] for row in mapping_rows} == link_counts
    assert sum(row.share for row in mapping_rows) == pytest.approx(
        len({row.b_id for row in mapping_rows if row.is_best})
    )


def test_values_are_projected_per_group_in_both_directions(spark, rows):
    aligned_df = align_tokens(
        make_documents_df(spark, rows), *map(tokenizer_file, TOKENIZER_FILES)
    )
    projected_df = project_token_values(
        aligned_df.selectExpr("*", "CAST(NULL AS array<double>) AS absent"),
        "absent",
        "absent",
    )
    for source, agg in [("a", "sum"), ("a", "first"), ("b", "mean"), ("b", "max")]:
        projected_df = project_token_values(
            projected_df, f"{source}_ids", agg, source, agg
        )
    for text, null_values, *actual in projected_df.select(
        "text", "absent", "sum", "first", "mean", "max"
    ).collect():
        groups = reference_alignment(text)[0]
        expected_b = [
            [sum(a) / len(b) for a, b in groups for _ in b],
            [a[0] for a, b in groups for _ in b],
        ]
        expected_a = [
            [sum(b) / len(b) for a, b in groups for _ in a],
            [max(b) for a, b in groups for _ in a],
        ]
        assert null_values is None and actual == expected_b + expected_a


def test_projecting_values_from_wrong_side_raises(spark):
    aligned_df = spark.sql(
        "SELECT array(7, 8) AS a_ids, array(5) AS b_ids, array(2) AS a_ends, array(1) AS b_ends"
    )
    with pytest.raises(Exception, match="a value for each token of side a"):
        project_token_values(aligned_df, "b_ids", "carried").collect()


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        align_tokens(
            make_documents_df(spark, []),
            tokenizer_file("word_bpe_49k.json"),
            tokenizer_file(TOKENIZER_FILES[1]),
        )


def reference_windows(
    doc_id: int | None, text: str | None, limits: tuple[int, int]
) -> list[tuple]:
    def within_limits(groups: list) -> bool:
        return all(
            sum(len(group[side]) for group in groups) <= limit
            for side, limit in enumerate(limits)
        )

    windows, rows, start = [], [], 0
    for group in reference_alignment(text)[0]:
        if windows and within_limits([*windows[-1], group]):
            windows[-1].append(group)
        else:
            windows.append([group])
    for window_idx, groups in enumerate(windows):
        a, b = zip(*groups)
        group_texts = ["".join(map(libraries()[0].id_to_token, ids)) for ids in a]
        ends = [list(accumulate(map(len, parts))) for parts in (group_texts, a, b)]
        rows.append(
            (
                doc_id,
                window_idx,
                start,
                within_limits(groups),
                sum(a, []),
                sum(b, []),
                *ends,
            )
        )
        start += ends[0][-1]
    return rows


def test_windows_are_filled_greedily_by_group_and_preserve_all_tokens(
    spark, rows, tmp_path
):
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [window for row in rows for window in reference_windows(*row, (40, 45))]
    assert_rows_equal(jobs.paired_windows(spark, str(tmp_path), 40, 45), expected)


def test_windows_keep_oversized_groups_intact_and_support_value_projection(spark):
    columns = "doc_id, a_ids, b_ids, group_ends, a_ends, b_ends, firsts"
    row_sql = "1, array(1, 2, 3, 4, 5), array(6, 7, 8), array(3, 9, 10), array(1, 4, 5), array(1, 2, 3), 'own'"
    aligned_df = spark.sql(
        f"SELECT * FROM VALUES ({row_sql}), (2{', NULL' * 6}) AS aligned({columns})"
    )
    projected_df = project_token_values(
        split_into_windows(aligned_df, 2, 2), "a_ids", "sums"
    ).select("start", "fits", "b_ids", "sums")
    assert_rows_equal(
        projected_df,
        [(0, True, [6], [1.0]), (3, False, [7], [9.0]), (9, True, [8], [5.0])],
    )
    assert split_into_windows(aligned_df.limit(0), 2, 2).collect() == []

import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from casesift.llm.backtracking import BacktrackingSplitter
from casesift.llm.chunks import ChunkEncoder
from casesift.llm.sentence_pieces import decode, encode, load_piece_model, round_trip
from casesift.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    prose,
    tokenizer_file,
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model(tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file("piece_bpe_32k.model")
    )


def merged(text: str, scores: dict[str, int]) -> list[str]:
    symbols = list(text)
    while merge_positions := [
        i for i in range(len(symbols) - 1) if symbols[i] + symbols[i + 1] in scores
    ]:
        i = max(merge_positions, key=lambda i: scores[symbols[i] + symbols[i + 1]])
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 3), min_size=1
    ),
    st.text("abc", min_size=1),
)
def test_backtracking_matches_bpe_merges_for_any_vocabulary(scores, text):
    assert BacktrackingSplitter(scores).split(text) == merged(text, scores)


def test_backtracks_when_longest_match_has_no_valid_continuation():
    assert BacktrackingSplitter({"ab": 1, "abc": 0, "cd": 2}).split("abcd") == [
        "ab",
        "cd",
    ]


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr("casesift.llm.chunks.MEMO_BYTES", 300)
    encoder = ChunkEncoder(
        lambda chunks: pa.array(
            [list(chunk.encode()) for chunk in chunks], pa.list_(pa.int32())
        )
    )
    for seed in range(5):
        texts = ["", prose(random.Random(seed), 40), " \n é\u00a0 x"]
        assert encoder(pa.array(["skipped", *texts])[1:]).to_pylist() == [
            list(text.encode()) for text in texts
        ]


def test_round_trip_matches_sentencepiece(spark, model, library):
    rng, pieces = random.Random(0), list(model.ids)
    edge_case_parts = [
        *" \n\r\t▁\u00a0\x00\ufffd😀\U000e0001",
        "  ",
        "<s>",
        "</s>",
        "<0x41>",
        "<unk>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" " * n + "x" + " " * n for n in range(50)),
        prose(rng, 20_000),
        "中文字符" * 5_000,
    ]
    texts += [
        "".join(
            rng.choice(rng.choice([pieces, pieces, edge_case_parts])) for _ in range(30)
        )
        for _ in range(1500)
    ]
    rows = collect_by_doc_id(
        round_trip(make_documents_df(spark, enumerate(texts)), model)
    )
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        assert (rows[doc_id].ids, rows[doc_id].decoded) == (ids, library.decode(ids))


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(1)
    candidate_ids = [
        0,
        1,
        2,
        35,
        259,
        28705,
        264,
        *(model.byte_ids[byte] for byte in "é😀".encode()),
    ]
    id_lists = [rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(1500)]
    encoded = create_local_df(
        spark, enumerate([*id_lists, None, [None, 264]]), "doc_id long, ids array<int>"
    )
    rows = collect_by_doc_id(decode(encoded, model))
    assert [rows[doc_id].decoded for doc_id in sorted(rows)] == [
        *map(library.decode, id_lists),
        "",
        "a",
    ]


def test_eos_is_optional_and_out_of_vocabulary_ids_raise(spark, model):
    assert encode(
        make_documents_df(spark, [(1, "a")]), model, add_end=False
    ).first().ids == [264]
    with pytest.raises(Exception, match="outside the model's vocabulary"):
        decode(create_local_df(spark, [([32_000],)], "ids array<int>"), model).collect()

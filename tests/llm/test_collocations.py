"""Test the FM-index, phrase counts and collocation ranking against brute-force n-gram counts."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from casesift.llm import phrase_counts
from casesift.llm.collocations import mine_collocations, score_phrases
from casesift.llm.fm_index import BidirectionalIndex, Extensions, burrows_wheeler
from casesift.llm.phrase_counts import PhraseCounts, count_phrases
from casesift.llm.phrase_neighbours import count_neighbours, summarise_neighbours
from casesift.operators.frames import create_local_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS


def reference_counts(rows: list[tuple], max_words: int = 5) -> Counter:
    counts = Counter()
    for language, text in rows:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", segment)
            for length in range(1, max_words + 1):
                phrases = zip(*(words[offset:] for offset in range(length)))
                counts.update(
                    ("und" if language is None else language, phrase)
                    for phrase in phrases
                )
    return counts


def reference_collocations(
    rows: list[tuple], min_count: int, absorbed_percent: int
) -> list[tuple]:
    counts, ranked = reference_counts(rows), []
    for language in {language for language, _ in counts}:
        freq = {
            phrase: count
            for (phrase_language, phrase), count in counts.items()
            if phrase_language == language
        }
        n_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates, collocations = [
            phrase for phrase in freq if len(phrase) > 1 and freq[phrase] >= min_count
        ], []
        for phrase in candidates:
            phrase_count, text = freq[phrase], " ".join(phrase)
            superphrases = [
                other
                for other in candidates
                if other != phrase and f" {text} " in f" {' '.join(other)} "
            ]
            if not any(
                100 * freq[other] >= absorbed_percent * phrase_count
                for other in superphrases
            ):
                splits = [
                    (k, freq[phrase[:k]], freq[phrase[k:]])
                    for k in range(1, len(phrase))
                ]
                score, split_index, head, tail = min(
                    (1000 * phrase_count * n_words // (head * tail), k, head, tail)
                    for k, head, tail in splits
                )
                extension_counts = sum(
                    other[1:] == phrase for other in superphrases
                ), sum(other[:-1] == phrase for other in superphrases)
                collocations.append(
                    (
                        text,
                        phrase_count,
                        head,
                        tail,
                        n_words,
                        score,
                        split_index,
                        *extension_counts,
                    )
                )
        collocations.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        ranked += [
            (language, rank, *row) for rank, row in enumerate(collocations, start=1)
        ]
    return ranked


def make_corpus_df(spark, rows: list[tuple], partitions: int = 5):
    return create_local_df(spark, rows, "lang string, text string").repartition(
        partitions
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    words = [
        *"a a a b b C c É é ～ 😀 x y".split(" "),
        "New York City",
        "as a matter of plain fact",
    ]
    separators = [" "] * 20 + [
        "  ",
        "\t",
        ". ",
        ",",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\x0b",
        "\x0c",
        "\r",
    ]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(40))
        for _ in range(60)
    ]
    random_rows = [
        (rng.choice(["en", "en", "de", "und", "", None]), text) for text in texts
    ]
    return [
        *random_rows,
        *[random_rows[0]] * 4,
        *(("odd", text) for text in EDGE_CASE_TEXTS * 5),
        ("one", "ha " * 50_000),
        ("no", None),
    ]


@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 6))
def test_left_and_right_extensions_enumerate_all_phrases_with_counts(
    symbols, max_words
):
    text = np.array([0, *symbols], np.int32)
    index = BidirectionalIndex(
        burrows_wheeler(text, max_words), burrows_wheeler(text[::-1], max_words)
    )

    def decode_phrases(extensions: Extensions, length: int) -> list[tuple]:
        return sorted(
            zip(
                zip(*index.spell(extensions.intervals.start, length)),
                zip(*extensions.intervals),
            )
        )

    results = [index.words()]
    for length in range(1, max_words + 1):
        ngram_counts = Counter(
            phrase
            for phrase in zip(*(symbols[offset:] for offset in range(length)))
            if 0 not in phrase
        )
        assert [
            (phrase, count)
            for phrase, (*_, count) in decode_phrases(results[0], length)
        ] == sorted(ngram_counts.items())
        assert all(
            decode_phrases(other, length) == decode_phrases(results[0], length)
            for other in results
        )
        intervals = results[length % len(results)].intervals
        results = [
            extend(intervals)
            for extend in (index.extend_left, index.extend_right, index.overlaps)
        ]


def test_overlaps_only_combine_given_phrases():
    text = np.array([0, 1, 2, 3, 1, 1, 0, 3, 2, 1], np.int32)
    index = BidirectionalIndex(burrows_wheeler(text, 2), burrows_wheeler(text[::-1], 2))
    words = index.words()
    bigrams = index.overlaps(words.where(words.symbol != 3).intervals)
    assert sorted(zip(*index.spell(bigrams.intervals.start, 2))) == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]


@pytest.mark.parametrize(("percent", "broadcast_rows"), [(100, 500_000), (60, 3)])
def test_collocations_match_reference(
    spark, rows, monkeypatch, tiny_slices, percent, broadcast_rows
):
    monkeypatch.setattr("casesift.operators.frames.BROADCAST_ROWS", broadcast_rows)
    expected = reference_collocations(rows, 4, percent)
    assert {len(row[2].split(" ")) for row in expected} == {2, 3, 4, 5}
    assert_rows_equal(
        mine_collocations(
            make_corpus_df(spark, rows), min_count=4, absorbed_percent=percent
        ),
        expected,
    )


def test_finds_phrase_occurring_at_most_once_per_shard(spark):
    sparse_rows = [("en", f"w{i} rare pair v{i}") for i in range(12)]
    counts = count_phrases(
        make_corpus_df(spark, sparse_rows, partitions=12), min_count=12, max_words=4
    )
    assert_rows_equal(
        counts.phrases,
        [("en", "rare", 1, 12), ("en", "pair", 1, 12), ("en", "rare pair", 2, 12)],
    )
    assert_rows_equal(counts.totals, [("en", 48)])


def test_saturated_key_filter_does_not_change_counts(spark, rows, monkeypatch):
    monkeypatch.setattr("casesift.llm.key_filter.MAX_CELLS", 1)
    counts = reference_counts(rows, max_words=3).items()
    expected = [
        (language, " ".join(words), len(words), n)
        for (language, words), n in counts
        if n >= 9
    ]
    assert_rows_equal(
        count_phrases(make_corpus_df(spark, rows), min_count=9, max_words=3).phrases,
        expected,
    )


def test_rare_unigrams_and_bigrams_are_not_decoded(spark, monkeypatch):
    decoded_counts = []
    map_batches = phrase_counts.map_batches

    def spy_map_batches(df, function, schema):
        result = map_batches(df, function, schema)
        if "phrase" in result.columns:
            decoded_counts.append(result.count())
        return result

    monkeypatch.setattr(phrase_counts, "map_batches", spy_map_batches)
    monkeypatch.setattr(phrase_counts, "_LARGEST_SMALLINT", 127)
    texts = [("en", f"u{i} v{i} w{i}") for i in range(4_000)] + [
        ("en", "new york")
    ] * 100
    counts = count_phrases(make_corpus_df(spark, texts), min_count=100, max_words=2)
    assert_rows_equal(
        counts.phrases,
        [("en", "new", 1, 100), ("en", "york", 1, 100), ("en", "new york", 2, 100)],
    )
    assert 3 <= sum(decoded_counts) < 1_000


@pytest.mark.parametrize(
    ("setting", "max_words"),
    [("BUCKETS_PER_FREQUENT_COUNT", 4), ("MAX_BUCKETS", 4), (None, 1), (None, 2)],
)
def test_bucketing_preserves_counts_with_null_and_duplicate_rows(
    spark, rows, monkeypatch, setting, max_words
):
    if setting:
        monkeypatch.setattr(phrase_counts, setting, 0)
    counts = reference_counts(rows, max_words).items()
    expected = [
        (language, " ".join(words), len(words), n)
        for (language, words), n in counts
        if n >= 5
    ]
    assert_rows_equal(
        count_phrases(
            make_corpus_df(spark, rows), min_count=5, max_words=max_words
        ).phrases,
        expected,
    )


@pytest.mark.parametrize(
    "texts", [[], [(None, None), ("en", ". ,")]], ids=["no rows", "no words"]
)
def test_corpus_without_words_has_no_phrases(spark, texts):
    assert (
        count_phrases(
            make_corpus_df(spark, texts), min_count=1, max_words=5
        ).phrases.collect()
        == []
    )


def test_scores_are_exact_beyond_64_bits(spark):
    n_words = 10**15 + 1
    phrase_count = 10**13 + 7
    head_count = 3 * 10**13 + 22
    tail_count = 10**14 + 1
    phrases = [
        ("en", "x", 1, head_count),
        ("en", "y", 1, tail_count),
        ("en", "x y", 2, phrase_count),
    ]
    counts = PhraseCounts(
        create_local_df(
            spark, phrases, "lang string, phrase string, length int, count long"
        ),
        create_local_df(spark, [("en", n_words)], "lang string, n_words long"),
    )
    assert score_phrases(counts).first().score == 1000 * phrase_count * n_words // (
        head_count * tail_count
    )


@pytest.mark.parametrize("cells", [1 << 22, 1], ids=["roomy filter", "full filter"])
def test_neighbour_counts_match_reference(spark, rows, monkeypatch, cells):
    monkeypatch.setattr("casesift.llm.key_filter.MAX_CELLS", cells)
    counts = reference_counts(rows, max_words=4)
    targets = {
        *sorted(key for key in counts if len(key[1]) in (1, 3))[::3],
        ("one", ("ha",) * 3),
        ("und", ("a",)),
    }
    expected = [
        (language, " ".join(phrase), side, word, n)
        for (language, words), n in counts.items()
        for side, phrase, word in (
            ("left", words[1:], words[0]),
            ("right", words[:-1], words[-1]),
        )
        if (language, phrase) in targets
    ]
    edge_cases = [
        (None, "a"),
        *(
            ("en", text)
            for text in (
                None,
                "",
                " a",
                "a  b",
                "a\tb",
                "a\x0b",
                "A",
                ".",
                "never seen",
            )
        ),
    ]
    queries = [
        (language, " ".join(words)) for language, words in targets
    ] * 2 + edge_cases
    phrases = create_local_df(spark, queries, "lang string, phrase string").selectExpr(
        "*", "0 AS length", "0 AS count"
    )
    assert_rows_equal(count_neighbours(make_corpus_df(spark, rows), phrases), expected)


def test_phrase_fragment_has_zero_left_neighbour_entropy(spark):
    texts = [
        "in New York City today",
        "to New York City now",
        "New York City now. New York City again",
    ]
    docs = make_corpus_df(spark, [("en", text) for text in texts], partitions=2)
    phrases = create_local_df(
        spark, [("en", "york city")], "lang string, phrase string"
    )
    expected = [
        ("en", "york city", "left", 1, 4, 0.0, "new", 4),
        ("en", "york city", "right", 3, 4, 1.5, "now", 2),
    ]
    assert_rows_equal(summarise_neighbours(count_neighbours(docs, phrases)), expected)
    assert count_neighbours(docs, phrases.limit(0)).collect() == []
    assert count_neighbours(docs.limit(0), phrases).collect() == []

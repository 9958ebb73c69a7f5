import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import xxhash

from casesift.llm.quality_ranker import (
    L2_PENALTY,
    fit_on_labels,
    fit_on_pairs,
    fit_weights,
    fit_and_score_quality,
    rank_quality,
)
from casesift.llm.text_features import FEATURE_NAMES, measure
from casesift.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    junk,
    prose,
    split_words,
)

_RNG = random.Random(0)
TEXTS = [(prose if i % 4 else junk)(_RNG, _RNG.randint(20, 200)) for i in range(400)]


def test_features_match_hand_computed_values():
    features = measure(
        pa.array(["go go GO! go\n$", *filter(None, EDGE_CASE_TEXTS), ""])
    )
    features_by_name = dict(zip(FEATURE_NAMES, features[0], strict=True))
    ratios = [
        features_by_name[name]
        for name in (
            "plain",
            "shouted",
            "same_as_last_word",
            "distinct_words",
            "top_word",
        )
    ]
    assert ratios == pytest.approx([3 / 5, 1 / 5, 1 / 5, 3 / 5, 2 / 5])
    assert features.min() >= 0 and features.max() <= 1


def test_weights_minimize_pairwise_loss_and_threshold_matches_quantile(spark):
    rng = random.Random(1)
    docs = make_documents_df(spark, enumerate(TEXTS))
    pairs = [
        sorted(rng.sample(range(400), 2), key=lambda doc_id: -len(TEXTS[doc_id]))
        for _ in range(500)
    ]
    ranker = fit_on_pairs(
        docs,
        create_local_df(
            spark, [*pairs, (None, 1), (1, 999)], "winner long, loser long"
        ),
        0.4,
    )

    features = measure(pa.array(TEXTS))
    weights = np.array(ranker.weights)
    diffs = np.array([features[winner] - features[loser] for winner, loser in pairs])
    gradient = (
        -(1 / (1 + np.exp(diffs @ weights))) @ diffs / len(diffs) + L2_PENALTY * weights
    )
    assert np.abs(gradient).max() < 1e-6
    assert 155 <= rank_quality(docs, ranker).where("predicted = 0").count() <= 160


def test_ranker_fit_on_noisy_labels_classifies_held_out_documents(spark):
    label_rows = [
        (doc_id, int(doc_id % 4 > 0) ^ (doc_id % 41 == 0)) for doc_id in range(200)
    ]
    label_rows += [*label_rows[:9], (None, 1), (201, None), (202, 7), (999, 0)]
    labels = create_local_df(spark, label_rows, "doc_id long, quality int")
    docs = make_documents_df(spark, enumerate(TEXTS))
    ranker = fit_on_labels(docs, labels)
    rows = collect_by_doc_id(rank_quality(docs, ranker, passing_score=0.3))
    assert [rows[doc_id].predicted for doc_id in range(200, 400)] == [
        doc_id % 4 > 0 for doc_id in range(200, 400)
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows.values()
    )
    assert ranker.rejected_share == pytest.approx(0.25, abs=0.01)
    assert fit_on_labels(docs.repartition(5), labels) == ranker


@pytest.mark.parametrize("marks", [[], [(0, 0), (4, 0)], [(1, 1)]])
def test_all_documents_pass_when_a_label_class_is_missing(spark, marks):
    docs = make_documents_df(spark, enumerate(TEXTS[:8]))
    ranker = fit_on_labels(
        docs, create_local_df(spark, marks, "doc_id long, quality int")
    )
    assert rank_quality(docs, ranker).where("predicted = 1").count() == 8


def test_fit_converges_when_most_pairs_are_duplicates(spark):
    diffs = np.repeat(
        [[1, 0.66], [0, -0.18], [-0.04, 0.12], [0.57, -0.43]], [1, 100, 10, 10], axis=0
    )
    diffs = np.pad(diffs, ((0, 0), (0, len(FEATURE_NAMES) - 2)))
    weights = np.array(
        fit_weights(
            create_local_df(spark, zip(diffs.tolist()), "difference array<double>")
        )
    )
    gradient = (
        -(1 / (1 + np.exp(diffs @ weights))) @ diffs / len(diffs) + L2_PENALTY * weights
    )
    assert np.abs(gradient).max() < 1e-6


def test_fit_raises_when_it_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr("casesift.llm.quality_ranker._MAX_SCANS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_weights(
            create_local_df(
                spark, [([1.0] * len(FEATURE_NAMES),)], "difference array<double>"
            )
        )


def reference_features(text: str) -> list[float]:
    words, word_flags = split_words(text), []
    for word in words:
        stem = word[:-1] if word[-1] in ".,;:" else word
        shape_flags = (
            stem.isalpha() and stem[1:] == stem[1:].lower(),
            word.isalpha() and len(word) <= 3,
        )
        case_flags = (
            word[0].isupper(),
            len(word) > 1 and word[0].isupper() and word[1].isupper(),
        )
        content_flags = not any(map(str.isalpha, word)), any(map(str.isdigit, word))
        symbol_flags = any(symbol in word for symbol in "$#*%&@/_"), bool(
            regex.search(r"\W\W", word)
        )
        word_flags.append(
            [
                *shape_flags,
                *case_flags,
                *content_flags,
                *symbol_flags,
                word[-1] in ",;:",
                word[-1] in ".!?",
            ]
        )
    repeat_counts = [sum(a == b for a, b in zip(words, words[lag:])) for lag in (1, 2)]
    word_stats = (
        len(set(words)),
        max(Counter(words).values()) - 1,
        sum(min(len(word), 20) / 20 for word in words),
    )
    counts = [
        *np.sum(word_flags, axis=0),
        *repeat_counts,
        text.count("\n"),
        *word_stats,
    ]
    return [*(count / len(words) for count in counts), np.log1p(len(words)) / 12, 0]


def test_pairs_weights_and_threshold_match_single_node_reference(spark):
    features = np.array([reference_features(text) for text in TEXTS])
    assert measure(pa.array(TEXTS)) == pytest.approx(features)
    is_positive = np.array(
        [(doc_id % 4 > 0) ^ (doc_id % 41 == 0) for doc_id in range(200)]
    )
    positives = features[:200][is_positive]
    negatives = features[:200][~is_positive]
    diffs = []
    for anchors, candidates, sign in (
        (positives, negatives, 1),
        (negatives, positives, -1),
    ):
        for anchor_idx, sample_idx in np.ndindex(len(anchors), 4):
            hash_value = xxhash.xxh64_intdigest(
                np.int32(sample_idx).tobytes(),
                xxhash.xxh64_intdigest(np.int64(anchor_idx + 1), 42),
            )
            diffs.append(
                sign
                * (
                    anchors[anchor_idx]
                    - candidates[
                        (hash_value - (hash_value >> 63 << 64)) % len(candidates)
                    ]
                )
            )
    diffs = np.array(diffs)
    weights = np.zeros(len(FEATURE_NAMES))
    for _ in range(100_000):
        weights += 4 * (
            (1 / (1 + np.exp(diffs @ weights))) @ diffs / len(diffs)
            - L2_PENALTY * weights
        )

    labels = create_local_df(
        spark, enumerate(is_positive.astype(int)), "doc_id long, quality int"
    )
    actual = (
        fit_and_score_quality(make_documents_df(spark, enumerate(TEXTS)), labels)
        .orderBy("doc_id")
        .toPandas()
    )
    logits = features @ weights
    assert np.ptp(np.log(actual.score / (1 - actual.score)) - logits) < 1e-4
    assert sum(actual.predicted[:200] != is_positive) == min(
        sum((logits[:200] >= threshold) != is_positive) for threshold in logits
    )

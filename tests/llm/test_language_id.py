import math
import random
from collections import Counter

import pytest
import regex

from casesift.llm.language_counts import fit_language_model
from casesift.llm.language_id import identify_languages
from casesift.operators.frames import create_local_df
from tests.llm.corpora import SYLLABLES, collect_by_doc_id, make_documents_df, prose


def fit(spark, rows, **kwargs):
    return fit_language_model(
        create_local_df(spark, rows, "lang string, text string").repartition(3),
        **kwargs,
    )


def collect_predictions(spark, model, texts) -> list[tuple]:
    rows = collect_by_doc_id(
        identify_languages(make_documents_df(spark, enumerate(texts)), model)
    )
    return [
        (rows[doc_id].lang_pred, rows[doc_id].score) for doc_id in range(len(texts))
    ]


def reference_posteriors(
    training: dict[str, str], text: str, max_ngram: int
) -> dict[str, float]:
    def tokenize(text: str) -> list[str]:
        return regex.findall(r"[\pL\pM]+", text.lower())

    def extract_features(word: str, n: int) -> list[str]:
        padded = f" {word} " if n > 1 else word
        return [padded[i : i + n] for i in range(len(padded) - n + 1)] if n else [word]

    frequencies, max_totals = {}, Counter()
    for language, sample in training.items():
        for n in range(max_ngram + 1):
            counts = Counter(
                feature
                for word in tokenize(sample)
                for feature in extract_features(word, n)
            )
            frequencies[language, n] = {
                feature: count / counts.total() for feature, count in counts.items()
            }
            max_totals[n] = max(max_totals[n], counts.total())

    log_scores = dict.fromkeys(training, 0.0)
    for word in tokenize(text):
        for n in (0, *range(max_ngram, 0, -1)):
            if known_features := [
                item
                for item in extract_features(word, n)
                if any(item in frequencies[lang, n] for lang in training)
            ]:
                for language in training:
                    log_probs = [
                        math.log(
                            frequencies[language, n].get(feature, 0.1 / max_totals[n])
                        )
                        for feature in known_features
                    ]
                    log_scores[language] += sum(log_probs) / len(log_probs)
                break
    return {
        language: math.exp(log_score) / sum(map(math.exp, log_scores.values()))
        for language, log_score in log_scores.items()
    }


@pytest.mark.parametrize("broadcast_gains", [1_000_000, 20])
def test_scores_match_reference_backoff_model(spark, monkeypatch, broadcast_gains):
    monkeypatch.setattr("casesift.llm.language_id.BROADCAST_GAINS", broadcast_gains)
    rng = random.Random(0)
    training = {language: prose(rng, 300, language) for language in SYLLABLES}
    texts = [
        prose(rng, rng.randint(1, 3), language) for language in list(SYLLABLES) * 5
    ] + ["THE-der", "xqüq 7"]
    texts += [
        " ".join(rng.choice(sample.split()) for sample in training.values())
        + " 中 ob ob"
        for _ in range(9)
    ]
    predictions = collect_predictions(
        spark, fit(spark, training.items(), max_ngram=4), texts
    )
    for text, (language, score) in zip(texts, predictions):
        expected = reference_posteriors(training, text, 4)
        assert (
            score
            == pytest.approx(expected[language], rel=1e-7)
            == pytest.approx(max(expected.values()), rel=1e-7)
        )


def test_unseen_words_are_classified_by_character_ngrams(spark):
    rng = random.Random(1)
    model = fit(
        spark,
        [(language, prose(rng, 200, language)) for language in list(SYLLABLES) * 5],
    )
    labels = list(SYLLABLES) * 50
    predictions = collect_predictions(
        spark,
        model,
        ["".join(rng.choices(SYLLABLES[language], k=6)) for language in labels],
    )
    assert (
        sum(
            language == expected for (language, _), expected in zip(predictions, labels)
        )
        >= 147
    )


def test_texts_without_letters_are_undetermined_and_ties_prefer_language_with_more_data(
    spark,
):
    unusable_rows = [(None, "中 中 中"), ("none", None), ("aa", "?")]
    model = fit(
        spark, [("aa", "one"), ("zz", "two two"), ("zz", "y" * 10**5), *unusable_rows]
    )
    assert model.languages == ["zz", "aa"]
    texts = [None, "", "12 ?! \u0301", "中", "two " * 5 + "one " * 100_000]
    assert collect_predictions(spark, model, texts) == [
        ("und", 0),
        ("und", 0),
        ("und", 0),
        ("zz", 0.5),
        ("aa", 1),
    ]
    assert collect_predictions(spark, fit(spark, []), ["word"]) == [("und", 0)]


def test_model_with_200_languages_retains_rare_words(spark, monkeypatch):
    monkeypatch.setattr("casesift.llm.language_id.BROADCAST_GAINS", 300)
    rng = random.Random(2)
    vocabularies = {
        f"l{i}": ["".join(rng.choices("abcdefgh", k=9)) for _ in range(20)]
        for i in range(200)
    }
    model = fit(
        spark,
        [
            (language, " ".join(words + words[:1] * 500))
            for language, words in vocabularies.items()
        ],
    )
    predictions = collect_predictions(
        spark, model, [None, "12", *(words[-1] for words in vocabularies.values())]
    )
    assert [language for language, _ in predictions] == [
        "und",
        "und",
        *vocabularies,
    ] and all(0 <= score <= 1 for _, score in predictions)

import math
import random
from collections import Counter

import pytest

from casesift.llm.language_model import score_documents
from casesift.llm.ngram_counts import (
    NgramSpec,
    repartition_by_shard,
    explode_ngrams,
    salt_shards,
    choose_shard_count,
    materialize_blocks,
)
from casesift.sources.scratch import Workspace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    lower_words_of,
)


def reference_score(text: str | None, corpus: list, order: int) -> float:
    counts = Counter()
    for words in map(lower_words_of, corpus):
        counts.update(
            tuple(words[i : i + n])
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
        counts[()] += len(words)

    def backoff_score(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * backoff_score(ngram[1:])
        )

    words = lower_words_of(text)
    return sum(
        math.log10(backoff_score(tuple(words[max(end - order, 0) : end])))
        for end in range(1, len(words) + 1)
    )


def make_random_texts(seed: int, n_texts: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(rng.choices("aaaabbAcdefgéÉ", k=rng.randrange(25)))
        for _ in range(n_texts)
    ]


def test_score_matches_hand_computed_value(spark):
    corpus = make_documents_df(spark, enumerate(["a b c", "a b d", "b c"]))
    row = score_documents(make_documents_df(spark, [(7, "A b c d z")]), corpus).first()
    expected = 2 / 8 * 2 / 2 * 1 / 2 * (0.4**2 / 8) * (0.4**3 / 8)
    assert (row.doc_id, row.n_words, row.matches) == (7, 5, [1, 2, 1, 1])
    assert (row.log10_score, row.perplexity) == pytest.approx(
        (math.log10(expected), expected ** (-1 / 5))
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_leave_one_out_scores_match_reference(spark, order, monkeypatch):
    monkeypatch.setattr("casesift.llm.batches.SLICE_BYTES", 200)
    texts = [*make_random_texts(0, 40), *["a copy of a copy"] * 20, *EDGE_CASE_TEXTS]
    rows = collect_by_doc_id(
        score_documents(make_documents_df(spark, enumerate(texts)), order=order)
    )
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].log10_score == pytest.approx(
            reference_score(text, texts[:doc_id] + texts[doc_id + 1 :], order)
        )
        assert (rows[doc_id].perplexity is None) == (not lower_words_of(text))


@pytest.mark.parametrize("corpus", [make_random_texts(1, 30), []])
def test_scores_against_separate_corpus_match_reference(spark, corpus):
    texts = [*make_random_texts(2, 20), None, "b c " * 30_000]
    rows = collect_by_doc_id(
        score_documents(
            make_documents_df(spark, enumerate(texts)),
            make_documents_df(spark, enumerate(corpus)),
        )
    )
    actual = [rows[doc_id].log10_score for doc_id in range(len(texts))]
    assert actual == pytest.approx([reference_score(text, corpus, 3) for text in texts])


def test_scores_are_unchanged_when_shards_share_partitions(spark, monkeypatch):
    monkeypatch.setattr("casesift.llm.ngram_counts.SHARD_NGRAMS", 5)
    monkeypatch.setattr("casesift.llm.ngram_counts.MAX_PARTITIONS", 3)
    texts = make_random_texts(3, 30)
    docs = make_documents_df(spark, enumerate(texts))
    with Workspace() as workspace:
        blocks = materialize_blocks(docs, docs.doc_id, docs.text, workspace)
        assert choose_shard_count(blocks) > 50
        exploded = explode_ngrams(blocks, NgramSpec(2), choose_shard_count(blocks))
        assert (
            repartition_by_shard(
                exploded, choose_shard_count(blocks)
            ).rdd.getNumPartitions()
            == 3
        )
    rows = collect_by_doc_id(score_documents(docs))
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].log10_score == pytest.approx(
            reference_score(text, texts[:doc_id] + texts[doc_id + 1 :], 3)
        )


@pytest.mark.parametrize("n_texts", [100, 1_000])
def test_salting_bounds_group_size_for_hot_key(spark, monkeypatch, n_texts):
    monkeypatch.setattr("casesift.llm.batches.SLICE_BYTES", 5)
    monkeypatch.setattr("casesift.llm.ngram_counts.GROUP_ROWS", 25)
    docs = make_documents_df(
        spark, [(doc_id, f"the w{doc_id}") for doc_id in range(n_texts)]
    )
    with Workspace() as workspace:
        blocks = materialize_blocks(docs, docs.doc_id, docs.text, workspace)
        groups = (
            salt_shards(explode_ngrams(blocks, NgramSpec(1), n_texts))[0]
            .groupBy("shard", "salt")
            .count()
            .collect()
        )
    assert blocks.n_blocks == n_texts and max(size for *_, size in groups) < 50


@pytest.mark.parametrize("corpus", [None, make_random_texts(5, 30)])
def test_scores_are_unchanged_when_shards_are_salted(spark, monkeypatch, corpus):
    monkeypatch.setattr("casesift.llm.batches.SLICE_BYTES", 50)
    monkeypatch.setattr("casesift.llm.ngram_counts.GROUP_ROWS", 3)
    texts = make_random_texts(4, 30)
    rows = collect_by_doc_id(
        score_documents(
            make_documents_df(spark, enumerate(texts)),
            corpus and make_documents_df(spark, enumerate(corpus)),
            2,
        )
    )
    for doc_id, text in enumerate(texts):
        training_texts = corpus or texts[:doc_id] + texts[doc_id + 1 :]
        assert rows[doc_id].log10_score == pytest.approx(
            reference_score(text, training_texts, 2)
        )

import random
from fractions import Fraction
from itertools import combinations

import pytest

from casesift.llm.components import connected_components
from casesift.llm.jaccard_join import (
    PrefixIndex,
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
from casesift.operators.frames import create_local_df
from casesift.sources.scratch import Workspace
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, lower_words_of, prose


def get_shingles(text: str | None, n: int) -> frozenset:
    words = lower_words_of(text)
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words
    )


def reference_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold: str
) -> list[tuple]:
    pairs = combinations(
        sorted(doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2
    )
    scored = (
        (
            a,
            b,
            Fraction(
                len(shingle_sets[a] & shingle_sets[b]),
                len(shingle_sets[a] | shingle_sets[b]),
            ),
        )
        for a, b in pairs
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored
        if similarity >= Fraction(threshold)
    ]


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_near_duplicate_corpus(seed: int) -> dict[int, str | None]:
    """Generate chains and clusters of near-duplicates with random IDs, many close to the similarity threshold."""
    rng = random.Random(seed)
    boilerplate = prose(rng, 30)
    texts = [
        f"{prose(rng, rng.choice([0, 2, 8, 40, 90]))} {boilerplate * rng.randrange(2)}"
        for _ in range(25)
    ]
    for _ in range(220):
        words = rng.choice(texts).split()
        start = rng.randint(0, len(words))
        words[start : start + rng.randrange(3)] = rng.choices(
            ["x", "Y", "y", "z"], k=rng.randrange(3)
        )
        texts.append(rng.choice(" \n").join(words))
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a\tB", "É", "é"]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize(("n", "threshold"), [(4, "0.85"), (1, "0.7")])
def test_components_match_all_pairs_reference(spark, monkeypatch, n, threshold):
    monkeypatch.setattr("casesift.llm.jaccard_join.TILE_SIDE", 4)
    corpus = make_near_duplicate_corpus(n)
    shingle_sets = {doc_id: get_shingles(text, n) for doc_id, text in corpus.items()}
    expected = reference_components(
        shingle_sets, reference_similar_pairs(shingle_sets, threshold)
    )
    result = similarity_components(
        make_documents_df(spark, corpus.items()), n, float(threshold)
    )
    assert_rows_equal(
        result,
        [
            (doc_id, len(shingle_sets[doc_id]), expected[doc_id])
            for doc_id in shingle_sets
        ],
    )


@pytest.mark.parametrize(("n", "threshold"), [(5, "0.8"), (2, "0.5")])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark, monkeypatch, n, threshold
):
    monkeypatch.setattr("casesift.llm.jaccard_join.TILE_SIDE", 8)
    corpus = make_near_duplicate_corpus(n)
    shingle_sets = {doc_id: get_shingles(text, n) for doc_id, text in corpus.items()}
    min_id_by_set = {
        shingle_sets[doc_id]: doc_id for doc_id in sorted(shingle_sets, reverse=True)
    }
    members, edges = find_similar_pairs(
        make_documents_df(spark, corpus.items()), n, float(threshold)
    )
    assert_rows_equal(
        edges,
        reference_similar_pairs(
            {doc_id: shingles for shingles, doc_id in min_id_by_set.items()}, threshold
        ),
    )
    duplicates = [
        (doc_id, min_id_by_set[shingles])
        for doc_id, shingles in shingle_sets.items()
        if shingles and min_id_by_set[shingles] != doc_id
    ]
    assert_rows_equal(members.where("doc_id != representative"), duplicates)


def test_threshold_is_inclusive_and_null_ids_never_match(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 3))

    rows = [
        (1, make_text("a", 20)),
        (2, make_text("a", 17)),
        (3, make_text("b", 20)),
        (4, make_text("b", 16)),
    ]
    rows += [
        (None, make_text("a", 20)),
        (2, make_text("c", 9)),
        (5, make_text("c", 9)),
        (3, make_text("b", 20)),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows), 4, 0.85)
    assert_rows_equal(deduplicated_df, [row for row in rows if row[0] not in (2, 5)])


@pytest.mark.parametrize("misleading_anchor", [False, True])
def test_large_near_duplicate_cluster_needs_few_verifications(
    spark, monkeypatch, misleading_anchor
):
    words = prose(random.Random(0), 200).split()
    verified_pairs = []
    original_verify = PrefixIndex.verify
    texts = [
        " ".join([*words[: i % 200], f"edit{i}", *words[i % 200 + 1 :]])
        for i in range(1500)
    ]
    if misleading_anchor:
        # The anchor contains the original text and has no unique shingles, but is too long to match the near-duplicates.
        footer = prose(random.Random(1), 100)
        texts += [" ".join([*words, footer]), *[" ".join([*words[-3:], footer])] * 1600]

    def spy_verify(index, pairs):
        verified_pairs.extend(pairs.collect())
        return original_verify(index, pairs)

    monkeypatch.setattr(PrefixIndex, "verify", spy_verify)
    result = similarity_components(make_documents_df(spark, enumerate(texts)), 4, 0.85)
    assert result.where("component_id = 0").count() == 1500
    assert len(set(verified_pairs)) == len(verified_pairs) < 5 * 1500


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(900, 999)),
        (7, 7),
        (2000, 2000),
    ]
    edges += [tuple(rng.sample(range(300, 600), 2)) for _ in range(200)]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    with Workspace() as workspace:
        result = connected_components(
            create_local_df(spark, edges * 2, "a long, b long"), workspace
        )
        assert_rows_equal(
            result,
            [
                (node, component_id)
                for node, component_id in expected.items()
                if node != component_id
            ],
        )

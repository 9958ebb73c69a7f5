import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from casesift.llm.exact_dedup import drop_exact_duplicates, mark_copies, sha256
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df


def colliding(text):
    return F.length(text) % 3


@pytest.mark.parametrize("digest", [sha256, colliding, F.length])
def test_duplicate_groups_are_unaffected_by_hash_collisions(spark, digest):
    rng = random.Random(0)
    texts = ["hot"] * 300 + ["Hot", "hot ", "é", "e\u0301"] * 3 + EDGE_CASE_TEXTS
    texts += [str(rng.randrange(200)) for _ in range(600)]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)

    docs = make_documents_df(spark, rows, partitions=7)
    expected = [
        (doc_id, max(group), len(group), doc_id == max(group))
        for group in groups.values()
        for doc_id in group
    ]
    assert_rows_equal(mark_copies(docs, digest=digest).drop("digest"), expected)
    assert_rows_equal(
        drop_exact_duplicates(docs, digest=digest),
        [row for row in rows if row[0] == max(groups[row[1] or ""])],
    )


@pytest.mark.parametrize("repeats", [2, 30])
def test_keeps_exactly_one_row_when_ids_tie(spark, repeats):
    docs = make_documents_df(
        spark, [(1, "a"), (None, "a"), (None, "b"), (1, "c")] * repeats, partitions=5
    )
    marked_df = mark_copies(docs).drop("digest")
    assert marked_df.count() == 4 * repeats
    assert_rows_equal(
        marked_df.where("kept").drop("kept"),
        [(1, 1, 2 * repeats), (None, None, repeats), (1, 1, repeats)],
    )
    assert_rows_equal(drop_exact_duplicates(docs), [(1, "a"), (None, "b"), (1, "c")])

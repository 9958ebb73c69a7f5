"""Test every operator and pipeline stage on empty input, nulls, duplicates and conflicting column names."""

import random

import pytest
from pyspark.sql import functions as F

from casesift.llm import jobs
from casesift.llm.collocations import mine_collocations
from casesift.llm.exact_dedup import mark_copies
from casesift.llm.jaccard_join import similarity_components
from casesift.llm.language_counts import fit_language_model
from casesift.llm.language_id import identify_languages
from casesift.llm.language_model import score_documents
from casesift.llm.packing import pack_pieces
from casesift.llm.pii import find_pii, fit_pii
from casesift.llm.quality_ranker import fit_on_labels, rank_quality
from casesift.llm.quality_rules import apply_rules
from casesift.llm.sentence_pieces import load_piece_model, round_trip
from casesift.llm.sharding import assign_shards
from casesift.llm.token_alignment import align_tokens, score_links
from casesift.llm.url_filter import judge_urls, mine_rules
from casesift.sources.scratch import materialize
from corpus_pipeline import STAGES
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose, tokenizer_file

CONFLICTING_COLUMNS = """
    score Predicted kept spans ids decoded n_words host rule verdict mined_rule lang_pred sequence_id offset
    row others digest salt keep_id members block number group features good component_id odd.name
    Shard slot row_number place part id _position _0 Links groups a_ids n n_best count key phrase length rank
""".split()

TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"

COLUMN_ADDING_TRANSFORMS = {
    "find_pii": lambda docs: find_pii(docs, fit_pii(docs)),
    "apply_rules": apply_rules,
    "judge_urls": lambda docs: judge_urls(
        docs, jobs.URL_LIST, mine_rules(docs, "text", "doc_id"), "text"
    ),
    "round_trip": lambda docs: round_trip(
        docs, load_piece_model(tokenizer_file("piece_bpe_32k.model"))
    ),
    "pack": lambda docs: pack_pieces(docs, 100, length_col="doc_id"),
    "identify_languages": lambda docs: identify_languages(
        docs, fit_language_model(docs)
    ),
    "rank_quality": lambda docs: rank_quality(
        docs, fit_on_labels(docs, docs.withColumn("quality", docs.doc_id % 2))
    ),
    "assign_shards": lambda docs: assign_shards(docs, 3).rows,
    "align_tokens": lambda docs: score_links(
        align_tokens(docs, *map(tokenizer_file, TOKENIZERS))
    ),
}
ID_KEYED_TRANSFORMS = {
    "score_documents": score_documents,
    "components": similarity_components,
    "mark_copies": mark_copies,
}


@pytest.fixture(scope="module")
def awkward(spark):
    clean_text = prose(random.Random(0), 80)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, clean_text),
        (None, None),
        (20, clean_text),
        (20, clean_text),
        (20, "other"),
        (21, "broken"),
    ]
    # The last document deliberately contains invalid UTF-8.
    text = F.when(
        F.col("doc_id") == 21, F.unhex(F.lit("61FF2031")).cast("string")
    ).otherwise(F.col("text"))
    base_cols = {
        "text": text,
        "lang": F.when(F.col("doc_id") > 2, "en"),
        "source": F.lit(None).cast("string"),
    }
    extra_cols = {"n_chars": F.lit(None).cast("long")} | {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS
    }
    return materialize(
        make_documents_df(spark, rows).withColumns(base_cols | extra_cols)
    )


@pytest.mark.parametrize("name", COLUMN_ADDING_TRANSFORMS | ID_KEYED_TRANSFORMS)
def test_operator_returns_one_row_per_input_row(awkward, name):
    operator = (COLUMN_ADDING_TRANSFORMS | ID_KEYED_TRANSFORMS)[name]
    result = operator(awkward)
    empty_result = operator(awkward.where("false"))
    rows = result.collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(row.doc_id) for row in awkward.collect()
    )
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert name in ID_KEYED_TRANSFORMS or {
        (row["odd.name"], row["row"], row["number"]) for row in rows
    } == {("extra",) * 3}
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes


def test_collocations_ignore_other_columns(awkward):
    result, empty_result = (
        mine_collocations(docs, min_count=3, max_words=2)
        for docs in (awkward, awkward.where("false"))
    )
    expected = mine_collocations(
        awkward.select("lang", "text"), min_count=3, max_words=2
    )
    assert sorted(result.collect()) == sorted(expected.collect()) != []
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes


@pytest.mark.parametrize(("name", "stage"), STAGES[:-1])
def test_filtering_stage_preserves_all_columns(
    spark, awkward, small_tables, name, stage
):
    result = stage(spark, awkward, small_tables)
    empty_result = stage(spark, awkward.where("false"), small_tables)
    assert (
        result.dtypes == empty_result.dtypes == awkward.dtypes
        and empty_result.collect() == []
    )
    rows = result.collect()
    assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {"extra"}
    if name == "quality_classifier":
        expected = rank_quality(
            awkward, jobs.train_ranker(spark, awkward, small_tables)
        ).where("predicted = 1")
        assert sorted(str(row.doc_id) for row in rows) == sorted(
            str(row.doc_id) for row in expected.collect()
        )
    else:
        assert len(rows) == {"exact_dedup": 9, "near_dedup": 13, "pii": 13}[name]


def test_pii_masking_preserves_columns_and_session_config(spark, awkward, small_tables):
    original_conf = spark.conf.getAll
    assert dict(STAGES)["pii"](
        spark, awkward.select("text"), small_tables
    ).toArrow().column_names == ["text"]
    assert (
        spark.conf.getAll == original_conf
        and "spark.sql.execution.arrow.maxBytesPerBatch" not in original_conf
    )


def test_packing_stage_assigns_every_row_to_a_sequence(spark, awkward, small_tables):
    _, stage = STAGES[-1]
    assert (
        stage(spark, awkward, small_tables)
        .where("piece = 0 AND sequence_id IS NOT NULL")
        .count()
        == 13
    )
    assert stage(spark, awkward.where("false"), small_tables).collect() == []

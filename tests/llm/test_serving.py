"""Tests for model persistence, batch inference jobs and the CLI."""

import numpy as np
import pytest

from casesift.llm import jobs, serving, stored_models
from casesift.llm.cli import main
from casesift.llm.language_counts import fit_language_model
from casesift.llm.pii import fit_pii, mask_pii
from casesift.sources.catalog import load
from casesift.sources.tables import read_table, write_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents_df


@pytest.fixture(scope="module")
def models(spark, small_tables, tmp_path_factory) -> str:
    model_dir = str(tmp_path_factory.mktemp("models"))
    main(["train_models", small_tables, model_dir])
    return model_dir


def test_saved_models_match_freshly_trained_models_without_shuffle(
    spark, small_tables, models
):
    scored_df = serving.judge_documents(
        spark, f"{small_tables}/documents.parquet", models
    )
    docs = load(spark, small_tables, "documents")
    masked_rows = collect_by_doc_id(mask_pii(docs, fit_pii(docs)))
    quality_rows = collect_by_doc_id(jobs.quality_scores(spark, small_tables))
    language_rows = collect_by_doc_id(jobs.languages(spark, small_tables))
    rows = collect_by_doc_id(scored_df)
    assert rows.keys() == masked_rows.keys()
    for doc_id, row in rows.items():
        assert (row.text, row.passes) == (
            masked_rows[doc_id].text,
            quality_rows[doc_id].predicted == 1,
        )
        assert row.lang_pred == language_rows[doc_id].lang_pred
        assert (row.quality_score, row.lang_score) == pytest.approx(
            (quality_rows[doc_id].score, language_rows[doc_id].score)
        )
    assert "Exchange" not in scored_df._jdf.queryExecution().executedPlan().toString()


def test_saved_url_rules_match_freshly_mined_rules(
    spark, small_tables, models, tmp_path
):
    main(
        [
            "judge_pages",
            f"{small_tables}/pages.parquet",
            models,
            "--output",
            str(tmp_path),
        ]
    )
    expected_df = jobs.url_verdicts(spark, small_tables)
    rows = (
        read_table(spark, str(tmp_path / "judge_pages"))
        .select(*expected_df.columns)
        .collect()
    )
    assert sorted(rows) == sorted(expected_df.collect()) and any(
        row.mined_rule for row in rows
    )


def test_scores_every_row_of_edge_case_input(spark, models, tmp_path):
    # The email address is synthetic.
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "write to jo@example.com")] * 2]
    make_documents_df(spark, rows).selectExpr("*", "1 AS passes").write.parquet(
        str(tmp_path / "odd")
    )
    make_documents_df(spark, []).write.parquet(str(tmp_path / "empty"))
    scored_rows = serving.judge_documents(
        spark, str(tmp_path / "odd"), models
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.quality_score <= 1 for row in scored_rows
    )
    assert {row.doc_id: row.text for row in scored_rows} == dict(rows) | {
        None: "write to [EMAIL]"
    }
    assert (
        serving.judge_documents(spark, str(tmp_path / "empty"), models).collect() == []
    )


@pytest.mark.parametrize("texts", [[], ["the cat of 10.0.0.7", "der Hund 42"]])
def test_model_save_and_load_round_trip(spark, tmp_path, texts):
    docs = make_documents_df(spark, enumerate(texts)).selectExpr(
        "text", "string(doc_id) AS lang"
    )
    stored_models.save_languages(
        spark, language_model := fit_language_model(docs, max_ngram=8), str(tmp_path)
    )
    restored = stored_models.load_language_model(spark, str(tmp_path))
    assert restored[:2] == language_model[:2] and sorted(
        restored.features.collect()
    ) == sorted(language_model.features.collect())
    for model, save_fn, load_fn in [
        (fit_pii(docs), stored_models.save_tagger, stored_models.load_tagger),
        ([], stored_models.save_url_rules, stored_models.load_url_rules),
    ]:
        save_fn(spark, model, str(tmp_path))
        np.testing.assert_equal(load_fn(spark, str(tmp_path)), model)


def test_load_ranker_rejects_mismatched_features(spark, models, tmp_path):
    write_table(
        read_table(spark, f"{models}/ranker").replace("plain", "retired"), str(tmp_path)
    )
    with pytest.raises(ValueError, match="other features"):
        stored_models.load_ranker(spark, str(tmp_path))


def test_missing_tokenizer_exits_with_error_message(
    spark, small_tables, tmp_path, capsys
):
    with pytest.raises(SystemExit, match="1"):
        main(["sentence_pieces", small_tables, "--tokenizer-dir", str(tmp_path)])
    assert "Cannot find the tokenizer" in capsys.readouterr().err

import random
from collections import Counter

import pytest

from casesift.llm.quality_rules import STOP_WORDS, Rule, apply_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    junk,
    prose,
    split_words,
)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "b ", "ab", "#", "\n", "\r\n", "\t", "😀 ", "\u00a0"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c a b",
        "a bc d ab c d",
        prose(rng, 50_000),
        "go " * 50_000,
    ]
    texts += ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
    rows = collect_by_doc_id(apply_rules(make_documents_df(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == reference_counts(text)


def plain_kept(text: str) -> bool:
    n_words, n_chars, n_symbols, n_dup_lines, n_repeat_words = reference_counts(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    n_stop_words = sum(word.lower() in STOP_WORDS for word in split_words(text))
    n_bullets = sum(line.startswith("- ") for line in lines)
    n_ellipses = sum(line.endswith("...") for line in lines)
    passes_word_rules = (
        n_words >= 50
        and 3 * n_words <= n_chars <= 10 * n_words
        and 10 * n_symbols <= n_words <= 20 * n_stop_words
        and 2 * n_repeat_words <= n_words
    )
    return (
        passes_word_rules
        and 2 * n_dup_lines <= len(lines)
        and max(10 * n_bullets, 30 * n_ellipses) <= 9 * len(lines)
    )


def test_kept_flag_matches_reference(spark):
    rng, texts = random.Random(2), []
    templates = [
        "{}",
        "{}",
        "- {}",
        "{}...",
        "# {}",
        "The same line",
        "{} " + "z" * 60,
        "{} a1 b2 c3 d4 e5 f6 g7 h8 i9",
    ]
    for _ in range(400):
        doc_templates = rng.choices(templates, k=3)
        texts.append(
            "\n".join(
                rng.choice(doc_templates).format(prose(rng, 5))
                for _ in range(rng.randint(6, 20))
            )
        )
    rows = collect_by_doc_id(apply_rules(make_documents_df(spark, enumerate(texts))))
    assert [rows[doc_id].kept for doc_id in range(400)] == list(map(plain_kept, texts))
    assert 40 < sum(map(plain_kept, texts)) < 360


def test_keeps_prose_and_rejects_low_quality_text(spark):
    rng = random.Random(1)
    prose_texts = [prose(rng, 120, language) for language in ("en", "de", "fr")]
    bullet_text = "\n".join(f"- {prose(rng, 9)}" for _ in range(9))
    ellipsis_text = "\n".join(f"{prose(rng, 9)}..." for _ in range(9))
    texts = [
        *prose_texts,
        bullet_text,
        ellipsis_text,
        None,
        *(junk(rng, 120) for _ in range(9)),
    ]
    rows = collect_by_doc_id(apply_rules(make_documents_df(spark, enumerate(texts))))
    assert [doc_id for doc_id in sorted(rows) if rows[doc_id].kept] == [0, 1, 2]
    assert (rows[3].failed_rules, rows[4].failed_rules) == (
        ["bullet_line_ratio"],
        ["ellipsis_line_ratio"],
    )


def test_accepts_rules_dataframe_and_bounds_are_inclusive(spark):
    rules = spark.createDataFrame(
        [("n_words", 2.0, 3.0), ("symbol_ratio", None, 0.5)], list(Rule._fields)
    )
    docs = make_documents_df(spark, enumerate(["a", "a #", "a b c", "# # # d"]))
    failed_rules = {
        doc_id: row.failed_rules
        for doc_id, row in collect_by_doc_id(apply_rules(docs, rules)).items()
    }
    assert failed_rules == {
        0: ["n_words"],
        1: [],
        2: [],
        3: ["n_words", "symbol_ratio"],
    }
    assert apply_rules(docs, []).where("kept").count() == 4
    with pytest.raises(ValueError, match="Unknown measure"):
        apply_rules(docs, [Rule("beauty", 1)])


def test_plan_has_no_shuffle_or_udf_and_splits_each_text_once(spark, small_tables):
    filtered_df = (
        apply_rules(spark.read.parquet(f"{small_tables}/documents.parquet"))
        .where("kept")
        .select("n_words")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all(coalesce") <= 2
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))

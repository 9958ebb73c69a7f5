"""Tests for list-based and mined URL filter rules. All hosts are fictitious."""

import random
from itertools import combinations, compress, product

import pytest
from pyspark.sql import functions as F

from casesift.llm.jobs import URL_LIST, label_urls
from casesift.llm.serving import judge_pages
from casesift.llm.stored_models import save_url_rules
from casesift.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListRule,
    MinedRule,
    validate_block_rules,
    judge_urls,
    mine_rules,
    url_tokens,
)
from casesift.llm.url_lists import apply_url_list
from casesift.operators.frames import create_local_df
from tests.comparing import assert_rows_equal

LIST_SCHEMA = "verdict string, host string, path string"


def collect_url_verdicts(spark, urls, list_rules=(), mined=()) -> dict:
    pages_df = create_local_df(spark, [(url,) for url in urls], "url string")
    return {row.url: row for row in judge_urls(pages_df, list_rules, mined).collect()}


def test_longest_matching_list_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/1?x=/": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://www.a.example.com/en/#b": (
            "www.a.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?to=ftp://b.net/es/": ("example.com", "", None, ALLOW),
        "://net/fr/\nx": ("net", "/fr/\nx", "net/fr/", BLOCK),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    results = collect_url_verdicts(spark, expected, URL_LIST)
    assert {
        url: (row.host, row.path, row.rule, row.verdict) for url, row in results.items()
    } == expected


@pytest.mark.parametrize("broadcast_rows", [500_000, 5])
def test_url_list_join_matches_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("casesift.operators.frames.BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)

    def make_address(max_length: int) -> tuple[str, str]:
        labels = rng.choices(
            ["a", "b", "ab", "é", "test"], k=rng.randint(1, max_length)
        )
        return ".".join(labels), "/" + "".join(
            rng.choices("xy/😀", k=rng.randint(1, max_length))
        )

    rules = [ListRule(rng.choice([ALLOW, BLOCK]), *make_address(3)) for _ in range(300)]
    rules += [ListRule(BLOCK, "hot.invalid", f"/{i}/") for i in range(5_000)]
    addresses = [make_address(5) for _ in range(300)] + [
        ("hot.invalid", f"/{i * 70}/") for i in range(100)
    ]
    pages = [
        (f"http://{host}{path}", host, path)
        for host, path in [*addresses, ("a." * 5_000 + "test", "/x" * 5_000)]
    ]
    pages += [(None, "", ""), ("", "", ""), *pages[:9]]

    expected = []
    for url, host, path in pages:
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )
        expected.append(
            (
                url,
                host,
                best and best.host + best.path,
                best.verdict if best else "unlisted",
            )
        )
    classified_df = judge_urls(
        create_local_df(spark, pages, "url string, `row` string, `a.b` string"),
        (),
        (),
        default="unlisted",
    )
    result_df = apply_url_list(
        classified_df,
        create_local_df(
            spark, [*rules, (None, "a", "/"), (BLOCK, None, "/")], LIST_SCHEMA
        ),
    )
    assert result_df.columns == classified_df.columns and {
        verdict for *_, verdict in expected
    } == {ALLOW, BLOCK, "unlisted"}
    assert_rows_equal(result_df.select("url", "row", "rule", "verdict"), expected)


def test_url_list_join_accepts_empty_list_and_rejects_unknown_verdicts(spark):
    classified_df = judge_urls(create_local_df(spark, [], "url string"), (), ())
    assert (
        apply_url_list(classified_df, create_local_df(spark, [], LIST_SCHEMA)).collect()
        == []
    )
    with pytest.raises(ValueError, match="other than allow or block"):
        apply_url_list(
            classified_df, create_local_df(spark, [("deny", "test", None)], LIST_SCHEMA)
        )


def test_stored_list_replaces_builtin_list_and_overrides_mined_rules(spark, tmp_path):
    expected = [
        ("http://free.test/a", "test/", ALLOW),
        ("http://free.com/", None, BLOCK),
        (None, None, ALLOW),
    ]
    pages_path = str(tmp_path / "pages")
    list_path = str(tmp_path / "list")
    create_local_df(
        spark, enumerate(url for url, *_ in expected), "page_id long, url string"
    ).write.parquet(pages_path)
    create_local_df(spark, [(ALLOW, "test", None)], LIST_SCHEMA).write.parquet(
        list_path
    )
    save_url_rules(
        spark,
        [MinedRule(frozenset(["host:free"]), BLOCK, 1.0, 0.1)],
        str(tmp_path / "url_rules"),
    )
    assert_rows_equal(
        judge_pages(spark, pages_path, str(tmp_path), list_path).select(
            "url", "rule", "verdict"
        ),
        expected,
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Return URLs labelled as blocked if they contain both 'free' and 'bets' (neither is predictive alone), plus 5% noise."""
    rng, rows = random.Random(0), []
    for i in range(600):
        host = rng.choice(["free", "news", "shop"])
        path = rng.choice(["bets", "maps", "help"])
        url = f"http://{host}.{rng.choice(['test', 'invalid'])}/{path}/{i}"
        rows.append((url, (host, path) == ("free", "bets") or rng.random() < 0.05))
    return create_local_df(spark, rows, "url string, blocked boolean")


def test_mined_token_combination_blocks_unseen_urls_unless_allowlisted(spark, labelled):
    urls = [
        "http://free.example/bets",
        "http://free.example/maps",
        "http://bets.example/free",
        "http://free.ok/bets",
    ]
    results = collect_url_verdicts(
        spark, urls, [ListRule(ALLOW, "ok")], mine_rules(labelled)
    )
    assert [results[url].verdict for url in urls] == [BLOCK, ALLOW, ALLOW, ALLOW]
    assert (results[urls[0]].mined_rule, results[urls[0]].confidence) == (
        "host:free path:bets",
        1.0,
    )


def test_pruning_and_indexing_preserve_highest_confidence_rule(spark, labelled):
    rows = labelled.select("url", url_tokens(F.col("url")), "blocked").collect()
    labels_by_itemset = {}
    for _, tokens, blocked in rows:
        for size in (1, 2, 3):
            for subset in combinations(tokens, size):
                labels_by_itemset.setdefault(frozenset(subset), []).append(blocked)
    support_counts = {
        tokens: max(labels.count(True), labels.count(False))
        for tokens, labels in labels_by_itemset.items()
    }
    rules = {
        tokens: n / len(labels_by_itemset[tokens])
        for tokens, n in support_counts.items()
        if n >= 30
    }

    results = collect_url_verdicts(
        spark,
        [row.url for row in rows],
        mined=mine_rules(labelled, min_support=0.05, min_confidence=0.96),
    )
    for url, tokens, _ in rows:
        confidences = [
            confidence
            for itemset, confidence in rules.items()
            if itemset <= set(tokens) and confidence >= 0.96
        ]
        assert results[url].confidence == pytest.approx(max(confidences, default=None))


def test_mining_deduplicates_urls_and_scales_to_many_shared_tokens(spark):
    long_path = "/".join("".join(letters) for letters in combinations("abcdefghij", 2))
    rows = [("http://once.test/", True)] * 50 + [
        (None, True),
        ("http://unlabelled.test/", None),
        ("no scheme", True),
    ]
    rows += [(f"http://long.invalid/{long_path}/{i}", False) for i in range(6)]
    rules = mine_rules(create_local_df(spark, rows, "url string, blocked boolean"))
    assert len(rules) == 2 + 45 and {rule.verdict for rule in rules} == {ALLOW}
    assert mine_rules(create_local_df(spark, [], "url string, blocked boolean")) == []


def test_mining_finds_combinations_of_distant_tokens_in_long_urls(spark):
    filler = "/".join(letter * 2 for letter in "bcdefghinopqrstu")
    rows = []
    for i, present in product(range(6), product([True, False], repeat=3)):
        words = "/".join(compress(["aa", "mm", "zz"], present))
        rows.append((f"http://long.test/{filler}/{words}/{i}", all(present)))
    rules = mine_rules(create_local_df(spark, rows, "url string, blocked boolean"))
    assert rules == [({"path:aa", "path:mm", "path:zz"}, BLOCK, 1.0, 1 / 8)]


def test_mined_rules_cover_each_of_500_shared_tokens(spark):
    words = ["".join(letters) for letters in product("abcdefgh", repeat=3)][:500]
    paths = {"/".join(words): True, "short": False}
    rows = [
        (f"http://{host}.test/{path}/{i}", host == "free" and paths[path])
        for host, path, i in product(["free", "news"], paths, range(6))
    ]
    rules = mine_rules(create_local_df(spark, rows, "url string, blocked boolean"))
    urls = [
        f"http://{host}.example/{word}" for host in ("free", "other") for word in words
    ]
    results = collect_url_verdicts(spark, urls, mined=rules)
    assert all(
        (row.verdict == BLOCK) == (row.host == "free.example")
        for row in results.values()
    )


def test_block_rules_are_validated_on_held_out_urls(spark, labelled):
    block_itemsets = [{"host:free", "path:bets"}, {"host:free"}, {"host:unseen"}]
    rules = [MinedRule(frozenset(tokens), BLOCK, 1.0, 0.1) for tokens in block_itemsets]
    allow_rule = rules[-1]._replace(verdict=ALLOW)
    assert validate_block_rules([*rules, allow_rule], labelled) == [
        rules[0],
        allow_rule,
    ]
    assert validate_block_rules([*rules, allow_rule], labelled.where("false")) == [
        allow_rule
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_duplicate_labels_do_not_cause_join_fan_out(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("casesift.operators.frames.BROADCAST_ROWS", broadcast_rows)
    expected = {f"http://news.test/2024/{i}": True for i in range(50)}
    expected |= {
        "http://news.test/7": False,
        "http://news.test/": None,
        "http://example.com/2024": False,
        None: None,
    }
    label_rows = [
        *[(2024, 1, 0)] * 50,
        (2024, 1, 1),
        (7, 1, 0),
        (7, None, None),
        (None, 0, 1),
    ]
    labels_df = create_local_df(
        spark, label_rows, "doc_id long, quality int, toxic int"
    )
    rows = label_urls(
        create_local_df(spark, zip(expected), "url string"), labels_df
    ).collect()
    assert len(rows) == len(expected) and dict(rows) == expected

"""URL filtering using host/path list rules and association rules mined from labelled URLs."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, combinations
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casesift.llm.batches import (
    WorkerSingleton,
    column,
    map_batches,
    sanitize_utf8,
    with_computed_columns,
)
from casesift.operators.frames import collect_bounded
from casesift.sources.scratch import Workspace

ALLOW, BLOCK = "allow", "block"
MAX_MINED_RULES = 200_000

# FP-growth enumerates every frequent subset of a basket, and the number of subsets doubles with each token.
_MAX_BASKET_TOKENS = 10

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class ListRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class MinedRule(NamedTuple):
    """An association rule for URLs containing all ``tokens``. ``path:a|path:b`` matches either alternative."""

    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: float


def url_host(url: Column) -> Column:
    """Extract the text from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing ASCII only. Empty if absent."""
    return F.translate(
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 2)


def url_tokens(url: Column) -> Column:
    """Tokenize a URL into distinct lowercase words prefixed by component: ``host:blog``, ``path:en``, ``query:ref``."""

    def tokenize(prefix: str, component: Column) -> Column:
        words = F.regexp_extract_all(F.lower(component), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    query = F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 3)
    return F.array_distinct(
        F.concat(
            tokenize("host", url_host(url)),
            tokenize("path", url_path(url)),
            tokenize("query", query),
        )
    )


def match_list_rule(host: Column, path: Column, rules: Iterable[ListRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest match, or null. Ties prefer longer hosts, then block rules."""

    def match_rule(rule: ListRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    return F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )


class _RuleIndex:
    """An inverted index from tokens to rules. Each rule is indexed by its token that appears in the fewest rules."""

    def __init__(self, token_sets: Sequence[frozenset[str]]):
        rule_counts = Counter(token for tokens in token_sets for token in tokens)
        self._filed = defaultdict(list)
        self._met_by = defaultdict(list)
        for token in rule_counts:
            for alternative in token.split("|"):
                self._met_by[alternative].append(token)
        for rule_id, tokens in enumerate(token_sets):
            self._filed[min(tokens, key=rule_counts.get)].append((rule_id, tokens))

    def matches(self, tokens: Iterable[str]) -> list[int]:
        """Return the indices of the rules whose tokens are all matched by ``tokens``."""
        present = {
            rule_token for token in tokens for rule_token in self._met_by.get(token, ())
        }
        return [
            rule_id
            for token in present
            for rule_id, required in self._filed.get(token, ())
            if required <= present
        ]


def _split_into_baskets(
    tokens: Sequence[str], max_rule_tokens: int
) -> Iterable[Sequence[str]]:
    """Return one basket or, for long inputs, small baskets covering every combination of ``max_rule_tokens`` tokens."""
    if len(tokens) <= _MAX_BASKET_TOKENS:
        return [tokens]
    chunks = batched(sorted(tokens), _MAX_BASKET_TOKENS // max_rule_tokens)
    return (
        sum(chunk_group, ()) for chunk_group in combinations(chunks, max_rule_tokens)
    )


def _find_frequent_itemsets(
    urls: DataFrame, min_count: int, max_rule_tokens: int, workspace: Workspace
) -> list[frozenset]:
    """Return a superset of the non-redundant itemsets that occur in ``min_count`` URLs with the same verdict.

    A token seen with only one verdict is already a rule with confidence 1, which no longer rule could outrank. Tokens
    that occur in exactly the same URLs are merged into one item, so URLs that share hundreds of tokens cost no more
    than short ones.
    """
    by_token = urls.select(
        F.explode("tokens").alias("token"), "verdict", "digest"
    ).groupBy("token")
    count_exprs = [
        F.count_if(F.col("verdict") == verdict).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    frequent_tokens = by_token.agg(F.bit_xor("digest"), *count_exprs).where(
        F.greatest(ALLOW, BLOCK) >= min_count
    )
    rows = collect_bounded(frequent_tokens, MAX_MINED_RULES, "frequent URL tokens")
    token_groups = defaultdict(list)
    for token, digest, *verdict_counts in sorted(rows):
        if all(verdict_counts):
            token_groups[digest, *verdict_counts].append(token)
    merged_tokens = {group[0]: "|".join(group) for group in token_groups.values()}
    itemsets = (
        _run_fp_growth(urls, set(merged_tokens), min_count, max_rule_tokens, workspace)
        if len(merged_tokens) > 1
        else ()
    )
    return [
        *(frozenset([row.token]) for row in rows),
        *(frozenset(map(merged_tokens.get, itemset)) for itemset in itemsets),
    ]


def _run_fp_growth(
    urls: DataFrame,
    frequent_tokens: set[str],
    min_count: int,
    max_rule_tokens: int,
    workspace: Workspace,
) -> list[list]:
    """Run FP-growth to find candidate itemsets of two or more tokens that may be frequent together with a verdict."""

    def to_baskets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        baskets = (
            [*basket, url["verdict"]]
            for batch in batches
            for url in batch.to_pylist()
            for basket in _split_into_baskets(
                [token for token in url["tokens"] if token in frequent_tokens],
                max_rule_tokens,
            )
        )
        return (pa.record_batch({"items": chunk}) for chunk in batched(baskets, 10_000))

    baskets = workspace.materialize(
        map_batches(urls, to_baskets, "items array<string>")
    )
    n_partitions = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # FP-growth converts the support back to a count and rounds up, hence the 0.5 offset.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / baskets.count(), numPartitions=n_partitions
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.withColumn(
        "tokens", F.array_except("items", F.lit([ALLOW, BLOCK]))
    )
    with_verdict = itemsets.where(
        F.size("tokens").between(
            2, F.least(F.size("items") - 1, F.lit(max_rule_tokens))
        )
    )
    candidates = with_verdict.select(F.sort_array("tokens")).distinct()
    return [
        tokens
        for (tokens,) in collect_bounded(
            candidates, MAX_MINED_RULES, "token combinations; raise the support"
        )
    ]


def _count_verdicts(urls: DataFrame, token_sets: Sequence[frozenset]) -> list[Counter]:
    """Count the URLs that match each token set, by verdict."""
    index = WorkerSingleton(urls.sparkSession, _RuleIndex, token_sets)
    matched = with_computed_columns(
        urls,
        "tokens",
        lambda token_lists: [map(index.get().matches, token_lists.tolist())],
        "sets array<int>",
    )
    counts = [Counter() for _ in token_sets]
    # The collect is bounded: at most two rows per token set.
    for set_id, verdict, n in (
        matched.select(F.explode("sets"), "verdict")
        .groupBy("col", "verdict")
        .count()
        .collect()
    ):
        counts[set_id][verdict] = n
    return counts


def _drop_shadowed_rules(rules: Sequence[MinedRule]) -> list[MinedRule]:
    """Drop rules that can never match first because an earlier rule requires only a subset of their tokens."""
    rules_by_tokens = {}
    for rule in rules:
        subsets = (
            subset
            for size in range(len(rule.tokens) + 1)
            for subset in combinations(rule.tokens, size)
        )
        if not any(frozenset(subset) in rules_by_tokens for subset in subsets):
            rules_by_tokens[rule.tokens] = rule
    return list(rules_by_tokens.values())


def _deduplicate_urls(
    labelled_urls: DataFrame, url_col: str, blocked_col: str
) -> DataFrame:
    urls = labelled_urls.select(
        sanitize_utf8(url_col).alias("url"),
        column(blocked_col).cast("boolean").alias("blocked"),
    )
    distinct_urls = (
        urls.dropna()
        .groupBy("url")
        .agg(F.when(F.max("blocked"), BLOCK).otherwise(ALLOW).alias("verdict"))
    )
    return distinct_urls.select(
        url_tokens(F.col("url")).alias("tokens"),
        "verdict",
        F.xxhash64("url").alias("digest"),
    )


def mine_rules(
    labelled_urls: DataFrame,
    url_col: str = "url",
    blocked_col: str = "blocked",
    min_support: float = 0.002,
    min_count: int = 5,
    min_confidence: float = 0.9,
    max_rule_tokens: int = 3,
) -> list[MinedRule]:
    """Mine allow and block association rules of up to ``max_rule_tokens`` tokens, sorted by descending confidence.

    A rule must hold for at least ``min_count`` distinct URLs, a ``min_support`` fraction of all distinct URLs, and a
    ``min_confidence`` fraction of the URLs it matches. Every token is used, regardless of URL length. Duplicate URLs
    count once, as blocked if any of their rows is. Rows without a label or tokens are ignored, as are other columns.
    Empty input yields no rules. Raises an error if more than ``MAX_MINED_RULES`` frequent itemsets match different
    sets of URLs.
    """
    if not 1 <= max_rule_tokens <= _MAX_BASKET_TOKENS:
        raise ValueError(f"A rule can have from 1 to {_MAX_BASKET_TOKENS} tokens")
    with Workspace() as workspace:
        urls = workspace.materialize(
            _deduplicate_urls(labelled_urls, url_col, blocked_col)
        ).where(F.size("tokens") > 0)
        n_urls = urls.count()
        count_threshold = max(min_count, math.ceil(min_support * n_urls), 1)
        if n_urls < count_threshold:
            return []
        token_sets = _find_frequent_itemsets(
            urls, count_threshold, max_rule_tokens, workspace
        )
        counts = _count_verdicts(urls, token_sets)

    rules = [
        MinedRule(tokens, verdict, n / verdict_counts.total(), n / n_urls)
        for tokens, verdict_counts in zip(token_sets, counts)
        for verdict, n in verdict_counts.items()
        if n >= count_threshold and n / verdict_counts.total() >= min_confidence
    ]
    rules.sort(
        key=lambda rule: (
            -rule.confidence,
            -rule.support,
            len(rule.tokens),
            sorted(rule.tokens),
            rule.verdict,
        )
    )
    return _drop_shadowed_rules(rules)


def validate_block_rules(
    rules: Sequence[MinedRule],
    held_out: DataFrame,
    url_col: str = "url",
    blocked_col: str = "blocked",
    min_count: int = 3,
    min_precision: float = 0.8,
) -> list[MinedRule]:
    """Drop the block rules that fail validation on held-out labelled URLs. Allow rules are always kept.

    Of the held-out URLs that a block rule matches, at least ``min_count`` and a ``min_precision`` fraction must be
    blocked. Rows are preprocessed as in ``mine_rules``, and an empty held-out set drops every block rule.
    """
    counts = _count_verdicts(
        _deduplicate_urls(held_out, url_col, blocked_col),
        [rule.tokens for rule in rules],
    )
    return [
        rule
        for rule, verdict_counts in zip(rules, counts)
        if rule.verdict == ALLOW
        or verdict_counts[BLOCK]
        >= max(min_count, min_precision * verdict_counts.total())
    ]


def judge_urls(
    pages: DataFrame,
    list_rules: Iterable[ListRule],
    mined_rules: Sequence[MinedRule],
    url_col: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, list ``rule``, ``verdict``, first ``mined_rule`` and its ``confidence``.

    The verdict comes from the list rule, falling back to the mined rule and then to ``default``. A null URL, or one
    without ``://``, has an empty host and path and no tokens. No shuffle is needed. All rows, including duplicates,
    and all columns are preserved, except that existing columns with an output column's name are overwritten. Empty
    input yields an empty DataFrame.
    """
    if len(mined_rules) > MAX_MINED_RULES:
        raise ValueError(f"There are more than {MAX_MINED_RULES:,} mined URL rules")
    rule_rows = [
        (" ".join(sorted(rule.tokens)), rule.confidence, rule.verdict)
        for rule in mined_rules
    ]
    result_type = pa.struct(
        {"mined_rule": pa.string(), "confidence": pa.float64(), "verdict": pa.string()}
    )
    rule_lookup = WorkerSingleton(
        pages.sparkSession,
        lambda token_sets, rows: (_RuleIndex(token_sets), pa.array(rows, result_type)),
        [rule.tokens for rule in mined_rules],
        rule_rows,
    )

    def match_mined_rules(token_lists: pa.Array) -> list[pa.Array]:
        index, rule_results = rule_lookup.get()
        first_matches = [
            min(index.matches(tokens), default=None) for tokens in token_lists.tolist()
        ]
        return rule_results.take(pa.array(first_matches, pa.int32())).flatten()

    url = sanitize_utf8(url_col)
    url_parts = {
        "host": url_host(url),
        "path": url_path(url),
        "mined_rule": url_tokens(url),
    }
    matched = with_computed_columns(
        pages.withColumns(url_parts),
        "mined_rule",
        match_mined_rules,
        "mined_rule string, confidence double, verdict string",
    )
    list_match = match_list_rule(F.col("host"), F.col("path"), list_rules)
    verdict = F.coalesce(list_match.verdict, "verdict", F.lit(default))
    return matched.withColumns({"rule": list_match.rule, "verdict": verdict})

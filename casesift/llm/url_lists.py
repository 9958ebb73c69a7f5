"""Join-based matching of host and path rules, for lists too large to compile into a column expression.

Each URL is first joined on every suffix of its host to get the lengths of the paths listed for that suffix, and then on
its path prefix of each length. Both lookup tables have one row per join key, so a host may have any number of rules
and URLs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casesift.llm.batches import column
from casesift.llm.url_filter import ALLOW, BLOCK
from casesift.operators.frames import join_skewed
from casesift.sources.scratch import Workspace, materialize


def _look_up(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Left-join on a hash of the join keys. Hot keys in ``df``, matched or not, are broadcast rather than shuffled."""
    key_hash = F.unhex(F.sha2(F.concat_ws("#", *join_keys), 256))
    df = workspace.materialize(df.withColumn("key", key_hash))
    lookup_df = lookup_df.withColumn("key", key_hash).drop(*join_keys)
    lookup_with_counts = workspace.materialize(
        df.groupBy("key").count().join(lookup_df, "key", "left")
    )
    return join_skewed(df, lookup_with_counts, ["key"])


def _match_longest_rules(
    urls: DataFrame, rules: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the highest-precedence rule, as ``best``, for each ``row`` that has a match."""
    host = F.col("host")
    path = F.col("path")
    n_labels = F.size(F.split("host", r"\."))
    n_unknown, max_depth = rules.agg(
        F.count_if(~F.col("verdict").isin(ALLOW, BLOCK)), F.max(n_labels)
    ).first()
    if n_unknown:
        raise ValueError(
            f"{n_unknown:,} listed rules have a verdict other than {ALLOW} or {BLOCK}"
        )
    path_lengths = rules.groupBy(host).agg(
        F.collect_set(F.length(path)).alias("lengths")
    )
    block_flags = rules.groupBy(host, path).agg(
        F.bool_or(F.col("verdict") == BLOCK).alias("blocks")
    )

    with_depths = urls.withColumn(
        "depth",
        F.explode(F.sequence(F.lit(1), F.least(n_labels, F.lit(max_depth or 1)))),
    )
    host_suffix = F.call_function(
        "substring_index", host, F.lit("."), -F.col("depth")
    ).alias("host")
    host_matches = _look_up(
        with_depths.select("row", host_suffix, path), path_lengths, ["host"], workspace
    )
    prefix_lengths = host_matches.withColumn("cut", F.explode("lengths")).where(
        F.col("cut") <= F.length(path)
    )
    prefixes = prefix_lengths.select("row", host, F.left(path, "cut").alias("path"))
    matches = _look_up(prefixes, block_flags, ["host", "path"], workspace).where(
        "blocks IS NOT NULL"
    )
    rule = F.concat(host, path)
    precedence = F.struct(F.length(rule), F.length(host), "blocks", rule.alias("rule"))
    return matches.groupBy("row").agg(F.max(precedence).alias("best"))


def apply_url_list(classified_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Update ``rule`` and ``verdict`` in the output of ``judge_urls`` from the longest match in a rule table.

    ``rules`` has the columns of ``ListRule``. Ties prefer longer hosts, then block rules. A null rule path defaults to
    ``/``, and rules with a null host or verdict are ignored. Unmatched rows are unchanged, so an empty rule table is a
    no-op. All rows, including duplicates, and all columns are preserved. Empty input yields an empty DataFrame.
    """
    valid_rules = rules.select(
        "verdict", "host", F.coalesce("path", F.lit("/")).alias("path")
    ).dropna()
    urls = classified_urls.select(
        "host", "path", F.struct(*map(column, classified_urls.columns)).alias("page")
    )
    with Workspace() as workspace:
        urls = workspace.materialize(
            urls.withColumn("row", F.monotonically_increasing_id())
        )
        joined = urls.join(
            _match_longest_rules(
                urls.drop("page"), workspace.materialize(valid_rules), workspace
            ),
            "row",
            "left",
        )
        page, best_match = F.col("page"), F.col("best")
        verdict = (
            F.when(best_match.blocks, BLOCK)
            .when(~best_match.blocks, ALLOW)
            .otherwise(page.verdict)
        )
        updated_page = page.withField(
            "rule", F.coalesce(best_match.rule, page.rule)
        ).withField("verdict", verdict)
        return materialize(joined.select(updated_page.alias("page"))).select("page.*")

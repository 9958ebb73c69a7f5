"""Jobs that run the corpus operators with production settings on the tables in a data directory.

``documents`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``; ``pages`` has
``page_id`` and ``url``. Tokenizer files are read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casesift.llm.aligned_windows import split_into_windows
from casesift.llm.collocations import mine_collocations
from casesift.llm.exact_dedup import mark_copies
from casesift.llm.jaccard_join import similarity_components
from casesift.llm.language_counts import LanguageModel, fit_language_model
from casesift.llm.language_id import identify_languages
from casesift.llm.language_model import score_documents
from casesift.llm.packing import pack_pieces
from casesift.llm.phrase_neighbours import count_neighbours, summarise_neighbours
from casesift.llm.pii import find_pii, fit_pii
from casesift.llm.pii_patterns import PII_KINDS
from casesift.llm.quality_ranker import Ranker, fit_on_labels, fit_and_score_quality
from casesift.llm.quality_rules import apply_rules
from casesift.llm.sentence_pieces import load_piece_model, round_trip
from casesift.llm.shard_audit import audit_shards
from casesift.llm.shard_batches import assign_training_batches
from casesift.llm.sharding import assign_shards, read_shards, write_shards
from casesift.llm.token_alignment import align_tokens, link_counts, score_links
from casesift.llm.token_pieces import tokenize_into_pieces
from casesift.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListRule,
    MinedRule,
    validate_block_rules,
    judge_urls,
    match_list_rule,
    mine_rules,
    url_host,
    url_path,
)
from casesift.operators.frames import (
    broadcast_if_small,
    create_local_df,
    repartition_if_small,
)
from casesift.sources.catalog import load
from casesift.sources.scratch import Workspace

PASSING_SCORE = 0.3
SHINGLE_WORDS = 4
SIMILARITY_THRESHOLD = 0.85
SEQUENCE_TOKENS = 1024
END_ID = 2
NUM_SHARDS = 24
TOP_COLLOCATIONS = 2000

# Size of the id stored with each document's text.
_ID_BYTES = 8

URL_LIST = (
    ListRule(ALLOW, "com"),
    ListRule(BLOCK, "example.com", "/en/"),
    ListRule(ALLOW, "www.example.com", "/en/"),
    ListRule(BLOCK, "net", "/es/"),
    ListRule(BLOCK, "net", "/fr/"),
)


def _load_texts(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return repartition_if_small(
        load(spark, data_dir, "documents").select("doc_id", "text", *extra_cols)
    )


def _resolve_tokenizer_path(tokenizer_dir: str, filename: str) -> str:
    path = os.path.join(tokenizer_dir or os.environ.get("TOKENIZER_DIR", ""), filename)
    if not os.path.isfile(path):
        raise FileNotFoundError(
            f"Cannot find the tokenizer {path}; give its folder as tokenizer_dir or TOKENIZER_DIR"
        )
    return path


def is_held_out() -> Column:
    """Return a column that is true for the 20% of documents held out from model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document: return counts and a digest of pattern matches, and all spans as kind:start:end."""
    docs = _load_texts(spark, data_dir)
    pattern_spans = F.filter(
        "spans", lambda span: span.by_pattern & span.kind.isin(*PII_KINDS)
    )
    detected = find_pii(docs, fit_pii(docs)).withColumn("base", pattern_spans)

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detected.select(
        "doc_id",
        *map(count_matches, PII_KINDS),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (F.size("spans") - F.size("base")).cast("long").alias("n_added"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the prose quality rules."""
    evaluated = apply_rules(_load_texts(spark, data_dir))
    is_short_or_repetitive = (F.col("n_words") < 50) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    flag_cols = is_short_or_repetitive.alias("base_failed"), (
        F.col("kept") & ~is_short_or_repetitive
    ).alias("kept")
    return evaluated.select(
        "doc_id",
        *count_cols,
        *flag_cols,
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Label each URL using the allow/block list, falling back to whether its document is low quality or toxic.

    The join key is the first number in the URL path, which may be heavily skewed. Returns one row per page: a
    document with multiple labels is flagged if any of them is low quality or toxic.
    """
    url = F.col("url")
    parsed_urls = pages.select(
        url, url_host(url).alias("host"), url_path(url).alias("path")
    )
    doc_id = F.regexp_extract("path", "[0-9]+", 0).try_cast("long").alias("doc_id")
    verdict = match_list_rule(F.col("host"), F.col("path"), URL_LIST).verdict
    is_flagged = F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias(
        "unwanted"
    )
    doc_flags = broadcast_if_small(labels.groupBy("doc_id").agg(is_flagged))
    labelled = parsed_urls.select(url, doc_id, (verdict == BLOCK).alias("listed")).join(
        doc_flags, "doc_id", "left"
    )
    return labelled.select(url, F.coalesce("listed", "unwanted").alias("blocked"))


def train_url_rules(spark: SparkSession, data_dir: str) -> list[MinedRule]:
    """Mine rules from labelled URLs. They only apply to unlisted URLs, so block rules are validated on 20% of those."""
    url = F.col("url")
    is_validation = match_list_rule(url_host(url), url_path(url), URL_LIST).isNull() & (
        F.crc32(url) % 5 == 0
    )
    with Workspace() as workspace:
        urls = label_urls(
            load(spark, data_dir, "pages"), load(spark, data_dir, "labels")
        )
        urls = workspace.materialize(
            urls.dropna().withColumn("is_trial", is_validation)
        )
        return validate_block_rules(
            mine_rules(urls.where("NOT is_trial")), urls.where("is_trial")
        )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching list rule, falling back to rules mined from labelled URLs."""
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    classified = judge_urls(pages, URL_LIST, train_url_rules(spark, data_dir))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Encode and decode each document, and return its token count with digests of the ids and of the decoded text."""
    model = load_piece_model(
        _resolve_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    return round_trip(_load_texts(spark, data_dir), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def build_training_pieces(docs: DataFrame, tokenizer_dir: str = "") -> DataFrame:
    """Tokenize documents with byte-level BPE and split them into pieces that fit in a training sequence."""
    return tokenize_into_pieces(
        docs,
        _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"),
        SEQUENCE_TOKENS,
        END_ID,
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Return the packing plan: each piece's position in the training sequences and a checksum of its token ids."""
    pieces = build_training_pieces(_load_texts(spark, data_dir), tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Fit a language identification model on the training split."""
    return fit_language_model(
        _load_texts(spark, data_dir, "lang").where(~is_held_out())
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model fitted on the training split."""
    predictions = identify_languages(
        _load_texts(spark, data_dir),
        train_language_model(spark, data_dir),
        keep_text=False,
    )
    return predictions.select("doc_id", is_held_out(), "lang_pred", "score")


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's stupid-backoff score and perplexity using leave-one-out trigram counts."""
    match_names = (
        "n_unknown_words",
        "n_unigram_matches",
        "n_bigram_matches",
        "n_trigram_matches",
    )
    match_cols = [
        F.col("matches")[order].alias(name) for order, name in enumerate(match_names)
    ]
    return score_documents(_load_texts(spark, data_dir)).select(
        "doc_id", "n_words", "log10_score", "perplexity", *match_cols
    )


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "labels").where(~is_held_out())


def train_ranker(spark: SparkSession, docs: DataFrame, data_dir: str) -> Ranker:
    """Fit a quality ranker on ``docs`` using the labels of the training split."""
    return fit_on_labels(docs, _load_training_labels(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether it passes the threshold."""
    scored = fit_and_score_quality(
        _load_texts(spark, data_dir),
        _load_training_labels(spark, data_dir),
        passing_score=PASSING_SCORE,
    )
    return scored.select("doc_id", is_held_out(), "score", "predicted")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate component."""
    return similarity_components(
        _load_texts(spark, data_dir), SHINGLE_WORDS, SIMILARITY_THRESHOLD
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the id kept from its exact-duplicate group, the group size and the text digest."""
    marked = mark_copies(load(spark, data_dir, "documents"))
    return marked.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def shard_assignment(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS, seed: int = 0
) -> DataFrame:
    """Return each document's size, checksum, shard and slot in a deterministic shuffle. Null text counts as empty.

    ``law`` is the balancing criterion, here row count. Adding a shard reassigns most rows, so ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    size = F.length(text).cast("long") + _ID_BYTES
    checksum = F.crc32(text)
    doc_stats = load(spark, data_dir, "documents").select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32")
    )
    with Workspace() as workspace:
        assigned = assign_shards(workspace.materialize(doc_stats), shards, seed).rows
    return assigned.selectExpr(
        *doc_stats.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def export_shards(
    spark: SparkSession,
    data_dir: str,
    path: str,
    shards: int = NUM_SHARDS,
    seed: int = 0,
) -> DataFrame:
    """Write documents to the new directory ``path``, sharded as in ``shard_assignment``, and return the layout."""
    sharded = assign_shards(load(spark, data_dir, "documents"), shards, seed)
    write_shards(sharded, path)
    return create_local_df(
        spark, [sharded.layout], "n_rows long, n_shards int, seed long"
    )


def verify_shards(spark: SparkSession, path: str) -> DataFrame:
    """Count the missing, duplicated and misplaced rows in each shard that ``export_shards`` wrote to ``path``."""
    return audit_shards(read_shards(spark, path))


def replay_batches(
    spark: SparkSession,
    path: str,
    batch_size: int = 512,
    workers: int = 1,
    first_step: int = 0,
    steps: int = 1,
) -> DataFrame:
    """Return the documents that the given training steps read from the shards in ``path``, with their workers."""
    return assign_training_batches(
        read_shards(spark, path), batch_size, workers, first_step, steps
    )


def collocations(
    spark: SparkSession, data_dir: str, listed: int = TOP_COLLOCATIONS
) -> DataFrame:
    """Return each language's top collocations of two to five words, among phrases with at least 100 occurrences."""
    return mine_collocations(_load_texts(spark, data_dir, "lang")).where(
        F.col("rank") <= listed
    )


def collocation_neighbours(
    spark: SparkSession, data_dir: str, listed: int = TOP_COLLOCATIONS
) -> DataFrame:
    """Measure the left and right context diversity of ``collocations``. Low entropy on a side suggests a fragment."""
    return summarise_neighbours(
        count_neighbours(
            _load_texts(spark, data_dir, "lang"), collocations(spark, data_dir, listed)
        )
    )


def _align_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str
) -> DataFrame:
    tokenizer_paths = [
        _resolve_tokenizer_path(tokenizer_dir, name)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]
    return align_tokens(_load_texts(spark, data_dir), *tokenizer_paths)


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    array_cols = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "group_ends"}
    size_cols = [
        F.size(array_col).cast("long").alias(name)
        for name, array_col in array_cols.items()
    ]
    digest = (
        F.when(F.col("groups") == "", "")
        .otherwise(F.sha2("groups", 256))
        .alias("groups_sha256")
    )
    scored = score_links(
        _align_documents(spark, data_dir, tokenizer_dir).select(
            "doc_id", *size_cols, digest, "links"
        )
    )
    return scored.select(
        "doc_id", *array_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def vocabulary_map(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Map each SentencePiece id to the byte-level ids it overlaps in the corpus, with counts and proportions."""
    return link_counts(_align_documents(spark, data_dir, tokenizer_dir))


def paired_windows(
    spark: SparkSession,
    data_dir: str,
    a_tokens: int = SEQUENCE_TOKENS,
    b_tokens: int = SEQUENCE_TOKENS,
    tokenizer_dir: str = "",
) -> DataFrame:
    """Split documents into byte-aligned windows of byte-level and SentencePiece ids that fit both context lengths."""
    return split_into_windows(
        _align_documents(spark, data_dir, tokenizer_dir), a_tokens, b_tokens
    )


JOBS = (
    personal_data,
    quality_rules,
    url_verdicts,
    sentence_pieces,
    packed_sequences,
    languages,
    fluency_scores,
    quality_scores,
    near_copies,
    exact_copies,
    shard_assignment,
    export_shards,
    verify_shards,
    replay_batches,
    collocations,
    collocation_neighbours,
    token_alignment,
    vocabulary_map,
    paired_windows,
)

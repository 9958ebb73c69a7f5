"""PII detection and masking using regex patterns and a skip-chain conditional random field (CRF).

Pattern matches are treated as ground truth and passed to the CRF as evidence. The CRF labels the remaining tokens from
their shape and context, and its skip edges propagate labels to distant mentions of the same entity, such as a phone
number repeated without its country code or an email local part without its domain.
"""

from collections.abc import Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from casesift.functions.columns import quoted
from casesift.llm.batches import (
    WorkerSingleton,
    column,
    sanitize_utf8,
    with_computed_columns,
    with_text_columns,
)
from casesift.llm.mentions import Mentions
from casesift.llm.pii_patterns import (
    PII_KINDS,
    SECRET_KIND,
    PREFILTER_PATTERN,
    Span,
    find_confirmed_spans,
    find_ambiguous_spans,
    find_secret_spans,
)
from casesift.llm.skip_chain import (
    EXCLUDED_SCORE,
    NEIGHBOURS,
    Graph,
    Weights,
    compute_marginals,
    train,
)

# Every email address, IP address, card number and phone number contains one of these characters.
TRIGGER_CHARACTERS = "0-9@"

MAX_TRAINING_DOCUMENTS = 2_000
MAX_TRAINING_CHARACTERS = 10_000

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
_MIN_SPAN_LENGTH = 3


class PiiModel(NamedTuple):
    """A trained CRF. Label ``i`` is ``kinds[i - 1]``. Feature ids start at 1; unseen features get 0 and no weight."""

    kinds: tuple[str, ...]
    triggers: str
    features: dict[str, int]
    emissions: np.ndarray
    pairs: np.ndarray


def _labels_from_spans(
    mentions: Mentions, spans: Iterable[Span], kinds: Sequence[str]
) -> np.ndarray:
    labels = np.zeros(len(mentions.tokens), np.int64)
    for span in sorted(spans, key=lambda span: span.end - span.start):
        labels[mentions.within(span)] = kinds.index(span.kind) + 1
    return labels


def _build_evidence(
    labels: np.ndarray, is_unobserved: np.ndarray, kinds: Sequence[str]
) -> np.ndarray:
    return np.where(
        is_unobserved[:, None] | (labels[:, None] == np.arange(len(kinds) + 1)),
        0.0,
        EXCLUDED_SCORE,
    )


def _sample_by_hash(examples: DataFrame, sample_size: int) -> list[Row]:
    """Collect up to ``sample_size`` distinct rows with the lowest hashes. Prefiltering keeps the sort small."""
    fraction = 2 * sample_size / max(examples.count(), 1)
    uniform_hash = F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / (1 << 52)
    return (
        examples.where(uniform_hash < fraction)
        .distinct()
        .orderBy(uniform_hash, *examples.columns)
        .limit(sample_size)
        .collect()
    )


def _to_window_spans(annotations: Iterable[Row | None], offset: int) -> list[Span]:
    """Convert annotations to spans relative to a window starting at ``offset``, dropping any with null values."""
    spans = (
        Span(annotation.kind, annotation.start, annotation.end)
        for annotation in annotations
        if annotation
    )
    return [
        Span(span.kind, span.start - offset, span.end - offset)
        for span in spans
        if None not in span
    ]


def fit_pii(
    docs: DataFrame,
    text_col: str = "text",
    spans_col: str | None = None,
    triggers: str = TRIGGER_CHARACTERS,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_characters: int = MAX_TRAINING_CHARACTERS,
) -> PiiModel:
    """Train the CRF on a sample of up to ``max_documents`` distinct texts of up to ``max_characters`` each.

    Longer texts are split into windows of that length, and each window is eligible for sampling.

    Labels come from pattern matches. ``spans_col`` can add manual annotations of any kind, as an array of ``kind``,
    ``start`` and ``end`` structs; to detect names, add uppercase letters to ``triggers``. Ambiguous matches and tokens
    similar to a labelled token are left unlabelled. Null texts and spans are ignored. With no training texts, the model
    only propagates labels.
    """
    annotations = column(spans_col) if spans_col else F.lit(None).cast("array<int>")
    examples = docs.select(
        sanitize_utf8(text_col).alias("text"), annotations.alias("spans")
    )
    has_trigger = F.col("text").rlike(f"[{triggers}]")
    window_size = F.lit(max_characters)
    windows = examples.where(has_trigger).withColumn(
        "skipped", F.explode(F.sequence(F.lit(0), F.length("text"), window_size))
    )
    windows = windows.withColumn(
        "text", F.substr("text", F.col("skipped") + 1, window_size)
    )
    sample = _sample_by_hash(windows.where(has_trigger), max_documents)
    annotated_texts = [
        (text, _to_window_spans(spans or (), offset) + find_secret_spans(text))
        for text, spans, offset in sample
    ]
    kinds = (
        *PII_KINDS,
        *sorted(
            {
                SECRET_KIND,
                *(span.kind for _, spans in annotated_texts for span in spans),
            }
            - set(PII_KINDS)
        ),
    )

    features, graphs, evidence = {}, [], []
    for text, spans in annotated_texts:
        mentions = Mentions(text, triggers)
        if not mentions.tokens:
            continue
        labels = _labels_from_spans(
            mentions, [*spans, *find_confirmed_spans(text)], kinds
        )
        feature_ids = [
            [features.setdefault(name, len(features) + 1) for name in row]
            for row in mentions.features()
        ]
        graphs.append(Graph(np.array(feature_ids), mentions.edges(labels > 0)))

        is_ambiguous = (
            _labels_from_spans(mentions, find_ambiguous_spans(text), kinds) > 0
        )
        skip_edges = graphs[-1].edges[graphs[-1].edges[:, 2] != NEIGHBOURS, :2]
        is_ambiguous[skip_edges[labels[skip_edges].any(axis=1)]] = True
        evidence.append(_build_evidence(labels, is_ambiguous & (labels == 0), kinds))

    if not graphs:
        return PiiModel(
            kinds, triggers, features, *Weights.untrained(1, len(kinds) + 1)
        )
    weights = train(Graph.union(graphs), np.concatenate(evidence), len(features) + 1)
    return PiiModel(kinds, triggers, features, *weights)


def _infer_spans(text: str, confirmed: Sequence[Span], model: PiiModel) -> list[Span]:
    """Predict spans outside the confirmed ones by merging adjacent tokens with the same predicted label."""
    mentions = Mentions(text, model.triggers)
    known_labels = _labels_from_spans(mentions, confirmed, model.kinds)
    if known_labels.all():
        return []
    feature_ids = [
        [model.features.get(name, 0) for name in row] for row in mentions.features()
    ]
    graph = Graph(np.array(feature_ids), mentions.edges(known_labels > 0))
    weights = Weights(model.emissions, model.pairs)
    marginals = compute_marginals(
        graph, weights, _build_evidence(known_labels, known_labels == 0, model.kinds)
    )
    labels = np.where(
        (known_labels == 0) & (marginals.max(axis=1) > 0.5), marginals.argmax(axis=1), 0
    )

    run_ids = np.cumsum(~np.array(mentions.follows) | (labels != np.roll(labels, 1)))
    spans = []
    for _, run in groupby(np.flatnonzero(labels), run_ids.__getitem__):
        indices = list(run)
        spans.append(
            Span(
                model.kinds[labels[indices[0]] - 1],
                mentions.starts[indices[0]],
                mentions.ends[indices[-1]],
            )
        )
    return [span for span in spans if span.end - span.start >= _MIN_SPAN_LENGTH]


def _find_spans(texts: pa.Array, model: PiiModel) -> list[list[tuple]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, f"{PREFILTER_PATTERN}|[{model.triggers}]")
    ).to_pylist():
        text = texts[row].as_py()
        confirmed = find_confirmed_spans(text) + (
            find_secret_spans(text) if SECRET_KIND in model.kinds else []
        )
        inferred = _infer_spans(text, confirmed, model)
        spans = [(*span, True) for span in confirmed] + [
            (*span, False) for span in inferred
        ]
        spans_by_row[row] = sorted(spans, key=lambda span: span[1])
    return spans_by_row


def find_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``by_pattern`` of all PII and secrets in the full text.

    Offsets are in code points, and spans are ordered by start, then kind. Pattern matches of different kinds may
    overlap. CRF spans never overlap other spans and are at least three characters long. They use the marginals at
    convergence, or after 30 iterations if inference does not converge. Null or empty text has no spans.

    No shuffle is needed. All rows (including duplicates) and columns are preserved, except that an existing ``spans``
    column is replaced. Empty input returns an empty DataFrame.
    """
    shared_model = WorkerSingleton(docs.sparkSession, PiiModel, *model)
    return with_text_columns(
        docs,
        text_col,
        lambda texts: [_find_spans(texts, shared_model.get())],
        _SPANS_SCHEMA,
    )


def _mask_spans(text: str, spans: Iterable[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def mask_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Replace each span detected by ``find_pii`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts, texts without PII, other columns and
    duplicate rows are left unchanged.
    """
    shared_model = WorkerSingleton(docs.sparkSession, PiiModel, *model)

    def mask_batch(texts: pa.Array) -> list[pa.Array]:
        spans_by_row = _find_spans(texts, shared_model.get())
        masked = [
            _mask_spans(texts[row].as_py(), spans)
            for row, spans in enumerate(spans_by_row)
            if spans
        ]
        return [
            pc.replace_with_mask(
                texts,
                pa.array(map(bool, spans_by_row), pa.bool_()),
                pa.array(masked, texts.type),
            )
        ]

    sanitized_docs = docs.withColumn(text_col, sanitize_utf8(text_col))
    return with_computed_columns(
        sanitized_docs, text_col, mask_batch, f"{quoted(text_col)} string"
    ).select(*map(column, docs.columns))

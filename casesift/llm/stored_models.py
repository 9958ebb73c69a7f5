"""Save and load trained corpus models as tables, so they can be inspected and applied to new data.

Each model is a single ``sources.tables`` table, so saving replaces it atomically. Nothing is pickled.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from casesift.llm.language_counts import LanguageModel
from casesift.llm.pii import PiiModel
from casesift.llm.quality_ranker import Ranker
from casesift.llm.text_features import FEATURE_NAMES
from casesift.llm.url_filter import MAX_MINED_RULES, MinedRule
from casesift.operators.frames import collect_bounded, create_local_df
from casesift.sources.tables import read_table, write_table

_RANKER_SCHEMA = "feature string, weight double, rejected_share double, cut double"
_URL_RULES_SCHEMA = "priority int, tokens array<string>, verdict string, confidence double, support double"
_TAGGER_SCHEMA = (
    "kinds array<string>, triggers string, features map<string, int>, "
    "emissions array<array<double>>, pairs array<array<array<double>>>"
)


def save_ranker(spark: SparkSession, ranker: Ranker, path: str) -> DataFrame:
    """Save one row per ``feature`` with its ``weight`` and the ranker's ``rejected_share`` and ``cut``."""
    rows = [
        (*feature_weight, ranker.rejected_share, ranker.cut)
        for feature_weight in zip(FEATURE_NAMES, ranker.weights, strict=True)
    ]
    return write_table(create_local_df(spark, rows, _RANKER_SCHEMA), path)


def load_ranker(spark: SparkSession, path: str) -> Ranker:
    """Read a saved ranker. One that was fitted on other features than are measured now is refused."""
    rows = collect_bounded(
        read_table(spark, path), len(FEATURE_NAMES), "ranker weights"
    )
    weights = {row.feature: row.weight for row in rows}
    if weights.keys() != set(FEATURE_NAMES):
        raise ValueError(
            f"The ranker in {path} was fitted on other features; fit it again"
        )
    return Ranker(
        tuple(map(weights.get, FEATURE_NAMES)), rows[0].rejected_share, rows[0].cut
    )


def save_url_rules(
    spark: SparkSession, rules: Sequence[MinedRule], path: str
) -> DataFrame:
    """Save one row per mined rule. If several rules match a URL, the lowest ``priority`` value takes precedence."""
    rows = [
        (priority, sorted(tokens), *other_fields)
        for priority, (tokens, *other_fields) in enumerate(rules)
    ]
    return write_table(create_local_df(spark, rows, _URL_RULES_SCHEMA), path)


def load_url_rules(spark: SparkSession, path: str) -> list[MinedRule]:
    rows = sorted(
        collect_bounded(read_table(spark, path), MAX_MINED_RULES, "mined URL rules")
    )
    return [
        MinedRule(frozenset(row.tokens), row.verdict, row.confidence, row.support)
        for row in rows
    ]


def save_tagger(spark: SparkSession, model: PiiModel, path: str) -> DataFrame:
    """Save a PII model as a single row, whose size is bounded by the training sample."""
    row = model._replace(emissions=model.emissions.tolist(), pairs=model.pairs.tolist())
    return write_table(create_local_df(spark, [row], _TAGGER_SCHEMA), path)


def load_tagger(spark: SparkSession, path: str) -> PiiModel:
    [row] = collect_bounded(read_table(spark, path), 1, "personal-data models")
    return PiiModel(
        tuple(row.kinds),
        row.triggers,
        row.features,
        np.array(row.emissions),
        np.array(row.pairs),
    )


def save_languages(spark: SparkSession, model: LanguageModel, path: str) -> DataFrame:
    """Save the model's feature table, plus a null-key header row with its ``languages`` and maximum n-gram order."""
    header_df = create_local_df(
        spark,
        [(model.languages, model.max_ngram)],
        "languages array<string>, level int",
    )
    return write_table(
        model.features.unionByName(header_df, allowMissingColumns=True), path
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    model_df = read_table(spark, path)
    [header] = collect_bounded(model_df.where("key IS NULL"), 1, "language models")
    return LanguageModel(
        header.languages,
        header.level,
        model_df.where("key IS NOT NULL").drop("languages"),
    )

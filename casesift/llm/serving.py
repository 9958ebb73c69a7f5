"""Train the corpus models once and run batch inference on new, unlabelled data.

With saved models, a document gets the same predictions regardless of which batch it arrives in. Inference takes a
single scan and requires no shuffle unless the language model is too large to broadcast.
"""

from pyspark.sql import DataFrame, SparkSession

from casesift.llm import jobs, stored_models
from casesift.llm.language_id import identify_languages
from casesift.llm.pii import fit_pii, mask_pii
from casesift.llm.quality_ranker import rank_quality
from casesift.llm.url_filter import judge_urls
from casesift.llm.url_lists import apply_url_list
from casesift.operators.frames import create_local_df, repartition_if_small
from casesift.sources.catalog import load


def train_models(spark: SparkSession, data_dir: str, models: str) -> DataFrame:
    """Train the quality ranker, language model, PII tagger and URL rules, and save them under ``models``.

    These are the same models that the jobs use when run on ``data_dir``. Returns each saved ``table`` and its ``n_rows``.
    """
    docs = repartition_if_small(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    trained_models = {
        "ranker": (stored_models.save_ranker, jobs.train_ranker(spark, docs, data_dir)),
        "languages": (
            stored_models.save_languages,
            jobs.train_language_model(spark, data_dir),
        ),
        "tagger": (stored_models.save_tagger, fit_pii(docs)),
        "url_rules": (
            stored_models.save_url_rules,
            jobs.train_url_rules(spark, data_dir),
        ),
    }
    row_counts = [
        (name, save(spark, model, f"{models}/{name}").count())
        for name, (save, model) in trained_models.items()
    ]
    return create_local_df(spark, row_counts, "table string, n_rows long")


def judge_documents(spark: SparkSession, path: str, models: str) -> DataFrame:
    """Score the Parquet documents at ``path`` and mask their PII, using only the saved ``models``.

    Returns one row per input row, including duplicates: ``doc_id``, the masked ``text``, ``quality_score``, ``passes``,
    ``lang_pred`` and ``lang_score``. Texts are scored in full before masking; a null text is scored as empty and
    stays null. Other columns are ignored. Empty input produces an empty DataFrame.
    """
    docs = spark.read.parquet(path).select("doc_id", "text")
    scored_df = rank_quality(
        docs,
        stored_models.load_ranker(spark, f"{models}/ranker"),
        passing_score=jobs.PASSING_SCORE,
    )
    scored_df = scored_df.selectExpr(
        "doc_id", "text", "score AS quality_score", "predicted = 1 AS passes"
    )
    classified_df = identify_languages(
        scored_df, stored_models.load_language_model(spark, f"{models}/languages")
    )
    tagger = stored_models.load_tagger(spark, f"{models}/tagger")
    return mask_pii(classified_df.withColumnRenamed("score", "lang_score"), tagger)


def judge_pages(
    spark: SparkSession, path: str, models: str, url_list: str = ""
) -> DataFrame:
    """Allow or block the Parquet pages at ``path`` using the URL list, falling back to the mined rules in ``models``.

    ``url_list`` is the path of a Parquet table of rules, of any size, that replaces the built-in list.
    Returns ``page_id``, ``url`` and the output columns of ``judge_urls`` for every row.
    """
    pages = spark.read.parquet(path).select("page_id", "url")
    mined_rules = stored_models.load_url_rules(spark, f"{models}/url_rules")
    if url_list:
        return apply_url_list(
            judge_urls(pages, (), mined_rules), spark.read.parquet(url_list)
        )
    return judge_urls(pages, jobs.URL_LIST, mined_rules)


JOBS = (train_models, judge_documents, judge_pages)

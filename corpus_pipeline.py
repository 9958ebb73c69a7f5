"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. Every stage except the last preserves its input columns, including extra columns of any name.
Null text is treated as empty, texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casesift.llm import jobs
from casesift.llm.batches import column
from casesift.llm.exact_dedup import drop_exact_duplicates
from casesift.llm.jaccard_join import drop_near_duplicates
from casesift.llm.packing import pack_pieces
from casesift.llm.pii import fit_pii, mask_pii
from casesift.llm.quality_ranker import rank_quality
from casesift.sources.catalog import load
from casesift.sources.scratch import Workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows rejected by the quality ranker. All rows are kept unless both label classes are present."""
    passthrough_struct = F.struct(*map(column, docs.drop("text").columns)).alias(
        "others"
    )
    ranker = jobs.train_ranker(spark, docs, sf_dir)
    scored_df = rank_quality(
        docs.select("text", passthrough_struct),
        ranker,
        passing_score=jobs.PASSING_SCORE,
    )
    return (
        scored_df.where("predicted = 1")
        .select("text", "others.*")
        .select(*map(column, docs.columns))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest ID. Null IDs sort lowest."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by shingle similarity, keeping the smallest ID in each connected component.

    Rows with no words or no ID are always kept.
    """
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with their entity type, and recompute ``n_chars`` if present.

    No rows are dropped, and null text stays null.
    """
    masked = mask_pii(docs, fit_pii(docs))
    return masked.withColumns(
        {
            name: F.length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row: token IDs, their checksum and a position in a training sequence."""
    return pack_pieces(
        jobs.build_training_pieces(docs).withColumn("ids_crc32", F.crc32("ids")),
        jobs.SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising intermediate results as Parquet."""
    docs = load(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace() as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.materialize(stage(spark, docs, sf_dir))
        # Packing materialises its own tokens, so its result stays valid after the workspace is cleaned up.
        return final_stage(spark, docs, sf_dir)

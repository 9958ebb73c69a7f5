"""Helpers for building small synthetic test corpora."""

import os
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from casesift.operators.frames import create_local_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly wh".split(),
    "de": "sch ein ung keit ver ge ich au pf tz ü ö be".split(),
    "fr": "eau oi é è elle ment que ai eux ou ç tre".split(),
}
FUNCTION_WORDS = {
    "en": "the of and to".split(),
    "de": "der die und zu".split(),
    "fr": "le les et des".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "a b\u00a0c\u2003d\x1ce\x0bf\x0cg",
    "😀 é İ ß \x00",
    "y" * 200_000,
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(chance: random.Random, n_words: int, language: str = "en") -> str:
    def generate_word() -> str:
        if chance.random() < 0.3:
            return chance.choice(FUNCTION_WORDS[language])
        punctuation = chance.choice([""] * 8 + [",", "."])
        return (
            "".join(chance.choices(SYLLABLES[language], k=chance.randint(2, 3)))
            + punctuation
        )

    return " ".join(generate_word() for _ in range(n_words))


def junk(chance: random.Random, n_words: int) -> str:
    """Generate low-quality text by corrupting prose with symbols, uppercasing or word repetition."""
    corrupt = chance.choice(
        [
            lambda word: f"{word}$$$",
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word} " * 6,
        ]
    )
    return " ".join(map(corrupt, prose(chance, n_words).split()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words_of(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}

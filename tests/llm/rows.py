"""Small invented documents for the tests of the text operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int) -> str:
    """Words made up for the test, so that texts don't repeat by chance."""
    return " ".join("".join(rng.choices("abcdefghijklmnoprstu", k=rng.randint(2, 7))) for _ in range(words))


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None, str | None]]) -> DataFrame:
    """A documents table of (doc_id, text, source)."""
    return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t)) for i, t, s in texts], DOCUMENT)

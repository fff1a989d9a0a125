"""Small made-up corpora for the tests, with odd rows among them."""

import random

from pyspark.sql import DataFrame, SparkSession


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, very long and unusual texts."""
    return [None, "", " \n\t ", "one", "one", "One", "a\x00b c", "é ü ß", "12 34", "word " * 30_000, "\n" * 50]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """doc_id from 0 and text, with further columns whose names operators use themselves."""
    rows = [(i, t, "x", 1, 2, 3, 4) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, hash string, length long, line_no int, set_id long, score int")

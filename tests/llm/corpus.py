"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

_TO_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER if lower else {})
    )


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edge_case_rows(first_id: int = 9000) -> list[Row]:
    """Return rows with nulls, empty and very long texts, unusual whitespace, and duplicate rows and ids."""
    duplicate_row = (first_id, random_text(-1, 120))
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "Ünï cödé 🙂\x0b\x0cTAB\tend\x00 ",
        "x" * 70_000,
    ]
    return [
        duplicate_row,
        duplicate_row,
        (first_id, random_text(7001, 60)),
        (None, random_text(7002, 60)),
        (None, None),
        (first_id + 1, random_text(7003, 120_000)),
        *enumerate(texts, first_id + 2),
    ]


def documents(
    spark: SparkSession, rows: list[Row], *colliding_columns: str
) -> DataFrame:
    """Build a multi-partition DataFrame, adding columns that collide with an operator's internal names."""
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return docs_df.withColumns({name: lit("mine") for name in colliding_columns})

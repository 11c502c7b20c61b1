"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use themselves, which could collide with input columns.
CONFLICTING_COLUMNS = (
    "document fingerprint words position gram spans score kept shingles digest node component_id "
    "n_words n_tokens token_ids row new host path rule verdict bad good copies"
).split()

_SYLLABLES = "an th er he in on re ed nd ha at en es ti ou ea st or ing ly".split()


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(seed: int, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs or from texts, using their index as id."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    records = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("other") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> list:
    return sorted(
        df.collect(), key=lambda row: (row[id_col] is None, row[id_col] or 0, str(row))
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

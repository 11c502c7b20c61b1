"""Finding known runs of words in a corpus, in one scan and with SQL functions only."""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrata.llm.rows import select_keyed_texts, broadcast_if_small
from fxstrata.sources.scratch import materialize

# A word: a run of digits, a to z, and characters beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """`text` with A to Z, and no other letter, in lower case."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD_PATTERN), 0)


def explode_ngrams(phrases: DataFrame, gram_words: int) -> DataFrame:
    """Each row of `phrases` once for every `gram` of its `words`, with its `offset` and `width`.

    A phrase of fewer than `gram_words` words is a single gram, and an empty one has none.
    """
    length, width = F.size("words"), F.col("width")
    members = (
        F.when(step < width, F.get("words", F.col("offset") + step))
        for step in range(gram_words)
    )
    return (
        phrases.filter(length > 0)
        .withColumn("width", F.least(length, F.lit(gram_words)))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), length - width)))
        .withColumn("gram", F.xxhash64(width, *members))
    )


@dataclass(frozen=True)
class NgramMatches:
    """What one scan found.

    `documents` has the `document` and `n_words` of every input row. `places` has them for every
    occurrence of a `gram`, with its word `position` and the words around it as `context`, which
    begins at word `context_start`.
    """

    documents: DataFrame
    places: DataFrame


def find_ngram_matches(
    docs: DataFrame, grams: DataFrame, before: int, after: int
) -> NgramMatches:
    """Join every rolling gram of `docs` to `grams`, as made by `rolling_grams`.

    Contexts reach from `before` words before a gram's first word to `after` words after it.
    While the distinct hashes of `grams` fit a broadcast, the corpus is not shuffled.
    """
    widths = sorted(
        row.width for row in grams.select("width").distinct().collect()
    ) or [1]
    known = broadcast_if_small(
        grams.select("gram").distinct().withColumn("known", F.lit(True))
    )

    position = F.col("position")
    hashes = (
        F.xxhash64(
            F.lit(width), *(F.get("words", position + step) for step in range(width))
        )
        for width in widths
    )
    context_start = F.greatest(position - before, F.lit(0))
    context = F.slice("words", context_start + 1, position + after - context_start + 1)
    found = materialize(
        select_keyed_texts(docs)
        .select("document", extract_words(F.col("text")).alias("words"))
        .select("*", F.posexplode_outer("words").alias("position", "word"))
        .select("*", F.posexplode(F.array(*hashes)).alias("nth", "gram"))
        .select(
            "document",
            F.size("words").alias("n_words"),
            "position",
            "gram",
            context_start.alias("context_start"),
            context.alias("context"),
            (F.coalesce(position, F.lit(0)) + F.col("nth") == 0).alias(
                "opens_document"
            ),
        )
        .join(known, "gram", "left")
        .filter("known OR opens_document")
    )
    return NgramMatches(
        documents=found.filter("opens_document").select("document", "n_words"),
        places=found.filter("known").drop("known", "opens_document"),
    )

"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage in `STAGES` takes a session, the output of the previous stage, and the dataset
directory, which also contains `labels` and `benchmark`. All but the last preserve the input columns.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATASET OUTPUT

Empty input yields empty output, texts are never truncated, and nulls in other columns pass through.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstrata import build_session
from fxstrata.llm import byte_bpe, decontamination, secrets
from fxstrata.llm.jaccard import JaccardJoin
from fxstrata.llm.quality import CoTraining
from fxstrata.llm.queries import BYTE_RANKS, table, resolve_vocabulary_path
from fxstrata.sources.scratch import ScratchTable


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    return CoTraining().drop_rejected(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by smallest id. Blank texts are not clustered."""
    return JaccardJoin(shingle_words=5, threshold=0.8).drop_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a 10-gram of a benchmark item, or an entire shorter item."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and update `n_chars`. Clean and null texts are unchanged."""
    return secrets.redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and decoded `text`, treating null text as empty."""
    return byte_bpe.round_trip(docs, resolve_vocabulary_path(BYTE_RANKS)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.col("decoded").cast("string").alias("text"),
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to `documents`, writing each result to the shared checkpoint directory."""
    docs = table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = ScratchTable(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("dataset", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Predefined corpus reports, each taking a SparkSession and a dataset directory.

The directory holds `documents`, `benchmark`, `labels`, `embeddings` and `pages` as `NAME.parquet`.
Large outputs, such as token ids and spans, are reported as digests for comparison across runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstrata.llm import (
    byte_bpe,
    decontamination,
    licenses,
    pii,
    secrets,
    url_reputation,
)
from fxstrata.llm.embedding_dedup import find_near_duplicate_vectors
from fxstrata.llm.jaccard import JaccardJoin
from fxstrata.llm.license_templates import CORE_NAMES, TEMPLATES
from fxstrata.llm.pii_labelers import PII_TYPES
from fxstrata.llm.quality import CoTraining
from fxstrata.llm.spans import format_spans
from fxstrata.llm.token_counts import count_tokens
from fxstrata.llm.url_reputation import Rule

# Vocabulary file names, resolved against the TOKENIZER_DIR environment variable by default.
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    docs = table(spark, data_dir, "documents")
    ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return byte_bpe.round_trip(
        docs, resolve_vocabulary_path(BYTE_RANKS, tokenizer_dir)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_budget(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds a 4,096-token context."""
    docs = table(spark, data_dir, "documents")
    return count_tokens(
        docs, resolve_vocabulary_path(PIECE_MODEL, tokenizer_dir), limit=4096
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at 0.95 cosine similarity, its group and a representative flag."""
    return find_near_duplicate_vectors(
        table(spark, data_dir, "embeddings"), threshold=0.95
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    jaccard_join = JaccardJoin(shingle_words=4, threshold=0.85)
    return jaccard_join.groups(table(spark, data_dir, "documents")).drop("document")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overall and per-view quality probabilities and its `kept` flag."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels")
    return CoTraining().score(docs, labels).drop("document")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of MIT, Apache or GPL mentions."""
    core_indices = [TEMPLATES.index(template) for template in CORE_NAMES]
    scanned_df = licenses.scan_licenses(table(spark, data_dir, "documents"))
    core_spans = F.filter("spans", lambda span: span["template"].isin(core_indices))
    return scanned_df.withColumn("named", core_spans).select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.first_word").cast("long").alias("first_word"),
        F.array_max("named.first_word").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("named.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed by `URL_RULES`, falling back to its host's spam rate."""
    pages = table(spark, data_dir, "pages")
    return url_reputation.filter_urls(
        pages, url_reputation.label_spam_pages(pages), URL_RULES
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts per known format, along with all detected spans."""
    scanned_df = secrets.scan_secrets(table(spark, data_dir, "documents"))
    return _build_span_report(scanned_df, [rule.kind for rule in secrets.RULES])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched word count and items."""
    contamination_df = decontamination.find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts per rule-based type, along with all detected spans."""
    scanned_df = pii.scan_pii(table(spark, data_dir, "documents"))
    return _build_span_report(
        scanned_df, [pii_type.name for pii_type in PII_TYPES if pii_type.by_rule]
    )


def _build_span_report(scanned_df: DataFrame, kinds: list[str]) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    return scanned_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )

"""Helpers for document keys and joins on skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrata.operators.joins import fits_broadcast, lookup
from fxstrata.sources.scratch import materialize


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a key for joining results back to their row, even if `doc_id` is null or duplicated."""
    return F.struct(
        "doc_id", F.xxhash64("doc_id", text_or_empty()).alias("fingerprint")
    )


def key_field_ddl(df: DataFrame) -> str:
    """Return the DDL field definition for the `document` column of `df`."""
    return f"document {df.schema['document'].dataType.simpleString()}"


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the `document` key and `text` to avoid column name collisions."""
    return docs.select(document_key().alias("document"), text_or_empty().alias("text"))


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose key is not in the `document` column of `excluded_df`."""
    return _filter_by_document_key(docs, excluded_df, "left_anti")


def deduplicate_documents(docs: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Keep one row of `docs` per `document` key in `duplicates_df`. Other rows are not shuffled."""
    if duplicates_df.isEmpty():
        return docs
    matched_df = _filter_by_document_key(docs, duplicates_df, "left_semi").select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    deduplicated_df = matched_df.dropDuplicates(["document"]).select("row.*")
    return exclude_documents(docs, duplicates_df).union(deduplicated_df)


def _filter_by_document_key(
    docs: DataFrame, filter_df: DataFrame, how: str
) -> DataFrame:
    keys_df = broadcast_if_small(filter_df.select("document")).alias("chosen")
    return docs.join(keys_df, document_key() == F.col("chosen.document"), how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if its row count is small enough. Assumes narrow rows."""
    return F.broadcast(df) if fits_broadcast(df) else df


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Left-join `df` to `lookup_df` (one row per `key`), salting hot keys to reduce skew.

    A key is hot if it has more rows than an average shuffle partition. There are therefore
    fewer hot keys than partitions, which bounds the size of their broadcast.
    """
    rows_per_partition = df.count() // get_shuffle_partitions(df) + 1
    salt_counts = df.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_partition).alias("salts")
    )
    hot_keys = F.broadcast(materialize(salt_counts.filter("salts > 1")))
    n_salts = F.coalesce("salts", F.lit(1))
    salted_df = df.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), n_salts)
    )
    replicated_df = lookup_df.join(hot_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return lookup(
        salted_df.drop("salts"), replicated_df.drop("salts"), [key, "salt"]
    ).drop("salt")

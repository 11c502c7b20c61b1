"""Compute 64-bit word shingle hashes and count the shingles shared between documents."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrata.llm.batches import (
    to_list_array,
    map_blocks,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from fxstrata.llm.rows import key_field_ddl, get_shuffle_partitions

# Approximate bytes of text per shard. A shard's shingles are counted in one task's memory.
SHARD_TEXT_BYTES = 8 * 2**20

# Use one task per shard, up to this limit or the session's shuffle partition count, whichever is
# larger. Beyond that, each task processes several shards sequentially.
SHARD_TASKS = 20_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes of `texts` and each text's offsets into them.

    Texts are split on ASCII whitespace, and only A to Z are lowercased.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary())
    non_empty = pc.binary_length(words).to_numpy() > 0
    words = words.dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return (
        hashes.take(words.indices.to_numpy()[non_empty]),
        lengths_to_offsets(non_empty)[word_lists.offsets],
    )


def build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return the `document` key and sorted, distinct `shingles` of each `select_keyed_texts` row.

    A text with fewer than `shingle_words` words yields one shingle, or none if it has no words.
    """

    def shingle_block(block: pa.RecordBatch) -> pa.Table:
        shingles = to_list_array(*_hash_shingles(block["text"], shingle_words))
        return pa.table({"document": block["document"], "shingles": shingles})

    return map_blocks(
        texts, shingle_block, f"{key_field_ddl(texts)}, shingles array<long>"
    )


def count_shared_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count total and shared shingles per `fingerprint` in the output of `select_keyed_texts`.

    Returns `fingerprint`, `rows`, `document`, `n_shingles` and `n_shared`, the number of shingles
    that also occur in another row. Shingles are shuffled as a shard id plus only 32 more hash bits,
    so collisions can make `n_shared` slightly too high, but never too low. Shingles are
    deduplicated per block first, so even a hot key is shuffled at most once per block.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(text_bytes // SHARD_TEXT_BYTES, get_shuffle_partitions(texts))
    num_tasks = min(num_shards, max(SHARD_TASKS, get_shuffle_partitions(texts)))
    counts_schema = (
        f"{key_field_ddl(texts)}, fingerprint long, n_shingles long, n_shared long"
    )
    # A retried task must produce the same blocks, or its shard payloads would not match its counts.
    sharded = map_blocks(
        texts.sortWithinPartitions("document.fingerprint"),
        lambda block: _count_and_shard_shingles(block, shingle_words, num_shards),
        f"{counts_schema}, shard int, keys array<int>, senders array<long>",
    )
    return (
        sharded.repartitionById(num_tasks, F.col("shard"))
        .groupBy("shard")
        .applyInArrow(_count_shard, counts_schema)
        .groupBy("fingerprint")
        .agg(
            F.count("n_shingles").alias("rows"),
            F.min("document.doc_id").alias("doc_id"),
            F.min("n_shingles").alias("n_shingles"),
            F.sum("n_shared").alias("n_shared"),
        )
        .withColumn("document", F.struct("doc_id", "fingerprint"))
        .drop("doc_id")
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = hash_words(texts)
    words_left = offsets[1:][offsets_to_parent_indices(offsets)] - np.arange(len(words))
    hashes = words
    for step in range(1, shingle_words):
        extended = (hashes ^ hashes >> np.uint64(29)) * _HASH_MULTIPLIER + np.roll(
            words, -step
        )
        hashes = np.where(words_left > step, extended, hashes)

    shingle_sets = []
    for start, end in pairwise(offsets):
        stop = max(end - shingle_words + 1, min(start + 1, end))
        shingles = np.sort(hashes[start:stop].view(np.int64))
        shingle_sets.append(shingles[_run_start_mask(shingles)])
    return np.concatenate(shingle_sets), lengths_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def _first_and_singleton_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for one occurrence of each distinct value and for values that occur once."""
    order = np.argsort(values)
    is_start = _run_start_mask(values[order])
    is_first = np.empty_like(is_start)
    is_singleton = np.empty_like(is_start)
    is_first[order], is_singleton[order] = is_start, is_start & np.roll(is_start, -1)
    return is_first, is_singleton


def _count_and_shard_shingles(
    block: pa.RecordBatch, shingle_words: int, num_shards: int
) -> pa.Table:
    """Return each text's block-local counts, plus one payload of distinct shingles per shard.

    A shingle carries its source fingerprint only if it was not already counted as shared.
    """
    shingles, offsets = _hash_shingles(block["text"], shingle_words)
    fingerprints = block["document"].field("fingerprint").to_numpy()
    row_indices = offsets_to_parent_indices(offsets)
    is_first, is_singleton = _first_and_singleton_masks(shingles)
    counts = {
        "document": block["document"],
        "fingerprint": fingerprints,
        "n_shingles": np.diff(offsets),
        "n_shared": np.bincount(row_indices[~is_singleton], minlength=len(block)),
        "shard": (fingerprints % num_shards).astype(np.int32),
    }

    shard = ((shingles[is_first] >> 32) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    shard_order = np.argsort(shard, kind="stable")
    indices = np.flatnonzero(is_first)[shard_order]
    shard = shard[shard_order]
    bounds = np.append(np.flatnonzero(_run_start_mask(shard)), len(indices))
    payloads = {
        "shard": shard[bounds[:-1]].astype(np.int32),
        "keys": to_list_array(shingles[indices].astype(np.int32), bounds),
        "senders": to_list_array(
            pa.array(fingerprints[row_indices[indices]], mask=~is_singleton[indices]),
            bounds,
        ),
    }
    return pa.concat_tables(
        [pa.table(counts), pa.table(payloads)], promote_options="default"
    )


def _count_shard(shard: pa.Table) -> pa.Table:
    """Return the block-local counts, plus `n_shared` increments for cross-block matches."""
    _, is_singleton = _first_and_singleton_masks(
        pc.list_flatten(shard["keys"]).to_numpy()
    )
    fingerprints = (
        pc.list_flatten(shard["senders"]).filter(pa.array(~is_singleton)).drop_null()
    )
    counts = shard.select(
        ["document", "fingerprint", "n_shingles", "n_shared"]
    ).drop_null()
    increments = pa.table(
        {"fingerprint": fingerprints, "n_shared": np.ones(len(fingerprints), np.int64)}
    )
    return pa.concat_tables([counts, increments], promote_options="default")

"""Feature extraction for the quality classifier's two views: content and metadata.

The content view uses character and word statistics. The metadata view uses only the page's origin
and structure: source, language, size, line count and compression ratio.
"""

import string
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrata.llm.batches import (
    map_blocks,
    offsets_to_parent_indices,
    to_bytes_and_offsets,
    to_binary_array,
)
from fxstrata.llm.rows import document_key, key_field_ddl, text_or_empty
from fxstrata.llm.shingles import hash_words

VIEWS = ("content", "metadata")

WORD_BUCKETS = 64
SOURCE_BUCKETS = 32
LANGUAGE_BUCKETS = 8

# ASCII character groups. Two extra groups cover the remaining symbols and non-ASCII bytes.
_CHAR_GROUPS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:?'\"",
)
_N_CHAR_GROUPS = len(_CHAR_GROUPS) + 2
_CODEPOINT_TO_GROUP = {
    ord(char): i for i, group in enumerate(_CHAR_GROUPS) for char in group
}
_BYTE_TO_GROUP = np.uint8(
    [
        _CODEPOINT_TO_GROUP.get(byte, len(_CHAR_GROUPS) + (byte > 127))
        for byte in range(256)
    ]
)


def extract_features(docs: DataFrame) -> DataFrame:
    """Return each row's `document` key, `blank` flag and both `VIEWS` as packed float16 vectors."""

    def hash_to_bucket(col_name: str, n_buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(col_name if col_name in docs.columns else F.lit(None)),
            F.lit(n_buckets),
        )

    input_df = docs.select(
        document_key().alias("document"),
        text_or_empty().alias("text"),
        hash_to_bucket("source", SOURCE_BUCKETS).alias("source"),
        hash_to_bucket("lang", LANGUAGE_BUCKETS).alias("lang"),
    )

    def extract_block_features(block: pa.RecordBatch) -> pa.Table:
        word_hashes, word_offsets = hash_words(block["text"])
        views = _content_features(block, word_hashes, word_offsets), _metadata_features(
            block, np.diff(word_offsets)
        )
        columns = {"document": block["document"], "blank": np.diff(word_offsets) == 0}
        return pa.table(columns | dict(zip(VIEWS, map(_pack_features, views))))

    schema = (
        f"{key_field_ddl(input_df)}, blank boolean, content binary, metadata binary"
    )
    return map_blocks(input_df, extract_block_features, schema)


def unpack_features(packed: pa.Array) -> np.ndarray:
    """Unpack one view column from `extract_features` into a feature matrix."""
    return (
        to_bytes_and_offsets(packed)[0]
        .view("<f2")
        .reshape(len(packed), -1)
        .astype(np.float64)
    )


def _pack_features(matrix: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(matrix, "<f2").view(np.uint8)
    return to_binary_array(data.ravel(), np.arange(len(data) + 1) * data.shape[1]).cast(
        pa.binary()
    )


def _content_features(
    block: pa.RecordBatch, word_hashes: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Compute character-group bigram frequencies, a hashed bag of words and word repeat rates."""
    data, offsets = to_bytes_and_offsets(block["text"])
    groups = _BYTE_TO_GROUP.take(data)
    bigram_ids = groups * _N_CHAR_GROUPS + np.roll(groups, 1)
    bigram_counts = [
        np.bincount(bigram_ids[start + 1 : end], minlength=_N_CHAR_GROUPS**2)
        for start, end in pairwise(offsets)
    ]

    bucket_ids = offsets_to_parent_indices(word_offsets) * WORD_BUCKETS + (
        word_hashes % WORD_BUCKETS
    ).astype(np.int64)
    bucket_counts = np.bincount(
        bucket_ids, minlength=len(block) * WORD_BUCKETS
    ).reshape(len(block), -1)
    repeat_counts = [
        (
            np.count_nonzero(np.diff(hashes) == 0),
            np.count_nonzero(np.diff(np.sort(hashes)) == 0),
        )
        for hashes in np.split(word_hashes, word_offsets[1:-1])
    ]
    n_bytes, n_words = (
        np.maximum(np.diff(bounds), 1)[:, None] for bounds in (offsets, word_offsets)
    )
    return np.hstack(
        [
            np.sqrt(bigram_counts / n_bytes),
            np.sqrt(bucket_counts / n_words),
            repeat_counts / n_words,
        ]
    )


def _metadata_features(block: pa.RecordBatch, n_words: np.ndarray) -> np.ndarray:
    """Compute one-hot source and language buckets, size statistics and their pairwise products."""
    data, offsets = to_bytes_and_offsets(block["text"])
    pages = np.split(data, offsets[1:-1])
    log_size = np.log1p(np.diff(offsets))
    log_lines = np.log1p([np.count_nonzero(page == ord("\n")) for page in pages])
    log_compressed = np.log1p(
        [len(zlib.compress(page, 1, -zlib.MAX_WBITS)) for page in pages]
    )
    log_words = np.log(np.maximum(n_words, 1))
    size_stats = np.column_stack(
        [
            log_size / 8,
            (log_size - log_lines) / 4,
            log_size - log_words,
            log_size - log_compressed,
        ]
    )
    i, j = np.triu_indices(size_stats.shape[1])
    one_hot = (
        np.eye(SOURCE_BUCKETS)[block["source"]],
        np.eye(LANGUAGE_BUCKETS)[block["lang"]],
    )
    return np.hstack([*one_hot, size_stats, size_stats[:, i] * size_stats[:, j]])

"""Byte-level BPE encoding and decoding using the merge ranks of a `.tiktoken` file.

Tasks pre-tokenize a block of texts at a time, run BPE once per distinct piece, and gather the
ids with vectorized operations. Nothing is shuffled, and only the vocabulary is broadcast.
"""

import base64
from collections.abc import Callable
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrata.llm.batches import (
    to_list_array,
    map_blocks,
    lengths_to_offsets,
    to_bytes_and_offsets,
    to_binary_array,
)
from fxstrata.llm.merging import MERGED_SENTINEL, PairTable, PieceCache, merge_pairs
from fxstrata.llm.pretokenize import codepoint_classes, piece_offsets
from fxstrata.llm.rows import text_or_empty

_ENCODED_SCHEMA = "token_ids array<int>, token_offsets array<int>"

_Columns = dict[str, pa.Array]


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Tokenize `text`, returning `doc_id`, `token_ids` and `token_offsets` (start byte offsets).

    The ids match tiktoken's `encode_ordinary`, so special tokens are treated as ordinary text.

    Null or empty text yields no tokens, and invalid UTF-8 is replaced with U+FFFD. Texts are
    never truncated. Null and duplicate document ids pass through. Other columns are ignored.
    """
    return _apply_tokenizer(
        _select_utf8_texts(docs), _encode_batch, ranks_file, _ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Decode `token_ids` to bytes, returning `doc_id` and `decoded`.

    A null array yields empty bytes and null ids are skipped. An out-of-vocabulary id is an error.
    """
    ids = F.array_compact(F.coalesce("token_ids", F.array())).alias("token_ids")
    return _apply_tokenizer(
        encoded.select("doc_id", ids), _decode_batch, ranks_file, "decoded binary"
    )


def round_trip(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encode and decode in a single pass, returning the columns of `encode` plus `decoded`."""

    def encode_and_decode(texts: pa.Array, vocabulary: SimpleNamespace) -> _Columns:
        encoded = _encode_batch(texts, vocabulary)
        return encoded | _decode_batch(encoded["token_ids"], vocabulary)

    return _apply_tokenizer(
        _select_utf8_texts(docs),
        encode_and_decode,
        ranks_file,
        f"{_ENCODED_SCHEMA}, decoded binary",
    )


def _select_utf8_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))


def _apply_tokenizer(
    df: DataFrame,
    func: Callable[[pa.Array, SimpleNamespace], _Columns],
    ranks_file: str,
    output_schema: str,
) -> DataFrame:
    """Replace the second column of `df` with the `output_schema` columns `func` derives from it."""
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(
        _load_vocabulary(ranks_file)
    )
    (_, id_type), (input_column, _) = df.dtypes

    def process_block(block: pa.RecordBatch) -> pa.Table:
        return pa.table(
            {"doc_id": block["doc_id"]}
            | func(block[input_column], broadcast_vocabulary.value)
        )

    return map_blocks(
        df, process_block, f"doc_id {id_type}, {output_schema}", input_column
    )


def _load_vocabulary(ranks_file: str) -> SimpleNamespace:
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError(f"the ranks of {ranks_file} do not count up from 0")
    tokens = sorted(ranks, key=ranks.get)
    return SimpleNamespace(
        ranks=ranks,
        tokens=pa.array(tokens, pa.large_binary()),
        lengths=np.array([len(token) for token in tokens], np.int32),
        classes=codepoint_classes(),
        pairs=PairTable(ranks),
        cache=PieceCache(pa.list_(pa.int32())),
    )


def _encode_batch(texts: pa.Array, vocabulary: SimpleNamespace) -> _Columns:
    ranks = vocabulary.ranks

    def encode_short_pieces(pieces: pa.Array) -> pa.Array:
        piece_bytes, offsets = to_bytes_and_offsets(pieces)
        merged_ids = vocabulary.pairs.merge(piece_bytes, offsets)
        # A piece found in the vocabulary is a single token, even if BPE merges would not produce it.
        exact_match_ids = (
            pc.index_in(pieces, vocabulary.tokens).fill_null(MERGED_SENTINEL).to_numpy()
        )
        in_vocabulary = exact_match_ids != MERGED_SENTINEL
        merged_ids[np.repeat(in_vocabulary, np.diff(offsets))] = MERGED_SENTINEL
        merged_ids[offsets[:-1][in_vocabulary]] = exact_match_ids[in_vocabulary]
        is_token_start = merged_ids != MERGED_SENTINEL
        return to_list_array(
            merged_ids[is_token_start].astype(np.int32),
            lengths_to_offsets(is_token_start)[offsets],
        )

    def encode_long_piece(piece: bytes) -> list[int]:
        tokens = [piece] if piece in ranks else merge_pairs(piece, ranks)
        return [ranks[token] for token in tokens]

    data, text_offsets = to_bytes_and_offsets(texts)
    piece_boundaries = piece_offsets(data, text_offsets, vocabulary.classes)
    pieces = to_binary_array(data, piece_boundaries).dictionary_encode()
    ids_by_distinct_piece = vocabulary.cache.results(
        pieces.dictionary, encode_short_pieces, encode_long_piece
    )
    ids_by_piece = ids_by_distinct_piece.take(pieces.indices)

    ids = ids_by_piece.flatten()
    list_offsets = ids_by_piece.offsets.to_numpy()[
        np.searchsorted(piece_boundaries, text_offsets)
    ]
    offsets_in_block = lengths_to_offsets(vocabulary.lengths.take(ids.to_numpy()))[:-1]
    offsets_in_text = offsets_in_block - np.repeat(
        text_offsets[:-1], np.diff(list_offsets)
    )
    return {
        "token_ids": to_list_array(ids, list_offsets),
        "token_offsets": to_list_array(offsets_in_text.astype(np.int32), list_offsets),
    }


def _decode_batch(token_ids: pa.Array, vocabulary: SimpleNamespace) -> _Columns:
    data, token_offsets = to_bytes_and_offsets(
        vocabulary.tokens.take(token_ids.flatten())
    )
    list_offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy())
    return {
        "decoded": to_binary_array(data, token_offsets[list_offsets]).cast(pa.binary())
    }

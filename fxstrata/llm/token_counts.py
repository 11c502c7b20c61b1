"""Count tokens for a SentencePiece BPE model without encoding most of the text.

Two optimisations are precomputed from the vocabulary before any text is read:

- A token cannot span two bytes that are never adjacent in a vocabulary entry. Splitting between
  them gives pre-tokens whose counts sum to the exact total.
- Applying BPE merges to a vocabulary entry does not always yield that single token, so each entry
  is checked. A pre-token equal to an entry that does is counted as 1, and only the rest are merged.
"""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrata.llm.batches import (
    map_blocks,
    lengths_to_offsets,
    to_bytes_and_offsets,
    to_binary_array,
)
from fxstrata.llm.merging import MERGED_SENTINEL, PairTable, PieceCache, merge_pairs
from fxstrata.llm.rows import text_or_empty

_SPACE_MARKER = "▁"

# Text whose token count changes if the model normalises its input or lacks byte fallback.
_VALIDATION_TEXT = "  Two  spaces,\ttab\nＡ é \U000e0041 "


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `n_tokens` and `over_limit` flag.

    Counts match the length of sentencepiece's `encode` output, with no BOS or EOS token and with
    special tokens treated as plain text. Raises `ValueError` unless the model is BPE with byte
    fallback and no normalisation. Requires no shuffle.

    Null or empty texts have 0 tokens, and invalid UTF-8 is replaced with U+FFFD. Texts are not
    truncated. Null and duplicate ids pass through. Other columns are ignored.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        load_validated_vocabulary(model_file)
    )
    text = F.make_valid_utf8(text_or_empty())
    prefixed_text = F.concat(
        F.lit(" "), F.replace(text, F.lit(_SPACE_MARKER), F.lit(" "))
    )
    input_df = docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        F.when(text_or_empty() != "", prefixed_text).otherwise("").alias("text"),
    )

    def count_block(block: pa.RecordBatch) -> pa.Table:
        counts = pa.array(_count_text_tokens(block["text"], broadcast_vocab.value))
        return pa.table(block).drop_columns("text").append_column("n_tokens", counts)

    counts_df = map_blocks(
        input_df, count_block, input_df.drop("text").schema.add("n_tokens", "long")
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def load_validated_vocabulary(model_file: str) -> SimpleNamespace:
    """Validate the model and return its merge `ranks`, `whole` tokens and `joinable` byte pairs."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ranks = {
        model.id_to_piece(token).replace(_SPACE_MARKER, " "): -model.get_score(token)
        for token in range(model.get_piece_size())
        if not any(is_reserved(token) for is_reserved in reserved_checks)
    }
    token_counts = {
        piece: _count_piece_tokens(piece, ranks)
        for piece in [*ranks, f" {_VALIDATION_TEXT}"]
    }

    words = [piece for piece in token_counts if piece.startswith(" ") and piece != " "]
    expected = model.encode([word[1:] for word in words], num_threads=1)
    if [token_counts[word] for word in words] != [len(tokens) for tokens in expected]:
        raise ValueError(
            f"{model_file} is no BPE model with byte fallback and unnormalised text"
        )

    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for piece in map(str.encode, ranks):
        joinable[list(piece[:-1]), list(piece[1:])] = True
    single_token_pieces = [
        piece.encode() for piece in ranks if token_counts[piece] == 1
    ]
    return SimpleNamespace(
        ranks=ranks,
        whole=pa.array(single_token_pieces, pa.large_binary()),
        joinable=joinable,
        pairs=PairTable(ranks),
        cache=PieceCache(pa.int64()),
    )


def _count_piece_tokens(piece: str, ranks: dict[str, float]) -> int:
    return sum(
        1 if part in ranks else len(part.encode()) for part in merge_pairs(piece, ranks)
    )


def _count_piece_tokens_batch(
    pieces: pa.Array, vocabulary: SimpleNamespace
) -> pa.Array:
    """Vectorised `_count_piece_tokens` for short pieces. Unknown characters use byte fallback."""
    data, offsets = to_bytes_and_offsets(pieces)
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    bounds = np.searchsorted(char_starts, offsets)
    parts = vocabulary.pairs.merge(code_points, bounds)
    byte_widths = np.diff(char_starts, append=len(data))
    counts = np.where(
        parts < len(vocabulary.ranks), parts != MERGED_SENTINEL, byte_widths
    )
    return pa.array(np.diff(lengths_to_offsets(counts)[bounds]))


def _count_text_tokens(texts: pa.Array, vocabulary: SimpleNamespace) -> np.ndarray:
    data, text_offsets = to_bytes_and_offsets(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable.take(
        data[:-1].astype(np.uint16) * 256 + data[1:]
    )
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    pieces = to_binary_array(data, piece_offsets).dictionary_encode()

    merge_indices = pc.indices_nonzero(
        pc.invert(pc.is_in(pieces.dictionary, vocabulary.whole))
    )
    counts = np.ones(len(pieces.dictionary), np.int64)
    counts[merge_indices.to_numpy()] = vocabulary.cache.results(
        pieces.dictionary.take(merge_indices),
        lambda short_pieces: _count_piece_tokens_batch(short_pieces, vocabulary),
        lambda long_piece: _count_piece_tokens(long_piece.decode(), vocabulary.ranks),
    ).to_numpy()
    cumulative_counts = lengths_to_offsets(counts.take(pieces.indices.to_numpy()))
    return np.diff(cumulative_counts[np.searchsorted(piece_offsets, text_offsets)])

r"""Vectorised pre-tokenizer that splits text into the pieces byte-level BPE encodes independently.

The boundaries match those of the standard split pattern,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but no regex runs on the text. Encoding the lookahead in each code point's character class reduces
the pattern to a small finite-state machine. Each class defines a state transition function, and
function composition is associative, so a parallel prefix scan gives the state at every position.
"""

import sys

import numpy as np
import tiktoken

# LAST_* is whitespace followed by non-whitespace, QUOTE_n is an apostrophe followed by an n-letter
# contraction suffix, and BREAK is the separator between texts.
CLASSES = (
    OTHER,
    LETTER,
    NUMBER,
    BLANK,
    LAST_BLANK,
    LAST_SPACE,
    QUOTE_1,
    QUOTE_2,
    BREAK,
) = range(9)
STATES = (
    FRESH,
    IN_OTHERS,
    IN_LETTERS,
    IN_NUMBERS,
    IN_BLANKS,
    SPACED,
    NEEDS_1,
    NEEDS_2,
) = range(8)

_BREAK_CODEPOINT = sys.maxunicode + 1


def codepoint_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    The set of letters depends on the Unicode version. Classes come from tiktoken rather than
    Python's older tables so that newer scripts are split as models trained with tiktoken expect.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000:_BREAK_CODEPOINT]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    class_table = np.full(_BREAK_CODEPOINT + 1, OTHER, np.uint8)
    for class_id, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (BLANK, r"\s")):
        encoding = tiktoken.Encoding(
            "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        class_table[_decode_codepoints(bytes(encoding.encode_ordinary(all_chars)))] = (
            class_id
        )
    class_table[_BREAK_CODEPOINT] = BREAK
    return class_table


def piece_offsets(
    data: np.ndarray, offsets: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return each piece's start offset in `data`, then the end offset. `offsets` delimit texts."""
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    codepoints = np.insert(
        _decode_codepoints(data.tobytes()),
        np.searchsorted(char_starts, offsets),
        _BREAK_CODEPOINT,
    )
    class_ids = _with_lookahead(codepoints, class_table.take(codepoints))
    is_piece_start = _look_up(
        _STARTS_PIECE, _scan_states(class_ids)[:-1], class_ids[1:]
    )
    return np.append(char_starts[is_piece_start[class_ids[1:] != BREAK]], len(data))


def _decode_codepoints(utf8: bytes) -> np.ndarray:
    return np.frombuffer(utf8.decode().encode("utf-32-le"), "<u4")


def _with_lookahead(codepoints: np.ndarray, class_ids: np.ndarray) -> np.ndarray:
    last_blanks = np.flatnonzero((class_ids[:-1] == BLANK) & (class_ids[1:] < BLANK))
    class_ids[last_blanks] = np.where(
        codepoints[last_blanks] == ord(" "), LAST_SPACE, LAST_BLANK
    )

    quote_indices = np.flatnonzero(codepoints == ord("'"))
    for suffix in ("s", "t", "re", "ve", "m", "ll", "d"):
        match_indices = quote_indices
        for offset, letter in enumerate(suffix, start=1):
            match_indices = match_indices[
                codepoints[match_indices + offset] == ord(letter)
            ]
        class_ids[match_indices] = QUOTE_1 if len(suffix) == 1 else QUOTE_2
    return class_ids


def _transition(state: int, class_id: int) -> tuple[int, bool]:
    """Return the next state for a code point of class `class_id`, and whether it starts a piece."""
    if class_id == LETTER and state in (NEEDS_1, NEEDS_2):
        return (NEEDS_1 if state == NEEDS_2 else FRESH), False
    if class_id in (QUOTE_1, QUOTE_2) and state not in (IN_OTHERS, SPACED):
        return (NEEDS_1 if class_id == QUOTE_1 else NEEDS_2), True
    if class_id == BLANK:
        return IN_BLANKS, state != IN_BLANKS
    if class_id in (LAST_SPACE, LAST_BLANK, BREAK):
        return (SPACED if class_id == LAST_SPACE else FRESH), True
    next_state = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(class_id, IN_OTHERS)
    return next_state, state not in (next_state, SPACED)


def _build_transition_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return each class's transition function id and the function composition table.

    Every function that a sequence of classes can produce gets an id. Constant functions come
    first, so the id of each equals the state it returns.
    """
    functions = [(state,) * len(STATES) for state in STATES]

    def register(function: tuple[int, ...]) -> int:
        if function not in functions:
            functions.append(function)
        return functions.index(function)

    function_ids = [
        register(tuple(_transition(state, class_id)[0] for state in STATES))
        for class_id in CLASSES
    ]
    compositions: list[list[int]] = []
    while len(compositions) < len(known := list(functions)):
        compositions = [
            [register(tuple(g[s] for s in f)) for g in known] for f in known
        ]
    return np.array(function_ids, np.uint8), np.array(compositions, np.uint8)


_FUNCTION_OF_CLASS, _FIRST_THEN = _build_transition_tables()
_STARTS_PIECE = np.array(
    [[_transition(state, class_id)[1] for class_id in CLASSES] for state in STATES]
)


def _scan_states(class_ids: np.ndarray) -> np.ndarray:
    """Compute the state at each position with a prefix scan over the transition functions.

    The stride doubles until every composition is constant, which holds once it includes a BREAK.
    """
    function_ids = _FUNCTION_OF_CLASS.take(class_ids)
    stride = 1
    while function_ids.max() >= len(STATES):
        function_ids[stride:] = _look_up(
            _FIRST_THEN, function_ids[:-stride], function_ids[stride:]
        )
        stride *= 2
    return function_ids


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows.astype(np.uint16) * table.shape[1] + columns)

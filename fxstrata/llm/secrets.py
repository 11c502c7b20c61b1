"""Secret scans by known formats and by sliding-window entropy, with SQL functions only.

Random keys use their alphabet far more evenly than words do. Each run of one character class is
therefore measured by the highest Shannon entropy of any window in it, so that a dull prefix or
padding cannot hide a key. The scan is one projection: nothing is shuffled.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrata.llm.rows import text_or_empty
from fxstrata.llm.spans import (
    bind,
    sort_and_prune_spans,
    find_matches,
    redact,
    make_span,
)


@dataclass(frozen=True)
class Rule:
    """Every match of `pattern` is a secret if its `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """A run over `alphabet` is a secret if some `window` of it has `min_bits` per character."""

    alphabet: str
    window: int
    min_bits: float


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

BASE64 = CharacterClass(
    string.ascii_letters + string.digits + "+/_-", window=24, min_bits=4.0
)
BASE36 = CharacterClass(string.ascii_uppercase + string.digits, window=20, min_bits=3.5)
HEX = CharacterClass(string.hexdigits, window=24, min_bits=3.0)
CHARACTER_CLASSES = (BASE64, BASE36, HEX)

# Varied strings that are no secret: numbers, words, names made of words, UUIDs, placeholders and
# spelt-out alphabets.
ALLOW_LIST = (
    r"^[0-9]++$",
    r"^[A-Z]?[a-z]++(?:[A-Z][a-z]++)*+[0-9]{0,4}$",
    r"^[+/_-]*+(?:(?:(?:[A-Z]?[a-z]{2,}+)++|[a-z]|[A-Z]++|[0-9])[0-9]*+(?:[+/_-]++|$))++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)example|placeholder|changeme|dummy|xxxxxx",
    r"(?i)abcdefgh|01234567",
)


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """The `doc_id` of each row and the `spans` of the secrets in its `text`.

    Matches of `RULES` are always listed, with `by_rule` set. Runs of `classes` are added with
    the kind `entropy` and their bits per character as `score`, unless a pattern of `allow_list`
    is found in them or other spans cover them.

    A null or empty text has no spans. Texts are read whole. Each row is judged alone, so null
    and repeated ids pass through. Other columns are ignored.
    """
    return docs.select(
        "doc_id", secret_spans(text_or_empty(), classes, allow_list).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[SECRET]", **options: Sequence
) -> DataFrame:
    """`docs` with `marker` in place of each secret. Clean and null texts stay as they are."""
    return redact(docs, secret_spans(text_or_empty(), **options), marker)


def secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """The spans of `scan_secrets` for any column of text."""
    by_rule = (_rule_spans(text, rule, rank) for rank, rule in enumerate(RULES))
    by_entropy = (
        _entropy_spans(text, characters, rank, allow_list)
        for rank, characters in enumerate(classes, start=len(RULES))
    )
    return sort_and_prune_spans(*by_rule, *by_entropy)


def peak_entropy(value: Column, characters: CharacterClass) -> Column:
    """The most bits per character in any window of `value`; null if it is shorter than one.

    A window with the counts c has log2(w) - sum(c log2 c) / w bits. Sliding on changes two of the
    counts, so the counts and that sum are carried along instead of being taken anew.
    """
    window = characters.window
    weights = [
        count * math.log2(count) if count else 0.0 for count in range(window + 1)
    ]
    # What the sum gains when a count rises from its index.
    rise = F.lit([above - below for below, above in zip(weights, weights[1:])])

    def state(counts: Column, total: Column, lowest: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), lowest.alias("lowest")
        )

    def moves(symbols: Column) -> Column:
        def move(entering: Column, at: Column) -> Column:
            leaving = F.coalesce(F.get(symbols, at - window), F.lit(-1))
            return F.struct(
                entering.alias("entering"), leaving.alias("leaving"), at.alias("at")
            )

        return F.transform(symbols, move)

    def slide(old: Column, move: Column) -> Column:
        entering = move["entering"]
        leaving = move["leaving"]
        counts = old["counts"]
        lost = F.coalesce(F.get(rise, F.get(counts, leaving) - 1), F.lit(0.0))
        gained = F.get(
            rise, F.get(counts, entering) - (entering == leaving).cast("int")
        )
        total = old["total"] - lost + gained

        def recount(count: Column, symbol: Column) -> Column:
            return (
                count
                + (symbol == entering).cast("int")
                - (symbol == leaving).cast("int")
            )

        lowest = F.least(old["lowest"], F.when(move["at"] >= window - 1, total))
        return state(F.transform(counts, recount), total, lowest)

    alphabet = F.lit(characters.alphabet)
    symbols = F.transform(
        F.split(value, ""), lambda character: F.position(character, alphabet) - 1
    )
    no_counts = F.array_repeat(F.lit(0), len(characters.alphabet))
    empty = state(no_counts, F.lit(0.0), F.lit(None).cast("double"))
    return (
        math.log2(window)
        - F.aggregate(bind(symbols, moves), empty, slide)["lowest"] / window
    )


def _rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    def long_enough(match: Column) -> Column:
        secret = F.regexp_extract(match["value"], rule.pattern, rule.group)
        return F.length(secret) >= rule.min_length

    found = F.filter(find_matches(text, rule.pattern), long_enough)
    return F.transform(
        found, lambda match: make_span(match, rank, rule.kind, F.lit(True), F.lit(None))
    )


def _entropy_spans(
    text: Column, characters: CharacterClass, rank: int, allow_list: Sequence[str]
) -> Column:
    def suspect(match: Column) -> Column:
        allowed = F.array(
            F.lit(False), *(match["value"].rlike(entry) for entry in allow_list)
        )
        return ~F.array_max(allowed)

    def measured(match: Column) -> Column:
        return make_span(
            match,
            rank,
            "entropy",
            F.lit(False),
            peak_entropy(match["value"], characters),
        )

    member = f"[{_to_regex_ranges(characters.alphabet)}]"
    runs = find_matches(text, f"(?<!{member}){member}{{{characters.window},}}")
    scored = F.transform(F.filter(runs, suspect), measured)
    return F.filter(scored, lambda one: F.round(one["score"], 9) >= characters.min_bits)


def _to_regex_ranges(alphabet: str) -> str:
    """`alphabet` for use between square brackets, as ranges, which match faster than a list."""
    points = set(map(ord, alphabet))
    firsts = sorted(point for point in points if point - 1 not in points)
    lasts = sorted(point for point in points if point + 1 not in points)
    return "".join(
        f"{re.escape(chr(a))}-{re.escape(chr(b))}" for a, b in zip(firsts, lasts)
    )

"""PII type definitions and the labeling functions that vote on each candidate.

A vote is 1 for PII, -1 for not PII and 0 to abstain. Labelers may be noisy: the `pii` module
estimates the reliability of each one.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common English, French, German and Spanish given names.
GIVEN_NAMES = """
    Alice Ana Andrew Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elizabeth Emily
    Emma Francisco Hans James Jane Javier Jean Jennifer Jessica John Jose Joseph Juan Julia Karen
    Klaus Laura Linda Lisa Louis Lucia Manuel Maria Marie Mary Matthew Michael Michel Monika Nancy
    Nicolas Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan
    Thomas Ursula William Wolfgang
""".split()

# Common top-level domains, calling codes, card issuer prefixes and street suffixes.
MAIL_DOMAINS = "com org net edu gov io uk de fr es it nl ru cn jp in br ca au".split()
CALLING_CODES = "1 7 31 33 34 39 41 43 44 49 52 55 61 81 86 91".split()
CARD_ISSUERS = "34 35 36 37 4 51 52 53 54 55 6011 62 65".split()
STREET_KINDS = "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive".split()

# Context words suggesting that the value after them is not PII.
NEGATIVE_CUES = (
    "version release build order invoice isbn serial sku chapter figure hotel".split()
)


@dataclass(frozen=True)
class PiiType:
    """Detection and validation rules for one PII type.

    `pattern` finds candidates, `well_formed` validates their format, `gazetteer` is a regex for
    known values, and `cues` are context words that typically precede the type. If `by_rule` is set,
    a candidate is reported exactly when it is well-formed, regardless of the other votes.
    """

    name: str
    pattern: str
    well_formed: Callable[[Column], Column]
    gazetteer: str | None
    cues: str
    by_rule: bool = False


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    weighted_digits = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), apply_luhn_weight
    )
    checksum = F.aggregate(weighted_digits, F.lit(0), lambda acc, digit: acc + digit)
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_name(value: Column) -> Column:
    """Return false for a repeated word, true for a middle initial and null (abstain) otherwise."""
    return F.when(value.rlike(r"^(\w+) \1$"), False).when(value.contains("."), True)


# Possessive quantifiers and anchored starts keep matching linear and avoid stack overflows on long
# character runs. They do not change what the patterns match.
PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        rf"(?i)\.{_regex_alternation(MAIL_DOMAINS)}$",
        "mail email contact write reply",
        by_rule=True,
    ),
    PiiType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ip,
        r"^(?!(?:0|10|127|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168|255)\.)",
        "ip address client host login",
        by_rule=True,
    ),
    PiiType(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        _is_card,
        f"^{_regex_alternation(CARD_ISSUERS)}",
        "card visa mastercard amex payment",
        by_rule=True,
    ),
    PiiType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
        rf"^\+{_regex_alternation(CALLING_CODES)}",
        "phone tel call mobile fax",
        by_rule=True,
    ),
    PiiType(
        "localphone",
        r"(?=[(0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}",
        lambda value: _extract_digits(value).rlike("^[2-9]..[2-9]"),
        None,
        "phone tel call mobile fax",
    ),
    PiiType(
        "ssn",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        lambda value: value.rlike("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        None,
        "ssn security taxpayer",
    ),
    PiiType(
        "address",
        rf"[0-9]{{1,5}}(?: [A-Z][a-z]++){{1,3}} (?:{_regex_alternation(STREET_KINDS)}|Way|Place|Court)\b",
        lambda value: F.when(value.startswith("0"), False),
        f" {_regex_alternation(STREET_KINDS)}$",
        "address lives live living deliver ship",
    ),
    PiiType(
        "name",
        r"[A-Z](?<!\p{L}.)[a-z]++(?<!Dear|Hello|Mr|Mrs|Ms|Dr)(?: [A-Z]\.)? [A-Z][a-z]++",
        _is_name,
        f"^{_regex_alternation(GIVEN_NAMES)} ",
        "dear hello mr mrs ms dr name named signed regards",
    ),
)

LABELERS = ("format", "gazetteer", "cue", "boundary")
SHAPE_FEATURES = (
    "opens_line",
    "opens_sentence",
    "follows_colon",
    "before_punctuation",
    "is_long",
)


def labeler_votes(pii_type: PiiType, match: Column) -> Column:
    """Return the votes for a match from `spans.find_matches`, in `LABELERS` order."""

    def to_vote(label: Column) -> Column:
        return F.coalesce(label.cast("int") * 2 - 1, F.lit(0))

    def is_preceded_by(words: list[str]) -> Column:
        return match["before"].rlike(
            rf"(?i)\b{_regex_alternation(words)}\b(?:\W++\w++){{0,2}}\W*+$"
        )

    in_gazetteer = (
        match["value"].rlike(pii_type.gazetteer) if pii_type.gazetteer else F.lit(None)
    )
    cue_label = F.when(is_preceded_by(pii_type.cues.split()), True).when(
        is_preceded_by(NEGATIVE_CUES), False
    )
    inside_token = match["before"].rlike(r"[\p{L}\p{N}_/-]\z") | match["after"].rlike(
        r"^[\p{L}\p{N}_/-]"
    )
    labels = (
        pii_type.well_formed(match["value"]),
        in_gazetteer,
        cue_label,
        F.when(inside_token, False),
    )
    return F.array(*map(to_vote, labels))


def extract_shape_features(match: Column) -> Column:
    """Return a match's `SHAPE_FEATURES` as 0/1 flags, used by the classifier but not by labelers."""
    flags = (
        match["before"].rlike(r"(?:^|\n)\z"),
        match["before"].rlike(r"[.!?]\s+\z"),
        match["before"].rlike(r"[:=]\s*\z"),
        match["after"].rlike(r"^[,.;)]"),
        F.length(match["value"]) > 24,
    )
    return F.array(*(flag.cast("int") for flag in flags))

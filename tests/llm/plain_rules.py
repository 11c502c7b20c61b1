"""Pure-Python reference rules for secret and PII detection, as regexes with validators."""

import re


def extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match: re.Match) -> bool:
    reversed_digits = extract_digits(match)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}

PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def find_rule_spans(text: str | None, rules: dict) -> list[tuple[int, int, int, str]]:
    """Return sorted (start, rank, end, kind) tuples for all matches that pass validation."""
    return sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )

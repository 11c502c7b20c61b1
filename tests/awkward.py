"""A small edge-case dataset. All data is synthetic, including the corrupt records.

It covers unusual currency codes, currencies quoted against themselves, pulls with tied
timestamps, negative IDs, responses with a mismatched base, every kind of malformed payload, and
skewed keys that each account for a third of a table.
"""

import datetime as dt
import json
import random
from decimal import Decimal

from tests.builders import make_body, make_payload

RUN_TIME = dt.datetime(2024, 1, 30, 3)
DAYS = [RUN_TIME.date() - dt.timedelta(days=days_ago) for days_ago in range(75, 0, -1)]

# The last two USD targets sort in opposite orders by code point and by UTF-16 code unit.
TARGETS = {
    "USD": ["EUR", "GBP", "RUB", "UZS", "PEG", "USD", "eur", "￮", "\U0001f4b1"],
    "EUR": ["USD", "GBP", "RUB", " GBP", 'A"B,C'],
    "PEG": ["TIE", "GBP"],
    "TIE": ["FAR", ""],
    "usd": ["EUR"],
    " X,\n": ["GBP", "a.b"],
    "": ["UZS"],
    "ISL": ["AND", "ÉÇÜ"],
}
PEGS = {("USD", "PEG"), ("PEG", "TIE"), ("ISL", "AND"), ("USD", "USD")}

BAD_TEXTS = ["NaN", "Infinity", "", "true", "~1", "-3", "0x1p3", "7e4521ab"]
BAD_VALUES = [None, 0, -1.5, False, *BAD_TEXTS, [1], {"a": 1}]
BAD_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-1-5",
    "20240105",
    "2024-01-05T00:00",
    "2024-01-05\n",
    5,
]
BAD_DOCUMENTS = [
    "",
    "null",
    "7",
    "[]",
    "{}",
    "[1]",
    "<html>",
    '{"rates": {"EUR": 1',
    "{'a': 1}",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "raw_rates": _random_pulls(rng),
        "feed_responses": _random_responses(rng),
        "pending_snapshots": _random_pending_snapshots(rng),
        "rate_requests": _random_requests(rng),
        "load_settings": [
            ("USD", None, 20),
            ("EUR", " usd,\tGbp\n,,USD, rub ", None),
            ("PEG", " , ", 0),
            ("TIE", "far,éçü", -1),
            ("NEW", "", 9),
            ("", "uzs", 12),
            ("GONE", "EUR", 3),
        ],
        "currency_metadata": [
            (3, "EUR", "Euro", None, None),
            (1, "EUR", "Old euro", "e", "Somewhere"),
            (4, "EUR", None, "x", "x"),
            (-2, None, "Nameless", None, None),
            (5, "", "", None, "Nowhere"),
            (6, "eur", "Small euro", "ε", None),
        ],
        "currency_lists": [
            (
                2,
                '{"EUR": "Eur\\u00f6", "PEG": "", "FAR": 7, "": "Nil", "NEW": " New "}',
                RUN_TIME,
            ),
            (
                1,
                '{"EUR": "Euro", "PEG": "Peg", "FAR": null, "OBJ": {"a": "b"}}',
                _random_timestamp(rng),
            ),
            *(
                (10 + n, text, RUN_TIME)
                for n, text in enumerate([None, *BAD_DOCUMENTS])
            ),
        ],
        "dim_currencies": [
            ("EUR", "Euro", "€", "Eurozone"),
            ("GBP", "Pound", None, None),
        ],
        "dim_dates": [
            (date, date.year, date.month, date.day, date.weekday(), rng.randint(0, 1))
            for date in [dt.date(1999, 1, 1), *DAYS[10::2]]
        ],
    }


def _random_rate(rng: random.Random, base: str, target: str):
    if rng.random() < 0.08:
        return rng.choice(BAD_VALUES)
    # Use odd multiples of 0.01 to avoid rounding ties in rate changes and averages.
    rate = 2.51 if (base, target) in PEGS else (2 * rng.randint(200, 206) + 1) / 100
    if rng.random() < 0.9:
        return rate
    return rng.choice(
        [f"{rate}", f" {rate} est", f"+{rate}e0", round(rate * 11, 2), True]
    )


def _random_rates(rng: random.Random, base: str) -> dict:
    targets = [code for code in TARGETS.get(base, ["EUR"]) if rng.random() > 0.05]
    rng.shuffle(targets)
    return {target: _random_rate(rng, base, target) for target in targets}


def _random_snapshot(rng: random.Random, date: dt.date, base: str) -> str:
    payload = make_payload(date, _random_rates(rng, base), base)
    if rng.random() < 0.93:
        return payload
    bad_payloads = [
        make_payload(date, rates, base) for rates in (None, {}, [1.5], '{"EUR": 1}')
    ]
    return rng.choice(
        [*BAD_DOCUMENTS, *bad_payloads, payload[:-1], payload + "}", f"[{payload}]"]
    )


def _random_timestamp(
    rng: random.Random, start_date: dt.date = DAYS[0], days: int = len(DAYS)
) -> dt.datetime:
    """Return a timestamp at 30-minute granularity, to produce ties and exact 30-minute gaps."""
    start = dt.datetime.combine(start_date, dt.time())
    return min(start + dt.timedelta(minutes=30 * rng.randint(-4, 48 * days)), RUN_TIME)


def _random_pulls(rng: random.Random) -> list[tuple]:
    keys = [
        (date, base)
        for base in TARGETS
        for date in DAYS
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3]))
    ]
    keys += [(DAYS[-20], "USD")] * (len(keys) // 2)
    ids = rng.sample(range(-500, 5_000), len(keys))
    return [
        (
            pull_id,
            date,
            base,
            _random_snapshot(rng, date, base),
            _random_timestamp(rng, date, max_lag_days),
        )
        for pull_id, (date, base) in zip(ids, keys)
        for max_lag_days in [rng.choice([0, 1, 1, 40])]
    ]


def _random_body(rng: random.Random, date: dt.date, base: str) -> str | None:
    quotes = [
        *_random_rates(rng, base).items(),
        *list(_random_rates(rng, base).items())[:1],
    ]
    elements = [
        {"date": date.isoformat(), "base": base, "quote": code, "rate": rate}
        for code, rate in quotes
    ]
    if not elements or rng.random() < 0.75:
        return json.dumps(elements)
    first, rest = elements[0], elements[1:]
    corrupt_bodies = [
        [first | {"date": rng.choice(BAD_DATES)}, *rest],
        [first | {"base": rng.choice([None, "", 5])}, *rest],
        [first | {"base": "EUR"}, *rest],
        [first | {"date": (date - dt.timedelta(days=3)).isoformat()}, *rest],
        [
            first | {"date": (date + dt.timedelta(days=rng.randint(1, 9))).isoformat()},
            *rest,
        ],
        [*elements, {"quote": "XTR", "rate": 1.01, "note": "no date or base"}],
        [*elements, rng.choice([{"quote": "EUR"}, {"quote": 1, "rate": 1}, None, 3])],
    ]
    return rng.choice(
        [*map(json.dumps, corrupt_bodies), None, rng.choice(BAD_DOCUMENTS)]
    )


def _random_responses(rng: random.Random) -> list[tuple]:
    rows = []
    for seq in range(-5, 600):
        base = rng.choice(["USD", "USD", "USD", "EUR", "PEG", "NEW", "", "usd"])
        date = RUN_TIME.date() - dt.timedelta(days=rng.randint(0, 24))
        requested_date = date if rng.random() < 0.6 else None
        error = rng.choice(["HTTP 500", ""]) if rng.random() < 0.1 else None
        received_at = _random_timestamp(rng, DAYS[-3], 3)
        rows.append(
            (
                seq * 3,
                base,
                requested_date,
                _random_body(rng, date, base),
                error,
                received_at,
            )
        )
    monday = dt.date(2024, 1, 15)
    friday = dt.date(2024, 1, 12)
    holiday_rows = [
        (
            2_000 + i,
            base,
            monday,
            make_body(friday, {"GBP": 1.01}, base),
            None,
            RUN_TIME,
        )
        for i, base in enumerate(["USD", "EUR", "PEG"])
    ]
    return rows + holiday_rows + rng.sample(rows, 40) + [rows[17]] * 300


def _random_pending_snapshots(rng: random.Random) -> list[tuple]:
    payloads = [
        _random_snapshot(rng, rng.choice(DAYS), rng.choice([*TARGETS, "NEW"]))
        for _ in range(80)
    ]
    payloads += [_random_snapshot(rng, DAYS[-1], "USD") for _ in range(50)]
    payloads += [make_payload(date, {"EUR": 1.01}) for date in BAD_DATES]
    payloads += [make_payload(DAYS[5], {"EUR": 1.01}, base) for base in (None, "", 5)]
    payloads += [None, *BAD_DOCUMENTS]
    return list(zip(rng.sample(range(-50, 900), len(payloads)), payloads))


def _random_requests(rng: random.Random) -> list[tuple]:
    rows = []
    for request_id in range(900):
        base = rng.choice([None, "", "usd", "EUR", "eur", "peg", " USD", "ISL"])
        target = rng.choice(
            [None, "", "gbp", "RUB", "USD", "TIE", " gbp", "éçü", "EUR"]
        )
        date = rng.choice([None, dt.date(1900, 1, 1), dt.date(2999, 1, 1), *DAYS[::3]])
        if request_id % 3 == 0:
            base = "USD"
            target = "EUR"
            date = rng.choice([None, DAYS[-20]])
        amount = rng.choice([None, Decimal("0"), Decimal("-7.25"), Decimal("1000.10")])
        rows.append((request_id, base, target, date, amount, _random_timestamp(rng)))
    return rows + rng.sample(rows, 60)

from fxstrata.operators.quality import dropped_rates
from fxstrata.operators.silver import cleaned_rates, find_rates
from tests.builders import NOON, bronze, day, minutes_after_noon, make_payload, pull
from tests.compare import collect_sorted


def get_cleaned_rates_by_currency(spark, *pulls) -> dict[str, float]:
    return dict(
        collect_sorted(
            cleaned_rates(bronze(spark, *pulls)), "target_currency", "exchange_rate"
        )
    )


def test_snapshot_explodes_to_one_typed_row_per_rate(spark):
    rates = {"EUR": 0.93, "GBP": 0.79, "RUB": 90.5, "UZS": 12700}
    expected = [
        (day(1), "USD", code, float(rate), NOON) for code, rate in rates.items()
    ]
    assert collect_sorted(cleaned_rates(bronze(spark, pull(1, rates)))) == expected


def test_null_zero_and_negative_rates_are_dropped(spark):
    rates = {"EUR": 0.93, "GBP": -1.0, "RUB": 0.0, "UZS": None}
    assert get_cleaned_rates_by_currency(spark, pull(1, rates)) == {"EUR": 0.93}


def test_parses_numeric_string_prefixes_and_casts_true_to_one(spark):
    valid_rates = {
        "a": "2.5",
        "b": "12abc",
        "c": True,
        "d": " +1.5e2 est",
        "e": ".5",
        "f": "3e",
    }
    invalid_rates = {
        "g": "abc",
        "h": "NaN",
        "i": "true",
        "j": [1],
        "k": "Infinity",
        "l": False,
    }
    assert get_cleaned_rates_by_currency(
        spark, pull(1, valid_rates | invalid_rates)
    ) == dict(a=2.5, b=12.0, c=1.0, d=150.0, e=0.5, f=3.0)


def test_numeric_rates_keep_full_precision(spark):
    rates = {
        "a": 0.1 + 0.2,
        "b": 1e-300,
        "c": 1.7e308,
        "d": 10**30,
        "e": 123456.78901234567,
    }
    assert get_cleaned_rates_by_currency(spark, pull(1, rates)) == {
        code: float(rate) for code, rate in rates.items()
    }


def test_rates_that_overflow_double_are_dropped(spark):
    assert get_cleaned_rates_by_currency(
        spark, pull(1, '{"rates": {"a": 1e999, "b": "1e999", "c": 1}}')
    ) == {"c": 1.0}


def test_keeps_latest_pull_with_id_as_tiebreaker(spark):
    assert get_cleaned_rates_by_currency(
        spark, pull(1, {"EUR": 0.9}), pull(1, {"EUR": 0.93})
    ) == {"EUR": 0.93}
    assert get_cleaned_rates_by_currency(
        spark, pull(1, {"EUR": 0.9}, at=minutes_after_noon(1)), pull(1, {"EUR": 0.93})
    ) == {"EUR": 0.9}


def test_missing_or_invalid_rates_do_not_fall_back_to_older_pull(spark):
    older_pull = pull(1, {"EUR": 0.9, "GBP": 0.8, "RUB": 90})
    assert get_cleaned_rates_by_currency(
        spark, older_pull, pull(1, {"EUR": 0.93, "GBP": -1})
    ) == {"EUR": 0.93}
    # The truncated payload is synthetic test data.
    assert (
        get_cleaned_rates_by_currency(spark, older_pull, pull(1, older_pull[2][:-1]))
        == {}
    )


def test_non_object_rates_produce_no_rows(spark):
    non_objects = [None, [1, 2], 5, '{"EUR": 1}']
    assert (
        get_cleaned_rates_by_currency(
            spark,
            *(
                pull(n, make_payload(day(n), value))
                for n, value in enumerate(non_objects)
            )
        )
        == {}
    )


def test_deduplicates_pulls_per_base_currency(spark):
    bronze_df = bronze(spark, pull(1, {"EUR": 0.93}), pull(1, {"USD": 1.07}, "EUR"))
    assert collect_sorted(
        cleaned_rates(bronze_df), "base_currency", "target_currency", "exchange_rate"
    ) == [
        ("EUR", "USD", 1.07),
        ("USD", "EUR", 0.93),
    ]


def test_find_rates_uppercases_argument_but_not_stored_codes(spark):
    silver_df = cleaned_rates(
        bronze(spark, pull(1, {"EUR": 1, "gbp": 2}), pull(2, {"EUR": 3}))
    )
    assert find_rates(silver_df, target_currency="eur").count() == 2
    assert find_rates(silver_df, target_currency="gbp").count() == 0
    assert find_rates(silver_df, "2026-06-01", "").count() == 2
    assert collect_sorted(find_rates(silver_df, day(2), "Eur"), "exchange_rate") == [
        (3.0,)
    ]
    assert find_rates(silver_df, "").count() == 3


def test_every_dropped_rate_has_a_reason(spark):
    rates = {
        "ok": 1,
        "a": None,
        "b": False,
        "c": "n/a",
        "d": [],
        "e": "0.0",
        "f": "-2 est",
    }
    dropped_df = dropped_rates(bronze(spark, pull(1, {"old": 0}), pull(1, rates)))
    assert collect_sorted(
        dropped_df, "target_currency", "id", "reason", "raw_value"
    ) == [
        ("a", 2, "null_rate", "null"),
        ("b", 2, "not_numeric", "false"),
        ("c", 2, "not_numeric", '"n/a"'),
        ("d", 2, "not_numeric", "[]"),
        ("e", 2, "zero", '"0.0"'),
        ("f", 2, "negative", '"-2 est"'),
    ]

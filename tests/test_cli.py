import pytest

from fxstrata import schemas
from fxstrata.cli import main
from fxstrata.plans.journal import unreadable_lines
from fxstrata.sources.landing import Landing
from tests.builders import (
    make_body,
    day,
    frame,
    with_sequence_numbers,
    make_payload,
    pull,
    make_response,
    make_responses_df,
    write_dataset,
)
from tests.compare import collect_sorted


def test_load_correct_and_query_store_end_to_end(spark, store, tmp_path, capsys):
    history = [
        make_response(make_body(day(n), {"EUR": n}), asked=day(n)) for n in (1, 2)
    ]
    inputs = write_dataset(
        tmp_path / "inputs",
        load_settings=[("USD", "EUR", 30)],
        feed_responses=with_sequence_numbers(
            [*history, make_response(make_body(day(3), {"EUR": 3}))]
        ),
        pending_snapshots=[(1, make_payload(day(3), {"EUR": 4}))],
    )
    landing = Landing(spark, str(tmp_path / "landing"))
    poll_rows = with_sequence_numbers(
        [make_response(make_body(day(4), {"EUR": 5}))], first=9
    )
    landing.land(frame(spark, schemas.FEED_RESPONSES, poll_rows))

    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    run_cli("init", store.root)
    assert "|loaded|2|" in run_cli(
        "backfill", store.root, inputs, "--run-date", day(2), "--days", 1
    )
    assert "|loaded|2026-06-03|" in run_cli(
        "daily", store.root, inputs, "--run-date", day(3)
    )
    assert "|appended|" in run_cli("append", store.root, inputs)
    run_cli("stream", "polls", store.root, inputs, "--landing", landing.folder)
    run_cli("follow", "gold", store.root)
    run_cli("refresh", store.root)
    assert "2026" not in run_cli("refresh", store.root)
    assert "|2026-06-04|USD|EUR|5.0|25.0|3.0|Euro|" in run_cli("latest", store.root)
    run_cli(
        "sql",
        store.root,
        "SELECT * FROM aggregated_rates",
        "--output",
        tmp_path / "out",
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out"))) == collect_sorted(
        store.gold.read()
    )

    run_cli("sheet", store.root, tmp_path / "sheet")
    (csv_path,) = (tmp_path / "sheet").glob("*.csv")
    assert csv_path.read_text().startswith("date,base_currency,uzs,rub,eur,gbp\n")


def test_loads_default_base_when_settings_are_missing(spark, store, tmp_path, capsys):
    landing = Landing(spark, str(tmp_path / "landing"))
    landing.land(
        make_responses_df(spark, make_response(make_body(day(1), {"EUR": 1, "UZS": 2})))
    )
    main(["init", store.root])
    main(["daily", store.root, str(tmp_path), "--landing", landing.folder])
    assert "[GBP, RUB]" in capsys.readouterr().out
    assert store.currencies.read().count() == 5


def test_jobs_quarantine_unreadable_lines_once_and_record_outcomes(
    spark, store, tmp_path, capsys
):
    landing = Landing(spark, str(tmp_path / "landing"))
    landing.land(make_responses_df(spark, make_response(make_body(day(1), {"EUR": 1}))))
    # This truncated line is synthetic test data.
    (tmp_path / "landing" / "torn.json").write_text('{"arrival_seq": 9, "requ\n')
    main(["init", store.root])
    for command in (["daily"], ["daily"], ["stream", "health"]):
        main([*command, store.root, str(tmp_path), "--landing", landing.folder])
        ((file, line),) = collect_sorted(unreadable_lines(store, command[-1]).read())
        assert file.endswith("torn.json") and line == '{"arrival_seq": 9, "requ'

    capsys.readouterr()
    main(["journal", store.root])
    main(["validate", store.root, str(day(1)), "USD", "eur", "chf"])
    output = capsys.readouterr().out.replace(" ", "")
    assert (
        "|loaded|" in output
        and "|no_new_data|" in output
        and "|[CHF,EUR]|[CHF]|0|" in output
    )


def test_invalid_paths_raise_without_creating_files(store, tmp_path):
    with pytest.raises(ValueError, match="does not exist"):
        main(["latest", store.root])
    with pytest.raises(ValueError, match="lacks raw_rates"):
        main(["init", store.root, "--adopt", str(tmp_path)])
    assert list(tmp_path.iterdir()) == []
    main(["init", store.root])
    with pytest.raises(ValueError, match="does not exist"):
        main(["daily", store.root, str(tmp_path / "inptus"), "--landing", store.root])


def test_query_runs_by_name(spark, awkward, capsys):
    main(["query", "expected_currency_lists", str(awkward)])
    assert "[GBP, RUB, USD]" in capsys.readouterr().out


def test_query_accepts_as_of_timestamp(spark, tmp_path, capsys):
    inputs = write_dataset(tmp_path, raw_rates=with_sequence_numbers([pull(1, {})]))
    main(
        [
            "query",
            "bronze_high_water_marks",
            str(inputs),
            "--as-of",
            "2026-06-09T01:00+05:00",
        ]
    )
    assert "|USD|2026-06-01|7|" in capsys.readouterr().out.replace(" ", "")


def test_unknown_query_is_rejected():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])

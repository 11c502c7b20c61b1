"""Gold layer: Silver rates with percent change, moving average and dimension attributes."""

import datetime as dt
from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fxstrata.functions.series import (
    ordered_pair_window,
    percent_change,
    lag_by_pair,
    fast_round,
    pair_window,
)
from fxstrata.operators.joins import fits_broadcast
from fxstrata.operators.ordering import (
    latest_rows,
    sort_small_result,
    repartition_for_window,
)
from fxstrata.operators.silver import (
    RELOAD,
    run_lookups,
    change_type,
    cleaned_rates,
    rate_filter,
    replaced_date_range,
    explode_rates,
)
from fxstrata.schemas import AGGREGATED_RATES, CLEANED_RATES, PAIR, RATE_KEY
from fxstrata.session import BROADCAST_KEYS
from fxstrata.sources.scratch import materialize

MOVING_AVERAGE_ROWS = 7
VALUE_COLUMNS = ["exchange_rate", "rate_change_pct", "seven_day_avg"]

# Covers a full moving average window for a pair that is published on most weekdays.
_RECENT_DAYS = 14

# Preceding rows in the moving average window, and enough days to cover them despite an outage.
_LOOKBACK_ROWS = MOVING_AVERAGE_ROWS - 1
_NEARBY_DAYS = 28
_INCOMPLETE_WINDOW_FLAGS = ["short_before", "short_after"]

# Reads the stored rows in an inclusive date range; None leaves that end unbounded.
DateRangeReader = Callable[[dt.date | None, dt.date | None], DataFrame]


def with_metrics(silver: DataFrame) -> DataFrame:
    """Add `rate_change_pct` and `seven_day_avg` over row-based windows; gaps are not filled."""
    return _with_metrics_prepartitioned(repartition_for_window(silver, PAIR))


def _with_metrics_prepartitioned(silver: DataFrame) -> DataFrame:
    """Add the `with_metrics` columns to rows that are already partitioned by pair."""
    rate = F.col("exchange_rate")
    window = ordered_pair_window().rowsBetween(1 - MOVING_AVERAGE_ROWS, 0)
    windowed = silver.withColumns(
        {"before": lag_by_pair(rate), "mean": F.avg(rate).over(window)}
    )
    return windowed.select(
        *RATE_KEY,
        rate,
        fast_round(percent_change(rate, F.col("before")), 4).alias("rate_change_pct"),
        fast_round(F.col("mean"), 6).alias("seven_day_avg"),
        *(name for name in silver.columns if name not in RATE_KEY + VALUE_COLUMNS),
    )


def daily_changes(silver: DataFrame) -> DataFrame:
    """Return the rates with a non-null `rate_change_pct`, which excludes each pair's first row."""
    changes = with_metrics(silver).select(*RATE_KEY, "exchange_rate", "rate_change_pct")
    return changes.filter(F.col("rate_change_pct").isNotNull())


def target_attributes(currencies: DataFrame) -> DataFrame:
    """Rename the currency dimension's columns to match the Gold schema."""
    return currencies.select(
        F.col("currency_code").alias("target_currency"),
        *(
            F.col(name).alias(f"target_currency_{name}")
            for name in ("name", "symbol", "country")
        ),
    )


def with_attributes(
    rates: DataFrame, currencies: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Join the target currency and calendar attributes; null where a dimension has no match.

    The currency dimension grows with the feed, so Spark decides by size whether to broadcast.
    """
    enriched = rates.join(target_attributes(currencies), "target_currency", "left")
    return enriched.join(calendar.drop("day_of_week"), "date", "left")


def aggregated_rates(
    silver: DataFrame, currencies: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build one Gold row per Silver row."""
    enriched = with_attributes(with_metrics(silver), currencies, calendar)
    return enriched.select(*AGGREGATED_RATES.names)


def find_rates(
    gold: DataFrame,
    target_currency: str | None = None,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
) -> DataFrame:
    """Filter stored Gold rows by an optional target and date range, and sort them by date."""
    return sort_small_result(
        gold.filter(rate_filter(target_currency, start_date, end_date)), *RATE_KEY
    )


def run_range_lookups(
    silver: DataFrame,
    currencies: DataFrame,
    calendar: DataFrame,
    lookups: Mapping[str, Mapping],
) -> DataFrame:
    """Compute Gold rows for named sets of `rate_filter` arguments, sorted by `lookup` and date.

    Metrics use trailing windows, so end dates are pushed down to the scan. Start dates cannot be.
    """
    filters = (
        rate_filter(**{**params, "start_date": None}) for params in lookups.values()
    )
    rates = aggregated_rates(silver.filter(reduce(or_, filters)), currencies, calendar)
    return sort_small_result(run_lookups(rates, lookups), "lookup", *RATE_KEY)


def latest_summary(
    bronze: DataFrame, currencies: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return Gold rows for the latest date, sorted by target, omitting pairs not quoted on it."""
    rates, latest_date = _get_latest_date_lookback(bronze)
    current = with_metrics(rates).filter(F.col("date") == F.lit(latest_date))
    enriched = with_attributes(current, currencies, calendar).select(
        *AGGREGATED_RATES.names
    )
    return sort_small_result(enriched, "target_currency", "base_currency")


def _get_latest_date_lookback(bronze: DataFrame) -> tuple[DataFrame, dt.date | None]:
    """Return the Silver rows needed for the latest date's metrics, along with that date.

    The last `_RECENT_DAYS` days of Bronze are enough for most pairs. Older pulls are parsed only
    for bases that have a pair with too few rows in that period.
    """
    cutoff_date = bronze.agg(F.date_sub(F.max("fetch_date"), _RECENT_DAYS)).first()[0]
    is_recent = F.col("fetch_date") > F.lit(cutoff_date)
    is_incomplete = F.count("*").over(pair_window()) < MOVING_AVERAGE_ROWS
    recent = materialize(
        cleaned_rates(bronze.filter(is_recent)).withColumn("is_short", is_incomplete)
    )
    daily_counts = recent.groupBy("date").agg(
        F.count_if("is_short").alias("short_pairs")
    )
    latest = daily_counts.orderBy(F.desc("date")).first()
    if latest is None:
        return (
            cleaned_rates(bronze),
            cleaned_rates(bronze).agg(F.max("date")).first()[0],
        )

    older = bronze.filter(~is_recent)
    if latest.short_pairs <= BROADCAST_KEYS.get(bronze.sparkSession):
        incomplete_pairs = recent.filter(
            F.col("is_short") & (F.col("date") == latest.date)
        )
        older = older.join(F.broadcast(incomplete_pairs), "base_currency", "left_semi")
    return recent.drop("is_short").unionByName(cleaned_rates(older)), latest.date


def latest_with_age(silver: DataFrame, run_date: dt.date) -> DataFrame:
    """Return each pair's latest rate and its age; `stale` if another pair has a newer rate."""
    recent = _with_metrics_prepartitioned(
        latest_rows(silver, PAIR, ["date"], MOVING_AVERAGE_ROWS)
    )
    latest = materialize(
        latest_rows(recent, PAIR, ["date"]).select(*RATE_KEY, *VALUE_COLUMNS)
    )
    return latest.withColumns(
        {
            "age_days": F.datediff(F.lit(run_date), "date"),
            "stale": F.col("date") < latest.select(F.max("date")).scalar(),
        }
    )


def compute_gold_changes(
    read_gold: DateRangeReader,
    latest_pulls: DataFrame,
    currencies: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Compute the incremental changes to Gold when `latest_pulls` replace their snapshots.

    A replaced rate affects its own row and the next six, and recomputing them needs the previous
    six. Stored Gold is read once for the weeks around the replaced dates. Other months are scanned
    only for pairs that have too few rows in that range.
    """
    start_date, end_date = replaced_date_range(latest_pulls, margin_days=_NEARBY_DAYS)
    rate = F.col("exchange_rate")
    observation = Observation()
    # Store the few deleted or incomplete-window rows separately, as they are reread on their own.
    context = materialize(
        _get_changes_with_context(read_gold(start_date, end_date), latest_pulls)
        .withColumn(
            "is_flagged", rate.isNull() | F.col("short_before") | F.col("short_after")
        )
        .observe(
            observation,
            *(F.count_if(name).alias(name) for name in _INCOMPLETE_WINDOW_FLAGS),
        ),
        apart="is_flagged",
    )
    flagged = context.filter("is_flagged")
    num_incomplete_before, num_incomplete_after = (
        observation.get[name] for name in _INCOMPLETE_WINDOW_FLAGS
    )

    def get_extra_context(
        df: DataFrame, flag_column: str, flagged_count: int
    ) -> DataFrame:
        pairs = flagged.filter(flag_column).select(*PAIR)
        can_broadcast = flagged_count <= BROADCAST_KEYS.get(context.sparkSession)
        matching = _as_unchanged_rows(df).join(
            F.broadcast(pairs) if can_broadcast else pairs, PAIR, "left_semi"
        )
        proximity = -F.abs(F.datediff("date", F.lit(str(start_date))))
        return latest_rows(
            matching.withColumn("nearness", proximity),
            PAIR,
            ["nearness"],
            _LOOKBACK_ROWS,
        )

    series = context.drop("is_flagged", *_INCOMPLETE_WINDOW_FLAGS)
    one_day = dt.timedelta(days=1)
    if num_incomplete_before and start_date > dt.date.min:
        older = get_extra_context(
            read_gold(None, start_date - one_day), "short_before", num_incomplete_before
        )
        series = series.unionByName(older.drop("nearness"))
    if num_incomplete_after and end_date < dt.date.max:
        newer = get_extra_context(
            read_gold(end_date + one_day, None), "short_after", num_incomplete_after
        )
        series = series.unionByName(newer.drop("nearness"))

    change_type_expr = F.when(
        ~F.struct(*VALUE_COLUMNS).eqNullSafe(F.col("old.values")),
        change_type(F.col("old"), rate),
    ).when(F.col("load_timestamp") != F.col("old.load_timestamp"), RELOAD)
    is_affected = F.bool_or("replaced").over(
        ordered_pair_window().rowsBetween(-_LOOKBACK_ROWS, 0)
    )
    changed = (
        _with_metrics_prepartitioned(
            series.withColumn("reached", is_affected).filter(rate.isNotNull())
        )
        .filter("reached")
        .unionByName(flagged.filter(rate.isNull()), allowMissingColumns=True)
        .withColumn("change_type", change_type_expr)
        .filter(F.col("change_type").isNotNull())
    )
    enriched = with_attributes(changed, currencies, calendar)
    return enriched.select(*AGGREGATED_RATES.names, "change_type")


def _as_unchanged_rows(stored: DataFrame) -> DataFrame:
    old = F.struct(F.struct(*VALUE_COLUMNS).alias("values"), "load_timestamp").alias(
        "old"
    )
    return stored.select(*CLEANED_RATES.names, old, F.lit(False).alias("replaced"))


def _get_changes_with_context(stored: DataFrame, latest_pulls: DataFrame) -> DataFrame:
    """Return `replaced` rates (null if deleted) and six rows either side, with their `old` values.

    `short_before` and `short_after` flag replaced rows whose context may extend beyond `stored`.
    """
    dates = latest_pulls.groupBy("base_currency").agg(
        F.collect_list("fetch_date").alias("dates")
    )
    is_replaced_date = F.array_contains("dates", F.col("date"))
    history = (
        _as_unchanged_rows(stored)
        .join(
            F.broadcast(dates) if fits_broadcast(latest_pulls) else dates,
            "base_currency",
        )
        .withColumn("replaced", is_replaced_date)
        .withColumn("exchange_rate", F.when(~F.col("replaced"), F.col("exchange_rate")))
        .drop("dates")
    )
    incoming = explode_rates(latest_pulls).withColumn("replaced", F.lit(True))
    rate = F.col("exchange_rate")
    replaced = F.col("replaced")
    window = ordered_pair_window()
    is_first_in_pair = F.isnotnull("old") & F.isnull("old.values.rate_change_pct")
    return (
        history.unionByName(incoming, allowMissingColumns=True)
        .repartition(*PAIR)
        .groupBy(*PAIR, "date")
        .agg(
            F.max(rate).alias("exchange_rate"),
            F.max(F.when(rate.isNotNull(), F.col("load_timestamp"))).alias(
                "load_timestamp"
            ),
            F.first("old", ignorenulls=True).alias("old"),
            F.bool_or(replaced).alias("replaced"),
        )
        .withColumns(
            {
                "needed": F.bool_or(replaced).over(
                    window.rowsBetween(-_LOOKBACK_ROWS, _LOOKBACK_ROWS)
                ),
                "short_before": replaced
                & lag_by_pair("date", _LOOKBACK_ROWS).isNull()
                & ~F.bool_or(is_first_in_pair).over(pair_window()),
                "short_after": replaced
                & F.lead("date", _LOOKBACK_ROWS).over(window).isNull(),
            }
        )
        .filter("needed")
        .drop("needed")
    )


def get_dimension_updates(
    stored: DataFrame, currencies: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the stored Gold rows whose dimension attributes have changed, with the new values."""
    attributes = [
        name
        for name in AGGREGATED_RATES.names
        if name not in CLEANED_RATES.names + VALUE_COLUMNS
    ]
    facts = stored.withColumn("old_labels", F.struct(*attributes)).drop(*attributes)
    enriched = with_attributes(facts, currencies, calendar)
    updates = enriched.filter(F.struct(*attributes) != F.col("old_labels"))
    return updates.select(*AGGREGATED_RATES.names)

"""Month-end revaluation of cumulative balances against their booked value."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxstrata.functions.codes import normalize_base_currency, upper_case
from fxstrata.functions.dates import utc_date
from fxstrata.schemas import PAIR, RATE_KEY


def month_end_revaluation(
    requests: DataFrame, silver: DataFrame, through: dt.date
) -> DataFrame:
    """Revalue each pair's balance monthly, from its first booking through the month of `through`.

    A request is booked on its requested date, or else the day it was made, at the effective rate.
    Requests with no amount or no effective rate are excluded. Requests are summed per day before
    rates are applied, so each pair's row count is bounded by the date range, not request volume.
    """
    last_month_end = F.last_day(F.lit(through))
    date_window = Window.partitionBy(*PAIR).orderBy("date")
    timeline = (
        silver.select(*RATE_KEY, "exchange_rate")
        .unionByName(_daily_bookings(requests), allowMissingColumns=True)
        .filter(F.col("date") <= last_month_end)
        .withColumn("rate", F.last("exchange_rate", ignorenulls=True).over(date_window))
        .filter(F.isnotnull("rate"))
    )
    monthly_totals = timeline.groupBy(*PAIR, F.last_day("date").alias("month_end")).agg(
        F.sum("amount").alias("amount"),
        F.sum(F.col("amount") * F.col("rate")).alias("value"),
        F.max_by("rate", "date").alias("closing_rate"),
    )

    month_window = Window.partitionBy(*PAIR).orderBy("month_end")
    next_month = F.coalesce(
        F.lead("month_end").over(month_window), F.add_months(last_month_end, 1)
    )
    closing_value = F.col("balance") * F.col("closing_rate")
    return (
        monthly_totals.withColumns(
            {
                "balance": F.sum("amount").over(month_window).cast("decimal(38, 2)"),
                "booked_value": F.sum("value").over(month_window),
                "months": F.round(F.months_between(next_month, "month_end")).cast(
                    "int"
                ),
            }
        )
        .filter(F.isnotnull("balance"))
        .withColumn("later", F.explode(F.sequence(F.lit(0), F.col("months") - 1)))
        .select(
            *PAIR,
            F.last_day(F.add_months("month_end", F.col("later"))).alias("month_end"),
            "balance",
            "booked_value",
            "closing_rate",
            closing_value.alias("closing_value"),
            (closing_value - F.col("booked_value")).alias("unrealized_gain"),
        )
    )


def _daily_bookings(requests: DataFrame) -> DataFrame:
    return (
        requests.filter(F.isnotnull("amount"))
        .distinct()
        .groupBy(
            F.coalesce("requested_date", utc_date(F.col("requested_at"))).alias("date"),
            normalize_base_currency(F.col("base_currency")).alias("base_currency"),
            upper_case(F.col("target_currency")).alias("target_currency"),
        )
        .agg(F.sum("amount").alias("amount"))
    )

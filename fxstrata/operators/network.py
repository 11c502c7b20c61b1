"""Currency graph analysis over the full quote history: conversion routes and pegged blocs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrata.defaults import DEFAULT_BASE
from fxstrata.operators.graphs import (
    breadth_first_search,
    connected_components,
    build_bidirectional_edges,
)
from fxstrata.operators.joins import lookup
from fxstrata.schemas import PAIR
from fxstrata.sources.scratch import materialize


def conversion_routes(silver: DataFrame) -> DataFrame:
    """Price each currency against USD along the shortest quote path, with nulls if unreachable.

    Each hop uses the latest rate between its two currencies, in whichever direction it is quoted.
    """
    latest_rates = silver.groupBy(*PAIR).agg(
        F.max("date").alias("date"), F.max_by("exchange_rate", "date").alias("rate")
    )
    preferred_quote = F.max_by(
        F.struct("rate", "inverted"), F.struct("date", ~F.col("inverted"))
    )
    edges = materialize(
        build_bidirectional_edges(latest_rates)
        .groupBy("source", "target")
        .agg(preferred_quote.alias("quote"))
        .select("source", "target", "quote.*")
    )
    codes = edges.select(F.col("source").alias("code")).distinct()
    usd = codes.filter(F.col("code") == DEFAULT_BASE).withColumn(
        "units_per_usd", F.lit(1.0)
    )
    units = F.col("units_per_usd")
    rate = F.col("rate")
    next_units = F.when(F.col("inverted"), units / rate).otherwise(units * rate)
    reachable = breadth_first_search(edges, usd, [], units_per_usd=next_units)
    return codes.join(reachable, "code", "left").select(
        F.col("code").alias("currency_code"),
        "hops",
        F.col("via").alias("via_currency"),
        units,
    )


def pegged_pairs(
    silver: DataFrame, min_rows: int = 20, min_percent: int = 90
) -> DataFrame:
    """Find pairs with at least `min_rows` rows, of which at least `min_percent`% share one rate."""
    return (
        silver.filter(F.col("base_currency") != F.col("target_currency"))
        .groupBy(*PAIR, "exchange_rate")
        .count()
        .groupBy(*PAIR)
        .agg(F.sum("count").alias("rows"), F.max("count").alias("at_peg"))
        .filter(
            (F.col("rows") >= min_rows)
            & (F.col("at_peg") * 100 >= F.col("rows") * min_percent)
        )
        .select(*PAIR)
    )


def pegged_blocs(silver: DataFrame) -> DataFrame:
    """Group pegged currencies into connected components, each named after its smallest code."""
    members = materialize(
        connected_components(build_bidirectional_edges(pegged_pairs(silver)), [])
    )
    blocs = members.groupBy("component").agg(
        F.min("code").alias("bloc"), F.count("*").alias("bloc_size")
    )
    return lookup(members, blocs, ["component"]).select(
        F.col("code").alias("currency_code"), "bloc", "bloc_size"
    )

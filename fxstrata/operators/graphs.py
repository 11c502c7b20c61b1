"""Distributed walks over the graph whose nodes are currencies and whose links are quotes.

`keys`, such as the date, keep several graphs apart, and all of them advance in the same jobs.
Every step is written out, so plans stay short and a lost executor repeats one step at most.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrata.operators.joins import lookup
from fxstrata.sources.scratch import materialize


def build_bidirectional_edges(quotes: DataFrame) -> DataFrame:
    """Each quote as two links from `source` to `target`: as quoted, and `inverted`."""

    def link(source: str, target: str, inverted: bool) -> Column:
        ends = F.col(source).alias("source"), F.col(target).alias("target")
        return F.struct(*ends, F.lit(inverted).alias("inverted"))

    both = F.array(
        link("base_currency", "target_currency", False),
        link("target_currency", "base_currency", True),
    )
    return quotes.select("*", F.inline(both)).drop("base_currency", "target_currency")


def breadth_first_search(
    links: DataFrame, roots: DataFrame, keys: list[str], **carried: Column
) -> DataFrame:
    """Every `code` reachable from the codes in `roots`, with its `hops` and where it came `via`.

    A code is reached from the smallest code one hop nearer, by a quoted link rather than an
    inverted one. Each of `carried` starts as a column of `roots`, and is computed from its
    value one hop earlier and the columns of the link.
    """
    node = [*keys, "code"]
    start = roots.select(
        *node, F.lit(0).alias("hops"), F.lit(None).cast("string").alias("via"), *carried
    )
    arrival = F.struct(
        (F.col("hops") + 1).alias("hops"),
        F.col("source").alias("via"),
        *(value.alias(name) for name, value in carried.items()),
    )
    levels = [materialize(start)]
    while not levels[-1].isEmpty():
        # Links run both ways, so only the last two levels can be met again.
        visited = reduce(DataFrame.unionByName, levels[-2:]).select(*node)
        reached = (
            links.join(
                levels[-1].withColumnRenamed("code", "source"), [*keys, "source"]
            )
            .groupBy(*keys, F.col("target").alias("code"))
            .agg(F.min_by(arrival, F.struct("source", "inverted")).alias("arrival"))
            .join(visited, node, "left_anti")
        )
        levels.append(materialize(reached.select(*node, "arrival.*")))
    return reduce(DataFrame.unionByName, levels)


def connected_components(links: DataFrame, keys: list[str]) -> DataFrame:
    """Each linked `code` with its `component`, which is some code that it is connected to.

    Each pass merges every code into its best-linked neighbour, ties broken by a hash. Hubs
    swallow their spokes at once and chains shrink by a constant share, so passes are few.
    """
    node = [*keys, "code"]
    remaining = materialize(links.select(*keys, "source", "target").distinct())
    passes: list[DataFrame] = []
    while not passes or not remaining.isEmpty():
        passes.append(
            materialize(
                _find_highest_degree_neighbours(remaining, keys, seed=len(passes))
            )
        )
        for end in ("source", "target"):
            merged = remaining.join(
                passes[-1].withColumnRenamed("code", end), [*keys, end]
            )
            remaining = merged.drop(end).withColumnRenamed("component", end)
        remaining = materialize(
            remaining.filter(F.col("source") != F.col("target")).distinct()
        )

    components = passes.pop()
    for earlier in reversed(passes):
        onward = components.select(
            *keys, F.col("code").alias("component"), F.col("component").alias("final")
        )
        components = earlier.join(onward, [*keys, "component"], "left").select(
            *node, F.coalesce("final", "component").alias("component")
        )
    return components


def _find_highest_degree_neighbours(
    links: DataFrame, keys: list[str], seed: int
) -> DataFrame:
    degrees = links.groupBy(*keys, "source").agg(F.count("*").alias("degree"))
    standing = F.struct("degree", F.xxhash64("source", F.lit(seed)), "source")
    return (
        lookup(links, degrees, [*keys, "source"], "inner")
        .withColumn("code", F.explode(F.array("source", "target")))
        .groupBy(*keys, "code")
        .agg(F.max_by("source", standing).alias("component"))
    )

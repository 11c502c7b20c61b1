"""Duplicate clustering using connected components over a graph of distinct contents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrata.operators.graphs import connected_components
from fxstrata.operators.joins import lookup
from fxstrata.sources.scratch import materialize


def digest(content_column: str) -> Column:
    """Return a 128-bit hash of `content_column`."""
    return F.struct(
        F.xxhash64(content_column).alias("low"),
        F.xxhash64(F.lit(1), content_column).alias("high"),
    )


def deduplicate_contents(df: DataFrame, content_column: str) -> DataFrame:
    """Return one row per `digest`, with a `node` id, its content and its number of `copies`.

    Map-side aggregation combines duplicates before the shuffle, so they do not cause skew.
    """
    grouped = df.filter(F.isnotnull("digest")).groupBy("digest")
    deduplicated = grouped.agg(
        F.any_value(content_column).alias(content_column), F.count("*").alias("copies")
    )
    return materialize(deduplicated.withColumn("node", F.monotonically_increasing_id()))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` (`node`, `other`) with a representative node as `component`."""
    endpoints = F.array(F.array("node", "other"), F.array("other", "node"))
    symmetric_edges = edges.select(F.explode(endpoints).alias("ends")).select(
        F.col("ends")[0].alias("source"), F.col("ends")[1].alias("target")
    )
    return materialize(
        connected_components(symmetric_edges, []).withColumnRenamed("code", "node")
    )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`. An isolated node is its own component."""
    joined = lookup(df, components, ["node"])
    return joined.withColumn("component", F.coalesce("component", "node"))


def with_component_id(df: DataFrame, nodes: DataFrame, id_column: str) -> DataFrame:
    """Join `df` to `nodes` on `digest` and label each `component` with its smallest id.

    A row with no matching node uses its own id as `component_id`.
    """
    joined = materialize(lookup(df, nodes, ["digest"]))
    component_ids = joined.groupBy("component").agg(
        F.min(id_column).alias("component_id")
    )
    labeled = lookup(joined, component_ids, ["component"])
    return labeled.withColumn("component_id", F.coalesce("component_id", id_column))

"""Near-duplicate embedding detection using Euclidean p-stable LSH and exact cosine verification.

For unit vectors, cosine similarity c corresponds to distance sqrt(2 - 2c). Each hash table buckets
a vector by several quantised Gaussian projections, floor((a.v + b) / w), so nearby vectors tend to
collide (Datar, Immorlica, Indyk and Mirrokni, 2004). Only vectors in the same bucket are compared.

Tasks emit a link count per vector and just enough edges to preserve connectivity, not every pair.
Skewed buckets are split into tiles, and each pair of tiles is compared independently. Vectors
within half the threshold angle of a centre form a ball and all match by the triangle inequality.
Their links are counted without comparison, so a large, tight cluster has roughly linear cost.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstrata.llm import components
from fxstrata.llm.batches import to_list_array
from fxstrata.llm.rows import broadcast_if_small
from fxstrata.sources.scratch import run_with_scratch_cleanup, materialize

# Quantisation width, as a multiple of the Euclidean distance at the similarity threshold.
WIDTH_PER_DISTANCE = 4.0

# Target number of unrelated vectors per bucket. Determines the number of projections.
FALSE_POSITIVES_PER_BUCKET = 256

# Hash tables processed per pass. Limits shuffle size, as each table shuffles the vectors once.
TABLES_PER_PASS = 6

# Maximum number of skewed buckets that get a ball, largest first. Tiling handles the remaining skew.
MAX_BALLS = 256


@dataclass(frozen=True)
class Hashing:
    """LSH parameters: `tables` hash tables, each with `projections` quantised by `width`."""

    width: float
    projections: int
    tables: int
    seed: int = 0

    @classmethod
    def plan(
        cls, n_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> "Hashing":
        """Choose parameters that reach `recall` at `threshold` while keeping buckets small."""
        distance = max(math.sqrt(2 - 2 * threshold), 1e-3)
        width = WIDTH_PER_DISTANCE * distance
        p_near = _collision_probability(width / distance)
        p_far = _collision_probability(width / math.sqrt(2))
        projections = max(
            math.ceil(math.log(FALSE_POSITIVES_PER_BUCKET / max(n_vectors, 1), p_far)),
            3,
        )
        return cls(
            width,
            projections,
            math.ceil(math.log(1 - recall, 1 - p_near**projections)),
            seed,
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each unit vector in each hash table."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        n_projections = self.tables * self.projections
        projected = unit_vectors @ rng.standard_normal(
            (unit_vectors.shape[1], n_projections)
        )
        quantised = np.floor(projected / self.width + rng.random(n_projections)).astype(
            np.int64
        )
        hash_terms = (2 * quantised + 1) * rng.integers(2**62, size=n_projections)
        return hash_terms.reshape(len(unit_vectors), self.tables, self.projections).sum(
            axis=2
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    tile_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`) whose float64 cosine similarity is at least `threshold`.

    Pairs below the threshold are never linked. A pair exactly at the threshold is found with
    probability `recall`, closer pairs with higher probability, and identical vectors always.
    Returns one row per input row: `vec_id`, `n_links`, `component_id` (the smallest id in its
    connected component), and `kept` (true when `vec_id` equals `component_id`).

    Vectors that are null, empty, all zeros, or contain a null or non-finite value are never linked,
    nor are vectors of different dimensions. Repeated rows count as duplicates. A row with a null
    id is linked normally but never kept. Other columns are ignored.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    members = embeddings.select(
        "vec_id",
        "embedding",
        F.when(is_valid, components.digest("embedding")).alias("digest"),
    )

    def job() -> DataFrame:
        nodes = components.deduplicate_contents(members, "embedding")
        hashing = Hashing.plan(nodes.count(), threshold, recall, seed)
        hashed = _assign_balls(
            _with_lsh_buckets(nodes.drop("digest"), hashing), threshold, tile_rows
        )
        edges_per_pass = (
            materialize(
                _compared(_assign_tiles(hashed, first_table, tile_rows), threshold)
            )
            for first_table in range(0, hashing.tables, TABLES_PER_PASS)
        )
        edges = reduce(
            DataFrame.unionByName, edges_per_pass, _link_within_balls(hashed)
        )

        node_components = components.find_connected_components(
            edges.filter("node != other")
        )
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        node_stats = components.with_component(
            nodes.join(link_counts, "node", "left"), node_components
        ).select(
            "digest",
            "component",
            F.expr("coalesce(links, 0) + copies - 1").alias("n_links"),
        )
        labeled = components.with_component_id(
            members.drop("embedding"), node_stats, "vec_id"
        )
        is_representative = F.coalesce(
            F.col("vec_id") == F.col("component_id"), F.lit(False)
        )
        n_links = F.zeroifnull("n_links").alias("n_links")
        return labeled.select(
            "vec_id", n_links, "component_id", is_representative.alias("kept")
        )

    return run_with_scratch_cleanup(embeddings.sparkSession, job)


def _collision_probability(width_per_distance: float) -> float:
    """Return the probability that two points collide under one quantised Gaussian projection."""
    ratio = width_per_distance
    tail = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - tail


def _materialize_with_column(
    nodes: DataFrame,
    name: str,
    data_type: str,
    compute: Callable[[np.ndarray], pa.Array],
) -> DataFrame:
    """Materialize `nodes` with a column computed from their unit vectors, batched by dimension."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["embedding"].value_lengths()
            for dim in dims.unique():
                sub_batch = batch.filter(pc.equal(dims, dim))
                vectors, norms = _to_scaled_matrix(sub_batch["embedding"])
                yield sub_batch.append_column(name, compute(vectors / norms[:, None]))

    schema = nodes.withColumn(name, F.lit(None).cast(data_type)).schema
    return materialize(nodes.mapInArrow(process_batches, schema))


def _with_lsh_buckets(nodes: DataFrame, hashing: Hashing) -> DataFrame:
    def compute_buckets(unit_vectors: np.ndarray) -> pa.Array:
        return to_list_array(
            hashing.buckets(unit_vectors).ravel(),
            np.arange(len(unit_vectors) + 1) * hashing.tables,
        )

    return _materialize_with_column(nodes, "buckets", "array<long>", compute_buckets)


def _assign_balls(hashed: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Add a `ball` column with the index of the first ball containing each vector, or -1."""
    centres = _find_ball_centres(hashed, tile_rows)
    cos_half_angle = math.sqrt((1 + threshold) / 2) + 1e-9

    def find_first_ball(unit_vectors: np.ndarray) -> pa.Array:
        ball_ids = np.full(len(unit_vectors), -1, np.int32)
        for ball_id, centre in enumerate(centres):
            if len(centre) == unit_vectors.shape[1]:
                ball_ids[
                    (ball_ids < 0)
                    & (unit_vectors @ centre > cos_half_angle * np.linalg.norm(centre))
                ] = ball_id
        return pa.array(ball_ids)

    if not centres:
        return hashed.withColumn("ball", F.lit(-1))
    return _materialize_with_column(hashed, "ball", "int", find_first_ball)


def _find_ball_centres(hashed: DataFrame, tile_rows: int) -> list[np.ndarray]:
    """Return the median directions of the first hash table's top skewed buckets, largest first."""
    norm = F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    )
    bucketed = hashed.select(
        F.col("buckets")[0].alias("bucket"), "embedding", norm.alias("norm")
    )
    skewed_buckets = (
        bucketed.groupBy("bucket").count().filter(F.col("count") > tile_rows)
    )
    centres = (
        bucketed.join(
            F.broadcast(
                skewed_buckets.orderBy(F.desc("count"), "bucket").limit(MAX_BALLS)
            ),
            "bucket",
        )
        .select("bucket", "count", "norm", F.posexplode("embedding").alias("axis", "x"))
        .groupBy("bucket", "count", "axis")
        .agg(F.percentile_approx(F.try_divide("x", "norm"), 0.5, 100).alias("x"))
        .groupBy("count", "bucket")
        .agg(F.sort_array(F.collect_list(F.struct("axis", "x")))["x"])
    )
    return [
        np.array(centre, float)
        for *_, centre in sorted(centres.collect(), reverse=True)
    ]


def _link_within_balls(hashed: DataFrame) -> DataFrame:
    """Link the members of each ball without comparing them, in the output schema of `_compared`."""
    members = hashed.filter("ball >= 0")
    ball_stats = members.groupBy("ball").agg(
        F.min("node").alias("other"), F.sum("copies").alias("all")
    )
    link_count = (F.col("all") - F.col("copies")).alias("links")
    return members.join(F.broadcast(ball_stats), "ball").select(
        "node", "other", link_count
    )


def _assign_tiles(hashed: DataFrame, first_table: int, tile_rows: int) -> DataFrame:
    """Assign vectors to the comparison blocks of one pass.

    A `block` pairs a tile with itself or, if `crossed`, with another tile. A bucket's largest ball
    occupies its last tiles, which are only compared with the preceding `open` tiles. Small blocks
    are batched into `cell`s to amortise the overhead of calling into Python.
    """
    pass_buckets = F.slice("buckets", first_table + 1, TABLES_PER_PASS)
    bucketed = hashed.select("*", F.posexplode(pass_buckets).alias("at", "bucket"))
    largest_ball = F.max(F.when(F.col("ball") >= 0, F.struct("count", "ball")))
    n_rows = F.sum("count")
    n_ball_rows = F.zeroifnull(largest_ball["count"])
    n_other_rows = n_rows - n_ball_rows
    is_tiled = (n_rows > tile_rows) | (n_ball_rows > 1)
    n_open_tiles = F.ceil(n_other_rows / tile_rows)
    n_tiles = n_open_tiles + F.ceil(n_ball_rows / tile_rows)
    n_output_rows = F.when(
        is_tiled, n_other_rows * n_tiles + n_ball_rows * n_open_tiles
    ).otherwise(n_rows)
    bucket_stats = materialize(
        bucketed.groupBy("bucket", "ball")
        .count()
        .groupBy("bucket")
        .agg(
            largest_ball["ball"].alias("largest"),
            n_open_tiles.alias("open"),
            n_tiles.alias("tiles"),
            is_tiled.alias("tiled"),
            n_output_rows.alias("dealt"),
        )
    )
    n_cells = (bucket_stats.agg(F.sum("dealt")).first()[0] or 0) // (2 * tile_rows) + 1

    tiled_buckets = broadcast_if_small(
        bucket_stats.filter("tiled").drop("tiled", "dealt")
    )
    tile_expr = "if(ball = largest, open + pmod(hash(node), tiles - open), pmod(hash(node), open))"
    block_id = F.xxhash64(
        "bucket", F.least("tile", "partner"), F.greatest("tile", "partner")
    )
    return (
        bucketed.join(tiled_buckets, "bucket", "left")
        .fillna(1, ["open", "tiles"])
        .withColumns(
            {
                "tile": F.expr(tile_expr),
                "partners": F.expr("if(ball = largest, open, tiles)"),
            }
        )
        .filter("partners > 0")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .select(
            F.pmod(block_id, F.lit(n_cells)).alias("cell"),
            F.size("embedding").alias("length"),
            block_id.alias("block"),
            (F.col("tile") != F.col("partner")).alias("crossed"),
            (F.col("tile") > F.col("partner")).alias("second"),
            F.slice("buckets", 1, first_table + F.col("at")).alias("earlier"),
            "node",
            "copies",
            "ball",
            "embedding",
        )
    )


def _compared(tiles: DataFrame, threshold: float) -> DataFrame:
    """Compare the vectors in each block and return one row per block and matched `node`.

    `links` is the node's link count in that block, and `other` is the representative of its
    connected component within the block.
    """

    def compare_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("block", "ascending"), ("second", "ascending")])
        left, right = np.hstack(list(_find_similar_pairs(cell, threshold)))
        nodes = cell["node"].to_numpy()
        copies = cell["copies"].to_numpy()
        link_counts = np.bincount(
            np.r_[left, right], copies[np.r_[right, left]], len(cell)
        )
        representatives = nodes[_label_components(len(cell), left, right)]
        edges = pa.table(
            {
                "node": nodes,
                "other": representatives,
                "links": link_counts.astype(np.int64),
            }
        )
        return edges.filter(link_counts > 0)

    return tiles.groupBy("cell", "length").applyInArrow(
        compare_cell, "node long, other long, links long"
    )


def _find_similar_pairs(cell: pa.Table, threshold: float) -> Iterator[np.ndarray]:
    """Yield the row indices of the similar pairs in each block.

    Pairs that share a ball, or a bucket in an earlier table, are skipped to avoid double counting.
    """
    vectors, norms = _to_scaled_matrix(cell["embedding"].combine_chunks())
    earlier_buckets = cell["earlier"].combine_chunks()
    block_ids, is_cross_tile, is_second_tile, ball_ids = (
        cell[name].to_numpy() for name in ("block", "crossed", "second", "ball")
    )
    for start, end in pairwise(
        [0, *np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1, len(cell)]
    ):
        split = end - is_second_tile[start:end].sum()
        rows = slice(start, split)
        columns = slice(split if is_cross_tile[start] else start, end)
        cosines = (
            vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
        )
        pairs = np.stack(np.nonzero(cosines >= threshold)) + [
            [0],
            [columns.start - start],
        ]
        left_ball, right_ball = ball_ids[pairs + start]
        pairs = pairs[
            :, (pairs[0] < pairs[1]) & ((left_ball != right_ball) | (left_ball < 0))
        ]
        if pairs.size:
            flat_buckets = earlier_buckets[start:end].flatten().to_numpy()
            for buckets in flat_buckets.reshape(
                end - start, len(flat_buckets) // (end - start)
            ).T:
                pairs = pairs[:, buckets[pairs[0]] != buckets[pairs[1]]]
        yield pairs + start


def _to_scaled_matrix(embeddings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors, scaled by powers of two to avoid overflow, and their norms."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _label_components(n_rows: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each row with the smallest row index in its connected component."""
    labels = np.arange(n_rows)
    while (labels[left] != labels[right]).any():
        endpoint_labels = labels[left], labels[right]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels

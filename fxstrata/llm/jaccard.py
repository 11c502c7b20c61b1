"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global ordering of shingles, two sets can only reach similarity t if their prefixes (the
first 1 - t of each set) overlap. Since this holds for every ordering, candidates must pass the
filter under several (Rong et al., 2013): ordering by ascending frequency generates candidates,
and the other orderings prune them before the full sets are joined and compared.

Every ordering starts with the shingles unique to one document. A document whose prefix contains
only unique shingles cannot match, so it is pruned after the initial count.

Shingles are compared by 64-bit hash. For two 10,000-word documents, a collision makes the overlap
off by one about once in 10^11 comparisons.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrata.llm import components
from fxstrata.llm.rows import (
    deduplicate_documents,
    select_keyed_texts,
    broadcast_if_small,
    exclude_documents,
)
from fxstrata.llm.shingles import count_shared_shingles, build_shingle_sets
from fxstrata.operators.joins import lookup
from fxstrata.sources.scratch import run_with_scratch_cleanup, materialize

# Likely candidates checked per set in the first pass. An exhaustive pass finds the remaining links.
INITIAL_CANDIDATES = 3


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents (`doc_id`, `text`) whose shingle Jaccard similarity is at least `threshold`.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text shorter than
    `shingle_words` words is one shingle. Candidates must pass the prefix filter under `orders`
    orderings. Documents sharing a prefix shingle are split into cells of up to about `cell_rows`.

    Null, empty or blank texts have no shingles and are never linked. Texts are not truncated, and
    the threshold is inclusive. Each row is evaluated on its own text, so repeated rows count as
    duplicates. A null id is never used to identify a group. Other columns are ignored.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3
    cell_rows: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.orders < 2:
            raise ValueError(
                "needs a threshold in (0, 1], one word or more and two orders or more"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and the `document` key for each row.

        `component_id` is the smallest id in the connected component. Documents already known to be
        connected are not compared, so a large near-duplicate group has roughly linear cost.
        """

        def job() -> DataFrame:
            singletons, members, nodes = self._contenders(docs)
            profiles = self._profiles(nodes)
            edges = materialize(self._verified(self._likely_pairs(profiles), profiles))
            node_components = components.find_connected_components(edges)
            remaining_pairs = materialize(
                self._open_pairs(components.with_component(profiles, node_components))
            )
            if not remaining_pairs.isEmpty():
                new_edges = materialize(self._verified(remaining_pairs, profiles))
                node_components = (
                    node_components
                    if new_edges.isEmpty()
                    else components.find_connected_components(edges.union(new_edges))
                )

            assignments = components.with_component(
                nodes.select("digest", "node"), node_components
            )
            columns = ["doc_id", "n_shingles", "component_id", "document"]
            singleton_groups = singletons.withColumn(
                "component_id", F.col("doc_id")
            ).select(columns)
            labeled = components.with_component_id(members, assignments, "doc_id")
            return labeled.select(columns).union(singleton_groups)

        return run_with_scratch_cleanup(docs.sparkSession, job)

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return each matching pair as `doc_id`, `other_id` (the smaller id) and `similarity`.

        Rows with identical shingle sets link only to their representative, the smallest id among
        them. Unlike `groups`, the output is quadratic in the size of a near-duplicate group.
        """

        def job() -> DataFrame:
            _, members, nodes = self._contenders(docs)
            profiles = self._profiles(nodes)
            edges = self._verified(
                self._open_pairs(profiles.withColumn("component", F.col("node"))),
                profiles,
            )
            identity_components = nodes.select(
                "digest", F.col("node").alias("component")
            )
            labeled = materialize(
                components.with_component_id(members, identity_components, "doc_id")
            )
            exact_duplicates = labeled.filter("doc_id != component_id").select(
                "doc_id",
                F.col("component_id").alias("other_id"),
                F.lit(1.0).alias("similarity"),
            )
            representatives = labeled.select(
                F.col("component").alias("node"), "component_id"
            ).distinct()
            id_columns = "component_id", "other_component_id"
            return exact_duplicates.union(
                _join_both_sides(edges, representatives).select(
                    F.greatest(*id_columns), F.least(*id_columns), "similarity"
                )
            )

        return run_with_scratch_cleanup(docs.sparkSession, job)

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, keeping all columns of the row with the smallest id in each group."""
        grouped = self.groups(docs)
        is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
        duplicate_keys = (
            grouped.filter(is_representative)
            .groupBy("document")
            .count()
            .filter("count > 1")
        )
        return deduplicate_documents(
            exclude_documents(docs, grouped.filter(~is_representative)),
            materialize(duplicate_keys),
        )

    def _contenders(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return rows with too little overlap to match, candidate rows, and distinct candidate sets."""
        texts = select_keyed_texts(docs)
        counts = materialize(count_shared_shingles(texts, self.shingle_words))
        size = F.col("n_shingles")
        is_candidate = (F.col("n_shared") >= _ceil_fraction(size, self._ratio)) | (
            F.col("rows") > 1
        )
        candidate_keys = broadcast_if_small(
            counts.filter(is_candidate).select("fingerprint")
        )
        texts = texts.join(
            candidate_keys, F.expr("document.fingerprint = fingerprint"), "left_semi"
        )
        shingle_sets = materialize(
            build_shingle_sets(texts, self.shingle_words)
            .withColumn("n_shingles", F.size("shingles").cast("long"))
            .withColumn("digest", F.when(size > 0, components.digest("shingles")))
        )
        columns = ["document.doc_id", "n_shingles", "document"]
        nodes = components.deduplicate_contents(shingle_sets, "shingles")
        return (
            counts.filter(~is_candidate).select(columns),
            shingle_sets.select(*columns, "digest"),
            nodes,
        )

    def _profiles(self, nodes: DataFrame) -> DataFrame:
        """Compute `shared` shingles (rarest first) and `prefixes` for each set that can still match.

        Unique shingles only count toward the prefix length. The additional orderings sort by the
        order of magnitude of a shingle's frequency, each breaking ties with a different hash.
        """
        sized_nodes = nodes.withColumn("size", F.size("shingles").cast("long"))
        entries = sized_nodes.select(
            "node", "size", F.explode("shingles").alias("shingle")
        )
        prefix_length = (
            F.size("ranked") - _ceil_fraction(F.col("size"), self._ratio) + 1
        )
        frequencies = entries.groupBy("shingle").count().filter("count > 1")
        ranked = (
            lookup(entries, frequencies, ["shingle"], "inner")
            .repartition("node")
            .groupBy("node", "size")
            .agg(
                F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias(
                    "ranked"
                )
            )
            .withColumn("room", prefix_length.cast("int"))
            .filter("room > 0")
        )

        def build_prefix(order: int) -> Column:
            def sort_key(entry: Column) -> Column:
                magnitude = F.log(8.0, entry["count"]).cast("int")
                return F.struct(
                    magnitude, F.xxhash64(entry["shingle"], F.lit(order)).alias("hash")
                )

            return F.slice(
                F.sort_array(F.transform("ranked", sort_key))["hash"], 1, F.col("room")
            )

        n_unshared = (F.col("size") - F.size("ranked")).cast("double")
        inverse_frequency_sum = F.aggregate(
            "ranked.count", n_unshared, lambda acc, count: acc + 1 / count
        )
        return materialize(
            ranked.select(
                "node",
                "size",
                "room",
                (inverse_frequency_sum / F.col("size")).alias("oddity"),
                F.col("ranked.shingle").alias("shared"),
                F.slice("ranked.shingle", 1, F.col("room")).alias("prefix"),
                F.array(*map(build_prefix, range(1, self.orders))).alias("prefixes"),
            )
        )

    def _postings(self, profiles: DataFrame, *extra_columns: str) -> DataFrame:
        """Build an inverted index with one row per `shingle` in each rarest-first prefix.

        `left` is the number of shingles remaining in the set, including the current one.
        """
        entries = profiles.select("*", F.posexplode("prefix").alias("at", "shingle"))
        n_remaining = (
            _ceil_fraction(F.col("size"), self._ratio) + F.col("room") - F.col("at") - 1
        )
        return entries.select(
            "shingle", "node", "size", n_remaining.alias("left"), *extra_columns
        )

    def _likely_pairs(self, profiles: DataFrame) -> DataFrame:
        """Pair each set with its likeliest matches among the sets sharing a prefix shingle.

        Candidates with the lowest `oddity` (mean inverse shingle frequency) are preferred.
        """
        postings = self._postings(profiles, "oddity")
        best_posting = F.min(F.struct("oddity", "node", "size", "left")).alias(
            "typical"
        )
        representatives = _alias_as_other(
            postings.groupBy("shingle").agg(best_posting).select("shingle", "typical.*")
        )
        ranked_candidates = F.sort_array(
            F.collect_set(F.struct("other_oddity", "other"))
        )["other"]
        return (
            lookup(postings, representatives, ["shingle"], "inner")
            .filter((F.col("node") != F.col("other")) & self._can_reach_threshold())
            .groupBy("node")
            .agg(
                F.explode(F.slice(ranked_candidates, 1, INITIAL_CANDIDATES)).alias(
                    "other"
                )
            )
        )

    def _open_pairs(self, profiles: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets are in different `component`s.

        Only sets outside a shingle's largest component probe the index. In a matching pair, the
        first common shingle is `early` in the smaller set, so two late postings need not be joined.
        Each shingle's postings are salted across cells, with early postings in the first cells.
        """
        is_early = F.col("left") >= _ceil_fraction(
            F.col("size"), 2 * self._ratio / (1 + self._ratio)
        )
        postings = self._postings(profiles, "component").withColumn("early", is_early)
        shingle_stats = (
            postings.groupBy("shingle", "component")
            .agg(F.count_if("early").alias("early"), F.count("*").alias("all"))
            .groupBy("shingle")
            .agg(
                F.max(F.struct("all", "component"))["component"].alias("largest"),
                F.ceil(F.sum("early") / self.cell_rows).alias("early_cells"),
                F.ceil((F.sum("all") - F.sum("early")) / self.cell_rows).alias(
                    "late_cells"
                ),
                F.count("*").alias("components"),
            )
            .filter("components > 1 AND early_cells > 0")
        )
        candidate_postings = materialize(
            lookup(postings, shingle_stats, ["shingle"], "inner")
        )
        posting_columns = ["shingle", "node", "size", "left", "component"]
        index_cell = F.when(
            F.col("early"), F.pmod(F.xxhash64("node"), F.col("early_cells"))
        ).otherwise(
            F.col("early_cells") + F.pmod(F.xxhash64("node"), F.col("late_cells"))
        )
        probe_cells = F.expr("sequence(0, early_cells + if(early, late_cells, 0) - 1)")
        index_side = _alias_as_other(
            candidate_postings.select(*posting_columns, index_cell.alias("cell"))
        )
        probe_side = candidate_postings.filter("component != largest").select(
            *posting_columns, "largest", F.explode(probe_cells).alias("other_cell")
        )
        is_canonical_order = F.expr(
            "other_component = largest OR other_component < component"
        )
        return (
            probe_side.join(index_side, ["shingle", "other_cell"])
            .filter(is_canonical_order & self._can_reach_threshold())
            .selectExpr("least(node, other) AS node", "greatest(node, other) AS other")
            .distinct()
        )

    def _can_reach_threshold(self) -> Column:
        """Positional filter: check that enough shingles remain if this is the first one shared."""
        return self._suffices(F.least("left", "other_left"))

    def _suffices(self, overlap: Column) -> Column:
        union_size = F.col("size") + F.col("other_size") - overlap
        return overlap * self._ratio.denominator >= union_size * self._ratio.numerator

    def _verified(self, candidates: DataFrame, profiles: DataFrame) -> DataFrame:
        """Prune candidates with the additional prefix filters, then verify their exact similarity."""
        prefix_filters = (
            F.arrays_overlap(F.col("prefixes")[order], F.col("other_prefixes")[order])
            for order in range(self.orders - 1)
        )
        filtered_pairs = _join_both_sides(
            candidates, profiles.select("node", "prefixes")
        ).filter(reduce(lambda acc, condition: acc & condition, prefix_filters))
        overlap = F.size(F.array_intersect("shared", "other_shared")).cast("long")
        similarity = overlap / (F.col("size") + F.col("other_size") - overlap)
        return (
            _join_both_sides(
                filtered_pairs.select("node", "other"),
                profiles.select("node", "size", "shared"),
            )
            .filter(self._suffices(overlap))
            .select("node", "other", similarity.alias("similarity"))
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def _ceil_fraction(size: Column, ratio: Fraction) -> Column:
    """Compute `ceil(size * ratio)` using integer arithmetic."""
    scaled = size * ratio.numerator + ratio.denominator - 1
    return F.call_function("div", scaled, F.lit(ratio.denominator))


def _alias_as_other(df: DataFrame) -> DataFrame:
    """Rename columns for the right side of a self-join, keeping the `shingle` join key."""
    overrides = {"node": "other", "shingle": "shingle"}
    return df.toDF(*(overrides.get(name, f"other_{name}") for name in df.columns))


def _join_both_sides(pairs: DataFrame, node_attributes: DataFrame) -> DataFrame:
    """Join `node_attributes` to both the `node` and `other` side of each pair."""
    return pairs.join(node_attributes, "node").join(
        _alias_as_other(node_attributes), "other"
    )

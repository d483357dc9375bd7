"""Exact Jaccard similarity self-join on word shingles, implemented as a metric-space join.

Jaccard distance (1 - similarity) satisfies the triangle inequality. Each set is assigned to the Voronoi region of its
nearest pivot and replicated to other regions whose boundary window contains it, which covers all cross-region matches.
Large regions are recursively split with new pivots, and the remaining pairs are compared exactly (see Jacox and
Samet, TODS 2008, and Silva and Reed, SIGMOD 2012).

Unrelated texts are all at distance 1 from each other, so using only a few pivots for the corpus would replicate every
set to every region. The first level therefore picks a pivot per neighbourhood of texts and uses an exact inverted
index of rare shingles to find each set's candidate pivots and regions. This pruning causes no false negatives.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollferry.llm.rows import (
    ROW_KEY_COLUMN,
    keyed_texts,
    deduplicate_by_key,
    select_rows_by_key,
)
from pollferry.llm.shingles import (
    filter_candidate_sets,
    rare_shingles,
    shingle_set,
    sketch,
)
from pollferry.llm.tiles import Tile, compare_in_tiles, pair_count
from pollferry.operators.components import connected_components
from pollferry.operators.joins import join_lookup, prefilter_by_keys
from pollferry.operators.selection import union_by_name, top_n_per_key
from pollferry.sources.scratch import Workspace, materialize

# Region membership flags. _VISITOR marks a replica from another region; pairs of replicas are compared elsewhere.
# _CORE marks sets within half the join radius of a first-level pivot, which all match by the triangle inequality.
_VISITOR, _CORE = 1, 2
# Fixed load added to each set's shingle count, which caps the number of sets per tile.
_SET_LOAD = 500
# Accept a split only if at most this fraction of the region's comparisons remains. This guarantees termination.
_USEFUL_SPLIT = 0.5
_ROUNDING_TOLERANCE = 1e-9
_SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class JaccardJoin:
    """Match texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent`` percent.

    Text is tokenised on ASCII whitespace, and A-Z is lowercased. ``pivots`` is the number of subregions a large
    region is split into, and ``block_load`` is the approximate shingle count above which a region is considered large.
    Neither affects the result.
    """

    width: int = 5
    percent: int = 80
    pivots: int = 8
    block_load: int = 500_000

    def __post_init__(self) -> None:
        if not (self.width > 0 and 0 < self.percent <= 100):
            raise ValueError("width must be positive, and percent between 1 and 100.")

    def components(self, documents: DataFrame) -> DataFrame:
        """Compute the connected components of the document similarity graph.

        For each input row, returns its key ``row``, ``doc_id``, its shingle set size ``n_shingles``, the smallest id
        in its component as ``component_id``, the number of matching rows ``n_links``, and ``kept``, which flags the
        document that represents the component.

        A text shorter than ``width`` words forms a single shingle. Null or blank texts have no shingles and never
        match. There is no limit on text length. Null ids sort last. Different texts with the same id are treated as
        separate documents and ordered by hash. Duplicate rows match each other and get the same result.
        Other columns are ignored. Empty input produces empty output.
        """
        texts = keyed_texts(documents)
        with Workspace() as work:
            sketched = texts.select(
                ROW_KEY_COLUMN, sketch("text", self.width, self.percent).alias("set")
            )
            sketches = work.store(
                sketched.select(
                    F.monotonically_increasing_id().alias("node"),
                    ROW_KEY_COLUMN,
                    "set.*",
                )
            )
            rows = materialize(sketches.select(ROW_KEY_COLUMN, "set_key", "size"))
            distinct_sets = work.store(_classes(sketches))
            candidates = work.store(
                filter_candidate_sets(distinct_sets, sketches, self.percent, work)
            )
            work.drop(sketches)
            edges = work.store(
                self._links(work.store(self._whole_sets(texts, candidates)), work)
            )
            summaries = materialize(_summarise_components(distinct_sets, edges, work))

        representative_key = F.coalesce(f"first.{ROW_KEY_COLUMN}", ROW_KEY_COLUMN)
        return join_lookup(rows, summaries, ["set_key"], "left").select(
            ROW_KEY_COLUMN,
            f"{ROW_KEY_COLUMN}.doc_id",
            F.col("size").alias("n_shingles"),
            representative_key["doc_id"].alias("component_id"),
            F.zeroifnull("n_links").alias("n_links"),
            (representative_key == F.col(ROW_KEY_COLUMN)).alias("kept"),
        )

    def drop_near_copies(self, documents: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping exactly one full row per component: the one with the smallest id."""
        return select_rows_by_key(documents, self.components(documents).filter("kept"))

    @property
    def _radius(self) -> float:
        return 1 - self.percent / 100 + _ROUNDING_TOLERANCE

    def _whole_sets(self, texts: DataFrame, distinct_sets: DataFrame) -> DataFrame:
        """Return each distinct set's ``node``, ``copies`` and full ``shingles``, computed from its first row's text."""
        first_rows = distinct_sets.select(f"first.{ROW_KEY_COLUMN}", "node", "copies")
        first_texts = deduplicate_by_key(
            prefilter_by_keys(texts, first_rows, ROW_KEY_COLUMN), ROW_KEY_COLUMN
        ).join(first_rows, ROW_KEY_COLUMN)
        return first_texts.select(
            "node",
            "copies",
            shingle_set("text", self.width)["shingles"].alias("shingles"),
        )

    def _links(self, sets: DataFrame, work: Workspace) -> DataFrame:
        """Return edges ``(one, other)`` connecting matching sets, with ``links`` summing to ``one``'s match count."""
        regions = work.store(self._first_regions(sets, work))
        core = regions.filter(F.col("flags") == _CORE).join(
            sets.select("node", "copies"), "node"
        )
        core_totals = work.store(
            core.groupBy("pivot").agg(F.sum("copies").alias("total"))
        )
        core_edges = join_lookup(
            core, core_totals, ["pivot"], keys_like=regions
        ).select(
            F.col("node").alias("one"),
            F.col("pivot").alias("other"),
            (F.col("total") - F.col("copies")).alias("links"),
        )
        members = regions.select(
            F.col("pivot").cast("string").alias("group"), "node", "flags", "load"
        )
        leaves = self._split_regions(members, sets, work)
        compare = partial(_compare_tile, percent=self.percent)
        tile_edges = compare_in_tiles(
            leaves, sets, compare, core_edges.columns, self.block_load, work
        )
        return core_edges.filter(F.col("links") > 0).unionByName(tile_edges)

    def _first_regions(self, sets: DataFrame, work: Workspace) -> DataFrame:
        """Return the sets assigned or replicated to each first-level ``pivot``'s region."""
        index = work.store(rare_shingles(sets, self.percent, work))
        # For each set, use the smallest node in its longest posting list as a pivot.
        posting_stats = work.store(
            index.groupBy("shingle").agg(
                F.count("*").alias("length"), F.min("node").alias("head")
            )
        )
        best_pivot = F.max(F.struct("length", "shingle", "head"))["head"].alias("pivot")
        node_pivots = (
            index.join(posting_stats.filter(F.col("length") > 1), "shingle")
            .groupBy("node")
            .agg(best_pivot)
        )
        pivots = node_pivots.select(F.col("pivot").alias("node"), "pivot").distinct()

        nearest_pivot = F.min(F.struct("distance", "pivot", "core", "load")).alias(
            "home"
        )
        distances = self._measured(
            work.store(_find_pivot_candidates(index, pivots, work)), sets
        )
        assignments = work.store(
            distances.groupBy("node").agg(nearest_pivot).select("node", "home.*")
        )

        # Replicate only to regions with a lower pivot id, so each pair is compared once.
        home_pivots = assignments.select("node", F.col("pivot").alias("home"))
        neighbours = (
            _find_pivot_candidates(index, assignments, work)
            .join(home_pivots, "node")
            .filter(F.col("pivot") < F.col("home"))
        )
        extents = work.store(
            assignments.groupBy("pivot").agg(F.max("distance").alias("extent"))
        )
        replica_candidates = self._measured(
            work.store(neighbours.join(extents, "pivot")), sets
        )
        replicas = replica_candidates.filter(
            F.col("distance") <= F.col("extent") + self._radius
        )
        flags = F.when(F.col("core"), _CORE).otherwise(0).alias("flags")
        return assignments.select("pivot", "node", flags, "load").unionByName(
            replicas.select("pivot", "node", F.lit(_VISITOR).alias("flags"), "load")
        )

    def _measured(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Add the Jaccard ``distance``, ``core`` flag and ``load`` to each ``(node, pivot)`` pair."""
        pivot_sets = sets.select(
            F.col("node").alias("pivot"), F.col("shingles").alias("centre")
        )
        node_sets = prefilter_by_keys(sets.select("node", "shingles"), pairs, "node")
        joined = pairs.join(node_sets, "node").join(
            prefilter_by_keys(pivot_sets, pairs, "pivot"), "pivot"
        )
        intersection_size, union_size = _intersection_and_union_sizes(
            F.col("shingles"), F.col("centre")
        )
        return joined.select(
            *pairs.columns,
            (1 - intersection_size / union_size).alias("distance"),
            (intersection_size * 200 >= union_size * (100 + self.percent)).alias(
                "core"
            ),
            (F.size("shingles") + _SET_LOAD).alias("load"),
        )

    def _split_regions(
        self, members: DataFrame, sets: DataFrame, work: Workspace
    ) -> DataFrame:
        """Repeatedly split oversized regions until splitting no longer saves enough comparisons."""
        cost = pair_count(F.col("load")).alias("effort")
        leaves = []
        while True:
            sizes = members.groupBy("group").agg(F.sum("load").alias("load"), cost)
            oversized, count = work.store_counted(
                sizes.filter((F.col("load") > self.block_load) & (F.col("effort") > 0))
            )
            if count:
                oversized_members = work.store(
                    members.join(oversized, "group", "left_semi")
                )
                subregions = work.store(self._subregions(oversized_members, sets, work))
                subregion_costs = subregions.groupBy("parent", "group").agg(cost)
                split_costs = subregion_costs.groupBy(
                    F.col("parent").alias("group")
                ).agg(F.sum("effort").alias("left"))
                accepted = oversized.join(split_costs, "group").filter(
                    F.col("left") <= F.col("effort") * _USEFUL_SPLIT
                )
                split_groups, count = work.store_counted(accepted.select("group"))
            if not count:
                return union_by_name([*leaves, members])
            leaves.append(work.store(members.join(split_groups, "group", "left_anti")))
            members = work.store(
                subregions.join(
                    split_groups.toDF("parent"), "parent", "left_semi"
                ).drop("parent")
            )

    def _subregions(
        self, members: DataFrame, sets: DataFrame, work: Workspace
    ) -> DataFrame:
        """Partition each region into Voronoi cells around pivots sampled from its non-replica members.

        A set can match one assigned to a cell only if its distance to that cell's pivot exceeds the distance to its
        nearest pivot by at most twice the join radius.
        """
        shingles = sets.select("node", "shingles")
        is_primary = F.col("flags").bitwiseAND(_VISITOR) == 0
        pivots = top_n_per_key(
            members.filter(is_primary),
            ["group"],
            [F.xxhash64("group", "node")],
            self.pivots,
            "rank",
        )
        centres = (
            pivots.join(shingles, "node")
            .groupBy("group")
            .agg(F.collect_list("shingles").alias("centres"))
        )

        def jaccard_distance(centre: Column) -> Column:
            intersection_size, union_size = _intersection_and_union_sizes(
                F.col("shingles"), centre
            )
            return 1 - intersection_size / union_size

        with_centres = join_lookup(
            members.join(shingles, "node"),
            work.store(centres),
            ["group"],
            keys_like=members,
        )
        with_distances = work.store(
            with_centres.select(
                *members.columns,
                F.transform("centres", jaccard_distance).alias("distances"),
            )
        )
        min_distance = F.array_min("distances")
        cell = F.col("cell")
        nearest_cell = F.array_position("distances", min_distance) - 1
        in_window = (F.col("distance") <= min_distance + 2 * self._radius) & (
            ~is_primary | (cell <= nearest_cell)
        )
        cells = with_distances.select(
            "*", F.posexplode("distances").alias("cell", "distance")
        ).filter(in_window)
        return cells.select(
            F.col("group").alias("parent"),
            F.concat_ws("/", "group", cell).alias("group"),
            "node",
            F.col("flags")
            .bitwiseOR(F.when(cell == nearest_cell, 0).otherwise(_VISITOR))
            .alias("flags"),
            "load",
        )


def _compare_tile(tile: Tile, percent: int) -> list[tuple[int, int, int]]:
    """Return ``(node, component root, matching row count)`` for each set with a match in the tile."""
    sizes = pc.list_value_length(tile.values["shingles"]).to_numpy().astype(np.int64)
    intersections = _intersection_sizes(
        pc.list_flatten(tile.values["shingles"]).to_numpy(), sizes
    )
    adjacency = tile.wanted() & (
        intersections * (100 + percent) >= (sizes[:, None] + sizes) * percent
    )
    adjacency |= adjacency.T
    match_counts = adjacency @ tile.values["copies"].to_numpy()
    edges = np.column_stack(
        [tile.nodes, tile.nodes[_component_roots(adjacency)], match_counts]
    )
    return list(map(tuple, edges[match_counts > 0].tolist()))


def _classes(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with its row count ``copies`` and its ``first`` row by id."""
    first_row = F.min(
        F.struct(
            F.col(f"{ROW_KEY_COLUMN}.doc_id").isNull().alias("anonymous"),
            ROW_KEY_COLUMN,
        )
    ).alias("first")
    non_empty = sketches.filter(F.col("size") > 0)
    return non_empty.groupBy("set_key", "size").agg(
        F.min("node").alias("node"), F.count("*").alias("copies"), first_row
    )


def _find_pivot_candidates(
    index: DataFrame, assignments: DataFrame, work: Workspace
) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` of every set in ``assignments`` that shares a rare shingle with it."""
    pivot_shingles = work.store(
        index.join(assignments.select("node", "pivot"), "node")
        .select("shingle", "pivot")
        .distinct()
    )
    return index.join(pivot_shingles, "shingle").select("node", "pivot").distinct()


def _intersection_and_union_sizes(left: Column, right: Column) -> tuple[Column, Column]:
    """Return the intersection and union sizes of two sets."""
    intersection_size = F.size(F.array_intersect(left, right)).cast("long")
    return intersection_size, F.size(left) + F.size(right) - intersection_size


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between different sets by multiplying the incidence matrix by its transpose."""
    order = np.argsort(shingles)
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    sorted_shingles = shingles[order]
    is_repeat = np.r_[False, sorted_shingles[1:] == sorted_shingles[:-1]]
    is_shared = is_repeat | np.r_[is_repeat[1:], False]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_repeat[is_shared]) - 1
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(
        0, columns[-1] + 1 if len(columns) else 0, _SHINGLES_PER_PRODUCT
    ):
        lo, hi = np.searchsorted(columns, [start, start + _SHINGLES_PER_PRODUCT])
        incidence = np.zeros((len(sizes), columns[hi - 1] - start + 1), np.float32)
        incidence[set_indices[lo:hi], columns[lo:hi] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(0) & unvisited)
    return roots


def _summarise_components(
    distinct_sets: DataFrame, edges: DataFrame, work: Workspace
) -> DataFrame:
    """Return the component's ``first`` row and per-row ``n_links`` for each ``set_key`` with duplicates or matches."""
    match_counts = edges.groupBy(F.col("one").alias("node")).agg(
        F.sum("links").alias("links")
    )
    labelled = match_counts.join(connected_components(edges), "node")
    matched = distinct_sets.join(labelled, "node", "left").filter(
        (F.col("copies") > 1) | F.col("links").isNotNull()
    )
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    component = F.coalesce("component", "node").alias("component")
    members = work.store(matched.select("set_key", "first", n_links, component))
    representatives = work.store(
        members.groupBy("component").agg(F.min("first").alias("first"))
    )
    return join_lookup(members.drop("first"), representatives, ["component"]).drop(
        "component"
    )

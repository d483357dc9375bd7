"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollferry.operators.joins import join_lookup
from pollferry.sources.scratch import Workspace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` of the undirected edges ``(one, other)`` a ``component``, identified by a member node.

    Each pass relabels every node with its lowest-hash neighbour and merges nodes that share a label, until no edges
    remain. Rehashing on each pass shrinks the graph by a constant factor on average, so even a chain takes O(log n)
    passes. Neighbours are aggregated rather than collected into lists, so nodes can have any degree.
    """
    with Workspace() as workspace:
        mappings = []
        edges, edge_count = workspace.store_counted(
            edges.select("one", "other").distinct()
        )
        while edge_count or not mappings:
            mappings.append(workspace.store(_lowest_neighbours(edges, len(mappings))))
            contracted, edge_count = workspace.store_counted(
                _contract_edges(edges, mappings[-1])
            )
            workspace.drop(edges)
            edges = contracted

        # Compose the mappings from last (smallest) to first, so the full node set is joined only once.
        components = mappings.pop()
        while len(mappings) > 1:
            components = workspace.store(
                _relabel_nodes(mappings.pop(), components, "component")
            )
        return materialize(
            _relabel_nodes(mappings[0], components, "component")
            if mappings
            else components
        )


def _lowest_neighbours(edges: DataFrame, pass_no: int) -> DataFrame:
    """Map each node to its lowest-ranked neighbour.

    A node counts as its own neighbour on even passes. Isolated pairs merge only on those passes, while a hub's
    leaves rely on the odd ones. The first pass ranks by edge direction instead of by hash, which contracts a star
    immediately if its edges point to the hub.
    """

    def rank_endpoint(endpoint: str) -> Column:
        rank = (
            F.xxhash64(F.lit(pass_no), endpoint)
            if pass_no
            else F.lit(endpoint == "one")
        )
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))

    src = rank_endpoint("one")
    dst = rank_endpoint("other")
    candidates = [F.least(src, dst)] * 2 if pass_no % 2 == 0 else [dst, src]
    node_candidates = F.arrays_zip(
        F.array("one", "other").alias("node"), F.array(*candidates).alias("offer")
    )
    return (
        edges.select(F.inline(node_candidates))
        .groupBy("node")
        .agg(F.min("offer")["node"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel edge endpoints using ``mapping``, then drop self-loops and duplicate edges."""
    remaining = _relabel_nodes(edges, mapping, "one", "other").filter(
        F.col("one") != F.col("other")
    )
    return remaining.select(
        F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")
    ).distinct()


def _relabel_nodes(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace node IDs in ``columns`` with their component in ``mapping``, leaving unmapped nodes unchanged."""
    relabelled = df
    for column in columns:
        lookup = mapping.select(
            F.col("node").alias(column), F.col("component").alias("_merged")
        )
        joined = join_lookup(relabelled, lookup, [column], "left", keys_like=df)
        relabelled = joined.withColumn(column, F.coalesce("_merged", column)).select(
            *df.columns
        )
    return relabelled

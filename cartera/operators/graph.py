"""Connected components and PageRank as iterative joins, materialized after each iteration."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from cartera.functions.amounts import or_zero, total
from cartera.operators.skew import HotKeys, salted_join, num_shuffle_partitions
from cartera.storage.scratch import Scratch, stage

_MIN_EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node ID in its component, given a two-column edge list.

    Returns ``node`` and ``component`` for every node except each component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a chain of n nodes takes about log n iterations instead of n.
    """
    node_cols = edges.columns
    links = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("component")
    )
    scratch = Scratch(edges.sparkSession)
    links = scratch.stage(links.filter("node <> component").distinct())
    while not _is_star_forest(links):
        links = scratch.stage(
            _small_star(_large_star(links), HotKeys.of(links, ["node"]))
        )
    return links


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "component")
    joined = salted_join(edges, min_neighbours, ["component"], "left")
    return joined.select(
        "node", coalesce("least", "component").alias("component")
    ).distinct()


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = hot_keys.join(edges, _min_neighbours(edges))
    node = when(col("component") == col("least"), col("node")).otherwise(
        col("component")
    )
    return joined.select(node.alias("node"), col("least").alias("component")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("node", "component")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.filter("side = 0 AND links > 1").isEmpty()


def page_rank(edges: DataFrame, *, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank over distinct ``source``, ``target`` edges with ``weight`` > 0.

    Returns ``node``, ``weight_in``, ``weight_out`` and ``score``; the scores sum to 1. A dangling
    node (one without outgoing edges) distributes its score uniformly over all nodes.

    The edges are partitioned once and cached on top of their staged files, so each iteration
    shuffles only scores and a lost executor's edges are simply reread. Each iteration stores only
    the contributions that nodes receive along edges. The remaining base score is the same for all
    nodes and is derived from the sum of those contributions.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.stage(edges)
        nodes = scratch.stage(_weighted_degrees(edges))
        node_count = max(nodes.count(), 1)
        hot_keys = HotKeys.of(edges, ["source"])
        normalized_edges = _partition_normalized_edges(edges, nodes, hot_keys).persist()
        try:
            base_score = 1 / node_count
            inflow = edges.select("source", lit(0.0).alias("received")).limit(0)
            for _ in range(iterations):
                joined = normalized_edges.join(
                    hot_keys.copy_out(inflow), hot_keys.salted_key, "left"
                )
                contributions = joined.groupBy(col("target").alias("source")).agg(
                    F.sum(_score(base_score, damping) * col("share")).alias("received")
                )
                metrics = Observation()
                inflow = scratch.stage(
                    contributions.observe(metrics, total("received").alias("sum"))
                )
                base_score = (1 - damping * metrics.get["sum"]) / node_count
        finally:
            normalized_edges.unpersist()
        ranked = nodes.join(inflow.withColumnRenamed("source", "node"), "node", "left")
        return stage(
            ranked.select(*nodes.columns, _score(base_score, damping).alias("score"))
        )


def _score(base_score: float, damping: float) -> Column:
    return or_zero("received") * damping + base_score


def _partition_normalized_edges(
    edges: DataFrame, nodes: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Normalize edge weights per source and repartition by source, salting the hot keys."""
    num_partitions = min(
        num_shuffle_partitions(edges), 1 + edges.count() // _MIN_EDGES_PER_TASK
    )
    salted = hot_keys.deal_out(edges).repartition(num_partitions, *hot_keys.salted_key)
    sources = hot_keys.copy_out(nodes.withColumnRenamed("node", "source"))
    share = (col("weight") / col("weight_out")).alias("share")
    return salted.join(sources, hot_keys.salted_key, "left").select(
        *hot_keys.salted_key, "target", share
    )


def _weighted_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        "weight", posexplode(array("source", "target")).alias("side", "node")
    )
    return endpoints.groupBy("node").agg(
        total("weight", col("side") == 1).alias("weight_in"),
        total("weight", col("side") == 0).alias("weight_out"),
    )

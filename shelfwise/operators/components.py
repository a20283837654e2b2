"""Connected components over an edge DataFrame, labelled by the largest node.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014), written with the
max-label convention so each component ends as a star around its largest
node, which is then the label. Each round is two aggregations and two joins
on the node key, all distributed; the only driver-side step is the
convergence test, one boolean per round: is the edge set a star forest yet. Rounds needed grow as
O(log^2 n) in the worst case and are few in practice.

Skew: a hub node with millions of neighbours meets map-side partial aggregation
(the per-node maximum). That maximum is written before it is joined, as adaptive
execution splits the rows of a hub only where both sides of a join are plain
scans; no neighbour list is ever collected into one row.

Lineage is cut every round by writing the round's edges as Parquet under the
session's checkpoint directory (shared storage on a cluster) and reading them
back, so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.context import materialize


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, self-loops and repeats removed."""
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v"))
    )
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(both: DataFrame) -> DataFrame:
    """For each node u, attach every smaller neighbour to the largest node of
    u's closed neighbourhood."""
    best = materialize(both.groupBy("u").agg(F.max("v").alias("m")).select(
        "u", F.greatest(F.col("u"), F.col("m")).alias("m")
    ), "cc-largest")
    smaller = both.where(F.col("v") < F.col("u"))
    return smaller.join(best, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """For each node u, attach u and its larger-or-equal neighbours to the
    largest among them. ``edges`` holds pairs (a, b) as undirected edges."""
    oriented = edges.select(
        F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")
    ).where(F.col("u") != F.col("v"))
    best = oriented.groupBy("u").agg(F.max("v").alias("m"))
    # Each edge (u, v) attaches both v and u to m(u); the repeats of (u, m(u))
    # are removed by the final distinct, so u needs no separate member list.
    pairs = oriented.join(best, "u").select(
        F.explode(F.array(
            F.struct(F.col("v").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("u").alias("a"), F.col("m").alias("b")),
        )).alias("p")
    )
    return pairs.select("p.a", "p.b").where(F.col("a") != F.col("b")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node with an edge is either a leaf with exactly one
    edge (to its centre) or a centre with no edge of its own. Large-star
    output always points a smaller node at a larger one, so each centre is
    then the largest node of its component. One job with one shuffle."""
    ends = edges.select(F.col("a").alias("x"), F.lit(1).alias("as_a"), F.lit(0).alias("as_b")).unionByName(
        edges.select(F.col("b").alias("x"), F.lit(0).alias("as_a"), F.lit(1).alias("as_b"))
    )
    bad = ends.groupBy("x").agg(F.sum("as_a").alias("na"), F.max("as_b").alias("nb")).where(
        (F.col("na") > 1) | ((F.col("na") > 0) & (F.col("nb") > 0))
    )
    return bad.isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the largest node of its connected component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``. The
    result has one row per distinct non-NULL value of ``nodes.node``: columns
    ``node`` and ``label``. Edges may name nodes outside ``nodes``; they still
    connect. The result does not depend on edge direction or order.
    """
    # The edge list is written once before the rounds: every round (and the
    # adaptive re-planning after each of its stages) then plans over a plain
    # scan instead of the whole plan that produced the edges.
    both = materialize(_undirected(edges), "cc-edges")
    current = materialize(_large_star(both), "cc-round")
    while not _is_star_forest(current):  # every other round brings nodes nearer to their centre
        small = _small_star(current)
        current = materialize(
            _large_star(
                small.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
                    small.select(F.col("b").alias("u"), F.col("a").alias("v"))
                )
            ),
            "cc-round",
        )
    # In a star forest each leaf holds exactly one edge (leaf, centre).
    labels = current.select(F.col("a").alias("node"), F.col("b").alias("centre"))
    return (
        nodes.select("node").where(F.col("node").isNotNull()).distinct()
        .join(labels, "node", "left")
        .select("node", F.coalesce(F.col("centre"), F.col("node")).alias("label"))
    )

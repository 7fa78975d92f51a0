"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlake.sources.store import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, one root for all nodes that the ``a``-``b`` pairs connect.

    Each pass moves every node to the neighbour of least hash, follows such moves twice
    more, and joins the nodes that met.  The hash changes by pass, so long chains shrink
    by a constant factor each time; passes end when no edge is left.
    """
    edges = materialize(edges.select("a", "b").where("a != b").distinct(), "edges")
    members = None
    turn = 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("order"), F.col(c).alias("node"))
        moves = both.groupBy("a").agg(F.least(F.min(order("b")), F.min(order("a"))).alias("least"))
        moves = materialize(moves.select(F.col("a").alias("node"), F.col("least.node").alias("root")), "moves")
        for _ in range(2):
            on = moves.select(F.col("node").alias("root"), F.col("root").alias("further"))
            moves = moves.join(on, "root").select("node", F.col("further").alias("root"))
        moves = materialize(moves, "moves")
        if members is None:
            members = moves
        else:
            on = moves.select(F.col("node").alias("root"), F.col("root").alias("further"))
            members = materialize(members.join(on, "root", "left").select("node", F.coalesce("further", "root").alias("root")), "members")
        side = lambda c: moves.select(F.col("node").alias(c), F.col("root").alias(f"new_{c}"))
        met = edges.join(side("a"), "a").join(side("b"), "b").where("new_a != new_b")
        edges = materialize(met.select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), "edges")
        turn += 1
    return members if members is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

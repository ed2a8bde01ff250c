"""Connected components of a link table, by repeated contraction of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``, both long).

    Each round moves every node to the neighbour that ranks lowest under that round's hash (or
    keeps it, if none ranks lower) and carries the links over to the new places; links within one
    place vanish. The random ranks shrink any shape of component, long chains included, by a
    constant share a round. All links and places stay in distributed tables; each round's are
    written to the shared checkpoint folder. ``component`` is one of the component's nodes.
    Links of a node to itself and NULL ends are ignored.
    """
    links = cut_lineage(_between_places(links, F.col("a"), F.col("b")))
    places, turn = None, 0
    while places is None or not links.isEmpty():
        ends = links.union(links.select("b", "a"))
        moves = cut_lineage(
            ends.groupBy(F.col("a").alias("node"))
            .agg(F.min(_rank(turn, F.col("b"))).alias("lowest"))
            .select("node", F.least("lowest", _rank(turn, F.col("node")))["node"].alias("to"))
        )
        if places is None:
            places = moves.select("node", F.col("to").alias("component"))
        else:
            step = moves.select(F.col("node").alias("component"), "to")
            places = places.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        places = cut_lineage(places)
        of_a = moves.select(F.col("node").alias("a"), F.col("to").alias("to_a"))
        of_b = moves.select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        links = cut_lineage(_between_places(links.join(of_a, "a").join(of_b, "b"), F.col("to_a"), F.col("to_b")))
        turn += 1
    return places


def _rank(turn: int, node: Column) -> Column:
    """Where a node stands in a round's random order."""
    return F.struct(F.xxhash64(F.lit(turn), node), node.alias("node"))


def _between_places(links: DataFrame, a: Column, b: Column) -> DataFrame:
    return links.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()

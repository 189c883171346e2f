"""Connected components of a link table of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.plans.sizing import materialize


def _pull_larger(links: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest of the node and its neighbours."""
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("_m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct()


def _pull_smaller(links: DataFrame) -> DataFrame:
    """Link a node and every neighbour below it to the smallest of those."""
    least = links.groupBy("a").agg(F.min("b").alias("_m"))
    below = links.join(least, "a").where("b <> _m").select(F.col("b").alias("a"), F.col("_m").alias("b"))
    return below.union(least.select("a", F.col("_m").alias("b"))).distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour and no larger ones, or larger ones only."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("_up"), F.lit(0).alias("_down"))
    ends = ends.union(links.select(F.col("b"), F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("_up").alias("_up"), F.max("_down").alias("_down"))
    return nodes.where("_up > 1 or _up = 1 and _down = 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Each node of the links (``a``, ``b``) with the smallest node that it reaches, as (``node``, ``component``).

    Every round links a node's neighbours to its smallest neighbour, first
    upwards and then downwards, until each component is a star around its
    smallest node. Rounds grow with the logarithm of a
    component's longest path, links never multiply, and there is no limit on
    rounds. Null ends and self-links are ignored, except that a self-link names a
    node that may stand alone.
    """
    known = links.select("a", "b").where("a is not null and b is not null")
    alone = known.where("a = b").select(F.col("a").alias("node")).distinct()
    stars = materialize(known.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _all_stars(stars):
        stars = materialize(_pull_smaller(_pull_larger(stars)))
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    linked = nodes.union(roots)
    return linked.union(alone.join(linked, "node", "left_anti").select("node", F.col("node").alias("component")))

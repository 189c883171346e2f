"""The station network: connected components and weighted PageRank.

Both are iterative DataFrame jobs driven from the driver by a loop that only
reads one scalar per round (a change flag or an L1 delta). Each round's state
is written as a reliable checkpoint into the shared checkpoint folder, so the
lineage stays one round deep and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.operators.components import connected_components
from velolake.operators.reports import filter_analysis_period
from velolake.plans.sizing import materialize
from velolake.session import checkpoint_root

DAMPING = 0.85
RANK_TOLERANCE = 1e-12


class _Rounds:
    """Holds the current round's state as a reliable checkpoint, so every round starts from stored data."""

    def __init__(self):
        self.current = None

    def advance(self, df: DataFrame) -> DataFrame:
        self.current = materialize(df)
        return self.current


def _links(trips: DataFrame) -> DataFrame:
    return trips.select(F.col("start_station_id").alias("a"), F.col("end_station_id").alias("b"))


def station_components(trips: DataFrame) -> DataFrame:
    """Each station with the smallest station id of its connected component and the component size."""
    checkpoint_root(trips.sparkSession)
    links = _links(trips)
    known = links.select(F.coalesce("a", "b").alias("a"), F.coalesce("b", "a").alias("b"))
    labels = connected_components(known)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("station_id"), F.col("component").alias("component_id"), "component_size"
    )


def station_flow_rank(
    trips: DataFrame, damping: float = DAMPING, tolerance: float = RANK_TOLERANCE
) -> DataFrame:
    """Weighted PageRank of stations over the period's trips between two known stations.

    Edge weights are trip counts between distinct stations; rank held by
    stations without outgoing weight is spread evenly over all stations. The
    loop stops when the L1 change of the rank vector falls below ``tolerance``.
    """
    spark = trips.sparkSession
    checkpoint_root(spark)
    t = _links(filter_analysis_period(trips)).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    nodes = materialize(t.select(F.explode(F.array("a", "b")).alias("v")).distinct())
    n_nodes = nodes.count()
    if n_nodes == 0:
        return spark.createDataFrame([], "station_id string, rank double")
    weights = t.where(F.col("a") != F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("w"))
    out_weight = weights.groupBy("a").agg(F.sum("w").alias("_W"))
    edges = materialize(weights.join(out_weight, "a").select("a", "b", (F.col("w") / F.col("_W")).alias("p")))
    sinks = nodes.join(out_weight.select(F.col("a").alias("v")), "v", "left_anti").select("v", F.lit(True).alias("_sink"))
    nodes = materialize(nodes.join(sinks, "v", "left").select("v", F.coalesce("_sink", F.lit(False)).alias("_sink")))
    base = (1.0 - damping) / n_nodes
    rounds = _Rounds()
    ranks = rounds.advance(nodes.select("v", "_sink", F.lit(1.0 / n_nodes).alias("r")))
    sink_mass = ranks.where("_sink").agg(F.sum("r")).first()[0] or 0.0
    # Each round shrinks the change by the damping factor at least, so the loop ends.
    while True:
        # One aggregate per round: each edge sends r * p to its target, each
        # station sends itself a zero share with its sink flag and old rank,
        # so stations without incoming weight keep a row and no join is needed.
        shares = edges.join(ranks.select(F.col("v").alias("a"), "r"), "a").select(
            F.col("b").alias("v"), (F.col("r") * F.col("p")).alias("_c"), F.lit(False).alias("_sink"), F.lit(0.0).alias("r")
        )
        own = ranks.select("v", F.lit(0.0).alias("_c"), "_sink", "r")
        summed = shares.unionByName(own).groupBy("v").agg(
            F.sum("_c").alias("_c"), F.max("_sink").alias("_sink"), F.sum("r").alias("r")
        )
        new = summed.select(
            "v",
            "_sink",
            "r",
            (F.lit(base) + F.lit(damping) * (F.col("_c") + F.lit(sink_mass / n_nodes))).alias("_r"),
        )
        new = rounds.advance(new)
        stats = new.agg(F.sum(F.abs(F.col("_r") - F.col("r"))), F.sum(F.when(F.col("_sink"), F.col("_r")))).first()
        ranks = new.select("v", "_sink", F.col("_r").alias("r"))
        sink_mass = stats[1] or 0.0
        if stats[0] < tolerance:
            break
    return ranks.select(F.col("v").alias("station_id"), F.col("r").alias("rank"))

"""Graph algorithms on the user similarity graph and the neighbourhood graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.numeric import is_finite
from tastegrid.operators.components import connected_components
from tastegrid.operators.similarity import positive_neighbors
from tastegrid.operators.skew import HotKeys
from tastegrid.workspace import materialize

# PageRank damping factor, applied to influence from followers. Every user also gets the base value.
DAMPING = 0.85
BASE_INFLUENCE = 0.15

# Number of iterations in one query plan before its lineage is truncated.
_ITERATIONS_PER_PLAN = 5

_EDGE_COLUMNS = ("user_id", "target_user_id")


def _get_distinct_users(similarities: DataFrame) -> DataFrame:
    return similarities.select(
        F.explode(F.array(*_EDGE_COLUMNS)).alias("user_id")
    ).distinct()


def taste_communities(similarities: DataFrame, min_similarity: float) -> DataFrame:
    """Find connected components of users, linking pairs that meet `min_similarity` both ways."""
    edges = similarities.where(
        is_finite("similarity") & (F.col("similarity") >= min_similarity)
    )
    is_forward = F.col("user_id") < F.col("target_user_id")
    mutual_edges = (
        edges.groupBy(
            F.least(*_EDGE_COLUMNS).alias("a"), F.greatest(*_EDGE_COLUMNS).alias("b")
        )
        .agg((F.bool_or(is_forward) & F.bool_or(~is_forward)).alias("both_ways"))
        .where("both_ways")
    )
    communities = connected_components(
        _get_distinct_users(similarities).toDF("node"), mutual_edges
    )
    return communities.toDF("user_id", "community_id", "n_members")


def service_areas(neighborhoods: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Find connected components of restaurants, linking those that share a neighbourhood."""
    # Linking each neighbourhood to one hub restaurant gives the same components as all pairs would.
    hubs = materialize(
        neighborhoods.groupBy("anchor_id").agg(F.min("restaurant_id").alias("hub"))
    )
    edges = (
        neighborhoods.join(hubs, "anchor_id")
        .select("hub", "restaurant_id")
        .toDF("a", "b")
    )
    counts = hubs.groupBy(F.col("hub").alias("node")).agg(
        F.count("*").alias("n_anchors")
    )
    nodes = restaurants.select(F.col("restaurant_id").alias("node")).join(
        counts, "node", "left"
    )
    areas = connected_components(nodes.fillna(0), edges)
    return areas.toDF("restaurant_id", "area_id", "n_restaurants", "n_anchors")


def taste_influence(similarities: DataFrame, iterations: int) -> DataFrame:
    """Run unnormalized PageRank over positive similarities for a fixed number of `iterations`."""
    if iterations < 1:
        raise ValueError("At least one iteration is needed")
    edges = positive_neighbors(similarities).where("user_id <> target_user_id")
    hot_keys = HotKeys(edges, ["user_id"])
    out_weights = edges.groupBy("user_id").agg(F.sum("similarity").alias("weight"))
    transition_prob = (F.col("similarity") / F.col("weight")).alias("share")
    edges = materialize(
        hot_keys.lookup(edges, out_weights).select(*_EDGE_COLUMNS, transition_prob)
    )

    # Only users with followers are tracked; all others stay at the base value.
    influence = F.coalesce("influence", F.lit(BASE_INFLUENCE))
    scored_edges = edges.withColumn("influence", F.lit(1.0))
    for iteration in range(1, iterations + 1):
        ranks = scored_edges.groupBy(F.col("target_user_id").alias("user_id")).agg(
            F.count("*").alias("n_followers"),
            (BASE_INFLUENCE + DAMPING * F.sum(F.col("share") * influence)).alias(
                "influence"
            ),
        )
        if iteration % _ITERATIONS_PER_PLAN == 0 and iteration < iterations:
            ranks = materialize(ranks)
        scored_edges = hot_keys.lookup(edges, ranks.drop("n_followers"), "left")
    return (
        _get_distinct_users(similarities)
        .join(ranks, "user_id", "left")
        .fillna({"n_followers": 0, "influence": BASE_INFLUENCE})
    )

"""Exact k-nearest-neighbour search on the sphere, with no distance limit.

An expanding radius search fails for a remote origin: the first radius with any match may cover a
whole country. Instead, places are indexed in a tree of tiles. Each origin traverses the tree from
coarse to fine, pruning the tiles that cannot contain any of its nearest places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions.geo import (
    EARTH_RADIUS_M,
    squared_chord_to_angle,
    squared_chord_distance,
)
from tastegrid.operators.ordering import top_k
from tastegrid.operators.sizing import will_broadcast
from tastegrid.operators.skew import lookup, spread
from tastegrid.operators.spatial import DEFAULT_POINT, to_unit_vectors
from tastegrid.workspace import materialize, materialize_with_metrics

# Each tile splits into SPLIT x SPLIT child tiles. Tiles at the deepest level are a few cm wide.
SPLIT = 8
LEVELS = 10

# Traversal stops at the first level where no tile contains more than this many places.
LEAF_PLACES = 64

# Upper levels have few tiles and heavily skewed joins, so they are broadcast. At deeper levels,
# skewed tiles are salted.
MAX_BROADCAST_TILES = 100_000

# Floating-point tolerance for comparing Euclidean distances on the unit sphere.
_SLACK = 1e-12


def _tile_id_sql(level: int) -> str:
    """Return the SQL expression for a point's tile id. Level 0 is the whole sphere."""
    grid_size = SPLIT**level
    row = f"least(floor((lat + 90) / 180 * {grid_size}), {grid_size - 1})"
    column = f"least(floor((lng + 180) / 360 * {grid_size}), {grid_size - 1})"
    return f"{row} * {grid_size} + {column}"


def _summarize_tiles(places: DataFrame) -> DataFrame:
    """Return each non-empty `tile` with its `level`, `parent`, `n_places` and bounding box."""
    levels = places.withColumn("level", F.expr(f"explode(sequence(1, {LEVELS}))"))
    tiles = levels.selectExpr("*", "path[level - 1] AS parent", "path[level] AS tile")
    return tiles.groupBy("level", "parent", "tile").agg(
        F.count("*").alias("n_places"),
        *(F.min(f"place_{axis}").alias(f"low_{axis}") for axis in "xyz"),
        *(F.max(f"place_{axis}").alias(f"high_{axis}") for axis in "xyz"),
    )


def _join_by_tile(candidates: DataFrame, df: DataFrame, tile_col: str) -> DataFrame:
    """Join on `tile_col`, handling the skew caused by many origins sharing a tile."""
    return lookup(
        candidates if will_broadcast(df) else materialize(candidates), df, [tile_col]
    )


def _descend_tile_tree(
    candidates: DataFrame,
    origin_col: str,
    tiles: DataFrame,
    level_sizes: list[int],
    k: int,
) -> DataFrame:
    """Descend from level 1 to the leaf tiles that may contain each origin's `k` nearest places."""
    zero = ["0"] * 3
    gaps = [
        f"low_{axis} - origin_{axis}, origin_{axis} - high_{axis}" for axis in "xyz"
    ]
    min_distance = F.sqrt(
        squared_chord_distance([f"greatest({gap}, 0)" for gap in gaps], zero)
    )
    max_distance = F.sqrt(
        squared_chord_distance([f"least({gap})" for gap in gaps], zero)
    )

    # At least k places lie within the upper bound, so prune tiles that are entirely beyond it.
    origin_window = Window.partitionBy(origin_col)
    running_window = origin_window.orderBy("farthest").rowsBetween(
        Window.unboundedPreceding, 0
    )
    candidate_bound = F.when(
        F.sum("n_places").over(running_window) >= k, F.col("farthest")
    )
    upper_bound = F.min("certain").over(origin_window)
    is_within_bound = F.isnull("bound") | (F.col("closest") <= F.col("bound") + _SLACK)

    output_cols = candidates.columns
    for level, n_tiles in enumerate(level_sizes, 1):
        join_key = "tile" if level == 1 else "parent"
        level_tiles = tiles.where(f"level = {level}")
        candidates = candidates.withColumnRenamed("tile", join_key)
        if n_tiles <= MAX_BROADCAST_TILES:
            candidates = candidates.join(F.broadcast(level_tiles), join_key)
        else:
            candidates = _join_by_tile(candidates, level_tiles, join_key)
        candidates = (
            candidates.withColumns({"closest": min_distance, "farthest": max_distance})
            .withColumn("certain", candidate_bound)
            .withColumn("bound", upper_bound)
            .where(is_within_bound)
            .select(*output_cols)
        )
    return candidates


def find_nearest_places(
    origins: DataFrame, origin_col: str, places: DataFrame, place_col: str, k: int
) -> DataFrame:
    """Return the `k` nearest places to each origin, with `rank` and `distance_m`.

    `origin_col` and `place_col` name the id columns. Ties are broken by the smaller place id, and
    rows without valid coordinates are dropped.
    """
    # Among places with identical coordinates, only the first k can appear in any result.
    places = top_k(
        places.where(DEFAULT_POINT.is_valid()).select(place_col, *DEFAULT_POINT),
        DEFAULT_POINT,
        [place_col],
        k,
    )
    path = F.expr(f"array({', '.join(map(_tile_id_sql, range(LEVELS + 1)))})")
    places, place_xyz = to_unit_vectors(
        places.drop("rank").withColumn("path", path), "place"
    )
    places = materialize(places)
    tiles, metrics = materialize_with_metrics(
        _summarize_tiles(places),
        crowded=F.max(F.when(F.col("n_places") > LEAF_PLACES, F.col("level"))),
        n_tiles=F.array(
            *(F.expr(f"count_if(level = {level})") for level in range(LEVELS + 1))
        ),
        # The first level has at most SPLIT * SPLIT tiles.
        first=F.collect_list(F.when(F.col("level") == 1, F.col("tile"))),
    )
    depth = min((metrics["crowded"] or 0) + 1, LEVELS)

    origins, origin_xyz = to_unit_vectors(
        origins.where(DEFAULT_POINT.is_valid()).select(origin_col, *DEFAULT_POINT),
        "origin",
    )
    top_level_tiles = F.explode(F.lit(metrics["first"]).cast("array<bigint>"))
    frontier = spread(origins, origin_col).withColumn("tile", top_level_tiles)
    leaf_places = places.withColumn("tile", F.get("path", depth))
    distance = (
        squared_chord_to_angle(squared_chord_distance(origin_xyz, place_xyz))
        * EARTH_RADIUS_M
    )
    candidates = _descend_tile_tree(
        frontier, origin_col, tiles, metrics["n_tiles"][1 : depth + 1], k
    )
    pairs = _join_by_tile(candidates, leaf_places, "tile")
    ranked = top_k(
        pairs.withColumn("distance_m", distance),
        [origin_col],
        ["distance_m", place_col],
        k,
    )
    return ranked.select(origin_col, "rank", place_col, "distance_m")

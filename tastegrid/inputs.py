"""Input tables for a run, and the derived DataFrames shared by most jobs."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastegrid.functions.geo import Radius
from tastegrid.operators import ratings
from tastegrid.operators.factor_model import FactorModel
from tastegrid.operators.neighborhood import build_neighborhoods
from tastegrid.operators.skew import lookup
from tastegrid.operators.spatial import filter_within_radius
from tastegrid.session import run_concurrently
from tastegrid.sources.jdbc import Database, read_query
from tastegrid.sources.models import ModelStore
from tastegrid.sources.parquet import read_table
from tastegrid.sources.schemas import SCHEMAS, SCORE_TABLES
from tastegrid.workspace import materialize

# A directory of Parquet tables, or a database with the same table names.
Source = str | Database

# A list of user IDs, or a DataFrame with a `user_id` column. Nulls and duplicates are ignored.
UserIds = Sequence[int] | DataFrame

# Global mean of the model stored in the `user_factors` and `menu_factors` tables.
SAVED_GLOBAL_MEAN = 0.625


def _to_user_id_df(spark: SparkSession, user_ids: UserIds) -> DataFrame:
    if not isinstance(user_ids, DataFrame):
        user_ids = spark.createDataFrame(
            pa.table({"user_id": pa.array(user_ids, pa.int64())})
        )
    return ratings.distinct_reviewers(user_ids)


class Inputs:
    """Lazily loads input tables. Jobs that share an instance reuse its derived DataFrames.

    Anchor users are those with at least one review, restricted to `user_ids` if provided.
    """

    def __init__(
        self, spark: SparkSession, source: Source, user_ids: UserIds | None = None
    ) -> None:
        self.spark = spark
        self.named = None if user_ids is None else _to_user_id_df(spark, user_ids)
        self._source = source
        self._made: dict[Hashable, DataFrame] = {}
        self._locks: dict[Hashable, Lock] = {}

    def _once(self, key: Hashable, factory: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(key, Lock()):
            if key not in self._made:
                self._made[key] = factory()
            return self._made[key]

    def table(self, name: str, without: Sequence[str] = ()) -> DataFrame:
        """Load an input table with its declared schema. Raises `SchemaError` on a mismatch."""
        return self._once((name, *without), lambda: self._read(name, without))

    def _read(self, name: str, without: Sequence[str]) -> DataFrame:
        if not isinstance(self._source, Database):
            return read_table(self.spark, self._source, name).drop(*without)
        key = StructType.fromDDL(SCHEMAS[name]).names[0]
        df = read_query(
            self.spark, self._source, f"SELECT * FROM {name}", SCHEMAS[name], key
        )
        # Materialize to avoid repeated database scans and give every step a consistent snapshot.
        return materialize(df.drop(*without))

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Return the requested input tables, keyed by name."""
        return {name: self.table(name) for name in names}

    @property
    def users(self) -> DataFrame:
        """All users with their home coordinates."""
        return self.table("user_info")

    @property
    def restaurants(self) -> DataFrame:
        """The full restaurant table."""
        return self.table("restaurant_info")

    @property
    def places(self) -> DataFrame:
        """The ID and coordinates of each restaurant."""
        return self.restaurants.select("restaurant_id", "lat", "lng")

    @property
    def reviews(self) -> DataFrame:
        """All stored reviews (likes and dislikes), without the `body` column."""
        return self.table("reviews", without=["body"])

    @property
    def score_tables(self) -> dict[str, DataFrame]:
        """The stored scores of the three recommenders."""
        return self.tables(*SCORE_TABLES)

    @property
    def anchors(self) -> DataFrame:
        """Materialized anchor users with their coordinates."""
        return self._once("anchors", lambda: materialize(self._active_users()))

    @property
    def menu_ratings(self) -> DataFrame:
        """Materialized `rating` per user, restaurant and menu."""
        return self._ratings(ratings.menu_ratings)

    @property
    def restaurant_ratings(self) -> DataFrame:
        """Materialized `rating` per user and restaurant."""
        return self._ratings(ratings.restaurant_ratings)

    def _active_users(self) -> DataFrame:
        active = ratings.active_users(self.users, self.reviews)
        return (
            active
            if self.named is None
            else active.join(self.named, "user_id", "left_semi")
        )

    def _ratings(self, rating_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return self._once(
            rating_fn, lambda: materialize(rating_fn(self.reviews).drop("n_reviews"))
        )

    def near(self, radius: Radius) -> DataFrame:
        """Return the anchor users' neighbourhoods (restaurants within `radius`)."""
        return self._once(
            radius,
            lambda: build_neighborhoods(self._active_users(), self.places, radius),
        )

    def near_and_ratings(self, radius: Radius) -> list[DataFrame]:
        """Compute `near` and `menu_ratings` concurrently."""
        return run_concurrently(
            self.spark, lambda: self.near(radius), lambda: self.menu_ratings
        )

    def reviews_near(self, lat: float, lng: float, radius: Radius) -> DataFrame:
        """Return reviews of restaurants within `radius` of the given point."""
        nearby = materialize(
            filter_within_radius(self.places, lat, lng, radius).select("restaurant_id")
        )
        return lookup(self.reviews, nearby, ["restaurant_id"], "left_semi")

    def saved_model(self, model_dir: str | None = None) -> FactorModel:
        """Load the user-menu factor model from `model_dir` if set, or from the input tables."""
        if model_dir:
            return ModelStore(self.spark, model_dir).model("menu")
        user_factors = self.table("user_factors")
        menu_factors = self.table("menu_factors")
        return FactorModel.from_tables(
            SAVED_GLOBAL_MEAN, user_factors, menu_factors, "menu_id"
        )

"""Tests that compare approximate queries with exact, brute-force results."""

import numpy as np
import pandas as pd
import pytest

from tastegrid import plain_sql as sql
from tastegrid.operators import taste_search, vector_search
from tastegrid.operators.taste_search import SearchConfig, approx_best_matches
from tastegrid.plans import neighborhoods, scores, tastes
from tastegrid.workspace import materialize
from tests.support import create_df, run_sql

PARAMETRIZE_DATASETS = pytest.mark.parametrize(
    "folder", ["medium_dir", "odd_dir"], indirect=True
)


@pytest.fixture
def folder(request):
    return request.getfixturevalue(request.param)


def assert_ranked(result, key, score_col):
    """Assert that ranks are consecutive from 1, by descending score then ascending target ID."""
    ordered = result.sort_values(
        [key, score_col, f"target_{key}"], ascending=[True, False, True]
    )
    assert (ordered["rank"] == ordered.groupby(key).cumcount() + 1).all()
    assert ordered["rank"].max() <= 10
    assert not result.duplicated([key, f"target_{key}"]).any()


def pairwise_cosines(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    return cosines


def compute_recall(result, ids, vectors):
    assert_ranked(result, "menu_id", "cosine")
    cosines = pairwise_cosines(vectors)
    rows = ids.searchsorted(result.menu_id)
    columns = ids.searchsorted(result.target_menu_id)
    np.testing.assert_allclose(result.cosine, cosines[rows, columns], atol=1e-9)
    top_10_cutoffs = np.sort(cosines, axis=1)[:, -10]
    return (result.cosine >= top_10_cutoffs[rows] - 1e-9).sum() / (10 * len(ids))


@PARAMETRIZE_DATASETS
def test_similar_menus_meet_recall_threshold(spark, folder):
    menus = run_sql(
        folder,
        "FROM menu_factors WHERE menu_id <> -1 AND list_unique(factors) > 1 ORDER BY 1",
    )
    result = tastes.approx_similar_menus(spark, folder).toPandas()
    vectors = np.array(menus["factors"].to_pylist())
    assert compute_recall(result, menus["menu_id"].to_numpy(), vectors) >= 0.85


def test_vector_search_handles_duplicates_clusters_and_split_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 40)
    vectors = np.random.default_rng(3).normal(size=(900, 8))
    vectors[:300] = vectors[0]
    vectors[300:600] = vectors[300] + vectors[600:] / 100
    vectors = vectors.astype("float32").astype("float64")
    menus = create_df(
        spark, "menu_id bigint, factors array<float>", list(enumerate(vectors.tolist()))
    )
    result = vector_search.approx_similar_vectors(
        menus, "menu_id", "factors", 10
    ).toPandas()
    assert compute_recall(result, np.arange(900), vectors) >= 0.85


@pytest.mark.parametrize("n_vectors", [0, 1, 3])
def test_vector_search_handles_fewer_than_k_vectors(spark, n_vectors):
    vectors = [[0.0, 0.0], [1.0, 0.0], [-1.0, 0.1], [0.0, -1.0]][: n_vectors + 1]
    menus = create_df(
        spark, "menu_id bigint, factors array<float>", list(enumerate(vectors))
    )
    result = vector_search.approx_similar_vectors(menus, "menu_id", "factors", 10)
    assert result.count() == n_vectors * (n_vectors - 1)


@PARAMETRIZE_DATASETS
def test_global_neighbors_approximate_exact_top_k_similarity(spark, folder):
    ratings = run_sql(folder, f"WITH {sql.MENU_RATINGS} FROM ratings").to_pandas()
    matrix = ratings.pivot(
        index="user_id", columns=["restaurant_id", "menu_id"], values="rating"
    )
    matrix = matrix[matrix.nunique(axis=1) > 1]
    exact = 100 * pairwise_cosines(
        matrix.sub(matrix.mean(axis=1), axis=0).fillna(0).to_numpy()
    )

    result = tastes.approx_global_neighbors(spark, folder).toPandas()
    rows, columns = (
        matrix.index.get_indexer(result[key]) for key in ("user_id", "target_user_id")
    )
    np.testing.assert_allclose(result.similarity, exact[rows, columns], atol=1e-8)
    assert (result.similarity > 0).all()
    assert_ranked(result.round({"similarity": 6}), "user_id", "similarity")
    assert (
        result.similarity.sum() >= 0.95 * np.sort(exact, axis=1)[:, -10:].clip(0).sum()
    )


def measure_search_quality(spark, matrix, config=SearchConfig()):
    """Return the ratio of approximate to exact total top-10 similarity for a user-menu matrix."""
    ratings = pd.DataFrame(matrix)
    ratings = ratings[ratings.nunique(axis=1) > 1]
    exact = 100 * pairwise_cosines(
        ratings.sub(ratings.mean(axis=1), axis=0).fillna(0).to_numpy()
    )
    records = [
        (user, 1, menu, rating)
        for (user, menu), rating in ratings.stack().dropna().items()
    ]
    schema = "user_id bigint, restaurant_id bigint, menu_id bigint, rating double"
    result = approx_best_matches(
        materialize(create_df(spark, schema, records)), 10, config
    ).toPandas()
    rows, columns = (
        ratings.index.get_indexer(result[key]) for key in ("user_id", "target_user_id")
    )
    np.testing.assert_allclose(result.similarity, exact[rows, columns], atol=1e-8)
    return (
        result.similarity.sum()
        / np.partition(exact, -10, axis=1)[:, -10:].clip(0).sum()
    )


def make_dense_ratings(n_users):
    """Generate binary ratings from latent factors, with each user rating 20 of 100 menus."""
    rng = np.random.default_rng(n_users)
    odds = np.exp(0.7 + rng.normal(size=(n_users, 4)) @ rng.normal(size=(4, 100)))
    is_rated = rng.random(odds.shape).argsort(axis=1) < 20
    return np.where(is_rated, rng.random(odds.shape) < odds / (1 + odds), np.nan)


def test_global_neighbors_when_all_users_rate_the_same_few_menus(spark):
    matrix = np.random.default_rng(7).choice(
        [0.0, 1.0, np.nan, np.nan, np.nan], (4000, 10)
    )
    assert measure_search_quality(spark, matrix) >= 0.9


@pytest.mark.parametrize("n_users", [3000, 8000])
def test_global_neighbors_meet_quality_threshold_on_dense_ratings(spark, n_users):
    assert measure_search_quality(spark, make_dense_ratings(n_users)) >= 0.94


def test_low_budget_search_reaches_target_quality_with_heavy_users(spark):
    matrix = make_dense_ratings(500)
    matrix[:3] = np.random.default_rng(1).integers(0, 2, (3, 100))
    assert (
        measure_search_quality(
            spark, matrix, SearchConfig(0.9, 128, 2, 32, heavy_above=50)
        )
        >= 0.9
    )


@PARAMETRIZE_DATASETS
def test_nearby_rater_counts_are_within_tolerance(spark, folder):
    exact_sql = f"""WITH {sql.NEAR}
    SELECT a.user_id AS anchor_id, count(DISTINCT n.restaurant_id) AS n_restaurants,
           count(DISTINCT r.user_id) AS n_raters
    FROM anchors a LEFT JOIN near n ON n.anchor_id = a.user_id
    LEFT JOIN reviews r ON r.restaurant_id = n.restaurant_id AND like_dislike IS NOT NULL
    GROUP BY 1"""
    result = neighborhoods.approx_nearby_raters(spark, folder).toPandas()
    joined = result.merge(
        run_sql(folder, exact_sql).to_pandas(), how="outer", validate="1:1"
    )
    assert (abs(joined.approx_raters - joined.n_raters) <= 0.05 * joined.n_raters).all()


@PARAMETRIZE_DATASETS
def test_quantile_rank_error_is_within_tolerance(spark, folder):
    result = scores.approx_score_quantiles(spark, folder).collect()
    assert len(result) == 28
    for row in result:
        values = run_sql(folder, f"FROM {row.table_name}").column(2).to_numpy()
        values = values[np.isfinite(values)]
        assert row.n_values == len(values)
        assert row.estimate in values
        assert (values < row.estimate).sum() <= (row.percentile / 100 + 0.001) * len(
            values
        ) + 1
        assert (values <= row.estimate).sum() >= (row.percentile / 100 - 0.001) * len(
            values
        ) - 1


@pytest.mark.parametrize(
    "query",
    [
        tastes.approx_global_neighbors,
        tastes.approx_similar_menus,
        neighborhoods.approx_nearby_raters,
    ],
)
def test_search_returns_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_quantiles_are_null_for_empty_input(spark, empty_dir):
    result = scores.approx_score_quantiles(spark, empty_dir).collect()
    assert [(row.n_values, row.estimate) for row in result] == [(0, None)] * 28


def test_later_sweep_prunes_candidates_below_top_k_threshold(spark, monkeypatch):
    # Use a single task so that all six users are in the same block.
    monkeypatch.setattr(taste_search, "tasks_for", lambda _: 1)
    weights = [(user, 7, (user + 1) / 10) for user in range(6)]
    vectors = create_df(spark, "user_id bigint, menu bigint, weight double", weights)
    vectors = materialize(
        vectors.selectExpr("user_id", "array(struct(menu, weight)) AS vector")
    )
    thresholds = create_df(spark, "user_id bigint, floor double", [(5, 0.2)])
    result = taste_search._run_sweeps(vectors, thresholds, range(1), 3, 512).toPandas()
    targets = result.groupby("user_id").target_user_id.agg(set)
    assert (targets[0], targets[5]) == ({3, 4, 5}, {3, 4})
    expected = (result.user_id + 1) * (result.target_user_id + 1) / 100
    np.testing.assert_allclose(result["product"], expected)

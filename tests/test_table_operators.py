"""Test upserts, reshaping and compaction on small tables."""

import pytest
from pyspark.errors import PySparkException

from tastegrid.operators import compaction, reshape
from tastegrid.operators.upsert import MergeRule, collapse_changes, upsert
from tests.support import create_df, collect_sorted
from tests.tables import INF, NAN

NOTES_SCHEMA = "key bigint, score double, note string"
RULE = MergeRule(["key"], overwrite=["score"])


def test_upsert_overwrites_only_configured_column_even_with_null(spark):
    target = create_df(
        spark, NOTES_SCHEMA, [(1, 0.1, "a"), (2, 0.2, None), (3, 0.3, "c")]
    )
    source = create_df(
        spark, NOTES_SCHEMA, [(2, 0.9, "x"), (3, None, "y"), (4, 0.4, "z")]
    )
    assert collect_sorted(upsert(target, source, RULE)) == [
        (1, 0.1, "a", "kept"),
        (2, 0.9, None, "overwritten"),
        (3, None, "c", "overwritten"),
        (4, 0.4, "z", "inserted"),
    ]


def test_upsert_rejects_duplicate_source_keys_and_missing_columns(spark):
    df = create_df(spark, NOTES_SCHEMA, [(1, 0.1, "a"), (1, 0.2, "b")])
    with pytest.raises(PySparkException, match="Repeated source key 1"):
        upsert(df.limit(0), df, RULE).select("key").collect()
    with pytest.raises(ValueError, match="score"):
        upsert(df, df.drop("score"), RULE)
    with pytest.raises(ValueError, match="score"):
        upsert(df.drop("score"), df, RULE)


def test_collapse_changes_merges_first_insert_with_last_update(spark):
    feed = [(1, None, "last", 9), (1, 0.1, None, -(2**63)), (1, 0.5, "middle", 0)]
    changes = create_df(spark, f"{NOTES_SCHEMA}, position bigint", feed * 2)
    assert collect_sorted(collapse_changes(changes, RULE, "position")) == [
        (1, None, None)
    ]


def test_pivot_and_unpivot_round_trip(spark):
    rows = [(10, "1", 0.0), (10, "2", 0.5), (20, "2", 1.0)]
    ratings = create_df(spark, "menu_id bigint, user string, rating double", rows)
    matrix = reshape.pivot(ratings, ["menu_id"], "user", "rating", {"1": "1", "2": "2"})
    assert collect_sorted(matrix) == [(10, 0.0, 0.5), (20, None, 1.0)]
    assert (
        collect_sorted(reshape.unpivot(matrix, ["menu_id"], "user", "rating", False))
        == rows
    )
    assert (20, "1", None) in collect_sorted(
        reshape.unpivot(matrix, ["menu_id"], "user", "rating")
    )


@pytest.mark.parametrize(
    ("kind", "values", "expected"),
    [
        ("bigint", [-128, 127], "tinyint"),
        ("bigint", [0, 128], "smallint"),
        ("int", [-1, 40000], "int"),
        ("bigint", [-(2**63), 2**63 - 1], "bigint"),
        ("double", [1.0, 2.0, NAN], "tinyint"),
        ("double", [2.0**31], "bigint"),
        ("double", [2.0**63], "float"),
        ("double", [0.5, -0.5], "float"),
        ("double", [1.0, -INF], "float"),
        ("double", [None, NAN], "tinyint"),
        ("string", ["1"], "string"),
    ],
)
def test_narrow_types_downcasts_to_smallest_type_that_fits(
    spark, kind, values, expected
):
    narrowed_df = compaction.narrow_types(
        create_df(spark, f"x {kind}", [(v,) for v in values])
    )
    assert narrowed_df.dtypes == [("x", expected)]
    assert [row.x for row in narrowed_df.collect()] == [
        None if v is NAN else v for v in values
    ]


@pytest.mark.parametrize(
    ("kind", "values", "expected"),
    [
        ("int", [3, None, 7], [3, 2, 7]),
        ("bigint", [2**60 + 2, None], [2**60 + 2, 2**60 + 1]),
        ("double", [-INF, NAN, 0.5, None], [-INF, -0.5, 0.5, -0.5]),
        ("double", [INF, None], [INF, None]),
        ("int", [-(2**31), None], [-(2**31), None]),
    ],
)
def test_fills_missing_values_with_sentinel_below_minimum(
    spark, kind, values, expected
):
    filled_df = compaction.fill_below_min(
        create_df(spark, f"x {kind}", [(v,) for v in values])
    )
    assert filled_df.dtypes == [("x", kind)]
    assert [row.x for row in filled_df.collect()] == expected

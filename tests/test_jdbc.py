"""Tests for JDBC reads and upserts, using a database embedded in the Spark session."""

import sqlite3
from contextlib import closing
from threading import Barrier

import duckdb
import pytest
from pyspark.sql import functions as F

from tastegrid.sources import jdbc
from tastegrid.sources.schemas import SchemaError
from tests.support import collect_as_dict, create_df, collect_sorted
from tests.tables import INF, LARGEST_ID, NAN

SCORES_SCHEMA = "id bigint, score double, origin int"


@pytest.fixture
def database(spark):
    with jdbc.embedded_database(spark) as embedded:
        yield embedded


def read_stored_scores(spark, database):
    return collect_sorted(
        jdbc.read_query(spark, database, "SELECT * FROM scores", SCORES_SCHEMA, "id")
    )


def table_count(spark, database):
    with jdbc.connect(spark, database) as connection:
        return connection.first_value(
            "SELECT COUNT(*) FROM sys.systables WHERE tabletype = 'T'"
        )


def test_partitioned_read_returns_each_row_exactly_once(spark, database):
    rows = [
        (key, 0.5, 1)
        for key in (None, None, -LARGEST_ID - 1, *range(-9, 9), LARGEST_ID)
    ]
    jdbc.insert_rows(create_df(spark, SCORES_SCHEMA, rows), database, "scores")
    assert read_stored_scores(spark, database) == rows
    with pytest.raises(SchemaError, match="score is missing"):
        jdbc.read_query(spark, database, "SELECT id, origin FROM scores", SCORES_SCHEMA)


def test_read_partitions_are_balanced_for_skewed_keys(spark, database):
    df = create_df(spark, SCORES_SCHEMA, [(2**power, 0.5, 1) for power in range(60)])
    jdbc.load_if_absent(df, database, "scores", ["id"])
    assert (
        jdbc.build_partition_predicates(spark, database, "scores", "id")[1]
        == f"id > {2**15} AND id <= {2**31}"
    )
    result = jdbc.read_query(
        spark, database, "SELECT * FROM scores", SCORES_SCHEMA, "id"
    )
    assert collect_as_dict(result.groupBy(F.spark_partition_id()).count()) == {
        0: 16,
        1: 16,
        2: 16,
        3: 12,
    }


@pytest.mark.parametrize("keys", [(1, 1), (2, None)])
def test_upsert_rejects_duplicate_or_null_source_keys(spark, database, keys):
    jdbc.load_if_absent(
        create_df(spark, SCORES_SCHEMA, [(1, 0.1, 0)]), database, "scores", ["id"]
    )
    df = create_df(
        spark, SCORES_SCHEMA, [(key, float(n), 1) for n, key in enumerate(keys)]
    )
    with pytest.raises(ValueError, match="null or repeated"):
        jdbc.write_upsert(df, database, "scores", ["id"], "score")
    assert read_stored_scores(spark, database) == [(1, 0.1, 0)]


def test_upsert_applies_slices_concurrently_and_retries_conflicts(
    spark, database, monkeypatch
):
    original_execute = jdbc.Connection.execute
    barrier = Barrier(database.connections)
    seen_connections = set()

    def execute_with_one_conflict(connection, *statements):
        if statements[0].startswith("UPDATE") and connection not in seen_connections:
            seen_connections.add(connection)
            barrier.wait(timeout=60)
            raise jdbc.ConflictError("made up for the test")
        original_execute(connection, *statements)

    rows = [(key, 0.5, 1) for key in range(200)]
    jdbc.load_if_absent(
        create_df(spark, SCORES_SCHEMA, rows[::2]), database, "scores", ["id"]
    )
    monkeypatch.setattr(jdbc.Connection, "execute", execute_with_one_conflict)
    jdbc.write_upsert(
        create_df(spark, SCORES_SCHEMA, rows), database, "scores", ["id"], "score", 30
    )
    assert read_stored_scores(spark, database) == rows


@pytest.mark.parametrize("slice_rows", [1, 3, jdbc.SLICE_ROWS])
def test_upsert_result_is_independent_of_slice_size(spark, database, slice_rows):
    old = [(1, 0.1, 0), (2, 0.2, 0), (3, 0.3, 0), (4, INF, 0)]
    new = [(2, 0.9, 1), (3, NAN, 1), (5, None, 1), (LARGEST_ID, 0.4, 1)]
    for rows in (old, new):
        jdbc.load_if_absent(
            create_df(spark, SCORES_SCHEMA, rows), database, "scores", ["id"]
        )
    rows = create_df(spark, SCORES_SCHEMA, new)
    n_slices = jdbc.write_upsert(rows, database, "scores", ["id"], "score", slice_rows)
    assert n_slices * slice_rows >= len(new)
    assert read_stored_scores(spark, database) == [
        old[0],
        (2, 0.9, 0),
        (3, None, 0),
        (4, None, 0),
        *new[2:],
    ]


def test_failed_slice_rolls_back_and_rerun_completes(spark, database):
    single_connection_db = jdbc.Database(database.url, connections=1)
    jdbc.load_if_absent(create_df(spark, SCORES_SCHEMA, []), database, "scores", ["id"])
    with jdbc.connect(spark, database) as connection:
        connection.execute("ALTER TABLE scores ADD CHECK (score <= 1)")
    valid_rows = [(key, 0.5, 1) for key in range(12)]
    invalid_rows = [*valid_rows[:7], (7, 2.0, 1), *valid_rows[8:]]
    with pytest.raises(jdbc.DatabaseError, match="check constraint"):
        jdbc.write_upsert(
            create_df(spark, SCORES_SCHEMA, invalid_rows),
            single_connection_db,
            "scores",
            ["id"],
            "score",
            5,
        )
    assert read_stored_scores(spark, database) == valid_rows[:5]
    jdbc.write_upsert(
        create_df(spark, SCORES_SCHEMA, valid_rows),
        database,
        "scores",
        ["id"],
        "score",
        5,
    )
    assert read_stored_scores(spark, database) == valid_rows
    assert table_count(spark, database) == 1


def test_failed_load_leaves_no_table(spark, database):
    duplicate_keys_df = create_df(spark, SCORES_SCHEMA, [(1, 0.1, 0), (1, 0.2, 0)])
    with pytest.raises(jdbc.DatabaseError, match="duplicate key"):
        jdbc.load_if_absent(duplicate_keys_df, database, "scores", ["id"])
    assert table_count(spark, database) == 0


def test_load_deduplicates_rows_from_retried_tasks(spark, database, monkeypatch):
    original_insert = jdbc.insert_rows
    monkeypatch.setattr(
        jdbc, "insert_rows", lambda df, *args: original_insert(df.union(df), *args)
    )
    rows = [(1, 0.1, 0), (2, None, 0)]
    jdbc.load_if_absent(
        create_df(spark, SCORES_SCHEMA, rows), database, "scores", ["id"]
    )
    assert read_stored_scores(spark, database) == rows
    assert table_count(spark, database) == 1


def test_upsert_rejects_sql_injection_in_table_name(spark, database):
    # The table name is a synthetic SQL injection payload.
    with pytest.raises(ValueError, match="plain SQL name"):
        jdbc.write_upsert(
            create_df(spark, SCORES_SCHEMA, []),
            database,
            "t; DROP TABLE u",
            ["id"],
            "score",
        )


@pytest.mark.parametrize(
    ("engine", "dialect"),
    [(duckdb, "postgresql"), (sqlite3, "sqlite"), (duckdb, "db2")],
)
def test_other_dialects_upsert_one_slice_and_deduplicate_rows(engine, dialect):
    upsert_args = ("scores", "stage", ["id", "score"], ["id"], "score")
    with closing(engine.connect(":memory:")) as connection:
        connection.execute("CREATE TABLE scores (id INT PRIMARY KEY, score INT)")
        connection.execute("CREATE TABLE stage (id INT, score INT, slice_no INT)")
        connection.execute("INSERT INTO scores VALUES (1, 10), (2, 20)")
        connection.execute(
            "INSERT INTO stage VALUES (2, 21, 0), (3, 30, 0), (3, 30, 0)"
        )
        connection.execute("INSERT INTO stage VALUES (1, 11, 1), (4, 40, 1)")
        for statement in jdbc.upsert_statements(dialect, *upsert_args, 0):
            connection.execute(statement)
        result = connection.execute("SELECT * FROM scores ORDER BY id").fetchall()
    assert result == [(1, 10), (2, 21), (3, 30)]


def test_mysql_upsert_updates_only_specified_column():
    (statement,) = jdbc.upsert_statements(
        "mysql", "t", "stage", ["id", "a", "b"], ["id"], "b", 3
    )
    assert statement.endswith("WHERE slice_no = 3) n ON DUPLICATE KEY UPDATE b = n.b")

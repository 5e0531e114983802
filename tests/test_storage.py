"""Test schema validation, stored tables and the shared workspace."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tastegrid import workspace
from tastegrid.operators.upsert import MergeRule
from tastegrid.sources import parquet, store
from tastegrid.sources.filesystem import Folder
from tastegrid.sources.schemas import SchemaError
from tastegrid.sources.store import StoredTable
from tests.support import collect_as_dict, create_df, collect_sorted
from tests.tables import to_arrow

SCORES_SCHEMA = "key bigint, score double"
RULE = MergeRule(["key"], overwrite=["score"])


@pytest.mark.parametrize("read", [parquet.read_table, parquet.stream_table])
@pytest.mark.parametrize(
    ("columns", "problem"),
    [
        ("user_id bigint, lat double", "lng is missing"),
        ("user_id string, lat double, lng double", "user_id is string, not bigint"),
    ],
)
def test_read_rejects_schema_mismatch(spark, tmp_path, read, columns, problem):
    pq.write_table(to_arrow([], columns), tmp_path / "user_info.parquet")
    with pytest.raises(SchemaError, match=problem):
        read(spark, str(tmp_path), "user_info")


def test_read_accepts_extra_and_reordered_columns(spark, tmp_path):
    table = to_arrow(
        [("x", 2.0, 1.0, 7)], "note string, lng double, lat double, user_id bigint"
    )
    pq.write_table(table, tmp_path / "user_info.parquet")
    assert collect_sorted(parquet.read_table(spark, str(tmp_path), "user_info")) == [
        (7, 1.0, 2.0)
    ]


def test_failed_write_leaves_last_commit_readable(spark, tmp_path):
    table = StoredTable.copy_of(
        create_df(spark, SCORES_SCHEMA, [(1, 0.1), (2, 0.2)]), str(tmp_path), RULE
    )
    commit = table.upsert(
        create_df(spark, SCORES_SCHEMA, [(2, 0.5), (3, 0.5), (4, 0.5)]), "first"
    )
    assert commit.report == {"inserted": 2, "overwritten": 1, "kept": 1}
    snapshot_df = table.read()
    expected = [(1, 0.1), (2, 0.5), (3, 0.5), (4, 0.5)]

    failing_df = spark.range(9).select(
        F.col("id").alias("key"), (1 / F.col("id")).alias("score")
    )
    for write in (table.upsert, table.upsert_batch, table.replace):
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            write(failing_df, "second")
    reopened = StoredTable.open(spark, str(tmp_path))
    assert collect_sorted(reopened.read()) == expected
    assert reopened.find("first") == commit
    assert reopened.find("second") is None

    reopened.replace(create_df(spark, SCORES_SCHEMA, [(9, None)]))
    assert collect_sorted(table.read()) == [(9, None)]
    assert collect_sorted(snapshot_df) == expected
    assert f"{tmp_path}/parts/{commit.ranges[0]}" in table.unused_parts()


def test_batches_accumulate_and_are_compacted_periodically(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PENDING_BATCHES", 2)
    schema = "key bigint, first bigint, last bigint, total bigint"
    table = StoredTable(
        spark, str(tmp_path), schema, MergeRule(["key"], ["last"], ["total"])
    )
    assert collect_sorted(table.read()) == []
    batches = (
        create_df(spark, schema, [(None, n, n, n), (n, n, n, n)]) for n in range(1, 6)
    )
    assert [len(table.upsert_batch(batch).batches) for batch in batches] == [
        0,
        1,
        2,
        0,
        1,
    ]
    assert collect_sorted(table.read())[:2] == [(None, 1, 5, 15), (1, 1, 1, 1)]
    assert collect_sorted(
        table.matching(create_df(spark, "key bigint", [(5,), (6,)]))
    ) == [(5, 5, 5, 5)]


def test_lookups_and_compaction_access_only_matching_key_ranges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PENDING_BATCHES", 1)
    monkeypatch.setattr(store, "RANGE_BYTES", 4000)
    df = spark.range(4000).selectExpr("nullif(id, 0) AS key", "0.5D AS score")
    table = StoredTable(spark, str(tmp_path), SCORES_SCHEMA, RULE)
    initial_ranges = table.replace(df).ranges
    assert len(initial_ranges) > 8

    matched_df = table.matching(create_df(spark, "key int", [(7,)]))
    assert collect_sorted(matched_df) == [(7, 0.5)]
    assert len(matched_df.inputFiles()) == 1
    for key in (7, None):
        commit = table.upsert_batch(create_df(spark, SCORES_SCHEMA, [(key, 1.0)]))
    assert not commit.batches
    assert 1 <= len(set(commit.ranges) - set(initial_ranges)) <= 2
    assert collect_as_dict(table.read()) == {**collect_as_dict(df), 7: 1.0, None: 1.0}
    assert len(table.unused_parts()) == 2

    monkeypatch.setattr(store, "RANGE_BYTES", 700)
    for key in (8, 9):
        commit = table.upsert_batch(
            create_df(spark, SCORES_SCHEMA, [(key, 1.0), (-key, 1.0)])
        )
    assert len(commit.ranges) > 2 * len(initial_ranges)
    assert collect_as_dict(table.read().groupBy("score").count()) == {0.5: 3996, 1.0: 6}


def test_draft_folder_is_published_atomically(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "result"))
    with pytest.raises(KeyError), folder.draft() as draft:
        draft.publish_text("note", "lost")
        raise KeyError
    assert list(tmp_path.iterdir()) == []
    with folder.draft() as draft:
        draft.publish_text("note", "kept")
    assert folder.read_text("note") == "kept"


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "é")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "other")
    assert (folder.names(), folder.read_text("note")) == (["note"], "é")


def test_scratch_scope_deletes_only_its_own_temporary_files(spark, tmp_path):
    def get_input_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_path = get_input_path(workspace.materialize(spark.range(1)))
    with workspace.scratch_scope(spark) as retain:
        retained_path = get_input_path(retain(spark.range(1)))
        scoped_path = get_input_path(workspace.materialize(spark.range(1)))
        assert scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_path.exists()
    assert retained_path.exists()
    assert not scoped_path.exists()
    with pytest.raises(FileExistsError), Folder(spark, str(tmp_path)).temporary():
        pass
    assert tmp_path.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_folder(SimpleNamespace(conf={}, sparkContext=context), "table")

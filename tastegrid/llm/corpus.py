"""Shared helpers for corpus operators: document keys, sampling and filtering.

Every operator reads only `doc_id` and `text`, so other columns never collide with its own. Null
text is treated as empty. Ids may be null or non-unique: a document is keyed by its id together with
`text_key`, a hash of its text, and rows that match on both are duplicates of the same document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.operators.ordering import top_k
from tastegrid.operators.sizing import scanned_bytes
from tastegrid.workspace import materialize_with_metrics

DOCUMENT_KEY = ("doc_id", "text_key")

# Broadcast threshold for tables of ids or hashes. This many rows take tens of megabytes.
BROADCAST_ROWS = 250_000

_LEAST_BYTES_PER_TASK = 1 << 20
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the table at `<folder>/<name>.parquet`."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    size_bytes = scanned_bytes(df)
    n_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _LEAST_BYTES_PER_TASK
    )
    # A small file is a single row group, which would leave all but one core idle.
    needs_repartition = (
        size_bytes < _ROW_GROUP_BYTES and len(df.inputFiles()) < n_partitions
    )
    return df.repartition(n_partitions) if needs_repartition else df


def null_to_empty(text: Column) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(text.cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text_key` and a non-null `text` for each row."""
    text = null_to_empty(docs["text"])
    doc_id = docs["doc_id"].cast("bigint")
    return docs.select(doc_id, F.xxhash64(text), text).toDF(*DOCUMENT_KEY, "text")


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # `lower` is many times faster than `translate`, but also changes non-ASCII letters.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, uppercase, uppercase.lower())
    )


def bounded_sample(
    df: DataFrame, limit: int, shards: int, per: Sequence[str] = ()
) -> DataFrame:
    """Sample up to `limit` rows from each `per` group by the hash column `key`, one row per key.

    The sample is split into equal shards, with added columns for the `shard` and the `rank` within
    it. The sampled keys are broadcast, so the caller must bound the number of groups.
    """
    shards = min(shards, limit)
    join_keys = [*per, "shard", "key"]
    sharded_df = df.withColumn("shard", F.pmod("key", F.lit(shards)))
    sampled_keys_df = top_k(
        sharded_df.select(*join_keys).distinct(),
        [*per, "shard"],
        ["key"],
        limit // shards,
    )
    return sharded_df.join(F.broadcast(sampled_keys_df), join_keys).dropDuplicates(
        join_keys
    )


def prepare_join_keys(keys_df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize short keys for a join to full texts. Return the hinted table and its row count.

    Up to `BROADCAST_ROWS` rows it is broadcast. Above that, a shuffle hash join avoids sorting the
    texts.
    """
    materialized_df, metrics = materialize_with_metrics(keys_df, n=F.count("*"))
    return (
        materialized_df.hint(
            "broadcast" if metrics["n"] <= BROADCAST_ROWS else "shuffle_hash"
        ),
        metrics["n"],
    )


def _document_join_condition(docs: DataFrame, keys_df: DataFrame) -> Column:
    same_text = F.xxhash64(null_to_empty(docs["text"])) == keys_df["text_key"]
    return docs["doc_id"].cast("bigint").eqNullSafe(keys_df["doc_id"]) & same_text


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose document key is in `rejected`, preserving all columns."""
    keys_df, n_keys = prepare_join_keys(rejected.select(*DOCUMENT_KEY).distinct())
    return (
        docs.join(keys_df, _document_join_condition(docs, keys_df), "left_anti")
        if n_keys
        else docs
    )


def deduplicate_documents(docs: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Return one row per document marked `kept` in `flags_df`, which has a row per `docs` row."""
    counts_df = flags_df.groupBy(*DOCUMENT_KEY, "kept").count()
    keys_df, n_keys = prepare_join_keys(counts_df.where("NOT kept OR count > 1"))
    if not n_keys:
        return docs
    unique_df = docs.join(keys_df, _document_join_condition(docs, keys_df), "left_anti")
    duplicate_keys_df = keys_df.where("kept")
    if duplicate_keys_df.isEmpty():
        return unique_df
    duplicates_df = docs.join(
        duplicate_keys_df,
        _document_join_condition(docs, duplicate_keys_df),
        "left_semi",
    )
    keyed_df = duplicates_df.select(
        F.struct("*"), "doc_id", null_to_empty(F.col("text"))
    )
    deduplicated_df = keyed_df.toDF("row", "id", "text").dropDuplicates(["id", "text"])
    return unique_df.union(deduplicated_df.select("row.*"))

"""Exact deduplication by a 128-bit content hash, with a byte comparison within each hash group.

Texts are shuffled once, after map-side aggregation merges the duplicates within each partition, so
even a text that makes up a third of the corpus costs one row per task. Later steps shuffle only
hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.corpus import (
    DOCUMENT_KEY,
    prepare_join_keys,
    deduplicate_documents,
    select_texts,
)
from tastegrid.operators.skew import lookup
from tastegrid.workspace import materialize

Transform = Callable[[Column], Column]


def hash_128(content: Column) -> Column:
    """Return a 16-byte hash. It need not be secure, since matches are verified byte for byte."""
    return F.unhex(F.md5(content))


def _group_by_content(df: DataFrame, keep: Transform) -> DataFrame:
    """Aggregate to one row per distinct (`hash`, `content`) pair."""
    return df.groupBy("hash", "content").agg(
        keep(F.col("doc_id")).alias("keep_id"), F.count("*").alias("group_size")
    )


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Transform | None = None,
    keep: Transform = F.min,
    derived: Mapping[str, Transform] | None = None,
    content_hash: Transform = hash_128,
) -> DataFrame:
    """Return `doc_id`, `text_key`, `keep_id`, `group_size` and a `kept` flag for each row.

    Rows form a group if their texts are byte-identical after `normalize`; null is treated as empty.
    The aggregate `keep` selects the id to retain, by default the smallest. A null id is retained
    only if its group has no other. Duplicate rows are each counted and get the same `kept` value.
    `derived` maps extra output column names to functions of the normalized bytes.
    """
    derived = derived or {}
    text = normalize(F.col("text")) if normalize else F.col("text")
    df = select_texts(docs).select(*DOCUMENT_KEY, text.cast("binary").alias("content"))
    transforms = {"hash": content_hash, **derived}
    df = df.withColumns(
        {name: func(F.col("content")) for name, func in transforms.items()}
    )

    groups_df = materialize(_group_by_content(df, keep).drop("content"))
    members_df = materialize(df.drop("content"))
    collisions_df, n_collisions = prepare_join_keys(
        groups_df.groupBy("hash").count().where("count > 1")
    )
    if n_collisions:
        members_df = members_df.join(collisions_df, "hash", "left_anti")
    joined_df = lookup(members_df, groups_df.where("group_size > 1"), ["hash"], "left")
    if n_collisions:
        # Resolve hash collisions by joining on the content as well as the hash.
        colliding_rows_df = materialize(df.join(collisions_df, "hash", "left_semi"))
        resolved_df = lookup(
            colliding_rows_df,
            _group_by_content(colliding_rows_df, keep),
            ["hash", "content"],
        )
        joined_df = joined_df.unionByName(resolved_df.drop("content"))

    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(
        F.col("keep_id")
    )
    return joined_df.select(
        *DOCUMENT_KEY,
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        *derived,
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Transform | None = None
) -> DataFrame:
    """Deduplicate `docs` by text, keeping one row with the smallest id and all its columns."""
    return deduplicate_documents(docs, find_exact_duplicates(docs, normalize))

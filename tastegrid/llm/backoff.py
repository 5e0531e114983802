"""Join-based document scoring with a stupid-backoff n-gram model (Brants et al., 2007).

Documents are exploded into n-grams, each identified by a 63-bit hash. Aggregating by hash builds
the count table, which is sharded by hash range. Each shard is joined to the n-grams in its range,
the counts are mapped back to their documents, and the per-word log scores are summed per document.
The model is never collected or broadcast.

N-grams are pre-aggregated before the shuffle: a row holds the distinct n-grams for one block,
length and shard, as the sorted array `grams` and the parallel array `counts`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.batches import register_pickle_by_value
from tastegrid.llm.corpus import select_texts
from tastegrid.llm.ragged import (
    from_ragged,
    lengths_to_offsets,
    row_indices,
    find_runs,
    to_ragged,
)
from tastegrid.llm.splitting import matches_of
from tastegrid.llm.word_blocks import Block, WordBlocks, run_in_passes, decode_slots
from tastegrid.operators.skew import spread

# A word is a run of letters, marks and digits, or a run of other non-whitespace characters.
# Case is ignored.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"

_WORD_HASHES_EXPR = "transform(words, word -> xxhash64(word)) AS hashes"
_EXPLODED_SCHEMA = (
    "shard bigint, block bigint, n bigint, grams array<bigint>, counts array<int>"
)
_COUNT_TABLE_SCHEMA = "shard bigint, grams array<bigint>, counts array<bigint>"
_LOOKUP_RESULT_SCHEMA = "shard bigint, block bigint, n bigint, counts array<bigint>"
_SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_backed_off bigint, n_unseen bigint, log_score double"

# 64-bit golden ratio constant, used to combine the hashes of consecutive words.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class BackoffConfig:
    """Model settings: `order` is the maximum n-gram length and `alpha` the factor per backoff step.

    The other fields affect only the execution plan: the text size per block, the n-grams per shard,
    and the number of join passes (`waves`). More passes use less disk.
    """

    order: int = 3
    alpha: float = 0.4
    block_bytes: int = 8 << 20
    grams_per_shard: int = 4_000_000
    waves: int = 2


def _word_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each word within its document."""
    return np.arange(lengths.sum(), dtype=np.int32) - np.repeat(
        lengths_to_offsets(lengths)[:-1].astype(np.int32), lengths
    )


def _iter_ngrams(block: Block, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to `order`, yield a mask of the words that end an n-gram, and the n-grams."""
    word_hashes = from_ragged(block["hashes"])[0].view(np.uint64)[decode_slots(block)]
    positions = _word_positions(from_ragged(block["lengths"])[0])
    rolling_hash = word_hashes
    for n in range(1, order + 1):
        if n > 1:
            rolling_hash = (
                np.roll((rolling_hash ^ rolling_hash >> 32) * _HASH_MULTIPLIER, 1)
                + word_hashes
            )
        end_mask = positions >= n - 1
        yield end_mask, (rolling_hash[end_mask] >> 1).view(np.int64)


def _explode_ngrams(
    blocks: WordBlocks, order: int, shards: range, n_shards: int
) -> DataFrame:
    """Return each block's distinct n-grams that fall in `shards`, with their per-block counts."""
    shard_width = 2**63 // n_shards + 1

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.arange(shards.start, shards.stop + 1, dtype=np.uint64) * np.uint64(
            shard_width
        )
        for block in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            for n, (_, ngrams) in enumerate(_iter_ngrams(block, order), start=1):
                ngrams = ngrams.view(np.uint64)
                ngrams = np.sort(
                    ngrams.compress((ngrams >= bounds[0]) & (ngrams < bounds[-1]))
                )
                starts, counts = find_runs(ngrams)
                offsets = np.searchsorted(ngrams[starts], bounds)
                columns = {
                    "shard": np.arange(shards.start, shards.stop),
                    "block": pa.repeat(block["block"][0], len(shards)),
                    "n": pa.repeat(n, len(shards)),
                    "grams": to_ragged(ngrams[starts].view(np.int64), offsets),
                    "counts": to_ragged(counts.astype(np.int32), offsets),
                }
                yield pa.record_batch(columns).filter(np.diff(offsets) > 0)

    hashed_df = blocks.table.selectExpr(
        "block", "n_positions", "lengths", "slots", _WORD_HASHES_EXPR
    )
    return spread(hashed_df.mapInArrow(explode_batches, _EXPLODED_SCHEMA), "shard")


def _build_count_table(ngrams_df: DataFrame, min_count: int) -> DataFrame:
    """Aggregate to one row per shard, holding its sorted n-grams and their corpus-wide counts."""

    def sum_counts(group: pa.Table) -> pa.Table:
        ngrams = from_ragged(group["grams"])[0]
        sort_idx = np.argsort(ngrams)
        starts, _ = find_runs(ngrams[sort_idx])
        totals = np.add.reduceat(
            from_ragged(group["counts"])[0][sort_idx], starts, dtype=np.int64
        )
        frequent_idx = np.flatnonzero(totals >= min_count)
        columns = {
            "grams": ngrams[sort_idx[starts[frequent_idx]]],
            "counts": totals[frequent_idx],
        }
        list_columns = {
            name: to_ragged(values, [0, len(frequent_idx)])
            for name, values in columns.items()
        }
        return pa.table({"shard": group["shard"][:1], **list_columns})

    return ngrams_df.groupBy("shard").applyInArrow(sum_counts, _COUNT_TABLE_SCHEMA)


def _lookup_shard_counts(asked: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up each n-gram of `asked` in `shard` and return its count, or 0 if it is missing."""
    ngrams, offsets = from_ragged(asked["grams"])
    shard_ngrams, counts = (from_ragged(shard[name])[0] for name in ("grams", "counts"))
    idx = np.searchsorted(shard_ngrams, ngrams)
    matched_counts = np.append(counts, 0)[idx] * (
        np.append(shard_ngrams, -1)[idx] == ngrams
    )
    return asked.select(["shard", "block", "n"]).append_column(
        "counts", to_ragged(matched_counts, offsets)
    )


def _join_counts(asked: DataFrame, counts_df: DataFrame, n_salts: int) -> DataFrame:
    """Join n-grams to their counts by shard, salting the join key if `n_salts` is above 1.

    Salting splits up each shard's lookups when they far outnumber the counted n-grams.
    """
    join_keys = ["shard"]
    if n_salts > 1:
        join_keys.append("lane")
        asked = asked.withColumn("lane", F.pmod(F.hash("block"), F.lit(n_salts)))
        counts_df = counts_df.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
    return (
        asked.groupBy(*join_keys)
        .cogroup(counts_df.groupBy(*join_keys))
        .applyInArrow(_lookup_shard_counts, _LOOKUP_RESULT_SCHEMA)
    )


def _gather_counts(
    ngrams: np.ndarray, counts: np.ndarray, doc_idx: np.ndarray | None
) -> np.ndarray:
    """Map the `counts` of the sorted distinct n-grams back to each occurrence in `ngrams`.

    If `doc_idx` is given, subtract the occurrences within the same document (leave-one-out).
    """
    sort_idx = np.argsort(ngrams)
    distinct_idx = row_indices(find_runs(ngrams[sort_idx])[1], np.int64)
    result = np.empty(len(ngrams))
    if doc_idx is None:
        result[sort_idx] = counts[distinct_idx]
        return result
    sort_idx = np.sort(distinct_idx << 32 | sort_idx) & 0xFFFF_FFFF
    _, doc_counts = find_runs(distinct_idx, doc_idx[sort_idx])
    result[sort_idx] = np.maximum(
        counts[distinct_idx] - np.repeat(doc_counts, doc_counts), 0
    )
    return result


def _score_block(
    block: pa.Table,
    lookup_results: pa.Table,
    n_corpus_words: int,
    leave_one_out: bool,
    config: BackoffConfig,
) -> pa.Table:
    lengths = from_ragged(block["lengths"])[0]
    doc_idx = row_indices(lengths)
    lookup_results = lookup_results.sort_by("shard")
    context_counts = np.repeat(float(n_corpus_words) - lengths * leave_one_out, lengths)
    frequency = 1 / (context_counts + 1)
    matched_order = np.zeros(len(doc_idx), np.int8)
    for n, (end_mask, ngrams) in enumerate(_iter_ngrams(block, config.order), start=1):
        totals = from_ragged(
            lookup_results["counts"].filter(lookup_results["n"].to_numpy() == n)
        )[0]
        counts = np.zeros(len(doc_idx))
        counts[end_mask] = _gather_counts(
            ngrams, totals, doc_idx[end_mask] if leave_one_out else None
        )
        seen_idx = np.flatnonzero((counts > 0) & (context_counts > 0))
        frequency[seen_idx], matched_order[seen_idx] = (
            counts[seen_idx] / context_counts[seen_idx],
            n,
        )
        context_counts = np.roll(counts, 1)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_idx, values, len(lengths)).astype(np.float64)

    backoff_steps = (
        np.minimum(_word_positions(lengths) + 1, config.order) - matched_order
    )
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_words": lengths.astype(np.int64),
            "n_backed_off": sum_by_document(backoff_steps > 0).astype(np.int64),
            "n_unseen": sum_by_document(matched_order == 0).astype(np.int64),
            "log_score": sum_by_document(
                np.log(frequency) + math.log(config.alpha) * backoff_steps
            ),
        }
    )


def _blocks(docs: DataFrame, config: BackoffConfig) -> WordBlocks:
    lowercase_df = select_texts(docs).withColumn("text", F.lower("text"))
    return WordBlocks.of(
        lowercase_df, matches_of(WORD_PATTERN), config.block_bytes, by_pieces=True
    )


def backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    config: BackoffConfig = BackoffConfig(),
) -> DataFrame:
    """Score each row of `docs` with a stupid-backoff n-gram model.

    Returns `doc_id`, `n_words`, `n_backed_off`, `n_unseen`, `log_score` and `perplexity`.

    Counts come from all of `corpus`. If it is omitted, each row is scored against all other rows of
    `docs` (leave-one-out), so its own n-grams are excluded but those of its duplicates still count.

    A word's score is the count of the longest known n-gram ending in it, divided by the count of
    that n-gram's context. An unseen word backs off one more step, to 1 / (corpus word count + 1).
    `log_score` is the sum of the natural logs. Null or blank text has 0 words, a score of 0 and a
    null perplexity. Null ids pass through.
    """
    leave_one_out = corpus is None
    query_blocks = _blocks(docs, config)
    corpus_blocks = query_blocks if leave_one_out else _blocks(corpus, config)
    n_corpus_words = corpus_blocks.n_positions
    shards_per_pass = (
        n_corpus_words * config.order // (config.grams_per_shard * config.waves) + 1
    )
    n_shards = shards_per_pass * config.waves
    n_salts = math.ceil(
        query_blocks.n_positions * config.order / (config.grams_per_shard * n_shards)
    )

    def lookup_counts(pass_idx: int) -> DataFrame:
        shards = range(pass_idx * shards_per_pass, (pass_idx + 1) * shards_per_pass)
        query_df = _explode_ngrams(query_blocks, config.order, shards, n_shards)
        ngrams_df = (
            query_df
            if leave_one_out
            else _explode_ngrams(corpus_blocks, config.order, shards, n_shards)
        )
        # A singleton n-gram is in no other document, so pruning it changes no leave-one-out score.
        return _join_counts(
            query_df, _build_count_table(ngrams_df, 2 if leave_one_out else 1), n_salts
        )

    scores_df = query_blocks.finish(
        [_WORD_HASHES_EXPR],
        run_in_passes(config.waves, lookup_counts),
        lambda block, lookup_results: _score_block(
            block, lookup_results, n_corpus_words, leave_one_out, config
        ),
        _SCORES_SCHEMA,
    )
    return scores_df.withColumn(
        "perplexity", F.exp(-F.try_divide("log_score", "n_words"))
    )


register_pickle_by_value(__name__)

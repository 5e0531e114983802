"""Detect benchmark passages in training text using spaced seeds (Ma, Tromp and Li, 2002).

A mask such as 1110100111 hashes the words at its ones and ignores those at its zeros. A few masks
together guarantee that a window with some substituted words still shares a hash with the original.
The two sides are joined on these hashes, and the words around each hit are then compared.

The corpus is never shuffled. Its hashes are pre-filtered with a fixed-size Bloom filter, and only
those that pass are joined, so the benchmark can be any size.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.corpus import (
    DOCUMENT_KEY,
    null_to_empty,
    select_texts,
    exclude_documents,
)
from tastegrid.operators.skew import salted_join
from tastegrid.workspace import materialize

# A word is a run of letters, marks and digits. Matching ignores case, spacing and punctuation.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Maximum number of 64-bit rows in the Bloom filter, sized for up to ten million hashes. Beyond
# that, more false positives reach the join, but the result is the same.
BLOOM_FILTER_ROWS = 1 << 20
_BLOOM_FILTER_PROBES = 3


@dataclass(frozen=True)
class SeedConfig:
    """Match settings: an overlap is `window` consecutive item words with up to `substitutions`.

    An item shorter than the window must match exactly and in full. Items under `min_words` words
    are too short to indicate copying and never match. `masks` that could miss an overlap are
    rejected.
    """

    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")
    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self) -> None:
        if not self.shortest <= self.min_words <= self.window:
            raise ValueError(
                "min_words must lie between the shortest mask and the window"
            )
        hashed_positions = [
            {shift + i for i in _set_bit_positions(mask)}
            for mask, shift in self.placements()
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(substituted) for positions in hashed_positions
            ):
                raise ValueError(
                    f"the masks miss a window with the words {substituted} replaced"
                )

    @property
    def shortest(self) -> int:
        """The length of the shortest mask."""
        return min(map(len, self.masks))

    def placements(self) -> list[tuple[str, int]]:
        """Return every (mask, offset) pair that fits within the window."""
        return [
            (mask, shift)
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]


def _set_bit_positions(mask: str) -> list[int]:
    return [i for i, digit in enumerate(mask) if digit == "1"]


def _split_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def _hash_seed(words_col: str, start: Column, mask: str) -> Column:
    return F.xxhash64(
        F.lit(int(mask, 2)),
        *(F.get(words_col, start + i) for i in _set_bit_positions(mask)),
    )


def _bloom_filter_position(seed: Column) -> tuple[Column, Column]:
    """Return the Bloom filter row index and bitmask for a seed."""
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(seed, 58 - 6 * n).bitwiseAND(63)
        for n in range(_BLOOM_FILTER_PROBES)
    )
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    return seed.bitwiseAND(BLOOM_FILTER_ROWS - 1), reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )


def _build_benchmark_seeds(benchmark: DataFrame, config: SeedConfig) -> DataFrame:
    """Return a row per distinct benchmark `window` and `seed`, with its offset as `shift`."""
    items_df = benchmark.select(
        "item_id", _split_words(null_to_empty(F.col("text"))).alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - config.window + 1, F.lit(1))
    )
    windows_df = (
        items_df.where(F.size("words") >= config.min_words)
        .withColumn("start", F.explode(starts))
        .groupBy(F.slice("words", F.col("start"), config.window).alias("window"))
        .agg(F.min("item_id").alias("item_id"))
    )
    seed_structs = [
        F.struct(
            _hash_seed("window", F.lit(shift), mask).alias("seed"),
            F.lit(shift).alias("shift"),
            (F.size("window") >= shift + len(mask)).alias("fits"),
        )
        for mask, shift in config.placements()
    ]
    return (
        windows_df.select("*", F.inline(F.array(*seed_structs)))
        .where("fits")
        .drop("fits")
    )


def _find_candidate_matches(
    docs: DataFrame, benchmark_seeds_df: DataFrame, config: SeedConfig
) -> DataFrame:
    """Return the seeds of `docs` that pass the Bloom filter, with their surrounding words."""
    row, bitmask = _bloom_filter_position(F.col("seed"))
    bloom_df = benchmark_seeds_df.groupBy(row.alias("filter_row")).agg(
        F.bit_or(bitmask).alias("filter_bits")
    )

    # Generator output columns are computed once per document, not once per word.
    doc_struct = F.struct(*DOCUMENT_KEY, _split_words(F.col("text")).alias("words"))
    last_start = F.size("words") - config.shortest
    position = F.col("position")
    doc_seeds_df = (
        select_texts(docs)
        .select(F.inline(F.array(doc_struct)))
        .withColumn(
            "position",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .withColumn(
            "seed",
            F.explode(
                F.array(*(_hash_seed("words", position, m) for m in config.masks))
            ),
        )
    )
    might_contain = (row == F.col("filter_row")) & (
        bitmask.bitwiseAND(F.col("filter_bits")) == bitmask
    )
    n_preceding = F.least(position, F.lit(config.window - config.shortest))
    return doc_seeds_df.join(F.broadcast(bloom_df), might_contain, "left_semi").select(
        *DOCUMENT_KEY,
        "seed",
        "position",
        n_preceding.alias("lead"),
        F.slice("words", position - n_preceding + 1, n_preceding + config.window).alias(
            "context"
        ),
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Find every document window that matches a window of the `benchmark` (`item_id`, `text`).

    Returns `doc_id`, `text_key`, `item_id`, `first_word` (0-based), `n_words` and `substitutions`.
    A window shared by several items is reported under the smallest id. Null and empty texts never
    match on either side, and duplicate rows count once.
    """
    benchmark_seeds_df = materialize(_build_benchmark_seeds(benchmark, config))
    hits_df = salted_join(
        materialize(_find_candidate_matches(docs, benchmark_seeds_df, config)),
        benchmark_seeds_df,
        ["seed"],
    )

    start = F.col("lead") - F.col("shift")
    n_words = F.size("window")
    mismatches = (
        F.get("window", i) != F.get("context", start + i) for i in range(config.window)
    )
    n_mismatches = reduce(
        operator.add, (F.when(mismatch, 1).otherwise(0) for mismatch in mismatches)
    )
    max_mismatches = F.when(n_words == config.window, config.substitutions).otherwise(0)
    return (
        hits_df.where(
            (start >= 0)
            & (start + n_words <= F.size("context"))
            & (n_mismatches <= max_mismatches)
        )
        .groupBy(
            *DOCUMENT_KEY,
            "item_id",
            (F.col("position") - F.col("shift")).alias("first_word"),
            n_words.alias("n_words"),
        )
        .agg(F.min(n_mismatches).alias("substitutions"))
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and overlap statistics for each row.

    `n_windows` and `n_items` count the matches from `find_overlaps`. The minimum `item_id`, the
    span from `first_word` to `last_word` and the minimum `substitutions` are null for clean rows.
    """
    overlaps_by_doc = find_overlaps(docs, benchmark, config).groupBy(*DOCUMENT_KEY)
    stats_df = overlaps_by_doc.agg(
        F.count("*").alias("n_windows"),
        F.count_distinct("item_id").alias("n_items"),
        F.min("item_id").alias("item_id"),
        F.min("first_word").alias("first_word"),
        F.max(F.col("first_word") + F.col("n_words") - 1).alias("last_word"),
        F.min("substitutions").alias("substitutions"),
    ).withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"})
    joined_df = select_texts(docs).join(
        stats_df, F.expr("doc_id <=> found_id AND text_key = found_key"), "left"
    )
    is_contaminated = F.col("n_windows").isNotNull().alias("contaminated")
    return joined_df.select("doc_id", is_contaminated, *stats_df.columns[2:]).fillna(
        0, ["n_windows", "n_items"]
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Drop rows that overlap a benchmark item. Preserves all columns and does not deduplicate."""
    return exclude_documents(docs, find_overlaps(docs, benchmark, config))

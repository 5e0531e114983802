"""Near-duplicate detection by SimHash, with a grid range join over segment bit counts.

A fingerprint is cut into segments, and the number of set bits in each makes it a point. Flipping a
bit moves the point one step along one axis, so the Manhattan distance of two points is a lower
bound on the Hamming distance of their fingerprints.

The range join uses `side` grids with cells `side` wide, each shifted one step from the last. Every
step along an axis crosses a cell wall in exactly one of them, so two points within distance `d`
share a cell in all but `d` grids. Laying each choice of `side - d` grids over one another gives
finer grids, one of which still holds both points in one cell. Pairs in a cell that pass the
Manhattan bound are then verified on their fingerprints. No pair is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.batches import register_pickle_by_value
from tastegrid.llm.corpus import (
    DOCUMENT_KEY,
    deduplicate_documents,
    lower_ascii,
    select_texts,
)
from tastegrid.llm.memory import frees_memory
from tastegrid.llm.ragged import from_ragged, row_indices, find_runs, slice_by_weight
from tastegrid.operators.components import connected_components, union_sets
from tastegrid.operators.skew import lookup, spread
from tastegrid.workspace import materialize, materialize_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Short segments give the tightest bound. With two bits, a wall separates 3 in 8 random pairs.
SEGMENT_BITS = 2
_SAME_SIDE_PROBABILITY = 5 / 8

# A crowded cell is cut into slices, and each pair of slices is searched on its own. A point is
# copied once per slice, so larger cells get larger slices, within these bounds.
SLICE_POINTS = 512
MAX_SLICE_POINTS = 32_768

# Shuffling one point takes about as long as this many comparisons inside a cell.
_SHUFFLE_COST = 100

_HASHES_PER_BATCH = 1 << 16


@frees_memory
def _majority_bits(hashes: pa.Array) -> pa.Array:
    """For each list of 64-bit hashes, the bits that are set in more than half of them."""
    values, offsets = from_ragged(hashes)
    filled = np.flatnonzero(np.diff(offsets))
    starts = offsets[filled]
    lengths = np.diff(offsets)[filled]
    ones = np.zeros((len(filled), 64), np.int64)
    for span in slice_by_weight(lengths, _HASHES_PER_BATCH):
        first = starts[span.start]
        part = values[first : first + lengths[span].sum()]
        for bit in range(32):
            # The two halves of a word count two bit positions in one addition.
            both = np.add.reduceat(part >> bit & 0x1_0000_0001, starts[span] - first)
            ones[span, bit], ones[span, bit + 32] = both & 0xFFFF_FFFF, both >> 32
    majority = np.zeros((len(hashes), 64), bool)
    majority[filled] = 2 * ones > lengths[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """The `doc_id`, `text_key` and 64-bit `fingerprint` of each row.

    Words are what ASCII white space separates, with A to Z in lower case. Every shingle votes with
    the XXH64 of its space-joined words. A text with fewer words is one shingle, and a null or blank
    text has the fingerprint 0.
    """
    split = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(WORD_PATTERN), 0)
    # A column that comes out of a generator is computed once, not once per shingle.
    worded = select_texts(docs).select(
        *DOCUMENT_KEY, F.explode(F.array(split)).alias("words")
    )

    def shingle_hash(word: Column, at: Column) -> Column:
        following = (F.get("words", at + step) for step in range(1, shingle_words))
        return F.xxhash64(F.concat_ws(" ", word, *following))

    n_shingles = F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    hashes = F.transform(F.slice("words", 1, n_shingles), shingle_hash)
    fingerprint = F.arrow_udf(_majority_bits, "bigint")(hashes)
    return worded.select(*DOCUMENT_KEY, fingerprint.alias("fingerprint"))


def segment_counts(fingerprint: str) -> Column:
    """The point of a fingerprint: each segment's bit count, written in unary in its place.

    In this form each bit tells on which side of one wall the point lies, and the Manhattan distance
    of two points is the bit count of their exclusive or.
    """
    segment = (1 << SEGMENT_BITS) - 1
    starts = range(0, 64, SEGMENT_BITS)
    counts = (
        f"bit_count(shiftright({fingerprint}, {at}) & {segment})" for at in starts
    )
    unary = (
        f"shiftleft(shiftleft(1L, {ones}) - 1, {at})"
        for ones, at in zip(counts, starts)
    )
    return F.expr(" | ".join(unary))


def grid_boundary_masks(side: int, max_distance: int) -> list[int]:
    """The walls of each overlay of `side - max_distance` shifted grids, as a signed bit mask."""
    shifted = [
        sum(1 << wall for wall in range(shift, 64, side)) for shift in range(side)
    ]
    overlays = map(sum, combinations(shifted, side - max_distance))
    return np.array(list(overlays), np.uint64).view(np.int64).tolist()


def choose_cell_size(n_points: int, max_distance: int) -> int:
    """The side with the least work. A larger one copies each point more, into emptier cells."""

    def work(side: int) -> float:
        cell_mates = n_points * _SAME_SIDE_PROBABILITY ** (
            64 * (side - max_distance) / side
        )
        return math.comb(side, max_distance) * (_SHUFFLE_COST + cell_mates / 2)

    # Real fingerprints cluster, so a single grid's few hundred cells are never enough.
    return min(range(max_distance + 2, max_distance + 12), key=work)


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that are sorted by cell, in batches that end where a cell ends."""
    rest = []
    for batch in batches:
        batch = pa.concat_batches([*rest, batch])
        last = find_runs(batch["cell"].to_numpy())[0][-1]
        yield batch[:last]
        rest = [batch[last:]]
    yield from rest


def _build_spanning_forest(cells: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """At most one edge per point, which together connect all that the cells' links connect."""
    cell, weight = (cells[name].to_numpy() for name in ("cell", "weight"))
    bits, point = (
        cells[name].to_numpy().view(np.uint64) for name in ("fingerprint", "point")
    )
    # A cell is sorted by the sum of the coordinates, so a point's range ends where that is too far.
    line = row_indices(find_runs(cell)[1], np.int64) * 256 + weight
    reach = np.searchsorted(line, line + max_distance, "right")
    left = np.arange(len(cell))
    root = np.arange(len(cell))
    for gap in count(1):
        left = left[left + gap < reach[left]]
        if not len(left):
            break
        near = left[np.bitwise_count(point[left] ^ point[left + gap]) <= max_distance]
        linked = near[np.bitwise_count(bits[near] ^ bits[near + gap]) <= max_distance]
        root = union_sets(root, linked, linked + gap)
    moved = root != np.arange(len(root))
    nodes = bits.view(np.int64)
    return pa.record_batch({"a": nodes[moved], "b": nodes[root[moved]]})


def _split_skewed_cells(placed: DataFrame) -> DataFrame:
    """Replace each crowded cell by one cell per pair of its slices."""
    n_points = F.count("*")
    slices = F.greatest(
        F.sqrt(2 * n_points / SLICE_POINTS), n_points / MAX_SLICE_POINTS
    )
    sizes = placed.groupBy("cell").agg(F.ceil(slices).alias("slices"))
    crowded, found = materialize_with_metrics(sizes.where("slices > 2"), n=F.count("*"))
    if not found["n"]:
        return placed
    own = F.pmod(F.xxhash64("fingerprint"), "slices")
    other = F.pmod(own + F.col("step"), "slices")
    steps = F.explode_outer(F.sequence(F.lit(1), F.col("slices") - 1))
    tile = F.xxhash64("cell", F.least(own, other), F.greatest(own, other))
    sliced = lookup(placed, crowded, ["cell"], "left").withColumn("step", steps)
    return sliced.select("fingerprint", tile.alias("cell"))


def find_spanning_edges(distinct: DataFrame, max_distance: int, side: int) -> DataFrame:
    """Edges `a`, `b` that connect the same fingerprints as all pairs within `max_distance` do."""
    point = segment_counts("fingerprint").alias("point")
    walls = F.lit(grid_boundary_masks(side, max_distance)).cast("array<bigint>")
    cell = F.xxhash64("walls", F.col("point").bitwiseAND(F.col("walls")))
    placed = distinct.select("fingerprint", point).withColumn("walls", F.explode(walls))
    cells = (
        spread(
            _split_skewed_cells(placed.select("fingerprint", cell.alias("cell"))),
            "cell",
        )
        .withColumn("weight", F.bit_count("fingerprint"))
        .sortWithinPartitions("cell", "weight", "fingerprint")
        .select("*", point)
    )

    @frees_memory
    def forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_forest(batch, max_distance)
            for batch in _rebatch_by_cell(batches)
        )

    return cells.mapInArrow(forests, "a bigint, b bigint")


def group_fingerprints(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Add `component_id`, the smallest `doc_id` that a chain of close fingerprints reaches.

    Equal fingerprints are merged first, so any number of copies is one point. `prints` is read
    several times.
    """
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("component_id"))
    distinct, found = materialize_with_metrics(first, n=F.count("*"))
    links = find_spanning_edges(
        distinct, max_distance, choose_cell_size(found["n"], max_distance)
    )
    nodes = distinct.withColumnRenamed("fingerprint", "node")
    groups = connected_components(nodes, links, combine=F.min)
    named = groups.select(F.col("node").alias("fingerprint"), "component_id")
    return lookup(prints, named, ["fingerprint"]).select(
        *prints.columns, "component_id"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """For each row: `doc_id`, `text_key`, `fingerprint` and `component_id`.

    Rows are linked if their fingerprints differ in at most `max_distance` bits; null and blank
    texts are linked like any other. Repeated rows get the same result. A null id names a component
    only if that has no other.
    """
    return group_fingerprints(
        materialize(compute_fingerprints(docs, shingle_words)), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """`docs` with all its columns, and of each component only the document with the smallest id."""
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    return deduplicate_documents(
        docs, groups.withColumn("kept", F.expr("doc_id <=> component_id"))
    )


register_pickle_by_value(__name__)

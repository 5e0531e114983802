"""Tests for token counts, token files and byte-level BPE against reference tokenizer libraries."""

import base64
import mmap
import random
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tastegrid.llm import bpe
from tastegrid.llm.elias_fano import EliasFano
from tastegrid.llm.merging import MergeTable
from tastegrid.llm.token_counts import count_tokens
from tastegrid.llm.tokenizer_file import TokenizerFile, tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, documents, sort_rows, edge_case_rows
from tests.support import collect_sorted

PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json"]
)


def mixed_character_rows():
    """Return the edge-case rows plus texts that randomly combine their characters."""
    rng = random.Random(4)
    parts = [
        *"".join(EDGE_CASE_TEXTS[2:10]),
        *" " * 30,
        "'s",
        "'ll",
        "<|endoftext|>",
        "the",
        ".",
        "\n",
    ]
    return edge_case_rows() + [
        (n, "".join(rng.choices(parts, k=60))) for n in range(1000, 1400)
    ]


def reference_bpe_merge(word, rules):
    ranks = {(a, b): (rank, merged_id) for rank, (a, b, merged_id) in enumerate(rules)}
    while candidates := [
        (*ranks[pair], i) for i, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        _, merged_id, i = min(candidates)
        word = [*word[:i], merged_id, *word[i + 2 :]]
    return word


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(*[st.integers(0, 3)] * 3), unique_by=lambda rule: rule[:2], max_size=9
    ),
    st.lists(st.lists(st.integers(0, 3), max_size=12), max_size=6),
)
def test_vectorized_merge_matches_sequential_merge(rules, words):
    flat_symbols = np.array(sum(words, []), int)
    lengths = np.array([len(word) for word in words], int)
    symbols, counts = MergeTable.from_rules(rules).apply(flat_symbols, lengths)
    expected = [reference_bpe_merge(word, rules) for word in words]
    assert (symbols.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("seed", range(30))
def test_long_words_are_split_only_at_unmergeable_boundaries(seed):
    rng, merges = random.Random(seed), {}
    for symbol in range(4, 16):
        merges[rng.randrange(symbol), rng.randrange(symbol)] = symbol
    rules = [(*pair, symbol) for pair, symbol in merges.items()]
    words = [
        rng.choices([0, 1, 2, 3, 99], [9, 9, 9, 9, 1], k=n) for n in (300, 0, 5, 200, 0)
    ]
    lengths = np.array([len(word) for word in words])
    symbols, counts = MergeTable.from_rules(rules).apply(
        np.array(sum(words, [])), lengths
    )
    expected = [reference_bpe_merge(word, rules) for word in words]
    assert (symbols.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_long_word_encoding_matches_tiktoken():
    vocabulary = bpe.Vocabulary.read(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    ranks = dict(zip(vocabulary.tokens.to_pylist(), vocabulary.ids.tolist()))
    encoding = tiktoken.Encoding(
        "whole", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    # Latin, Cyrillic and Chinese characters.
    alphabets = [range(0x61, 0x7B), range(0x430, 0x450), range(0x4E00, 0x6000)]
    rng = random.Random(7)
    words = [
        "".join(map(chr, rng.choices(code_points, k=30_000)))
        for code_points in alphabets
    ]
    packed = vocabulary.encode_words(pa.array(words)).to_pylist()
    actual = [np.frombuffer(ids, vocabulary.ids.dtype).tolist() for ids in packed]
    assert actual == [encoding.encode_ordinary(word) for word in words]


@PARAMETRIZE_TOKENIZERS
def test_token_counts_match_tokenizers_library(spark, name):
    rows = mixed_character_rows()
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    ]
    assert collect_sorted(
        count_tokens(documents(spark, rows), tokenizer_path(name))
    ) == sort_rows(expected)


def test_texts_are_not_split_when_tokenizer_adds_prefix_space(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    pieces = TokenizerFile.read(str(tmp_path / "prefixed.json")).pieces(
        pa.array(["Yes, it is."])
    )
    assert pieces.distinct.to_pylist() == ["Yes, it is."]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)), st.integers(1, 400))
def test_elias_fano_round_trips(values, repeats):
    values = sorted(values * repeats)
    buffer = b"head" + EliasFano.encode(values).to_bytes()
    sequence, end = EliasFano.from_buffer(buffer, 4)
    assert end == len(buffer)
    assert sequence.select(np.arange(len(values))[::-1]).tolist() == values[::-1]
    with pytest.raises(IndexError):
        sequence.select([len(values)])


def test_elias_fano_size_is_near_theoretical_minimum():
    offsets = np.random.default_rng(5).integers(1, 200_000, 100_000).cumsum()
    assert offsets[-1] > 2**32
    bits_per_value = 8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets)
    assert bits_per_value < np.log2(offsets[-1] / len(offsets)) + 2.2


def test_bpe_handles_empty_texts_and_unknown_ids(spark):
    vocabulary = bpe.Vocabulary.from_ranks(
        {bytes([n]): n for n in range(256)} | {b"abc": 70_000}
    )
    encoded_df = bpe.encode(documents(spark, [(1, None), (2, "")]), vocabulary, waves=1)
    assert collect_sorted(encoded_df) == [(1, []), (2, [])]
    assert vocabulary.encode_words(pa.array(["abc"]))[0].as_py() == (70_000).to_bytes(
        4, "little"
    )
    rows = [(1, None), (2, []), (3, [70_000, 255]), (4, [97, 999]), (5, [None])]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id bigint, ids array<int>"), vocabulary
    )
    assert [row[2] for row in collect_sorted(decoded_df)] == [
        b"",
        b"",
        b"abc\xff",
        None,
        None,
    ]

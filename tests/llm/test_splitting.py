"""Tests that pre-token boundaries match tiktoken regardless of the Unicode version `regex` uses."""

import sys
from itertools import pairwise

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.llm.backoff import WORD_PATTERN
from tastegrid.llm.bpe import SPLIT_PATTERN
from tastegrid.llm.splitting import matches_of, pre_tokens_of
from tastegrid.llm.tokenizer_file import split_into_pieces

ALL_UNICODE_CHARS = "".join(
    chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n < 0xE000
)


@pytest.mark.parametrize(
    "pattern", [r"\p{L}+", r"\p{N}+", r"\s+", r"[^\s\p{L}\p{N}]{1,99}"]
)
def test_character_classes_match_tiktoken(pattern):
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    (words,) = pre_tokens_of(pattern)(pa.array([ALL_UNICODE_CHARS]))
    expected = bytes(encoding.encode_ordinary(ALL_UNICODE_CHARS)).decode()
    assert not set("".join(words)) ^ set(expected)


def test_placeholder_characters_do_not_leak_into_pre_tokens():
    texts = ["", ALL_UNICODE_CHARS, "plain words", "a\u088fb"]
    assert [
        "".join(words) for words in pre_tokens_of(SPLIT_PATTERN)(pa.array(texts))
    ] == texts


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, WORD_PATTERN])
@settings(deadline=None, max_examples=500)
@given(st.lists(st.text(" \n\t\xa0\x85'stlA1.,_é×\u0301日"), min_size=1))
def test_piecewise_split_matches_full_text_split(pattern, texts):
    split = matches_of(pattern)
    text_array = pa.array(texts)
    distinct_pieces, piece_indices, offsets = split_into_pieces(text_array, apart=True)
    words = split(distinct_pieces)
    actual = [
        [word for i in piece_indices[start:end] for word in words[i]]
        for start, end in pairwise(offsets)
    ]
    assert actual == split(text_array)


@pytest.mark.parametrize("split_by", [matches_of, pre_tokens_of])
def test_rejects_capturing_groups(split_by):
    with pytest.raises(ValueError, match="capturing"):
        split_by("(a)b")

"""Regex-based text splitting that matches tokenizer pre-tokenization.

The `regex` package is fast, but it may use a different Unicode version than the tokenizers library.
A letter defined in only one of the two versions would then produce different word boundaries.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tastegrid.functions.batches import register_pickle_by_value
from tastegrid.llm.ragged import find_runs

# Maps an array of non-null texts to a list of words per text.
SplitFn = Callable[[pa.Array], list[list[str]]]

# Unicode only assigns new letters and digits within the first four planes.
_CODE_POINTS = 4 << 16
_SURROGATES = range(0xD800, 0xE000)


def _compile_pattern(pattern: str) -> regex.Pattern:
    compiled = regex.compile(pattern)
    if compiled.groups:
        raise ValueError("the pattern must not have capturing groups")
    return compiled


def _build_char_substitutions(pattern: str) -> dict[int, int]:
    """Map each code point that `regex` and tokenizers classify differently to a substitute.

    In both libraries, the substitute has the Unicode classes that tokenizers gives the original.
    """
    code_points = np.delete(np.arange(_CODE_POINTS, dtype="<u4"), _SURROGATES)
    all_chars = code_points.tobytes().decode("utf-32-le")
    actual, expected = np.zeros((2, _CODE_POINTS), np.int64)
    for bit, name in enumerate(set(regex.findall(r"\\[pP]\{(\w+)\}", pattern))):
        negated_class = rf"\P{{{name}}}+"
        for class_masks, members in (
            (actual, regex.sub(negated_class, "", all_chars)),
            (expected, Replace(Regex(negated_class), "").normalize_str(all_chars)),
        ):
            class_masks[np.frombuffer(members.encode("utf-32-le"), "<u4")] |= 1 << bit
    matched = np.flatnonzero(actual == expected)
    mismatched = np.flatnonzero(actual != expected)
    # Use the highest code point per class mask, which is neither whitespace nor a pattern literal.
    substitute_by_mask = dict(zip(expected[matched].tolist(), matched.tolist()))
    return {point: substitute_by_mask[expected[point]] for point in mismatched.tolist()}


def _build_char_class(points: list[int]) -> str:
    """Build an Arrow regex character class from code points sorted in ascending order."""
    starts, lengths = find_runs(np.array(points) - np.arange(len(points)))
    ranges = (
        rf"\x{{{points[i]:x}}}-\x{{{points[i + n - 1]:x}}}"
        for i, n in zip(starts, lengths)
    )
    return f"[{''.join(ranges)}]"


def matches_of(pattern: str) -> SplitFn:
    """Return a splitter that matches `pattern` using the `regex` package's Unicode tables."""
    compiled = _compile_pattern(pattern)
    return lambda texts: [
        compiled.findall(text, concurrent=False) for text in texts.to_pylist()
    ]


def pre_tokens_of(pattern: str) -> SplitFn:
    """Return a splitter that matches `pattern` using the tokenizers library's Unicode tables.

    The few texts containing characters that the two libraries classify differently are matched
    again with those characters substituted.
    """
    compiled = _compile_pattern(pattern)
    find_matches = matches_of(pattern)
    substitutions = _build_char_substitutions(pattern)
    if not substitutions:
        return find_matches
    mismatch_pattern = _build_char_class(list(substitutions))

    def split(texts: pa.Array) -> list[list[str]]:
        pre_tokens = find_matches(texts)
        for i in np.flatnonzero(pc.match_substring_regex(texts, mismatch_pattern)):
            text = texts[i].as_py()
            matches = compiled.finditer(text.translate(substitutions))
            pre_tokens[i] = [text[match.start() : match.end()] for match in matches]
        return pre_tokens

    return split


register_pickle_by_value(__name__)

"""Sample documents for the tests. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df
from tests.tables import LARGEST_ID, to_arrow

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_key hash content kept count key words seed fingerprint component_id score ids label row"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    "It's 12,345.6 km; ISN'T it?\r\n\r\nWe'LL see...  \n",
    "ÉCOLE école Straße İstanbul ΟΔΥΣΣΕΥΣ é ́x ﬁn Ǆ",
    "日本語のテキスト。　한국어 العربية हिन्दी ٣٤ ½ Ⅷ",
    "👩‍👩‍👧 🇰🇷 \U0010ffff ﻿�",
    "no break line\u0085next  \x00nul\x1fsep \x7f",
    "a <|endoftext|> b<|startoftext|>c <|ENDOFTEXT|> <|endoftext",
    "a" * 4001 + " " + "=" * 777 + " " * 300 + "ab" * 500,
    "1234567890 !!! ???",
]


def generate_text(
    seed: int, n_words: int, syllables: str = "th er on an re he in ed nd ha at en"
) -> str:
    """Generate sentences of synthetic words. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def edge_case_rows() -> list[tuple]:
    """Return edge-case texts, a 1 MB text, duplicate rows, and extreme, null and duplicate ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-LARGEST_ID - 1, generate_text(1, 40)),
        (LARGEST_ID, generate_text(2, 170_000)),
        *[(100, generate_text(3, 30))] * 2,
        (101, generate_text(4, 30)),
        (101, generate_text(5, 30)),
        (None, generate_text(6, 30)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a three-partition DataFrame of `doc_id`, `text`, `lang` and `CONFLICTING_COLUMNS`."""
    df = create_df(spark, "doc_id bigint, text string, lang string", rows).repartition(
        3, "text"
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")))


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_corpus(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the four corpus tables, leaving a table empty if no rows are given for it."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)

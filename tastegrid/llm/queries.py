"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark` (item_id,
text) and `pages` (page_id, url, html).
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.batches import register_pickle_by_value
from tastegrid.llm import bpe
from tastegrid.llm.backoff import backoff_scores
from tastegrid.llm.boosting import TreeEnsemble
from tastegrid.llm.corpus import lower_ascii, read_table
from tastegrid.llm.decontamination import flag_contaminated
from tastegrid.llm.exact_dedup import find_exact_duplicates
from tastegrid.llm.language import fit_language_model, predict_language
from tastegrid.llm.quality import fit_quality_model, quality_score
from tastegrid.llm.ragged import from_ragged
from tastegrid.llm.simhash import find_near_duplicates
from tastegrid.llm.token_counts import count_tokens
from tastegrid.llm.token_files import read_token_files, write_token_files
from tastegrid.llm.tokenizer_file import tokenizer_path
from tastegrid.llm.warc import read_warc, resolve_revisits, write_warc
from tastegrid.workspace import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether `doc_id` hashes to `fold` out of `n_folds`. A null id is in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _crc32_checksums(lists: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each list of ids, encoded as little-endian unsigned 32-bit integers."""
    ids, offsets = from_ragged(lists)
    return pa.array(
        [zlib.crc32(ids[start:end].astype("<u4")) for start, end in pairwise(offsets)]
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, source, "documents")
    is_held_out = _in_fold(2, 4)
    prediction = predict_language(
        docs["text"], fit_language_model(docs.where(~is_held_out))
    )
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("prediction")
    )
    return scored_df.select("doc_id", "held_out", "prediction.*")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking at Hamming distance <= 4."""
    docs = read_table(spark, source, "documents")
    groups_df = find_near_duplicates(docs, shingle_words=4, max_distance=4)
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), firsts AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT DISTINCT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM firsts
"""


def archived_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each page's metadata."""
    output = output or scratch_path(spark)
    write_warc(read_table(spark, source, "pages"), output, min_revisit_bytes=100)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    records_df = read_warc(spark, output).withColumns(payload_cols)
    metadata_df = records_df.select(
        "record_id", "record_type", "refers_to_record", "page_id", *payload_cols
    )
    pages_df = resolve_revisits(metadata_df, list(payload_cols))
    return pages_df.select("page_id", *payload_cols, "record_type", "refers_to")


def token_counts(
    spark: SparkSession,
    source: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    path = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    counts_df = count_tokens(read_table(spark, source, "documents"), path)
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def stored_token_ids(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write the documents to binary token files, read them back and return their metadata."""
    output = output or scratch_path(spark)
    path = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(read_table(spark, source, "documents"), output, path, end_id)
    return read_token_files(spark, output).select(
        "doc_id",
        "start",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.arrow_udf(_crc32_checksums, "bigint")("ids").alias("ids_crc32"),
    )


EXACT_DUPLICATE_GROUPS_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW same AS (PARTITION BY text)
"""


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    digest_cols = {"text_sha256": lambda content: F.sha2(content, 256)}
    docs = read_table(spark, source, "documents")
    return find_exact_duplicates(
        docs, lower_ascii, keep=F.max, derived=digest_cols
    ).drop("text_key")


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark 13-gram with at most two words substituted."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def quality_model(spark: SparkSession, source: str) -> TreeEnsemble:
    """Train the quality classifier on two thirds of the labels."""
    labels = read_table(spark, source, "labels").where(~_in_fold(1, 3))
    docs = read_table(spark, source, "documents")
    return fit_quality_model(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability of being good and its predicted label at threshold 0.5."""
    docs = read_table(spark, source, "documents")
    score = quality_score(docs["text"], quality_model(spark, source))
    scored_df = docs.select(
        "doc_id", _in_fold(1, 3).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's byte-level BPE `packed_ids`, with digests of the ids and decoded text."""
    vocabulary = bpe.Vocabulary.read(tokenizer_path(BYTE_RANKS, tokenizer_dir))
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.expr("length(packed_ids) div 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of both results."""
    docs = read_table(spark, source, "documents")
    return encode_and_decode(docs, tokenizer_dir).drop("packed_ids")


LANGUAGE_MODEL_SCORES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        lower(coalesce(text, '')), '[\pL\pM\pN]+|[^\s\v\x85\pZ\pL\pM\pN]+') AS words
    FROM documents
), places AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), grams AS (
    SELECT doc, place, word AS one, lag(word) OVER reading || ' ' || word AS two,
           lag(word, 2) OVER reading || ' ' || lag(word) OVER reading || ' ' || word AS three
    FROM places WINDOW reading AS (PARTITION BY doc ORDER BY place)
), elsewhere AS (
    SELECT doc, place, count(*) OVER () - count(*) OVER (PARTITION BY doc) AS c0,
           count(one) OVER (PARTITION BY one) - count(one) OVER (PARTITION BY one, doc) AS c1,
           count(two) OVER (PARTITION BY two) - count(two) OVER (PARTITION BY two, doc) AS c2,
           count(three) OVER (PARTITION BY three)
               - count(three) OVER (PARTITION BY three, doc) AS c3
    FROM grams
), scored AS (
    SELECT doc, c1, least(place, 3) - sign(c1) - sign(c2) - sign(c3) AS steps_back,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER reading
                WHEN c2 > 0 THEN c2 / lag(c1) OVER reading
                WHEN c1 > 0 THEN c1 / c0 ELSE 1 / (c0 + 1) END AS frequency
    FROM elsewhere WINDOW reading AS (PARTITION BY doc ORDER BY place)
)
SELECT doc_id, count(frequency) AS n_words, count(*) FILTER (steps_back > 0) AS n_backed_off,
       count(*) FILTER (c1 = 0) AS n_unseen,
       coalesce(sum(ln(frequency) + steps_back * ln(0.4)), 0) AS log_score,
       exp(-avg(ln(frequency) + steps_back * ln(0.4))) AS perplexity
FROM split LEFT JOIN scored USING (doc)
GROUP BY doc, doc_id
"""


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a stupid-backoff trigram model, using leave-one-out counts."""
    return backoff_scores(read_table(spark, source, "documents"))


register_pickle_by_value(__name__)

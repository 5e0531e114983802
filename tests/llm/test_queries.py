"""Tests for corpus queries (SQL parity, empty inputs) and the end-to-end pipeline."""

import hashlib
import struct
import zlib

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tastegrid import cli
from tastegrid.llm import queries
from tastegrid.llm.tokenizer_file import tokenizer_path
from tastegrid.llm.word_blocks import materialize_and_clean_shuffle
from tastegrid.session import map_concurrently
from tastegrid.workspace import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    documents,
    edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, collect_sorted

EXPECTED_SCHEMAS = {
    queries.language_predictions: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.near_duplicate_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.archived_pages: (
        "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,"
        "refers_to:bigint"
    ),
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.stored_token_ids: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.exact_duplicate_groups: (
        "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string"
    ),
    queries.benchmark_contamination: (
        "doc_id:bigint,contaminated:boolean,n_windows:bigint,n_items:bigint,item_id:bigint,"
        "first_word:int,last_word:int,substitutions:int"
    ),
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.language_model_scores: (
        "doc_id:bigint,n_words:bigint,n_backed_off:bigint,n_unseen:bigint,log_score:double,"
        "perplexity:double"
    ),
    corpus_pipeline.run: (
        "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string,packed_ids:binary"
    ),
}


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write 60 clean texts, synthetic spam, a duplicate, a near duplicate and a benchmark leak."""
    clean_rows = [(n, generate_text(n, 50 * (n + 1))) for n in range(60)]
    spam_rows = [(n, "BUY $$$ NOW " * n) for n in range(60, 90)]
    item_text = generate_text(500, 30)
    injected_rows = [
        (90, clean_rows[5][1]),
        (91, clean_rows[59][1] + " Then."),
        (92, f"{generate_text(501, 200)} {item_text} {generate_text(502, 200)}"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=clean_rows + spam_rows + injected_rows,
        labels=[(n, int(n < 60)) for n in range(90)],
        benchmark=[(0, item_text)],
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.exact_duplicate_groups,
        queries.language_model_scores,
    ],
)
def test_query_matches_reference_sql(spark, small_dir, tmp_path, query):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *((text or "").swapcase() for text in EDGE_CASE_TEXTS),
    ]
    # Spark and DuckDB lowercase dotted I and final sigma differently.
    texts = [text for text in texts if "stanbul" not in (text or "").lower()]
    pages = [(n, None, text) for n, text in enumerate(texts)]
    edge_case_dir = write_corpus(
        tmp_path, documents=list(enumerate(texts)), pages=pages
    )
    for source_dir in (small_dir, edge_case_dir):
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(f"{source_dir}/{name}.parquet").to_view(name)
            reference_sql = getattr(queries, f"{query.__name__.upper()}_SQL")
            assert_same_rows(
                query(spark, source_dir), connection.sql(reference_sql).to_arrow_table()
            )


def test_empty_inputs_return_no_rows_with_expected_schema(spark, tmp_path):
    source_dir = write_corpus(tmp_path)
    results = map_concurrently(
        spark, EXPECTED_SCHEMAS, lambda query: materialize(query(spark, source_dir))
    )
    for query, result_df in results.items():
        assert result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
        assert result_df.isEmpty()


def test_concurrent_queries_preserve_session_config(spark):
    original_conf = spark.conf.getAll
    map_concurrently(
        spark, range(8), lambda n: materialize_and_clean_shuffle(spark.range(n))
    )
    assert {key: spark.conf.get(key) for key in original_conf} == original_conf
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_cli_writes_token_files_and_report(spark, tmp_path):
    source_dir = write_corpus(tmp_path, documents=[(2, "Hello"), (1, None)])
    options = f"--source {source_dir} --output {tmp_path}/tokens --end-id 7 --save {tmp_path}/report"
    cli.main(f"stored_token_ids {options}".split(), cli.discover_commands(queries))
    (hello_id,) = (
        Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER)).encode("Hello").ids
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/report")) == [
        (1, 0, 1, zlib.crc32(struct.pack("<I", 7))),
        (2, 1, 2, zlib.crc32(struct.pack("<2I", hello_id, 7))),
    ]


def test_over_limit_is_set_only_above_token_limit(spark, tmp_path):
    source_dir = write_corpus(
        tmp_path, documents=[(1, "a " * 2048), (2, "é " + "a " * 2048)]
    )
    expected = [(1, 4096, 2048, False), (2, 4099, 2049, True)]
    assert collect_sorted(queries.token_counts(spark, source_dir)) == expected


def test_each_stage_drops_expected_documents(spark, planted_dir):
    docs_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(60, 90), [90], [91], [92]]
    ):
        filtered_df = materialize(stage(spark, docs_df, planted_dir))
        assert collect_sorted(filtered_df) == [
            row for row in collect_sorted(docs_df) if row[0] not in dropped_ids
        ]
        docs_df = filtered_df
    encoded_df = corpus_pipeline.run(spark, planted_dir).select(
        "doc_id", "decoded_sha256"
    )
    texts = collect_sorted(docs_df.select("doc_id", "text"))
    assert collect_sorted(encoded_df) == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in texts
    ]


def test_each_stage_handles_edge_case_rows(spark, planted_dir):
    docs_df = documents(spark, edge_case_rows())
    stages = dict(corpus_pipeline.STAGES)
    *filter_outputs, encoded_rows = map_concurrently(
        spark,
        stages,
        lambda name: collect_sorted(stages[name](spark, docs_df, planted_dir)),
    ).values()
    input_rows = collect_sorted(docs_df)
    assert all(set(rows) <= set(input_rows) for rows in filter_outputs)
    assert [
        len(input_rows) - len(rows) for rows in (*filter_outputs[1:], encoded_rows)
    ] == [3, 4, 0, 0]

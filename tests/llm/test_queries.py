"""Tests for the corpus operators with production parameters, on sample and empty tables."""

import hashlib
import html
import re
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seatwise.llm import queries, sql
from tests.llm.corpus import document, write_corpus
from tests.support import assert_rows, get_sample_data_dir, get_physical_plan

# Expected leading columns of each query's output schema.
COLUMNS = {
    queries.shard_manifest: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
    "grown_shard:int",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    queries.languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.personal_data_audit: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
    "base_sha256:string,spans:string",
    queries.source_mix: "doc_id:bigint,source:string,n_tokens:bigint,epoch:int",
    queries.contamination: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,"
    "contaminated:boolean",
    queries.near_duplicate_classes: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.main_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
}
WITHOUT_PYTHON = (
    queries.shard_manifest,
    queries.quality_verdicts,
    queries.source_mix,
    queries.contamination,
)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="module")
def corpus() -> str:
    return get_sample_data_dir("sf0.01")


def join_with_corpus_table(
    result_df, corpus_dir: str, table: str, join_key: str = "doc_id"
):
    return (
        result_df.toArrow()
        .to_pandas()
        .merge(pq.read_table(f"{corpus_dir}/{table}.parquet").to_pandas(), on=join_key)
    )


@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, empty_corpus, query
):
    result_df = query(spark, empty_corpus)
    assert result_df.schema.simpleString().startswith(f"struct<{COLUMNS[query]}")
    assert result_df.collect() == []
    assert query not in WITHOUT_PYTHON or not re.search(
        "Python|Arrow|Pandas", get_physical_plan(result_df)
    )


def run_corpus_sql(statement: str, corpus_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(statement))


def test_near_duplicate_clusters_match_exact_sql_similarity_join(spark, corpus):
    expected = run_corpus_sql(sql.NEAR_DUPLICATE_CLASSES, corpus)
    assert not all(expected["kept"].to_pylist())
    assert_rows(queries.near_duplicate_classes(spark, corpus), expected)


def test_contamination_matches_reference_sql(spark, sample_data):
    expected = run_corpus_sql(sql.CONTAMINATION, sample_data)
    assert any(expected["contaminated"].to_pylist())
    assert_rows(queries.contamination(spark, sample_data), expected)


def test_manifest_has_sixteen_balanced_shards_and_correct_checksums(spark, corpus):
    joined_pdf = join_with_corpus_table(
        queries.shard_manifest(spark, corpus), corpus, "documents"
    )
    shard_sizes = joined_pdf.groupby("shard")["size"].sum()
    assert list(joined_pdf.text_crc32) == [
        zlib.crc32(text.encode()) for text in joined_pdf.text
    ]
    assert (
        list(shard_sizes.index) == list(range(16))
        and (abs(shard_sizes - shard_sizes.mean()) < joined_pdf["size"].max()).all()
    )


def test_language_id_is_accurate_on_held_out_documents(spark, corpus):
    joined_pdf = join_with_corpus_table(
        queries.languages(spark, corpus), corpus, "documents"
    )
    assert list(joined_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in joined_pdf.doc_id
    ]
    assert (joined_pdf.lang_pred == joined_pdf.lang)[joined_pdf.held_out].mean() >= 0.95


def test_quality_classifier_is_accurate_on_held_out_documents(spark, corpus):
    joined_pdf = join_with_corpus_table(
        queries.quality_scores(spark, corpus), corpus, "labels"
    )
    assert (joined_pdf.predicted == joined_pdf.quality)[
        joined_pdf.held_out
    ].mean() >= 0.95


def test_extracts_full_articles_without_boilerplate(spark, corpus):
    joined_pdf = join_with_corpus_table(
        queries.main_texts(spark, corpus), corpus, "pages", "page_id"
    )
    for page, text in zip(joined_pdf.html, joined_pdf.text):
        article = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        assert text == "\n\n".join(" ".join(block) for block in blocks if block)


def test_pii_audit_hash_covers_only_fixed_format_types(spark, tmp_path):
    # The address and password are fake test values.
    rows = [
        document(1, "10.0.0.1 kim@example.org password=not-real-1"),
        document(2, None),
    ]
    base_spans = "email:9:24,ip:0:8"
    assert_rows(
        queries.personal_data_audit(
            spark, write_corpus(spark, tmp_path, documents=rows)
        ),
        [
            (
                1,
                1,
                1,
                0,
                0,
                hashlib.sha256(base_spans.encode()).hexdigest(),
                f"{base_spans},secret:34:44",
            ),
            (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
        ],
    )

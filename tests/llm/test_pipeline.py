"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from seatwise.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    document,
    create_documents_df,
    generate_text,
    with_clashing_columns,
    write_corpus,
)

CLEAN_DOCS = [
    document(n, generate_text(n, 400), source="hot" if n % 3 else "small")
    for n in range(300)
]
LOW_QUALITY_DOCS = [
    document(n, generate_text(n, 100).replace(" ", " | ")) for n in range(300, 340)
]
DUPLICATE_DOCS = [
    document(400, CLEAN_DOCS[0][1].upper()),
    document(401, CLEAN_DOCS[1][1] + " one more line"),
]
CONTAMINATED_DOC = document(500, f"{generate_text(500, 100)} {generate_text(-500, 12)}")


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    labels = [(row[0], 1) for row in CLEAN_DOCS] + [
        (row[0], 0) for row in LOW_QUALITY_DOCS[:30]
    ]
    data_dir = write_corpus(
        spark, tmp_path, labels=labels, benchmark=[(1, generate_text(-500, 30))]
    )
    docs_df = with_clashing_columns(
        create_documents_df(
            spark,
            [
                *CLEAN_DOCS,
                *LOW_QUALITY_DOCS,
                *DUPLICATE_DOCS,
                CONTAMINATED_DOC,
                *EDGE_CASE_ROWS,
            ],
        )
    )
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("kept", "n_words", "contaminated", "weight")}
    )
    input_dtypes = docs_df.dtypes
    remaining_ids = Counter(
        row["doc_id"] for row in collect_and_check_passthrough(docs_df)
    )
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        rows = collect_and_check_passthrough(docs_df)
        output_ids = Counter(row["doc_id"] for row in rows)
        assert docs_df.dtypes == input_dtypes + [
            ("shard", "int"),
            ("slot", "bigint"),
        ] * (name == "sharding")
        assert output_ids <= remaining_ids and all(
            row["kept"] == row["weight"] == "mine" for row in rows
        )
        dropped_by_stage[name], remaining_ids = remaining_ids - output_ids, output_ids

    assert dropped_by_stage["quality_rules"] == Counter(
        [*range(300, 340), -1, -2, -3, -5, -6, None]
    )
    assert dropped_by_stage["near_duplicates"] == Counter([400, 401, -9, -9, -9])
    assert dropped_by_stage["decontamination"] == Counter([500])
    # The smallest source (only document -7) is kept in full. Larger sources are downsampled more heavily.
    dropped_by_source = Counter(
        row[3] for row in CLEAN_DOCS if row[0] in dropped_by_stage["mixing"]
    )
    assert (
        -7 in remaining_ids
        and 0.15
        < dropped_by_source["small"] / 100
        < dropped_by_source["hot"] / 200
        < 0.25
    )
    assert not dropped_by_stage["sharding"] and {row["shard"] for row in rows} <= set(
        range(16)
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"],
        0,
    )

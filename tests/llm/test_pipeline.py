"""Tests that pipeline stages apply in sequence and that every job handles empty input."""

import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.__main__ import JOBS, main
from tallyhouse.llm.steps import store
from tests.llm.support import (
    make_document,
    make_data_dir,
    make_df,
    edge_case_documents,
    generate_text,
    make_df_with_clashing_columns,
)
from tests.llm.test_language_id import labelled_documents
from tests.llm.test_neighbours import VECTOR_SCHEMA
from tests.llm.test_url_filter import PAGE_SCHEMA
from tests.support import discover_queries


def test_each_stage_processes_previous_stage_output(spark):
    # The email address is synthetic.
    pii_text = f"{generate_text('private')} jo@mail.example.org"
    rows = [
        *labelled_documents(),
        *edge_case_documents(),
        make_document(100, pii_text, source="mail"),
    ]
    rows += [make_document(101, f"{pii_text} again", source="mail")]
    documents = make_df_with_clashing_columns(spark, rows)
    results = {}
    input_dtypes = documents.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert documents.dtypes == input_dtypes
        documents = store(stage(spark, documents, "unused"), name)
        results[name] = documents.collect()

    ids_by_stage = {
        name: {row.doc_id for row in stage_rows} for name, stage_rows in results.items()
    }
    assert {row["doc_id"] for row in rows} - ids_by_stage["language_id"] == {
        9001,
        9002,
        9003,
    }
    assert ids_by_stage["language_id"] - ids_by_stage["near_dedup"] == {101}
    assert (
        len(results["pii"])
        == len(results["near_dedup"])
        == len(results["language_id"]) - 2
    )
    assert [row.text for row in results["mix_sources"] if row.doc_id == 100] == [
        f"{generate_text('private')} [EMAIL]"
    ] * 3
    mixed_texts = sorted(row.text.replace("▁", " ") for row in results["mix_sources"])
    assert sorted(row.decoded for row in results["sentencepiece"]) == mixed_texts


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, make_data_dir(tmp_path, [])).collect() == []


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_all_null_rows(spark, stage):
    expected_count = {
        "keep_known_languages": 0,
        "drop_near_duplicates": 1,
        "mix_sources": 0,
    }.get(stage.__name__, 2)
    assert (
        len(
            stage(
                spark,
                make_df(spark, [make_document(None, None, None, None)] * 2),
                "unused",
            ).collect()
        )
        == expected_count
    )


@pytest.mark.parametrize("query", discover_queries(queries).values())
def test_queries_return_no_rows_for_empty_tables(spark, tmp_path, query):
    make_data_dir(tmp_path, [], "pages", PAGE_SCHEMA)
    make_data_dir(tmp_path, [], "embeddings", VECTOR_SCHEMA)
    assert query(spark, make_data_dir(tmp_path, [])).collect() == []


def test_cli_exposes_every_job(spark, tmp_path, location):
    assert set(JOBS.values()) == set(discover_queries(queries).values())
    main(["shards", make_data_dir(tmp_path, labelled_documents(5)), location])
    assert spark.read.parquet(location).count() == 5

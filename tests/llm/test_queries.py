"""Test the built-in queries and the corpus pipeline on the sample tables."""

import html
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from offerloom.llm import queries
from tests.llm.made_up import (
    replace_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.sql_checks import assert_same_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.near_duplicate_documents,
        queries.infilling_examples,
        queries.embedding_top_matches,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark", "embeddings"):
        connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
            table_name
        )
    expected = pa.table(connection.sql(queries.load_reference_sql(query.__name__)))
    assert_same_rows(query(spark, sample_dir).toArrow(), expected)


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        parts = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    actual = {
        row.page_id: row.text
        for row in queries.page_main_text(spark, sample_dir).collect()
    }
    assert actual == {
        page["page_id"]: extract_article(page["html"])
        for page in read_rows(sample_dir, "pages")
    }


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_rows(sample_dir, "documents")
    }
    held_out = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert (
        sum(row.lang_pred == true_labels[row.doc_id] for row in held_out)
        >= 0.97 * len(held_out)
        > 0
    )


@pytest.mark.parametrize("sample, hits_per_error", [("sf0.01", 3), ("sf0.1", 6)])
def test_toxicity_predictions_on_held_out_documents(
    spark, sample_dir, sample, hits_per_error
):
    data_dir = str(Path(sample_dir).with_name(sample))
    true_labels = {
        label["doc_id"]: label["toxic"] for label in read_rows(data_dir, "labels")
    }
    held_out = queries.toxicity_scores(spark, data_dir).filter("held_out").collect()
    confusion = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in held_out
        if row.doc_id in true_labels
    )
    assert (
        confusion[1, 1] >= hits_per_error * (confusion[1, 0] + confusion[0, 1])
        and confusion[1, 1] > 0
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [
        (n, generate_text(120, n), "en", "hot" if n % 4 else None, None)
        for n in range(200)
    ]
    benchmark_text = generate_text(30, 900)
    edge_cases = [
        (200, None),
        (201, ""),
        (202, "1 2 3"),
        (203, replace_words(clean_rows[0][1], 1, 1)),
        (204, f"{generate_text(50, 901)} {benchmark_text}"),
    ]
    edge_cases = [
        (*row, None, "hot", 0)
        for row in [*edge_cases, (None, generate_text(50_000, 902))]
    ]
    docs = with_conflicting_columns(
        table(spark, [*clean_rows, *edge_cases, clean_rows[1]], DOCUMENTS_SCHEMA)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [(1, benchmark_text)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    sharded_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    language_filtered, deduplicated, decontaminated, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert language_filtered == Counter([*range(200), 1, 203, 204, None])
    assert deduplicated == Counter([*range(200), 204, None])
    assert decontaminated == Counter([*range(200), None])
    assert set(mixed) < set(decontaminated) and max(mixed.values()) > 1
    assert (
        Counter(
            row.doc_id for row in sharded_df.filter("shard_id IS NOT NULL").collect()
        )
        == mixed
    )
    assert (
        len(list((tmp_path / "out" / "sharding" / "shard_id=1").glob("*.parquet")))
        == len(sharded_df.inputFiles())
        == 1
    )


def test_failed_run_resumes_from_first_incomplete_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    def make_filter_stage(condition: str):
        return lambda spark, docs, data_dir: docs.filter(condition)

    failing_stage = make_filter_stage("raise_error('executor lost') IS NULL")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage("doc_id < 9")), ("second", failing_stage)],
    )
    with pytest.raises(Exception, match="executor lost"):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", make_filter_stage("doc_id > 6"))],
    )
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.run(spark, sample_dir, str(tmp_path)).collect()
    ) == [7, 8]


def test_every_stage_handles_empty_input(spark, sample_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, table(spark, [], DOCUMENTS_SCHEMA), sample_dir).collect() == []
        )

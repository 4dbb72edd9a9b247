"""Tests for the built-in queries and the pipeline, on sample tables with edge-case rows and on empty tables."""

import hashlib
import inspect
import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from allotment.llm import queries
from allotment.sources.scratch import stored
from tests.compare import run_concurrently, collect_sorted_tuples
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS
from tests.llm.test_pii import STRICT_PII_RULES

QUERIES = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if inspect.getfullargspec(query).args == ["spark", "folder"]
]
SQL_STATEMENTS = {
    queries.language_model_scores: queries.UNIGRAM_SCORES_SQL,
    queries.repeated_passages: queries.REPEATED_PASSAGES_SQL,
    queries.quality_verdicts: queries.BASE_QUALITY_SQL,
    queries.benchmark_like_sample: queries.BENCHMARK_LIKE_SAMPLE_SQL,
}


def write_corpus(output_dir, sample_folder, transform) -> str:
    for name in ("documents", "labels", "benchmark", "pages"):
        pq.write_table(
            transform(name, pq.read_table(f"{sample_folder}/{name}.parquet")),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_corpus(sample_folder, tmp_path_factory):
    def add_edge_case_rows(name, table):
        edge_case_rows = [
            {"doc_id": -n, "text": text}
            for n, text in enumerate(EDGE_CASE_TEXTS, 1)
            if name == "documents"
        ]
        return pa.concat_tables(
            [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
        )

    return write_corpus(
        tmp_path_factory.mktemp("corpus"), sample_folder, add_edge_case_rows
    )


@pytest.fixture(scope="module")
def results(spark, odd_corpus):
    return run_concurrently(
        lambda query: query(spark, odd_corpus).toArrow(),
        [*QUERIES, corpus_pipeline.run],
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_row_per_input_row(odd_corpus, results, query):
    result = results[query].result()
    input_table = pq.read_table(
        f"{odd_corpus}/{'pages' if 'page_id' in result.column_names else 'documents'}.parquet"
    )
    assert sorted(result[0].to_pylist()) == sorted(input_table[0].to_pylist())


@pytest.mark.parametrize("query", SQL_STATEMENTS)
def test_query_matches_reference_sql(odd_corpus, results, query):
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{odd_corpus}/{name}.parquet").create_view(name)
        expected = conn.sql(SQL_STATEMENTS[query]).to_arrow_table().sort_by("doc_id")
    actual = results[query].result().sort_by("doc_id")
    for name in expected.column_names:
        values = expected[name].to_pylist()
        assert actual[name].to_pylist() == (
            pytest.approx(values, rel=1e-9) if name == "base_score" else values
        )


def test_pii_digests_match_regex_reference(odd_corpus, results):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{odd_corpus}/documents.parquet").to_pylist()
    }
    for row in results[queries.personal_data_spans].result().to_pylist():
        spans = []
        for kind, (pattern, is_valid) in STRICT_PII_RULES.items():
            matches = [
                match
                for match in re.finditer(pattern, texts[row["doc_id"]])
                if is_valid(match[0])
            ]
            assert row[f"n_{kind}"] == len(matches)
            spans += [f"{kind}:{match.start()}:{match.end()}" for match in matches]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert set(spans) <= set(row["spans"].split(","))


def test_page_lengths_are_in_code_points(results):
    assert all(
        row["n_chars"] == len(row["text"])
        for row in results[queries.page_texts].result().to_pylist()
    )


def test_empty_tables_produce_no_rows(spark, sample_folder, tmp_path, results):
    folder = write_corpus(tmp_path, sample_folder, lambda _, table: table.slice(0, 0))
    for query, future in run_concurrently(
        lambda query: query(spark, folder).toArrow(), results
    ).items():
        assert (future.result().num_rows, future.result().column_names) == (
            0,
            results[query].result().column_names,
        )


def test_each_stage_filters_rows_and_preserves_extra_columns(
    spark, odd_corpus, results
):
    docs_df = queries.read(spark, odd_corpus).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("other"))
    )
    stage_rows = [collect_sorted_tuples(docs_df)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, odd_corpus))
        stage_rows.append(collect_sorted_tuples(docs_df))
        assert set(stage_rows[-1]) < set(stage_rows[-2])

    _, filtered, deduplicated, decontaminated, mixed = stage_rows
    quality_rows = results[queries.quality_verdicts].result().to_pylist()
    contamination_rows = results[queries.benchmark_contamination].result().to_pylist()
    contaminated_ids = {
        row["doc_id"] for row in contamination_rows if row["contaminated"]
    }
    assert {row[0] for row in filtered} == {
        row["doc_id"] for row in quality_rows if row["kept"]
    }
    assert len({row[1] for row in deduplicated}) == len(deduplicated)
    assert decontaminated == [
        row for row in deduplicated if row[0] not in contaminated_ids
    ]
    assert 1 < max(Counter(mixed).values()) <= 3
    assert results[corpus_pipeline.run].result().sort_by("start")[
        "doc_id"
    ].to_pylist() == [row[0] for row in mixed]

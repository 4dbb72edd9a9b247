"""Tests for the pipeline CLI and the validation it performs before running any stage."""

import shutil

import pytest
from pyspark.sql.functions import crc32

import corpus_pipeline
from allotment.llm.token_files import read_token_files
from tests.compare import collect_sorted_tuples


@pytest.fixture
def no_stage_may_start(monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", lambda *_: pytest.fail("a stage has started"))],
    )


def test_rejects_non_empty_output_dir_without_modifying_it(
    spark, sample_folder, tmp_path, capsys, no_stage_may_start
):
    (tmp_path / "earlier").write_text("kept")
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, sample_folder, str(tmp_path))
    assert corpus_pipeline.main([sample_folder, str(tmp_path)]) == 1
    assert "exists already" in capsys.readouterr().err
    assert [entry.read_text() for entry in tmp_path.iterdir()] == ["kept"]


def test_fails_fast_on_missing_benchmark(
    spark, sample_folder, tmp_path, no_stage_may_start
):
    shutil.copy(f"{sample_folder}/documents.parquet", tmp_path)
    with pytest.raises(FileNotFoundError, match="no benchmark.parquet"):
        corpus_pipeline.run(spark, str(tmp_path))


def test_fails_fast_on_missing_tokenizer(
    spark, sample_folder, tmp_path, monkeypatch, no_stage_may_start
):
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no such tokenizer"):
        corpus_pipeline.run(spark, sample_folder)


def test_cli_writes_token_files_and_index(spark, sample_folder, tmp_path, caplog):
    assert corpus_pipeline.main([sample_folder, f"{tmp_path}/out"]) == 0
    index = collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out/index"))
    decoded_df = read_token_files(spark, f"{tmp_path}/out/tokens")
    assert index and index == collect_sorted_tuples(
        decoded_df.select("doc_id", "start", "n_tokens", crc32("ids"))
    )
    row_counts = dict(
        record.args for record in caplog.records if record.name == "corpus_pipeline"
    )
    assert list(row_counts) == [
        name for name, _ in corpus_pipeline.STAGES
    ] and row_counts["token_files"] == len(index)

    positions, ids, _ = zip(
        *collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out/schedule"))
    )
    assert positions == tuple(range(1, len(index) + 1)) and list(ids) != sorted(
        ids
    ) == [row[0] for row in index]
    hits = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/benchmark_hits"), "n_documents"
    )
    assert len(hits) == spark.read.parquet(
        f"{sample_folder}/benchmark.parquet"
    ).count() and hits[-1] > (0,)


def test_temp_tables_except_stage_input_are_dropped_between_stages(
    spark, sample_folder, monkeypatch, scratch_tables
):
    table_counts = []

    def spy_on(stage):
        def wrapper(*args):
            table_counts.append(scratch_tables())
            return stage(*args)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    assert collect_sorted_tuples(corpus_pipeline.run(spark, sample_folder))
    assert [*table_counts, scratch_tables()] == [0, 1, 1, 1, 1, 1]

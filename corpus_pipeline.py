"""Pipeline that converts raw documents into token files for training.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last return rows of ``documents`` with the schema unchanged,
regardless of column names. No stage truncates long texts, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from allotment.llm.corpus import split_words
from allotment.llm.decontamination import drop_contaminated
from allotment.llm.jaccard_join import drop_near_duplicates
from allotment.llm.mixing import mix_sources
from allotment.llm.quality import drop_low_quality
from allotment.llm.queries import (
    BYTE_PAIRS,
    SOURCE_WEIGHTS,
    encode_and_verify,
    read,
    get_tokenizer_path,
)
from allotment.llm.steps import run_and_materialize
from allotment.session import build_session
from allotment.sources.filesystem import Location
from allotment.sources.scratch import discard, scratch_path

log = logging.getLogger("corpus_pipeline")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Rows are deduplicated by id. Texts are never truncated, and empty input produces empty output.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Rows with a null id are dropped, and duplicate ids resolve to the
    lexicographically greatest text. Texts are never truncated, and empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def decontaminate(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    reports: str | None = None,
    min_item_words: int = 1,
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item of at least ``min_item_words`` words.

    If ``reports`` is set, hits for all items are written to ``benchmark_hits`` in that directory. Null and empty texts
    are kept. Rows with a null id are dropped, and duplicate ids resolve to the lexicographically greatest text. Texts
    are never truncated, and empty input produces empty output.
    """

    def report_and_filter_hits(hits_df: DataFrame) -> DataFrame:
        if reports:
            hits_df.write.parquet(f"{reports}/benchmark_hits")
        return hits_df.filter(size(split_words(col("text"))) >= min_item_words)

    return drop_contaminated(
        docs, read(spark, sf_dir, "benchmark"), report_and_filter_hits
    )


def mix(
    spark: SparkSession, docs: DataFrame, sf_dir: str, reports: str | None = None
) -> DataFrame:
    """Resample documents by source weight, emitting each 0 to 3 times with its original id.

    If ``reports`` is set, the reading order is written to ``schedule`` in that directory. Rows with a null id or with
    null or empty text are dropped, and duplicate ids resolve to the lexicographically greatest text. Texts are never
    truncated, and empty input produces empty output.
    """
    mixture = mix_sources(docs, SOURCE_WEIGHTS)
    if reports:
        mixture.reading_order().write.parquet(f"{reports}/schedule")
    return mixture.whole_documents(docs)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write every row to token files and return the index ``doc_id, start, n_tokens, ids_crc32``.

    Duplicate rows and null texts are included. Texts are never truncated, and empty input produces empty output.
    """
    return encode_and_verify(docs, path or scratch_path(spark, "tokens"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_files", encode),
]


def _require_path_absent(spark: SparkSession, path: str) -> None:
    if Location(spark, path).exists():
        raise FileExistsError(f"{path} exists already")


def _require_inputs(spark: SparkSession, sf_dir: str) -> None:
    for table in ("documents", "benchmark"):
        if not Location(spark, f"{sf_dir}/{table}.parquet").exists():
            raise FileNotFoundError(f"no {table}.parquet in {sf_dir}")
    if not Path(tokenizer_path := get_tokenizer_path(BYTE_PAIRS)).is_file():
        raise FileNotFoundError(f"no such tokenizer: {tokenizer_path}")


def run(
    spark: SparkSession,
    sf_dir: str,
    token_path: str | None = None,
    reports: str | None = None,
    min_item_words: int = 1,
) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read.

    Token files are written to ``token_path``, or by default to scratch space that is deleted when the application
    exits. ``benchmark_hits`` and the mix's ``schedule`` are written under ``reports``. Raises before the first stage
    starts if either directory already exists, or if an input table or the tokenizer is missing. A stage's input and
    intermediate tables are deleted when it finishes, so scratch space holds only one stage at a time.
    """
    _require_inputs(spark, sf_dir)
    for output_dir in filter(None, (token_path, reports)):
        _require_path_absent(spark, output_dir)
    stage_kwargs = {
        decontaminate: {"reports": reports, "min_item_words": min_item_words},
        mix: {"reports": reports},
        encode: {"path": token_path},
    }
    docs, previous_outputs = read(spark, sf_dir), []
    for name, stage in STAGES:
        output = run_and_materialize(
            partial(stage, **stage_kwargs.get(stage, {})), spark, docs, sf_dir
        )
        log.info("%s gave %d rows", name, output.count)
        discard(*previous_outputs)
        docs, previous_outputs = output.rows, [output]
    return docs


def main(argv: Sequence[str] | None = None) -> int:
    """Run the pipeline from the command line and return the exit status."""
    parser = argparse.ArgumentParser(
        "corpus_pipeline",
        description="Turn raw documents into token files for training.",
    )
    parser.add_argument(
        "folder", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="a new folder for tokens/, their index/, the schedule/ and benchmark_hits/",
    )
    parser.add_argument(
        "--min-item-words",
        type=int,
        default=1,
        help="shorter benchmark items drop no document",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    try:
        index_df = run(
            spark,
            args.folder,
            f"{args.output}/tokens",
            args.output,
            args.min_item_words,
        )
        index_df.write.parquet(f"{args.output}/index")
    except (FileNotFoundError, FileExistsError) as error:
        print(f"corpus_pipeline: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())

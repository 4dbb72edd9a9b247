"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from allotment.sources.filesystem import Location

ORDERED_PAIRS_SCHEMA = "seq BIGINT, person_id STRING, item_id STRING"
TRACED_REQUESTS_SCHEMA = (
    f"{ORDERED_PAIRS_SCHEMA}, archive_name STRING, file_name STRING, line_place BIGINT"
)
LINES_SCHEMA = "file_no BIGINT, line_no BIGINT, line_text STRING"
DEMAND_SCHEMA = "item_id STRING, demand BIGINT"
SALES_SCHEMA = "item_id STRING, person_id STRING"
ALLOCATION_SCHEMA = f"{SALES_SCHEMA}, seq BIGINT"

SCHEMAS = {
    "requests": f"{ORDERED_PAIRS_SCHEMA}, load_no INT, requested_at TIMESTAMP",
    "request_lines": LINES_SCHEMA,
    "withdrawals": "seq BIGINT, withdrawn_at TIMESTAMP",
    "holdings": ORDERED_PAIRS_SCHEMA,
    "item_weights": "weight_id BIGINT, item_id STRING, weight BIGINT",
    "draft_allocation": "person_id STRING, item_id STRING",
    "result_lines": LINES_SCHEMA,
    "item_stock": "lot_id BIGINT, item_id STRING, units INT",
    "person_caps": "cap_id BIGINT, person_id STRING, cap INT",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT",
    "lineitem": "l_orderkey BIGINT, l_linenumber INT, l_partkey BIGINT",
}

# Primary key columns of the tables that jobs modify.
PRIMARY_KEYS = {"requests": ["seq"], "holdings": ["seq"], "item_weights": ["weight_id"]}

# By default, a file stream ignores files over a week older than the newest one, which would skip backfilled files.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "365000d"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a stream of its existing and newly arriving files.

    All pending files form one micro-batch, unless ``files_per_batch`` sets a limit. A limit can change the result
    of a job whose decisions are final, such as ``InstantSales``.
    """
    if not Location(spark, f"{folder}/{name}.parquet").exists():
        raise FileNotFoundError(f"no table {name}.parquet in {folder}")
    rate_limit_options = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    )
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **rate_limit_options, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    # A file stream requires a directory or a glob. The braces make the path a glob, so that a single file works too.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")

"""Mutable copies of input tables, so jobs can run without modifying the originals."""

from __future__ import annotations

from pyspark.sql import SparkSession

from allotment.sources.scratch import scratch_path
from allotment.sources.store import StoredTable
from allotment.sources.tables import PRIMARY_KEYS, SCHEMAS, read_table


def create_scratch_copy(
    spark: SparkSession, folder: str, table_name: str
) -> StoredTable:
    """Copy an input table into a new ``StoredTable`` in scratch space."""
    table = StoredTable(
        spark,
        scratch_path(spark, table_name),
        SCHEMAS[table_name],
        PRIMARY_KEYS[table_name],
    )
    table.replace(read_table(spark, folder, table_name))
    return table

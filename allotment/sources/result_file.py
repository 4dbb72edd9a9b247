"""Write the result file: a header with the number of items sold, then one tab-separated person and item per sale."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, coalesce, concat_ws, count

from allotment.functions.sizes import get_shuffle_partitions
from allotment.functions.text import SEPARATOR
from allotment.rules import PAIR_COLUMNS
from allotment.sources.filesystem import Location

# Spark pads part file numbers to five digits; beyond that, the names would no longer sort in order.
_MAX_PARTS = 100_000

# Entries that a completed or interrupted text write leaves in its output directory, including checksum files.
_RESULT_ENTRY_PATTERN = re.compile(r"\.?(part-.*\.txt|_SUCCESS|_temporary)(\.crc)?")


def format_result_lines(
    allocation: DataFrame, max_parts: int = _MAX_PARTS
) -> DataFrame:
    """Return the sorted result lines. IDs sort by their UTF-8 bytes and are never quoted or trimmed."""
    header = allocation.agg(count("*").cast("string").alias("value"))
    rows = allocation.select(*PAIR_COLUMNS).unionByName(
        header, allowMissingColumns=True
    )
    sort_order = [asc_nulls_first(name) for name in PAIR_COLUMNS]
    if get_shuffle_partitions(allocation.sparkSession) > max_parts:
        sorted_rows = rows.repartitionByRange(
            max_parts, *sort_order
        ).sortWithinPartitions(*sort_order)
    else:
        sorted_rows = rows.orderBy(*sort_order)
    return sorted_rows.select(
        coalesce("value", concat_ws(SEPARATOR, *PAIR_COLUMNS)).alias("value")
    )


def write_result(allocation: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a materialized allocation as UTF-8 text with LF line endings, overwriting any previous result.

    By default, ``path`` is a directory of part files that form the result when concatenated in name order. With
    ``single_file``, it is one file written by a single task, so use that only for results of modest size.
    Output is first staged next to ``path``, so a failed job leaves the previous result intact.
    """
    spark = allocation.sparkSession
    validate_result_path(spark, path, single_file)
    lines = format_result_lines(allocation, max_parts=1 if single_file else _MAX_PARTS)
    staging_dir = f"{path.rstrip('/')}.{uuid.uuid4().hex}.staging"
    try:
        lines.write.option("maxRecordsPerFile", 0).text(
            staging_dir, "none", lineSep="\n"
        )
        part_files = [
            entry
            for entry in Location(spark, staging_dir).entries()
            if entry.startswith("part-")
        ]
        if single_file:
            (part_file,) = part_files
            Location(spark, f"{staging_dir}/{part_file}").move_onto(
                Location(spark, path)
            )
        else:
            _replace_part_files(spark, staging_dir, part_files, path)
    finally:
        Location(spark, staging_dir).remove()


def validate_result_path(spark: SparkSession, path: str, single_file: bool) -> None:
    """Raise ``FileExistsError`` unless ``path`` is unused or holds a previous result with the same layout."""
    target = Location(spark, path)
    if not target.exists():
        return
    if single_file == target.is_folder():
        expected, actual = ("file", "folder") if single_file else ("folder", "file")
        raise FileExistsError(
            f"cannot write a result {expected} over the {actual} {target.uri()}"
        )
    unexpected_entries = [
        entry
        for entry in target.entries()
        if not _RESULT_ENTRY_PATTERN.fullmatch(entry)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{target.uri()} holds {unexpected_entries[0]}, which is not part of an earlier result"
        )


def _replace_part_files(
    spark: SparkSession, staging_dir: str, part_files: list[str], path: str
) -> None:
    """Move the staged part files over those of the previous result, and overwrite any surplus ones with empty files.

    The part with the header is emptied first and replaced last, so an interrupted swap never looks like a valid result.
    """
    target_names = [f"part-{index:05d}.txt" for index in range(len(part_files))]
    Location(spark, path).make_folder()
    existing_names = [
        entry for entry in Location(spark, path).entries() if entry.startswith("part-")
    ]
    for name in sorted(set(existing_names) - set(target_names[1:])):
        empty_file = Location(spark, f"{staging_dir}/blank")
        empty_file.touch()
        empty_file.move_onto(Location(spark, f"{path}/{name}"))
    for part_file, name in reversed(list(zip(part_files, target_names))):
        Location(spark, f"{staging_dir}/{part_file}").move_onto(
            Location(spark, f"{path}/{name}")
        )

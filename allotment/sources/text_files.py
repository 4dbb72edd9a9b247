"""Read UTF-8 text files in parallel while preserving each line's position.

A path may be a file, a directory or, if no such literal path exists, a glob. Files are ordered by name, and lines may
end in LF, CRLF or CR. Zip archives and files compressed with a Hadoop codec are decompressed based on their extension.
An explicitly specified file is read regardless of its name. Inside a request directory, names that start with ``_`` or
``.`` are skipped with a warning, since those prefixes are used to hide files that are still being written.
"""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    octet_length,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
)

from allotment.functions.frames import union_all
from allotment.functions.numbering import number_runs
from allotment.rules import PAIR_COLUMNS
from allotment.sources import archives
from allotment.sources.filesystem import Location, as_pattern, is_hidden, is_marker
from allotment.sources.staged_lines import (
    FILE_METADATA_COLUMNS,
    SPLIT_KEY_COLUMNS,
    StagedLines,
)
from allotment.sources.tables import NO_FILE_AGE_LIMIT_OPTIONS

log = logging.getLogger(__name__)

_FILE_LISTING = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
_AUTHORITY = "^[^:]+:(?://[^/]*)?"

# File extensions that Spark's text reader decompresses automatically.
_COMPRESSED = r"\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"

Paths = str | list[str]


class ParsedFiles(NamedTuple):
    requests: DataFrame
    lines_read: int


class Documents(NamedTuple):
    """The ``name`` of every document, and the lines of the non-empty ones."""

    names: DataFrame
    lines: DataFrame


def _resolve_reader_path(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Return the path and reader options that Spark needs to open ``path``, even if it is hidden."""
    location = Location(spark, path)
    if not location.exists():
        return path, {}
    if not is_hidden(location.name()):
        return as_pattern(path), {}
    # A Hadoop ViewFs link aliases the hidden file without copying it. The alias must keep the file extension.
    mount_table = "v" + hashlib.sha256(location.uri().encode()).hexdigest()[:32]
    alias = "file" + re.sub(r"[^A-Za-z0-9.]", "_", location.name())
    return f"viewfs://{mount_table}/{alias}", {
        f"fs.viewfs.mounttable.{mount_table}.link./{alias}": location.uri()
    }


def _load(
    spark: SparkSession,
    path: Paths,
    source: str,
    only: Sequence[str] = (),
    **options: object,
) -> DataFrame:
    """Load a path, or ``only`` some of the files under it. Lists of file paths must come from a Spark file listing."""
    target, viewfs_options = (
        _resolve_reader_path(spark, path)
        if isinstance(path, str)
        else (list(map(as_pattern, path)), {})
    )
    try:
        reader = spark.read.options(
            recursiveFileLookup=True, **viewfs_options, **options
        )
        df = reader.load(list(map(as_pattern, only)) or target, source)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"no such input: {path}") from error
        raise
    return df.select(
        "*",
        *(f"_metadata.{name}" for name in (*FILE_METADATA_COLUMNS, "file_block_start")),
    )


def _needs_custom_unpacking(suffixes: Collection[str]) -> Column:
    """Return whether a file is a zip archive, or has one of ``suffixes`` and is within ``MAX_PACKED_BYTES``."""
    suffix = substring_index("file_path", ".", -1)
    return (lower(suffix) == "zip") | (
        suffix.isin(*suffixes) & (col("file_size") <= archives.MAX_PACKED_BYTES)
    )


def _scan(
    spark: SparkSession,
    path: Paths,
    only: Sequence[str] = (),
    unpacked: Collection[str] = (),
    **options: object,
) -> DataFrame:
    """Scan lines with Spark's text reader, or with the archive reader for zips and the suffixes in ``unpacked``."""
    lines = _load(spark, path, "text", only, **options).withColumnRenamed(
        "value", "line_text"
    )
    lines = lines.withColumns({"member": lit(""), "fault": lit(None).cast("string")})
    archive_glob = "*.{" + ",".join(["[zZ][iI][pP]", *unpacked]) + "}"
    archive_files = _load(
        spark, path, "binaryFile", only, pathGlobFilter=archive_glob, **options
    )
    if not archive_files.inputFiles():
        return lines
    archive_lines = archives.read_archive_lines(
        archive_files.filter(_needs_custom_unpacking(unpacked)).select(
            *FILE_METADATA_COLUMNS, "content"
        )
    )
    return lines.filter(~_needs_custom_unpacking(unpacked)).unionByName(
        archive_lines.withColumn("file_block_start", lit(0))
    )


def _warn_hidden_entries(spark: SparkSession, path: str) -> list[str]:
    """Log a warning about the hidden entries that are skipped when reading this directory, and return them."""
    folder = Location(spark, path)
    skipped = folder.hidden_entries() if folder.is_folder() else []
    if skipped:
        log.warning(
            "skipping %d hidden entries in %s: %s",
            len(skipped),
            path,
            ", ".join(skipped[:20]),
        )
    return skipped


def scan_files(spark: SparkSession, path: Paths, only: Sequence[str] = ()) -> DataFrame:
    """Return every ``line_text`` with its ``SPLIT_KEY_COLUMNS`` and ``FILE_METADATA_COLUMNS``.

    ``fault`` is set where an archive is corrupt or truncated. ``only`` selects files by their ``path`` in
    ``list_files``. Raises ``FileNotFoundError`` if a directory contains only hidden files.
    """
    lines = _scan(spark, path, only)
    if (
        isinstance(path, str)
        and not only
        and (skipped := _warn_hidden_entries(spark, path))
        and not lines.inputFiles()
    ):
        raise FileNotFoundError(
            f"{path} holds only hidden files such as {skipped[0]}; name one to read it"
        )
    return lines


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path`` and ``FILE_METADATA_COLUMNS`` of every non-empty file, without reading its content."""
    return _load(spark, path, "binaryFile").select("path", *FILE_METADATA_COLUMNS)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``line_no, line_text``, numbered from 1 across all files. Raises ``UnreadableInput`` on invalid input."""
    return StagedLines(scan_files(spark, path), "line_text").lines()


def read_requests(spark: SparkSession, path: Paths, after_seq: int = 0) -> ParsedFiles:
    """Parse requests from text files. ``seq`` follows the line order and is contiguous from ``after_seq + 1``.

    Raises ``UnreadableInput`` for a corrupt or unsupported archive, and for any other input that is not UTF-8 text.
    """
    staged = StagedLines(scan_files(spark, path), *PAIR_COLUMNS)
    return ParsedFiles(
        staged.requests(after_seq).select("seq", *PAIR_COLUMNS), staged.line_count
    )


def _entry_name(folder: Location, file_path: Column) -> Column:
    """Return the name of the top-level entry of ``folder`` that is, or contains, this file."""
    depth = urlsplit(folder.uri()).path.rstrip("/").count("/")
    encoded_name = regexp_extract(
        file_path, rf"{_AUTHORITY}(?:/[^/]+){{{depth}}}/([^/]+)", 1
    )
    return url_decode(replace(encoded_name, lit("+"), lit("%2B")))


def _create_names_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"name": pa.array(names, pa.string())}))


def scan_documents(
    spark: SparkSession,
    source: str | Sequence[str],
    scan: Callable[[SparkSession, str], DataFrame] = _scan,
) -> Documents:
    """Scan one document per directory entry (a file, an archive or a directory of part files), or per given path."""
    if isinstance(source, str) and (folder := Location(spark, source)).is_folder():
        names = [name for name in folder.entries() if not is_marker(name)]
        scans = [
            scan(spark, source).withColumn(
                "name", _entry_name(folder, col("file_path"))
            )
        ]
        explicit_paths = {name: f"{source}/{name}" for name in names if is_hidden(name)}
    else:
        names = list(dict.fromkeys([source] if isinstance(source, str) else source))
        scans, explicit_paths = [], {name: name for name in names}
    scans += [
        scan(spark, path).withColumn("name", lit(name))
        for name, path in explicit_paths.items()
    ]
    return Documents(_create_names_df(spark, names), union_all(scans))


def _scan_tolerating_corrupt_archives(
    spark: SparkSession, path: str, **options: bool
) -> DataFrame:
    """Scan lines, ending each corrupt archive or compressed file with a ``fault`` row. This needs no extra pass."""
    return _scan(spark, path, unpacked=list(archives.STREAM_OPENERS), **options)


def _scan_tolerating_corrupt_files(spark: SparkSession, path: str) -> DataFrame:
    """A scan that also marks the files on which Spark's own reader fails, as it does on a wrong checksum.

    That reader can skip the rest of such a file, but does not say so. One more pass therefore lists the files that come
    back whole: a plain one if its pieces add up to its size, and any other if it can be read in one piece.
    """

    def load_ignoring_corrupt(source: str, **options: object) -> DataFrame:
        return _load(spark, path, source, ignoreCorruptFiles=True, **options)

    uses_archive_reader = _needs_custom_unpacking(list(archives.STREAM_OPENERS))
    is_compressed = col("file_path").rlike(_COMPRESSED)
    lines_by_file = (
        load_ignoring_corrupt("text", lineSep="\n")
        .filter(~uses_archive_reader & ~is_compressed)
        .groupBy("file_path", "file_size")
    )
    within_size_limit = col("file_size") <= archives.MAX_PACKED_BYTES
    # Allow for the three-byte byte-order mark (BOM), which Spark strips.
    intact_dfs = [
        lines_by_file.agg(F.sum(octet_length("value") + 1).alias("read")).filter(
            "read + 3 >= file_size"
        ),
        load_ignoring_corrupt("binaryFile").filter(
            uses_archive_reader & within_size_limit & (octet_length("content") > 0)
        ),
        load_ignoring_corrupt("binaryFile").filter(
            uses_archive_reader & ~within_size_limit
        ),  # read in place, so corruption is reported as a fault
        load_ignoring_corrupt("text", wholetext=True).filter(
            ~uses_archive_reader & is_compressed
        ),
    ]
    intact_files = union_all(df.select("file_path") for df in intact_dfs)
    corrupt_files = list_files(spark, path).join(intact_files, "file_path", "left_anti")
    fault_rows = corrupt_files.selectExpr(
        "file_path",
        "'' AS member",
        "file_size AS file_block_start",
        "'is unreadable' AS fault",
    )
    return union_all(
        [
            _scan_tolerating_corrupt_archives(spark, path, ignoreCorruptFiles=True),
            fault_rows,
        ]
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``name, line_no, line_text`` for every entry of a directory. An empty entry yields one row of nulls.

    A corrupt file yields its lines up to the point of failure, plus an empty line numbered 0 in place of the rest.
    The directory is read once, or at most three times if the corruption makes Spark's reader fail, regardless of how
    many files are corrupt.
    """
    if not Location(spark, folder).is_folder():
        raise FileNotFoundError(f"no such folder: {folder}")

    def scan_with_line_numbers(
        scan: Callable[[SparkSession, str], DataFrame],
    ) -> Documents:
        names, lines = scan_documents(spark, folder, scan)
        return Documents(
            names,
            number_runs(
                lines.select("name", *SPLIT_KEY_COLUMNS, "line_text", "fault"),
                SPLIT_KEY_COLUMNS,
                "line_no",
                ["name"],
            ),
        )

    try:
        names, lines = scan_with_line_numbers(_scan_tolerating_corrupt_archives)
    except (Py4JJavaError, PySparkException) as error:
        if "[FAILED_READ_FILE" not in str(error):
            raise
        log.warning(
            "some files in %s cannot be read to their end; looking for all of them",
            folder,
        )
        names, lines = scan_with_line_numbers(_scan_tolerating_corrupt_files)
    document_lines = lines.selectExpr(
        "name",
        "if(fault IS NULL, line_no, 0) AS line_no",
        "ifnull(line_text, '') AS line_text",
    )
    return union_all(
        [
            document_lines,
            names.join(document_lines.select("name").distinct(), "name", "left_anti"),
        ]
    )


def stream_file_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` of every existing and newly arriving file in a directory.

    All pending files form one micro-batch. Spark would split smaller batches by modification time, which would make
    the request order depend on the batch boundaries.
    """
    _warn_hidden_entries(spark, folder)
    target, viewfs_options = _resolve_reader_path(spark, folder)
    reader = spark.readStream.format("binaryFile").schema(_FILE_LISTING)
    return (
        reader.options(
            recursiveFileLookup=True, **NO_FILE_AGE_LIMIT_OPTIONS, **viewfs_options
        )
        .load(target)
        .select("path")
    )

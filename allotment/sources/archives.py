"""Decompress zip archives and compressed files on the executors.

Spark cannot read zip archives, and a corrupt compressed file fails the job. Here Spark only loads the compressed
bytes, from any supported file system, and each task decompresses them into lines incrementally. Corruption is
reported as an error row, so a single pass finds every corrupt file.

Zip archives too large to load into memory are read in place: one task lists the members, which are then
distributed across tasks that each fetch only the byte ranges they need.
"""

from __future__ import annotations

import bz2
import codecs
import functools
import gzip
import itertools
import lzma
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substring_index

from allotment.functions.frames import union_all
from allotment.functions.tasks import Columns, map_partitions

# Largest compressed file that a task loads fully into memory. Decompressed data is always streamed.
MAX_PACKED_BYTES = 1 << 30

# File systems on which tasks can read byte ranges directly, as a mapping from Hadoop to Arrow URI scheme.
_SEEKABLE = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}

# Openers for single-stream compression formats, keyed by file extension.
STREAM_OPENERS = {
    "gz": gzip.open,
    "bz2": bz2.open,
    "deflate": functools.partial(pa.CompressedInputStream, compression="gzip"),
    "zst": functools.partial(pa.CompressedInputStream, compression="zstd"),
}

# OS metadata entries that archiving tools include alongside the data files.
_LITTER = {"__MACOSX", ".DS_Store", "Thumbs.db"}

# Exceptions that decompressors raise for corrupt data, encryption or unsupported compression methods.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

_CHUNK_BYTES = 1 << 20

_STAMP = "file_path STRING, file_size BIGINT, file_modification_time TIMESTAMP"
_MEMBER = f"{_STAMP}, member STRING, fault STRING"
_LINE = f"{_MEMBER}, line_text BINARY"

# (member name, batch of lines, error message if reading failed at this point)
LineChunk = tuple[str, list[bytes], str | None]


def _lines_of(stream: BinaryIO) -> Iterator[list[bytes]]:
    """Yield batches of lines, matching Spark's text reader: split on LF, CRLF or CR and strip a leading BOM."""
    prefix = stream.read(len(codecs.BOM_UTF8))
    chunk = prefix.removeprefix(codecs.BOM_UTF8) or stream.read1(_CHUNK_BYTES)
    partial_line = []
    after_cr = False
    while chunk:
        data = chunk.removeprefix(b"\n") if after_cr else chunk
        end = max(data.rfind(b"\n"), data.rfind(b"\r")) + 1
        if end:
            yield b"".join([*partial_line, data[:end]]).splitlines()
            partial_line = []
        partial_line.append(data[end:])
        after_cr = chunk.endswith(b"\r")
        chunk = stream.read1(_CHUNK_BYTES)
    if any(partial_line):
        yield [b"".join(partial_line)]


def _list_text_members(archive: zipfile.ZipFile) -> list[str]:
    names = [
        name
        for name in archive.namelist()
        if not name.endswith("/") and _LITTER.isdisjoint(name.split("/"))
    ]
    if len(set(filter(None, names))) < len(names):
        raise zipfile.BadZipFile("its members do not all have names of their own")
    return names


def _format_unpack_error(error: Exception) -> str:
    return f"cannot be unpacked: {error}"


def unpack(name: str, content: pa.Buffer | bytes) -> Iterator[LineChunk]:
    """Yield ``(member, lines, error)`` chunks. On failure, end with an error chunk of one empty placeholder line."""
    member, reader = "", pa.BufferReader(content)
    try:
        if opener := STREAM_OPENERS.get(name.rpartition(".")[2]):
            yield from ((member, lines, None) for lines in _lines_of(opener(reader)))
            return
        with zipfile.ZipFile(reader) as archive:
            for member in _list_text_members(archive):
                with archive.open(member) as stream:
                    yield from ((member, lines, None) for lines in _lines_of(stream))
    except _DAMAGE as error:
        yield member, [b""], _format_unpack_error(error)


def _rows(metadata: dict, chunks: Iterable[LineChunk]) -> Iterator[Columns]:
    for member, lines, error_message in chunks:
        constants = metadata | {
            "member": member,
            "fault": pa.scalar(error_message, pa.string()),
        }
        yield {
            name: pa.repeat(value, len(lines)) for name, value in constants.items()
        } | {"line_text": lines}


def _unpack_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for row_index, content in enumerate(batch["content"]):
            metadata = {
                name: batch[name][row_index]
                for name in batch.column_names
                if name != "content"
            }
            yield from _rows(
                metadata, unpack(metadata["file_path"].as_py(), content.as_buffer())
            )


def _open_input_file(file_path: str) -> pa.NativeFile:
    scheme, authority, path, *_ = urlsplit(file_path)
    # Hadoop leaves some characters unescaped that Arrow does not accept.
    fs, fs_path = FileSystem.from_uri(
        f"{_SEEKABLE[scheme]}://{authority}{quote(unquote(path))}"
    )
    return fs.open_input_file(fs_path)


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _list_members(files: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """List each archive's members, reading only its central directory. An invalid directory yields one error row."""
    for metadata in _iter_records(files):
        try:
            with _open_input_file(metadata["file_path"]) as file, zipfile.ZipFile(
                file
            ) as archive:
                members, error_message = _list_text_members(archive), None
        except _DAMAGE as error:
            members, error_message = [""], _format_unpack_error(error)
        constants = metadata | {"fault": error_message}
        yield {name: [value] * len(members) for name, value in constants.items()} | {
            "member": members
        }


def _read_members(file_path: str, members: Iterable[str]) -> Iterator[LineChunk]:
    """Yield each member's line chunks. Errors are caught per member, so the result is independent of partitioning."""
    with _open_input_file(file_path) as file, zipfile.ZipFile(file) as archive:
        for member in members:
            try:
                with archive.open(member) as stream:
                    yield from ((member, lines, None) for lines in _lines_of(stream))
            except _DAMAGE as error:
                yield member, [b""], _format_unpack_error(error)


def _unpack_members(members: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for file_path, rows in itertools.groupby(
        _iter_records(members), itemgetter("file_path")
    ):
        first = next(rows)
        names = map(itemgetter("member"), itertools.chain([first], rows))
        yield from _rows(
            first,
            (
                [("", [b""], first["fault"])]
                if first["fault"]
                else _read_members(file_path, names)
            ),
        )


def read_archive_lines(files: DataFrame) -> DataFrame:
    """Return file metadata plus ``member, line_text, fault`` per line. Each member stays ordered in one partition.

    A compressed file is treated as a single member with an empty name. Files over ``MAX_PACKED_BYTES`` must be zip
    archives; their ``content`` is never read. On a file system that only Spark can access, such an archive yields a
    single error row.
    """
    fits_in_memory = col("file_size") <= MAX_PACKED_BYTES
    large_files = files.filter(~fits_in_memory).drop("content")
    is_seekable = substring_index("file_path", ":", 1).isin(*_SEEKABLE)
    members = map_partitions(large_files.filter(is_seekable), _list_members, _MEMBER)
    # Rows are tiny but expensive to process, so set an explicit partition count to prevent AQE coalescing.
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_members = members.repartition(
        num_partitions, "file_path", "member"
    ).sortWithinPartitions("file_path", "member")
    small_file_lines = map_partitions(
        files.filter(fits_in_memory), _unpack_files, _LINE
    )
    lines = small_file_lines.union(
        map_partitions(partitioned_members, _unpack_members, _LINE)
    )
    error_values = {
        "member": "",
        "line_text": "",
        "fault": f"has over {MAX_PACKED_BYTES:,} bytes; split or unpack it",
    }
    rejected_files = large_files.filter(~is_seekable).withColumns(
        {name: lit(text) for name, text in error_values.items()}
    )
    return union_all(
        [lines.withColumn("line_text", col("line_text").cast("string")), rejected_files]
    )

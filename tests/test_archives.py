"""Tests for ingesting compressed, appended, binary and corrupt files. All data, including corruption, is synthetic."""

import bz2
import gzip
import io
import lzma
import os
import random
import tarfile
import zipfile
import zlib
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from allotment import (
    ChangedInput,
    StoredTable,
    UnreadableInput,
    allocate_files,
    load_request_archives,
    read_requests,
)
from allotment.plans import files
from allotment.plans.inspection import audit_request_files
from allotment.sources import archives, text_files
from allotment.sources.tables import DEMAND_SCHEMA, TRACED_REQUESTS_SCHEMA
from tests.compare import run_concurrently, stopped_at_commit, collect_sorted_tuples
from tests.inputs import frame, parse_shorthand

LONG_TEXT = "".join(f"p{n}\tw{n * n}\n" for n in range(5_000)).encode()


def make_zip(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_tar(text: bytes) -> bytes:
    entry = tarfile.TarInfo("week.tsv")
    entry.size = len(text)
    return entry.tobuf() + text.ljust(2_048, b"\0")


COMPRESSORS = {
    "zip": lambda text: make_zip({"week.tsv": text}),
    "gz": gzip.compress,
    "bz2": bz2.compress,
    "deflate": zlib.compress,
    "zst": lambda text: pa.compress(text, "zstd", asbytes=True),
}

CORRUPT_ARCHIVES = {
    "cut.zip": make_zip({"week.tsv": LONG_TEXT})[:-30],
    "wrong sum.zip": make_zip({"week.tsv": b"ann\tw1\n"}, zipfile.ZIP_STORED).replace(
        b"ann", b"bob"
    ),
    "nested.zip": make_zip({"inner.zip": make_zip({"week.tsv": LONG_TEXT})}),
    "text.zip": b"a\tw1\n",
    "renamed.txt": make_zip({"week.tsv": LONG_TEXT}),
    "week.xz": lzma.compress(LONG_TEXT),
    "week.tar.gz": gzip.compress(make_tar(b"a\tw1\nb\tw2\n")),
    "week.rar": b"Rar!\x1a\x07\x00\na\tw1\n",
    "wide.tsv": "a\tw1\nb\tw2\n".encode("utf-16-le"),
    "noise": b"a\tw1\n" + random.Random(1).randbytes(500),
}


class IngestFixture:
    """An input directory of request files and the table they are loaded into."""

    def __init__(self, spark, folder):
        self._spark = spark
        self.folder = folder / "in box"
        self._store = f"{folder}/store"
        self.folder.mkdir()

    def put(self, name: str, content: bytes, mode: str = "wb") -> None:
        with open(self.folder / name, mode) as file:
            file.write(content)

    def load(self, **options):
        return load_request_archives(
            self._spark, str(self.folder), self._store, **options
        )

    def store(self) -> StoredTable:
        return StoredTable(self._spark, self._store, TRACED_REQUESTS_SCHEMA)

    def rows(self) -> list[tuple]:
        """Return the stored rows with paths replaced by their basenames."""
        rows = collect_sorted_tuples(self.store().read())
        return [
            (
                *row[:3],
                row[3] and os.path.basename(row[3]),
                os.path.basename(row[4]),
                row[5],
            )
            for row in rows
        ]


@pytest.fixture
def inbox(spark, tmp_path) -> IngestFixture:
    return IngestFixture(spark, tmp_path)


@given(
    st.lists(
        st.sampled_from([b"a", b"\xc3\xa9", b"\t", b"\r", b"\n", b"\x0b\x1c"])
    ).map(b"".join),
    st.sampled_from([b"", b"\xef\xbb\xbf"]),
    st.sampled_from(list(COMPRESSORS)),
    st.integers(1, 9),
)
def test_decompressed_lines_are_independent_of_chunk_boundaries(
    text, bom, suffix, chunk_bytes
):
    with mock.patch.object(archives, "_CHUNK_BYTES", chunk_bytes):
        batches = list(
            archives.unpack(f"week.{suffix}", COMPRESSORS[suffix](bom + text))
        )
    assert [(line, error) for _, lines, error in batches for line in lines] == [
        (line, None) for line in text.splitlines()
    ]


@given(st.sampled_from(list(COMPRESSORS)), st.floats(0, 1, exclude_max=True))
def test_file_truncated_at_any_offset_reports_error(suffix, fraction):
    content = COMPRESSORS[suffix](LONG_TEXT[:2_000])
    *_, (_, _, error) = archives.unpack(
        f"week.{suffix}", content[: max(int(fraction * len(content)), 1)]
    )
    assert error


def test_empty_archive_yields_no_lines_or_errors():
    assert not list(archives.unpack("empty.zip", make_zip({})))


def test_compression_preserves_lines_and_order(spark, tmp_path):
    texts = {
        "a b.tsv": b"\xef\xbb\xbfa\tw1\r\rb\tw2",
        "a!.tsv": LONG_TEXT,
        "c.tsv": b"c\tw3\r\n",
        "d.tsv": b"d\tw4\n",
    }
    (plain_dir := tmp_path / "plain").mkdir()
    (compressed_dir := tmp_path / "packed").mkdir()
    for name, text in texts.items():
        (plain_dir / name).write_bytes(text)
    ignored_members = {"__MACOSX/._d.tsv": b"\0\5\xff", "empty/": b""}
    (compressed_dir / "z.ZIP").write_bytes(
        make_zip({name: texts[name] for name in ("d.tsv", "a b.tsv")} | ignored_members)
    )
    (compressed_dir / "a!.tsv.zip").write_bytes(make_zip({"a!.tsv": LONG_TEXT}))
    (compressed_dir / "c.tsv").write_bytes(texts["c.tsv"])

    expected = list(
        enumerate(
            (
                line.decode("utf-8-sig")
                for text in texts.values()
                for line in text.splitlines()
            ),
            1,
        )
    )
    assert (
        collect_sorted_tuples(text_files.read_lines(spark, str(compressed_dir)))
        == expected
    )
    assert collect_sorted_tuples(
        read_requests(spark, str(compressed_dir)).requests
    ) == collect_sorted_tuples(read_requests(spark, str(plain_dir)).requests)


def test_rejects_unreadable_input_before_overwriting_result(spark, tmp_path):
    (result_path := tmp_path / "result.txt").write_text("earlier")

    def allocate_corrupt_file(name):
        (tmp_path / name).write_bytes(CORRUPT_ARCHIVES[name])
        allocate_files(
            spark,
            str(tmp_path / name),
            str(result_path),
            f"{tmp_path}/tables",
            single_file=True,
        )

    for name, future in run_concurrently(
        allocate_corrupt_file, CORRUPT_ARCHIVES
    ).items():
        with pytest.raises(UnreadableInput, match=name):
            future.result()
    assert result_path.read_text() == "earlier" and not (tmp_path / "tables").exists()
    with pytest.raises(UnreadableInput, match="cut.zip"):
        audit_request_files(
            str(tmp_path / "cut.zip"), frame(spark, parse_shorthand("a1"))
        )


def test_large_archive_is_read_in_place_by_multiple_tasks(
    spark, inbox, monkeypatch, set_conf
):
    members = {f"week {n}.tsv": LONG_TEXT[: 900 * n] for n in range(12)}
    inbox.put("wéeks [1] 100%+.zip", make_zip(members | {"__MACOSX/._week": b"\xff"}))
    inbox.put("small.zip", make_zip({"week 5a.tsv": b"a\tw1"}))
    expected = collect_sorted_tuples(read_requests(spark, str(inbox.folder)).requests)

    monkeypatch.setattr(archives, "MAX_PACKED_BYTES", 1_000)
    set_conf(
        {"spark.sql.sources.binaryFile.maxLength": 1_000}
    )  # Make Spark fail if it loads the large archive itself
    inbox.load(progress=None)
    assert [row[:3] for row in inbox.rows()] == expected
    scanned_df = text_files.scan_files(spark, str(inbox.folder)).selectExpr(
        "member", "spark_partition_id()"
    )
    member_names, partition_ids = zip(*set(collect_sorted_tuples(scanned_df)))
    assert (
        len(member_names) == len(set(member_names)) == 12
        and len(set(partition_ids)) > 4
    )


def test_detects_corrupt_large_archives_in_one_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "MAX_PACKED_BYTES", 3)
    corrupt_names = ["cut.zip", "text.zip", "wrong sum.zip"]
    for name in corrupt_names:
        (tmp_path / name).write_bytes(CORRUPT_ARCHIVES[name])
    (tmp_path / "whole.zip").write_bytes(make_zip({"week.tsv": LONG_TEXT}))
    (tmp_path / "no texts.zip").write_bytes(make_zip({"folder/": b""}))
    assert find_corrupt_files(spark, tmp_path) == (corrupt_names, 1)


def test_rejects_large_archive_that_only_spark_can_open(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "MAX_PACKED_BYTES", 100)
    (tmp_path / "_week.zip").write_bytes(make_zip({"week.tsv": LONG_TEXT}))
    with pytest.raises(UnreadableInput, match="over 100 bytes"):
        read_requests(spark, str(tmp_path / "_week.zip"))


def test_incremental_load_adds_only_new_lines_from_files_and_members(inbox, set_conf):
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": 20_000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    inbox.put("a [1].tsv", b"a\tw1\n" + b"broken" * 5_000 + b"\na\tw1\r")
    inbox.put("two.zip", make_zip({"b.tsv": b"\nb\tw2\n", "d.tsv": b"d\tw4"}))
    assert inbox.load() == (4, 2)

    inbox.put("a [1].tsv", b"\n\na\tw5\na\tw1\n", "ab")
    inbox.put(
        "two.zip",
        make_zip({"d.tsv": b"d\tw4", "c.tsv": b"c\tw3", "b.tsv": b"\nb\tw2\nb\tw6\n"}),
    )
    with stopped_at_commit(2):
        inbox.load()
    assert inbox.load() == (4, 1)
    assert inbox.rows() == [
        (1, "a", "w1", None, "a [1].tsv", 1),
        (2, "a", "w1", None, "a [1].tsv", 3),
        (3, "b", "w2", "two.zip", "b.tsv", 2),
        (4, "d", "w4", "two.zip", "d.tsv", 1),
        (5, "a", "w5", None, "a [1].tsv", 5),
        (6, "a", "w1", None, "a [1].tsv", 6),
        (7, "b", "w6", "two.zip", "b.tsv", 3),
        (8, "c", "w3", "two.zip", "c.tsv", 1),
    ]


def test_file_with_changed_mtime_is_reread_only_once(inbox):
    inbox.put("a.tsv", b"a\tw1\n")
    inbox.load(progress=None)
    os.utime(inbox.folder / "a.tsv", (0, 1_000_000))
    assert inbox.load() == (0, 0)
    with mock.patch.object(
        files, "StagedLines", side_effect=AssertionError("read again")
    ):
        assert inbox.load() == (0, 0)


def test_rejected_load_leaves_store_unchanged(inbox, tmp_path):
    changes = {
        "swapped": b"b\tw2\na\tw1\nc\tw3",
        "extended": b"a\tw1\nb\tw22\n",
        "shortened": b"a\tw1\n",
    }
    for name in changes:
        inbox.put(name, b"a\tw1\nb\tw2")
    inbox.load(progress=None)
    paths_before = sorted((tmp_path / "store").rglob("*"))

    for name, text in changes.items():
        inbox.put(name, text)
    with pytest.raises(ChangedInput, match=r"in 3 file\(s\), such as .*extended"):
        inbox.load()
    inbox.put("cut.zip", CORRUPT_ARCHIVES["cut.zip"])
    with pytest.raises(UnreadableInput):
        inbox.load(reload_changed=True)
    assert sorted((tmp_path / "store").rglob("*")) == paths_before


def test_progress_is_reported_before_commit(inbox, monkeypatch, set_conf):
    set_conf(
        {"spark.sql.files.minPartitionNum": 8}
    )  # By default, task and report counts depend on the core count
    monkeypatch.setattr(files, "REPORT_EVERY", 1_000)
    inbox.put("week.tsv.zip", make_zip({"week.tsv": LONG_TEXT}))
    reports = []
    inbox.load(
        progress=lambda count: reports.append(
            (count, any(inbox.folder.parent.glob("store/_committed*")))
        )
    )
    assert reports == [(count, False) for count in range(1_000, 5_001, 1_000)]


def test_appended_file_is_not_double_counted_after_crash_before_allocation(
    spark, inbox, tmp_path
):
    def run_reallocation():
        return files.reallocate_with_files(
            str(inbox.folder), f"{tmp_path}/result", inbox.store(), f"{tmp_path}/demand"
        )

    # If b's line were counted twice, b's degree would equal a's, and a would keep w1.
    inbox.put("week.tsv", b"a\tw1\nb\tw1\n")
    with stopped_at_commit(3):
        run_reallocation()
    inbox.put("week.tsv", b"a\tw2\n", "ab")
    assert collect_sorted_tuples(run_reallocation()) == [
        ("w1", "b", False),
        ("w2", "a", False),
    ]
    assert collect_sorted_tuples(
        StoredTable(spark, f"{tmp_path}/demand", DEMAND_SCHEMA).read()
    ) == [("w1", 2), ("w2", 1)]
    assert inbox.rows() == [
        (2, "b", "w1", None, "week.tsv", 2),
        (3, "a", "w2", None, "week.tsv", 3),
    ]


def find_corrupt_files(spark, folder) -> tuple[list[str], int]:
    """Return the names of the corrupt documents and the number of attempts made to read the folder."""
    with mock.patch.object(
        text_files, "number_runs", wraps=text_files.number_runs
    ) as read_spy:
        lines_df = text_files.read_documents(spark, str(folder))
    return [
        name
        for (name,) in collect_sorted_tuples(lines_df.filter("line_no = 0"), "name")
    ], read_spy.call_count


def test_detects_twenty_truncated_compressed_files_in_one_read(spark, tmp_path):
    truncated = {
        f"cut{n}.{suffix}": compress(LONG_TEXT)[:-n]
        for suffix, compress in COMPRESSORS.items()
        for n in (1, 9, 99, 999)
    }
    for name, content in (
        truncated
        | {
            f"whole.{suffix}": compress(LONG_TEXT)
            for suffix, compress in COMPRESSORS.items()
        }
    ).items():
        (tmp_path / name).write_bytes(content)
    assert find_corrupt_files(spark, tmp_path) == (sorted(truncated), 1)


def test_twenty_files_that_fail_spark_reader_need_only_one_retry(spark, tmp_path):
    lines_df = spark.range(2_200).selectExpr(
        "string(id) AS value", "id % 22 + 10 AS part"
    )
    lines_df.repartition(1).write.mode("append").partitionBy("part").text(str(tmp_path))
    for name in ("cut", "whole"):
        lines_df.select("value").repartition(1).write.text(
            str(tmp_path / name), compression="snappy"
        )
    (tmp_path / "marked.txt").write_bytes(b"\xef\xbb\xbf1\r\na\tw1\r\n")
    (tmp_path / "whole.gz").write_bytes(gzip.compress(b""))
    (tmp_path / "cut.gz").write_bytes(gzip.compress(LONG_TEXT)[:-99])
    corrupt_dirs = ["cut", *(f"part={n}" for n in range(10, 30))]
    for name in corrupt_dirs:
        (part_file,) = (tmp_path / name).glob("part-*")
        part_file.write_bytes(part_file.read_bytes()[:-9] + b"edited\n")
    assert find_corrupt_files(spark, tmp_path) == (sorted([*corrupt_dirs, "cut.gz"]), 2)

"""Test reading request files and writing result files. All test data, including invalid bytes, is synthetic."""

import gzip
import zlib

import pytest
from pyspark.sql.functions import assert_true, col

from allotment import allocate_files, read_requests, write_result
from allotment.operators import audit
from allotment.plans.inspection import audit_request_files, audit_result_folder
from allotment.sources.lines import find_malformed_lines, parse_lines
from allotment.sources.tables import SALES_SCHEMA
from tests.compare import collect_sorted_tuples
from tests.inputs import EDGE_CASE_IDS, frame, parse_shorthand

# Each case pairs an input line with its parsed request or its rejection reason.
LINE_CASES = [
    ("a\tw1", ("a", "w1")),
    ("\tb\t\tw2\t", ("b", "w2")),
    (" c \t w3\x0b", ("c", "w3")),
    ("d", "too_few"),
    ("e\tw4\tx", "too_many"),
    ("", "empty"),
    ("\t\t", "empty"),
    (" \tw5", ("", "w5")),
    ('"f\tw6"', ('"f', 'w6"')),
    ("g\tw7\t ", "too_many"),
    ("h w8", "too_few"),
    ("person\titem", ("person", "item")),
    ("i\xa0\tw9", ("i\xa0", "w9")),
    (f"j{' ' * 50_000}k \tw10", (f"j{' ' * 50_000}k", "w10")),
]


def read_part_files(directory) -> bytes:
    return b"".join(part.read_bytes() for part in sorted(directory.glob("part-*")))


def make_truncated_gzip(payload: bytes) -> bytes:
    """Return a gzip stream that is truncated immediately after ``payload``."""
    compressor = zlib.compressobj(wbits=31)
    return compressor.compress(payload) + compressor.flush(zlib.Z_FULL_FLUSH)


def test_every_line_is_parsed_or_flagged_as_malformed(spark):
    lines_df = frame(
        spark,
        [(n, text) for n, (text, _) in enumerate(LINE_CASES)],
        "line_no INT, line_text STRING",
    )
    outcomes = [
        (n, (person, item))
        for n, person, item in collect_sorted_tuples(parse_lines(lines_df))
    ]
    outcomes += collect_sorted_tuples(
        find_malformed_lines(lines_df), "line_no", "reason"
    )
    assert [outcome for _, outcome in sorted(outcomes)] == [
        outcome for _, outcome in LINE_CASES
    ]


def test_requests_are_numbered_in_file_order_across_splits_and_line_endings(
    spark, tmp_path, set_conf
):
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": 2_000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    expected = []
    for name, count, line_ending in [
        ("a.tsv", 7, "\r"),
        ("b.tsv", 900, "\r\n"),
        ("c.tsv.gz", 50, "\n"),
        ("d", 400, "\n"),
    ]:
        pairs = [(f"{name}é{n}", f"w{n}") for n in range(count)]
        content = line_ending.join(
            f"broken{line_ending}{person}\t{item}" for person, item in pairs
        ).encode("utf-8-sig")
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
        expected += pairs
    parsed = read_requests(spark, str(tmp_path), after_seq=10)
    assert collect_sorted_tuples(parsed.requests) == [
        (seq, *pair) for seq, pair in enumerate(expected, 11)
    ]
    assert parsed.lines_read == 2 * len(expected)


def test_missing_input_raises_but_empty_input_succeeds(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_requests(spark, str(tmp_path / "missing.tsv"))
    parsed = read_requests(spark, str(tmp_path))
    assert (parsed.requests.count(), parsed.lines_read) == (0, 0)


@pytest.mark.parametrize(
    "name", ["week [9].tsv", "{a,b}*?.tsv", "_week.tsv", ".week [1] 5%.tsv.gz"]
)
def test_reads_explicit_path_with_glob_characters_or_hidden_prefix(
    spark, tmp_path, name
):
    (tmp_path / "week 9.tsv").write_text("other\tw0\n")
    (tmp_path / name).write_bytes(
        gzip.compress(b"a\tw1\n") if name.endswith(".gz") else b"a\tw1\n"
    )
    assert collect_sorted_tuples(
        read_requests(spark, str(tmp_path / name)).requests
    ) == [(1, "a", "w1")]


def test_hidden_files_in_directory_are_not_silently_skipped(spark, tmp_path, caplog):
    input_dir = tmp_path / "inbox"
    result_path = tmp_path / "result.txt"
    (input_dir / "deep").mkdir(parents=True)
    for name in ("_SUCCESS", "deep/_week.tsv"):
        (input_dir / name).write_text("a\tw1\n")
    result_path.write_text("earlier")
    with pytest.raises(FileNotFoundError, match="_week.tsv"):
        allocate_files(
            spark, str(input_dir), str(result_path), str(tmp_path), single_file=True
        )
    assert result_path.read_text() == "earlier"

    (input_dir / "b.tsv").write_text("b\tw2\n")
    assert collect_sorted_tuples(read_requests(spark, str(input_dir)).requests) == [
        (1, "b", "w2")
    ]
    assert "_week.tsv" in caplog.text and "_SUCCESS" not in caplog.text


def test_failed_export_preserves_previous_result(spark, tmp_path):
    result_path = tmp_path / "result"
    write_result(frame(spark, parse_shorthand("a1")), str(result_path))
    failing_df = spark.range(3).selectExpr("'b' AS person_id", "string(id) AS item_id")
    with pytest.raises(Exception, match="stopped by the test"):
        write_result(
            failing_df.filter(
                assert_true(col("item_id") != "2", "stopped by the test").isNull()
            ),
            str(result_path),
        )
    assert read_part_files(result_path) == b"1\na\tw1\n" and list(
        tmp_path.iterdir()
    ) == [result_path]


def test_part_files_concatenate_to_sorted_result(spark, tmp_path, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": False})
    pairs = sorted(
        (person, item)
        for person in [*EDGE_CASE_IDS, "p10", "p2", "p2\x01"]
        for item in ("w2", "w10", "")
    )
    write_result(
        frame(spark, [pair[::-1] for pair in pairs[::-1]], SALES_SCHEMA), str(tmp_path)
    )
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert read_part_files(tmp_path).decode() == "".join(
        [f"{len(pairs)}\n", *(f"{p}\t{i}\n" for p, i in pairs)]
    )

    write_result(frame(spark, [], SALES_SCHEMA), str(tmp_path))
    assert read_part_files(tmp_path) == b"0\n"


def test_single_file_export_overwrites_previous_result(spark, tmp_path):
    result_path = tmp_path / "result.txt"
    for sales, expected_text in [("b1 a2", "2\na\tw2\nb\tw1\n"), ("c3", "1\nc\tw3\n")]:
        write_result(
            frame(spark, parse_shorthand(sales)), str(result_path), single_file=True
        )
        assert result_path.read_text() == expected_text
        assert [
            row.value for row in spark.read.text(str(result_path)).collect()
        ] == expected_text.splitlines()
    assert [
        path.name for path in tmp_path.iterdir() if not path.name.startswith(".")
    ] == ["result.txt"]


@pytest.mark.parametrize("single_file", [False, True])
@pytest.mark.parametrize("name", ["notes.txt", "part-00000.snappy.parquet"])
def test_refuses_to_overwrite_directory_with_unrelated_files(
    spark, tmp_path, single_file, name
):
    (tmp_path / name).write_text("keep me")
    with pytest.raises(FileExistsError):
        write_result(frame(spark, parse_shorthand("a1")), str(tmp_path), single_file)
    assert (tmp_path / name).read_text() == "keep me"


def test_each_result_is_audited_independently(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(audit, "LINES_PER_BLOCK", 2)
    results_dir = tmp_path / "handed in"
    requests_df = frame(spark, parse_shorthand("a1 a2 a3 a4 b4 b5 b6 b7 c5 d6"))
    write_result(frame(spark, parse_shorthand("a1 b4 c5")), str(results_dir / "parts"))
    files = {
        "_hidden": b"1\na\tw1\n",
        "a+b é.txt": b"1\r\na\tw1",
        "binary": b"\xff\xfe\n\xc3\tw1\n",
        "broken.gz": b"not compressed",
        "cut off.gz": make_truncated_gzip(b"1\na\tw1\n"),
        "empty": b"",
        "greedy": b"4\na\tw1\na\tw2\na\tw3\na\tw4\n",
        "miscounted": b"2\na\tw1\n",
        "twice": b"2\na\tw4\nb\tw4\n",
        "unsorted": b"4\nd\tw6\nc\tw5\n\n\n\nb\tw4\na\tw1\n",
    }
    for name, content in files.items():
        (results_dir / name).write_bytes(content)
    assert collect_sorted_tuples(
        audit_result_folder(str(results_dir), requests_df)
    ) == [
        ("_hidden", 1, 1, 0, 0, 0, 0, 0, True),
        ("a+b é.txt", 1, 1, 0, 0, 0, 0, 0, True),
        ("binary", None, 1, 1, 0, 0, 1, 0, False),
        ("broken.gz", None, 0, 1, 0, 0, 0, 0, False),
        ("cut off.gz", 1, 1, 1, 0, 0, 0, 0, False),
        ("empty", None, 0, 0, 0, 0, 0, 0, False),
        ("greedy", 4, 4, 0, 0, 1, 0, 0, False),
        ("miscounted", 2, 1, 0, 0, 0, 0, 0, False),
        ("parts", 3, 3, 0, 0, 0, 0, 0, True),
        ("twice", 2, 2, 0, 1, 0, 0, 0, False),
        ("unsorted", 4, 4, 3, 0, 0, 0, 3, False),
    ]


def test_audits_request_files_before_load(spark, tmp_path, caplog):
    caplog.set_level("INFO", "allotment")
    existing_df = frame(spark, parse_shorthand("a1 c3 c3"))
    files = {
        ".first": "a\tw1\ra\tw1\rb\tw2\rbroken",
        "_second [2]": "a\tw1\r\n c \tw3\r\nd\tw4\r\nd\tw4\r\n",
        "empty": "",
        "third": "d\tw4\nd\tw4\nb\tw2\n",
        "tie": "d\tw4\nb\tw2\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    assert collect_sorted_tuples(audit_request_files(str(tmp_path), existing_df)) == [
        (".first", 4, 1, 0, 1, 1, 1, None),
        ("_second [2]", 4, 0, 1, 1, 1, 1, ".first"),
        ("empty", 0, 0, 0, 0, 0, 0, None),
        ("third", 3, 0, 3, 0, 0, 0, "_second [2]"),
        ("tie", 2, 0, 2, 0, 0, 0, ".first"),
    ]
    assert (
        "13 lines_read, 1 malformed" in caplog.text
        and "6 resent, 2 repeated" in caplog.text
    )
    explicit_path = str(tmp_path / "_second [2]")
    assert collect_sorted_tuples(audit_request_files(explicit_path, existing_df)) == [
        (explicit_path, 4, 0, 0, 1, 2, 1, None)
    ]

    with pytest.raises(FileNotFoundError):
        audit_request_files([explicit_path, str(tmp_path / "missing")], existing_df)
    (tmp_path / "cut.gz").write_bytes(make_truncated_gzip(b"e\tw5\n"))
    with pytest.raises(Exception, match="cut.gz"):
        audit_request_files(str(tmp_path), existing_df)

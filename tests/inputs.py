"""Test data builders. All ids, lines and corrupted texts defined here are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from allotment.sources.tables import SCHEMAS

# U+FF5E sorts before the emoji by UTF-8 bytes, but after it by UTF-16 code units.
EDGE_CASE_IDS = [
    "",
    "NULL",
    " ",
    "Ann",
    "ann",
    '"ann"',
    "a\N{NO-BREAK SPACE}nn",
    "é",
    "É",
    "～",
    "🍇",
    "007",
    "x" * 1500,
]
NOON = datetime(2025, 3, 9, 12, tzinfo=timezone.utc)


class Request(NamedTuple):
    seq: int
    person_id: str
    item_id: str
    load_no: int = 1
    requested_at: datetime | None = None


def parse_shorthand(text: str, first_seq: int = 1) -> list[Request]:
    """Parse requests from tokens such as ``a1``, which means that person ``a`` requests item ``w1``."""
    return [
        Request(seq, token[0], f"w{token[1:]}")
        for seq, token in enumerate(text.split(), first_seq)
    ]


def to_arrow_table(rows, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(spark: SparkSession, rows, schema: str = SCHEMAS["requests"]) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(rows, to_arrow_schema(StructType.fromDDL(schema)))
    )


def generate_small_markets(seed: int, count: int, first_seq: int = 1) -> list[Request]:
    """Generate shuffled requests for many small markets with disjoint ids, so that one Spark run tests them all."""
    rng = random.Random(seed)
    pairs = []
    for market in range(count):
        num_persons, num_items = rng.randint(1, 6), rng.randint(1, 20)
        num_requests = rng.randint(1, 2 * num_items + num_persons)
        pairs += [
            (
                f"m{market}p{rng.randrange(num_persons)}",
                f"m{market}w{rng.randrange(num_items)}",
            )
            for _ in range(num_requests)
        ]
    rng.shuffle(pairs)
    return [
        Request(seq, *pair, rng.randint(1, 3))
        for seq, pair in enumerate(pairs, first_seq)
    ]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Build extra rows for the sample tables: unusual ids, hot keys, nulls, duplicates, ties and malformed lines."""
    rng = random.Random(7)
    pairs = [(rng.choice(EDGE_CASE_IDS), rng.choice(EDGE_CASE_IDS)) for _ in range(90)]
    pairs += [("kiosk", f"k{n % 700}") for n in range(1200)]
    pairs += [("echo", "k1")] * 1100 + [(f"fan{n}", f"k{n % 5}") for n in range(40)]
    pairs += [(f"twin{n}", f"t{m}") for n in range(6) for m in range(15 - 3 * (n % 3))]
    offsets = [None, 0, 1800, 3601, 5401, 43199, 43200, -2_000_000_000]
    timestamps = [
        None if offset is None else NOON + timedelta(seconds=offset)
        for offset in offsets
    ]
    rng.shuffle(pairs)
    requests = [
        Request(7 * n - 5000, *pair, rng.randint(1, 8), rng.choice(timestamps))
        for n, pair in enumerate(pairs)
    ]
    lines = [
        "",
        "\t\t",
        "one",
        "a\tb\tc",
        "g\tw7\t ",
        " \t ",
        "\tb\t\tw2\t",
        "\x00c \t w3\x0b",
        '"f\tw6"',
        "h w8",
    ]
    lines += [
        f"{rng.choice(EDGE_CASE_IDS)}\t{rng.choice(EDGE_CASE_IDS)}" for _ in range(60)
    ] + ["i  \tw9 \x85"]
    result_files = {
        901: ["2", "ann\t007", "Ann\t007"],
        902: ["0000000000000000001", "kiosk\tk1"],
        903: ["１", "kiosk\tk1"],
        904: ["001", " kiosk\t\tk1 "],
        905: ["", "1"],
    }
    return {
        "requests": requests
        + generate_small_markets(seed=1, count=40, first_seq=10**15),
        "request_lines": [
            (10**12, line_no, text) for line_no, text in enumerate(lines, 1)
        ],
        "withdrawals": [
            (None, None),
            (None, NOON),
            (3, NOON),
            *[(row.seq, None) for row in requests[:300]] * 2,
        ],
        "holdings": [
            (-n, rng.choice(EDGE_CASE_IDS), rng.choice([*EDGE_CASE_IDS, "k1", "k2"]))
            for n in range(1, 30)
        ],
        "item_weights": [
            (-n, rng.choice(EDGE_CASE_IDS[:9]), rng.randint(0, 3)) for n in range(1, 25)
        ],
        "draft_allocation": [
            (None, None),
            (None, None),
            ("kiosk", None),
            (None, "k1"),
            *pairs[:200],
        ],
        "result_lines": [
            (file_no, n, text)
            for file_no, texts in result_files.items()
            for n, text in enumerate(texts, 1)
        ],
        "orders": [(-1, None), (-2, 5), (2**62, -3)],
        "lineitem": [
            (-1, 1, 1),
            (-2, None, 1),
            (-2, 1, None),
            (-9, 1, 1),
            (-2, 99, 2**40),
            *[(2**62, -1, 4)] * 2,
        ],
    }


def write_tables(
    folder: Path,
    sample_folder: str,
    extra_rows: dict[str, list],
    keep_sample: bool = True,
) -> str:
    for name, ddl in SCHEMAS.items():
        column_names = [column.split()[0] for column in ddl.split(",")]
        sample_table = pq.read_table(
            f"{sample_folder}/{name}.parquet", columns=column_names
        )
        extra_table = to_arrow_table(extra_rows.get(name, []), sample_table.schema)
        pq.write_table(
            (
                pa.concat_tables([sample_table, extra_table])
                if keep_sample
                else extra_table
            ),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    ]


def read_requests(folder: str) -> list[Request]:
    return sorted(Request(*row) for row in read_rows(folder, "requests"))

"""Test allocation with multi-unit stock and per-person caps against a reference max-flow solver."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from allotment import InvalidAllocation
from allotment.operators import stock
from allotment.sources.scratch import stored
from allotment.sources.tables import SALES_SCHEMA, SCHEMAS, stream_table
from allotment.streaming.stock import MaxStockAllocator
from tests import brute_force
from tests.compare import stopped_at_commit, collect_sorted_tuples
from tests.inputs import Request, frame, parse_shorthand


def tables(spark, requests, lots, caps):
    numbered_rows = (
        [(row_id, *row) for row_id, row in enumerate(rows)] for rows in (lots, caps)
    )
    return frame(spark, requests), *map(
        frame,
        [spark] * 2,
        numbered_rows,
        (SCHEMAS["item_stock"], SCHEMAS["person_caps"]),
    )


def generate_contended_markets(num_markets: int):
    """Generate markets with few guaranteed sales, since nearly every person requests more than their cap."""
    rng, pairs = random.Random(3), set()
    for market in range(num_markets):
        size = rng.randint(3, 12)
        pairs |= {
            (f"m{market}p{rng.randrange(size)}", f"m{market}w{rng.randrange(size)}")
            for _ in range(5 * size)
        }
    degrees_by_side = map(Counter, zip(*sorted(pairs)))
    caps, units = (
        {node: rng.randint(1, max(n - 1, 1)) for node, n in degrees.items()}
        for degrees in degrees_by_side
    )
    return sorted(pairs), units, caps


def test_limits_use_summed_lots_and_latest_cap(spark):
    lots = [
        ("w1", 3),
        ("w1", -1),
        ("w1", None),
        ("w2", None),
        ("w3", 1),
        ("w3", -4),
        ("w9", 5),
    ]
    caps = [("a", 9), ("a", 2), ("a", None), ("b", -1)]
    pairs_df = stock.build_pairs_with_limits(
        *tables(spark, parse_shorthand("a1 a1 b2 c3 c4"), lots, caps)
    )
    assert collect_sorted_tuples(pairs_df) == [
        ("a", "w1", 1, 2, 2),
        ("b", "w2", 3, 1, 0),
        ("c", "w3", 4, 0, 3),
        ("c", "w4", 5, 1, 3),
    ]


def test_allocation_passes_use_numeric_surrogate_keys(spark, monkeypatch):
    def spy_sell_in_passes(pairs, *args, original=stock.sell_in_passes):
        seen_dtypes.update(dtype for _, dtype in pairs.rows.dtypes)
        return original(pairs, *args)

    seen_dtypes = set()
    monkeypatch.setattr(stock, "sell_in_passes", spy_sell_in_passes)
    pairs_df = stock.build_pairs_with_limits(
        *tables(spark, parse_shorthand("a1 b1 c1 c2"), [("w1", 2)], [("c", 1)])
    )
    sales_df = stock.maximize_units(stored(pairs_df)).sales
    assert collect_sorted_tuples(sales_df, "person_id", "item_id") == [
        ("a", "w1"),
        ("b", "w1"),
        ("c", "w2"),
    ]
    assert seen_dtypes == {"bigint"}


def test_maximizes_units_without_guaranteed_sales(spark):
    pairs_df = stock.build_pairs_with_limits(
        *tables(spark, parse_shorthand("a1 a2 b1 b2"), [], []), cap=1
    )
    assert stock.maximize_units(stored(pairs_df)).sold == 2


@pytest.mark.parametrize("second", [("b", "w1", 1, 1), ("a", "w2", 1, 1)])
def test_rejects_sales_exceeding_stock_or_cap(spark, second):
    sales_df = frame(
        spark,
        [("a", "w1", 1, 1), second],
        "person_id STRING, item_id STRING, units INT, cap INT",
    )
    with pytest.raises(InvalidAllocation):
        stock.require_within_limits(sales_df)


def test_max_allocation_tracks_lots_and_write_offs_across_restarts(
    spark, tmp_path, caplog
):
    caplog.set_level("INFO", "allotment")
    pairs, units, caps = generate_contended_markets(4)
    requests_df, _, caps_df = tables(
        spark, [Request(seq, *pair) for seq, pair in enumerate(pairs)], [], caps.items()
    )
    (input_dir := tmp_path / "item_stock.parquet").mkdir()
    balances = Counter()

    def write_lots(lots):
        columns = {"item_id": list(lots), "units": pa.array(lots.values(), pa.int32())}
        pq.write_table(
            pa.table(columns), input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        )
        balances.update(
            {item: count for item, count in lots.items() if count is not None}
        )

    def run_and_verify(**options):
        job = MaxStockAllocator(
            spark, f"{tmp_path}/job", requests_df, caps_df, **options
        )
        rows = collect_sorted_tuples(
            job.catch_up(stream_table(spark, str(tmp_path), "item_stock"))
        )
        limits = {item: max(balances.get(item, 1), 0) for item in units}
        max_flow = brute_force.compute_max_flow(pairs, limits, caps)
        sold_pairs = [row[:2] for row in rows if row[2]]
        assert [(*row[:2], *row[3:]) for row in rows] == [
            (p, item, limits[item], caps[p], max_flow) for p, item in pairs
        ]
        assert (
            len(sold_pairs) == max_flow
            and collect_sorted_tuples(job.allocation.read(), "person_id", "item_id")
            == sold_pairs
        )
        assert all(
            Counter(ids) <= Counter(limit)
            for ids, limit in zip(zip(*sold_pairs), (caps, limits))
        )
        return set(sold_pairs)

    written_off_item, null_stock_item, *other_items = sorted(
        units, key=units.get, reverse=True
    )
    write_lots(
        {item: units[item] for item in (written_off_item, *other_items)}
        | {null_stock_item: None}
    )
    initial_sales = run_and_verify()

    write_lots({written_off_item: -units[written_off_item] - 2, null_stock_item: 2})
    with pytest.raises(StreamingQueryException, match="not proven"):
        run_and_verify(max_steps=0)
    updated_sales = run_and_verify()
    affected_prefixes = tuple(
        f"{item[:2]}w" for item in (written_off_item, null_stock_item)
    )
    assert initial_sales != updated_sales and all(
        item.startswith(affected_prefixes) for _, item in initial_sales ^ updated_sales
    )

    write_lots({written_off_item: 1, "never requested": 5})
    with stopped_at_commit(2):
        run_and_verify()
    assert run_and_verify(max_steps=0) == updated_sales
    assert (
        "search step 1" in caplog.text
        and f"batch-1 is allocated: {len(updated_sales)} units sold" in caplog.text
    )

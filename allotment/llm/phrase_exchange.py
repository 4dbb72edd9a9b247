"""Shuffle the phrases of all text blocks by key, count them, and return their log-odds to the blocks.

There are about as many shards as blocks, so one request from each block to each shard would make the row count
quadratic in the corpus size. Instead, fan-in and fan-out are limited to ``MAX_FAN`` requests. If that is not enough to
reach all shards, intermediate relays merge their requests and forward them, as in a tree aggregation. A phrase that
occurs in every block therefore reaches its shard at most ``MAX_FAN`` times.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from allotment.functions.tasks import Columns
from allotment.llm.batches import Groups, map_groups
from allotment.llm.steps import rows_of_wave, step, materialize_in_waves
from allotment.llm.word_contexts import Partitioner, MergedPhraseCounts
from allotment.sources.scratch import Snapshot, discard

MAX_FAN = 512

# Shuffle requests and responses in up to this many waves, so that only one wave at a time is duplicated on disk.
WAVES = 10

# Minimum number of shards per wave, chosen to keep a small cluster fully utilized.
WAVE_SHARDS = 24

# Maximum shards or blocks per task in a wave. Batching amortizes the fixed cost of opening files and unpacking tables.
_PER_TASK = 6

# Message schema. A response keeps the ``asker`` (sender) and ``asked`` (recipient) of its request.
MESSAGE = "asker INT, asked INT, content BINARY"


@dataclass(frozen=True)
class ShuffleRoute:
    """Routing over blocks, relays and shards numbered in base ``fan``. Each hop copies one digit of the phrase key."""

    fan: int
    hops: int

    @classmethod
    def for_blocks(cls, blocks: int) -> ShuffleRoute:
        hops = next(hops for hops in itertools.count(1) if MAX_FAN**hops >= blocks)
        return cls(next(fan for fan in itertools.count(1) if fan**hops >= blocks), hops)

    @property
    def shards(self) -> int:
        return self.fan**self.hops

    @property
    def waves(self) -> int:
        return max(min(self.fan, self.shards // WAVE_SHARDS, WAVES), 1)

    def deal(self, hop: int) -> Partitioner:
        def extract_digits(keys: np.ndarray) -> np.ndarray:
            shifted = keys // np.uint64(self.fan**hop) if hop else keys
            # In NumPy, division by a constant is several times faster than modulo.
            return shifted.astype(np.uint16) - (shifted // np.uint64(self.fan)).astype(
                np.uint16
            ) * np.uint16(self.fan)

        return extract_digits

    def spread(self, wave_df: DataFrame, key_col: str) -> DataFrame:
        """Repartition one wave so that the number of ``key_col`` values per task differs by at most one."""
        n_cores = wave_df.sparkSession.sparkContext.defaultParallelism
        n_keys = math.ceil(self.shards / self.waves)
        n_tasks = min(n_keys, n_cores * math.ceil(n_keys / (n_cores * _PER_TASK)))
        return wave_df.repartitionById(
            n_tasks, (col(key_col) / self.waves).cast("int") % n_tasks
        )

    def send(
        self, asker: int, hop: int, requests: Iterable[tuple[int, bytes]]
    ) -> Columns:
        """Build the message rows for requests already partitioned for this hop."""
        (digits, payloads), stride = zip(*requests), self.fan**hop
        recipients = [
            asker + (digit - asker // stride % self.fan) * stride for digit in digits
        ]
        return {
            "asker": [asker] * len(recipients),
            "asked": recipients,
            "content": payloads,
        }


def _get_payloads(rows: Iterable[dict]) -> list[bytes]:
    return [row["content"] for row in rows]


def _build_responses(
    asked: int, requests: list[dict], payloads: list[bytes]
) -> Columns:
    return {
        "asker": [row["asker"] for row in requests],
        "asked": [asked] * len(payloads),
        "content": payloads,
    }


def _resolve_requests(
    requests_df: DataFrame, route: ShuffleRoute, hop: int, to_discard: list[Snapshot]
) -> DataFrame:
    """Return responses to materialized requests after ``hop`` hops. Snapshots they need are added to ``to_discard``."""

    def respond(shards: Groups) -> Iterable[Columns]:
        for shard, rows in shards:
            requests = list(rows)
            yield _build_responses(
                shard, requests, MergedPhraseCounts(_get_payloads(requests)).answers()
            )

    def forward_requests(relays: Groups) -> Iterable[Columns]:
        for relay, rows in relays:
            yield route.send(
                relay,
                hop,
                MergedPhraseCounts(_get_payloads(rows)).pass_on(route.deal(hop)),
            )

    def relay_responses(relays: Groups) -> Iterable[Columns]:
        for relay, rows in relays:
            requests, responses = (
                list(group)
                for _, group in itertools.groupby(rows, lambda row: row["is_answer"])
            )
            yield _build_responses(
                relay,
                requests,
                MergedPhraseCounts(_get_payloads(requests)).pass_back(
                    route.deal(hop), _get_payloads(responses)
                ),
            )

    if hop == route.hops:
        return map_groups(
            requests_df, "asked", ["asker"], respond, MESSAGE, route.spread
        )
    intermediates = [
        step(
            map_groups(
                requests_df, "asked", ["asker"], forward_requests, MESSAGE, route.spread
            )
        )
    ]
    next_hop_responses = step(
        _resolve_requests(intermediates[0].rows, route, hop + 1, intermediates)
    )
    discard(*intermediates)
    to_discard.append(next_hop_responses)
    responses_df = next_hop_responses.rows.selectExpr(
        "asked AS asker", "asker AS asked", "content", "true AS is_answer"
    )
    messages_df = requests_df.withColumn("is_answer", lit(False)).unionByName(
        responses_df
    )
    return map_groups(
        messages_df,
        "asked",
        ["is_answer", "asker"],
        relay_responses,
        MESSAGE,
        route.spread,
    )


def exchange_phrases(requests_df: DataFrame, route: ShuffleRoute) -> list[Snapshot]:
    """Return snapshots of the responses to the blocks' requests. A block's wave is its ID modulo ``route.waves``."""
    # The first digit is fixed after the first hop, so all phrases with the same key are in the same wave.
    pending = materialize_in_waves(requests_df, col("asked") % route.fan % route.waves)
    responses = []
    for wave in range(route.waves):
        to_discard: list[Snapshot] = []
        responses_df = _resolve_requests(
            rows_of_wave(pending, wave), route, 1, to_discard
        )
        responses.append(materialize_in_waves(responses_df, col("asker") % route.waves))
        discard(*to_discard)
        pending.discard_part("wave", wave)
    discard(pending)
    return responses

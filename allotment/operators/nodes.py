"""Integer encoding of person and item ids for iterative algorithms on the request graph."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from allotment.functions.skew import skew_join
from allotment.rules import PAIR_COLUMNS
from allotment.sources.scratch import Snapshot, snapshot, stored

SIDES = ("person", "item")


def relabel(
    df: DataFrame, mappings: Mapping[str, DataFrame], partial: bool = False
) -> DataFrame:
    """Map each column through an (old, new) lookup table. Unmatched values become null, or are kept if ``partial``."""
    result = df
    for column, mapping in mappings.items():
        joined = skew_join(
            result, mapping.toDF(column, "_new"), column, "left", source=df
        )
        new_value = coalesce("_new", column) if partial else col("_new")
        result = joined.select(
            *(new_value.alias(name) if name == column else name for name in df.columns)
        )
    return result


class NodeIndex:
    """Map every person and item to an integer node id: the ``seq`` of its first request.

    Node ids are deterministic and unique within each side. A person and an item share a node id only if an
    edge connects them. ``members`` holds the mapping as ``side, member_id, node``.
    """

    def __init__(self, requests: DataFrame):
        self._requests = requests
        renamed = requests.select("seq", *PAIR_COLUMNS).toDF("seq", *SIDES)
        unpivoted = renamed.unpivot("seq", list(SIDES), "side", "member_id")
        self.members = stored(
            unpivoted.groupBy("side", "member_id").agg(F.min("seq").alias("node"))
        )

    def links(self) -> Snapshot:
        """Return the distinct requested pairs, encoded as node ids."""
        return snapshot(self.encode(self._requests.select(*PAIR_COLUMNS)).distinct())

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace ``person_id`` and ``item_id`` with their node ids; unknown ids become null."""
        return self._translate(df, "member_id", "node")

    def decode(self, df: DataFrame) -> DataFrame:
        """Map node ids back to the original ``person_id`` and ``item_id``."""
        return self._translate(df, "node", "member_id")

    def _translate(self, df: DataFrame, from_col: str, to_col: str) -> DataFrame:
        lookups = (
            self.members.filter(col("side") == side).select(from_col, to_col)
            for side in SIDES
        )
        return relabel(df, dict(zip(PAIR_COLUMNS, lookups)))

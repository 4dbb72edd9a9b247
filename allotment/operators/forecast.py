"""Predictions for the latest load, fitted on earlier loads and returned alongside the actual values."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expm1,
    greatest,
    lit,
    log1p,
    zeroifnull,
)

from allotment.functions.frames import union_all
from allotment.functions.skew import top_k
from allotment.operators.allocation import allocate
from allotment.operators.counts import list_load_numbers
from allotment.rules import ANCHORED, CAP, LIST_LIMIT
from allotment.sources.scratch import stored

# Later positions are too rare, or too rarely granted, to model separately; each feature has one overflow bucket.
_MAX_ITEM_POSITION = 8
_MAX_LIST_POSITION = LIST_LIMIT

# Prior weight, in requests, used to smooth a bucket's grant rate towards that of its parent group.
_PRIOR_REQUESTS = 20


def forecast_item_demand(requests: DataFrame) -> DataFrame:
    """Return ``item_id, last_demand, actual_demand, forecast`` for items requested before the latest load.

    The forecast is an item's mean demand per load, with a log-scale correction for sampling noise in small counts.
    The correction is fitted by predicting the last training load from earlier ones, and decays as demand grows.
    """
    *training_loads, latest_load = list_load_numbers(requests) or [0]
    load_no = col("load_no")
    counts = requests.groupBy("item_id").agg(
        count_if(load_no < latest_load).alias("known"),
        count_if(load_no.isin(training_loads[-1:])).alias("last_demand"),
        count_if(load_no == latest_load).alias("actual_demand"),
    )
    items = stored(counts.filter(col("known") > 0))
    rate = col("known") / len(training_loads)
    log_forecast = log1p(rate)
    if len(training_loads) > 1:
        previous_rate = (col("known") - col("last_demand")) / (len(training_loads) - 1)
        residual = log1p("last_demand") - log1p(previous_rate)
        weights = _fit_least_squares(
            items.filter(previous_rate > 0), _correction_terms(previous_rate), residual
        )
        log_forecast += sum(
            term * weight for term, weight in zip(_correction_terms(rate), weights)
        )
    return items.withColumn("forecast", expm1(greatest(log_forecast, lit(0.0)))).drop(
        "known"
    )


def _correction_terms(rate: Column) -> list[Column]:
    return [1 / (1 + rate) ** 2, rate / (1 + rate) ** 2]


def _fit_least_squares(
    df: DataFrame, features: Sequence[Column], target: Column
) -> list[float]:
    """Return least-squares weights. Spark aggregates the normal equations; a ridge penalty keeps them stable."""
    sums = df.agg(
        *(zeroifnull(F.sum(a * b)) for a in features for b in (*features, target))
    ).first()
    equations = np.reshape(sums, (len(features), -1))
    return np.linalg.solve(
        equations[:, :-1] + 0.01 * np.eye(len(features)), equations[:, -1]
    ).tolist()


def predict_request_success(
    requests: DataFrame, cap: int = CAP, policy: str = ANCHORED
) -> DataFrame:
    """Return ``seq, granted, probability`` for the latest load's requests, allocating each load independently.

    The probability uses only features known on arrival: the request's position among the item's requests and
    among the person's requests, within the load. It is the smoothed historical grant rate for those positions.
    """
    latest_load = max(list_load_numbers(requests), default=0)

    def compute_positions(key_col: str, k: int, output_col: str) -> DataFrame:
        return top_k(requests, ["load_no", key_col], ["seq"], k).select(
            "seq", col("place").alias(output_col)
        )

    attributes = union_all(
        [
            requests.select("seq", (col("load_no") == latest_load).alias("is_latest")),
            compute_positions("item_id", _MAX_ITEM_POSITION, "item_place"),
            compute_positions("person_id", _MAX_LIST_POSITION, "list_place"),
            allocate(requests, cap, policy, by=["load_no"]).select(
                "seq", lit(True).alias("granted")
            ),
        ]
    )
    merged = attributes.groupBy("seq").agg(
        *(F.max(name).alias(name) for name in attributes.columns if name != "seq")
    )
    samples = stored(
        merged.fillna(
            {
                "item_place": _MAX_ITEM_POSITION + 1,
                "list_place": _MAX_LIST_POSITION + 1,
                "granted": False,
            }
        )
    )

    # There is one row per bucket, about a hundred in total, so the windows and the broadcast are cheap.
    bucket_counts = samples.groupBy("item_place", "list_place").agg(
        count_if(~col("is_latest")).alias("asked"),
        count_if(~col("is_latest") & col("granted")).alias("got"),
    )
    probability = lit(0.5)
    for partition_cols in ([], ["item_place"], ["item_place", "list_place"]):
        num_granted, num_requested = (
            F.sum(name).over(Window.partitionBy(*partition_cols))
            for name in ("got", "asked")
        )
        probability = (num_granted + probability * _PRIOR_REQUESTS) / (
            num_requested + _PRIOR_REQUESTS
        )
    grant_rates = broadcast(bucket_counts.withColumn("probability", probability))
    return (
        samples.filter("is_latest")
        .join(grant_rates, ["item_place", "list_place"])
        .select("seq", "granted", "probability")
    )

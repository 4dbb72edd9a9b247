"""Test streaming jobs with out-of-order rows, multiple micro-batches and mid-batch failures."""

import os
import random
import time
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from allotment.sources.tables import read_table, stream_table
from tests.compare import collect_sorted_tuples

NUM_BATCHES = 3


def backdate(path, days):
    os.utime(path, (time.time() - days * 86_400,) * 2)


class StreamingSource:
    """A file source that delivers table rows out of order, in progressively smaller batches with older mtimes."""

    def __init__(self, spark, source, folder, *tables):
        self._spark = spark
        self._source = source
        self._folder = folder
        self._tables = tables
        for name in tables:
            (folder / f"{name}.parquet").mkdir()

    def deliver(self, batch_id):
        """Write the given batch and return a streaming DataFrame for each table."""
        for name in self._tables:
            arrow_table = pq.read_table(f"{self._source}/{name}.parquet")
            row_batch_ids = random.Random(name).choices(
                range(NUM_BATCHES), weights=(60, 37, 3), k=arrow_table.num_rows
            )
            target_dir = self._folder / f"{name}.parquet"
            pq.write_table(
                arrow_table.filter(
                    [row_batch_id == batch_id for row_batch_id in row_batch_ids]
                ),
                target_dir / "_arriving",
            )
            backdate(target_dir / "_arriving", days=30 * batch_id)
            (target_dir / "_arriving").rename(target_dir / f"{batch_id}.parquet")
        return [
            stream_table(self._spark, str(self._folder), name, files_per_batch=1)
            for name in self._tables
        ]


def run_with_interruptions(job_factory, source, last_table_attr):
    """Run three batches, failing the second once before it writes to its last table and once just after."""
    first_batch_result = collect_sorted_tuples(
        job_factory().catch_up(*source.deliver(0))
    )
    second_batch_streams = source.deliver(1)

    job = job_factory()
    inject_failure = mock.Mock(side_effect=OSError("stopped by the test"))
    with mock.patch.multiple(
        getattr(job, last_table_attr), append=inject_failure, merge=inject_failure
    ):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job.catch_up(*second_batch_streams)

    job = job_factory()
    original_apply = job.apply
    with mock.patch.object(
        job, "apply", lambda batch, label: inject_failure(original_apply(batch, label))
    ):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job.catch_up(*second_batch_streams)

    job = job_factory()
    job.catch_up(*source.deliver(2))
    return job, first_batch_result


def test_pending_files_form_single_batch_by_default(spark, odd_folder, tmp_path):
    (tmp_path / "requests.parquet").mkdir()
    row = pq.read_table(f"{odd_folder}/requests.parquet").slice(0, 1)
    for i in range(1_001):
        pq.write_table(row, tmp_path / "requests.parquet" / f"{i}.parquet")
    batch_ids = []
    writer = stream_table(spark, str(tmp_path), "requests").writeStream.foreachBatch(
        lambda _, batch_id: batch_ids.append(batch_id)
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert batch_ids == [0]


def test_stream_table_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "requests")

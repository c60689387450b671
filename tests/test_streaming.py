"""Streaming results equal the batch results, whatever the batch sizes and arrival order."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from starmart import jobs


def _shuffled_chunks(src, parts, seed):
    """The rows of ``src`` in ``parts`` chunks of shuffled order (arrival order scrambled)."""
    table = pq.read_table(src)
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    step = (len(idx) + parts - 1) // parts
    return [table.take(pa.array(idx[i * step:(i + 1) * step], type=pa.int64()))
            for i in range(parts)]


def _drop_files(chunks, dest, first):
    os.makedirs(dest, exist_ok=True)
    for i, chunk in enumerate(chunks, start=first):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i,) * 2)


def _made_up_files(folder, count):
    """``count`` files with one made-up country each."""
    _drop_files([pa.table({"seq": [i], "endpoint_id": [1], "fetched_at": pa.array([None], pa.timestamp("us")),
                           "raw": ['{"ccn3":"%d","name":{"common":"C%d"}}' % (i + 1, i)]}) for i in range(count)], folder, 0)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_first_documents_of_a_stream_are_not_parsed_again(spark, odd):
    first = jobs.streaming_dedup_first(spark, odd)
    assert "parse_json" not in _plan(first)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, jobs.dedup_first(spark, odd).collect()))

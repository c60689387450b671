"""Sources: stored responses, the endpoint fetcher (offline, file:// URLs) and field projection."""

import json
import os

import pytest
from starmart.sources.documents import project_fields
from starmart.sources.endpoints import fetch_endpoints, fetched_documents

# made-up response bodies for the test
BODIES = [
    (1, 1, 200, '[{"ccn3":"001","gini":{"2019":31.0,"2001":2}}, 42, "x", null]'),
    (2, 1, 200, '[]'),
    (3, 1, 200, '[{"ccn3":"002"}'),          # cut short
    (4, 1, 200, '{"data":[{"ccn3":"003"}]}'),  # wrapped in an object
    (5, 1, 503, '<html>busy</html>'),
    (6, 1, None, None),
    (7, 2, 200, ' [ {"ccn3":"004"} ] '),
]


@pytest.fixture(scope="module")
def stored(spark):
    from datetime import datetime
    rows = [(rid, ep, datetime(2026, 1, rid), status, 10, body) for rid, ep, status, body in BODIES]
    return spark.createDataFrame(rows, "response_id BIGINT, endpoint_id BIGINT, "
                                       "requested_at TIMESTAMP_NTZ, status INT, elapsed_ms INT, "
                                       "body STRING")


def test_endpoint_fetch_offline(spark, workdir):
    good = os.path.join(workdir, "countries.json")
    with open(good, "w") as f:
        f.write('[{"ccn3":"010","name":{"common":"Made-up"}},{"ccn3":"011"}]')
    endpoints = spark.createDataFrame(
        [(1, f"file://{good}", 10, True), (2, "file:///nonexistent/none.json", 10, False)],
        "endpoint_id BIGINT, url STRING, timeout_s INT, enabled BOOLEAN")
    docs = fetched_documents(spark, endpoints).collect()
    assert sorted((r.endpoint_id, r.pos, r.seq) for r in docs) == [(1, 0, 0), (1, 1, 1)]
    broken = endpoints.where("endpoint_id = 2").withColumn("enabled", endpoints.enabled | True)
    with pytest.raises(Exception):
        fetch_endpoints(spark, broken).collect()


def test_field_projection(spark):
    docs = spark.createDataFrame(
        [(1, 1, '{"ccn3":"1","name":{"common":"A"},"extra":[1]}'),
         (2, 2, '{"ccn3":"2","extra":1}'), (3, 9, '{"x":1}'), (4, 1, '[1]')],
        "seq BIGINT, endpoint_id BIGINT, raw STRING")
    endpoints = spark.createDataFrame([(1, "ccn3, name"), (2, None)],
                                      "endpoint_id BIGINT, fields STRING")
    got = {r.seq: (json.loads(r.projected), r.dropped)
           for r in project_fields(docs, endpoints).collect()}
    assert got == {1: ({"ccn3": "1", "name": {"common": "A"}}, 1), 2: ({"ccn3": "2", "extra": 1}, 0),
                   3: ({"x": 1}, 0)}

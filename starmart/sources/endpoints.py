"""Fetching countries endpoints from executors with a Python data source.

Each endpoint becomes one input partition, so the requests run in parallel on executors.  A
partition opens its URL with the endpoint's timeout and yields one row ``(endpoint_id,
fetched_at, status, body)``; an HTTP error status or a transport failure raises, which fails the
task and, after Spark's task retries, the run.  ``file://`` URLs work too, which is how the source
is exercised without a network.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FETCH_SCHEMA = "endpoint_id BIGINT, url STRING, fetched_at TIMESTAMP, status INT, body STRING"
SOURCE_NAME = "countries_endpoint"
# Bytes read at a time.
CHUNK = 1 << 20


@dataclass
class EndpointPartition(InputPartition):
    endpoint_id: int
    url: str
    timeout_s: float


class EndpointReader(DataSourceReader):
    def __init__(self, options: dict):
        self.endpoints = json.loads(options["endpoints"])

    def partitions(self):
        return [EndpointPartition(e["endpoint_id"], e["url"], float(e["timeout_s"]))
                for e in self.endpoints]

    def read(self, partition: EndpointPartition | None):
        if partition is None:  # no endpoints
            return
        import datetime
        import time
        import urllib.error
        import urllib.request
        deadline = time.monotonic() + partition.timeout_s
        parts = []
        try:
            # The timeout of the connection alone would let a slow answer go on for ever.
            with urllib.request.urlopen(partition.url, timeout=partition.timeout_s) as resp:
                status = getattr(resp, "status", None) or 200
                while part := resp.read(CHUNK):
                    parts.append(part)
                    if time.monotonic() > deadline:
                        raise TimeoutError(f"no full answer within {partition.timeout_s} s")
            body = b"".join(parts).decode("utf-8")
        except urllib.error.HTTPError as err:
            raise RuntimeError(f"endpoint {partition.endpoint_id}: HTTP {err.code}") from err
        except (urllib.error.URLError, OSError) as err:
            raise RuntimeError(f"endpoint {partition.endpoint_id}: {err}") from err
        if status != 200:
            raise RuntimeError(f"endpoint {partition.endpoint_id}: HTTP {status}")
        yield (partition.endpoint_id, partition.url, datetime.datetime.now(datetime.timezone.utc),
               status, body)


class CountriesEndpointSource(DataSource):
    """``spark.read.format("countries_endpoint").option("endpoints", json_list).load()``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return FETCH_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return EndpointReader(self.options)


def fetch_endpoints(spark: SparkSession, endpoints: DataFrame) -> DataFrame:
    """Fetch every endpoint (endpoint_id, url, timeout_s) in parallel; one row per response.

    Endpoints that a column ``enabled`` rules out are left out.

    The endpoint list is configuration (a handful of rows), so it is read on the driver to plan
    one partition per endpoint.
    """
    spark.dataSource.register(CountriesEndpointSource)
    wanted = endpoints.where("enabled") if "enabled" in endpoints.columns else endpoints
    rows = (wanted.select("endpoint_id", "url", "timeout_s").orderBy("endpoint_id").collect())
    listing = json.dumps([r.asDict() for r in rows])
    return spark.read.format(SOURCE_NAME).option("endpoints", listing).load()


class FetchFailed(RuntimeError):
    """Raised when an endpoint delivers a body that is no JSON array; ``outcomes`` maps endpoint_id to what it was."""

    def __init__(self, outcomes: dict[int, str]):
        self.outcomes = outcomes
        super().__init__("; ".join(f"endpoint {e}: {outcome}" for e, outcome in sorted(outcomes.items())))


def fetched_documents(spark: SparkSession, endpoints: DataFrame, made: list[str] | None = None) -> DataFrame:
    """Fetch every endpoint once; its documents as (endpoint_id, response_id, pos, seq, raw).

    ``seq`` numbers the documents of all endpoints by endpoint_id, then place in the array.  A failed fetch, or a
    body that is no JSON array, is an error, so no caller ever goes on with only some of the endpoints.  The folder that
    keeps the answers is added to ``made``.
    """
    from starmart.session import materialize
    from starmart.sources.responses import current_snapshot, response_check
    fetched = materialize(fetch_endpoints(spark, endpoints), "fetched", made)
    answers = fetched.select(F.col("endpoint_id").alias("response_id"), "endpoint_id",
                             F.col("fetched_at").cast("timestamp_ntz").alias("requested_at"), "status", "body")
    checked = materialize(response_check(answers, keep=("requested_at",)), "checked", made)
    unusable = {r.endpoint_id: r.outcome for r in checked.where("outcome <> 'ok'").collect()}
    if unusable:
        raise FetchFailed(unusable)
    return current_snapshot(answers, answers.select("endpoint_id", F.lit(True).alias("enabled")), checked)

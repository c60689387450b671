"""Replayed refreshes and country versions against a brute-force model that runs each refresh on its own."""

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from starmart import jobs
from tests import model
from tests.test_edge_fixture import DOCS

START = datetime(2026, 3, 1)
DOC_SCHEMA = "seq BIGINT, fetched_at TIMESTAMP_NTZ, raw STRING"


def runs(rows):
    """The documents (seq, raw) of each run."""
    out = defaultdict(list)
    for r in rows:
        if r["fetched_at"] is not None:
            t = r["fetched_at"]
            out[t.replace(hour=t.hour // 12 * 12, minute=0, second=0, microsecond=0)].append((r["seq"], r["raw"]))
    return out


def versions(rows):
    """(country_code, valid_from, valid_to, runs, attributes) of each country version."""
    sent = defaultdict(list)
    for run, docs in sorted(runs(rows).items()):
        first = {}
        for c in sorted(model.star(docs)["countries"], key=lambda c: c["seq"]):
            if c["country_code"] is not None:
                first.setdefault(c["country_code"], tuple(v for k, v in c.items() if k not in ("country_code", "seq")))
        for code, attributes in first.items():
            sent[code].append((run, attributes))
    out = []
    for code, changes in sent.items():
        held = []
        for run, attributes in changes:
            if held and held[-1][3] == attributes:
                held[-1][2] += 1
            else:
                if held:
                    held[-1][1] = run
                held.append([run, None, 1, attributes])
        out += [(code, since, until, n, *attributes) for since, until, n, attributes in held]
    return out


def test_history_equals_model(spark, odd):
    got = Counter(tuple(r) for r in jobs.country_history(spark, odd).collect())
    assert got == Counter(versions(pq.read_table(f"{odd}/country_docs.parquet").to_pylist()))


@pytest.fixture(scope="module")
def three_runs():
    """Made-up runs: a clean one, one whose repeated code is refused, and a clean one of another country."""
    first = [(1, START, DOCS[0]), (2, START + timedelta(hours=11), DOCS[5])]
    refused = [(3, START + timedelta(hours=12), DOCS[0]), (4, START + timedelta(hours=13), '{"ccn3":"4","name":{"common":"Again"}}')]
    return first + refused + [(0, START + timedelta(days=2), DOCS[6]), (9, None, DOCS[0])]

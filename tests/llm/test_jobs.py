"""The corpus jobs over whole tables with nulls and repeated rows, against brute force."""

import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from starmart.llm import jobs
from tests.llm.test_search_and_vectors import expected_groups, expected_middle, expected_ranking


@pytest.fixture(scope="module")
def docs(odd):
    return pq.read_table(f"{odd}/documents.parquet").to_pylist()


def test_mixed_documents(spark, odd, docs):
    words = {d["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", d["text"] or "")) for d in docs}
    size = Counter()
    for d in docs:
        size[d["source"]] += words[d["doc_id"]]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(size, key=lambda s: (s is None, s or "")))}
    target, left = {}, float(sum(size.values()))
    open_sources = dict(weight)
    while open_sources:
        share = left / sum(open_sources.values())
        full = [s for s, w in open_sources.items() if share * w > 3 * size[s]]
        for s in full or list(open_sources):
            target[s] = 3.0 * size[s] if full else share * open_sources[s]
            del open_sources[s]
        left = sum(size.values()) - sum(target.values())
    source, taken = {d["doc_id"]: d["source"] for d in docs}, Counter()
    rows = jobs.mixed_documents(spark, odd).collect()
    assert sorted(r.doc_id for r in rows) == sorted(words)
    for r in rows:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (words[r.doc_id], size[s]) and r.target == pytest.approx(target[s])
        assert r.taken <= 3 * r.size and r.taken % max(1, r.size) == 0
        taken[s] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] for s in size if size[s] > 1000)


def test_document_shards(spark, odd, docs):
    text = {d["doc_id"]: d["text"] for d in docs}
    rows, slots, shards = jobs.document_shards(spark, odd).collect(), defaultdict(list), defaultdict(set)
    for r in rows:
        raw = (text[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
        slots[r.shard].append(r.slot)
        shards[raw].add(r.shard)
    assert len(rows) == len(docs) and set(slots) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())


def test_quality_scores(spark, odd, docs):
    rows = jobs.quality_scores(spark, odd).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)


def test_middle_filling_documents(spark, odd, docs):
    import hashlib
    want = {d["doc_id"]: (expected_middle(d["doc_id"], d["text"], "lines"), d["text"] or "") for d in docs}
    rows = jobs.middle_filling_documents(spark, odd).collect()
    assert len(rows) == len(docs)
    for r in rows:
        (*counts, output), text = want[r.doc_id]
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == counts
        assert [r.output_sha256, r.restored_sha256] == [hashlib.sha256(t.encode()).hexdigest() for t in (output, text)]


def test_documents_for_items(spark, odd, docs):
    items = [(i["item_id"], i["text"]) for i in pq.read_table(f"{odd}/benchmark.parquet").to_pylist()]
    got = sorted(map(tuple, jobs.documents_for_items(spark, odd).collect()))
    assert got == sorted(expected_ranking([(d["doc_id"], d["text"]) for d in docs], items, 10))


def test_near_duplicate_vectors(spark, odd):
    vectors = [(v["vec_id"], v["embedding"], v["label"]) for v in pq.read_table(f"{odd}/embeddings.parquet").to_pylist()]
    got = sorted(((r.vec_id, r.n_links, r.component_id) for r in jobs.near_duplicate_vectors(spark, odd).collect()), key=str)
    assert got == expected_groups(vectors, 0.98, 64)

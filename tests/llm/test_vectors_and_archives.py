"""Vector searches against brute force, and web archives read back as written."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest

from ledgerlens.llm import exact_search
from ledgerlens.llm.exact_search import largest_products
from ledgerlens.llm.nearest import nearest_neighbours
from ledgerlens.llm.warc import read_records, transactions, write_archive

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(3000, 24)) * rng.uniform(0.2, 2, (3000, 1))
    rows[100:1100] = rows[100]  # a third of the rows are copies of one vector
    table = [(i, [float(np.float32(x)) for x in row], "clash") for i, row in enumerate(rows)]
    odd = [(4000, None, None), (4001, [float("nan")] * 24, None), (4002, [None] * 24, None), (4003, [float("inf")] + [0.0] * 23, None), (None, table[0][1], None)]
    return spark.createDataFrame([*table, *odd, table[7]], SCHEMA), np.array([t[1] for t in table])


def brute_force(scores: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    ids = np.arange(len(scores))
    order = [i for i in np.lexsort((ids, -scores)) if i != query][:k]
    return [(int(i), scores[i]) for i in order]


def test_largest_products_are_exact(vectors):
    table, rows = vectors
    whole = np.floor(256 * rows)
    found = {}
    for r in largest_products(table, table.where("vec_id % 50 = 0"), 5).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == {q: brute_force(whole @ whole[q], q, 5) for q in range(0, 3000, 50)}


def test_most_nearest_neighbours_are_found(vectors):
    table, rows = vectors
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), 20).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert abs(r.score - rows[r.query_id] @ rows[r.vec_id]) < 1e-9
    assert set(found) == set(range(0, 3000, 20)) and all(len(f) == 20 for f in found.values())
    hits = [len({i for i, _ in found[q]} & {i for i, _ in brute_force((rows * rows[q]).sum(axis=1), q, 20)}) for q in found]
    assert np.mean(hits) >= 0.9 * 20


def test_one_long_vector_hides_no_neighbours(spark):
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(2000, 60))
    rows /= np.sqrt((rows**2).sum(axis=1, keepdims=True))
    rows[1999] *= 5
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), 20).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = [len(found[q] & {i for i, _ in brute_force(rows @ rows[q], q, 20)}) for q in range(0, 2000, 20)]
    assert np.mean(hits) >= 0.9 * 20


def test_small_and_empty_vector_tables(spark):
    few = spark.createDataFrame([(i, [1.0, float(i)], None) for i in range(4)], SCHEMA)
    assert [(r.vec_id, r.score) for r in nearest_neighbours(few, few.where("vec_id = 3"), 20).orderBy("rank").collect()] == [(2, 7.0), (1, 4.0), (0, 1.0)]
    assert largest_products(few, few, 9).count() == 12
    assert nearest_neighbours(few.limit(0), few.limit(0)).count() == 0
    assert largest_products(few.limit(0), few.limit(0)).count() == 0


def test_archives_read_back_as_written(spark, workdir):
    # Made-up pages; one quotes the start of another record.
    quoting = "text\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nmore"
    pages = [(1, "http://a/\r\nInjected: yes", quoting), (2, None, None), (3, "u", ""), (5, "v", "same é"), (4, "v", "same é"), (9, "w", "same é"), (6, "x", "WARC/1.")]
    write_archive(spark.createDataFrame(pages, "capture_id long, url string, payload string"), f"{workdir}/archive")
    found = {int(r.metadata.fields["capture-id"]): r for r in transactions(read_records(spark, f"{workdir}/archive")).collect()}
    stored = {2: 3, 4: 9, 5: 9}
    for i, _, payload in pages:
        data, response = (payload or "").encode(), found[i].response
        assert response.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert response.payload_bytes == len(data) and found[i].request is not None
        assert response.type == ("revisit" if i in stored else "response")
        assert response.refers_to == (f"<urn:capture:{stored[i]}:response>" if i in stored else None)
        assert i in stored or bytes(response.payload) == data
    assert found[1].response.target_uri == "http://a/ Injected: yes"


def unit_vectors(n: int, seed: int) -> np.ndarray:
    rows = np.random.default_rng(seed).normal(size=(n, 64))
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def test_neighbours_are_found_among_lengths_of_all_sizes(spark):
    rows = unit_vectors(3000, 11) * np.exp(np.random.default_rng(12).normal(size=(3000, 1)))
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0"), 20).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = [len(found[q] & {i for i, _ in brute_force(rows @ rows[q], q, 20)}) for q in range(0, 3000, 50)]
    assert np.mean(hits) >= 0.9 * 20


def test_most_products_are_not_taken_in_full():
    rows = exact_search.whole(unit_vectors(6000, 13))
    ids, queries = np.arange(len(rows)), rows[::50]
    turn = np.linalg.eigh(rows.T @ rows)[1][:, ::-1]
    i, j, score, multiplied = exact_search.search(queries, ids[::50], np.full(len(queries), -np.inf), rows, ids, turn, 5)
    assert multiplied < 0.25 * len(queries) * len(rows)
    for q in range(len(queries)):
        best = sorted(zip(-score[i == q], ids[j[i == q]]))
        assert [(int(v), -s) for s, v in best] == brute_force(rows @ queries[q], q * 50, 5)


@pytest.mark.parametrize("length", [2e6, 1e12])
def test_very_long_vectors_have_exact_products(spark, length):
    rows = unit_vectors(120, 14)
    rows[50] *= length
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    whole = [[int(np.floor(256 * x)) for x in row] for row in rows]
    limit = 2**63 - 1
    found = {}
    for r in largest_products(table, table.where("vec_id % 50 = 0"), 5).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in (0, 50, 100):
        scores = [(-max(-limit, min(limit, sum(a * b for a, b in zip(whole[q], row)))), i) for i, row in enumerate(whole) if i != q]
        assert found[q] == [(i, -s) for s, i in sorted(scores)[:5]]


def test_searches_of_empty_tables(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert largest_products(table, table).count() == nearest_neighbours(table, table).count() == 0

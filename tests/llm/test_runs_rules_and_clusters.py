"""Periodic runs, quality rules and clusters against brute force."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import clusters, rules
from ledgerlens.llm.periodic import SuffixTree, maximal_runs, periodic_runs, repetitions, summarized
from ledgerlens.llm.words import numbered, repeated


def plain_runs(words: list, least: int = 2) -> list[tuple[int, int, int]]:
    """Every run by trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(least, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def some_words(rng) -> list[int]:
    words = rng.integers(0, rng.integers(1, 5), rng.integers(0, 60))
    if len(words) > 4 and rng.random() < 0.4:
        words[len(words) // 3:] = np.resize(words[:rng.integers(1, 12)], len(words) - len(words) // 3)
    return words.tolist()


def test_all_runs_are_found():
    rng = np.random.default_rng(5)
    for words in (some_words(rng) for _ in range(1500)):
        assert [tuple(r) for r in maximal_runs(np.array(words, int)).tolist()] == sorted(plain_runs(words)), words
        assert [tuple(r) for r in periodic_runs([b"%d" % w for w in words], 12).tolist()] == plain_runs(words, 12), words


def test_suffix_trees_tell_common_starts_and_order():
    rng = np.random.default_rng(6)
    for _ in range(100):
        text = rng.integers(1, 4, rng.integers(2, 40)).tolist()
        tree, n = SuffixTree(text), len(text)
        assert sorted(range(n), key=lambda i: text[i:]) == sorted(range(n), key=lambda i: tree.rank[i])
        a, b = np.array([(i, j) for i in range(n) for j in range(n) if i != j]).T
        shared = [next((k for k in range(n - max(i, j)) if text[i + k] != text[j + k]), n - max(i, j)) for i, j in zip(a, b)]
        assert tree.common(a, b).tolist() == shared


def test_runs_of_odd_documents(spark):
    poem = "so it goes " * 5
    long = "one two three four five six seven " * 3000
    docs = spark.createDataFrame([
        (1, poem, "x"), (1, poem, "x"), (2, None, None), (3, "", None), (4, " \t\n", None), (5, "no run here", None), (None, "la " * 12, None), (6, long, None)],
        "doc_id long, text string, runs string")
    found = repetitions(docs)
    rows = {(r.doc_id, len(r.collapsed)): r for r in found.collect()}
    assert found.count() == 8 and found.columns == ["doc_id", "runs", "collapsed"]
    assert [tuple(r) for r in rows[1, 10].runs] == [(0, 15, 3)] and rows[1, 10].collapsed == "so it goes"
    assert rows[2, 0].runs == rows[3, 0].runs == rows[4, 0].runs == [] and rows[5, 11].collapsed == "no run here"
    assert rows[None, 2].collapsed == "la" and [tuple(r) for r in rows[6, 33].runs] == [(0, 21000, 7)]
    line = summarized(found).where("doc_id = 1").first()
    assert (line.n_runs, line.start, line.length, line.period, line.exponent_milli) == (1, 0, 15, 3, 5000)
    assert line.runs_sha256 == hashlib.sha256(b"0,15,3\n").hexdigest() and line.collapsed_sha256 == hashlib.sha256(b"so it goes").hexdigest()
    assert summarized(found).where("doc_id = 2").first()[1:6] == (0, None, None, None, None)
    assert repetitions(docs.limit(0)).count() == 0


def test_of_equal_runs_the_first_is_the_longest(spark):
    text = "a b " * 6 + "stop " + "c d e " * 4
    line = summarized(repetitions(spark.createDataFrame([(1, text)], "doc_id long, text string"))).first()
    assert (line.n_runs, line.start, line.length, line.period) == (2, 0, 12, 2)


def test_repeated_windows_compare_all_words():
    rng = np.random.default_rng(7)
    for distinct in (3, 30_000):  # so many different words that window numbers must be counted anew
        words = np.concatenate([np.arange(distinct), rng.integers(0, 3, 200), [7, 8, 9, 10, 11]]) % distinct
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = {w: windows.count(w) for w in windows[-400:]} if distinct > 100 else {w: windows.count(w) for w in windows}
        wanted = {i + k for i, w in enumerate(windows) if counts.get(w, 1) > 1 for k in range(5)}
        assert set(np.flatnonzero(repeated(numbered([b"%d" % w for w in words]), 5)).tolist()) == wanted


def test_text_counts():
    text = "a b c d e\n\na b c d e\n \na b c d e \n#1 | é x"
    assert rules.text_counts(text) == (18, 21, 2, 1, 15)
    assert rules.text_counts(None) == rules.text_counts("") == (0, 0, 0, 0, 0)


def test_binomial_chances():
    for n, k, rate in [(50, 0, 0.02), (400, 3, 0.02), (90, 20, 0.3)]:
        exact = sum(math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))
        assert rules.at_most(k, n, rate) == pytest.approx(exact, rel=1e-9)
    assert rules.at_most(2, 100, 0.02) == 1.0 and rules.at_most(0, 0, 0.02) == 1.0


def made_up_documents(spark, good: int, poor: int):
    """Good documents hold no symbols, poor ones many; the text is made up for the test."""
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(30)), lambda i: F.hex(F.xxhash64("id", i))))
    docs = spark.range(good + poor).select(F.col("id").alias("doc_id"), F.when(F.col("id") < good, text).otherwise(F.concat(text, F.lit(" ###### $$$$"))).alias("text"),
                                           F.when(F.col("id") % 50 == 0, "rare").alias("lang"), F.lit("clash").alias("kept"))
    return docs, docs.select("doc_id", (F.col("doc_id") < good).cast("int").alias("quality"))


def test_cutoffs_reject_poor_documents_where_labels_suffice(spark):
    docs, labels = made_up_documents(spark, 2000, 500)
    found = rules.judged(docs, labels, "lang")
    kept = {(r.good, r.rare): r.kept for r in found.join(docs.select("doc_id", "lang"), "doc_id").groupBy(
        (F.col("doc_id") < 2000).alias("good"), F.col("lang").isNotNull().alias("rare")).agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert found.count() == 2500
    assert kept[True, False] >= 0.98 and kept[False, False] == 0
    assert kept[True, True] == kept[False, True] == 1  # too few labels there to prove anything


def test_rules_without_labels_and_with_odd_rows(spark):
    docs, labels = made_up_documents(spark, 20, 20)
    assert rules.judged(docs, labels.limit(0)).where("kept").count() == 40
    assert rules.judged(docs.limit(0), labels, "lang").count() == 0
    odd = spark.createDataFrame([(1, None), (1, "nine words are too few to pass any rule"), (None, "to be or not " * 5), (3, "a b c d e f g h i j")], "doc_id long, text string")
    assert sorted((r.n_words, r.base_failed, r.kept) for r in rules.judged(odd, labels).collect()) == [
        (0, True, False), (9, True, False), (10, False, True), (20, True, False)]


def plain_clusters(rows: list[list[int]], ids: list, seed: str, k: int, rounds: int) -> list[tuple]:
    first = sorted((i for i, v in enumerate(ids) if v is not None), key=lambda i: hashlib.sha256(f"{seed}{ids[i]}".encode()).hexdigest())[:k]
    places = [rows[i] for i in first]

    def nearest(row):
        return min((sum((a - b) ** 2 for a, b in zip(row, p)), c) for c, p in enumerate(places))

    for _ in range(rounds):
        members = [[] for _ in places]
        for row in rows:
            members[nearest(row)[1]].append(row)
        places = [[sum(x) // len(m) for x in zip(*m)] if m else p for m, p in zip(members, places)]
    return [(v, c, d if d < 2**63 else None, [str(x) for x in places[c]]) for v, (d, c) in zip(ids, map(nearest, rows))]


@pytest.mark.parametrize("spread, long", [(0.05, 1.0), (3.0, 1.0), (0.5, 1e9)])
def test_clusters_match_brute_force(spark, spread, long):
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(6, 5))[rng.integers(0, 6, 300)] + rng.normal(size=(300, 5)) * spread
    rows[50:150] = rows[50]  # a third of the rows are one vector
    rows[7] *= long
    ids = [*range(299), None]
    table = [(i, row.tolist(), "clash") for i, row in zip(ids, rows)]
    odd = [(900, None, ""), (901, [1.0] * 4, ""), (902, [float("nan")] * 5, ""), (903, [None] * 5, ""), (904, [float("inf")] * 5, "")]
    vectors = spark.createDataFrame([*table, *odd], "vec_id long, embedding array<double>, distance string").repartition(3)
    found = clusters.clustered(vectors, "s", 8, 5, 5)
    wanted = plain_clusters([[math.floor(1024 * x) for x in row.tolist()] for row in rows], ids, "s", 8, 5)
    order = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(wanted, key=order)


def test_far_clusters_need_few_distances():
    rng = np.random.default_rng(9)
    places = rng.normal(size=(8, 16)) * 10_000
    rows = (np.repeat(places, 50, axis=0) + rng.normal(size=(400, 16)) * 300).astype(np.int64)
    now = clusters.Centroids((places + 50).astype(np.int64), places.astype(np.int64))
    number, _, computed = now.assign(rows, clusters.distances(rows, now.pivots))
    assert number.tolist() == np.repeat(np.arange(8), 50).tolist() and computed == 400


def test_few_vectors_make_few_clusters(spark):
    vectors = spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.5, 1.0]), (2, [2.0, 2.0])], "vec_id long, embedding array<float>")
    assert sorted(r.distance for r in clusters.clustered(vectors, "", 8, 3, 2).collect()) == [0, 0, 0]
    assert clusters.clustered(vectors.limit(0), "", 8, 3, 2).count() == 0

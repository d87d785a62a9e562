"""Near-duplicates, classifiers, encoding, packing, transcripts and edit-aware counts on small rows."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, packing, quality, simhash, token_trees, toxicity, transcripts
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.merge_automaton import WordTokenizer, read_spec

DOCS = "doc_id long, text string, fingerprint string"
ODD_TEXTS = [None, "", " \n\t", "one", "İstanbul ΟΔΟΣ don't 3.14 <|endoftext|> x", "é" * 200, "word " * 3000, "a\x1cb\x85c"]


def slow_fingerprint(text: str | None, shingle: int = 4) -> int:
    words = (text or "").encode().lower().split()
    groups = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in groups]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    words = ["alpha", "beta", "Gamma", "delta,", "eps", "zeta"]
    rows = []
    for i in range(40):
        base = [rng.choice(words) + str(rng.randrange(30)) for _ in range(rng.randrange(3, 120))]
        for k in range(3):
            rows.append((i * 10 + k, " ".join(base), "clash"))
            base[rng.randrange(len(base))] = "edited"
    rows += [(1000 + i, t, None) for i, t in enumerate(ODD_TEXTS)] + [(None, rows[0][1], "x"), rows[5], rows[5]]
    found = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    prints = {t: slow_fingerprint(t) for _, t, _ in rows}
    assert sorted(r.fingerprint % 2**64 for r in found) == sorted(prints[t] for _, t, _ in rows)
    root = {p: p for p in prints.values()}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in itertools.combinations(set(root), 2):
        if (a ^ b).bit_count() <= 4:
            root[top(a)] = top(b)
    least = {}
    for i, t, _ in rows:
        if i is not None:
            least[top(prints[t])] = min(i, least.get(top(prints[t]), i))
    assert all(r.component_id == least[top(r.fingerprint % 2**64)] for r in found)


def test_links_are_complete_at_every_distance(spark):
    rng = random.Random(7)
    seeds = [rng.getrandbits(64) for _ in range(20)]
    values = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for s in seeds for _ in range(12)}
    table = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "fingerprint long")
    for distance in (0, 1, 3, 4):
        found = {frozenset((r.a % 2**64, r.b % 2**64)) for r in simhash.fingerprint_links(table, distance).collect()}
        assert found == {frozenset(p) for p in itertools.combinations(values, 2) if (p[0] ^ p[1]).bit_count() <= distance}


def test_one_document_of_each_group_stays(spark):
    text = "the same words in the same order again and again"
    rows = [(3, text, None), (1, text, None), (1, text, None), (2, "something else entirely, with other words", None), (None, text, None)]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, DOCS))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "None"]
    assert kept.columns == ["doc_id", "text", "fingerprint"]
    assert simhash.first_of_each_group(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 7), (1, 0)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 160)}}


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: every fifth holds an invented insult, every third repeats one word."""
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(600):
        words = ["".join(rng.choices("abcdefghij", k=rng.randrange(3, 8))) for _ in range(60)]
        if i % 5 == 0:
            words[::20] = [f"grobni{rng.choice(['an', 'ux', 'ek'])}"] * 3
        if i % 3 == 0:
            words[10:40] = [words[10]] * 30
        docs.append((i, " ".join(words), "extra"))
        labels.append((i, int(i % 3 != 0), int(i % 5 == 0)))
    docs += [(1000 + i, t, None) for i, t in enumerate(ODD_TEXTS)]
    return (spark.createDataFrame(docs, "doc_id long, text string, score string"),
            spark.createDataFrame([*labels, labels[0], (None, 1, 1), (599, None, None)], "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("kind", ["toxic", "quality"])
def test_classifiers_are_right_on_held_out_documents(labelled, kind):
    docs, labels = labelled
    taught = labels.where("doc_id % 4 != 1 OR doc_id IS NULL")
    if kind == "toxic":
        scores = docs.select("doc_id", toxicity.toxicity(toxicity.train(docs, taught), F.col("text"))["score"].alias("s"))
    else:
        scores = docs.select("doc_id", quality.quality(quality.train(docs, taught), F.col("text")).alias("s"))
    found = {r.doc_id: r.s for r in scores.collect()}
    assert len(found) == docs.count() and all(0 <= s <= 1 for s in found.values())
    held = [(i % 5 == 0) if kind == "toxic" else (i % 3 != 0) for i in range(1, 600, 4)]
    right = sum((found[i] >= 0.5) == label for i, label in zip(range(1, 600, 4), held))
    assert right >= 0.97 * len(held)


def test_classifiers_without_labels_or_documents(spark, labelled):
    docs, labels = labelled
    none = labels.limit(0)
    assert {r[0] for r in docs.select(toxicity.toxicity(toxicity.train(docs, none), F.col("text"))["score"]).collect()} == {0.0}
    assert {r[0] for r in docs.select(quality.quality(quality.train(docs, none), F.col("text"))).collect()} == {0.5}
    empty = docs.limit(0)
    assert empty.select(quality.quality(quality.train(empty, labels), F.col("text"))).count() == 0


def test_block_max_search_equals_a_full_scan():
    rng = np.random.default_rng(3)
    vectors = []
    for _ in range(500):
        at = np.sort(rng.choice(40, rng.integers(0, 6), replace=False))
        vectors.append(toxicity.unit_vector({int(i): int(rng.integers(1, 4)) for i in at}, np.linspace(1, 3, 40)))
    ids = rng.permutation(500)
    index = toxicity.BlockMaxIndex(vectors, ids, 40)
    dense = np.zeros((500, 40))
    for row, (at, weights) in zip(dense, vectors):
        row[at] = weights
    for at, weights in vectors[:100]:
        if len(at):
            cosines = np.round(dense[:, at] @ weights, 9)
            expect = [i for i in np.lexsort((ids, -cosines)) if cosines[i] > 0][:15]
            assert index.nearest(at, weights, 15)[0].tolist() == expect


def test_close_examples_equal_a_full_scan():
    rng = np.random.default_rng(5)
    idf, dense, vectors = np.linspace(1, 9, 2000), np.zeros((400, 2000)), []
    for i, row in enumerate(dense):
        words = (2000 * rng.random(30) ** 3).astype(int)
        if i % 3:  # shares a part of another one's words
            words[:rng.integers(1, 30)] = vectors[i - 1][0][0]
            words[:25] = rng.choice(vectors[i - i % 3][0], 25)
        vectors.append(toxicity.unit_vector({int(t): int(rng.integers(1, 4)) for t in np.unique(words)}, idf))
        row[vectors[-1][0]] = vectors[-1][1]
    index, several = toxicity.CloseIndex(vectors, 2000), 0
    for at, weights in vectors:
        best, near = index.nearest(at, weights, 15)
        cosines = np.sort(dense[:, at] @ weights)[::-1]
        close = cosines[cosines >= toxicity.CLOSE + 1e-5][:15]
        assert len(set(best)) == len(best) >= len(close) and near[0] == 1
        assert np.allclose(near[:len(close)], close, atol=2e-5) and np.allclose(near, dense[best][:, at] @ weights, atol=2e-5)
        several += len(close) > 1
    assert several > 100


def test_copy_of_a_toxic_example_is_toxic_whatever_its_words(spark):
    """Made-up documents: each toxic one holds its own invented insult, so no word is tied to the label."""
    rng = random.Random(6)
    docs = [(i, " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(30)) + f" grobnak{i * 7919}") for i in range(60)]
    labels = [(i, int(i % 10 == 0)) for i in range(60)]
    docs += [(100, docs[10][1]), (101, docs[11][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    model = toxicity.train(table, spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = {r.doc_id: r.t for r in table.where("doc_id >= 100").select("doc_id", toxicity.toxicity(model, F.col("text")).alias("t")).collect()}
    assert found[100].score >= 0.5 > found[101].score
    assert [(t.neighbours[0], t.similarities[0]) for t in (found[100], found[101])] == [(10, 1.0), (11, 1.0)]


def test_examples_with_a_shared_passage_all_count(spark):
    """Made-up documents under one header, a tenth of them toxic by an invented insult; some are near copies."""
    rng = random.Random(8)
    header = "this page was kept by the town archive and may be read by all who ask for it "
    docs = [(i, header + " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(40)) + " grobnak" * (i % 10 == 0)) for i in range(200)]
    docs += [(200 + i, docs[20][1] + f" edit{i}") for i in range(5)] + [(300, docs[21][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    labels = [(i, int("grobnak" in text or i == 300)) for i, text in docs]
    model = toxicity.train(table, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert sorted(model.ids.tolist()) == [i for i, _ in docs] and "grobnak" in {model.terms[i] for i in model.tied}
    sample = table.join(spark.createDataFrame(labels, "doc_id long, label int"), "doc_id")
    assert {r.doc_id for r in toxicity._without_copies(sample).collect()} == {*range(200), 300}


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)


def test_encoding_equals_the_tokenizers_library(spark, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    library.no_truncation()
    library.no_padding()
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choices("etaoinshr dlé'.,!3\n", k=rng.randrange(80))) for _ in range(300)] + ["e" * 100, "thing" * 40]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in rows.select("doc_id", bpe.encode(F.col("text")).alias("e"), bpe.count_tokens(F.col("text")).alias("n")).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].e.ids, "<u4").tolist() == ids and found[i].n == len(ids)
        assert found[i].e.decoded == library.decode(ids, skip_special_tokens=False)


def test_decoding_emits_the_labels_of_the_encoded_arcs(vocabulary):
    tokenizer = WordTokenizer(read_spec(vocabulary), keep=3)
    ids = tokenizer.encode("Some words, and some more words.")
    assert tokenizer.decode(ids).replace(" ", "").replace("</w>", " ").split() == ["some", "words", ",", "and", "some", "more", "words", "."]


def test_bucket_bounds_have_the_least_padding():
    rng = random.Random(5)
    for _ in range(200):
        lengths = sorted(rng.sample(range(50), rng.randrange(1, 9)))
        counts = [rng.randrange(1, 9) for _ in lengths]
        buckets = rng.randrange(1, 5)

        def padding(bounds):
            return sum(n * (min(b for b in bounds if b >= x) - x) for x, n in zip(lengths, counts))

        found = packing.bucket_bounds(lengths, counts, buckets)
        cuts = itertools.chain(*(itertools.combinations(lengths[:-1], k) for k in range(min(buckets, len(lengths)))))
        assert len(found) <= buckets and padding(found) == min(padding([*c, lengths[-1]]) for c in cuts)


def test_batches_fill_their_budget(spark):
    rows = [(i, n) for i, n in enumerate([10] * 500 + [90, 100] * 20 + [5000, None, 0])] + [(None, 10), (3, 10)]
    found = packing.pack(spark.createDataFrame(rows, "doc_id long, n_tokens long"), buckets=3, token_budget=1000).collect()
    assert len(found) == len(rows) and len({(r.bucket, r.batch, r.position) for r in found}) == len(rows)
    batches = {}
    for r in found:
        assert r.n_tokens <= r.padded_length
        batches.setdefault((r.bucket, r.padded_length), {}).setdefault(r.batch, []).append(r.position)
    for (_, length), held in batches.items():
        full = max(1, 1000 // max(1, length))
        assert all(len(held[b]) == full for b in range(len(held) - 1)) and len(held[len(held) - 1]) <= full
    assert packing.pack(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0


def test_edited_trees_count_like_whole_texts(spark):
    rng = random.Random(9)
    letters = "ab  \n'1.!sé\x1c"
    some = lambda n: "".join(rng.choices(letters, k=rng.randrange(n)))
    rows = [(i, t, [(rng.randrange(60), rng.randrange(9), some(9)) for _ in range(4)]) for i, t in enumerate([some(4000) for _ in range(150)] + ODD_TEXTS)]
    rows.append((-1, "unchanged", None))
    table = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<at: int, removed: int, inserted: string>>")
    done = table.select("doc_id", token_trees.edited(F.col("text"), token_trees.token_tree(F.col("text")), F.col("edits")).alias("e"))
    again = done.select("doc_id", "e", token_trees.token_tree(F.col("e.text")).alias("fresh")).collect()
    expect = {}
    for i, text, edits in rows:
        text = text or ""
        for at, removed, inserted in edits or []:
            text = text[:at] + inserted + text[at + removed:] if at <= len(text) else text + inserted
        expect[i] = text
    for r in again:
        assert r.e.text == expect[r.doc_id]
        assert (r.e.tree.tokens[1], r.e.tree.chars[1]) == (r.fresh.tokens[1], len(r.e.text))


def test_transcripts_are_parsed_by_markers(spark):
    # Made-up chats for the test.
    def lines(*turns):
        return [(text, role, True) for role, text in turns]

    taught = [(lines(("system", "System: be kind"), ("user", "User: how are you?"), ("assistant", "Assistant: well, and you today?")),)] * 20
    model = transcripts.train(spark.createDataFrame(taught, "lines array<struct<text: string, role: string, opens: boolean>>"))
    rows = [(1, "User: hello?\nAssistant: hello to you"), (2, None), (3, "  "), (4, "no marker at all")]
    parsed = {r.id: r for r in spark.createDataFrame(rows, "id int, text string").select(
        "id", transcripts.turns(model, F.col("text")).alias("turns")).withColumn("whole", transcripts.canonical(F.col("turns"))).collect()}
    assert [tuple(t) for t in parsed[1].turns] == [("user", "hello?"), ("assistant", "hello to you")]
    assert parsed[1].whole == "<|im_start|>user\nhello?<|im_end|>\n<|im_start|>assistant\nhello to you<|im_end|>\n"
    assert parsed[2].turns == parsed[3].turns == [] and len(parsed[4].turns) == 1

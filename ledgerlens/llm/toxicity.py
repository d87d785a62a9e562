"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

The examples are a bounded sample of labelled documents, and document
frequencies come from the whole corpus. Every text is compared twice. The first
comparison takes all words and finds each example that is close to the text, whatever its
words are. A few insults in a long text weigh little in it; the second therefore
takes only words and word beginnings that clearly go with the label. In either
one the votes of the nearest examples, weighted by their distance, give a score.
The higher score counts, and the ids behind it are the evidence.

Both searches are exact and pass over most examples by bounds. The second uses a
block-max inverted index (Ding and Suel, "Faster Top-k Document Retrieval Using
Block-Max Indexes"): each term keeps its largest weight per block of examples, so
blocks that cannot hold a nearer example are passed over. With all words such bounds exclude little. There
the most frequent words are set aside, and the others are summed up per example; only
examples that could still come close with the words set aside are compared in full.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlens.llm.tables import fold, labelled_sample, staged, table

WORD = re.compile(r"[^\W_]+")
STEMS = (4, 5, 6)
#: Most labelled documents learnt from, and most terms tied to the label.
SAMPLE = 8192
TERMS = 4096
NEIGHBOURS = 15
BLOCK = 64
#: Least cosine over all words at which an example counts as close.
CLOSE = 0.5
#: How many of the examples' most frequent words are set aside in that search.
FREQUENT = 2048
THRESHOLD = 0.5
FOLDS = 5
#: Hashes that tell near copies.
HASHES = 32
SCHEMA = "score double, neighbours array<bigint>, similarities array<double>"


def words_of(text: str | None) -> list[str]:
    """A text's words in lower case; texts without any share the empty word."""
    return WORD.findall((text or "").lower()) or [""]


def word_terms(word: str) -> list[str]:
    """A word's terms: itself, and its beginnings, marked by a hyphen."""
    return [word, *(f"{word[:n]}-" for n in STEMS if len(word) > n)]


class TermCounter(dict):
    """Counts the given terms of texts; the terms of each word are kept for reuse.

    A word that holds none of them has a negative number of its own.
    """

    def __init__(self, terms: list[str], keep: int = 500_000):
        super().__init__()
        self.index = {t: i for i, t in enumerate(terms)}
        self.keep = keep
        self.others = 0

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.keep:
            self.clear()
        found = tuple(self.index[t] for t in word_terms(word) if t in self.index)
        if not found:
            self.others -= 1
            found = (self.others,)
        self[word] = found
        return found

    def __call__(self, text: str | None) -> dict[int, int]:
        """How often each given term and each other word occurs in a text, by number."""
        return Counter(chain.from_iterable(map(self.__getitem__, words_of(text))))


def unit_vector(counts: dict[int, int], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Term indexes and TF-IDF weights of length 1; a text without terms has none."""
    at = np.array(sorted(counts), np.int64)
    weights = np.array([1 + math.log(counts[i]) for i in at.tolist()]) * idf[at]
    return at, weights / max(np.sqrt(weights @ weights), 1e-300) if len(at) else weights


class BlockMaxIndex:
    """Exact nearest neighbours by cosine among examples given as sparse unit vectors."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, terms: int):
        # Examples with the same strongest term share blocks, which keeps the blocks' maxima tight.
        order = sorted(range(len(ids)), key=lambda i: (vectors[i][0][vectors[i][1].argmax()] if len(vectors[i][0]) else -1, ids[i]))
        order = [i for i in order if len(vectors[i][0])]
        self.blocks = []
        self.most = np.zeros((terms, -(-len(order) // BLOCK)))
        for b in range(self.most.shape[1]):
            rows = order[b * BLOCK:(b + 1) * BLOCK]
            held = np.unique(np.concatenate([vectors[i][0] for i in rows]))
            weights = np.zeros((len(held), len(rows)))
            for k, i in enumerate(rows):
                weights[np.searchsorted(held, vectors[i][0]), k] = vectors[i][1]
            self.most[held, b] = weights.max(axis=1)
            self.blocks.append((held, weights, np.array(rows)))
        self.ids = ids

    def nearest(self, at: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest examples with a term in common; ties to smaller ids."""
        bounds = weights @ self.most[at]
        best, near = np.zeros(0, np.int64), np.zeros(0)
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or len(near) == k and bounds[b] < near[-1] - 1e-9:
                break
            held, inside, rows = self.blocks[b]
            spot = np.minimum(np.searchsorted(held, at), len(held) - 1)
            shared = held[spot] == at
            cosines = np.round(weights[shared] @ inside[spot[shared]], 9)
            best = np.concatenate([best, rows[cosines > 0]])
            near = np.concatenate([near, cosines[cosines > 0]])
            first = np.lexsort((self.ids[best], -near))[:k]
            best, near = best[first], near[first]
        return best, near


class CloseIndex:
    """Every example close to a text by cosine; examples are sparse unit vectors in the order of their ids.

    The most frequent words are set aside: what they add to a cosine is no more than the
    product of the lengths they have in the text and in the example (Cauchy and Schwarz).
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int):
        self.size = len(vectors)
        self.ends = np.cumsum([0, *(len(v[0]) for v in vectors)])
        self.at = np.concatenate([np.zeros(0, np.int64), *(v[0] for v in vectors)]).astype(np.int32)
        self.weights = np.concatenate([np.zeros(0), *(v[1] for v in vectors)]).astype(np.float32)
        rows = np.repeat(np.arange(self.size, dtype=np.int32), np.diff(self.ends))
        self.frequent = np.zeros(terms, bool)
        self.frequent[np.argsort(-np.bincount(self.at, minlength=terms), kind="stable")[:FREQUENT]] = True
        self.aside = np.sqrt(np.bincount(rows, np.where(self.frequent[self.at], self.weights, 0).astype(float) ** 2, self.size))
        # The other words list the examples that hold them.
        order = np.argsort(self.at, kind="stable")
        order = order[~self.frequent[self.at[order]]]
        self.rows, self.held = rows[order], self.weights[order]
        self.starts = np.searchsorted(self.at[order], np.arange(terms + 1))
        self.text = np.zeros(terms, np.float32)

    def nearest(self, at: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines, to five digits, of the ``k`` nearest examples that are close; ties to smaller ids."""
        frequent = self.frequent[at]
        aside, rare, rare_weights = math.sqrt((weights[frequent] ** 2).sum()), at[~frequent], weights[~frequent]
        counts = self.starts[rare + 1] - self.starts[rare]
        listed = np.arange(counts.sum()) + np.repeat(self.starts[rare] - np.cumsum(counts) + counts, counts)
        sums = np.bincount(self.rows[listed], np.repeat(rare_weights, counts) * self.held[listed], self.size)
        may = np.flatnonzero(sums + aside * self.aside >= CLOSE - 1e-4)
        self.text[at] = weights
        cosines = np.array([self.text[self.at[i:j]] @ self.weights[i:j] for i, j in zip(self.ends[may].tolist(), self.ends[may + 1].tolist())], float).round(5)
        self.text[at] = 0
        near = np.flatnonzero(cosines >= CLOSE)
        near = near[np.lexsort((may[near], -cosines[near]))[:k]]
        return may[near], np.minimum(cosines[near], 1.0)


@dataclass
class ToxicityModel:
    """Terms, their weights, and the labelled examples.

    The first ``words`` terms are the examples' words, the others word beginnings tied
    to the label. ``tied`` numbers all terms tied to it. The last of ``idf`` is for words
    that no example holds.
    """

    terms: list[str]
    words: int
    idf: np.ndarray
    tied: dict[int, int]
    tied_idf: np.ndarray
    close: CloseIndex
    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray
    plain: float  # share of label 1 among examples without any tied term

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """A text's unit vector over all words, without the places of those that no example holds."""
        at = np.fromiter(counts, np.int64, len(counts))
        weights = (1 + np.log(np.fromiter(counts.values(), np.float64, len(counts)))) * self.idf[np.maximum(at, -1)]
        weights[at >= self.words] = 0
        held = (at >= 0) & (at < self.words)
        return at[held], weights[held] / max(math.sqrt(weights @ weights), 1e-300)

    def votes(self, best: np.ndarray, near: np.ndarray, share: float, least: float) -> tuple[float, list[int], list[float]]:
        """Score, evidence ids and their cosines; ``share`` joins with weight 2, so far neighbours give no certainty."""
        votes = near**2 / (1 + least - near)
        score = (votes @ self.labels[best] + 2 * share) / (votes.sum() + 2)
        return float(min(max(score, 0.0), 1.0)), self.ids[best].tolist(), near.tolist()

    def score(self, counts: dict[int, int]) -> tuple[float, list[int], list[float]]:
        """Score, evidence ids and their cosines for a text's counts.

        Without close examples and tied terms it is the share of label 1 among examples without tied terms.
        """
        found = [(self.plain, [], [])]
        near = self.close.nearest(*self.vector(counts), NEIGHBOURS)
        if len(near[0]):
            # Nearly equal texts outvote all others that merely share common words.
            found.append(self.votes(*near, self.plain, 0.01))
        tied = {self.tied[i]: counts[i] for i in self.tied.keys() & counts.keys()}
        if tied:
            found.append(self.votes(*self.index.nearest(*unit_vector(tied, self.tied_idf), NEIGHBOURS), self.plain, 0.1))
        return max(found[1:] or found, key=lambda s: s[0])


def _without_copies(sample: DataFrame) -> DataFrame:
    """``sample`` with one document left of each group of near copies with the same label.

    Otherwise every word of a toxic text that was copied often would pass for a
    toxic word. Texts count as copies if at least half of the least hashes of
    their word pairs agree, which estimates the share of pairs in common
    (Broder, "On the Resemblance and Containment of Documents").
    """
    factors = np.random.default_rng(HASHES).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    @arrow_udf("array<long>")
    def least_pairs(texts: pa.Array) -> pa.Array:
        out = []
        for words in ((t or "").lower().split() for t in texts.to_pylist()):
            h = np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words), np.uint64, len(words))
            pairs = np.unique(h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:] if len(h) > 1 else h)
            pairs = (pairs ^ pairs >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
            pairs ^= pairs >> np.uint64(29)
            out.append([int((pairs * f >> np.uint64(2)).min()) for f in factors] if len(h) else [0] * HASHES)
        return pa.array(out, pa.list_(pa.int64()))

    text = F.xxhash64("text").alias("text_hash")
    rows = sample.select("doc_id", text, "label", least_pairs("text").alias("least")).orderBy("doc_id", "text_hash").toArrow()
    least = rows["least"].combine_chunks().flatten().to_numpy().reshape(-1, HASHES)
    first: dict[tuple[int, int, int], int] = {}
    copies = []
    for i, (label, row) in enumerate(zip(rows["label"].to_pylist(), least)):
        keys = [(label, k, h) for k, h in enumerate(row.tolist())]
        like = {first[key] for key in keys if key in first}
        if any(2 * (least[j] == row).sum() >= HASHES for j in like):
            copies.append(i)
        else:
            for key in keys:
                first.setdefault(key, i)
    found = sample.sparkSession.createDataFrame(rows.select(["doc_id", "text_hash"]).take(pa.array(copies, pa.int64())))
    return sample.withColumn("text_hash", text).join(F.broadcast(found), ["doc_id", "text_hash"], "left_anti").select("doc_id", "label", "text")


def _choose_terms(sample: DataFrame) -> list[str]:
    """The terms most strongly tied to the label, by log-likelihood ratio (Dunning's G-squared)."""

    def count(batches):
        seen, marked = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                terms = {t for w in set(WORD.findall((text or "").lower())) for t in word_terms(w)}
                seen.update(terms)
                if label:
                    marked.update(terms)
        terms = list(seen)
        for at in range(0, len(terms), 100_000):
            part = terms[at:at + 100_000]
            yield pa.RecordBatch.from_pydict({"term": part, "seen": [seen[t] for t in part], "marked": [marked[t] for t in part]})

    n, ones = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    counts = staged(sample.select("text", "label").mapInArrow(count, "term string, seen long, marked long")
                    .groupBy("term").agg(F.sum("seen").alias("seen"), F.sum("marked").alias("marked")), "toxicity")
    share = ones / max(n, 1)

    def surprise(part: Column, share: float) -> Column:
        """The part's term of the log-likelihood ratio; an empty part has none."""
        return F.when(part > 0, part * F.log(F.try_divide(part, F.col("seen") * share))).otherwise(0.0)

    strength = 2 * (surprise(F.col("marked"), share) + surprise(F.col("seen") - F.col("marked"), 1 - share))
    # With this many terms, chance alone gives less than one of such strength in ten samples.
    least = 2 * math.log(10 * max(1, counts.count()))
    return [r.term for r in counts.select("term", strength.alias("strength")).where(F.col("strength") > least)
            .orderBy(F.desc("strength"), "term").limit(TERMS).collect()]


def _words(sample: DataFrame) -> list[str]:
    """Every word of the sample."""

    def words(batches):
        for batch in batches:
            found = {w for text in batch["text"].to_pylist() for w in words_of(text)}
            yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string())})

    return sorted(sample.select("text").mapInArrow(words, "word string").distinct().toArrow()["word"].to_pylist())


def _document_frequencies(docs: DataFrame, terms: list[str]) -> np.ndarray:
    """Inverse document frequency of each term over all of ``docs``; last, that of a term of one document."""

    def count(batches):
        counter, seen, rows = TermCounter(terms), np.zeros(len(terms), np.int64), 0
        for batch in batches:
            for text in batch["text"].to_pylist():
                held = set(chain.from_iterable(map(counter.__getitem__, set(words_of(text)))))
                seen[[i for i in held if i >= 0]] += 1
            rows += batch.num_rows
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"term": [-1, *held.tolist()], "docs": [rows, *seen[held].tolist()]})

    found = docs.select("text").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    held = np.zeros(len(terms) + 1)  # the number of documents comes last, as term -1
    held[found["term"].to_numpy()] = found["docs"].to_numpy()
    return np.log((1 + max(1, held[-1])) / (1 + np.append(held[:-1], 1))) + 1


def train(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> ToxicityModel:
    """Learns from up to ``most`` labelled documents; ``labels`` holds doc_id and toxic.

    Without any labelled document every text scores 0.
    """
    sample = staged(labelled_sample(docs, labels, "toxic", most).distinct(), "toxicity")
    chosen, words = _choose_terms(_without_copies(sample)), _words(sample)
    terms = words + sorted(set(chosen) - set(words))
    idf = _document_frequencies(docs, terms)

    @arrow_udf("struct<at: array<int>, n: array<int>>")
    def terms_of(texts: pa.Array) -> pa.Array:
        counter = TermCounter(terms)
        counts = [counter(t) for t in texts.to_pylist()]
        return pa.array([{"at": list(c), "n": list(c.values())} for c in counts], pa.struct([("at", pa.list_(pa.int32())), ("n", pa.list_(pa.int32()))]))

    rows = sample.select("doc_id", "label", terms_of("text").alias("c")).select("doc_id", "label", "c.*").orderBy("doc_id", "at", "n").toArrow()
    ids, marks = rows["doc_id"].to_numpy(), rows["label"].to_numpy().astype(float)
    counts = [dict(zip(at.values.tolist(), n.values.tolist())) for at, n in zip(rows["at"], rows["n"])]
    places = {t: i for i, t in enumerate(terms)}
    tied = {places[t]: i for i, t in enumerate(chosen)}
    tied_idf = idf[list(tied)]
    vectors = [unit_vector({tied[i]: n for i, n in c.items() if i in tied}, tied_idf) for c in counts]
    plain = [i for i, v in enumerate(vectors) if not len(v[0])]
    share = float(marks.mean()) if len(ids) else 0.0
    close = CloseIndex([unit_vector({i: n for i, n in c.items() if i < len(words)}, idf) for c in counts], len(terms))
    return ToxicityModel(terms, len(words), idf, tied, tied_idf, close, BlockMaxIndex(vectors, ids, len(chosen)), ids, marks,
                         float((marks[plain].sum() + share) / (len(plain) + 1)))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """A struct of score, neighbours and similarities for each whole text; null counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @arrow_udf(SCHEMA)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        counter = TermCounter(model.terms)
        for texts in batches:
            found = [model.score(counter(t.as_py())) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.list_(pa.int64())),
                 pa.array([f[2] for f in found], pa.list_(pa.float64()))], names=["score", "neighbours", "similarities"])

    return score(text)


def trained(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """A model of ``docs``, taught by the labels outside the held-out fold."""
    labels = table(spark, data_dir, "labels")
    return train(docs, labels.where(fold("doc_id", FOLDS) != 0))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the nearest labelled examples as evidence."""
    docs = table(spark, data_dir, "documents")
    scored = docs.select("doc_id", toxicity(trained(spark, docs, data_dir), F.col("text")).alias("t"))
    return scored.select("doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), "t.score",
                         (F.col("t.score") >= THRESHOLD).cast("int").alias("predicted"), "t.neighbours", "t.similarities")

"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of words with smallest period ``p`` that holds at least two
periods and cannot be made longer. Each run is found from its Lyndon roots
(Bannai et al., "The Runs Theorem"): from every word the longest Lyndon word is
taken under some order of words and under its reverse, and extended in both
directions as far as its period holds. How far two places agree (their longest common extension,
LCE) is the depth of the lowest common ancestor of two leaves, in a suffix tree of
the text (Ukkonen, "On-line Construction of Suffix Trees") for the way forward and
in one of the reversed text for the way back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlens.llm.words import numbered, repeated

#: Fewest words of a run that is reported.
LEAST = 12
RUNS = "array<struct<start: int, length: int, period: int>>"


class SuffixTree:
    """A suffix tree of whole numbers from 1 up, with the places where neighbouring leaves part.

    ``rank`` gives each suffix its place among the leaves, which are in dictionary order.
    """

    def __init__(self, symbols: list[int]):
        edges, depths = self._grow([*symbols, 0], max(symbols, default=0) + 1)
        self._tour(edges, np.array(depths), max(symbols, default=0) + 1, len(symbols) + 1)

    @staticmethod
    def _grow(text: list[int], width: int) -> tuple[dict[int, int], list[int]]:
        """Edges by (node, first symbol) and the depth of each inner node. Leaf ``k`` has number ``-1 - k``.

        ``text`` ends in a symbol found nowhere else, so every suffix has a leaf. Suffixes
        are added in order; ``node`` and ``along`` say how much of the next one the tree holds.
        """
        edges: dict[int, int] = {}
        depths, places, links = [0], [0], [0]  # of inner nodes; a place is where a node's symbols begin in the text
        leaf = node = along = 0
        for i, symbol in enumerate(text):
            waiting = 0  # a new inner node that still needs its link
            while leaf <= i:
                depth = depths[node]
                key = node * width + text[i - along]
                child = edges.get(key)
                if child is None:
                    edges[key] = -1 - leaf
                    if waiting:
                        links[waiting] = node
                        waiting = 0
                else:
                    if child > 0 and along >= depths[child] - depth:
                        along -= depths[child] - depth
                        node = child
                        continue
                    begins = places[child] if child > 0 else -1 - child
                    met = text[begins + depth + along]
                    if met == symbol:
                        if waiting:
                            links[waiting] = node
                        along += 1
                        break
                    inner = len(depths)
                    depths.append(depth + along)
                    places.append(begins)
                    links.append(0)
                    edges[key] = inner
                    edges[inner * width + met] = child
                    edges[inner * width + symbol] = -1 - leaf
                    if waiting:
                        links[waiting] = inner
                    waiting = inner
                leaf += 1
                if node:
                    node = links[node]
                elif along:
                    along -= 1
        return edges, depths

    def _tour(self, edges: dict[int, int], depths: np.ndarray, width: int, leaves: int) -> None:
        """Walks round the tree and keeps, for constant-time answers, the depth at which the walk turns between two leaves."""
        keys, children = np.fromiter(edges.keys(), np.int64, len(edges)), np.fromiter(edges.values(), np.int64, len(edges))
        order = np.argsort(-keys)  # the walk takes the last child first from its stack
        parents, children = keys[order] // width, children[order]
        last = np.append(parents[1:] != parents[:-1], True)  # in the walk this is the first child
        turns = np.full(len(depths) + leaves, -1)  # leaves count from the end
        turns[children[~last]] = depths[parents[~last]]
        ends = np.flatnonzero(last)[::-1] + 1
        begins = np.concatenate([ends[1:], [0]])
        listed, begins, ends = children.tolist(), begins.tolist(), ends.tolist()
        walk, stack = [], [0]
        while stack:
            node = stack.pop()
            walk.append(node)
            if node >= 0:
                stack += listed[begins[node]:ends[node]]
        walk = np.array(walk)
        self.rank = np.empty(leaves, np.int64)
        self.rank[-1 - walk[walk < 0]] = np.arange(leaves)
        # Every way down to a leaf starts at a node that is not a first child, so turns and pairs of leaves match.
        low = turns[walk]
        self.least = [low[low >= 0].astype(np.int32)]
        while 1 << len(self.least) < leaves:
            step, below = 1 << len(self.least) - 1, self.least[-1]
            self.least.append(np.minimum(below[:-step], below[step:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b`` share from their start; ``a`` and ``b`` differ."""
        a, b = self.rank[a], self.rank[b]
        a, b = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(b - a)[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(self.least[k][a[at]], self.least[k][b[at] - (1 << k)])
        return found


def _next_below(ranks: list[int]) -> np.ndarray:
    """For each place the next one with a smaller rank, or the end."""
    found, open_places = [len(ranks)] * len(ranks), []
    for i, rank in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > rank:
            found[open_places.pop()] = i
        open_places.append(i)
    return np.array(found)


def maximal_runs(numbers: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run of a sequence of whole numbers from 0 up, by start, then period."""
    n = len(numbers)
    if n < 2:
        return np.zeros((0, 3), np.int64)
    symbols = (numbers + 1).tolist()
    forward, backward = SuffixTree(symbols), SuffixTree(symbols[::-1])
    ranks = forward.rank[:n]
    # A Lyndon word reaches to the next smaller suffix; under the reversed order, to the next greater one.
    i = np.tile(np.arange(n), 2)
    j = np.concatenate([_next_below(ranks.tolist()), _next_below((-ranks).tolist())])
    i, j = i[j < n], j[j < n]
    starts, ends = i - backward.common(n - i, n - j), j + forward.common(i, j)
    found = np.column_stack([starts, ends - starts, j - i])
    return np.unique(found[found[:, 1] >= 2 * found[:, 2]], axis=0)


def periodic_runs(words: list[bytes], least: int = LEAST) -> np.ndarray:
    """(start, length, period) of every run of at least ``least`` words, by start, then period.

    Within such a run every word lies in a window of ``least // 2`` words that
    occurs again in the run. So the trees are built for the stretches of such words
    only; most texts have none.
    """
    numbers = numbered(words)
    edges = np.flatnonzero(np.diff(repeated(numbers, max(1, least // 2)), prepend=False, append=False))
    found = [np.zeros((0, 3), np.int64)]
    for start, end in edges.reshape(-1, 2).tolist():
        if end - start >= least:
            runs = maximal_runs(np.unique(numbers[start:end], return_inverse=True)[1])
            found.append(runs[runs[:, 1] >= least] + [start, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by single spaces, with one period left of each run."""
    if len(runs):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
    return b" ".join(words)


def runs_column(text: Column, least: int = LEAST) -> Column:
    """A struct of ``runs`` and ``collapsed`` (in UTF-8) for each whole text."""

    @arrow_udf(f"struct<runs: {RUNS}, collapsed: binary>")
    def of(texts: pa.Array) -> pa.Array:
        found, short = [], []
        for text in texts.to_pylist():
            words = (text or b"").split()
            runs = periodic_runs(words, least)
            found.append(runs)
            short.append(collapsed(words, runs))
        columns = np.concatenate([np.zeros((0, 3), np.int64), *found]).astype(np.int32).T
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        runs = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"]))
        return pa.StructArray.from_arrays([runs, pa.array(short, pa.binary())], ["runs", "collapsed"])

    return of(text.cast("binary"))


def repetitions(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs``, repeated rows and rows without an id included.

    Words end at ASCII white space. ``runs`` lists (start, length, period) in words,
    by start, then period; ``collapsed`` is the text with one period left of each run and
    single spaces between words. Null and empty texts have no runs and an empty
    ``collapsed``. Other columns of ``docs`` do not matter.
    """
    return (docs.select("doc_id", runs_column(F.col("text"), least).alias("found"))
            .select("doc_id", "found.runs", F.col("found.collapsed").cast("string").alias("collapsed")))


def summarized(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period.
    ``exponent_milli`` says how many periods the longest run holds, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).cast("long").alias("start"),
        F.col("longest.length").cast("long").alias("length"), (-F.col("longest.period")).cast("long").alias("period"),
        F.expr("1000L * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

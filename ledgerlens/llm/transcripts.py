"""Chat transcripts parsed into turns, and turns written in one canonical form.

Transcripts mark speakers in many ways, and now and then not at all. A hidden
Markov model reads a transcript line by line: its states are who speaks and
whether the line opens a turn, and it sees each line's speaker marker and a few
features. The Viterbi path gives the turns.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

ROLES = ("system", "user", "assistant")
STATES = [(role, opens) for role in ROLES for opens in (True, False)]
MARKER = re.compile(r"^\s*(?:<\|(?:im_start\|>)?|\[|#{1,4}\s*|\*\*)?\s*([^\W\d_]{1,16})\s*(?:\|>|\]|:?\*\*:?|:|$)\s*")
CLOSING = re.compile(r"\s*<\|im_end\|>\s*$")
# Markers kept apart; rarer ones count as one.
MARKERS = 256
LINE = re.compile(r"\r\n|\r|\n")


def features(line: str) -> tuple[str, str]:
    """A line's speaker marker in lower case, if any, and its shape."""
    found = MARKER.match(line)
    text = line.strip()
    shape = "blank" if not text else "asks" if text.endswith("?") else "short" if len(text) < 40 else "long"
    return (found[1].lower() if found else "", shape)


@dataclass
class RoleModel:
    """Log probabilities of first states, of moves between states, and of what each state shows."""

    start: list[float]
    moves: list[list[float]]
    markers: list[dict[str, float]]
    shapes: list[dict[str, float]]

    def path(self, lines: list[str]) -> list[int]:
        """The most likely states of a transcript's lines (Viterbi); ties go to the earlier state."""
        best, back = [], []
        for line in lines:
            marker, shape = features(line)
            seen = [m.get(marker, m["?"]) + s[shape] for m, s in zip(self.markers, self.shapes)]
            if not back:
                best, step = [a + b for a, b in zip(self.start, seen)], [0] * len(STATES)
            else:
                step = [max(range(len(STATES)), key=lambda i, j=j: best[i] + self.moves[i][j]) for j in range(len(STATES))]
                best = [best[i] + self.moves[i][j] + seen[j] for j, i in enumerate(step)]
            back.append(step)
        at = max(range(len(STATES)), key=best.__getitem__) if best else 0
        path = []
        for step in reversed(back):
            path.append(at)
            at = step[at]
        return path[::-1]

    def turns(self, text: str | None) -> list[dict[str, str]]:
        """Role and text of each turn, without markers; none for an empty transcript."""
        lines = LINE.split(text) if text and text.strip() else []
        turns: list[tuple[str, list[str]]] = []
        for line, state in zip(lines, self.path(lines)):
            role, opens = STATES[state]
            marker = features(line)[0]
            if opens and marker and marker in self.markers[state]:
                line = line[MARKER.match(line).end():]
            if opens or not turns:
                turns.append((role, []))
            turns[-1][1].append(CLOSING.sub("", line))
        return [{"role": role, "text": "\n".join(body).strip()} for role, body in turns]


def train(lines: DataFrame) -> RoleModel:
    """Counts states, moves and features over transcripts whose lines are labelled.

    ``lines`` holds one row per transcript: an array ``lines`` of structs (text, role,
    opens) in order. Lines of other roles than ``ROLES`` are skipped. Counts are
    summed in Spark, so what is collected is as small as the model.
    """

    def count(batches):
        counts: dict[tuple[str, int, str], int] = {}
        for batch in batches:
            for transcript in batch["lines"].to_pylist():
                before = -1
                for line in transcript or []:
                    if not line or line["role"] not in ROLES:
                        continue
                    state = STATES.index((line["role"], bool(line["opens"])))
                    marker, shape = features(line["text"] or "")
                    for key in (("move", before, str(state)), ("marker", state, marker), ("shape", state, shape)):
                        counts[key] = counts.get(key, 0) + 1
                    before = state
        rows = [(*key, n) for key, n in counts.items()]
        yield pa.RecordBatch.from_pydict({c: [r[i] for r in rows] for i, c in enumerate(("kind", "state", "seen", "n"))},
                                         pa.schema([("kind", pa.string()), ("state", pa.int32()), ("seen", pa.string()), ("n", pa.int64())]))

    counts = (lines.select("lines").mapInArrow(count, "kind string, state int, seen string, n long")
              .groupBy("kind", "state", "seen").agg(F.sum("n").alias("n")))
    most = 2 * len(STATES) * MARKERS
    rows = counts.where("kind != 'marker'").collect() + counts.where("kind = 'marker'").orderBy(F.desc("n"), "seen", "state").limit(most).collect()

    def table(kind: str, state: int, values: list[str], extra: list[str] = ()) -> dict[str, float]:
        """Log shares of the values, each counted a little more often than seen."""
        seen = {r.seen: r.n for r in rows if r.kind == kind and r.state == state}
        total = sum(seen.values()) + 0.1 * (len(values) + len(extra))
        return {v: math.log((seen.get(v, 0) + 0.1) / total) for v in [*values, *extra]}

    states = [str(i) for i in range(len(STATES))]
    opening = {r.seen for r in rows if r.kind == "marker" and STATES[r.state][1] and r.n >= 3} | {""}
    shapes = ["blank", "asks", "short", "long"]
    moves = [list(table("move", i, states).values()) for i in range(-1, len(STATES))]
    return RoleModel(moves[0], moves[1:], [table("marker", i, sorted(opening), ["?"]) for i in range(len(STATES))],
                     [table("shape", i, shapes) for i in range(len(STATES))])


def turns(model: RoleModel, text: Column) -> Column:
    """The turns of each whole transcript, as an array of structs (role, text); null gives none."""
    shared = SparkSession.active().sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    @arrow_udf("array<struct<role: string, text: string>>")
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.turns(t) for t in texts.to_pylist()], kind)

    return parse(text)


def canonical(turns: Column) -> Column:
    """Turns in one text: each between start and end marks, the role on the first line."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<|im_start|>"), t["role"], F.lit("\n"), t["text"], F.lit("<|im_end|>\n"))), "")

"""Token counts that follow edits without encoding whole documents again.

A document is cut into stretches, and a segment tree over them keeps how many
characters and tokens each subtree holds. An edit is found by descending the
tree; only the stretches it touches are encoded again, widened to the next
places where no token can reach across, and the sums above them are updated.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

RANKS = "byte_bpe_50k.tiktoken"
# How texts are split before byte pairs are merged, as the vocabulary defines it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STRETCH = 1024
TREE = "struct<chars: array<int>, tokens: array<int>>"


def safe(text: str, at: int) -> bool:
    """Whether the text can be cut at a place: white space starts there, after something else.

    No part of the split pattern reaches from one to the other, so both sides
    encode as they do together.
    """
    return 0 < at < len(text) and text[at].isspace() and not text[at - 1].isspace() and text[at] not in "\x1c\x1d\x1e\x1f"


def stretches(text: str) -> list[str]:
    """The text in pieces of ``STRETCH`` characters, each up to the next safe place."""
    out, start = [], 0
    while start < len(text):
        end = start + STRETCH
        while end < len(text) and not safe(text, end):
            end += 1
        out.append(text[start:end])
        start = end
    return out


class TokenTree:
    """A text's stretches with sums of characters and tokens over subtrees.

    Node 1 is the root and the children of node ``i`` are ``2i`` and ``2i + 1``; the
    leaves fill the second half, unused ones holding 0.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> TokenTree:
        """A tree over (characters, tokens) of the stretches."""
        half = 1 << max(0, len(leaves) - 1).bit_length()
        tree = cls([0] * 2 * half, [0] * 2 * half)
        for i, (chars, tokens) in enumerate(leaves, half):
            tree.chars[i], tree.tokens[i] = chars, tokens
        for i in range(half - 1, 0, -1):
            tree.add_up(i)
        return tree

    def add_up(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def leaves(self) -> list[tuple[int, int]]:
        half = len(self.chars) // 2
        return [(c, t) for c, t in zip(self.chars[half:], self.tokens[half:]) if c]

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` (the last one for the text's end), and where it starts."""
        i, start = 1, 0
        at = min(at, self.chars[1] - 1)
        while i < len(self.chars) // 2:
            i *= 2
            if at >= start + self.chars[i]:
                start += self.chars[i]
                i += 1
        return i, start

    def edit(self, text: str, at: int, removed: int, inserted: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Replaces ``removed`` characters at ``at``; gives the new text and how many characters were encoded."""
        at = min(max(at, 0), len(text))
        removed = min(max(removed, 0), len(text) - at)
        new = text[:at] + inserted + text[at + removed:]
        if not text or not new:
            fresh = TokenTree.over([(len(s), count(s)) for s in stretches(new)])
            self.chars, self.tokens = fresh.chars, fresh.tokens
            return new, len(new)
        first, start = self.find(at)
        last, last_start = self.find(at + removed)
        end = last_start + self.chars[last] + len(new) - len(text)
        while start and not safe(new, start):  # the edit took away what kept this stretch apart
            first, start = self.find(start - 1)
        while end < len(new) and not safe(new, end):
            last, last_start = self.find(end - len(new) + len(text))
            end = last_start + self.chars[last] + len(new) - len(text)
        region = [(len(s), count(s)) for s in stretches(new[start:end])]
        if len(region) <= last - first + 1:
            for i, (chars, tokens) in zip(range(first, last + 1), region + [(0, 0)] * (last - first + 1 - len(region))):
                self.chars[i], self.tokens[i] = chars, tokens
            while first > 1:
                first, last = first // 2, last // 2
                for i in range(first, last + 1):
                    self.add_up(i)
        else:  # more stretches than before: sums are laid out anew, without encoding the others
            half = len(self.chars) // 2
            pairs = list(zip(self.chars[half:], self.tokens[half:]))
            fresh = TokenTree.over([p for p in pairs[:first - half] + region + pairs[last - half + 1:] if p[0]])
            self.chars, self.tokens = fresh.chars, fresh.tokens
        return new, end - start


@lru_cache(maxsize=1)
def _counter(shared: Broadcast) -> Callable[[str], int]:
    """Counts a text's tokens; one encoder per worker process."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, shared.value.splitlines())}
    encoding = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def _share(path: str | None) -> Broadcast:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        return SparkSession.active().sparkContext.broadcast(f.read())


def token_tree(text: Column, path: str | None = None) -> Column:
    """The segment tree of each whole text; the second entry of ``tokens`` is its token count.

    A null text counts as empty and has no tokens. ``path`` names the vocabulary's
    rank file on the driver, by default the one in TOKENIZER_DIR.
    """
    shared = _share(path)

    @arrow_udf(TREE)
    def build(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = _counter(shared)
        for texts in batches:
            trees = [TokenTree.over([(len(s), count(s)) for s in stretches(t or "")]) for t in texts.to_pylist()]
            yield _trees(trees)

    return build(text)


def _trees(trees: list[TokenTree]) -> pa.Array:
    kind = pa.list_(pa.int32())
    return pa.StructArray.from_arrays([pa.array([t.chars for t in trees], kind), pa.array([t.tokens for t in trees], kind)], names=["chars", "tokens"])


def edited(text: Column, tree: Column, edits: Column, path: str | None = None) -> Column:
    """A struct of the edited ``text``, its ``tree``, and the number of ``encoded`` characters.

    ``edits`` is an array of structs (at, removed, inserted), applied in order, each to
    the text that the ones before it left. Places beyond the text's end mean its end;
    null edits, and null parts of one, change nothing.
    """
    shared = _share(path)

    @arrow_udf(f"struct<text: string, tree: {TREE}, encoded: long>")
    def apply(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        count = _counter(shared)
        for texts, trees, edits in batches:
            out, after, encoded = [], [], []
            for text, tree, changes in zip(texts.to_pylist(), trees.to_pylist(), edits.to_pylist()):
                text, tree, total = text or "", TokenTree(tree["chars"], tree["tokens"]), 0
                for e in changes or []:
                    if e:
                        text, n = tree.edit(text, e["at"] or 0, e["removed"] or 0, e["inserted"] or "", count)
                        total += n
                out.append(text)
                after.append(tree)
                encoded.append(total)
            yield pa.StructArray.from_arrays([pa.array(out, pa.string()), _trees(after), pa.array(encoded, pa.int64())], names=["text", "tree", "encoded"])

    return apply(text, tree, edits)

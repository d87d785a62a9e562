"""Byte-pair encoding as a deterministic automaton whose arcs are tokens.

The automaton has one state per token (the token read last) and a start state.
It starts out accepting every sequence of single symbols. Merges are then added
in rank order, each as one gadget: after ``merge(u, v) -> w``

* ``w`` may follow whatever ``u`` could follow, and leads where ``v`` led,
* ``v`` may no longer follow ``u``.

What remains in the end is exactly one accepted path per word, and that path is
the word's byte-pair encoding. Encoding a word is therefore a walk over a table
of allowed arcs, without searching for the best merge; decoding emits the
labels of the arcs.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable

import numpy as np
import regex

# White space as Unicode defines it (the White_Space property).
SPACES = "\t-\r \x85\xa0  -     　"

# Longer words are encoded without keeping the states of their beginnings.
LONG_WORD = 64


def byte_symbols() -> list[str]:
    """One printable character per byte, as byte-level vocabularies write them.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in byte order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def compile_merges(vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str) -> np.ndarray:
    """The arcs the merges forbid, as a bit table.

    Bit ``p`` of row ``x`` is set if token ``x`` may not follow token ``p``.
    Tokens that end a word have no successor, so only the others have a bit;
    ``inner_numbers`` gives its position.
    """
    number = inner_numbers(vocab, suffix)
    size = 1 + max(vocab.values(), default=0)
    table = np.zeros((size, (len(number) + 7) // 8), np.uint8)
    for left, right in merges:
        u, v, w = vocab[left], vocab[right], vocab[left + right]
        if w in number:  # w leads where v led before this merge
            byte, bit = divmod(number[w], 8)
            from_byte, from_bit = divmod(number[v], 8)
            table[:, byte] |= ((table[:, from_byte] >> from_bit) & 1) << bit
        table[v, number[u] >> 3] |= 1 << (number[u] & 7)
        table[w] |= table[u]  # w may follow whatever u may follow
    return table


def shared_rows(table: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Tokens with equal rows share one: the row number of each token, and the rows."""
    seen: dict[bytes, int] = {}
    row_of = [seen.setdefault(row.tobytes(), len(seen)) for row in table]
    return row_of, np.frombuffer(b"".join(seen), np.uint8).reshape(len(seen), -1)


def inner_numbers(vocab: dict[str, int], suffix: str) -> dict[int, int]:
    """Consecutive numbers for the tokens that do not end a word."""
    return {i: k for k, i in enumerate(sorted(i for t, i in vocab.items() if not t.endswith(suffix)))}


class Memo(dict):
    """Values of a function, worked out once per key while they are in use.

    After ``keep`` new keys, those not asked for since the last time are forgotten.
    """

    def __init__(self, make: Callable, keep: int):
        super().__init__()
        self.make, self.keep, self.older = make, keep, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.keep:
            self.older = self.copy()
            self.clear()
        self[key] = value
        return value


class WordTokenizer:
    """Encodes and decodes texts with a word-end byte-pair vocabulary.

    ``spec`` is the parsed JSON of the vocabulary file: NFC, white space and
    lower-case normalization, a split pattern, byte-level symbols, and merges
    whose last symbol of a word carries a suffix. Nulls count as empty texts.
    Encodings of words and of stretches between spaces are kept for reuse, up to
    about twice ``keep`` of each.
    """

    def __init__(self, spec: dict, table: tuple[list[int], np.ndarray] | None = None, keep: int = 200_000):
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        vocab = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.row_of, rows = table or shared_rows(compile_merges(vocab, merges, self.suffix))
        self.rows, self.width = memoryview(rows.reshape(-1)), rows.shape[1]
        self.number = inner_numbers(vocab, self.suffix)
        self.inner = {t: i for t, i in vocab.items() if i in self.number}
        self.last = {t.removesuffix(self.suffix): i for t, i in vocab.items() if i not in self.number}
        self.longest = max(map(len, [*self.inner, *self.last]), default=0)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.labels = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", SPACES))
        self.symbols = {b: s for b, s in enumerate(byte_symbols())}
        self.packed = {i: i.to_bytes(4, "little") for i in self.labels}
        self.keep = keep
        self.known_words = Memo(self.word, keep)
        self.known_chunks = Memo(self.chunk, keep)
        self.known_counts = Memo(self.count_chunk, keep)
        self.states: dict[str, int] = {}

    def follows(self, state: int, x: int) -> bool:
        """Whether an arc ``x`` leaves the state reached by token ``state``."""
        k = self.number[state]
        return not self.rows[self.row_of[x] * self.width + (k >> 3)] >> (k & 7) & 1

    def reached(self, prefix: str) -> int:
        """The state after a word's beginning: its only accepted path ends in this token."""
        state = self.states.get(prefix)
        if state is None:
            n = len(prefix)
            for i in range(max(0, n - self.longest), n):
                state = self.inner.get(prefix[i:])
                if state is not None and (not i or self.follows(self.reached(prefix[:i]), state)):
                    break
            self.states[prefix] = state
        return state

    def encode_symbols(self, word: str) -> list[int]:
        """Token ids of one word given in byte symbols, by walking the automaton."""
        n = len(word)
        if n > LONG_WORD:
            return self.encode_long(word)
        for i in range(max(0, n - self.longest), n):
            x = self.last.get(word[i:])
            if x is not None and (not i or self.follows(self.reached(word[:i]), x)):
                break
        ids = [x]
        while i:
            ids.append(x := self.reached(word[:i]))
            i -= len(self.labels[x])
        return ids[::-1]

    def encode_long(self, word: str) -> list[int]:
        """The same walk from left to right, in time and memory linear in the word's length."""
        n = len(word)
        token, before = [-1] * (n + 1), [0] * (n + 1)  # the state at each position, and where it began
        for j in range(1, n + 1):
            arcs = self.inner if j < n else self.last
            for i in range(max(0, j - self.longest), j):
                x = arcs.get(word[i:j])
                if x is not None and (not i or self.follows(token[i], x)):
                    token[j], before[j] = x, i
                    break
        ids = []
        while n:
            ids.append(token[n])
            n = before[n]
        return ids[::-1]

    def word(self, word: str) -> tuple[bytes, str]:
        """Ids (32-bit little-endian) and joined arc labels of one word."""
        if len(self.states) >= self.keep:
            self.states.clear()
        ids = self.encode_symbols("".join([self.symbols[b] for b in word.encode()]))
        return b"".join([self.packed[x] for x in ids]), self.decode(ids)

    def chunk(self, chunk: str) -> tuple[bytes, str]:
        """Ids and joined arc labels of a text's stretch between spaces."""
        words = [self.known_words[w] for w in self.words.findall(chunk)]
        return b"".join([ids for ids, _ in words]), " ".join([labels for _, labels in words])

    def count_chunk(self, chunk: str) -> int:
        return sum([len(self.known_words[w][0]) for w in self.words.findall(chunk)]) // 4

    def parts(self, text: str | None) -> list[str]:
        """The text cut at special marks, which are parts of their own."""
        text = text or ""
        return self.marks.split(text) if self.marks and any(m in text for m in self.special) else [text]

    def chunks(self, part: str) -> list[str]:
        """The stretches between spaces of a normalized part; some may be empty."""
        # Lower-casing goes character by character: a final sigma stays a plain one.
        return unicodedata.normalize("NFC", part).replace("Σ", "σ").lower().replace("\n", " ").split(" ")

    def pieces(self, text: str | None) -> list[tuple[bytes, str]]:
        """Ids and labels of each stretch and special mark of a text, in order."""
        known, out = self.known_chunks, []
        for part in self.parts(text):
            if part in self.special:
                out.append((self.special[part].to_bytes(4, "little"), part))
            else:
                out += [known[c] for c in self.chunks(part) if c]
        return out

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text."""
        return np.frombuffer(b"".join(ids for ids, _ in self.pieces(text)), "<u4")

    def count(self, text: str | None) -> int:
        """Number of tokens of a text."""
        count = self.known_counts.__getitem__
        return sum([1 if part in self.special else sum(map(count, self.chunks(part))) for part in self.parts(text)])

    def decode(self, ids) -> str:
        """The labels of the arcs, separated by spaces (word-end marks included)."""
        return " ".join([self.labels[int(i)] for i in ids])


def read_spec(path: str) -> dict:
    with open(path, encoding="utf-8") as f:
        return json.load(f)

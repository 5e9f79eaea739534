"""Token counts by byte-pair encoding compiled to a deterministic transducer.

Merging pairs by rank looks at a whole word at once, yet the result can be read from left to right:
every prefix of a word has one last token, and which one depends only on the last tokens at the few
places where a longer token could still have begun. These make up the transducer's state. Each
transition carries how many tokens the new byte adds to the count or takes from it, so a word's
count is the sum along its path. States are compiled when a text first needs them.

White space after other characters always begins a new word, whatever stands before. There every
state meets in the start state, so the maps of the chunks cut there are constant and their counts
combine by adding, in any order. Long texts are counted in such chunks.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Word pattern of byte-level vocabularies: contractions, letters, numbers, other characters, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CHUNK_EDGE = regex.compile(r"(?<=\S)(?=\s)")
CHUNK_CHARS = 1 << 16
#: Compiled transitions and remembered words that one Python worker holds before it starts afresh.
KEPT = 600_000


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, as letter: byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenCounter:
    """Counts tokens of a byte-level byte-pair vocabulary in the ``tokenizers`` JSON format."""

    def __init__(self, spec: dict):
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = [(as_bytes(a), as_bytes(b)) for a, b in merges]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in pairs}
        self.begins = {t[:k] for t in self.tokens for k in range(1, len(t))}
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.parts = {a + b: (a, b) for a, b in pairs}
        self.edges: tuple[dict, dict] = ({}, {})
        self.words: dict[str, int] = {}
        self.clear()

    def clear(self) -> None:
        self.start = State(((b"", b"", 0),))
        self.states = {self.start.key: self.start}
        self.moves = 0

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The pieces that merging puts at a token's start (``side`` 0) or end (1), each with the rank at which it grows."""
        known = self.edges[side].get(token)
        if known is None:
            known, piece, grows = [], token, len(self.ranks)
            while piece in self.parts:
                known.append((piece, grows))
                grows = self.ranks[self.parts[piece]]
                piece = self.parts[piece][side]
            known = self.edges[side][token] = [(piece, grows), *reversed(known)]
        return known

    def stands(self, before: bytes, token: bytes) -> bool:
        """Whether two neighbouring tokens stay apart: no pair across their border merges before its pieces grow."""
        if not before:
            return True
        left, right = self.edge(before, 1), self.edge(token, 0)
        never, i, j = len(self.ranks), 0, 0
        while True:
            (a, a_grows), (b, b_grows) = left[i], right[j]
            rank = self.ranks.get((a, b), never)
            if rank < a_grows and rank <= b_grows and rank < never:
                return False
            if a_grows == b_grows == never:
                return True
            if a_grows <= b_grows:
                i += 1
            else:
                j += 1

    def compile(self, state: State, byte: int) -> tuple[State, int]:
        """The state after one more byte and the tokens it adds to the count."""
        grown = [(begun + bytes([byte]), before, count) for begun, before, count in state.key]
        last, total = next((t, c + 1) for t, before, c in grown if t in self.tokens and self.stands(before, t))
        key = (*((t, before, c - total) for t, before, c in grown if t in self.begins), (b"", last, 0))
        after = self.states.get(key)
        if after is None:
            after = self.states[key] = State(key)
        self.moves += 1
        state.moves[byte] = (after, total)
        return after, total

    def word(self, text: str) -> int:
        """Tokens of one word."""
        state, total = self.start, 0
        for byte in text.encode():
            move = state.moves.get(byte)
            state, added = move if move is not None else self.compile(state, byte)
            total += added
        return total

    def plain(self, text: str) -> int:
        """Tokens of a text without special strings, chunk by chunk."""
        total, at, words = 0, 0, self.words
        while at < len(text):
            edge = CHUNK_EDGE.search(text, at + CHUNK_CHARS) if len(text) - at > CHUNK_CHARS else None
            stop = edge.start() if edge else len(text)
            for word in WORDS.findall(text, at, stop):
                count = words.get(word)
                if count is None:
                    if self.moves >= KEPT:
                        self.clear()
                    if len(words) >= KEPT:
                        words.clear()
                    count = self.word(word)
                    if len(word) < 64:
                        words[word] = count
                total += count
            at = stop
        return total

    def count(self, text: str) -> int:
        """Tokens of a text; each special string in it is one token."""
        if self.split is None or not any(s in text for s in self.special):
            return self.plain(text)
        parts = self.split.split(text)
        return len(parts) - 1 + sum(map(self.plain, parts))


class State:
    """Where a token may have begun: its bytes so far, the token before it, and the count there less the count here."""

    __slots__ = ("key", "moves")

    def __init__(self, key: tuple[tuple[bytes, bytes, int], ...]):
        self.key = key
        self.moves: dict[int, tuple[State, int]] = {}


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The vocabulary's transducer, compiled once in each Python worker."""
    with open(path, encoding="utf-8") as file:
        return TokenCounter(json.load(file))


def count_tokens(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text: ``id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``vocabulary`` is the path of a byte-level vocabulary on every machine, by default
    ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR. A null text counts as empty and has 0.
    Every input row gives a row; an empty table gives none.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(path).count
        for batch in batches:
            tokens = [count(text) if text else 0 for text in (x.as_py() for x in batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens, pa.int64())], names=["id", "n_bytes", "n_tokens"])

    text = F.col(text_col).cast("string")
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), text.alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")

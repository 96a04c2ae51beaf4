"""Token counts by greedy longest match, in time linear in the text.

A word is cut into the longest vocabulary piece that starts it, then the longest one that goes
on, and so on.  Pieces that start a word and pieces that continue one lie in one trie.  Each
node knows how many pieces are finished when no longer match is possible there, and the node
at which the rest goes on.  A walk along the word then adds up counts; no piece is built.
"""

from __future__ import annotations

import json
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackweave.llm.byte_pairs import byte_alphabet
from trackweave.llm.common import BoundedCache

WORDS = 500_000


class PieceCounter:
    """Counts greedy pieces over a byte-level vocabulary, in which a leading space starts a word.

    A word that the vocabulary can't cover counts as one token.
    """

    def __init__(self, vocabulary: list[bytes]):
        self.next: dict[int, int] = {}  # node * 256 + byte -> node
        self.end: set[int] = set()
        parent: list[tuple[int, int]] = [(-1, -1), (-1, -1)]  # nodes 0: start of a word, 1: within one
        for piece in vocabulary:
            node = 0 if piece.startswith(b" ") else 1
            for byte in piece:
                after = self.next.get(node * 256 + byte)
                if after is None:
                    after = self.next[node * 256 + byte] = len(parent)
                    parent.append((node, byte))
                node = after
            self.end.add(node)
        self.rest: list[int | None] = [None] * len(parent)
        self.done = [0] * len(parent)
        depth = [0] * len(parent)
        for node, (before, _) in enumerate(parent[2:], 2):  # a node always comes after its parent
            depth[node] = depth[before] + 1
        for node in sorted(range(2, len(parent)), key=depth.__getitem__):
            before, byte = parent[node]
            if node in self.end:
                self.rest[node], self.done[node] = 1, 1
                continue
            at, done = self.rest[before], self.done[before]
            while at is not None and at * 256 + byte not in self.next:
                at, done = self.rest[at], done + self.done[at]
            if at is not None:
                self.rest[node], self.done[node] = self.next[at * 256 + byte], done
        self.of_word = BoundedCache(self.count_word, WORDS)

    def count_word(self, word: bytes) -> int:
        node, count, after = 0, 0, self.next
        for byte in b" " + word:
            while (onward := after.get(node * 256 + byte)) is None:
                count += self.done[node]
                node = self.rest[node]
                if node is None:
                    return 1
            node = onward
        while node != 1:
            count += self.done[node]
            node = self.rest[node]
            if node is None:
                return 1
        return count

    def count(self, text: str) -> int:
        return sum(map(self.of_word.__getitem__, text.encode().split()))


@lru_cache(maxsize=2)
def piece_counter(content: str) -> PieceCounter:
    letters = byte_alphabet()
    return PieceCounter([bytes(map(letters.__getitem__, token)) for token in json.loads(content)["model"]["vocab"]])


def count_pieces(text: Column, content: str) -> Column:
    """Greedy word pieces in a text by the vocabulary of this tokenizer file; null gives null."""

    @F.arrow_udf(T.LongType())
    def count_texts(texts: pa.Array) -> pa.Array:
        counter = piece_counter(content)
        return pa.array([None if text is None else counter.count(text) for text in texts.to_pylist()], pa.int64())

    return count_texts(text)

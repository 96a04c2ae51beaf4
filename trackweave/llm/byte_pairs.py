"""Byte-pair encoding and decoding by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one encoding, so it has exactly one last token.
Left to right, each position takes the vocabulary token that ends there (found by an
automaton over the vocabulary) and that can follow the last token of the prefix before it.
Whether two tokens can stand side by side depends on these two alone: undoing their merges,
latest first, must never uncover a merge across the border that would have come earlier.
Following the stored tokens back from the end gives the ids, the same ones that applying the
merges in rank order gives.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from trackweave.llm.common import BoundedCache, in_groups
from trackweave.llm.pieces import Spelling

#: Entries of each cache in a worker: chunks of text, their pieces, pairs of tokens, and
#: steps of the automaton.
CHUNKS, PIECES, PAIRS, MOVES = 100_000, 800_000, 500_000, 500_000
#: Letters and numbers up to code point 0x24F, for texts that need no Unicode tables.
LATIN_LETTERS, LATIN_NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾"
#: Splits as byte-level tokenizers do: contractions, then words, numbers and signs with a space before them.
LATIN_PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LATIN_LETTERS}]+| ?[{LATIN_NUMBERS}]+"
                          rf"| ?[^ \n{LATIN_LETTERS}{LATIN_NUMBERS}]+|[ \n]+(?![^ \n])|[ \n]+")
#: Characters that the pattern above splits rightly: no control signs and no rare white space.
LATIN_ONLY = re.compile("[\n -~¡-ɏ]*")


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for the 256 bytes in vocabulary files of byte-level tokenizers.

    Printable bytes stand for themselves; the others follow from code point 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """Encodes and decodes text as the tokenizer file says.

    Special tokens found in a text become their ids, as the tokenizers library does by default.
    """

    def __init__(self, content: str):
        spec = json.loads(content)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = byte_alphabet()
        raw = {token: bytes(letters[c] for c in token) for token in vocabulary}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        if any(" " in token for token in self.special):
            raise ValueError("special tokens that contain a space are not supported")
        self.pieces = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, i in vocabulary.items():
            self.pieces[i] = raw[token]
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        self.spelling = Spelling(self.pieces)
        self.rank_of_pair: dict[tuple[int, int], int] = {}
        self.made_by: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(merges):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            parts = vocabulary[left], vocabulary[right]
            self.rank_of_pair[parts] = rank
            self.made_by.setdefault(vocabulary[left + right], (rank, *parts))
        self.id_of = {raw[token].decode("latin-1"): i for token, i in vocabulary.items() if len(raw[token]) == 1 or i in self.made_by}
        self.begun = {token[:size] for token in self.id_of for size in range(len(token) + 1)}
        self.moves = BoundedCache(self._move, MOVES)
        self.splitter = Tokenizer.from_str(content).pre_tokenizer
        self.letters = letters
        self.at_special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.fits = BoundedCache(lambda pair: self._fits(*pair), PAIRS)
        self.after_space = BoundedCache(self._chunk, CHUNKS)
        self.of_piece = BoundedCache(lambda piece: array("i", self.encode_piece(piece.encode().decode("latin-1"))).tobytes(), PIECES)
        self.read, self.last, self.states = "", [], [""]  # the piece encoded last: its bytes, and token and state after each

    def _move(self, read: str) -> tuple[str, list[tuple[int, int]]]:
        """One step of the automaton over the vocabulary, from a state (what it has read) and a byte.

        The new state is the longest suffix that begins a token.  With it come the tokens that end
        here and their sizes, longest first.
        """
        state = next(read[at:] for at in range(len(read) + 1) if read[at:] in self.begun)
        return state, [(self.id_of[state[at:]], len(state) - at) for at in range(len(state)) if state[at:] in self.id_of]

    def _fits(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two tokens that stand side by side."""
        before = len(self.rank_of_pair)  # a merge across must come before this rank
        while True:
            across = self.rank_of_pair.get((left, right))
            if across is not None and across < before:
                return False
            made_left, made_right = self.made_by.get(left), self.made_by.get(right)
            if made_left is None and made_right is None:
                return True
            if made_right is None or made_left is not None and made_left[0] > made_right[0]:
                before, left = made_left[0], made_left[2]
            else:  # of equal merges the left one comes first, so an equal one across wins too
                before, right = made_right[0] + 1, made_right[1]

    def encode_piece(self, piece: str) -> list[int]:
        """The ids of one piece, given as a character per byte, within which any neighbours may merge.

        What is known of the piece before holds for the prefix that both share.
        """
        same = 0
        for here, before in zip(piece, self.read):
            if here != before:
                break
            same += 1
        last, states = self.last, self.states
        del last[same:], states[same + 1:]
        self.read, state = piece, states[same]
        fits, moves = self.fits, self.moves
        for end in range(same, len(piece)):
            state, tokens = moves[state + piece[end]]
            states.append(state)
            for token, size in tokens:
                if end < size or fits[last[end - size], token]:
                    last.append(token)
                    break
        ids, end = [], len(piece) - 1
        while end >= 0:
            ids.append(last[end])
            end -= len(self.pieces[last[end]])
        return ids[::-1]

    def _split(self, text: str) -> list[int]:
        """Ids of a text in full: special tokens first, then the library's own pieces."""
        ids, at = [], 0
        found = self.at_special.finditer(text) if self.at_special else ()
        for start, end in [*(m.span() for m in found), (len(text), len(text))]:
            for piece, _ in self.splitter.pre_tokenize_str(text[at:start]) if start > at else ():
                ids += self.encode_piece(bytes(map(self.letters.__getitem__, piece)).decode("latin-1"))
            if end > start:
                ids.append(self.special[text[start:end]])
            at = end
        return ids

    def _chunk(self, chunk: str) -> bytes:
        """Ids, as bytes, of what stands between two single spaces, with the space before it."""
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            raise LookupError("spaces in a row belong together")
        chunk = " " + chunk
        if self._is_plain(chunk):
            return b"".join(map(self.of_piece.__getitem__, LATIN_PIECES.findall(chunk)))
        return array("i", self._split(chunk)).tobytes()

    def _is_plain(self, text: str) -> bool:
        """Whether a text has neither rare characters nor special tokens, so that it is split without Unicode tables."""
        return LATIN_ONLY.fullmatch(text) is not None and not (self.special and self.at_special.search(text))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as 32-bit integers.

        Pieces not yet known are encoded in order, as neighbours then share long prefixes.
        """
        found = [LATIN_PIECES.findall(text) if self._is_plain(text) else None for text in texts]
        for piece in sorted(set().union(*filter(None, found)).difference(self.of_piece)):
            self.of_piece[piece]
        return [self._encode_words(text) if pieces is None else b"".join(map(self.of_piece.__getitem__, pieces))
                for text, pieces in zip(texts, found)]

    def _encode_words(self, text: str) -> bytes:
        """Ids of a text with rare characters.

        No piece reaches past a single space between two words, so words are encoded one by one and
        remembered; texts with spaces in a row are split in full.
        """
        first, *rest = text.split(" ")
        try:
            if first[-1:].isspace():
                raise LookupError
            return array("i", self._split(first)).tobytes() + b"".join(map(self.after_space.__getitem__, rest))
        except LookupError:
            return array("i", self._split(text)).tobytes()


@lru_cache(maxsize=2)
def byte_pairs(content: str) -> BytePairs:
    """One encoder per tokenizer and worker."""
    return BytePairs(content)


def encode(text: Column, content: str) -> Column:
    """Token ids of a text column by the tokenizer file with this content; null gives null."""

    @F.arrow_udf(T.ArrayType(T.IntegerType(), False))
    def encode_texts(texts: pa.Array) -> pa.Array:
        codec = byte_pairs(content)
        rows = [ids for group in in_groups(texts.to_pylist()) for ids in codec.encode_all([text or "" for text in group])]
        ends = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
        values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(rows))])
        return pa.ListArray.from_arrays(pa.array(ends), values, mask=texts.is_null())

    return encode_texts(text)


def decode(ids: Column, content: str) -> Column:
    """The text that token ids stand for; broken UTF-8 gives replacement characters, null null."""

    @F.arrow_udf(T.StringType())
    def decode_ids(rows: pa.Array) -> pa.Array:
        return byte_pairs(content).spelling.spell(rows)

    return decode_ids(ids)

"""SentencePiece encoding that keeps track of where every token came from, and decoding.

A text is first normalised: the model's compiled character map gives the longest rule that
matches at each position, and each character it puts out remembers the byte of the source where
the rule began.  The sentencepiece library, with its own normaliser switched off, merges the
normalised characters.  A piece then covers the source bytes from the origin of its first character to the origin of the
character after its last, so the spans of all pieces lie side by side.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

from trackweave.llm.common import BoundedCache
from trackweave.llm.pieces import Spelling

#: Stands for a space inside pieces.
SPACE = "▁"
#: Chunks of source text whose normal form a worker remembers.
CHUNKS = 100_000
Kind = proto.ModelProto.SentencePiece


class CharacterMap:
    """The compiled rules of a model: a double-array trie of source strings and their replacements.

    A unit of the trie holds its own label in the low byte, the way to its children above bit 10
    (in steps of 256 if bit 9 is set) and in bit 8 whether a rule ends here.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    @staticmethod
    def _children(unit: int) -> int:
        return unit >> 10 << (8 if unit >> 9 & 1 else 0)

    def longest(self, source: bytes, at: int) -> tuple[int, str] | None:
        """Bytes taken by the longest rule that matches at a position, and what it puts there."""
        node, found = self._children(self.units[0]), None
        for end in range(at, len(source)):
            node ^= source[end]
            unit = self.units[node]
            if unit & 0x800000FF != source[end]:
                break
            node ^= self._children(unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        start = found[1]
        return found[0], self.replacements[start:self.replacements.index(b"\0", start)].decode()


def utf8_sizes(text: str) -> np.ndarray:
    """Bytes that each character of a text takes in UTF-8."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)


class SentencePieces:
    """Encodes and decodes text as a byte-pair model file of the sentencepiece library says."""

    def __init__(self, model: bytes):
        spec = proto.ModelProto.FromString(model)
        pieces, rules = spec.pieces, spec.normalizer_spec
        if spec.trainer_spec.model_type != proto.TrainerSpec.BPE or not spec.trainer_spec.byte_fallback:
            raise ValueError("only byte-pair models that spell unknown characters in bytes are supported")
        if any(p.type == Kind.USER_DEFINED for p in pieces):
            raise ValueError("pieces defined by the user are not supported")
        if rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep all spaces are supported")
        self.map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.prefixed = rules.add_dummy_prefix
        spoken = {Kind.NORMAL: lambda p: p.replace(SPACE, " ").encode(), Kind.BYTE: lambda p: bytes([int(p[1:-1], 16)]),
                  Kind.UNKNOWN: lambda p: spec.trainer_spec.unk_surface.encode(), Kind.CONTROL: lambda p: b""}
        self.spelling = Spelling([spoken[p.type](p.piece) for p in pieces],
                                 np.array([self.prefixed and p.type == Kind.NORMAL and p.piece.startswith(SPACE) for p in pieces]))
        self.letters = np.array([len(p.piece) if p.type == Kind.NORMAL else 0 for p in pieces])
        self.byte = np.array([int(p.piece[1:-1], 16) if p.type == Kind.BYTE else -1 for p in pieces])
        self.of_chunk = BoundedCache(self._chunk, CHUNKS)
        rules.Clear()
        rules.name, rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces = "identity", False, False, False
        self.merger = SentencePieceProcessor(model_proto=spec.SerializeToString())

    def _chunk(self, chunk: str) -> tuple[str, np.ndarray]:
        """A chunk by the character map, and the source byte where the rule for each character began."""
        source, at, out, origins = chunk.encode(), 0, [], []
        while at < len(source):
            own = 1 + (source[at] >= 0xC0) + (source[at] >= 0xE0) + (source[at] >= 0xF0)
            taken, put = self.map.longest(source, at) or (own, source[at:at + own].decode())
            out.append(put)
            origins += [at] * len(put)
            at += taken
        return "".join(out), np.array(origins, np.int64)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and the source byte behind each of its characters and its end."""
        if self.map is None:
            out, origins = text, np.concatenate([[0], np.cumsum(utf8_sizes(text))])
        else:  # no rule reaches over a space between other characters
            chunks = re.findall(" *[^ ]+| +", text)
            starts = np.cumsum([0, *(len(chunk.encode()) for chunk in chunks)])
            mapped = [self.of_chunk[chunk] for chunk in chunks]
            out = "".join(put for put, _ in mapped)
            origins = np.concatenate([*(start + own for start, (_, own) in zip(starts, mapped)), starts[-1:]])
        if self.prefixed and text:
            out, origins = " " + out, np.concatenate([[0], origins])
        return out.replace(" ", SPACE), origins

    def covered(self, ids: np.ndarray) -> np.ndarray:
        """How many normalised characters each piece covers; of the bytes that spell a character only the last covers it."""
        byte = self.byte[ids]
        more = np.append((byte[1:] >= 0x80) & (byte[1:] < 0xC0), False)  # the next piece goes on with the character
        return np.where(byte >= 0, ~more, self.letters[ids])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and the source bytes where the first piece starts and where each one ends."""
        normal, origins = self.normalise(text)
        ids = np.array(self.merger.encode(normal), np.int32)
        return ids, origins[np.concatenate([[0], np.cumsum(self.covered(ids))])].astype(np.int32)


@lru_cache(maxsize=2)
def sentence_pieces(model: bytes) -> SentencePieces:
    """One codec per model and worker."""
    return SentencePieces(model)


def encode(text: Column, model: bytes) -> Column:
    """Ids of a text by a model file's content, and the source bytes of every piece.

    A struct of two arrays: ``ids``, and ``borders`` with one entry more, where piece i covers the
    UTF-8 bytes from ``borders[i]`` to ``borders[i + 1]`` (an empty span for all but the last byte of
    a character spelled in bytes).  An empty text has no ids and the border 0; null gives null.
    """
    integers = T.ArrayType(T.IntegerType(), False)

    @F.arrow_udf(T.StructType([T.StructField("ids", integers), T.StructField("borders", integers)]))
    def encode_texts(texts: pa.Array) -> pa.Array:
        codec = sentence_pieces(model)
        rows = [codec.encode(text or "") for text in texts.to_pylist()]
        sizes = np.array([len(ids) for ids, _ in rows], np.int64)

        def lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values, pa.int32()))

        none = np.empty(0, np.int32)
        ids = lists(np.concatenate([none, *(ids for ids, _ in rows)]), sizes)
        borders = lists(np.concatenate([none, *(own for _, own in rows)]), sizes + 1)
        return pa.StructArray.from_arrays([ids, borders], ["ids", "borders"], mask=texts.is_null())

    return encode_texts(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text that ids stand for, without the space that encoding put before it; null gives null."""

    @F.arrow_udf(T.StringType())
    def decode_ids(rows: pa.Array) -> pa.Array:
        return sentence_pieces(model).spelling.spell(rows)

    return decode_ids(ids)

"""Packing token sequences into training windows by non-negative least squares.

Tokens are packed in blocks as they stream through a task, so nothing is shuffled and memory is
bounded.  In a block:

1. documents longer than a window give full windows; what remains of each is a piece;
2. piece lengths, in classes, form a histogram.  All combinations of at most three classes that
   fill a window are listed, and non-negative least squares finds how often to repeat each so
   that together they use up the histogram;
3. the counts are rounded down and the pieces placed.  Left-over pieces go into the remaining
   gaps, longest first, and are cut where they don't fit;
4. the last, partly filled window is split into windows whose lengths are powers of two, which
   need no padding.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from trackweave.llm.byte_pairs import LATIN_LETTERS, LATIN_NUMBERS, byte_alphabet
from trackweave.llm.common import BoundedCache, prepare_workers

#: Tokens packed together, and classes of lengths in a window.
BLOCK_TOKENS, CLASSES = 1_000_000, 64
#: A gap smaller than this stays padding: a shorter scrap of text isn't worth a piece.
LEAST_PIECE = 8
#: Sequence ids of a task start at its number times this.
IDS_PER_TASK = 1 << 33

WORDS, CHUNKS = 150_000, 50_000
#: Characters whose lower case and normal form are simple, and how this kind of tokenizer splits them.
LATIN_ONLY = re.compile("[\n -~¡-ÿ]*")
LATIN_PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LATIN_LETTERS}]+|[{LATIN_NUMBERS}]|[^ \n{LATIN_LETTERS}{LATIN_NUMBERS}]+")
PACKED = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class WordIds:
    """Token ids of a text by the tokenizers library, with every distinct word encoded once.

    Right for lower-case tokenizers that drop white space, like the word_bpe files: no token then
    reaches past a space, and special tokens start with ``<|``.
    """

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.letters = {byte: letter for letter, byte in byte_alphabet().items()}
        self.of_word = BoundedCache(self._word, WORDS)
        self.of_chunk = BoundedCache(self._chunk, CHUNKS)

    def _encode(self, chunk: str) -> bytes:
        return np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, piece: str) -> bytes:
        """What needs no more normalising or splitting only goes through the tokenizer's merges."""
        tokens = self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))
        return np.array([token.id for token in tokens], "<u4").tobytes()

    def _plain(self, text: str) -> bytes | None:
        """Ids of plain Latin text, which is lower-cased and split here; None for any other."""
        if LATIN_ONLY.fullmatch(text) and "<|" not in text:
            return b"".join(map(self.of_word.__getitem__, LATIN_PIECES.findall(text.lower())))
        return None

    def _chunk(self, chunk: str) -> bytes:
        ids = self._plain(chunk)
        return self._encode(chunk) if ids is None else ids

    def encode(self, text: str) -> bytes:
        """Only words with other characters go through the whole library."""
        ids = self._plain(text)
        return b"".join(map(self.of_chunk.__getitem__, text.split(" "))) if ids is None else ids


@lru_cache(maxsize=2)
def word_ids(content: str) -> WordIds:
    return WordIds(content)


def encode_words(text: Column, content: str, end_id: int) -> Column:
    """A text's token ids and the end id, as little-endian unsigned 32-bit integers; null counts as empty."""

    @F.arrow_udf(T.BinaryType())
    def encode_texts(texts: pa.Array) -> pa.Array:
        codec, end = word_ids(content), np.array([end_id], "<u4").tobytes()
        return pa.array([codec.encode(text or "") + end for text in texts.to_pylist()], pa.binary())

    return encode_texts(text)


@lru_cache(maxsize=4)
def combinations(classes: int) -> np.ndarray:
    """A column for each way to fill a window with at most three classes of lengths."""
    ways = [(a, b, classes - a - b) for a in range(classes + 1) for b in range(a, classes + 1) if classes - a - b >= b]
    matrix = np.zeros((classes + 1, len(ways)))
    for column, way in enumerate(ways):
        for size in way:
            matrix[size, column] += 1
    return matrix[1:]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-8) -> np.ndarray:
    """The x >= 0 that brings a @ x closest to b, by the active-set method."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        best = int(gain.argmax())
        if gain[best] <= tolerance * max(1.0, np.abs(b).max()):
            break
        free[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (trial <= tolerance)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x = x + max(0.0, min(1.0, step)) * (trial - x)
            free &= x > tolerance
            x[~free] = 0
            if not free.any():
                trial = np.zeros_like(x)
                break
        x = trial
    return x


Window = list[tuple[int, int, int]]  # document, first token, length


def pack_lengths(lengths: list[int], window: int) -> list[Window]:
    """Windows that hold every token of documents with these lengths exactly once."""
    width = window // CLASSES
    full, rest = [], defaultdict(list)
    for doc, length in enumerate(lengths):
        whole = length // window * window
        full += [[(doc, start, window)] for start in range(0, whole, window)]
        if length > whole:
            rest[-(-(length - whole) // width)].append((doc, whole, length - whole))
    counts = np.array([len(rest[size]) for size in range(1, CLASSES + 1)], float)
    matrix = combinations(CLASSES)
    repeats = np.floor(non_negative_least_squares(matrix, counts) + 1e-6).astype(int) if counts.any() else np.zeros(matrix.shape[1], int)
    packed: list[Window] = []
    for column in np.flatnonzero(repeats):
        sizes = [size for size in range(1, CLASSES + 1) for _ in range(int(matrix[size - 1, column]))]
        for _ in range(repeats[column]):
            if any(len(rest[size]) < sizes.count(size) for size in sizes):  # rounding may ask for one too many
                break
            packed.append([rest[size].pop() for size in sizes])
    left = sorted((piece for pieces in rest.values() for piece in pieces), key=lambda piece: piece[2])
    gaps = [(window - sum(piece[2] for piece in pieces), pieces) for pieces in packed]
    while gaps and sum(gap for gap, _ in gaps) > sum(piece[2] for piece in left):  # else gaps would stay
        left += gaps.pop()[1]
    left.sort(key=lambda piece: piece[2])
    packed = [pieces for _, pieces in gaps]
    for gap, pieces in gaps:
        if gap >= LEAST_PIECE:
            pour(left, pieces, gap)
    while left:
        packed.append([])
        pour(left, packed[-1], window)
    if packed and (held := sum(piece[2] for piece in packed[-1])) < window:
        last = packed.pop()[::-1]
        for power in (1 << bit for bit in reversed(range(held.bit_length())) if held >> bit & 1):
            packed.append([])
            pour(last, packed[-1], power)
    return full + packed


def pour(left: Window, into: Window, room: int) -> None:
    """Move pieces from the end of ``left`` until ``room`` is full, cutting the last one."""
    while room and left:
        doc, start, length = left.pop()
        into.append((doc, start, min(length, room)))
        if length > room:
            left.append((doc, start + room, length - room))
        room -= into[-1][2]


def pack(documents: DataFrame, window: int = 2048, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Place the tokens of ``documents(doc_id, ids binary)`` in windows of at most ``window`` tokens.

    One row per piece: its document, where it starts there, its length, its sequence and where it
    lies there, and its ids.  ``window`` is a power of two from 64 on.  Repeated rows are packed
    as often as they occur; a document without ids gives no row, and so does an empty table.
    """

    prepare_workers(documents.sparkSession)

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, held, tokens = TaskContext.get().partitionId() * IDS_PER_TASK, [], 0

        def pack_block() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows = []
            for pieces in pack_lengths([len(ids) // 4 for _, ids in held], window):
                offset = 0
                for doc, start, length in pieces:
                    doc_id, ids = held[doc]
                    rows.append((doc_id, start, length, len(ids) // 4, sequence, offset, ids[4 * start:4 * (start + length)]))
                    offset += length
                sequence += 1
            for at in range(0, len(rows), 2000):
                columns = list(zip(*rows[at:at + 2000]))
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.binary())],
                                                 ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if ids:
                    held.append((doc_id, ids))
                    tokens += len(ids) // 4
                if tokens >= block_tokens:
                    yield from pack_block()
                    held, tokens = [], 0
        if held:
            yield from pack_block()
        pa.default_memory_pool().release_unused()

    return documents.select("doc_id", "ids").mapInArrow(pack_task, PACKED)

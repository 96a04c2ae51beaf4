"""Turning token ids back into text, whole batches at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Ids spelled out at once; bounds the index arrays.
IDS_AT_ONCE = 1 << 20


class Spelling:
    """The bytes of every token, one after another in a flat array.

    ``opens`` marks tokens that lose their first byte at the start of a text, where some
    tokenizers add a space of their own.
    """

    def __init__(self, pieces: list[bytes], opens: np.ndarray | None = None):
        self.letters = np.frombuffer(b"".join(pieces), np.uint8)
        self.size = np.array([len(piece) for piece in pieces], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.opens = opens

    def spell(self, rows: pa.ListArray) -> pa.Array:
        """The text of every row of ids; null gives null, broken UTF-8 replacement characters."""
        ends = rows.offsets.to_numpy().astype(np.int64)
        ids = rows.values.to_numpy()[ends[0]:ends[-1]]
        ends -= ends[0]
        first = self._first(ids, ends) if self.opens is not None else np.empty(0, np.int64)
        parts, bytes_before = [], [np.zeros(1, np.int64)]
        for at in range(0, len(ids), IDS_AT_ONCE):
            some = ids[at:at + IDS_AT_ONCE]
            size, start = self.size[some], self.start[some]
            here = first[(first >= at) & (first < at + len(some))] - at
            size[here] -= 1
            start[here] += 1
            after = np.cumsum(size)
            parts.append(self.letters[np.repeat(start - after + size, size) + np.arange(after[-1])].tobytes())
            bytes_before.append(after + bytes_before[-1][-1])
        text, borders = b"".join(parts), np.concatenate(bytes_before)[ends].tolist()
        return pa.array([text[a:b].decode("utf-8", "replace") if there else None
                         for a, b, there in zip(borders, borders[1:], rows.is_valid().to_pylist())], pa.string())

    def _first(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the first token with any bytes stands in each row, if it is one of ``opens``."""
        spoken = np.flatnonzero(self.size[ids] > 0)
        at = np.searchsorted(spoken, ends[:-1])
        rows = np.flatnonzero(at < len(spoken))
        found = spoken[at[rows]]
        found = found[found < ends[rows + 1]]
        return found[self.opens[ids[found]]]

"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Every turn becomes a digest, every conversation the sequence of its turns' digests.  Spark deals
the sequences in their order to range shards.  A shard puts them in a matrix of turn numbers,
padded to equal length, and sorts its rows.  Where a row first differs from the row above, it
starts a node, and one at every later turn; so the accumulated change mask of the columns shows
where the nodes of every depth start, and sums over the rows between two starts describe them.
A node that reaches over the border of a shard is described in parts, which are added up.

A conversation's digests lie in one row, about 40 bytes for each of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackweave.llm.common import prepare_workers, whole_text
from trackweave.session import ensure_checkpoint_dir

#: Turns in a shard, columns of a matrix, and bytes of a turn's digest.
SHARD_TURNS, WIDTH, DIGEST = 400_000, 16, 16
ROWS_OUT = 50_000
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string")
#: What else a shard says of its nodes: an open node's key and its conversations that end there, and an open parent's key.
PART = NODE + ", key binary, ends string, shard long, parent_key binary"


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id, path, sizes``: digests of a conversation's turns in a row, and the bytes of each text.

    Turns go by their number, those without one first, and turns of equal number by role, then by the
    first letters of the text, then by digest.  A missing role or text counts as empty; repeated rows are
    turns of their own.  Rows without a conversation id belong to no conversation and are left out.
    """
    role, text = whole_text("role"), whole_text()
    digest = F.md5(F.concat_ws(":", F.length(role), role, text))
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 16).alias("opening"), digest.alias("digest"), F.octet_length(text).alias("size"))
    turns = (conversations.where("conv_id is not null").select("conv_id", turn.alias("turn"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    return turns.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes"))


def shared_turns(left: bytes, right: bytes) -> int:
    """How many turns two paths have in common from the start."""
    size = min(len(left), len(right)) // DIGEST * DIGEST
    same = np.frombuffer(left[:size], f"S{DIGEST}") == np.frombuffer(right[:size], f"S{DIGEST}")
    return int(np.argmin(same)) if not same.all() else len(same)


class Shard:
    """Conversations next to each other in the order of their paths, as sorted rows of turn numbers.

    ``before`` and ``after`` tell how many turns the first and the last row share with the rows
    beyond the shard's borders; -1 where there are none.
    """

    def __init__(self, conv: np.ndarray, paths: list[bytes], sizes: np.ndarray, before: int, after: int):
        self.length = np.array([len(path) // DIGEST for path in paths], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.bytes_before = np.concatenate([[0], np.cumsum(sizes)])
        self.number = 1 + np.unique(np.frombuffer(b"".join(paths), f"S{DIGEST}"), return_inverse=True)[1]  # 0 is padding
        self.longest = int(self.length.max())
        order = np.lexsort((conv, self._ranks()))
        self.conv, self.length, self.start = conv[order], self.length[order], self.start[order]
        self.paths = paths[order[0]], paths[order[-1]]
        self.before, self.after = before, after
        self.shared = self._shared()
        self.shared[0] = before

    def matrix(self, rows: np.ndarray, first: int) -> np.ndarray:
        """The numbers of the turns from ``first`` on, with zeros after a conversation's end."""
        turn = first + np.arange(min(WIDTH, self.longest - first))
        at = np.minimum(self.start[rows, None] + turn, len(self.number) - 1)
        return np.where(turn < self.length[rows, None], self.number[at], 0)

    def _ranks(self) -> np.ndarray:
        """The place of each row's path; a few columns at a time, from the last ones to the first."""
        rank = np.zeros(len(self.length), np.int64)
        for first in reversed(range(0, self.longest, WIDTH)):
            rows = np.flatnonzero(self.length > first)
            keys = np.column_stack([self.matrix(rows, first), rank[rows]])
            order = np.lexsort(keys.T[::-1])
            changes = (keys[order[1:]] != keys[order[:-1]]).any(axis=1)
            rank[rows[order]] = 1 + np.concatenate([[0], np.cumsum(changes)])
        return rank

    def _shared(self) -> np.ndarray:
        """How many turns each row shares with the one above it."""
        shared = np.zeros(len(self.length), np.int64)
        for first in range(0, self.longest, WIDTH):
            rows = np.flatnonzero(self.length > first)
            numbers = self.matrix(rows, first)
            changed = np.logical_or.accumulate(numbers[1:] != numbers[:-1], axis=1)
            equal_so_far = (shared[rows[1:]] == first) & (np.diff(rows) == 1)
            shared[rows[1:]] += np.where(equal_so_far, (~changed).sum(axis=1), 0)
        return np.minimum(shared, self.length)

    def nodes(self, shard: int) -> Iterator[pa.RecordBatch]:
        """All nodes on the shard's paths, as rows of ``PART``."""
        below = np.append(self.shared[1:], self.after)  # turns shared with the next row
        keys = self._keys(self.paths[0], self.before), self._keys(self.paths[1], self.after)
        for first in range(0, self.longest + 1, WIDTH):
            depth = np.arange(max(first - 1, 0), min(first + WIDTH, self.longest + 1))  # with the parents of the first
            rows = np.flatnonzero(self.length >= depth[0])
            length, shared, start = self.length[rows, None], self.shared[rows, None], self.start[rows, None]
            begins = shared < depth
            begins[0] = True
            at = np.flatnonzero(begins.T)

            def total(cells: np.ndarray) -> np.ndarray:
                return np.add.reduceat(np.broadcast_to(cells, begins.shape).T.ravel().astype(np.int64), at)

            members, ends = total(length >= depth), total(length == depth)
            saved = self.bytes_before[start + np.maximum(shared, 0)] - self.bytes_before[start + np.clip(depth - 1, 0, length)]
            sums = [members, total((shared <= depth) & (length > depth)), total((below[rows] < self.length[rows])[:, None] & (length >= depth)),
                    total(np.maximum(saved, 0))]
            conv = np.minimum.reduceat(np.broadcast_to(self.conv[rows, None], begins.shape).T.ravel(), at)
            column, row = np.divmod(at, len(rows))
            last = np.append(at[1:], begins.size) - 1 - column * len(rows)
            side = np.select([(row == 0) & (depth[column] <= self.before), (last == len(rows) - 1) & (rows[last] == len(self.length) - 1)
                              & (depth[column] <= self.after)], [0, 1], -1)
            node_of = (np.cumsum(begins.T.ravel()) - 1).reshape(begins.T.shape)
            parent = node_of[np.maximum(column - 1, 0), row]
            out = np.flatnonzero((members > 0) & (depth[column] >= first))
            for some in np.array_split(out, -(-len(out) // ROWS_OUT) or 1):
                up, deep = parent[some], depth[column[some]]
                ended = [",".join(map(str, self.conv[i:i + n].tolist())) if n else "" for i, n in zip(rows[row[some]].tolist(), ends[some].tolist())]
                own = [keys[s][d] if s >= 0 else None for s, d in zip(side[some].tolist(), deep.tolist())]
                above = [keys[s][d - 1] if s >= 0 and d else None for s, d in zip(side[up].tolist(), deep.tolist())]
                known = (deep > 0) & (side[up] < 0)
                yield pa.RecordBatch.from_arrays([
                    pa.array(conv[some]), pa.array(deep), pa.array(conv[up], mask=~known), *(pa.array(column[some]) for column in sums),
                    pa.array([hashlib.sha256(text.encode()).hexdigest() if key is None else None for text, key in zip(ended, own)], pa.string()),
                    pa.array(own, pa.binary()), pa.array([text if key else None for text, key in zip(ended, own)], pa.string()),
                    pa.array(np.full(len(some), shard)), pa.array(above, pa.binary())], names=PART_NAMES)

    @staticmethod
    def _keys(path: bytes, depth: int) -> list[bytes]:
        """A key for each node on a path down to a depth, the same in every shard."""
        running = hashlib.sha256()
        keys = [running.digest()]
        for at in range(0, depth * DIGEST, DIGEST):
            running.update(path[at:at + DIGEST])
            keys.append(running.digest())
        return keys


PART_NAMES = [field.split()[0] for field in PART.split(", ")]


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole nodes from their parts, which come sorted by key and shard.

    The conversations that end at a node are in order from shard to shard, so they go through the
    digest as they come and are never held together.
    """
    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends_sha256": running.hexdigest()}], batch.schema)

    node = None
    for batch in batches:
        for part in batch.to_pylist():
            if node is None or part["key"] != node["key"]:
                if node:
                    yield finished()
                node, running, begun = part | {"ends": None}, hashlib.sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += part[name]
            if part["ends"]:
                running.update(("," * begun + part["ends"]).encode())
                begun = True
    if node:
        yield finished()


def build_trie(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The nodes of the trie over the rows of ``conversation_paths``, one row each.

    A node is a distinct sequence of first turns, from the root without turns on.  It is named by the
    smallest conversation that starts with it, ``conv_id``, and its ``depth``.  ``n_leaves`` and
    ``saved_tokens`` cover everything below it, ``saved_tokens`` being the bytes of texts that need not be
    repeated.  ``ends_sha256`` is a digest of the conversations that end there.  No rows give no nodes.
    """
    prepare_workers(paths.sparkSession)
    ensure_checkpoint_dir(paths.sparkSession)
    paths = paths.select("conv_id", "path", "sizes").checkpoint()
    turns = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards = paths.repartitionByRange(max(1, -(-turns // shard_turns)), "path", "conv_id").checkpoint()
    edges = shards.groupBy(F.spark_partition_id().alias("shard")).agg(F.min("path"), F.max("path")).orderBy("shard").collect()
    shared = [-1, *(shared_turns(above[2], below[1]) for above, below in zip(edges, edges[1:])), -1]
    borders = {edge.shard: around for edge, around in zip(edges, zip(shared, shared[1:]))}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := [batch for batch in batches if batch.num_rows]:
            rows = pa.Table.from_batches(found)
            shard = TaskContext.get().partitionId()
            sizes = np.concatenate([part.flatten().to_numpy() for part in rows["sizes"].chunks])
            yield from Shard(rows["conv_id"].to_numpy(), rows["path"].to_pylist(), sizes, *borders[shard]).nodes(shard)

    parts = shards.mapInArrow(describe, PART).checkpoint()
    whole = parts.where("key is not null").repartition("key").sortWithinPartitions("key", "shard").mapInArrow(add_up, PART).checkpoint()
    nodes = parts.where("key is null").union(whole)
    columns = [field.split()[0] for field in NODE.split(", ")]
    parents = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("whole_parent"))
    below_whole = nodes.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("whole_parent"))
    return nodes.where("parent_key is null").select(columns).union(below_whole.select(columns))

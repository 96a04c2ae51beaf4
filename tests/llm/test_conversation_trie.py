"""The trie of conversations against a plain version; all turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from trackweave.llm.conversation_trie import build_trie, conversation_paths


def plain_trie(turns):
    """The nodes by listing every prefix of every conversation."""
    ordered, members, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        ordered[conv].append((role or "", text or ""))
    for conv, own in ordered.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv)
            if depth:
                children[tuple(own[:depth - 1])].add(tuple(own[:depth]))
    leaves, saved, nodes = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        leaves[path] = sum(leaves[child] for child in children[path]) or 1
        saved[path] = own + sum(saved[child] for child in children[path])
        ends = ",".join(str(conv) for conv in sorted(members[path]) if len(ordered[conv]) == len(path))
        nodes.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(children[path]),
                      leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=lambda node: node[:2])


def made_up_turns():
    pick, turns = random.Random(7), []
    for conv in range(300):
        length = 70 if conv in (11, 12, 13) else pick.randint(1, 7)
        turns += [(conv, turn, pick.choice(["user", "user", None]), "same" if conv in (11, 12, 13) else pick.choice(["a", "é", None, ""])) for turn in range(length)]
    turns += [(conv, turn, "user", f"hot {turn}") for conv in range(1000, 1200) for turn in range(3)]
    return turns + [(5, None, "user", "first"), (5, None, "user", "first"), (6, 0, "user", "a"), (6, 0, "user", "b"), (-3, 1, "user", "x" * 100_000)]


@pytest.mark.parametrize("shard_turns", [30, 400_000])
def test_the_trie_equals_a_plain_version(spark, shard_turns):
    turns = made_up_turns()
    rows = spark.createDataFrame([(*turn, 1) for turn in turns] + [(None, 0, "user", "nobody's", 1)],
                                 "conv_id long, turn long, role string, text string, depth int")
    nodes = build_trie(conversation_paths(rows), shard_turns)
    assert sorted(map(tuple, nodes.collect()), key=lambda node: node[:2]) == plain_trie(turns)


def test_turnless_conversations_end_at_the_root(spark):
    paths = spark.createDataFrame([(4, b"", []), (2, b"", [])], "conv_id long, path binary, sizes array<int>")
    assert [tuple(r) for r in build_trie(paths).collect()] == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())]
    assert build_trie(paths.where("false")).count() == 0

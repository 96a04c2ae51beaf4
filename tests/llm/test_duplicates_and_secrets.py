"""Near and exact duplicates, and secrets, against plain versions."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from trackweave.llm import near_duplicates, secrets
from trackweave.llm.common import ASCII_SPACE, prepare_workers
from trackweave.llm.exact_duplicates import duplicate_groups


def test_some_table_overlooks_any_three_bits():
    tables = [(0, near_duplicates.TABLES), *zip(near_duplicates.TABLES, near_duplicates.INNER_TABLES)]
    for outer, inner in tables:
        masks = [mask % 2 ** 64 for mask in inner]
        assert not any(mask & outer for mask in masks)
        for bits in itertools.combinations([bit for bit in range(64) if not outer >> bit & 1], 3):
            assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


def test_fingerprints_are_majority_votes():
    pick = random.Random(4)
    texts = ["", "a", "a b", "A b\x0bc d É", "x y " * 70_000, *(" ".join(pick.choices("abcdefgh", k=pick.randint(1, 99))) for _ in range(100))]
    hashes = [np.fromiter(near_duplicates.shingle_hashes(text, 3), np.uint64) for text in texts]
    for text, found in zip(texts, near_duplicates.vote(np.concatenate(hashes), np.array(list(map(len, hashes)))).tolist()):
        words = text.encode().lower().split()
        own = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        assert found == sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in own) > len(own))


def test_links_connect_what_brute_force_connects(spark):
    prepare_workers(spark)
    random_bits = np.random.default_rng(5)
    centres = random_bits.integers(0, 2 ** 63, 60, dtype=np.uint64)
    prints = set(centres.tolist())
    for centre in centres.tolist():
        for _ in range(random_bits.integers(0, 12)):
            for bit in random_bits.choice(64, random_bits.integers(1, 4), replace=False).tolist():
                centre ^= 1 << bit
            prints.add(centre)
    signed = [p - (p >> 63 << 64) for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "print long")

    def groups(pairs):
        leader = {p: p for p in signed}

        def find(p):
            while leader[p] != p:
                p = leader[p]
            return p

        for a, b in pairs:
            leader[find(a)] = find(b)
        found = defaultdict(set)
        for p in signed:
            found[find(p)].add(p)
        return sorted(map(sorted, found.values()))

    want = groups((a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) % 2 ** 64).bit_count() <= 3)
    for crowd in (near_duplicates.CROWD, 2):
        assert groups((r.a, r.b) for r in near_duplicates.links(frame, crowd=crowd).collect()) == want


def test_near_duplicate_groups_take_nulls_copies_and_no_rows(spark):
    rows = spark.createDataFrame([(4, None), (2, " "), (7, "a b c d"), (5, "A  b c d"), (9, "other words here now")], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(rows).collect()}
    assert found == {4: 2, 2: 2, 7: 5, 5: 5, 9: 9}
    assert near_duplicates.near_duplicate_groups(rows.where("false")).count() == 0


def test_exact_groups_equal_grouping_by_whole_text(spark):
    pick = random.Random(6)
    texts = [None, "", " \n", "a" * 400 + "b", "a" * 400 + "c", *("".join(pick.choices("ab \t\x0b", k=pick.randint(1, 7))) for _ in range(300))]
    rows = list(enumerate(texts))
    groups = defaultdict(list)
    for i, text in rows:
        groups[hashlib.sha256((text or "").translate(dict.fromkeys(map(ord, ASCII_SPACE))).encode()).digest()].append((-len(text or ""), i))
    want = {i: (min(group)[1], len(group)) for group in groups.values() if len(group) > 1 for _, i in group}
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.keep_id, r.group_size) for r in duplicate_groups(frame).collect()} == want
    assert duplicate_groups(frame.where("false")).count() == 0


# All secrets below are made up for the test.
MADE = [None, "", "password=hunter22x", 'é🙂 Token : "abcdefg" token=ab secret:token=abcdefgh', "AKIA" + "A" * 16 + " x AKIA12 " + "a" * 24,
        "api_key==\"123456\" APIKEY='zzzzzzz'passwd=a", "ab" * 30 + "password=secret=token=abcdef1", "x" * 50_000 + " secret=qwertyu" * 300]


def plain_spans(text):
    rule = re.compile(secrets.RULES[0].pattern, re.ASCII)
    found = [(m.start(), 0, m.end(), "assign") for m in rule.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secrets_equal_plain_search_and_are_masked(spark):
    rows = [(i, text, len(text or ""), "x") for i, text in enumerate(MADE)] + [(0, "passwd:abcdefg", 14, "x"), (None, "token=1234567", 13, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, kinds string").withColumn("_id", F.lit(1)).withColumn("_kinds", F.lit("k")).withColumn("row", F.lit(2))
    found = secrets.find_secrets(frame)
    assert found.columns == [*frame.columns, "secret_spans"]
    collected = found.collect()
    assert len(collected) == len(rows)
    for row in collected:
        assert [tuple(span) for span in row.secret_spans] == plain_spans(row.text or "")
    for row in secrets.mask_secrets(found).collect():
        assert not plain_spans(row.text or "") and row.n_chars == len(row.text or "")
    assert secrets.find_secrets(frame.where("false")).count() == 0


def test_private_keys_and_tokens_are_masked_whole(spark):
    """All keys and tokens here are made up for the test."""
    key = "-----BEGIN RSA PRIVATE KEY-----\nMIIfake+key/line\nsecond==\n-----END RSA PRIVATE KEY-----"
    texts = {f"a {key} b\n{key}": "a [secret] b\n[secret]", "x -----BEGIN PRIVATE KEY-----\nMIIcut off": "x [secret]",
             f"gh {'ghp_' + 'aB3' * 12}, ghp_short": "gh [secret], ghp_short", f"jwt eyJ{'h' * 9}.eyJ{'p' * 9}.{'s' * 9}!": "jwt [secret]!"}
    frame = spark.createDataFrame([(i, text, len(text)) for i, text in enumerate(texts)], "doc_id long, text string, n_chars long")
    masked = secrets.mask_secrets(secrets.find_secrets(frame)).orderBy("doc_id").collect()
    assert [r.text for r in masked] == list(texts.values())


def test_trigram_sets_hold_in_every_match():
    assert secrets.trigram_sets("[0-9a-f]{24,}") == []
    assert secrets.trigram_sets("ab(cd|x?)ef") == [frozenset({"abc", "bcd", "cde", "def"}), frozenset({"abe", "bef"}), frozenset({"abx", "bxe", "xef"})]

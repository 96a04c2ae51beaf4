"""What the corpus jobs return, against plain versions; all documents are made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import corpus_pipeline
import numpy as np
import pytest
from tokenizers import Tokenizer

from trackweave.llm import jobs, near_duplicates, secrets
from trackweave.llm.common import ASCII_SPACE, tokenizer_json

WORD = re.compile("[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_documents():
    pick = random.Random(8)
    words = [f"word{i}" for i in range(300)] + ["The", "é", "#tag", "12,", "x\n", "\n\ny."]
    texts = [" ".join(pick.choices(words, k=pick.randint(60, 200))) for _ in range(60)]
    near = [text.replace("word7", "Word7").replace("  ", " ") for text in texts[:5]]
    odd = [None, "", " \n", "a b c " * 40, "password=hunter22x AKIA" + "A" * 16 + " " + "0f" * 12, "long " * 9000, "🙂 中文\tx"]
    return [(i, text, "en", f"s{i % 3}", len(text or ""), i) for i, text in enumerate([*texts, *texts[:9], *(t + " \n" for t in texts[:4]), *near, *odd])]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = made_up_documents()
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(len(text or "") > 400), 0) for i, text, *_ in rows[::2]], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


TEXTS = {row[0]: row[1] or "" for row in made_up_documents()}


def by_id(frame):
    rows = {row.doc_id: row for row in frame.collect()}
    assert set(rows) == set(TEXTS)
    return rows


@pytest.mark.parametrize("job, tokenizer", [(jobs.encoded_documents, "byte_bpe_50k.json"), (jobs.piece_encoded_documents, None)])
def test_encoded_documents(spark, folder, job, tokenizer):
    library = Tokenizer.from_str(tokenizer_json(tokenizer)) if tokenizer else None
    for doc_id, row in by_id(job(spark, folder)).items():
        assert row.decoded_sha256 == sha(TEXTS[doc_id])
        if library:
            ids = library.encode(TEXTS[doc_id], add_special_tokens=False).ids
            assert (row.n_tokens, row.ids_sha256) == (len(ids), sha(",".join(map(str, ids))))
        else:
            assert row.source_bytes == len(TEXTS[doc_id].encode())


def test_packed_documents(spark, folder):
    library, pieces, sequences = Tokenizer.from_str(tokenizer_json("word_bpe_49k.json")), defaultdict(list), defaultdict(list)
    for row in jobs.packed_documents(spark, folder).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in TEXTS.items():
        ids, at = [*library.encode(text, add_special_tokens=False).ids, 1], 0
        for piece in sorted(pieces[doc_id], key=lambda piece: piece.start):
            part = np.array(ids[at:at + piece.length], "<u4").tobytes()
            assert (piece.start, piece.ids_crc32, piece.doc_tokens) == (at, zlib.crc32(part), len(ids))
            at += piece.length
        assert at == len(ids)
    for parts in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(parts))]).tolist()
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048


def test_secret_scan(spark, folder):
    for doc_id, row in by_id(jobs.secret_scan(spark, folder)).items():
        assign = [m for m in re.finditer(secrets.RULES[0].pattern, TEXTS[doc_id], re.ASCII) if len(m[2]) >= 6]
        access = [m for m in re.finditer("AKIA[A-Z0-9]+", TEXTS[doc_id]) if len(m[0]) >= 20]
        long_hex = [m for m in re.finditer("[0-9a-f]+", TEXTS[doc_id]) if len(m[0]) >= 24]
        spans = sorted((m.start(), order, kind, m.end()) for order, (kind, found) in
                       enumerate([("assign", assign), ("access", access), ("hex", long_hex)]) for m in found)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        assert (row.n_assign, row.n_access, row.n_hex, row.base_sha256, row.spans) == (len(assign), len(access), len(long_hex), sha(listed), listed)


def test_near_and_exact_duplicates(spark, folder):
    bare = {doc_id: text.translate(dict.fromkeys(map(ord, ASCII_SPACE))) for doc_id, text in TEXTS.items()}
    groups = defaultdict(list)
    for doc_id, text in bare.items():
        groups[text].append((-len(TEXTS[doc_id]), doc_id))
    for doc_id, row in by_id(jobs.deduplicated_documents(spark, folder)).items():
        keep = min(groups[bare[doc_id]])[1]
        assert (row.keep_id, row.group_size, row.kept, row.text_sha256) == (keep, len(groups[bare[doc_id]]), keep == doc_id, sha(bare[doc_id]))
    for doc_id, row in by_id(jobs.near_duplicate_documents(spark, folder)).items():
        hashes = np.fromiter(near_duplicates.shingle_hashes(TEXTS[doc_id], 3), np.uint64)
        votes = sum(1 << bit for bit in range(64) if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes))
        assert row.fingerprint == f"{votes:016x}"


def test_quality_verdicts(spark, folder):
    for doc_id, row in by_id(jobs.quality_verdicts(spark, folder)).items():
        text, words = TEXTS[doc_id], WORD.findall(TEXTS[doc_id])
        windows = list(zip(words, words[1:], words[2:]))
        often = {window for window, n in Counter(windows).items() if n > 1}
        repeated = {at + i for at, window in enumerate(windows) if window in often for i in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert tuple(row)[1:7] == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row.kept)


def test_language_model_scores(spark, folder):
    lower = str.maketrans({c: chr(ord(c) + 32) for c in map(chr, range(65, 91))})
    words = {doc_id: [*WORD.findall(text.translate(lower)), None] for doc_id, text in TEXTS.items()}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in TEXTS}
    counts = Counter(word for doc_id, own in words.items() if not held_out[doc_id] for word in own)
    for doc_id, row in by_id(jobs.language_model_scores(spark, folder)).items():
        own = words[doc_id]
        base = sum(math.log10((counts[word] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))) for word in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held_out[doc_id], len(own), sum(counts[w] > 0 for w in own), counts.total())
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score <= 0


def test_pipeline_keeps_one_of_every_group_and_packs_the_rest(spark, folder):
    """Repeated rows, copies without an id and null texts are no exception."""
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(1, text, "en", "s", 9, 1), (1, text, "en", "s", 9, 1), (None, text + " ", "en", "s", 9, 1), (3, None, None, None, None, None), (4, "b" + text[2:], "en", "s", 9, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row long")
    unique = corpus_pipeline.drop_copies(spark, docs, folder)
    assert unique.columns == docs.columns
    assert sorted(len(r.text or "") for r in unique.collect()) == sorted([0, len(text) + 1, len(text) - 1])
    assert corpus_pipeline.drop_near_copies(spark, docs.where("doc_id = 1"), folder).count() == 1
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).count() == 0
        assert stage(spark, docs, folder).count() > 0 or stage is corpus_pipeline.keep_good
    packed = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert kept and not kept & {0, 60, 64, 65, 68}  # copies of 69 and of 4, 5 and 8

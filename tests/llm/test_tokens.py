"""Token ids, piece counts and packing against plain versions."""

import json
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trackweave.llm import byte_pairs, packing, sentence_pieces, word_pieces
from trackweave.llm.common import prepare_workers, tokenizer_json, tokenizer_model
from trackweave.llm.pieces import Spelling

ODD = ["", " ", "  a", "a  b", "a \n b", "\n\nx ", "it's  'twas I'll", "<|endoftext|> a<|endoftext|>b <|endoftext|>", "a" * 30,
       "中文 テスト 🙂🙂", "é́ x\x1cy \x1c z", "!!!!!!!!!! ???", "def f(x):\n        return  x", "ab" * 3000, "İ Σas ΑΣ", "\r\n\t a",
       "KΩ 12ab. a'b's", "word.\nThe AND!! 50% café"]
LETTERS = ["a", "b", "e", "t", "h", " ", " ", "\n", "é", "1", "9", "!", ".", "'", "s", "ing", "the", "中", "🙂", "\t", "-", "_", "A"]


def texts(n=1500):
    pick = random.Random(1)
    return ODD + ["".join(pick.choices(LETTERS, k=pick.randint(1, 60))) for _ in range(n)]


def test_byte_pairs_equal_the_library_and_decode_to_the_text():
    content = tokenizer_json("byte_bpe_50k.json")
    library, codec = Tokenizer.from_str(content), byte_pairs.BytePairs(content)
    for text, got in zip(texts(), codec.encode_all(texts())):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(got, np.int32).tolist() == ids
        assert codec.spelling.spell(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [library.decode(ids, skip_special_tokens=False)] == [text]


def test_broken_bytes_are_replaced_and_null_stays_null():
    spelling = Spelling([b"a", "é".encode()[:1], b"", " b".encode()], np.array([False, False, False, True]))
    rows = pa.array([[0, 1, 0], None, [], [2, 3, 3], [2], [3]], pa.list_(pa.int32()))
    assert spelling.spell(rows).to_pylist() == ["a\ufffda", None, "", "b b", "", "b"]
    assert spelling.spell(rows[3:5]).to_pylist() == ["b b", ""]


def with_character_map(model: bytes, rule: str) -> bytes:
    """A model that also normalises its input by one of the library's own rule sets."""
    spec = sentence_pieces.proto.ModelProto.FromString(model)
    rules = sentence_pieces.proto.ModelProto.FromString(sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
    spec.normalizer_spec.CopyFrom(rules.normalizer_spec)
    spec.normalizer_spec.remove_extra_whitespaces = False
    return spec.SerializeToString()


@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "nfkc_cf"])
def test_sentence_pieces_and_their_spans_equal_the_library(rule):
    model = tokenizer_model("piece_bpe_32k.model")
    model = with_character_map(model, rule) if rule else model
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=model), sentence_pieces.SentencePieces(model)
    pick = random.Random(4)
    letters = [*LETTERS, "▁", "<s>", "<0x0A>", "ﬁ", "①", "が", "\u3000", "\u200b", "\x01", "\xa0", "ｶﾞ", "…"]
    made = ["".join(pick.choices(letters, k=pick.randint(1, 60))) for _ in range(1500)]
    for text in [*texts(300), *made, "theing" * 500, "中文テスト" * 50]:
        ids, borders = codec.encode(text)
        ids, borders = ids.tolist(), borders.tolist()
        pieces = library.encode(text, return_type="proto").pieces
        assert ids == library.encode(text) and list(zip(borders, borders[1:])) == [(p.begin, p.end) for p in pieces]
        assert codec.spelling.spell(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [library.decode(ids)]


def test_word_ids_equal_the_library():
    content = tokenizer_json("word_bpe_49k.json")
    library, codec = Tokenizer.from_str(content), packing.WordIds(content)
    for text in texts():
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_piece_counts_equal_greedy_longest_match():
    content, letters = tokenizer_json("byte_bpe_50k.json"), byte_pairs.byte_alphabet()
    pieces = {bytes(map(letters.__getitem__, token)) for token in json.loads(content)["model"]["vocab"]}
    counter = word_pieces.piece_counter(content)
    for word in {word for text in texts() for word in text.encode().split()}:
        rest, n = b" " + word, 0
        while rest:
            rest = rest[next(k for k in range(len(rest), 0, -1) if rest[:k] in pieces):]
            n += 1
        assert counter.count_word(word) == n


def test_a_word_outside_the_vocabulary_is_one_token():
    assert word_pieces.PieceCounter([b" a", b"b"]).count("ab abb ax x") == 2 + 3 + 1 + 1


@pytest.mark.parametrize("lengths", [[], [1], [5000], [1700] * 3000, [1] * 3000, [1025] * 999 + [3] * 5,
                                     [random.Random(2).randint(1, 4000) for _ in range(3000)]])
def test_every_token_lies_in_one_piece_with_little_padding(lengths):
    covered, padding = defaultdict(list), 0
    for window in packing.pack_lengths(lengths, 2048):
        size = sum(length for _, _, length in window)
        assert 0 < size <= 2048
        padding += 0 if size & (size - 1) == 0 else 2048 - size
        for doc, start, length in window:
            covered[doc].append((start, length))
    for doc, length in enumerate(lengths):
        at = 0
        for start, size in sorted(covered[doc]):
            assert start == at and size > 0
            at += size
        assert at == length
    assert padding <= 0.005 * sum(lengths)


def test_least_squares_stay_non_negative_and_fit():
    a = packing.combinations(8)
    x = packing.non_negative_least_squares(a, a @ np.arange(a.shape[1], dtype=float))
    assert (x >= 0).all() and np.allclose(a @ x, a @ np.arange(a.shape[1]))


def test_columns_take_null_and_clashing_names(spark):
    prepare_workers(spark)
    content = tokenizer_json("byte_bpe_50k.json")
    rows = spark.createDataFrame([(1, None, 5), (1, "a b", 6), (None, "", 7)], "doc_id long, text string, ids int")
    ids = byte_pairs.encode(F.col("text"), content)
    out = rows.select(ids.alias("i"), byte_pairs.decode(ids, content).alias("t"), word_pieces.count_pieces(F.col("text"), content).alias("n")).collect()
    assert [tuple(r) for r in out] == [(None, None, None), ([64, 275], "a b", 2), ([], "", 0)]
    words = packing.encode_words(F.col("text"), tokenizer_json("word_bpe_49k.json"), 1)
    packed = packing.pack(rows.select("doc_id", words.alias("ids"), "text")).collect()
    assert sum(r.length for r in packed) == 1 + 3 + 1
    assert packing.pack(rows.where("false").select("doc_id", words.alias("ids"))).count() == 0
    model = tokenizer_model("piece_bpe_32k.model")
    pieces = rows.select(sentence_pieces.encode(F.col("text"), model).alias("p")).select("p", sentence_pieces.decode(F.col("p.ids"), model).alias("t"))
    assert [(r.p and (r.p.ids, r.p.borders), r.t) for r in pieces.collect()] == [(None, None), (([264, 287], [0, 1, 3]), "a b"), (([], [0]), "")]

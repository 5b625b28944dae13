"""Packed numbers and token files must come back unchanged."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from riskspark.llm import packedids as P
from riskspark.llm import tokenfiles as TF

NUMBERS = st.integers(0, 63).flatmap(lambda bits: st.lists(st.integers(0, (2 << bits) - 1), max_size=40))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(NUMBERS, st.integers(1, 60)), max_size=8))
def test_numbers_of_any_width_round_trip(runs):
    numbers = np.array([n for run, times in runs for n in run * times], np.uint64)
    words, firsts = P.pack(numbers)
    assert np.array_equal(P.unpack(words, firsts, len(numbers)), numbers)


def test_a_block_is_read_alone_and_small_numbers_take_little_room():
    numbers = np.arange(5 * P.BLOCK, dtype=np.uint64) % 30_000
    words, firsts = P.pack(numbers)
    assert len(words) * 8 < 2.1 * len(numbers)
    part = P.unpack(words[firsts[2]:firsts[3]], firsts[2:3] - firsts[2], P.BLOCK)
    assert np.array_equal(part, numbers[2 * P.BLOCK:3 * P.BLOCK])


@pytest.mark.parametrize("by_word", [False, True])
def test_documents_come_back_in_key_order(spark, tmp_path, by_word):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(3, "Plain words."), (1, None), (-7, ""), (None, "no key"), (12, "lång text " * 30_000), (3, "Plain words."), (2, " \n\t "),
            (20, "It's\x1cA\u00a0b \u0301c <|endoftext|>'LL<|ENDOFTEXT|>9 ΑΣ Σ"), (21, "x" * 3000 + "\r\n1234.5")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, ids string")
    files = TF.write_token_files(docs, str(tmp_path / "files"), path, end_id=1, drops_blanks=by_word)
    got = sorted(TF.read_token_files(files).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(path)
    place = 0
    for row, (key, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (key, place, ids)
        place += len(ids)
    assert len(got) == len(rows)


def test_no_documents_give_no_files(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = TF.write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "files"), path, end_id=1)
    assert files.count() == 0 and TF.read_token_files(files).count() == 0


def test_new_words_are_encoded_together_and_known_ones_looked_up(monkeypatch):
    from types import SimpleNamespace

    class Letters:  # gives each letter its code point
        asked = []

        def encode_batch_fast(self, words, add_special_tokens):
            self.asked.append(sorted(words))
            return [SimpleNamespace(ids=list(map(ord, w))) for w in words]

    def encode(texts):
        return ["".join(map(chr, ids)) for ids in words.encode(pa.array(texts))]

    words = TF._Words(Letters())
    assert encode(["ab c ab", "", "c\nd"]) == ["abcab", "", "cd"]
    assert encode(["d e", "ab"]) == ["de", "ab"]
    assert [[w for w in own if w] for own in Letters.asked] == [["ab", "c", "d"], ["e"]]
    monkeypatch.setattr(TF, "MOST_WORDS", 2)
    assert encode(["e ab"]) == ["eab"] and Letters.asked[-1] == ["ab", "e"]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
        return source.read()


PARTS = st.sampled_from([*"aTtsHjKİßÖöǅΣςªº²½×÷_'\u2019.,-!<>|«»1٣ \n\t\u00a0\u2028\x1c\x85\u0300\u0308\u030c\u0327\u0331\u0338\u0345語한ᄀ\u1161\u0958\u200d😀",
                         "<|endoftext|>", "<|ENDOFTEXT|>", "'LL", "'s", "word", "Word", "the"])


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(PARTS, max_size=12).map("".join), min_size=1, max_size=5))
@example(["\u0130, T\u0308 t\u0308. <|ENDOFTEXT|> a<|endoftext|>,"])
def test_plain_words_give_the_ids_of_whole_texts(definition, texts):
    got = TF._by_word(pa.array(texts), definition, plain=True)
    assert [ids.tolist() for ids in got] == [ids.tolist() for ids in TF._whole(pa.array(texts), definition)]


def test_case_and_punctuation_make_no_new_words(definition):
    words = TF._Words(TF._tokenizer(definition), plain=True)
    first, second = words.encode(pa.array(["Sample, sample. SAMPLE", "sample!"]))
    assert sorted(words.numbers) == ["!", ",", ".", "sample"]
    assert len(first) == 5 and second[0] == first[0] == first[2] == first[4]

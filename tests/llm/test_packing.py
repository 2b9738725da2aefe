from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pointstream.llm.packing import ChunkTokenizer, OpenSequences, default_tokenizer, pack_documents


@pytest.fixture(scope="module")
def whole():
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="module")
def chunked():
    return ChunkTokenizer(default_tokenizer())


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\t\r\x1c\x85  ́aAeEΣσ'sß1|<>.,"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_chunks_give_the_ids_of_the_whole_text(whole, chunked, text):
    assert chunked.encode([text])[0].tolist() == whole.encode(text, add_special_tokens=False).ids


def test_special_token_strings(whole, chunked):
    text = "It's <|endoftext|>a b<|startoftext|> <|endoftext|>\n<| endoftext|>"
    assert chunked.encode([text])[0].tolist() == whole.encode(text, add_special_tokens=False).ids


def test_new_words_are_tokenised_as_one_text(whole):
    class Counting:
        texts = 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return whole.encode_batch_fast(texts, **options)

    chunked = ChunkTokenizer(default_tokenizer())
    chunked.tokenizer = Counting()
    text = "Many different words, each new: they make no calls of their own. Größe élan Σίσυφος!"
    assert chunked.encode([text, "", text])[2].tolist() == whole.encode(text, add_special_tokens=False).ids
    assert chunked.tokenizer.texts <= 5  # the words together, and four marks


def test_words_that_normalising_splits(whole, chunked):
    text = "some İstanbul words İİ, and more"
    assert chunked.encode([text])[0].tolist() == whole.encode(text, add_special_tokens=False).ids


def test_long_tables_are_tokenised_in_steps(documents, monkeypatch):
    rows = [(i, f"step {i} " * i) for i in range(60)]
    expected = sorted(map(tuple, pack_documents(documents(rows), default_tokenizer(), 64, with_ids=False).collect()))
    monkeypatch.setattr("pointstream.llm.packing.CHARACTERS_PER_STEP", 100)
    assert sorted(map(tuple, pack_documents(documents(rows), default_tokenizer(), 64, with_ids=False).collect())) == expected


def test_best_fit_and_closing():
    sequences = OpenSequences(10, most=2)
    assert [sequences.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [sequences.place(n) for n in (9, 8, 7)] == [(2, 0), (3, 0), (4, 0)]
    assert sequences.place(1) == (3, 8)  # sequence 2 was the fullest and has closed
    assert sequences.n_open == 2


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=120), st.integers(1, 12))
def test_places_equal_a_plain_search_for_the_tightest_sequence(lengths, most):
    sequences, open_, made = OpenSequences(40, most), [], 0
    for tokens in lengths:
        fits = [s for s in open_ if s[0] >= tokens]
        if fits:
            tightest = min(free for free, _ in fits)
            free, number = [s for s in fits if s[0] == tightest][-1]
            open_.reverse()
            open_.remove((free, number))
            open_.reverse()
        else:
            free, number, made = 40, made, made + 1
        assert sequences.place(tokens) == (number, 40 - free)
        if free > tokens:
            if len(open_) == most:
                fullest = min(left for left, _ in open_)
                del open_[max(n for n, (left, _) in enumerate(open_) if left == fullest)]
            open_.append((free - tokens, number))


def test_round_trip(documents, whole):
    rows = [(i, f"Document {i} says hello. " * (i % 40)) for i in range(200)]
    rows += [(500, "long text " * 9000), (501, None), (502, ""), (None, "no id"), (None, "no id"), (7, "again")]
    expected = sorted((str(i), whole.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in rows)
    got = pack_documents(documents(rows), default_tokenizer(), 512).collect()
    texts, sequences = {}, {}
    for r in got:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if r.doc_id not in (None, 7):
            texts.setdefault(str(r.doc_id), {})[r.start] = r.ids
    for spans in sequences.values():
        ends = 0
        for offset, length in sorted(spans):
            assert offset == ends
            ends += length
        assert ends <= 512
    whole_texts = {i: sum((p[s] for s in sorted(p)), []) for i, p in texts.items()}
    assert whole_texts == {i: ids for i, ids in expected if i not in ("None", "7")}
    total = sum(len(ids) for _, ids in expected)
    assert total == sum(r.length for r in got)
    assert len(sequences) <= total / 512 * 1.02 + 1


def test_empty_table(documents):
    assert pack_documents(documents([]), default_tokenizer(), with_ids=False).count() == 0

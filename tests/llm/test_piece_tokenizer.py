from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceProcessor

from pointstream.llm.piece_tokenizer import PieceTokenizer, default_model, encode_documents


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model())


def odd_texts(vocabulary: list[str], n: int) -> list[str]:
    """Made-up texts of pieces, rare characters, long runs of spaces and syllables."""
    draw = random.Random(5)
    letters = ["ab  theinro\n\t▁.é😀漢\x00", "esntiraol ", "aA ", "▁ \n"]
    texts = ["".join(draw.choices(vocabulary, k=draw.randint(0, 9))) for _ in range(n)]
    texts += ["".join(draw.choices(draw.choice(letters), k=draw.randint(0, 60))) for _ in range(n)]
    return texts + [" " * draw.randint(0, 50) + draw.choice(vocabulary) + " " * draw.randint(0, 40) for _ in range(n)]


def test_ids_are_those_of_the_library(library):
    tokenizer = PieceTokenizer(default_model())
    for text in odd_texts(list(tokenizer.ids), 4000):
        ids = tokenizer.encode(text)
        assert ids.tolist() == library.encode(text), text
        assert tokenizer.decode(ids) == library.decode(ids.tolist())


def test_backtracking_gives_the_merges_by_definition():
    tokenizer = PieceTokenizer(default_model())
    for text in odd_texts(list(tokenizer.ids), 500):
        assert tokenizer.pieces(text) == tokenizer.merge(text), text


def test_documents(spark, documents, library):
    rows = [(1, None), (2, ""), (None, "No id"), (4, "twice"), (4, "twice"), (5, "a" * 300_000), (6, "long words " * 50_000), (7, " \n ")]
    got = encode_documents(documents(rows), default_model()).collect()
    wanted = [(i, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t in rows]
    assert sorted(map(str, ((r.doc_id, r.ids, r.decoded) for r in got))) == sorted(map(str, wanted))
    assert encode_documents(documents([]), default_model()).count() == 0

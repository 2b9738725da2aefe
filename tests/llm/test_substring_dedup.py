from __future__ import annotations

import random
import re
from pathlib import Path

import pytest

from pointstream.llm.substring_dedup import cut_passages, repeated_passages
from pointstream.session import run_dir


def sentences(rng, n):
    return [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randrange(4, 9))) + rng.choice(".!?") for _ in range(n)]


def test_finds_planted_passages_and_leaves_the_rest(spark, documents):
    rng = random.Random(11)
    passage = sentences(rng, 10)
    rows, planted = [], {}
    for n in range(50):
        before, after = sentences(rng, rng.randrange(9)), sentences(rng, rng.randrange(9))
        if n % 3 == 1:
            head = " ".join([*before, f"cut off {n} "])
            text = head + " ".join(passage[:5]).upper() + "\n" + "  ".join(passage[5:])
            planted[n] = (len(head), len(text))
            text += " " + " ".join(after)
        else:
            text = " ".join(before + ["Short phrase."] + after)
        rows.append((n, text))
    docs = documents(rows)
    found = repeated_passages(docs)
    got = {r.doc_id: r for r in found.collect()}
    assert set(got) == set(planted) - {1}
    for n, r in got.items():
        start, end = planted[n]
        # The first sentence runs on from the words before it, so it is not the same unit.
        assert r.end == end and start <= r.start <= start + 2 * len(passage[0]) and r.first_doc_id == 1
    cut = {r.doc_id: r for r in cut_passages(docs, found).collect()}
    assert len(cut) == 50 and list(cut[0].asDict()) == docs.columns
    assert cut[4].text == rows[4][1][: got[4].start] + rows[4][1][got[4].end :]
    assert cut[1].text == rows[1][1]


def test_odd_rows(documents):
    text = "One unit with some words in it. " * 5000
    docs = documents([(1, None), (2, ""), (3, " \n. "), (4, text), (None, text), (5, "no repeats here"), (6, "no repeats here")])
    got = {r.doc_id: (r.start, r.end, r.n_words, r.first_doc_id) for r in repeated_passages(docs).collect()}
    assert got == {4: (32, len(text) - 1, 7 * 4999, 4), None: (0, len(text) - 1, 35_000, 4)}
    assert repeated_passages(documents([])).count() == 0
    kept = {r.doc_id: r.text for r in cut_passages(docs, repeated_passages(docs)).collect()}
    assert kept[1] is None and kept[2] == "" and kept[None] == " " and kept[4] == text[:32] + " "


def test_passages_cut_at_any_word_are_found_in_full(documents):
    rng = random.Random(2)
    some = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows, planted = [], {}
    for n in range(100):
        passage = some(rng.randrange(20, 60))
        for at in range(9, len(passage), 15):
            passage[at] += "."
        for i in (n, 100 + n):
            before = " ".join(some(12)) + " "
            rows.append((i, before + " ".join(passage + some(12))))
            planted[i] = (len(before), len(before) + len(" ".join(passage)), len(passage), n)
    got = {r.doc_id: (r.start, r.end, r.n_words, r.first_doc_id) for r in repeated_passages(documents(rows)).collect()}
    assert got == {i: p for i, p in planted.items() if i >= 100}


def test_repeated_rows_and_texts_without_an_id_have_whole_passages(documents):
    rng = random.Random(6)
    passage = " ".join(sentences(rng, 12))
    texts = [f"{' '.join(sentences(rng, 3))} {passage} {' '.join(sentences(rng, 3))}" for _ in range(5)]
    docs = documents(list(zip([1, 5, 5, None, None, 5], [*texts, texts[1]])))
    found = repeated_passages(docs)
    assert sorted((r.doc_id or 0, r.end - r.start, r.first_doc_id) for r in found.collect()) == [(i, len(passage), 1) for i in (0, 0, 5, 5)]
    cut = [r.text for r in cut_passages(docs, found).collect()]
    assert sorted(cut) == sorted([texts[0], *(t.replace(passage, "") for t in [*texts[1:], texts[1]])])


def plain_passages(rows, passage_words, unit_words):
    """(doc_id, start, end, words) by looking at every run of words and every sentence and line."""
    first, later = {}, []
    for i, text in sorted(rows):
        words = [(m.start(), m.end(), m[0].lower()) for m in re.finditer(r"\S+", text)]
        closes = [n + 1 for n, (_, end, w) in enumerate(words) if w[-1] in ".!?" or n + 1 == len(words) or "\n" in text[end : words[n + 1][0]]]
        pieces = {(n, n + passage_words) for n in range(len(words) - passage_words + 1)} | set(zip([0, *closes], closes))
        for a, b in sorted(pieces):
            content = tuple(w for _, _, w in words[a:b])
            if first.setdefault(content, (i, a)) != (i, a):
                later.append((i, a, b, words))
    merged = []
    for i, a, b, words in later:
        if merged and merged[-1][0] == i and a <= merged[-1][2]:
            merged[-1][2] = max(b, merged[-1][2])
        else:
            merged.append([i, a, b, words])
    return sorted((i, words[a][0], words[b - 1][1], b - a) for i, a, b, words in merged if b - a >= unit_words)


@pytest.mark.parametrize("unit_words", [20, 1])
def test_equals_a_plain_search_of_all_runs(documents, unit_words):
    rng = random.Random(23)
    sources = [" ".join(sentences(rng, 25)).split(" ") for _ in range(4)]
    rows = []
    for n in range(120):
        words = []
        for _ in range(rng.randrange(1, 4)):
            source, start = rng.choice(sources), rng.randrange(120)
            words += source[start : start + rng.randrange(5, 80)]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(["new", "End.", "Why?", "\u00c4u\U0001f600"])
        rows.append((n, "".join(w + rng.choice([" ", " ", " ", " ", "  ", "\u3000", " \n"]) for w in words)))
    found = repeated_passages(documents(rows), unit_words=unit_words).collect()
    expected = plain_passages(rows, 20, unit_words)
    assert len(expected) > 100
    assert sorted((r.doc_id, r.start, r.end, r.n_words) for r in found) == expected


def test_texts_without_repeats_store_nothing(spark, documents):
    rng = random.Random(5)
    docs = documents([(n, " ".join(f"w{rng.randrange(10**12)}" for _ in range(200)) + ".") for n in range(50)])
    folder = Path(run_dir(spark, "any").removeprefix("file:")).parent
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    tables, setting = set(folder.glob("*")), spark.conf.get(key, "false")
    assert repeated_passages(docs).count() == 0
    new = set(folder.glob("*")) - tables
    assert new and sum(spark.read.parquet(str(path)).count() for path in new) == 0
    assert spark.conf.get(key) == setting


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_copies_are_found_however_the_rows_are_spread(documents, parts):
    text = " ".join(sentences(random.Random(8), 6))
    found = repeated_passages(documents([(n, text) for n in range(7)]).repartition(parts)).collect()
    assert sorted((r.doc_id, r.start, r.end, r.first_doc_id) for r in found) == [(n, 0, len(text), 0) for n in range(1, 7)]

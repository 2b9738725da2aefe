from __future__ import annotations

import random

from pointstream.llm.chat_format import render_chats


def render(spark, rows):
    table = spark.createDataFrame([(*r, b"x") for r in rows], "conv_id bigint, turn bigint, role string, text string, hashes binary")
    return {r.conv_id: (r.n_turns, r.text) for r in render_chats(table).collect()}


def test_only_maximal_conversations_stay(spark):
    """The chats are made up for the test."""
    rng = random.Random(7)
    chats = {}
    for n in range(60):
        start = list(chats[rng.choice(list(chats))]) if chats and rng.random() < 0.6 else [("user", "Hello")]
        chats[n] = start[: rng.randrange(1, len(start) + 1)] + [("assistant", f"Reply {rng.randrange(4)}")] * rng.randrange(3)
    rows = [(n, t, *said) for n, turns in chats.items() for t, said in enumerate(turns)]
    rng.shuffle(rows)
    prefix = lambda a, b: len(a) < len(b) and b[: len(a)] == a
    expected = {n for n, a in chats.items() if not any(prefix(a, b) or (a == b and m < n) for m, b in chats.items())}
    got = render(spark, rows + rows[:10])
    assert set(got) == expected
    some = min(expected)
    assert got[some] == (len(chats[some]), "".join(f"<|{r}|>\n{t}\n" for r, t in chats[some]) + "<|end|>")


def test_odd_rows(spark):
    rows = [(1, 0, "user", None), (2, 0, None, ""), (None, 0, "user", "a"), (None, 1, "user", "a"), (3, None, "user", "a"), (4, 5, "user", "long " * 30_000)]
    got = render(spark, rows)
    assert set(got) == {1, 2, 3, 4}
    assert got[3] == (1, "<|user|>\na\n<|end|>")
    assert render(spark, []) == {}


def test_role_and_text_are_told_apart(spark):
    """The chats are made up for the test."""
    got = render(spark, [(1, 0, "user\nhi", "there"), (2, 0, "user", "hi\nthere")])
    assert set(got) == {1, 2}


def test_rows_without_an_id_stand_alone(spark):
    """The chats are made up for the test."""
    rows = [(None, n, "user", f"Question {n}") for n in range(300)]
    table = spark.createDataFrame(rows + rows, "conv_id bigint, turn bigint, role string, text string")
    assert [r.n_turns for r in render_chats(table).collect()] == [1] * 300

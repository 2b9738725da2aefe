from __future__ import annotations

import random

from pointstream.llm.line_dedup import LineIndex, dedup_lines, new_line_index

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def by_definition(rows):
    """Lines each document keeps, from all documents at once."""
    big = 2**63 - 1
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(big if i is None else i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        keep = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == (big if i is None else i)]
        out.append((i, "\n".join(keep), len(lines), len(lines) - len(keep)))
    return sorted(out, key=str)


def collected(df):
    got = df.select("row.doc_id", "deduped.text", "deduped.n_lines", "deduped.n_dropped").collect()
    return sorted((tuple(r) for r in got), key=str)


def test_matches_definition_for_any_number_of_batches(spark, documents):
    rng = random.Random(2)
    common = ["All rights reserved.", "  ALL rights RESERVED.\t", "short", "", "Ärger im Büro", "ärger im büro", "ÄÄÄÄÄÄÄÄÄ", "x" * 50_000]
    rows = [(i, "\n".join(rng.choice([*common, f"own line number {rng.randrange(30)}"]) for _ in range(rng.randrange(12)))) for i in range(60)]
    rows += [(70, None), (71, ""), (72, "\n\n"), (None, "All rights reserved.\nnever seen before"), (5, "All rights reserved.\nnew here, surely")]
    expected = by_definition(rows)
    for batches in (1, 6):
        assert collected(dedup_lines(documents(rows), new_line_index(spark), batches)) == expected


def test_later_batches_lose_lines_of_earlier_ones(spark, documents, scratch):
    lines = lambda n: "\n".join(f"shared line number {k}" for k in range(n, n + 3))
    for n in range(9):
        index = LineIndex(spark, f"{scratch}/runs", fanout=3)
        got = collected(dedup_lines(documents([(100 - n, lines(n))]), index))
        assert got[0][3] == (0 if n == 0 else 2)
    assert index.runs() == [(2, 0, 8)]
    assert index.lines().count() == index.lines().select("digest").distinct().count() == 11


def test_empty_table(spark, documents):
    assert dedup_lines(documents([]), new_line_index(spark), 3).count() == 0


def test_texts_without_an_id_only_carry_their_own_repeats(spark, documents):
    texts = [f"The first line of text {n}\nThe second line of text {n}" for n in range(300)]
    done = dedup_lines(documents([*enumerate(texts), *[(None, t) for t in texts]]), new_line_index(spark)).cache()
    assert {r.n_dropped for r in done.where("row.doc_id IS NULL").select("deduped.*").collect()} == {2}
    assert {r.n_dropped for r in done.where("row.doc_id IS NOT NULL").select("deduped.*").collect()} == {0}

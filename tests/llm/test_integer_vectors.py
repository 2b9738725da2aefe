"""Codes and clusters of vectors against plain Python with whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from pointstream.llm import vector_codes
from pointstream.llm.queries import embedding_clusters, embedding_codes
from pointstream.llm.vector_codes import hilbert_keys

SCHEMA = "vec_id bigint, embedding array<float>, label int, row string, codes int, cluster int"


def squares(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def nearest(vector, centres):
    return min((squares(vector, c), n) for n, c in enumerate(centres))


def plain_rounds(vectors, centres, rounds):
    """Lloyd's rounds with floored means, as written in a textbook."""
    for _ in range(rounds):
        groups = [[] for _ in centres]
        for v in vectors:
            groups[nearest(v, centres)[1]].append(v)
        centres = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, centres)]
    return centres


def digest(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def sound(rows, scale, length=None):
    fine = [(i, v, l) for i, v, l in rows if v is not None and all(x is not None and math.isfinite(x) for x in v) and length in (None, len(v))]
    return [(i, [math.floor(scale * x) for x in v], l) for i, v, l in fine]


def plain_codes(rows):
    kept = sound(rows, 4096)
    parts = lambda v: [v[n : n + len(v) // 8] for n in range(0, len(v), len(v) // 8)]
    first = sorted(kept, key=lambda r: (r[0] is None, r[0], r[1]))[:16]
    books = [plain_rounds([parts(v)[p] for _, v, _ in kept], [parts(v)[p] for _, v, _ in first], 6) for p in range(8)]
    found = [(i, l, [nearest(part, book) for part, book in zip(parts(v), books)]) for i, v, l in kept]
    of_label = lambda label: sum(d for _, l, near in found if l == label for d, _ in near)
    books = digest(x for book in books for entry in book for x in entry)
    return [(i, "".join(f"{n:02x}" for _, n in near), sum(d for d, _ in near), of_label(l), books) for i, l, near in found]


def plain_clusters(rows):
    kept = sound(rows, 256, 64)
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:40]
    centres = plain_rounds([v for _, v, _ in kept], [v for _, v, _ in first], 5)
    found = [(i, *nearest(v, centres)[::-1]) for i, v, _ in kept]
    total = sum(d for *_, d in found)
    return [(i, n, d, sum(e for _, m, e in found if m == n), total, digest(centres[n])) for i, n, d in found]


def made_up_rows(n):
    """Clumps of vectors with ties, copies, rounded components and missing or broken values."""
    draw = random.Random(8)
    clumps = [[draw.gauss(0, 0.2) for _ in range(64)] for _ in range(7)]
    rows = [[x + draw.gauss(0, 0.03) for x in draw.choice(clumps)] for _ in range(n)]
    rows += [[round(4 * x) / 4 for x in v] for v in rows[: n // 4]] + rows[:20] + [[0.0] * 64] * (n // 3)
    rows += [None, [None] * 64, [math.nan] + [0.1] * 63, [0.1] * 63 + [math.inf], [-7.5] * 64, [100.25] * 64]
    ids = draw.sample(range(10 * len(rows)), len(rows))
    ids[5:8] = [None, None, ids[0]]
    return [(i, v and [None if x is None else float(np.float32(x)) for x in v], draw.choice([None, 1, 2, 3])) for i, v in zip(ids, rows)]


@pytest.mark.parametrize("query, plain", [(embedding_codes, plain_codes), (embedding_clusters, plain_clusters)])
@pytest.mark.parametrize("n", [0, 9, 400])
def test_matches_plain_python(spark, scratch, query, plain, n):
    rows = made_up_rows(n) if n else []
    full = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    full.repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    got = [tuple(r) for r in query(spark, scratch).collect()]
    assert sorted(got, key=str) == sorted(plain(rows), key=str)


def test_vectors_of_other_lengths_have_no_cluster(spark, scratch):
    rows = [(1, [0.5] * 64, 1), (2, [0.5] * 63, 1), (3, [], None), (4, [0.5] * 65, 1)]
    spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    assert [r.vec_id for r in embedding_clusters(spark, scratch).collect()] == [1]
    assert sorted((r.vec_id, len(r.code)) for r in embedding_codes(spark, scratch).collect()) == [(n, 16) for n in (1, 2, 3, 4)]


@pytest.mark.parametrize("axes, side", [(2, 16), (3, 8), (5, 2)])
def test_hilbert_neighbours_touch(axes, side):
    points = np.stack(np.meshgrid(*[np.arange(side)] * axes), axis=-1).reshape(-1, axes)
    steps = np.abs(np.diff(points[np.argsort(hilbert_keys(points))], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_tight_blocks_are_counted_by_their_sums():
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.integers(0, 9, (320, 4)), rng.integers(900, 909, (333, 4))])
    entries = np.array([[5, 5, 5, 5], [4, 4, 4, 4], [905, 905, 905, 905]])
    blocks = vector_codes.FlatBlocks.build(points)
    assert (blocks.shortlists(entries).sum(axis=1) == 1).sum() >= 9
    near = ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
    assert (blocks.codes(entries)[0] == near).all()
    assert blocks.entry_sums(entries).tolist() == [[*points[near == n].sum(axis=0), (near == n).sum()] for n in range(3)]

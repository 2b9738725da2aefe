from __future__ import annotations

import numpy as np
import pytest

from pointstream.llm.embedding_dedup import near_duplicate_vectors


def by_all_pairs(rows, cosine):
    """Links and groups from the full similarity matrix."""
    X = np.array([np.zeros(8) if v is None or not np.isfinite(np.array(v, float)).all() else np.array(v, float) for _, v in rows])
    norm = np.linalg.norm(X, axis=1)
    unit = X / np.where(norm == 0, 1, norm)[:, None]
    linked = (unit @ unit.T >= cosine) & (norm > 0) & (norm > 0)[:, None]
    np.fill_diagonal(linked, False)
    group = np.array([i for i, _ in rows])
    while True:
        lower = np.minimum(group, np.where(linked, group, group.max()).min(axis=1))
        if (lower == group).all():
            return {i: (int(n), int(g)) for (i, _), n, g in zip(rows, linked.sum(axis=1), group)}
        group = lower


@pytest.mark.parametrize("cell_vectors", [4096, 60])
def test_matches_all_pairs(spark, cell_vectors):
    rng = np.random.default_rng(12)
    base = rng.normal(size=(30, 8))
    vectors = [*base, *(base[rng.integers(30, size=250)] + rng.normal(size=(250, 8)) * 0.25), *(base[0] + rng.normal(size=(200, 8)) * 0.1)]
    vectors += [base[1]] * 20 + [3 * base[2], np.zeros(8), [np.nan] * 8, [np.inf, *[1.0] * 7], None, [None, *[1.0] * 7]]
    rows = [(int(i), None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in zip(rng.permutation(len(vectors)), vectors)]
    plain = [(i, None if v is None or None in v else v) for i, v in rows]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id bigint, embedding array<float>, links int, cell string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table, cell_vectors=cell_vectors).collect()}
    assert got == by_all_pairs(plain, 0.95)


def test_odd_tables(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, None), (None, [1.0, 0.0]), (None, [1.0, 0.0]), (3, [1.0]), (4, []), (5, [0.0])]
    got = sorted(map(str, near_duplicate_vectors(spark.createDataFrame(rows, schema)).collect()))
    same = "Row(vec_id=None, n_links=2, component_id=3, kept=False)"
    alone = [f"Row(vec_id={n}, n_links=0, component_id={n}, kept=True)" for n in (1, 4, 5)]
    assert got == sorted([same, same, "Row(vec_id=3, n_links=2, component_id=3, kept=True)", *alone])


def test_groups_do_not_fuse_through_vectors_without_an_id(spark):
    rows = [(20, [1.0, 0.0, 0.0]), (None, [1.0, 0.1, 0.0]), (30, [0.0, 0.0, 1.0]), (None, [0.0, 0.1, 1.0]), (7, [0.0, 1.0, 0.0]), (7, [-1.0, 0.0, 0.0])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    linked = [(0, 1, 20, False), (0, 1, 30, False), (20, 1, 20, True), (30, 1, 30, True)]
    assert sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in got) == sorted([*linked, (7, 0, 7, True), (7, 0, 7, True)])

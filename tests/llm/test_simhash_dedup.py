from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from pointstream.llm.components import connected_components
from pointstream.llm.simhash_dedup import drop_near_duplicates, fingerprint_links, near_duplicate_groups, simhash


def components_by_search(nodes, edges):
    near = {n: set() for n in nodes}
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            n = todo.pop()
            if n not in found:
                found[n] = start
                todo += near[n]
    return found


def test_simhash_counts_bits_by_definition():
    words = "The Cat sat\ton the\x0bcat SAT on the mat".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > len(hashes) / 2)
    assert simhash("The Cat sat\ton the\x0bcat SAT on the mat", 3) == expected
    assert simhash("two words", 3) == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash(None, 3) == simhash(" \n", 3) == 0


def test_hash_agrees_with_spark(spark):
    value = spark.sql("select xxhash64('zoë saw it') h").first().h
    assert value % 2**64 == simhash("Zoë saw it", 3)


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, n) for n in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    edges += [(rng.randrange(300, 360), rng.randrange(300, 360)) for _ in range(40)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    real = [(a, b) for a, b in edges if a != b]
    assert got == components_by_search({n for e in real for n in e}, real)
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_links_connect_all_prints_within_the_radius(spark):
    rng = random.Random(5)
    prints = set()
    for _ in range(12):
        base = rng.getrandbits(64)
        prints |= {base} | {base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(9)}
    signed = {p - 2**64 if p >> 63 else p for p in prints}
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), 2).collect()
    distance = lambda a, b: ((a ^ b) % 2**64).bit_count()
    assert all(distance(a, b) <= 2 for a, b in links)
    every = [(a, b) for a in signed for b in signed if a < b and distance(a, b) <= 2]
    assert components_by_search(signed, links) == components_by_search(signed, every)


def test_groups_match_brute_force(spark, documents):
    rng = random.Random(1)
    base = [[f"w{rng.randrange(500)}" for _ in range(400)] for _ in range(8)]
    rows = [(n, " ".join(w)) for n, w in enumerate(base)]
    for n in range(40):
        words = list(rng.choice(base))
        words[rng.randrange(400)] = "changed"
        rows.append((100 + n, " ".join(words)))
    rows += [(50, None), (51, ""), (52, " \n "), (53, "word " * 30_000), (54, "word " * 30_000), (None, rows[0][1])]
    got = near_duplicate_groups(documents(rows)).collect()
    prints = {i if i is not None else 999: simhash(t, 3) for i, t in rows}
    edges = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = components_by_search(prints, edges)
    assert len(got) == len(rows)
    for r in got:
        key = 999 if r.doc_id is None else r.doc_id
        assert r.fingerprint == f"{prints[key]:016x}"
        assert r.component_id == expected[key]


def test_one_document_of_each_group_stays(documents):
    docs = documents([(3, "a b c d"), (1, "a b c d"), (1, "a b c d"), (2, "other words stand here"), (5, None), (4, "")])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
    assert drop_near_duplicates(docs.where(F.lit(False))).count() == 0


def test_texts_that_share_an_id_or_have_none_are_documents_of_their_own(documents):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(50)) for _ in range(6)]
    docs = documents([(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (None, texts[4]), (8, texts[4]), (9, texts[5])])
    assert sorted(r.text for r in drop_near_duplicates(docs).collect()) == sorted(texts)


def test_groups_do_not_fuse_through_documents_without_an_id(documents):
    rng = random.Random(4)

    def near_pair():
        """Two texts whose fingerprints differ in one or two bits."""
        words = [f"w{rng.randrange(500)}" for _ in range(400)]
        text = " ".join(words)
        changed = (" ".join([*words[:n], "changed", *words[n + 1 :]]) for n in range(400))
        return text, next(t for t in changed if 0 < (simhash(t, 3) ^ simhash(text, 3)).bit_count() <= 2)

    (a, near_a), (b, near_b) = near_pair(), near_pair()
    docs = documents([(20, a), (None, near_a), (30, b), (None, near_b)])
    got = sorted((r.doc_id or 0, r.component_id) for r in near_duplicate_groups(docs).collect())
    assert got == [(0, 20), (0, 30), (20, 20), (30, 30)]
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == {20, 30}

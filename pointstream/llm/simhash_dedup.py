"""Near-duplicate documents by SimHash, found with meet-in-the-middle ball hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointstream.llm.components import connected_components
from pointstream.llm.tables import id_key, id_value, stored, text_hash

HASH_SEED = 42
# Shingle hashes whose bits are counted at once; bounds the memory a very long text takes.
HASHES_PER_STEP = 1 << 16


def simhash(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of a text; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    A bit is set when more than half of the shingles' XXH64 hashes have it;
    a text shorter than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(p), HASH_SEED) for p in parts), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), HASHES_PER_STEP):
        rows = hashes[start : start + HASHES_PER_STEP].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``id`` (see :func:`id_key`), ``text_hash`` and ``fingerprint`` (the 64 bits as BIGINT) of every document."""

    @F.pandas_udf("bigint")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.fromiter((simhash(t, shingle) for t in texts), dtype=np.uint64, count=len(texts))
            yield pd.Series(values.view(np.int64))

    return docs.select(id_key("doc_id").alias("id"), text_hash().alias("text_hash"), fingerprint("text").alias("fingerprint"))


def fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``radius`` bits of each other.

    Every fingerprint is sent to all values within half the radius of it. Two
    fingerprints within the radius meet at some value, and all that meet at
    one value are within the radius of each other, so linking each to the next
    in order connects them without emitting all pairs. A value is met by a
    bounded number of distinct fingerprints (65 at radius 2), however many
    documents share them.
    """
    if radius % 2 or radius < 0:
        raise ValueError("the radius must be an even number of bits")
    flips = [sum(1 << b for b in bits) for n in range(radius // 2 + 1) for bits in combinations(range(64), n)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in flips])
    ball = distinct.select("fingerprint", F.explode(masks).alias("mask")).select(
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"), F.col("fingerprint").alias("a")
    )
    met = ball.withColumn("b", F.lead("a").over(Window.partitionBy("value").orderBy("a")))
    return met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius).select("a", "b").distinct()


def fingerprint_groups(prints: DataFrame, radius: int) -> DataFrame:
    """Every distinct ``fingerprint`` with its group's ``first`` document: the smallest (``id``, ``text_hash``)."""
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(F.struct("id", "text_hash")).alias("first")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    grouped = stored(grouped, "grouped-fingerprints")
    firsts = stored(grouped.groupBy("component").agg(F.min("first").alias("first")), "group-firsts")
    return grouped.select("fingerprint", "component").join(firsts, "component").select("fingerprint", "first")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs`` (``doc_id``, ``text``; other columns
    are ignored): ``doc_id``, ``fingerprint`` as 16 hexadecimal digits and
    ``component_id``, the smallest ``doc_id`` of the group. NULL, empty and
    blank texts have fingerprint 0 and are linked like any other. A NULL
    ``doc_id`` counts as larger than all others; rows that repeat a
    ``doc_id`` are kept. An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    return prints.join(fingerprint_groups(prints, radius), "fingerprint").select(
        id_value("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        id_value("first.id").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Keeps one document of every near-duplicate group: the one with the smallest ``doc_id``.

    All columns of ``docs`` are returned. Different texts are different
    documents, also when they share a ``doc_id`` or have none; of equal
    ``doc_id``, the smallest hash of the text decides.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    kept = fingerprint_groups(prints, radius).select("first.*").distinct()
    rows = docs.select(id_key("doc_id").alias("id"), text_hash().alias("text_hash"), F.struct("*").alias("row"))
    return rows.join(kept, ["id", "text_hash"], "left_semi").dropDuplicates(["id", "text_hash"]).select("row.*")

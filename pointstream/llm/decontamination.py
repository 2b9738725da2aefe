"""Benchmark decontamination: passages of a corpus that repeat benchmark items.

Everything runs as built-in DataFrame and SQL expressions:

1. Benchmark items and documents become lists of word-shingle hashes.
2. Wherever a document shares a shingle with an item, a window as long as the
   item is laid where that shingle puts the item's start. No similar passage is
   missed by this, as a passage without a common shingle has similarity 0.
3. Each window gets a SimHash over its shingles. Fingerprints are cut into one
   block more than the radius, so two within the radius agree in some block and
   meet in an equi-join on (item length, block number, block value).
4. Pairs within the radius are verified by their exact weighted similarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointstream.llm.tables import id_key, id_value, stored, text_hash

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Bits in which fingerprints may differ. At a similarity of 0.8 about ten of 64
# bits differ; more than 15 in 1.8 % of such pairs, more than 24 in none of 200,000
# simulated ones.
RADIUS = 24
# Columns that tell documents apart: an id can be missing or shared by different texts.
DOCUMENT = ["doc", "text_hash"]

# Weighted (multiset) Jaccard similarity of two hash lists: a shingle's weight is how often it occurs.
WEIGHTED_SIMILARITY_SQL = """
transform(array(aggregate(array_distinct(hashes), 0, (sum, h) -> sum + least(
    size(filter(hashes, x -> x = h)), size(filter(item_hashes, x -> x = h))))),
  common -> common / (size(hashes) + size(item_hashes) - common))[0]
"""

# Bit b is set when more than half of the hashes have it.
SIMHASH_SQL = """
coalesce(aggregate(sequence(0, 63), 0L, (bits, b) -> bits |
    if(2 * size(filter(hashes, h -> getbit(h, b) = 1)) > size(hashes), shiftleft(1L, b), 0L)), 0L)
"""


def words_of(text: str = "text"):
    """Lower-case runs of letters and digits; an empty array for NULL."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles_of(words: str, n: int):
    """64-bit hashes of all runs of ``n`` words, in order; an empty array when there are fewer."""
    parts = ", ".join(f"{words}[i + {k}]" for k in range(n))
    return F.expr(f"if(size({words}) >= {n}, transform(sequence(0, size({words}) - {n}), i -> xxhash64({parts})), cast(array() as array<bigint>))")


def block_masks(radius: int) -> list[int]:
    """Masks that cut 64 bits into one block more than ``radius``, as signed integers."""
    cuts = [64 * n // (radius + 1) for n in range(radius + 2)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def with_blocks(df: DataFrame, radius: int) -> DataFrame:
    """One row per block of ``print``: its number ``block`` and its ``bits``."""
    parts = [F.struct(F.lit(n).alias("block"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for n, m in enumerate(block_masks(radius))]
    return df.select("*", F.inline(F.array(*parts)))


def document_matches(docs: DataFrame, benchmark: DataFrame, shingle: int, similarity: float, radius: int) -> DataFrame:
    """The best window of every document and item that match, by the document's id key and text hash."""
    items = benchmark.select(id_key("item_id").alias("item"), words_of().alias("words")).distinct()
    items = items.select("item", F.size("words").alias("item_words"), shingles_of("words", shingle).alias("hashes")).where("size(hashes) > 0")
    items = stored(items.withColumn("print", F.expr(SIMHASH_SQL)), "benchmark-items")
    seeds = stored(items.select("item", "item_words", F.posexplode("hashes").alias("place", "hash")).distinct(), "benchmark-shingles")

    texts = docs.select(id_key("doc_id").alias("doc"), text_hash().alias("text_hash"), words_of().alias("words"))
    # The outer form of explode: for the plain one, Spark would filter out empty lists first,
    # and work out the shingles a second time for that.
    texts = texts.select(*DOCUMENT, F.size("words").alias("doc_words"), shingles_of("words", shingle).alias("hashes"))
    shared = texts.select(*DOCUMENT, "doc_words", F.posexplode_outer("hashes").alias("pos", "hash")).join(seeds, "hash")
    start = F.greatest(F.lit(0), F.least(F.col("pos") - F.col("place"), F.col("doc_words") - F.col("item_words")))
    # Each window goes with the items that it shares a shingle with, and meets no others.
    windows = shared.groupBy(*DOCUMENT, start.alias("start"), "item_words").agg(F.collect_set("item").alias("items"))
    windows = windows.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("start", "item_words", "items")).alias("windows"))
    windows = stored(windows, "benchmark-windows")

    cut = F.expr(f"transform(windows, w -> struct(w.start, w.item_words, w.items, slice(hashes, w.start + 1, w.item_words - {shingle - 1}) as hashes))")
    placed = texts.join(windows, DOCUMENT).select(*DOCUMENT, F.explode_outer(cut).alias("w")).select(*DOCUMENT, "w.*")
    prints = with_blocks(placed.withColumn("print", F.expr(SIMHASH_SQL)), radius).withColumn("item", F.explode("items"))
    of_items = with_blocks(items, radius).select("item", "item_words", "block", "bits", F.col("print").alias("item_print"), F.col("hashes").alias("item_hashes"))
    differ = F.col("print").bitwiseXOR(F.col("item_print"))
    # A pair can agree in several blocks; it is taken from the first of them.
    first = F.coalesce(*[F.when(differ.bitwiseAND(F.lit(m)) == 0, F.lit(n)) for n, m in enumerate(block_masks(radius))])
    close = prints.join(of_items, ["item", "item_words", "block", "bits"]).where((F.bit_count(differ) <= radius) & (F.col("block") == first))
    verified = close.withColumn("similarity", F.expr(WEIGHTED_SIMILARITY_SQL)).where(F.col("similarity") >= similarity)
    best = F.max_by(F.struct("start", "item_words"), F.struct("similarity", -F.col("start"))).alias("best")
    return verified.groupBy(*DOCUMENT, "item").agg(F.max("similarity").alias("similarity"), best)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, shingle: int = SHINGLE_WORDS, similarity: float = SIMILARITY, radius: int = RADIUS
) -> DataFrame:
    """Pairs of a document and a benchmark item that it repeats.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Returns ``doc_id``, ``item_id``, ``similarity`` of the best window
    and its place, ``first_word`` (from 0) and ``n_words``.

    Case, punctuation and white space do not count. NULL, empty and shorter
    texts than a shingle match nothing. A NULL id is an id like any other. An
    item's repeated rows with the same text count once; of equally similar
    windows the first is given. Different texts that share a ``doc_id`` are
    matched each on its own. Other columns are ignored.
    """
    return document_matches(docs, benchmark, shingle, similarity, radius).select(
        id_value("doc").alias("doc_id"),
        id_value("item").alias("item_id"),
        "similarity",
        F.col("best.start").alias("first_word"),
        F.col("best.item_words").alias("n_words"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that repeat no benchmark item."""
    found = document_matches(docs, benchmark, SHINGLE_WORDS, SIMILARITY, RADIUS).select(*DOCUMENT).distinct()
    rows = docs.select(id_key("doc_id").alias("doc"), text_hash().alias("text_hash"), F.struct("*").alias("row"))
    return rows.join(stored(found, "contaminated"), DOCUMENT, "left_anti").select("row.*")

"""Repeated passages across documents, found by hashing sentences, lines and runs of words.

A passage is a run of words that the texts have at an earlier place already, either
as one run of at least :data:`PASSAGE_WORDS` words, wherever it starts and ends, or
as neighbouring whole sentences and lines that add up to as many. The earliest
document and place keeps it; shorter repeats stay.

Hashing every run of words of every text would take many times the room of the
texts. So short marker runs are picked first, by their hashes, such that every
passage holds one and equal passages hold the same. A marker's surroundings are
all runs of passage length around it. Where those of a marker that occurs twice
are equal as a whole, they are one repeat. Only where they differ are the single
runs compared, and then once for all places with the same surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointstream.llm.tables import id_key, id_value, stored, text_hash
from pointstream.session import short_lived_shuffles

# Words that a repeated run must have to count as a passage.
PASSAGE_WORDS = 20
# Words of a marker; shorter ones are fewer, but occur twice by chance more often.
MARKER_WORDS = 8
SPACES = np.array([chr(c).isspace() for c in range(0x3001)] + [False])
SENTENCE_ENDS = np.array([chr(c) in ".!?" for c in range(128)])
# An odd number and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
DOCUMENT = ["id", "text_hash"]
# Lengths and the columns' order let Spark's compression save a sixth of what is shuffled.
PIECE_SCHEMA = "id bigint, text_hash bigint, hash bigint, rest bigint, word int, start int, chars int, words int, marked boolean"
PLACE = [*DOCUMENT, "word", "words"]
# What equal pieces have in common: for a marked one, the hashes of the marker and of its surroundings.
CONTENT = ["hash", "rest", "marked"]
# Pieces that a task holds at once, besides those of one more text.
PIECES_AT_ONCE = 1 << 18


@lru_cache
def powers_by_size(base: int, bits: int) -> np.ndarray:
    """The first ``2**bits`` powers, modulo 2**64."""
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(2**bits - 1, base, np.uint64)]), dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to n - 1, modulo 2**64."""
    return powers_by_size(base, n.bit_length())[:n]


def lowest_places(values: np.ndarray, width: int) -> np.ndarray:
    """Where the lowest of each ``width`` neighbours is, the leftmost of equal ones."""
    places, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = places[:-step], places[step:]
        places = np.where(values[right] < values[left], right, left)
        reach += step
    return places


class WordHashes:
    """128-bit hashes of any runs of a text's words, in which case and white space do not count."""

    def __init__(self, text: str):
        words = text.lower().split()
        self.n = len(words)
        hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), dtype="<u8").reshape(-1, 2)
        self.sums = np.zeros((self.n + 1, 2), np.uint64)
        np.cumsum(hashes * powers(BASE, self.n)[:, None], axis=0, dtype=np.uint64, out=self.sums[1:])
        self.back = powers(INVERSE, self.n + 1)

    def runs(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Two BIGINT columns with the hashes of the runs of words from ``first`` to before ``last``."""
        return ((self.sums[last] - self.sums[first]) * self.back[first, None]).view(np.int64)

    def every_run(self, words: int) -> np.ndarray:
        """The first of these columns for all runs of so many words."""
        sums = self.sums[:, 0]
        return ((sums[words:] - sums[:-words]) * self.back[: self.n - words + 1]).view(np.int64)


def word_places(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and which words end a sentence or line.

    Offsets are those of the text itself, in code points, with the end exclusive.
    """
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    spaces = np.concatenate([[True], SPACES[np.minimum(points, len(SPACES) - 1)], [True]])
    edges = np.flatnonzero(spaces[1:] != spaces[:-1])
    starts, ends = edges[::2], edges[1::2]
    lines = np.searchsorted(np.flatnonzero(points == ord("\n")), starts)
    closes = SENTENCE_ENDS[np.minimum(points[ends - 1], 127)] | (np.append(lines[1:], -1) != lines)
    return starts, ends, closes


def markers(hashes: WordHashes, passage_words: int) -> np.ndarray:
    """First words of the markers: of each run of passage length, the short run in it with the lowest hash."""
    size = min(MARKER_WORDS, passage_words)
    if hashes.n < passage_words:
        return np.zeros(0, np.int64)
    places = lowest_places(hashes.every_run(size), passage_words - size + 1)
    return places[np.diff(places, prepend=-1) > 0]


def tables_of(texts: Iterator[tuple[int, int, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """Tables with the columns of :data:`PIECE_SCHEMA`, from the id, the hash and the other columns of many texts."""

    def table() -> pd.DataFrame:
        counts = [len(columns) for _, _, columns in held]
        keys = {name: np.repeat(np.array([text[n] for text in held], np.int64), counts) for n, name in enumerate(DOCUMENT)}
        columns = np.concatenate([np.zeros((0, 7), np.int64), *(columns for _, _, columns in held)])
        rows = pd.DataFrame(keys | dict(zip(["hash", "rest", "word", "start", "chars", "words", "marked"], columns.T)))
        return rows.astype({"marked": bool})

    held, n = [], 0
    for text in texts:
        held.append(text)
        n += len(text[2])
        if n >= PIECES_AT_ONCE:
            yield table()
            held, n = [], 0
    yield table()


def repeated_pieces(pieces: DataFrame) -> DataFrame:
    """The pieces whose hash occurs more than once.

    ``copy`` is 0 for the first two pieces of a table with the same hash, which meet
    those of other tables, and counts on for the others, which are known to be repeated.
    So the rows of a very common piece are spread over many tasks.
    """
    met = F.count("*").over(Window.partitionBy("hash", "copy"))
    return pieces.withColumn("met", met).where("copy > 0 OR met > 1").drop("copy", "met")


def first_places(pieces: DataFrame, name: str) -> DataFrame:
    """For each content of pieces, the ``first`` and ``last`` place that has it."""
    place = F.struct(*PLACE)
    # Stored, so that joins with it stand alone and Spark can split the rows of a very common piece.
    return stored(pieces.groupBy(*CONTENT).agg(F.min(place).alias("first"), F.max(place).alias("last")), name)


def later_places(pieces: DataFrame, places: DataFrame, name: str) -> DataFrame:
    """The pieces whose content has an earlier place, with ``first_id``, the document of the first one."""
    several = places.where("first != last").drop("last")
    later = pieces.join(several, CONTENT).where(F.struct(*PLACE) > F.col("first"))
    return stored(later.select(*PLACE, "start", "chars", F.col("first.id").alias("first_id")), name)


def repeated_spans(texts: DataFrame, passage_words: int) -> DataFrame:
    """Units and runs of words that have an earlier place, as :func:`later_places` gives them.

    ``texts`` has ``id``, ``text_hash`` and ``text``, which is never NULL.
    """
    size = min(MARKER_WORDS, passage_words)

    def columns(hashes: np.ndarray, first: np.ndarray, last: np.ndarray, starts: np.ndarray, ends: np.ndarray, marked: int) -> np.ndarray:
        start = starts[first]
        return np.column_stack([hashes, first, start, ends[last - 1] - start, last - first, np.full(len(first), marked)])

    def units_and_markers(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            for i, key, text in batch.itertuples(index=False):
                hashes, (starts, ends, closes) = WordHashes(text), word_places(text)
                last = np.flatnonzero(closes) + 1
                first = np.append(0, last)[:-1]
                yield i, key, columns(hashes.runs(first, last), first, last, starts, ends, 0)
                marker = markers(hashes, passage_words)
                first, last = np.maximum(marker + size - passage_words, 0), np.minimum(marker + passage_words, hashes.n)
                content = np.column_stack([hashes.runs(marker, marker + size)[:, 0], hashes.runs(first, last)[:, 1]])
                yield i, key, columns(content, first, last, starts, ends, 1)

    def with_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables_of(units_and_markers(batches)):
            yield table.assign(copy=(table.groupby("hash", sort=False).cumcount() - 1).clip(lower=0))

    def runs_around(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            for i, key, text, froms, lengths in batch[[*DOCUMENT, "text", "froms", "lengths"]].itertuples(index=False):
                hashes, (starts, ends, _) = WordHashes(text), word_places(text)
                first = np.asarray(froms, np.int64)[:, None] + np.arange(passage_words - size + 1)
                first = np.unique(first[first + passage_words <= np.add(froms, lengths)[:, None]])
                last = first + passage_words
                yield i, key, columns(hashes.runs(first, last), first, last, starts, ends, 0)

    # Most pieces occur once, so only the others are stored.
    known = stored(repeated_pieces(texts.mapInPandas(with_copies, f"{PIECE_SCHEMA}, copy int")), "repeated-pieces")
    places = first_places(known, "first-places")
    spans = later_places(known, places, "later-pieces")

    # Markers with different surroundings: equal runs may reach over a part of them.
    around = places.where("marked")
    differing = around.join(around.groupBy("hash").count().where("count > 1"), "hash", "left_semi")
    surroundings = [F.collect_list(f"first.{column}").alias(name) for column, name in (("word", "froms"), ("words", "lengths"))]
    differing = stored(differing.groupBy(*(F.col(f"first.{c}").alias(c) for c in DOCUMENT)).agg(*surroundings), "differing-markers")
    runs = stored(texts.join(differing, DOCUMENT).mapInPandas(lambda batches: tables_of(runs_around(batches)), PIECE_SCHEMA), "word-runs")
    return spans.unionByName(later_places(runs, first_places(runs, "first-runs"), "later-runs"))


def repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS, unit_words: int | None = None) -> DataFrame:
    """Passages that an earlier document, or an earlier place of the same one, already has.

    Neighbouring whole sentences and lines count from ``unit_words`` on, which is
    ``passage_words`` unless given; 1 removes every later copy of any of them.

    ``docs`` has ``doc_id`` and ``text``; documents rank by ``doc_id``, NULL last. Returns
    one row per passage to remove: ``doc_id``, ``start`` and ``end`` in the original
    text (code points, end exclusive), ``n_words``, ``first_doc_id``, a document
    that has the passage's first words at an earlier place, and ``text_hash``, which
    tells texts apart that share a ``doc_id`` or have none. Rows with the same ``doc_id`` and
    text are one document given several times. NULL, empty and blank texts have
    no passages.
    """
    texts = docs.select(id_key("doc_id").alias("id"), text_hash().alias("text_hash"), "text").where("text IS NOT NULL")
    with short_lived_shuffles(docs.sparkSession):
        spans = repeated_spans(texts, passage_words)

    # Spans that overlap or touch are one passage.
    ordered = Window.partitionBy(*DOCUMENT).orderBy("word", "words")
    to_word = F.col("word") + F.col("words")
    reach = F.max(to_word).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("opens", F.coalesce(F.col("word") > reach, F.lit(True)).cast("int"))
    spans = spans.withColumn("passage", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    found = spans.groupBy(*DOCUMENT, "passage").agg(
        F.min("start").alias("start"),
        F.max(F.col("start") + F.col("chars")).alias("end"),
        (F.max(to_word) - F.min("word")).cast("bigint").alias("n_words"),
        F.min(F.struct("word", "first_id")).alias("keeper"),
    )
    return found.where(F.col("n_words") >= min(passage_words, unit_words or passage_words)).select(
        id_value("id").alias("doc_id"), "start", "end", "n_words", id_value("keeper.first_id").alias("first_doc_id"), "text_hash"
    )


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, without the given passages in ``text``."""
    cuts = passages.groupBy(id_key("doc_id").alias("key"), "text_hash").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("cuts"))

    @F.pandas_udf("string")
    def without(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, cuts):
            if text is not None and spans is not None:
                edges = [0, *(at for s in spans for at in (s["start"], s["end"])), len(text)]
                text = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append(text)
        return pd.Series(out, dtype=object)

    rows = docs.select(id_key("doc_id").alias("key"), text_hash().alias("text_hash"), F.struct("*").alias("row")).join(cuts, ["key", "text_hash"], "left")
    cut = rows.withColumn("row", F.col("row").withField("text", F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(without("row.text", "cuts"))))
    return cut.select("row.*")

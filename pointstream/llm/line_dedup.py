"""Line deduplication against levelled sorted runs of line hashes.

The index of lines seen so far is a folder of runs. A run is a Parquet table
of line digests and the document that keeps each line, sorted by digest. Every
new batch of documents anti-joins its digests with the runs and adds those left
as a run of its own. Once a level holds ``fanout`` runs they are merged into one
run of the next level, so a digest is rewritten only a logarithmic number of
times while the number of runs stays small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.llm.tables import id_key, stored, text_hash
from pointstream.session import run_dir

MIN_KEY_CHARS = 10
RUN_SCHEMA = "digest binary, keeper bigint"


def line_digest(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line's key; None when the key has too few code points to be compared.

    The key is the line without ASCII white space at both ends, A-Z lower-cased.
    """
    key = line.strip().lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


class LineIndex:
    """The levelled runs under ``path``, which any later session can open and extend.

    A run's folder is named by its level and the batches it covers. A run
    counts once its ``_SUCCESS`` file exists and until a run of a higher level
    covers its batches, so a crash between two steps loses or repeats nothing.
    """

    def __init__(self, spark: SparkSession, path: str, fanout: int = 4):
        self.spark, self.path, self.fanout = spark, path, fanout
        self._folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def runs(self) -> list[tuple[int, int, int]]:
        """The live runs as (level, first batch, last batch), oldest first."""
        if not self._files.exists(self._folder):
            return []
        names = [s.getPath() for s in self._files.listStatus(self._folder)]
        done = [p.getName() for p in names if self._files.exists(p.suffix("/_SUCCESS"))]
        runs = sorted(tuple(map(int, name.split("-"))) for name in done)
        covered = lambda r: any(o[0] > r[0] and o[1] <= r[1] and r[2] <= o[2] for o in runs)
        return sorted((r for r in runs if not covered(r)), key=lambda r: r[1])

    def lines(self) -> DataFrame:
        """All indexed lines: ``digest``, ``keeper``; no digest occurs twice."""
        return self._read(self.runs())

    def _read(self, runs: list[tuple[int, int, int]]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], RUN_SCHEMA)
        return self.spark.read.schema(RUN_SCHEMA).parquet(*(f"{self.path}/{a}-{b}-{c}" for a, b, c in runs))

    def _write(self, lines: DataFrame, level: int, first: int, last: int) -> None:
        ranges = lines.repartitionByRange("digest").sortWithinPartitions("digest")
        ranges.write.mode("overwrite").parquet(f"{self.path}/{level}-{first}-{last}")

    def add(self, lines: DataFrame) -> None:
        """Adds a batch of ``digest``, ``id`` rows; the smallest id keeps a line that no run has."""
        runs = self.runs()
        batch = runs[-1][2] + 1 if runs else 0
        keepers = lines.groupBy("digest").agg(F.min("id").alias("keeper"))
        self._write(keepers.join(self._read(runs), "digest", "left_anti"), 0, batch, batch)
        self._compact()

    def _compact(self) -> None:
        level = 0
        while len(full := [r for r in self.runs() if r[0] == level]) >= self.fanout:
            self._write(self._read(full), level + 1, full[0][1], full[-1][2])
            level += 1


def document_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """``id``, ``text_hash``, ``digest`` of every comparable line, once per document row."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                (i, key, d)
                for i, key, text in zip(batch["id"], batch["text_hash"], batch["text"])
                for d in {line_digest(line, min_chars) for line in (text or "").encode().split(b"\n")}
                if d is not None
            ]
            yield pd.DataFrame(found, columns=["id", "text_hash", "digest"])

    texts = docs.select(id_key("doc_id").alias("id"), text_hash().alias("text_hash"), "text")
    return texts.mapInPandas(digests, "id bigint, text_hash bigint, digest binary")


def dedup_lines(docs: DataFrame, index: LineIndex, batches: int = 1, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Drops every line that the index, or a document of smaller ``doc_id``, already has.

    The documents enter the index in ``batches`` of ascending ``doc_id``; with
    an empty index each line therefore stays only in the smallest ``doc_id``
    holding it, as often as it occurs there. Keys under ``min_chars`` code
    points are never dropped.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``row`` (all
    columns of ``docs`` as a struct) and ``deduped``, a struct of ``text``,
    ``n_lines`` (before) and ``n_dropped``. A NULL or empty text is one empty
    line and gives an empty text. A NULL ``doc_id`` counts as the largest id;
    rows that repeat a ``doc_id`` count as one document. An empty table gives
    an empty result.
    """
    lines = stored(document_lines(docs, min_chars), "document-lines")
    cuts = lines.approxQuantile("id", [n / batches for n in range(1, batches)], 0.01) if batches > 1 else []
    edges = [None, *sorted({int(c) for c in cuts}), None]
    for low, high in zip(edges, edges[1:]):
        part = lines if low is None else lines.where(F.col("id") > low)
        index.add(part if high is None else part.where(F.col("id") <= high))

    repeats = lines.join(index.lines(), "digest").where("keeper != id")
    # By text too, as many rows can share an id or have none.
    drops = repeats.groupBy("id", "text_hash").agg(F.collect_set("digest").alias("drops"))

    @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
    def without(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        out = []
        for text, gone in zip(texts, drops):
            every = (text or "").encode().split(b"\n")
            kept = every
            if gone is not None:
                gone = set(gone)
                kept = [line for line in every if line_digest(line, min_chars) not in gone]
            out.append((b"\n".join(kept).decode(), len(every), len(every) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    rows = docs.select(id_key("doc_id").alias("id"), text_hash().alias("text_hash"), F.struct("*").alias("row"))
    return rows.join(drops, ["id", "text_hash"], "left").select("row", without("row.text", "drops").alias("deduped"))


def new_line_index(spark: SparkSession) -> LineIndex:
    """An empty index in a new folder under the cluster's shared folder."""
    return LineIndex(spark, run_dir(spark, "line-runs"))

"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that the last stage kept and the
tables folder. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.llm.decontamination import drop_contaminated
from pointstream.llm.line_dedup import dedup_lines, new_line_index
from pointstream.llm.packing import default_tokenizer, pack_documents
from pointstream.llm.quality import drop_low_quality
from pointstream.llm.queries import LINE_BATCHES, table, training_labels
from pointstream.llm.simhash_dedup import drop_near_duplicates
from pointstream.llm.tables import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_low_quality(docs, training_labels(spark, tables))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the lines that others of smaller id have."""
    done = dedup_lines(docs, new_line_index(spark), LINE_BATCHES)
    changed = {"text": F.col("deduped.text"), "n_chars": F.char_length("deduped.text").cast("bigint")}
    row = F.col("row")
    for column, value in changed.items():
        if column in docs.columns:
            row = row.withField(column, F.when(F.col("deduped.n_dropped") > 0, value).otherwise(F.col(f"row.{column}")))
    return done.select(row.alias("row")).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return drop_near_duplicates(docs, shingle=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return drop_contaminated(docs, table(spark, tables, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token pieces of all documents, placed in training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table of a tables folder, writing each result in between."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

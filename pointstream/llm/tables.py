"""Intermediate tables of corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointstream.session import run_dir

# Stands for a NULL id inside an operator, so that it groups, joins and sorts last.
NO_ID = 2**63 - 1


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new table in the cluster's shared folder and reads it back.

    This cuts the lineage: a lost executor costs the rerun of later stages
    only. The file sizes also let Spark choose its joins by measured size.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_key(column: str) -> Column:
    """An id column as BIGINT, with :data:`NO_ID` for NULL."""
    return F.coalesce(F.col(column).cast("bigint"), F.lit(NO_ID))


def id_value(column: str) -> Column:
    """Undoes :func:`id_key`."""
    return F.nullif(F.col(column), F.lit(NO_ID))


def text_hash(column: str = "text") -> Column:
    """Tells documents apart that share an id or have none."""
    return F.xxhash64(column)

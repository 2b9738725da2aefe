"""Chat transcripts for training: logged snapshots collapsed, then rendered as text.

Chat services often log a conversation again after every turn, so each log entry
is the start of a longer one. Rolling hashes over the turns find them: the hash
after turn k covers turns 1 to k, so a conversation is a prefix of a longer one
exactly when its last hash is among the other's earlier ones.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from pointstream.llm.tables import NO_ID, id_key, id_value, stored

TURN_TEMPLATE = "<|{role}|>\n{text}\n"
END_OF_CHAT = "<|end|>"


@F.pandas_udf(ArrayType(BinaryType()))
def rolling_hashes(turns: pd.Series) -> pd.Series:
    """For each conversation, given as its turns' digests in order, the hash after every turn."""

    def rolled(digests) -> list[bytes]:
        out, last = [], b""
        for digest in digests:
            last = hashlib.blake2b(last + digest.encode(), digest_size=16).digest()
            out.append(last)
        return out

    return turns.map(rolled)


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations that are no prefix of a longer one, each different one once.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered
    by ``turn``, then role and text; exactly repeated rows count once. A NULL
    role or text is read as an empty one, a NULL turn comes first, and each row
    without a ``conv_id`` is a conversation of its own. Of equal conversations the smallest
    ``conv_id`` stays. Returns ``conv_id`` and ``turns``, an array of ``role`` and ``text``.
    """
    clean = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    turns = conversations.select(id_key("conv_id").alias("conv"), F.struct("turn", clean("role"), clean("text")).alias("said"))
    # Nothing tells which rows without an id belong together, and they could be too many for one group.
    turns = turns.withColumn("lone", F.when(F.col("conv") == NO_ID, F.sha2(F.to_json("said"), 256)))
    whole = turns.groupBy("conv", "lone").agg(F.array_sort(F.collect_set("said")).alias("turns"))
    digests = F.transform("turns", lambda t: F.concat(F.sha2(t.role, 256), F.sha2(t.text, 256)))
    whole = stored(whole.select("conv", "turns", rolling_hashes(digests).alias("hashes")), "conversations")

    longer = whole.select(F.explode(F.slice("hashes", F.lit(1), F.size("hashes") - 1)).alias("last")).distinct()
    whole = whole.withColumn("last", F.element_at("hashes", -1))
    kept = whole.groupBy("last").agg(F.min("conv").alias("conv")).join(longer, "last", "left_anti")
    said = F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    return whole.join(kept, ["conv", "last"]).select(id_value("conv").alias("conv_id"), said.alias("turns"))


def render_chats(conversations: DataFrame) -> DataFrame:
    """Maximal conversations as training text: ``conv_id``, ``n_turns`` and ``text``."""
    before, between, after = TURN_TEMPLATE.replace("{text}", "{role}").split("{role}")
    line = lambda t: F.concat(F.lit(before), t.role, F.lit(between), t.text, F.lit(after))
    text = F.concat(F.array_join(F.transform("turns", line), ""), F.lit(END_OF_CHAT))
    return maximal_conversations(conversations).select("conv_id", F.size("turns").alias("n_turns"), text.alias("text"))

"""Secret scanning with an incremental ledger of scanned blobs.

Every version of every file is addressed by the hash of its content. The ledger
records which blobs were scanned with which version of the rules, and what was
found, so a later scan reads only blobs and rule versions it has not seen, while
the findings are still reported for all paths that hold a blob.
"""

from __future__ import annotations

import hashlib
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointstream.llm.tables import stored


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: a pattern, and how long its match (or one group of it) must be."""

    kind: str
    pattern: str
    min_chars: int
    group: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}", 18),
    SecretRule("hex", r"[0-9a-f]{16,}", 16),
)
LEDGER_SCHEMA = "blob string, rules string, findings array<struct<kind:string, start:int, end:int>>"
PLACES = "array<struct<start:int, rank:int, end:int>>"


def rules_version(rules: tuple[SecretRule, ...]) -> str:
    """Changes whenever a rule does."""
    return hashlib.sha256(repr([astuple(r) for r in rules]).encode()).hexdigest()[:16]


def rule_spans(text: Column, matches: Column, rule: SecretRule, rank: int) -> Column:
    """Places of the rule's ``matches`` in ``text`` as an array of ``start``, ``rank``, ``end``.

    What lies between the matches and the matches themselves, taken in turn,
    make up the text, so the lengths so far give each match's place. Offsets
    count code points and the end is exclusive.
    """
    none = F.array().cast(PLACES)
    between = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(matches))
    parts = F.zip_with(matches, between, lambda match, gap: F.struct(match.alias("match"), F.char_length(gap).alias("gap")))

    def step(done: Column, part: Column) -> Column:
        start = done.end + part.gap
        end = start + F.char_length(part.match)
        secret = F.regexp_extract(part.match, rule.pattern, rule.group) if rule.group else part.match
        place = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        places = F.when(F.char_length(secret) >= rule.min_chars, F.array_append(done.places, place)).otherwise(done.places)
        return F.struct(end.alias("end"), places.alias("places"))

    begin = F.struct(F.lit(0).alias("end"), none.alias("places"))
    return F.when(F.size(matches) > 0, F.aggregate(parts, begin, step, lambda done: done.places)).otherwise(none)


def secrets_in(texts: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Replaces ``text`` by ``findings``: ``kind``, ``start``, ``end`` by start, then in the order of the rules."""
    found = [F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0)).alias(f"found_{n}") for n, r in enumerate(rules)]
    places = [rule_spans(F.col("text"), F.col(f"found_{n}"), r, n) for n, r in enumerate(rules)]
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    named = lambda p: F.struct(F.get(kinds, p.rank).alias("kind"), p.start.alias("start"), p.end.alias("end"))
    others = [c for c in texts.columns if c != "text"]
    return texts.select("*", *found).select(*others, F.transform(F.array_sort(F.concat(*places)), named).alias("findings"))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Finds secrets in all versions, scanning only blobs that the ledger has not seen with these rules.

    ``versions`` has ``path`` and ``text``, one row per historical version of a
    path; ``ledger`` is a Parquet folder that grows with each call and need not
    exist yet. Returns one row per version: ``path``, ``blob`` (SHA-256 of the
    text) and ``findings``, an array of ``kind``, ``start`` and ``end``. A NULL
    text is scanned as an empty one, a NULL path is a path like any other,
    repeated rows are all reported, and other columns are ignored. An empty
    table gives an empty result.
    """
    spark = versions.sparkSession
    version = rules_version(rules)
    texts = versions.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    blobs = stored(texts.select("path", "blob"), "blobs")

    def scanned() -> DataFrame:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rules") == version)

    # Appending nothing creates a new ledger and leaves an old one as it is.
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    # One path stands for all that hold a blob, so copies are not scanned.
    unseen = blobs.groupBy("blob").agg(F.min(F.struct("path")).alias("holder")).join(scanned(), "blob", "left_anti")
    unseen = stored(unseen.select(F.col("blob").alias("unseen"), F.col("holder.path").alias("holder")), "unseen-blobs")
    chosen = texts.join(unseen, F.col("path").eqNullSafe(F.col("holder")) & (F.col("blob") == F.col("unseen"))).select("blob", "text")
    findings = secrets_in(chosen, rules).dropDuplicates(["blob"])
    findings.select("blob", F.lit(version).alias("rules"), "findings").write.mode("append").parquet(ledger)
    return blobs.join(scanned().select("blob", "findings"), "blob").select("path", "blob", "findings")

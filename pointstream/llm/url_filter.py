"""URL filtering against a sorted array of 64-bit rule digests.

Rules name a host and the start of a path, such as ``example.com/en/``. They are
packed into three flat files: the sorted XXH64 digests, the rules' texts in the
same order, and the texts' bounds. Executors fetch the files once and map them
into memory, so a list of many millions of rules costs each worker only the pages
it touches. A URL is looked up by hashing the few rules that could fit it,
searching all of a batch's digests at once, and comparing the stored text of each
hit, so a digest collision never decides.
"""

from __future__ import annotations

import mmap
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.session import run_dir

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def share_file(spark: SparkSession, folder: str, name: str, content: bytes) -> str:
    """Writes a file to the cluster's shared folder and has every executor fetch it; returns its name."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    for start in range(0, len(content), 1 << 20):
        out.write(bytearray(content[start : start + (1 << 20)]))
    out.close()
    spark.sparkContext.addFile(str(path))
    return name


def share_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Packs ``(verdict, rule)`` pairs for the executors and returns the name to look them up by.

    The list is a curated one that fits the machine that packs it: about
    20 bytes a rule and its text. Of repeated rules the last one counts.
    """
    verdicts = {rule: verdict for verdict, rule in rules}
    order = sorted(verdicts, key=lambda r: xxhash.xxh64_intdigest(r))
    texts = [(verdicts[r] + "\t" + r).encode() for r in order]
    folder = run_dir(spark, "url-rules")
    name = folder.rsplit("/", 1)[1]
    share_file(spark, folder, f"{name}.digests", np.array([xxhash.xxh64_intdigest(r) for r in order], "<u8").tobytes())
    share_file(spark, folder, f"{name}.bounds", np.cumsum([0, *map(len, texts)], dtype="<u8").tobytes())
    share_file(spark, folder, f"{name}.texts", b"".join(texts))
    share_file(spark, folder, f"{name}.depths", np.array(sorted({len(r) - r.find("/") for r in order}), "<u8").tobytes())
    return name


class RuleArray:
    """The packed rules, mapped into memory."""

    def __init__(self, name: str):
        self.digests, self.bounds, depths = (self._numbers(f"{name}.{part}") for part in ("digests", "bounds", "depths"))
        self.depths = depths.tolist()
        with open(SparkFiles.get(f"{name}.texts"), "rb") as file:
            size = os.fstat(file.fileno()).st_size
            self.texts = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ) if size else b""

    @staticmethod
    def _numbers(name: str) -> np.ndarray:
        path = SparkFiles.get(name)
        return np.memmap(path, "<u8", "r") if os.path.getsize(path) else np.zeros(0, "<u8")

    def candidates(self, host: str, path: str) -> list[str]:
        """All rules that would fit, longest first: the host and its parents with the path starts of known lengths."""
        labels = host.split(".")
        hosts = [".".join(labels[n:]) for n in range(len(labels))]
        found = {h + path[:depth] for h in hosts for depth in self.depths if depth <= len(path)}
        return sorted(found, key=lambda rule: (-len(rule), rule))

    def lookup(self, urls: list[tuple[str, str]]) -> list[tuple[str | None, str | None]]:
        """The longest fitting rule and its verdict for every (host, path), or a pair of None."""
        tried = [self.candidates(*url) for url in urls]
        keys = np.array([xxhash.xxh64_intdigest(rule) for rules in tried for rule in rules], "<u8")
        places = np.searchsorted(self.digests, keys)
        hits = places < len(self.digests)
        hits[hits] = self.digests[places[hits]] == keys[hits]
        at, found = 0, []
        for rules in tried:
            near = (self._confirmed(rules[n], places[at + n]) for n in np.flatnonzero(hits[at : at + len(rules)]))
            found.append(next((pair for pair in near if pair), (None, None)))
            at += len(rules)
        return found

    def _confirmed(self, rule: str, place: int) -> tuple[str, str] | None:
        while place < len(self.digests) and self.digests[place] == xxhash.xxh64_intdigest(rule):
            verdict, text = self.texts[self.bounds[place] : self.bounds[place + 1]].decode().split("\t", 1)
            if text == rule:
                return rule, verdict
            place += 1
        return None


@lru_cache(maxsize=4)
def rule_array(name: str) -> RuleArray:
    """The worker's view of the rules, kept between its batches."""
    return RuleArray(name)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], otherwise: str = ALLOW) -> DataFrame:
    """Judges ``pages.url`` by the longest rule that fits it.

    A rule is a host, a ``/`` and the rest of a path start; it fits URLs of that
    host and its subdomains whose path starts with the rule's. Returns one row
    per page: ``row`` (all columns as a struct), ``host``, ``path``, ``rule`` (NULL if
    none fits) and ``verdict``, which is ``otherwise`` for a URL on no list. A
    NULL URL or one without ``://`` has an empty host and path. An empty table
    gives an empty result, and without rules every page gets ``otherwise``.
    """
    name = share_rules(pages.sparkSession, rules)

    @F.pandas_udf("rule string, verdict string")
    def judged(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            yield pd.DataFrame(rule_array(name).lookup(list(zip(hosts, paths))), columns=["rule", "verdict"], dtype=object)

    parts = pages.select(F.struct("*").alias("row"), url_host("url").alias("host"), url_path("url").alias("path"))
    found = parts.select("*", judged("host", "path").alias("judged"))
    return found.select("row", "host", "path", "judged.rule", F.coalesce("judged.verdict", F.lit(otherwise)).alias("verdict"))

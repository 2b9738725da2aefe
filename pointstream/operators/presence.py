"""Whether somebody is present, estimated from the other sensors by a naive Bayes model.

Each field's documented range is cut into equal bins. A bin's weight tells how much more
often its values come with motion than without; a point's weights add up. A missing field
adds nothing, so every point gets an estimate. The model is a table of a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointstream.functions.bands import DOCUMENTED_RANGES

BINS = 64
# What presence shows in, besides the hour of the day.
SIGNS = tuple(f for f in DOCUMENTED_RANGES if f not in ("motion", "battery_level"))
PRIOR = "any"


def sign_bins() -> dict[str, Column]:
    """The bin of every sign of a point, from 0; values outside the documented range have the first and last one."""
    bins = {f: F.expr(f"width_bucket({f}, double({low}), double({high}), {BINS})") for f, (low, high) in DOCUMENTED_RANGES.items() if f in SIGNS}
    return {PRIOR: F.lit(0), "hour": F.floor(F.pmod(F.unix_seconds("time"), F.lit(86_400)) / 3600)} | bins


def learn_presence(points: DataFrame) -> DataFrame:
    """The model of ``motion`` in merged points: ``sign``, ``bin`` and ``weight``; points without a motion are ignored."""
    signs = F.array(*[F.struct(F.lit(name).alias("sign"), bin_.cast("int").alias("bin")) for name, bin_ in sign_bins().items()])
    counts = points.where("motion IS NOT NULL").select("motion", F.inline(signs)).where("bin IS NOT NULL").groupBy("sign", "bin")
    counts = counts.agg(F.count_if(F.col("motion") == 1).alias("with"), F.count_if(F.col("motion") != 1).alias("without"))
    totals = counts.groupBy("sign").agg(F.sum("with").alias("all_with"), F.sum("without").alias("all_without"))
    # Every bin counts one more of each kind, so that rare ones don't decide alone.
    odds = F.log((F.col("with") + 1) / (F.col("without") + 1))
    of_all = F.when(F.col("sign") == PRIOR, F.lit(0.0)).otherwise(F.log((F.col("all_with") + 1) / (F.col("all_without") + 1)))
    return counts.join(totals, "sign").select("sign", "bin", (odds - of_all).alias("weight"))


def presence(model: DataFrame) -> Column:
    """The probability from 0 to 1 that ``motion`` is 1 in a point, by a learned model; 0.5 for an empty one."""
    weights: dict[str, dict[int, float]] = {}
    for r in model.collect():  # at most one row per sign and bin
        weights.setdefault(r.sign, {})[r.bin] = r.weight
    total = F.lit(0.0)
    for name, bin_ in sign_bins().items():
        if name in weights:
            listed = F.array(*[F.lit(float(weights[name].get(n, 0.0))) for n in range(BINS + 2)])
            total += F.coalesce(F.get(listed, bin_.cast("int")), F.lit(0.0))
    return 1 / (1 + F.exp(-total))

"""Reading points back from line-protocol text, as time-series databases export it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointstream.functions.time import utc_date
from pointstream.schema import FIELDS, INT_FIELDS, SERIES_KEY, TAGS

# A name or tag value: a backslash takes the special meaning from what follows it.
TEXT = r"(?:[^\\,= ]|\\.)"
QUOTED = r'"(?:[^"\\]|\\.)*+"'
VALUE = rf"(?:[-+0-9.eE]++[iu]?|{QUOTED}|[tT](?:rue|RUE)?|[fF](?:alse|ALSE)?)"
LINE = rf"^({TEXT}++)((?:,{TEXT}++={TEXT}*+)*+) ({TEXT}++={VALUE}(?:,{TEXT}++={VALUE})*+) (-?\d+)$"


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([,= ])", "$1")


def parse_lines(lines: DataFrame) -> DataFrame:
    """``line`` split into series key and fields; all NULL for a line that holds no point.

    Tags and fields may come in any order; ones that points do not have, and fields of text
    or truth values, are ignored.
    """
    # Matching the pattern is the costly part, so one match finds all parts. A line holds no line break, which can part them.
    found = F.split(F.regexp_replace("line", LINE, "\n$1\n$2\n$3\n$4\n"), "\n")
    part = lambda n: F.get("found", F.lit(n))
    values = F.when(part(3).contains('"'), F.regexp_replace(part(3), QUOTED, "")).otherwise(part(3))
    split = lines.select("line", found.alias("found"))
    split = split.select("line", part(1).isNotNull().alias("is_point"), part(1).alias("name"), part(2).alias("tags"), values.alias("values"), part(4).alias("nanos"))
    tags = [unescaped(F.regexp_extract("tags", rf",{tag}=({TEXT}*+)", 1)).alias(tag) for tag in TAGS]
    number = lambda field: F.regexp_extract("values", rf"(?:^|,){field}=([^,i]+)", 1)
    value = lambda field: F.when(F.col("values").contains(f"{field}="), number(field))
    fields = [value(f).try_cast("int" if f in INT_FIELDS else "double").alias(f) for f in FIELDS]
    micros = F.floor(F.col("nanos").try_cast("decimal(30,0)") / 1000).cast("bigint")
    return split.select("line", "is_point", unescaped(F.col("name")).alias("measurement"), F.timestamp_micros(micros).alias("time"), *tags, *fields)


def merge_lines(parsed: DataFrame) -> DataFrame:
    """One point per series and time from lines that each hold some of its fields."""
    merged = parsed.groupBy(*SERIES_KEY).agg(*[F.max(f).alias(f) for f in FIELDS])
    return merged.select("measurement", "time", *TAGS, *FIELDS, utc_date("time").alias("date"))

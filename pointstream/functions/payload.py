"""Column expressions for reading device JSON payloads.

Parsing uses Spark's JSON reader against the fixed payload schema, so keys
are case-sensitive, unknown keys are ignored and a field of the wrong JSON
type (a quoted number, a boolean motion, a float motion) reads as missing
while the rest of the object is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointstream.schema import PAYLOAD

# Zone-less payload times are UTC, whatever the session time zone.
JSON_OPTIONS = {"timeZone": "UTC", "mode": "PERMISSIVE"}

_ANY_OBJECT = T.MapType(T.StringType(), T.StringType())
_NUMERIC_TIME = T.StructType([T.StructField("timestamp", T.DoubleType())])


def decode_utf8(binary: Column) -> Column:
    """Text of UTF-8 bytes; NULL stays NULL and empty stays empty."""
    return binary.cast("string")


def holds_one_object(text: Column) -> Column:
    """True when the text may be one JSON object, and surely is not several.

    Spark's reader stops after the first complete value and ignores what
    follows. A text whose only closing brace is its last character cannot hold
    more than one object. Any other text is read once more as the only element of
    a list, which fails if an object is followed by anything but white space.
    """
    plain = text.startswith("{") & text.endswith("}") & (F.instr(text, "}") == F.char_length(text))
    braces = text.rlike(r"^[ \t\n\r]*\{") & text.rlike(r"\}[ \t\n\r]*$")
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(_ANY_OBJECT), JSON_OPTIONS)
    return F.when(plain, F.lit(True)).when(braces, F.coalesce(F.size(listed) == 1, F.lit(False))).otherwise(F.lit(False))


def parse_payload(text: Column, schema: T.StructType = PAYLOAD) -> Column:
    """Parse one payload into a struct; NULL unless it is UTF-8 text holding one object.

    Keep the result in its own column and read fields from it: the parse
    then runs once per row however many fields are read.
    """
    readable = F.is_valid_utf8(text) & holds_one_object(text)
    return F.from_json(F.when(readable, text), schema, JSON_OPTIONS)


# Epoch microseconds of 0001-01-01 00:00:00 and of 9999-12-31 23:59:59.999999 UTC.
MIN_TIME_US = -62_135_596_800_000_000
MAX_TIME_US = 253_402_300_799_999_999


def numeric_epoch_time(text: Column) -> Column:
    """A payload time given as a fractional JSON number, read as epoch seconds.

    Spark's reader already takes a whole number as epoch seconds; this
    narrow second parse is only meant for rows whose time is still NULL.
    """
    seconds = F.from_json(text, _NUMERIC_TIME, JSON_OPTIONS).getField("timestamp")
    in_range = F.abs(seconds) < F.lit(2.6e11)
    return F.when(in_range, F.timestamp_micros(F.round(seconds * 1e6).cast("long")))


def dated_time(time: Column, text: Column) -> Column:
    """The payload's parsed time, or NULL when its text gives a time of day without a date.

    Spark's reader completes such a text with the current date, so only times
    close to now can be of that kind. The payload is read again only if a search
    finds such a text, or a backslash that could hide one.
    """
    near = F.abs(F.datediff(time, F.current_timestamp())) <= 1
    suspect = text.rlike(r'"timestamp"\s*:\s*"\s*T?\d{1,2}:') | text.contains("\\")
    undated = F.when(near & suspect, F.get_json_object(text, "$.timestamp").rlike(r"^\s*T?\d{1,2}:"))
    return F.when(~F.coalesce(undated, F.lit(False)), time)


def calendar_time(time: Column) -> Column:
    """The time when it lies in years 1 to 9999, else NULL (treated as unparseable)."""
    micros = F.unix_micros(time)
    return F.when(micros.between(F.lit(MIN_TIME_US), F.lit(MAX_TIME_US)), time)


def is_json_object(text: Column) -> Column:
    """True when the text is valid UTF-8 holding one JSON object (NaN values allowed)."""
    readable = F.is_valid_utf8(text) & holds_one_object(text)
    return F.coalesce(readable & F.from_json(text, _ANY_OBJECT, JSON_OPTIONS).isNotNull(), F.lit(False))


def finite_or_null(value: Column) -> Column:
    """The value when it is a finite number, else NULL (NaN and infinities are missing)."""
    return F.when(F.abs(value) < F.lit(float("inf")), value)

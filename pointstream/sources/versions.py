"""A point store with versions: writes are added beside each other and merged when read.

Every write lands as a layer of its own, sorted by device and time within each date.
A version is a small table that lists the live parts, one per layer, measurement and
date. It counts once it is written to the end, so a reader sees whole versions only.
Nothing is ever changed in place: a write leaves the stored dates as they are, and
every earlier version stays readable. One writer at a time.

Layers hold the writes as they arrived, with what orders them, so points come out the
same wherever one write ends and the next begins.

    <root>/layers/layer=<id>-<level>/portion=<name>/measurement=<m>/date=<d>/
    <root>/versions/<number>-<id>-<write>/
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointstream.functions.time import utc_date_of
from pointstream.operators.merge import compact_points, merge_newest, newest_value
from pointstream.schema import FIELDS, PARTITION_COLUMNS, POINT, POINT_COLUMNS, SERIES_KEY
from pointstream.session import complete_tables
from pointstream.sources.store import filter_time_range

# A point as written, with its place in the log. History has no arrival time.
WRITE = (
    T.StructType([*POINT.fields])
    .add("arrival_time", T.TimestampType())
    .add("partition", T.IntegerType())
    .add("write", T.StringType())
)
# Later writes come last; those of the log after all history.
WRITE_ORDER = ("logged", "arrival_time", "partition", "seq")
# Parts of one date and level that are folded into one of the next level.
PARTS_PER_FOLD = 16
MERGED = "merged"


class PointVersions:
    """The versioned point store in the folder ``root``, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _folders(self) -> dict[int, str]:
        """The folder of every version, by its number, ascending."""
        return {int(name.split("-", 1)[0]): name for name in complete_tables(self.spark, f"{self.root}/versions")}

    def versions(self) -> dict[int, str]:
        """The number of every version, ascending, with the name of the write that made it."""
        return {number: name.split("-", 2)[2] for number, name in self._folders().items()}

    def parts(self, version: int | None = None) -> list[str]:
        """The live parts of a version, the latest by default; none in an empty store."""
        folders = self._folders()
        if not folders and version is None:
            return []
        folder = folders[max(folders) if version is None else version]
        return sorted(r.part for r in self.spark.read.schema("part string").parquet(f"{self.root}/versions/{folder}").collect())

    def _publish(self, parts: list[str], write: str) -> int:
        number = max(self._folders(), default=-1) + 1
        listed = self.spark.createDataFrame([(part,) for part in parts], "part string").coalesce(1)
        listed.write.parquet(f"{self.root}/versions/{number:09d}-{uuid.uuid4().hex[:8]}-{write}")
        return number

    def _write_layer(self, writes: DataFrame, level: str) -> list[str]:
        """Writes a layer and lists its parts."""
        layer, folders = f"layer={uuid.uuid4().hex}-{level}", ["portion", *PARTITION_COLUMNS]
        rows = writes.hint("rebalance", *folders).sortWithinPartitions(*folders, "device_id", "time")
        rows.write.partitionBy(*folders).parquet(f"{self.root}/layers/{layer}")
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/layers/{layer}/*/*/*")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return sorted(layer + str(f.getPath()).split(layer, 1)[1] for f in found)

    def add_portions(self, points: DataFrame, portion: Column, level: str = "0") -> list[int]:
        """Writes points in one job and publishes a version per portion, in the order of the portions' names.

        ``points`` has the columns of a point and, if they come from a log, ``arrival_time`` and ``partition``.
        """
        for column in ("arrival_time", "partition"):
            if column not in points.columns:
                points = points.withColumn(column, F.lit(None).cast(WRITE[column].dataType))
        writes = points.withColumn("write", portion.cast("string")).withColumn("portion", F.col("write"))
        added = defaultdict(list)
        for part in self._write_layer(writes.select(*WRITE.fieldNames(), "portion"), level):
            added[part.split("portion=", 1)[1].split("/", 1)[0]].append(part)
        live, numbers = self.parts(), []
        for write in sorted(added):
            live = live + added[write]
            numbers.append(self._publish(live, write))
        return numbers

    def start(self, history: DataFrame) -> None:
        """Makes the merged history the first version."""
        if self.versions():
            raise ValueError(f"{self.root} has versions already")
        self.add_portions(compact_points(history), F.lit("history"), MERGED)

    def add(self, points: DataFrame, write: str | None = None) -> None:
        """Adds points as one new version; does nothing if there are none, or if ``write`` is a version already."""
        if write is None or write not in self.versions().values():
            self.add_portions(points, F.lit(write or uuid.uuid4().hex))

    def restore(self, version: int) -> None:
        """Makes an earlier version the latest again, which undoes the writes since."""
        self._publish(self.parts(version), f"restored{version}")

    def fold(self, parts_per_fold: int = PARTS_PER_FOLD) -> None:
        """Joins the small parts of dates that many writes touched; a new version with the same points.

        Parts move up a level when they are joined, so a write is copied a few times only, however many follow.
        """
        level, live = 0, self.parts()
        while of_level := [part for part in live if part.split("/")[0].endswith(f"-{level}")]:
            by_date = defaultdict(list)
            for part in of_level:
                by_date[part.split("/", 2)[2]].append(part)
            full = [part for parts in by_date.values() if len(parts) >= parts_per_fold for part in parts]
            if full:
                joined = self._write_layer(self._read(full).withColumn("portion", F.lit("folded")), str(level + 1))
                live = sorted({*live, *joined} - {*full})
                self._publish(live, f"folded{uuid.uuid4().hex}")
            level += 1

    def _read(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], WRITE)
        layers = f"{self.root}/layers"
        read = self.spark.read.schema(WRITE).option("basePath", layers)
        return read.parquet(*(f"{layers}/{part}" for part in parts)).select(*WRITE.fieldNames())

    def points(self, version: int | None = None, start=None, end=None, dates=None) -> DataFrame:
        """The points of a version, the latest by default, one per series and time.

        With ``start`` and ``end``, only points between them, both included, and only the parts of these dates are
        read; with ``dates``, only the parts of those. Dates with nothing but merged history are not merged again.
        """
        wanted = None if dates is None else {str(date) for date in dates}
        by_date = defaultdict(list)
        for part in self.parts(version):
            date = part.rsplit("date=", 1)[1]
            in_range = start is None or str(utc_date_of(start)) <= date <= str(utc_date_of(end))
            if in_range and (wanted is None or date in wanted):
                by_date[part.split("/", 2)[2]].append(part)
        alone = [parts[0] for parts in by_date.values() if len(parts) == 1 and f"-{MERGED}/" in parts[0]]
        others = sorted({part for parts in by_date.values() for part in parts} - {*alone})
        found = self._read(alone).select(*POINT_COLUMNS)
        if others:
            writes = self._read(others).withColumn("logged", F.col("arrival_time").isNotNull())
            merged = merge_newest(writes, (*SERIES_KEY, "date"), WRITE_ORDER, newest=("seq",), largest=("processed_time",))
            found = found.unionByName(merged.select(*POINT_COLUMNS))
        return found if start is None else filter_time_range(found, start, end)

    def changes(self) -> DataFrame:
        """Per write with points in the latest version: ``write``, ``version``, and how many points it ``added`` and ``changed``.

        A point is changed if one of its fields is. All versions are compared in one pass: each point's fields are
        followed from write to write.
        """
        numbers = [(write, number) for number, write in self.versions().items()]
        numbers = self.spark.createDataFrame(numbers, "write string, version bigint")
        # Broadcast, since one write, such as the history, can hold most of the points.
        writes = self._read(self.parts()).join(F.broadcast(numbers), "write").withColumn("logged", F.col("arrival_time").isNotNull())
        # Moved and sorted once, as stored: the keys lead both the groups and the window below.
        writes = writes.repartition(*SERIES_KEY)
        present = [newest_value(field, WRITE_ORDER, with_order=True).alias(field) for field in FIELDS]
        touched = writes.groupBy(*SERIES_KEY, "version", "write").agg(*present)
        in_order = Window.partitionBy(*SERIES_KEY).orderBy("version")
        so_far = touched.withColumns({field: F.max(field).over(in_order)["_v"] for field in FIELDS})
        fields = F.struct(*FIELDS)
        so_far = so_far.select("write", "version", fields.alias("now"), F.lag(fields).over(in_order).alias("before"))
        new = F.col("before").isNull()
        return so_far.groupBy("write", "version").agg(
            F.count_if(new).alias("added"), F.count_if(~new & ~F.col("now").eqNullSafe(F.col("before"))).alias("changed")
        )

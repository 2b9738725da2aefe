"""Compression of vectors to short codes: each part of a vector becomes the number of a codebook entry.

Every task keeps its vectors' parts in flat blocks along a Hilbert curve, so a block's
parts lie close together in a small box. A block stores its box and its sum. Whenever
the codebook changes, the distances from a box to the entries leave a shortlist of
entries that can be nearest to anything in it. If one entry is left, the block counts
as a whole, by its sum; otherwise only the shortlist is compared, in exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructType

from pointstream.llm.integer_vectors import SUMS_SCHEMA, first_vectors, floor_means, group_sums, matrix, sums_batch
from pointstream.llm.tables import stored

BLOCK = 32


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """The places of integer points on a Hilbert curve through the box that holds them.

    Each axis counts with as many leading bits as fit into 63 bits together; beyond 63 axes, only the first count.
    """
    points = points[:, :63]
    axes = points.shape[1]
    bits = 63 // axes
    low = points.min(axis=0)
    span = int((points - low).max()).bit_length()
    x = ((points - low) >> max(span - bits, 0)).T.copy()
    # Undo, from the largest cells to the smallest, how the curve turns inside each cell.
    for bit in range(bits - 1, 0, -1):
        rest = (1 << bit) - 1
        for axis in range(axes):
            upper = (x[axis] >> bit) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & rest)
            x[0] ^= np.where(upper, rest, swap)
            x[axis] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit) & 1
    return key


@dataclass
class FlatBlocks:
    """Points in Hilbert order, cut into blocks of :data:`BLOCK`; the last one is filled up with its last point."""

    order: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @staticmethod
    def build(points: np.ndarray) -> FlatBlocks:
        order = np.argsort(hilbert_keys(points), kind="stable")
        points = points[order]
        starts = np.arange(0, len(points), BLOCK)
        filled = np.concatenate([points, np.repeat(points[-1:], -len(points) % BLOCK, axis=0)])
        blocks = filled.reshape(len(starts), BLOCK, -1)
        return FlatBlocks(order, filled, blocks.min(axis=1), blocks.max(axis=1), np.add.reduceat(points, starts))

    def pack(self) -> dict[str, bytes]:
        return {f.name: getattr(self, f.name).tobytes() for f in fields(self)}

    @staticmethod
    def unpack(packed: dict[str, bytes], length: int) -> FlatBlocks:
        arrays = {name: np.frombuffer(data, np.int64) for name, data in packed.items()}
        return FlatBlocks(arrays.pop("order"), **{name: a.reshape(-1, length) for name, a in arrays.items()})

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """For each block and entry, whether the entry can be the nearest one of any point in the block's box."""
        below, above = self.low[:, None] - entries, entries - self.high[:, None]
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.minimum(below, above) ** 2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def nearest(self, entries: np.ndarray, listed: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For all points of some blocks, the nearest entry, the lower one on a tie, and its squared distance."""
        points = self.points.reshape(len(listed), BLOCK, -1)
        code, distance = np.empty((2, len(listed), BLOCK), np.int64)
        sizes = listed.sum(axis=1)
        for size in np.unique(sizes[blocks]):
            some = blocks[sizes[blocks] == size]
            numbers = np.nonzero(listed[some])[1].reshape(len(some), size)
            near = entries[numbers]
            squares = (near**2).sum(axis=2)[:, None] - 2 * (points[some] @ near.transpose(0, 2, 1))
            best = squares.argmin(axis=2)
            code[some] = np.take_along_axis(numbers, best, axis=1)
            distance[some] = np.take_along_axis(squares, best[..., None], axis=2)[..., 0] + (points[some] ** 2).sum(axis=2)
        return code[blocks], distance[blocks]

    def entry_sums(self, entries: np.ndarray) -> np.ndarray:
        """Per entry, the sum and number of the points nearest to it."""
        listed = self.shortlists(entries)
        whole = listed.sum(axis=1) == 1
        whole[-1] = False  # its filling doesn't count
        open_ = np.flatnonzero(~whole)
        code, _ = self.nearest(entries, listed, open_)
        points = self.points.reshape(len(listed), BLOCK, -1)[open_].reshape(code.size, -1)
        real = code.size - (len(self.points) - len(self.order))
        sums = group_sums(points[:real], code.ravel()[:real], len(entries))
        by_block = group_sums(self.sums[whole], listed[whole].argmax(axis=1), len(entries))
        by_block[:, -1] *= BLOCK
        return sums + by_block

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every point and its squared distance, in the points' first order."""
        listed = self.shortlists(entries)
        found = self.nearest(entries, listed, np.arange(len(listed)))
        out = np.empty((2, len(self.order)), np.int64)
        out[:, self.order] = [values.ravel()[: len(self.order)] for values in found]
        return out[0], out[1]


PACKED = StructType()
for _field in fields(FlatBlocks):
    PACKED = PACKED.add(_field.name, BinaryType())


def part_blocks(points: DataFrame, length: int, parts: int) -> DataFrame:
    """``rows``, the rows of one Arrow batch, and ``parts``, the blocks of each part of their vectors."""
    arrow_type = pa.list_(pa.struct([(f.name, pa.binary()) for f in fields(FlatBlocks)]))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cut = np.split(matrix(batch["vector"], length), parts, axis=1)
                rows = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch["row"])
                blocks = pa.array([[FlatBlocks.build(part).pack() for part in cut]], arrow_type)
                yield pa.RecordBatch.from_arrays([rows, blocks], names=["rows", "parts"])

    schema = StructType().add("rows", ArrayType(points.schema["row"].dataType)).add("parts", ArrayType(PACKED))
    return points.select("row", "vector").mapInArrow(build, schema)


def compress_vectors(points: DataFrame, order: Column, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Learns a codebook for each part position and gives every vector its codes.

    ``points`` has ``row`` and ``vector`` as :func:`integer_vectors` makes them. Vectors are cut into
    ``parts`` of equal length; shorter ones, and a length that ``parts`` doesn't divide, are filled up
    with zeros. The codebooks start as the parts of the first vectors by ``order`` and move to the
    floored means of the parts nearest to them, ``rounds`` times; unused entries stay.

    Returns ``row``, ``codes`` (one entry number per part) and ``error`` (squared distance to the
    entries), and the codebooks, an array by part, entry and component. An empty table gives an
    empty result and codebooks without entries.
    """
    longest = points.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // parts)
    length = width * parts
    filling = F.array_repeat(F.lit(0), F.lit(length) - F.size("vector"))
    points = points.withColumn("vector", F.concat("vector", filling))
    books = np.stack(np.split(first_vectors(points, entries, length, order), parts, axis=1))
    chunks = stored(part_blocks(points, length, parts), "vector-blocks")

    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts, books.shape[1], width + 1), np.int64)
            for batch in batches:
                for chunk in batch["parts"]:
                    for n, packed in enumerate(chunk.as_py()):
                        total[n] += FlatBlocks.unpack(packed, width).entry_sums(books[n])
            yield sums_batch(total.reshape(-1, width + 1))

        moved = floor_means(chunks.select("parts").mapInArrow(sums, SUMS_SCHEMA), books.reshape(-1, width))
        books = moved.reshape(books.shape)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in zip(batch["rows"], batch["parts"]):
                found = [FlatBlocks.unpack(packed, width).codes(book) for packed, book in zip(chunk.as_py(), books)]
                codes, errors = np.stack([c for c, _ in found], axis=1), sum(d for _, d in found)
                codes = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1) * parts, pa.int32()), pa.array(codes.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([rows.values, codes, pa.array(errors)], names=["row", "codes", "error"])

    schema = StructType([points.schema["row"]]).add("codes", ArrayType(IntegerType())).add("error", LongType())
    return chunks.mapInArrow(coded, schema), books

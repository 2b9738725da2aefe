"""Packing tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import math
import os
import string
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointstream.llm.tables import stored
from pointstream.session import small_python_batches

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Text bytes packed by one task: about a thousand sequences, so that the last,
# partly filled ones of a task hardly count, and small enough for any executor.
TEXT_BYTES_PER_TASK = 12_000_000
# Open sequences of a task. Each costs a few bytes, whatever its length.
OPEN_SEQUENCES = 16_384
# Words whose ids a worker remembers before it forgets those not seen lately.
CACHED_WORDS = 400_000
# New words tokenised as one text; the tokenizer holds far more than the ids of each token.
WORDS_PER_CALL = 4096
# Characters whose tokens are handed over at once; bounds a worker's memory.
CHARACTERS_PER_STEP = 2_000_000


def rows_in_turn(values: np.ndarray, lengths: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The values of the named rows one after the other; ``lengths`` cuts ``values`` into rows."""
    ends, taken = np.cumsum(lengths, dtype=np.int32), lengths[rows]
    places = np.repeat(ends[rows] - np.cumsum(taken, dtype=np.int32), taken)
    places += np.arange(len(places), dtype=np.int32)
    return values[places]


def words_and_marks(chunks: pa.StringArray) -> pa.StringArray:
    """Two strings for each chunk: a word of letters and the marks after it, or the whole chunk and nothing."""
    words = pc.utf8_rtrim(chunks, string.punctuation)
    # A letter whose normal form ends in an accent of its own stays with the marks, as the accent joins them.
    apart = pc.and_not(pc.utf8_is_alpha(pc.utf8_normalize(words, "NFC")), pc.ends_with(words, "İ"))
    words = pc.if_else(apart, words, chunks)
    word_bytes, all_bytes = pc.binary_length(words).to_numpy(), pc.binary_length(chunks).to_numpy()
    lengths = np.stack([word_bytes, all_bytes - word_bytes], axis=1).ravel()
    cuts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(cuts), chunks.buffers()[2])


class ChunkTokenizer:
    """Token ids of whole texts, with the ids of repeated words remembered.

    For a tokenizer whose tokens never hold white space, nor letters beside
    punctuation, a text's ids are those of its words and marks in a row, so
    most words are tokenised once per worker.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers."""
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        chunks = split.values.dictionary_encode()
        parts = words_and_marks(chunks.dictionary).dictionary_encode()
        found = self._ids(parts.dictionary.to_pylist())
        lengths, rows = np.fromiter(map(len, found), np.int32, len(found)) // 4, parts.indices.to_numpy()
        ids = rows_in_turn(np.frombuffer(b"".join(found), "<u4"), lengths, rows)
        lengths, rows = lengths[rows].reshape(-1, 2).sum(axis=1, dtype=np.int32), chunks.indices.to_numpy()
        ids = rows_in_turn(ids, lengths, rows)
        ends = np.concatenate([[0], np.cumsum(lengths[rows])])[split.offsets.to_numpy()].tolist()
        return [ids[start:end] for start, end in pairwise(ends)]

    def _ids(self, parts: list[str]) -> list[bytes]:
        """The ids of different words and marks."""
        known = self.known
        new = [part for part in parts if part not in known]
        words = [part for part in new if normalize("NFC", part.lower()).isalpha()]
        for first in range(0, len(words), WORDS_PER_CALL):
            some = words[first : first + WORDS_PER_CALL]
            known.update(zip(some, self._word_ids(some)))
        others = [part for part in new if part not in known]
        known.update(zip(others, self._each(others)))
        found = [known[part] for part in parts]
        if len(known) > CACHED_WORDS:
            self.known = {"": b"", **dict(zip(parts, found))}
        return found

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of words, tokenised as one text and cut after each token that ends a word."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words):  # a word was split after all, or the tokenizer marks no ends
            return self._each(words)
        data = ids.tobytes()
        return [data[start:end] for start, end in pairwise([0, *(4 * ends).tolist()])]

    def _each(self, parts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [np.array(f.ids, "<u4").tobytes() for f in found]


@lru_cache(maxsize=1)
def chunk_tokenizer(path: str) -> ChunkTokenizer:
    """The worker's tokenizer, kept between its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    return ChunkTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Cuts each document's tokens, ended by :data:`END_OF_DOCUMENT`, into pieces of at most ``length``.

    ``tokenizer`` is the path of a ``tokenizers`` file that all executors have.
    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it),
    ``length``, ``ids_crc32`` (of the little-endian 32-bit ids) and, if wanted,
    ``ids``. A NULL or empty text is a document of the end token alone.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = chunk_tokenizer(tokenizer)
        names = [c.split()[0] for c in schema.split(", ")]
        for batch in batches:
            batch["text"] = batch["text"].fillna("")
            for _, some in batch.groupby(batch["text"].str.len().cumsum() // CHARACTERS_PER_STEP):
                rows = []
                for doc_id, ids in zip(some["doc_id"].astype("Int64"), encoder.encode(some["text"].tolist())):
                    ids = np.append(ids, np.uint32(END_OF_DOCUMENT))
                    for n, start in enumerate(range(0, len(ids), length)):
                        part = ids[start : start + length]
                        rows.append((doc_id, n, start, len(part), zlib.crc32(part.tobytes()), part.view(np.int32))[: len(names)])
                yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInPandas(pieces, schema)


class OpenSequences:
    """Online best fit over a bounded number of open sequences.

    Bit ``f`` of ``free`` is set while some open sequence has ``f`` free
    tokens, so the tightest fit is the lowest set bit from a piece's length on.
    When too many are open, the fullest closes first.
    """

    def __init__(self, length: int, most: int = OPEN_SEQUENCES):
        self.length, self.most = length, most
        self.free = 0
        self.open: dict[int, list[int]] = defaultdict(list)
        self.n_open = self.n_made = 0

    def _take(self, at_least: int) -> tuple[int, int] | None:
        fits = self.free >> at_least
        if not fits:
            return None
        space = at_least + (fits & -fits).bit_length() - 1
        sequence = self.open[space].pop()
        if not self.open[space]:
            self.free ^= 1 << space
        self.n_open -= 1
        return sequence, space

    def place(self, tokens: int) -> tuple[int, int]:
        """Puts a piece into a sequence; returns the sequence's number and the piece's offset."""
        taken = self._take(tokens)
        if taken is None:
            taken = self.n_made, self.length
            self.n_made += 1
        sequence, space = taken
        if left := space - tokens:
            if self.n_open == self.most:
                self._take(1)
            self.open[left].append(sequence)
            self.free |= 1 << left
            self.n_open += 1
        return sequence, self.length - space


def best_fit(pieces: DataFrame, tasks: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces; each of ``tasks`` partitions packs its own sequences.

    A partition places its pieces longest first, so short ones fill the gaps.
    The order is fixed by the pieces themselves: a task that is run again
    after a lost executor gives the same sequences.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequences = OpenSequences(length)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [sequences.place(n) for n in batch["length"]]
            yield batch.assign(
                doc_id=batch["doc_id"].astype("Int64"), sequence_id=[first + s for s, _ in placed], offset=[o for _, o in placed]
            )

    order = [F.desc("length"), "doc_id", "piece", "ids_crc32"]
    spread = pieces.repartition(tasks, "doc_id", "piece", "ids_crc32").sortWithinPartitions(*order)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return spread.mapInPandas(pack, f"{fields}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Packs all documents (``doc_id``, ``text``) into sequences of at most ``length`` tokens.

    Only documents longer than a sequence are cut. Returns the columns of
    :func:`token_pieces` with ``sequence_id`` and ``offset``; the offsets of a
    sequence run from 0 without gaps. Other columns are ignored, repeated rows
    and NULL ids are packed like any other, and an empty table gives an empty
    result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = math.ceil(size / TEXT_BYTES_PER_TASK) or 1
    pieces = token_pieces(docs, tokenizer, length, with_ids)
    if not with_ids:
        return best_fit(pieces, tasks, length)
    # Places depend on lengths alone, so the ids stay where they are until each piece has its place.
    with small_python_batches(docs.sparkSession):
        pieces = stored(pieces.withColumn("key", F.monotonically_increasing_id()), "token-pieces")
    places = best_fit(pieces.drop("ids", "start"), tasks, length).select("key", "sequence_id", "offset")
    return pieces.join(stored(places, "piece-places"), "key").drop("key")


def default_tokenizer() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

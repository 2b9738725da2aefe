"""SentencePiece BPE encoding and decoding of whole texts, exact and in linear time.

BPE merges the best-scored neighbours again and again. Its result can be found from
left to right instead: a row of pieces is the result exactly when every two
neighbours, merged anew by themselves, stay as they are. So the longest piece that
starts at a place is tried first, then shorter ones, and when none goes with the
piece before it, that piece is taken back. Places from which no row of pieces
reaches the end are marked and never tried again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Space-separated chunks, and pairs of pieces, whose results a worker remembers.
CACHED_CHUNKS = 300_000
CACHED_PAIRS = 1 << 19
# Longer chunks hardly occur twice.
CACHED_LENGTH = 40
# Documents whose ids are handed over at once; bounds a worker's memory.
DOCUMENTS_PER_STEP = 256


class PieceTokenizer:
    """Encodes and decodes texts with a SentencePiece BPE model of normal, byte, control and unknown pieces."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        self.bytes = [self.model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special = lambda i: self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)
        self.ids = {self.model.id_to_piece(i): i for i in ids if not special(i)}
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        # Pieces that merging never makes can't be part of a result.
        made = {piece: piece for piece in self.ids if self.merge(piece) == [piece]}
        self.matches = ahocorasick.Automaton()
        for piece in made:
            self.matches.add_word(piece, (len(piece) - 1, piece))
        self.matches.make_automaton()
        self.shorter = {piece: next((made[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in made), None) for piece in made}
        self.apart: dict[tuple[str, str], bool] = {}
        # Merges never cross a place between two characters that no piece has side by side.
        self.neighbours = {piece[n : n + 2] for piece in self.ids for n in range(len(piece) - 1)}
        cut_at_spaces = all(pair[0] == SPACE for pair in self.neighbours if pair[1] == SPACE)
        self.chunks = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if cut_at_spaces else ".+", re.DOTALL)
        self.codes = {piece: np.int32(i).tobytes() for piece, i in self.ids.items()}
        self.known: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """BPE by its definition: the best-scored neighbours merge first, the leftmost of equals. For short texts."""
        parts, scores = list(text), self.scores
        while True:
            best, at = -np.inf, -1
            for n in range(len(parts) - 1):
                score = scores.get(parts[n] + parts[n + 1], -np.inf)
                if score > best:
                    best, at = score, n
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def stay_apart(self, left: str, right: str) -> bool:
        """True if merging two neighbouring pieces anew gives the same two pieces."""
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) >= CACHED_PAIRS:
                self.apart.clear()
            known = self.apart[left, right] = self.merge(left + right) == [left, right]
        return known

    def pieces(self, text: str) -> list[str]:
        """The pieces of a chunk; a character that is no piece stands for itself."""
        longest = list(text)
        for end, (before, piece) in self.matches.iter(text):
            longest[end - before] = piece  # the longest match from a place ends last
        failed = bytearray(len(text) // 8 + 1)
        found: list[str] = []
        at = 0
        while at < len(text):
            piece = longest[at]
            while failed[(end := at + len(piece)) >> 3] >> (end & 7) & 1 or found and not self.stay_apart(found[-1], piece):
                piece = self.shorter.get(piece)
                while piece is None:
                    failed[at >> 3] |= 1 << (at & 7)
                    taken_back = found.pop()
                    at -= len(taken_back)
                    piece = self.shorter.get(taken_back)
            found.append(piece)
            at = end
        return found

    def _code(self, piece: str) -> bytes:
        """The id of a piece, or the ids of its bytes if it is a character outside the vocabulary."""
        return self.codes.get(piece) or np.array([self.bytes[byte] for byte in piece.encode()], "<i4").tobytes()

    def _learn(self, chunk: str) -> bytes:
        """The ids of a chunk that is not remembered."""
        neighbours, known = self.neighbours, self.known
        cuts = None
        if not chunk[1:].isalpha():  # words mostly have none
            cuts = [n for n in range(1, len(chunk)) if chunk[n - 1 : n + 1] not in neighbours]
        if cuts:
            parts = [chunk[a:b] for a, b in zip([0, *cuts], [*cuts, len(chunk)])]
            found = b"".join([known.get(part) or self._learn(part) for part in parts])
        else:
            found = b"".join(map(self._code, self.pieces(chunk)))
        if len(chunk) <= CACHED_LENGTH:
            if len(known) >= CACHED_CHUNKS:
                known.clear()
            known[chunk] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as 32-bit integers."""
        known = self.known
        chunks = self.chunks.findall(self.model.normalize(text))
        return np.frombuffer(b"".join([known.get(chunk) or self._learn(chunk) for chunk in chunks]), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids."""
        return self.model.decode(ids.tolist())


@lru_cache(maxsize=1)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """The worker's tokenizer, kept between its tasks."""
    return PieceTokenizer(path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Encodes every whole text (``doc_id``, ``text``) and decodes the ids again.

    ``model`` is the path of a SentencePiece model file that all executors have.
    Returns one row per row: ``doc_id``, ``ids`` and ``decoded``. Begin and end ids
    are not added. A NULL or empty text has no ids; NULL ids, repeated rows and an
    empty table are treated like any other, and other columns are ignored.
    """

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = piece_tokenizer(model)
        for batch in batches:
            for first in range(0, len(batch), DOCUMENTS_PER_STEP):
                some = batch.iloc[first : first + DOCUMENTS_PER_STEP]
                ids = [tokenizer.encode(text or "") for text in some["text"]]
                yield pd.DataFrame({"doc_id": some["doc_id"].astype("Int64").array, "ids": ids, "decoded": map(tokenizer.decode, ids)})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInPandas(encoded, "doc_id bigint, ids array<int>, decoded string")


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)

"""Packing of tokenized documents into training sequences by bounded-space best fit.

Every task packs its own documents in one pass.  A fixed number of sequences is
open at a time.  A bitset has one bit for each amount of free space that some
open sequence has, so the best fit is the lowest set bit at or above a piece's
length.  When nothing fits and no more may open, the fullest one closes.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.llm.bpe import byte_characters
from ioclake.tables import read

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 1024
END_OF_DOCUMENT = 0
BATCH_ROWS = 2000

# The split that byte-level vocabularies of this kind are defined with.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer white space would need more of a stack than the split's look-ahead has.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")

PACKED = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def byte_level_encoding(definition: str) -> tiktoken.Encoding:
    """A byte-level tokenizer file as an encoding with the same ids."""
    spec = json.loads(definition)
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text, special tokens included."""
    parts, at = [], 0
    for space in LONG_SPACE.finditer(text):
        # As the split has it, the last character belongs to a word behind the white space.
        end = space.end()
        if end < len(text) and not text.startswith(tuple(encoding.special_tokens_set), end):
            end -= 1
        parts.append(encoding.encode_to_numpy(text[at : space.start()], allowed_special="all"))
        parts.append(encoding._encode_single_piece(text[space.start() : end]))
        at = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[at:], allowed_special="all")])


class Piece(NamedTuple):
    doc_id: int | None
    number: int
    start: int
    ids: np.ndarray


class OpenSequences:
    """The open sequences, found by their free space."""

    def __init__(self, tokens: int, limit: int):
        self.tokens, self.limit = tokens, limit
        self.free = 0  # bit f: some open sequence has f tokens free
        self.by_free: dict[int, list[list[Piece]]] = defaultdict(list)
        self.count = 0

    def _take(self, free: int) -> list[Piece]:
        pieces = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free &= ~(1 << free)
        self.count -= 1
        return pieces

    def add(self, piece: Piece) -> list[list[Piece]]:
        """Put a piece where it leaves the least room; return the sequences that closed."""
        size, closed = len(piece.ids), []
        fits = self.free >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            pieces = self._take(room)
        else:
            if self.count == self.limit and size < self.tokens:
                closed.append(self._take((self.free & -self.free).bit_length() - 1))
            room, pieces = self.tokens, []
        pieces.append(piece)
        if room == size:
            return [*closed, pieces]
        self.by_free[room - size].append(pieces)
        self.free |= 1 << (room - size)
        self.count += 1
        return closed

    def rest(self) -> list[Piece]:
        """All pieces of the sequences that are still open."""
        return [p for group in self.by_free.values() for pieces in group for p in pieces]


def cut(doc_id: int | None, ids: np.ndarray, tokens: int) -> Iterator[Piece]:
    """Whole documents, or full pieces of longer ones behind a first piece with the remainder."""
    start, stop = 0, len(ids) % tokens or tokens
    number = 0
    while start < len(ids):
        yield Piece(doc_id, number, start, ids[start:stop])
        start, stop, number = stop, stop + tokens, number + 1


def closed_sequences(pieces: Iterator[Piece], tokens: int, limit: int) -> Iterator[list[Piece]]:
    """Sequences in the order in which they close; what is open at the end is packed again, longest first."""
    bins = OpenSequences(tokens, limit)
    for piece in pieces:
        yield from bins.add(piece)
    last = OpenSequences(tokens, limit)
    for piece in sorted(bins.rest(), key=lambda p: -len(p.ids)):
        yield from last.add(piece)
    for group in last.by_free.values():
        yield from group


def pack_documents(docs: DataFrame, tokenizer_file: str, tokens: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and place every piece in a sequence of at most ``tokens`` ids.

    Each document ends in id 0; a null text counts as empty.  ``ids`` holds a
    piece's token ids as little-endian unsigned 32-bit numbers.  Rows with the
    same doc_id are packed as separate documents.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())  # one vocabulary file, a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(definition.value)
        task = TaskContext.get().partitionId() << 33

        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                    ids = encode(encoding, text.as_py() or "")
                    yield from cut(doc_id.as_py(), np.append(ids, END_OF_DOCUMENT).astype("<u4"), tokens)

        rows: list[tuple] = []
        for number, sequence in enumerate(closed_sequences(pieces(), tokens, open_sequences)):
            offset = 0
            for p in sequence:
                rows.append((p.doc_id, p.number, p.start, len(p.ids), p.ids.tobytes(), task + number, offset))
                offset += len(p.ids)
            if len(rows) >= BATCH_ROWS:
                yield packed_batch(rows)
                rows = []
        if rows:
            yield packed_batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PACKED)


def packed_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def run_pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return packing_report(read(spark, root, "documents"))


def packing_report(docs: DataFrame) -> DataFrame:
    """The packed pieces with a checksum in place of their token ids."""
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")

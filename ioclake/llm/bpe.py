"""Byte-pair encoding and decoding of whole texts with a word-end vocabulary.

Each distinct word is encoded once.  Its parts lie in a row of a matrix beside
the merge ranks of neighbouring parts; the smallest rank of every row is merged
at a time, the boundary behind it is deleted and the two ranks that touch the
new part are looked up again.  Short words need few steps on contiguous
arrays; words beyond ``LONG_WORD`` parts use a heap instead, because scanning
costs the square of the length.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.tables import read

LONG_WORD = 256
CACHED_CHUNKS = 400_000
SLICE_ROWS = 1024
NO_RANK = np.iinfo(np.int32).max

# White space of the vocabulary's own pattern syntax; Python's str.split also
# splits at the controls 0x1C to 0x1F, which are ordinary characters here.
SPACE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
EXTRA_SPLITS = re.compile("[\x1c-\x1f]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    stand_in = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}
    return [stand_in[b] for b in range(256)]


class Ragged(NamedTuple):
    """Rows of different length in one array."""

    values: np.ndarray
    begin: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, values: list[np.ndarray], sizes: list) -> Ragged:
        size = np.concatenate([np.zeros(0, np.int64), *sizes]).astype(np.int64)
        return cls(np.concatenate([np.zeros(0, np.int32), *values]), np.cumsum(size) - size, size)

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the given rows, one after the other, and where each row begins, with an end."""
        size = self.size[rows]
        ends = np.concatenate([[0], np.cumsum(size)])
        return self.values[np.repeat(self.begin[rows] - ends[:-1], size) + np.arange(ends[-1])], ends


class WordEncoder:
    """Encodes and decodes texts by a tokenizer file's vocabulary, merges and split pattern."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocab = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = pa.array(self._names(vocab | self.special), pa.string())
        self.width = len(self.names)
        merges = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], np.int64).reshape(-1, 3)
        keys = merges[:, 0] * self.width + merges[:, 1]
        self.by_key = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.by_key]
        self.merged = merges[:, 2].astype(np.int32)
        chars = byte_characters()
        self.inner = np.array([vocab[c] for c in chars], np.int32)
        self.last = np.array([vocab[c + self.suffix] for c in chars], np.int32)
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"].replace(r"\s", SPACE))
        self.spaces = re.compile(f"[{SPACE}]+")
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.forget()

    @staticmethod
    def _names(vocab: dict[str, int]) -> list[str]:
        names = [""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            names[i] = token
        return names

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of neighbours; ``NO_RANK`` where they do not merge."""
        key = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.keys[at] == key), self.by_key[at], NO_RANK).astype(np.int32)

    def merge_rows(self, parts: np.ndarray) -> np.ndarray:
        """Merge every row of ``parts`` (padded with -1) until no neighbours merge."""
        done = parts.copy()
        rows = np.arange(len(parts))
        rank = self.ranks(parts[:, :-1], parts[:, 1:])
        column = np.arange(parts.shape[1])
        while rank.shape[1]:
            at = rank.argmin(1)
            least = rank[np.arange(len(rank)), at]
            going = least < NO_RANK
            if not going.all():
                done[rows[~going]] = parts[~going]
                rows, parts, rank, at, least = rows[going], parts[going], rank[going], at[going], least[going]
            if not len(rows):
                break
            each = np.arange(len(rows))
            parts[each, at] = self.merged[least]
            behind = column[None, :-1] > at[:, None]
            parts[:, :-1] = np.where(behind, parts[:, 1:], parts[:, :-1])
            parts[:, -1] = -1
            rank[:, :-1] = np.where(behind[:, :-1], rank[:, 1:], rank[:, :-1])
            rank[:, -1] = NO_RANK
            after = np.minimum(at + 1, parts.shape[1] - 1)
            rank[each, at] = np.where(at + 1 < parts.shape[1], self.ranks(parts[each, at], parts[each, after]), NO_RANK)
            inner = at > 0
            rank[each[inner], at[inner] - 1] = self.ranks(parts[each[inner], at[inner] - 1], parts[each[inner], at[inner]])
        return done

    def merge_long(self, parts: np.ndarray) -> np.ndarray:
        """The same merges for one long word, with the ranks in a heap and linked neighbours."""
        part = parts.tolist()
        n = len(part)
        after, before = [*range(1, n), -1], [-1, *range(n - 1)]
        first = self.ranks(parts[:-1], parts[1:]).tolist()
        heap = [(r, i, part[i], part[i + 1]) for i, r in enumerate(first) if r < NO_RANK]
        heapq.heapify(heap)
        while heap:
            r, i, left, right = heapq.heappop(heap)
            j = after[i]
            if j < 0 or part[i] != left or part[j] != right:
                continue
            part[i], part[j], after[i] = int(self.merged[r]), -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0:
                    rank = int(self.ranks(np.array([part[a]]), np.array([part[b]]))[0])
                    if rank < NO_RANK:
                        heapq.heappush(heap, (rank, a, part[a], part[b]))
        return np.array([p for p in part if p >= 0], np.int32)

    def encode_words(self, words: list[str]) -> Ragged:
        """Token ids of words that the split pattern produced."""
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(raw), np.uint8)
        order = np.argsort(sizes, kind="stable")
        flat, counts = [], []
        short = int(np.searchsorted(sizes[order], LONG_WORD, "right"))
        for k in range(0, short, 8192):
            some = order[k : min(k + 8192, short)]
            column = np.arange(int(sizes[some[-1]]))
            filled = column < sizes[some, None]
            text = data[np.minimum(starts[some, None] + column, len(data) - 1)]
            parts = np.where(column == sizes[some, None] - 1, self.last[text], np.where(filled, self.inner[text], -1)).astype(np.int32)
            merged = self.merge_rows(parts)
            flat.append(merged[merged >= 0])
            counts.append((merged >= 0).sum(1))
        for i in order[short:]:
            word = data[starts[i] : starts[i] + sizes[i]]
            flat.append(self.merge_long(np.append(self.inner[word[:-1]], self.last[word[-1]])))
            counts.append([len(flat[-1])])
        in_order = Ragged.of(flat, counts)
        place = np.empty(len(raw), np.int64)
        place[order] = np.arange(len(raw))
        return Ragged(in_order.values, in_order.begin[place], in_order.size[place])

    def words(self, chunk: str) -> list[str]:
        """The split pattern's words of a chunk; letters, alone or before one mark, need no search."""
        if chunk.isalpha():
            return [chunk]
        if chunk[-1] in ".,;:!?" and chunk[:-1].isalpha():
            return [chunk[:-1], chunk[-1]]
        return self.pattern.findall(chunk)

    def chunks(self, text: str) -> list[str]:
        """White-space separated chunks of the normalized text; special tokens stand alone."""
        if self.marks and "<|" in text:
            pieces = self.marks.split(text)
            if len(pieces) > 1:
                return [c for p in pieces for c in ([p] if p in self.special else self.chunks(p))]
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return [c for c in self.spaces.split(text) if c] if EXTRA_SPLITS.search(text) else text.split()

    def forget(self) -> None:
        """Start with the special tokens as the only known chunks."""
        self.place = {mark: k for k, mark in enumerate(self.special)}
        ids = np.array(list(self.special.values()), np.int32)
        self.known = Ragged.of([ids], [np.ones(len(ids), np.int64)])

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks that are not known yet."""
        words = [self.words(c) for c in chunks]
        number = {w: k for k, w in enumerate(dict.fromkeys(chain.from_iterable(words)))}
        coded = self.encode_words(list(number))
        per_chunk = np.fromiter(map(len, words), np.int64, len(words))
        values, bounds = coded.take(np.fromiter(map(number.__getitem__, chain.from_iterable(words)), np.int64))
        ends = bounds[np.cumsum(np.concatenate([[0], per_chunk]))]
        self.place.update(zip(chunks, range(len(self.place), len(self.place) + len(chunks)), strict=True))
        old = self.known
        self.known = Ragged(
            np.concatenate([old.values, values]),
            np.concatenate([old.begin, ends[:-1] + len(old.values)]),
            np.concatenate([old.size, np.diff(ends)]),
        )

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Token ids of each text."""
        rows = [self.chunks(t or "") for t in texts]
        if len(self.place) > CACHED_CHUNKS:
            self.forget()
        if new := set(chain.from_iterable(rows)) - self.place.keys():
            self.learn(list(new))
        used = np.fromiter(map(self.place.__getitem__, chain.from_iterable(rows)), np.int64)
        flat, ends = self.known.take(used)
        bounds = ends[np.cumsum([0, *map(len, rows)])]
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(flat, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens' own strings joined by one space: the vocabulary names no other decoder."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values)), " ")


def encode_decode(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Column of ``ids`` (token ids) and ``decoded`` (the text they decode to) for each text.

    Null and empty texts have no ids and decode to the empty text.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())  # one vocabulary file, a few MB

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(definition.value)
        for texts in batches:
            parts = []
            for k in range(0, len(texts), SLICE_ROWS):
                ids = encoder.encode(texts.slice(k, SLICE_ROWS).to_pylist())
                parts.append(pa.StructArray.from_arrays([ids, encoder.decode(ids)], ["ids", "decoded"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())]))

    return run(text)


def run_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """How every document encodes and decodes: token count and digests of ids and decoded text."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read(spark, root, "documents").select("doc_id", "text")
    coded = docs.select("doc_id", encode_decode(spark, F.col("text"), file).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )

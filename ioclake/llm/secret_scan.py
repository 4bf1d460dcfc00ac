"""Secrets in whole texts: fixed patterns, and a character network for what they miss.

Candidates of the network are all runs of 16 or more key characters.  It sees the candidate and the text around it as character classes:
convolution, the largest response in the
candidate and outside it, then a logistic output.  It is trained in numpy.  The
positive findings are secrets that a pattern confirms, disguised so that none
does any longer: under another name or none, and spelled in another alphabet.
They come from all texts, however rare they are; the candidates that no pattern
touches come from a bounded sample of the texts.  The threshold is the highest one that keeps the
wanted recall on findings that were held back, and never below even odds.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ioclake.tables import read

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]+")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
RUN = re.compile("[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "network")

TRAINING_TEXTS = 20_000
TRAINING_FINDINGS, TRAINING_OTHERS = 4000, 6000
LEAST_FINDINGS = 20
RECALL = 0.98
WINDOW, AROUND = 64, 20
FILTERS, WIDTH = 24, 5
CLASSES = 12
DIGITS, SMALL, CAPITAL = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHABETS = (DIGITS + CAPITAL[:6], DIGITS + SMALL, DIGITS + CAPITAL, DIGITS + SMALL + CAPITAL)


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def names_something(text: str) -> bool:
    return any(name in text for name in NAMES)


def pattern_spans(text: str, runs: list[tuple[int, int]]) -> list[Span]:
    """Assigned values of 12 characters or more, access keys of 18 and hexadecimal runs of 16.

    The last two lie inside runs of key characters, so only those are searched.
    """
    found = []
    if ("=" in text or ":" in text) and names_something(text.lower()):
        found = [Span(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    for start, end in runs:
        found += [Span(*m.span(), "access") for m in ACCESS.finditer(text, start, end) if m.end() - m.start() >= 18]
        found += [Span(*m.span(), "hex") for m in HEX.finditer(text, start, end) if m.end() - m.start() >= 16]
    return found


def runs_of(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in RUN.finditer(text)]


def character_classes() -> np.ndarray:
    """A class for each character: digits, a-f, other small letters, A-F, other capitals, signs, space and the rest."""
    table = np.full(0x110000, 11, np.uint8)
    groups = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "=:", "\"'`", "_-", "+/", ".,;", " \t\r\n")
    for k, group in enumerate(groups):
        table[[ord(c) for c in group]] = k
    return table


CLASS_OF = character_classes()


def windows(text: str, candidates: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Character classes of each candidate with its surroundings, and which places are the candidate's."""
    codes = np.full(len(text) + 2 * WINDOW, 10, np.uint8)
    codes[AROUND : AROUND + len(text)] = CLASS_OF[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    place = np.array([s for s, _ in candidates])[:, None] + np.arange(WINDOW)
    size = np.array([e - s for s, e in candidates])[:, None]
    inside = (np.arange(WINDOW) >= AROUND) & (np.arange(WINDOW) < AROUND + size)
    return codes[place], inside


class Network(NamedTuple):
    filters: np.ndarray  # FILTERS x (WIDTH * CLASSES)
    bias: np.ndarray
    output: np.ndarray  # responses in the candidate, then those around it
    level: float
    threshold: float = 1.0

    def responses(self, codes: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Character patches, largest responses in and around the candidate, and their places."""
        hot = np.eye(CLASSES, dtype=np.float32)[codes]
        patches = np.lib.stride_tricks.sliding_window_view(hot, WIDTH, axis=1).transpose(0, 1, 3, 2)
        patches = patches.reshape(len(codes), WINDOW - WIDTH + 1, WIDTH * CLASSES)
        response = patches @ self.filters.T + self.bias
        middle = inside[:, WIDTH // 2 : WIDTH // 2 + response.shape[1], None]
        both = np.stack([np.where(middle, response, -1e9), np.where(middle, -1e9, response)], 1)
        place = both.argmax(2)
        return patches, np.take_along_axis(both, place[:, :, None], 2)[:, :, 0], place

    def odds(self, codes: np.ndarray, inside: np.ndarray) -> np.ndarray:
        _, top, _ = self.responses(codes, inside)
        return np.maximum(top, 0).reshape(len(codes), -1) @ self.output + self.level

    def probability(self, codes: np.ndarray, inside: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.odds(codes, inside), -30, 30)))


def train(codes: np.ndarray, inside: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.01) -> Network | None:
    """Fit by Adam on three quarters of the findings; calibrate and choose the threshold on the rest.

    None when either part lacks positive or negative findings to learn from.
    """
    rest = np.arange(len(labels)) % 4 == 0
    if min(labels[rest].sum(), (~labels[rest]).sum()) < LEAST_FINDINGS / 4 or min(labels.sum(), (~labels).sum()) < LEAST_FINDINGS:
        return None
    rng = np.random.default_rng(1)
    values = [
        rng.normal(0, 0.2, (FILTERS, WIDTH * CLASSES)).astype(np.float32), np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32), np.zeros(1, np.float32),
    ]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    learn = np.flatnonzero(~rest)
    balance = np.where(labels, 0.5 / labels[learn].mean(), 0.5 / (1 - labels[learn].mean())).astype(np.float32)
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(learn), max(1, len(learn) // 64)):
            step += 1
            net = Network(values[0], values[1], values[2], float(values[3][0]))
            patches, top, place = net.responses(codes[batch], inside[batch])
            active = np.maximum(top, 0).reshape(len(batch), -1)
            p = 1 / (1 + np.exp(-np.clip(active @ values[2] + values[3], -30, 30)))
            error = ((p - labels[batch]) * balance[batch] / len(batch)).astype(np.float32)
            back = (error[:, None] * values[2]).reshape(top.shape) * (top > 0)
            seen = patches[np.arange(len(batch))[:, None, None], place]
            slopes = [np.einsum("bsf,bsfk->fk", back, seen), back.sum((0, 1)), error @ active, error.sum(keepdims=True)]
            for k, g in enumerate(slopes):
                g = g + 1e-4 * values[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                values[k] = values[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    net = Network(values[0], values[1], values[2], float(values[3][0]))
    held, truth = net.odds(codes[rest], inside[rest]), labels[rest]
    scale, level = platt(held, truth)
    net = net._replace(output=net.output * scale, level=net.level * scale + level)
    positive = np.sort(net.probability(codes[rest], inside[rest])[truth])
    return net._replace(threshold=max(0.5, float(positive[int((1 - RECALL) * len(positive))])))


def platt(odds: np.ndarray, truth: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Scale and shift that make the odds' probabilities fit the findings (Newton, with a little decay).

    Both kinds of findings weigh the same: how many were drawn of each says nothing about a candidate.
    """
    weight = np.where(truth, 0.5 / truth.mean(), 0.5 / (1 - truth.mean()))
    x, at = np.column_stack([odds, np.ones(len(odds))]), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (weight * (p - truth)) + 0.1 * (at - [1, 0])
        at = at - np.clip(np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope), -1, 1)
    return max(0.05, float(at[0])), float(at[1])


def scan(text: str, net: Network | None) -> list[Span]:
    """All spans by start, then kind; the network adds only candidates that no pattern touches."""
    runs = runs_of(text)
    found = pattern_spans(text, runs)
    if net and runs:
        free = untouched(runs, found)
        if free:
            chance = net.probability(*windows(text, free))
            found += [Span(s, e, "network") for (s, e), p in zip(free, chance, strict=True) if p >= net.threshold]
    return sorted(found, key=lambda f: (f.start, KINDS.index(f.kind)))


def untouched(spans: list[tuple[int, int]], found: list[Span]) -> list[tuple[int, int]]:
    """The (start, end) pairs that overlap none of the spans in ``found``."""
    found = sorted(found, key=lambda f: f.start)
    begins, reach = [f.start for f in found], [-1, *accumulate((f.end for f in found), max)]
    return [(s, e) for s, e in spans if reach[bisect_left(begins, e)] <= s]


def disguised(text: str, secret: Span) -> tuple[str, int, int]:
    """The surroundings of a secret with a disguised one in its place, and where that begins and ends."""
    draw = random.Random(text[secret.start : secret.end])
    start, name = secret.start, ""
    if secret.kind == "assign":
        known = ASSIGNED.match(text, secret.start, secret.end)
        start = known.start(2)
        if draw.random() < 0.5:
            name = "".join(draw.choices(SMALL, k=draw.randint(3, 8))) + text[known.end(1) : start]
    value, letters = text[start : secret.end], draw.choice(ALPHABETS)
    spelling = {ord(c): draw.choice(letters) for c in sorted({*value}) if c.isalnum()}
    before = text[max(0, secret.start - WINDOW) : secret.start] + name
    return before + value.translate(spelling) + text[secret.end : secret.end + WINDOW], len(before), len(before) + len(value)


def disguised_findings(text: str) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """The window of each confirmed secret in disguise."""
    found = pattern_spans(text, runs_of(text))
    assigned = [f for f in found if f.kind == "assign"]
    alone = {*untouched([(f.start, f.end) for f in found if f.kind != "assign"], assigned)}
    for secret in assigned + [f for f in found if f.kind != "assign" and (f.start, f.end) in alone]:
        changed, start, end = disguised(text, secret)
        runs = runs_of(changed)
        known = pattern_spans(changed, runs)
        free = untouched([(s, e) for s, e in runs if s < end and start < e], known)
        if free:
            for codes, inside in zip(*windows(changed, free), strict=True):
                yield codes, inside, True


def other_candidates(text: str) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """The window of each candidate that no pattern touches."""
    runs = runs_of(text)
    found = pattern_spans(text, runs)
    free = untouched(runs, found)
    if free:
        for codes, inside in zip(*windows(text, free), strict=True):
            yield codes, inside, False


def labelled_candidates(text: str) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """What the network learns from a text: windows, and whether they hold a secret."""
    yield from disguised_findings(text)
    yield from other_candidates(text)


def fit_network(docs: DataFrame, texts: int = TRAINING_TEXTS, findings: int = TRAINING_FINDINGS, others: int = TRAINING_OTHERS) -> Network | None:
    """Train on at most ``findings`` secrets of all texts and ``others`` candidates of about ``texts`` texts, chosen by hash.

    None when all texts together have too few of either to learn from.
    """
    share = min(1.0, texts / max(1, docs.count()))
    every = docs.where("text is not null").select(F.xxhash64("doc_id", "text").alias("key"), "text")
    sample = every.where(F.pmod("key", F.lit(1 << 20)) < int(share * (1 << 20)))

    def drawn(source: DataFrame, candidates: Callable[[str], Iterator[tuple[np.ndarray, np.ndarray, bool]]], most: int) -> list[Row]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, column = batch.column(0).to_pylist(), batch.column(1)
                rows = [(k, c.tobytes(), i.tobytes(), y) for k, t in zip(keys, column, strict=True) for c, i, y in candidates(t.as_py())]
                if rows:
                    yield pa.record_batch([pa.array(x) for x in zip(*rows, strict=True)], ["key", "codes", "inside", "found"])

        found = source.mapInArrow(run, "key long, codes binary, inside binary, found boolean")
        return found.orderBy(F.xxhash64("key", "codes"), "codes", "inside").limit(most).collect()

    rows = drawn(every, disguised_findings, findings) + drawn(sample, other_candidates, others)
    if not rows:
        return None
    codes = np.frombuffer(b"".join(r["codes"] for r in rows), np.uint8).reshape(-1, WINDOW)
    inside = np.frombuffer(b"".join(r["inside"] for r in rows), bool).reshape(-1, WINDOW)
    return train(codes, inside, np.array([r["found"] for r in rows]))


def secret_spans(text: Column, net: Network | None) -> Column:
    """Array of (start, end, kind) for each text, in code points; null texts have none."""
    kinds = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    @F.arrow_udf("array<struct<start: long, end: long, kind: string>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(([f._asdict() for f in scan(t.as_py() or "", net)] for t in texts), pa.list_(kinds))

    return run(text)


def redact(text: Column, net: Network | None, mark: str = "[SECRET]") -> Column:
    """Each text with its secrets replaced by ``mark``; overlapping spans count as one."""

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((None if not t.is_valid else covered(t.as_py(), scan(t.as_py(), net), mark) for t in texts), pa.string())

    return run(text)


def covered(text: str, spans: list[Span], mark: str) -> str:
    out, at = [], 0
    for s in spans:
        if s.start >= at:
            out += [text[at : s.start], mark]
        at = max(at, s.end)
    return "".join([*out, text[at:]])


def run_secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(F.col("text"), fit_network(docs)).alias("found"))
    return found.select(
        "doc_id",
        *(count_kind("found", kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "network")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

"""Language of whole texts by string kernels.

Two texts are as similar as the number of character n-grams (one to three
characters) that occur in both, divided by the root of the product of their own
numbers: a blended-spectrum presence kernel.  Its values against a few landmark
texts (Nystroem's approximation) are the inputs of one ridge regression for each
language against the rest.  All of this is linear in the grams that a text has,
so the fitted model is one weight for each gram and language.

Every letter is a character of its own, in scripts of thousands of letters too.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.llm.sampling import in_fold, sampled_texts
from ioclake.tables import read

TEXTS_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 60
RIDGE = 1e-3
BATCH_TEXTS = 256
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@cache
def letter_codes() -> np.ndarray:
    """For each code point itself if it is a letter or a letter's mark, else 0."""
    codes = np.arange(0x110000)
    written = [chr(c).isalpha() or unicodedata.category(chr(c))[0] == "M" for c in range(0x40000)]
    codes[: len(written)][~np.array(written)] = 0
    codes[len(written) :] = 0
    return codes


def gram_codes(text: str) -> list[np.ndarray]:
    """Numbers of the text's grams of one, two and three characters; a code point has 21 bits."""
    one = letter_codes()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)]
    two = one[:-1] << 21 | one[1:]
    return [one, two, two[:-1] << 21 | one[2:]]


class Grams(NamedTuple):
    """The landmarks' grams of one, two and three characters, each in order; they are numbered throughout."""

    known: list[np.ndarray]

    def places(self, text: str) -> np.ndarray:
        """The numbers of the known grams in the text, each once."""
        found, first = [], 0
        for known, codes in zip(self.known, gram_codes(text), strict=True):
            at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
            found.append(at[known[at] == codes] + first)
            first += len(known)
        there = np.zeros(first, bool)
        there[np.concatenate(found)] = True
        return np.flatnonzero(there)


def collect_grams(landmarks: list[str]) -> Grams:
    return Grams([np.unique(np.concatenate(c)) for c in zip(*map(gram_codes, landmarks), strict=True)])


class LanguageModel(NamedTuple):
    languages: list[str]
    grams: Grams | None
    weights: np.ndarray  # for each gram and language

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text; ``und`` and 0 without a letter or without a model."""
        out = [(UNKNOWN, 0.0)] * len(texts)
        rows = [k for k, t in enumerate(texts) if t and has_letter(t)]
        if not self.languages or not rows:
            return out
        places = [self.grams.places(texts[k]) for k in rows]
        fitted = np.stack([self.weights[p].sum(0) / np.sqrt(max(1, len(p))) for p in places])
        best = fitted.argmax(1)
        for k, b, f in zip(rows, best, fitted, strict=True):
            # A least-squares fit of +1 and -1 estimates twice the probability less 1.
            out[k] = (self.languages[b], float(np.clip((f[b] + 1) / 2, 0, 1)))
        return out


def fit_languages(texts: list[tuple[str, str]]) -> LanguageModel:
    """One-versus-rest kernel ridge regression over (text, language) pairs."""
    texts = [(t, y) for t, y in texts if has_letter(t)]
    languages = sorted({y for _, y in texts})
    if not languages:
        return LanguageModel([], None, np.zeros((0, 0)))
    chosen = [t for y in languages for t in [t for t, z in texts if z == y][:LANDMARKS_PER_LANGUAGE]]
    grams = collect_grams(chosen)
    landmarks = [grams.places(t) for t in chosen]
    sizes = np.array([len(p) for p in landmarks])
    held, starts = np.concatenate(landmarks), np.cumsum(sizes) - sizes
    there = np.zeros(sum(map(len, grams.known)), np.int32)

    def similarity(places: np.ndarray) -> np.ndarray:
        there[places] = 1
        common = np.add.reduceat(there[held], starts)
        there[places] = 0
        return common / np.sqrt(max(1, len(places)) * sizes)

    kernel = np.stack([similarity(grams.places(t)) for t, _ in texts])
    among = np.stack([similarity(p) for p in landmarks])
    target = np.array([[1.0 if y == z else -1.0 for z in languages] for _, y in texts])
    share = np.array([1 / sum(z == y for _, z in texts) for _, y in texts]) * len(texts) / len(languages)
    left = (kernel * share[:, None]).T @ kernel + RIDGE * len(texts) * among + 1e-6 * np.eye(len(among))
    weights = np.linalg.solve(left, (kernel * share[:, None]).T @ target)
    of_grams = np.zeros((len(there), len(languages)))
    for places, weight in zip(landmarks, weights, strict=True):
        of_grams[places] += weight / np.sqrt(len(places))
    return LanguageModel(languages, grams, of_grams)


def fit_language_id(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from at most ``per_language`` ids of each non-null ``lang``."""
    return fit_languages(sampled_texts(docs, docs.select("doc_id", "lang"), "lang", per_language))


def language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Column of ``lang`` and ``score`` (0 to 1) for each text."""
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("struct<lang: string, score: double>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = LanguageModel(*shared.value)
        for texts in batches:
            found = [x for k in range(0, len(texts), BATCH_TEXTS) for x in own.predict(texts.slice(k, BATCH_TEXTS).to_pylist())]
            yield pa.StructArray.from_arrays([pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.string(), pa.float64()))], ["lang", "score"])

    return run(text)


def training_rows(docs: DataFrame) -> DataFrame:
    """Documents outside the held-out third."""
    return docs.where(~in_fold(F.col("doc_id"), 3, 1))


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, with a mark on those that were not learned from."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    model = fit_language_id(training_rows(docs))
    found = docs.select("doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"), language(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")

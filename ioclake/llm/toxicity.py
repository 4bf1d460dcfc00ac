"""Toxicity of whole texts from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other alphabets and
digits written for letters become plain letters, everything that is no letter
becomes a space.  Aho-Corasick matching then finds all lexicon entries in one
pass.  An entry is the beginning of a word, so inflected forms match too.
Exception phrases are matched in the same pass and cancel the entries inside
them.  The summed weights are divided by the number of words and turned into
a probability.

The lexicon, its weights, the exceptions and the calibration are learned from a
bounded sample of labelled texts.
"""

from __future__ import annotations

import math
import pickle
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.llm.sampling import in_fold, sampled_texts
from ioclake.tables import read

TEXTS_PER_LABEL = 1000
THRESHOLD = 0.7
LEAST_STEM, LONGEST_STEM = 4, 10
LEAST_PLACES = 8
LEAST_WEIGHT = 3.0

# Letters of other alphabets that look like a Latin one, and digits and signs written for letters.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
INVISIBLE = (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)


class _Folding(dict):
    """Character table for ``str.translate``; entries are made when a character first occurs."""

    def __missing__(self, code: int) -> str | None:
        c = chr(code)
        full_width = chr(code - 0xFEE0).lower() if 0xFF01 <= code <= 0xFF5E else c
        out = None if code in INVISIBLE else LOOKALIKES.get(full_width, full_width if full_width.isalpha() else " ")
        self[code] = out
        return out


_FOLDING = _Folding()


def fold(text: str) -> str:
    """Words of plain letters, each between two spaces or more."""
    return f" {text.lower().translate(_FOLDING)} "


def stems(word: str) -> Iterator[str]:
    """Beginnings of a word, shortest first, and the whole word with its end."""
    for k in range(LEAST_STEM, min(len(word), LONGEST_STEM) + 1):
        yield f" {word[:k]}"
    yield f" {word} "


class Lexicon:
    """Entries with weights, exception phrases and the curve from density to probability."""

    def __init__(self, weights: dict[str, float], exceptions: set[str], slope: float = 1.0, level: float = 0.0):
        self.weights, self.exceptions, self.slope, self.level = weights, exceptions, slope, level
        self.automaton = ahocorasick.Automaton()
        for phrase in weights.keys() | exceptions:
            self.automaton.add_word(phrase, (len(phrase), weights.get(phrase, 0.0), phrase in exceptions))
        if len(self.automaton):
            self.automaton.make_automaton()

    def density(self, text: str) -> float:
        """Summed weight of the entries found, per word."""
        if not self.weights:
            return 0.0
        folded = fold(text)
        found = list(self.automaton.iter(folded))
        if not found:
            return 0.0
        spared = sorted((end - size + 1, end) for end, (size, _, exempt) in found if exempt)
        begins, reach = [a for a, _ in spared], [-1, *accumulate((b for _, b in spared), max)]
        best: dict[int, float] = {}
        for end, (size, weight, _) in found:
            start = end - size + 1
            if weight and reach[bisect_right(begins, start)] < end:
                best[start] = max(best.get(start, 0.0), weight)
        return sum(best.values()) / max(1, len(folded.split()))

    def score(self, text: str) -> float:
        """Probability that the text is toxic; 0 when no entry occurs in it."""
        density = self.density(text)
        if not density:
            return 0.0
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * math.log(density) + self.level))))


def learn_lexicon(texts: list[tuple[str, int]], exceptions: tuple[str, ...] = ()) -> Lexicon:
    """Weights by log-odds of the share of toxic and other texts; the most telling of nested stems stands for all.

    A stem counts once for each different word before it, so that copies of a
    passage do not make its words telling.  Every third text is kept back for the exceptions and the calibration.
    With texts of one label only the lexicon is empty.
    """
    counts = {0: Counter(), 1: Counter()}
    number = Counter()
    places: set[tuple[str, str]] = set()
    for k, (text, label) in enumerate(texts):
        if k % 3:
            number[label] += 1
            words = fold(text).split()
            if label:
                new = set(zip(["", *words], words)) - places
                places |= new
                counts[1].update({s for w in {w for _, w in new} if len(w) > 2 for s in stems(w)})
            else:
                counts[0].update({s for w in set(words) if len(w) > 2 for s in stems(w)})
    if not number[0] or not number[1]:
        return Lexicon({}, set())
    odds = {
        stem: math.log((n + 0.5) / number[1]) - math.log((counts[0][stem] + 0.5) / number[0])
        for stem, n in counts[1].items() if n >= LEAST_PLACES
    }
    weights: dict[str, float] = {}
    for stem in sorted((s for s, o in odds.items() if o >= LEAST_WEIGHT), key=lambda s: (-odds[s], len(s), s)):
        if not any(stem.startswith(kept) or kept.startswith(stem) for kept in weights):
            weights[stem] = odds[stem]
    kept_back = [x for k, x in enumerate(texts) if not k % 3]
    plain, toxic = (Counter(w for t, y in kept_back if y == label for w in set(fold(t).split())) for label in (0, 1))
    starts = {s.strip() for s in weights}
    spared = {f" {w} " for w, n in plain.items() if n > toxic[w] and any(w[:k] in starts for k in range(3, len(w) + 1))}
    spared |= {" " + " ".join(fold(e).split()) + " " for e in exceptions}
    lexicon = Lexicon(weights, spared)
    found = [(math.log(d), y) for t, y in kept_back if (d := lexicon.density(t))]
    return Lexicon(weights, spared, *calibrate(np.array(found).reshape(-1, 2)))


def calibrate(points: np.ndarray, steps: int = 30, decay: float = 0.05) -> tuple[float, float]:
    """Slope and level of a logistic curve by Newton steps, held near slope 1 and level 4 by ``decay``."""
    prior = np.array([1.0, 4.0])
    at = prior.copy()
    x = np.column_stack([points[:, 0], np.ones(len(points))])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -50, 50)))
        slope = x.T @ (p - points[:, 1]) + decay * (at - prior)
        bend = (x * (p * (1 - p))[:, None]).T @ x + decay * np.eye(2)
        at = at - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return max(0.0, float(at[0])), float(at[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """Learn from at most ``per_label`` ids of each value of ``toxic``."""
    return learn_lexicon(sampled_texts(docs, labels, "toxic", per_label), exceptions)


def toxicity_score(spark: SparkSession, text: Column, lexicon: Lexicon) -> Column:
    """Score of each text from 0 to 1; null and empty texts score 0."""
    model = spark.sparkContext.broadcast(pickle.dumps((lexicon.weights, lexicon.exceptions, lexicon.slope, lexicon.level)))

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Lexicon(*pickle.loads(model.value))
        for texts in batches:
            yield pa.array((own.score(t.as_py() or "") for t in texts), pa.float64())

    return run(text)


def training_labels(labels: DataFrame) -> DataFrame:
    """Labelled ids outside the held-out third."""
    return labels.where(~in_fold(F.col("doc_id"), 3, 1)).select("doc_id", "toxic")


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with a mark on those whose labels were not learned from."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    lexicon = fit_toxicity(docs, training_labels(read(spark, root, "labels")))
    scored = docs.select("doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"), toxicity_score(spark, F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

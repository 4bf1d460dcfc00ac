"""Interpolated modified Kneser-Ney model of word pairs, counted over a whole corpus.

Every task counts the pairs of its texts and sends them on in packed, counted
arrays.  A shard holds all pairs whose first word falls in its range of hashes
(pairs of very frequent first words are spread by their second word).  It
writes them as an array sorted by the pair's hash; a second exchange gathers
what is known of each word in the same form.  Scoring tasks memory-map these
arrays, so a model may be larger than a machine's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.llm.sampling import in_fold
from ioclake.llm.shared_arrays import map_array, save_array
from ioclake.llm.text_bytes import MULTIPLIER, mix, text_slices, word_hashes
from ioclake.tables import read, scratch_dir

END = mix(np.array([7], np.uint64))[0]  # ends every text and stands before its first word
BUFFERED_TOKENS = 2_000_000
SHARD_BYTES = 16 << 20
FREQUENT_SHARE = 0.002
SAMPLE_TEXTS = 2000
SCORED_BYTES = 4 << 20

#: What is summed for each word: its count, the words before it, and as a first word its tokens and its pairs seen once, twice and more often.
FACTS = ("count", "before", "tokens", "once", "twice", "more")


def token_pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token of the texts with the one before it, and where each text's tokens begin, with an end."""
    words, bounds = word_hashes(data, offsets)
    ends = bounds[1:] + np.arange(len(bounds) - 1)
    token = np.full(len(words) + len(ends), END, np.uint64)
    inside = np.ones(len(token), bool)
    inside[ends] = False
    token[inside] = words
    return np.concatenate([[END], token[:-1]]).astype(np.uint64), token, np.concatenate([[0], ends + 1])


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * MULTIPLIER + second)


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shards are equal ranges of hashes; their number is a power of two."""
    return (hashes >> np.uint64(32)).astype(np.int64) * shards >> 32


def pair_shard(first: np.ndarray, second: np.ndarray, shards: int, frequent: np.ndarray) -> np.ndarray:
    return shard_of(np.where(np.isin(first, frequent), mix(second), first), shards)


def summed(keys: np.ndarray, facts: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Distinct keys in order, the sums of their facts, and one place of each."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return ordered[starts], [np.add.reduceat(f[order], starts) if len(keys) else f for f in facts], order[starts]


def packed(rows: dict[str, list]) -> pa.RecordBatch:
    """Rows of a shard number and arrays as bytes."""
    return pa.record_batch([pa.array(v, pa.int32() if k == "shard" else pa.binary()) for k, v in rows.items()], list(rows))


def by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict[str, list[bytes]]]]:
    """The byte arrays of each shard, from rows sorted by shard."""
    shard, held = None, {}
    for batch in batches:
        for row in batch.to_pylist():
            if row["shard"] != shard:
                if held:
                    yield shard, held
                shard, held = row["shard"], {k: [] for k in row if k != "shard"}
            for k in held:
                held[k].append(row[k])
    if held:
        yield shard, held


def joined(parts: list[bytes], kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(parts), kind)


def count_pairs(shards: int, frequent: np.ndarray):
    """Pairs with their counts from texts, in one row for each shard and buffer."""

    def emit(firsts: list[np.ndarray], seconds: list[np.ndarray]) -> pa.RecordBatch:
        first, second = np.concatenate(firsts), np.concatenate(seconds)
        _, (count,), place = summed(pair_hash(first, second), [np.ones(len(first), np.uint32)])
        first, second = first[place], second[place]
        shard = pair_shard(first, second, shards, frequent)
        order = np.lexsort((first, shard))  # equal first words side by side compress well
        first, second, count, shard = first[order], second[order], count[order].astype(np.uint32), shard[order]
        cuts = np.searchsorted(shard, np.arange(shards + 1))
        used = [k for k in range(shards) if cuts[k] < cuts[k + 1]]
        part = lambda a: [a[cuts[k] : cuts[k + 1]].tobytes() for k in used]
        return packed({"shard": used, "first": part(first), "second": part(second), "count": part(count)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, seconds, held = [], [], 0
        for batch in batches:
            for data, offsets in text_slices(batch.column(0)):
                first, second, _ = token_pairs(data, offsets)
                firsts.append(first)
                seconds.append(second)
                held += len(first)
                if held >= BUFFERED_TOKENS:
                    yield emit(firsts, seconds)
                    firsts, seconds, held = [], [], 0
        if held:
            yield emit(firsts, seconds)

    return run


def store_pairs(folder: str, shards: int):
    """Write each shard's pairs and pass on what they say about words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, held in by_shard(batches):
            first, second = joined(held["first"], np.uint64), joined(held["second"], np.uint64)
            pairs, (count,), place = summed(pair_hash(first, second), [joined(held["count"], np.uint32)])
            first, second, count = first[place], second[place], count.astype(np.uint32)
            save_array(folder, f"pairs-{shard}", pairs)
            save_array(folder, f"pair-counts-{shard}", count)
            one = np.ones(len(count), np.uint32)
            after, as_second, _ = summed(second, [count, one])
            before, as_first, _ = summed(first, [count, count == 1, count == 2, count > 2])
            words = np.concatenate([after, before])
            facts = [np.concatenate([f, np.zeros(len(before), np.uint32)]) for f in as_second]
            facts += [np.concatenate([np.zeros(len(after), np.uint32), f]) for f in as_first]
            words, facts, _ = summed(words, facts)
            cuts = np.searchsorted(shard_of(words, shards), np.arange(shards + 1))
            rows = {"shard": list(range(shards)), "word": [words[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]}
            rows |= {n: [f[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts, cuts[1:])] for n, f in zip(FACTS, facts, strict=True)}
            tally = np.bincount(np.minimum(count, 5), minlength=6)[1:5].astype(np.int64).tobytes()
            yield packed(rows | {"tally": [tally] + [b""] * (shards - 1)})

    return run


def store_words(folder: str):
    """Write each shard's words with their facts; return the corpus totals."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, held in by_shard(batches):
            words, facts, _ = summed(joined(held["word"], np.uint64), [joined(held[n], np.uint32).astype(np.int64) for n in FACTS])
            save_array(folder, f"words-{shard}", words)
            save_array(folder, f"facts-{shard}", np.column_stack(facts).astype(np.int64).reshape(-1, len(FACTS)))
            known = facts[0] > 0
            pairs = joined(held["tally"], np.int64).reshape(-1, 4).sum(0)
            before = np.bincount(np.minimum(facts[1], 5), minlength=6)[1:5]
            totals = [int(facts[0].sum()), int(known.sum()), int(facts[1].sum()), *map(int, pairs), *map(int, before)]
            yield pa.record_batch([pa.array([totals], pa.list_(pa.int64()))], ["totals"])

    return run


def discounts(tally: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    n = np.maximum(tally, 1e-9)
    share = n[0] / (n[0] + 2 * n[1])
    found = [k - (k + 1) * share * n[k] / n[k - 1] if tally[k - 1] else k / 2 for k in (1, 2, 3)]
    return np.array([0.0, *(np.clip(d, 0.05 * k, 0.95 * k) for k, d in zip((1, 2, 3), found, strict=True))])


class Corpus(NamedTuple):
    """A stored model: where it lies, its shards, and totals of the training texts."""

    folder: str
    shards: int
    frequent: np.ndarray
    tokens: int
    words: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_tally: np.ndarray


def fit_model(texts: DataFrame) -> Corpus:
    """Count all texts of the column ``text`` and store the model in the cluster's shared folder."""
    spark = texts.sparkSession
    texts = texts.select(F.coalesce("text", F.lit("")).alias("text"))
    size, rows = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    shards = 1 << max(0, int(size // SHARD_BYTES)).bit_length()
    share = min(1.0, SAMPLE_TEXTS / max(1, rows))
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) <= int(share * (1 << 20))).limit(2 * SAMPLE_TEXTS)
    words = [token_pairs(*s)[1] for b in sample.toArrow().to_batches() for s in text_slices(b.column(0))]
    distinct, number = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]), return_counts=True)
    frequent = distinct[number > FREQUENT_SHARE * number.sum()]  # fewer than 500; only spreads the work
    folder = scratch_dir(spark, "word-pairs")

    pairs = texts.mapInArrow(count_pairs(shards, frequent), "shard int, first binary, second binary, count binary")
    facts = ", ".join(f"{n} binary" for n in ("word", *FACTS, "tally"))
    stored = pairs.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(store_pairs(folder, shards), f"shard int, {facts}")
    totals = stored.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(store_words(folder), "totals array<long>")
    sums = np.array([r["totals"] for r in totals.collect()] or [[0] * 11]).sum(0)
    return Corpus(folder, shards if rows else 0, frequent, *map(int, sums[:3]), discounts(sums[3:7]), discounts(sums[7:]), sums[7:])


class Scorer:
    """Scores texts by a stored model."""

    def __init__(self, corpus: Corpus):
        self.corpus = corpus
        maps = {n: [map_array(corpus.folder, f"{n}-{k}") for k in range(corpus.shards)] for n in ("pairs", "pair-counts", "words", "facts")}
        self.pairs, self.counts, self.words, self.facts = maps.values()
        left = corpus.word_discounts[1:3] @ corpus.word_tally[:2] + corpus.word_discounts[3] * (corpus.words - corpus.word_tally[:2].sum())
        self.unseen = left / max(1, corpus.pairs) / (corpus.words + 1) if corpus.pairs else 1 / (corpus.words + 1)

    @staticmethod
    def find(keys: list[np.ndarray], values: list[np.ndarray], wanted: np.ndarray, shard: np.ndarray, width: tuple[int, ...]) -> np.ndarray:
        """Stored values of the wanted hashes; zeros where there are none."""
        out = np.zeros((len(wanted), *width), np.int64)
        order = np.lexsort((wanted, shard))
        cuts = np.searchsorted(shard[order], np.arange(len(keys) + 1))
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b and len(keys[k]):
                rows = order[a:b]
                at = np.minimum(np.searchsorted(keys[k], wanted[rows]), len(keys[k]) - 1)
                hit = keys[k][at] == wanted[rows]
                out[rows[hit]] = values[k][at[hit]]
        return out

    def score(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """For each text: tokens, known tokens, the smoothed word-frequency score and the model's."""
        first, second, bounds = token_pairs(data, offsets)
        c = self.corpus
        words, place = np.unique(np.concatenate([first, second]), return_inverse=True)
        facts = self.find(self.words, self.facts, words, shard_of(words, c.shards), (len(FACTS),))
        alone = np.maximum(facts[:, 1] - c.word_discounts[np.minimum(facts[:, 1], 3)], 0) / max(1, c.pairs) + self.unseen
        before, after = place[: len(first)], place[len(first) :]
        pairs, one, back = np.unique(pair_hash(first, second), return_index=True, return_inverse=True)
        shard = pair_shard(first[one], second[one], c.shards, c.frequent)
        seen = self.find(self.pairs, self.counts, pairs, shard, ())[back]
        total = facts[before, 2]
        left = facts[before, 3:] @ c.pair_discounts[1:]
        spread = np.where(total > 0, left / np.maximum(total, 1), 1.0)
        chance = np.maximum(seen - c.pair_discounts[np.minimum(seen, 3)], 0) / np.maximum(total, 1) + spread * alone[after]
        count = facts[after, 0]
        base = np.log10((count + 1) / (c.tokens + c.words + 1))
        return [np.diff(bounds), *(np.add.reduceat(x, bounds[:-1]) for x in ((count > 0).astype(np.int64), base, np.log10(chance)))]


SCORES = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}


def score_texts(text: Column, corpus: Corpus) -> Column:
    """Column of token counts and base-10 log probabilities; a null text counts as empty."""

    @F.arrow_udf("struct<n_tokens: long, n_known: long, base_score: double, score: double>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(corpus)
        for texts in batches:
            found = [scorer.score(*s) for s in text_slices(texts, SCORED_BYTES)]
            columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [[]] * len(SCORES)
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, SCORES.values(), strict=True)], list(SCORES))

    return run(text)


def run_text_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document's text is, by a model of the documents outside the held-out seventh."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    corpus = fit_model(docs.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score_texts(F.col("text"), corpus).alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(corpus.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")

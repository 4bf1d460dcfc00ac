"""Collocations: the phrases of each language whose words occur together far more often than apart.

Phrases are counted by length, the shortest first.  A phrase can only be
frequent if it is so without its first and without its last word, so each pass
counts only such phrases.  What is known to be frequent reaches the tasks as a
bitmap of fixed size, which lets some rare phrases through and no frequent one go.

Every task counts in a HAT-trie: hash tables under a shallow trie over word ids.
A table holds the phrases that begin with one of a range of words; one that
outgrows its size bursts into a table for each of these words.  When the trie is
full, its largest tables leave the task as sorted runs, which are merged in
partitions of phrases.  The partitions follow whole phrases, because those that
begin alike may be a large part of all.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ioclake.tables import read, write_table

NO_LANGUAGE = "und"
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"

# What one task holds: phrases and distinct words; and phrases of a table before it bursts.
MOST_PHRASES = 1_000_000
MOST_WORDS = 500_000
TABLE_PHRASES = 4096
SLICE_TOKENS = 400_000

# A phrase is packed in one number, each word id in so many bits: MOST_WORDS and the words of one slice fit.
ID_BITS = 20
RANGE_BITS = 8
LONGEST = 3
BITMAP_BITS = 26
HASH_SEED = 42
TURN = 21


class Words(dict):
    """Ids of words in order of appearance; 0 stands for the end of a piece."""

    def __init__(self) -> None:
        super().__init__({"\n": 0})
        self.names = [""]

    def __missing__(self, word: str) -> int:
        self[word] = len(self.names)
        self.names.append(word)
        return self[word]


class PhraseTrie:
    """Counts of the phrases of ``size`` words in one language."""

    def __init__(self, language: str, size: int, frequent: np.ndarray | None):
        self.language, self.size, self.frequent = language, size, frequent
        self.words = Words()
        self.values = np.zeros(1, np.uint64)
        # Tables of single first words by their id, those of ranges by the range's number, negated.
        self.tables: defaultdict[int, defaultdict[int, int]] = defaultdict(lambda: defaultdict(int))
        self.burst: list[int] = []
        self.phrases = 0

    def add(self, tokens: pa.Array) -> None:
        """Count the phrases among ``tokens``, which are words and ``\\n`` at the end of every piece."""
        coded = tokens.dictionary_encode()
        ids = np.array([self.words[t] for t in coded.dictionary.to_pylist()], np.int64)[coded.indices.to_numpy()]
        wanted = self.possible(ids)
        phrases, counts = np.unique(pack([ids[k:][wanted] for k in range(self.size)]), return_counts=True)
        for table, phrase, count in zip(self.places(phrases).tolist(), phrases.tolist(), counts.tolist(), strict=True):
            self.tables[table][phrase] += count
        for full in [k for k, table in self.tables.items() if k < 0 and len(table) > TABLE_PHRASES]:
            self.burst.append(full)
            table = self.tables.pop(full)
            for place, phrase in zip(self.places(np.fromiter(table, np.int64)).tolist(), table, strict=True):
                self.tables[place][phrase] = table[phrase]
        self.phrases = sum(map(len, self.tables.values()))

    def places(self, phrases: np.ndarray) -> np.ndarray:
        """The table of each phrase."""
        first = phrases >> ID_BITS * (self.size - 1)
        ranges = -1 - (first >> RANGE_BITS)
        return np.where(np.isin(ranges, self.burst), first, ranges)

    def possible(self, ids: np.ndarray) -> np.ndarray:
        """Places where a phrase of words begins whose parts without an end word may be frequent."""
        count = len(ids) - self.size + 1
        if count < 1:
            return np.zeros(0, np.int64)
        inside = np.logical_and.reduce([ids[k : k + count] > 0 for k in range(self.size)])
        if self.frequent is not None:
            fresh = [xxhash.xxh64_intdigest(f"{self.language} {w}", HASH_SEED) for w in self.words.names[len(self.values) :]]
            self.values = np.concatenate([self.values, np.array(fresh, np.uint64)])
            values = self.values[ids]
            keys = reduce(lambda key, k: turn(key) ^ values[k : k + count + 1], range(1, self.size - 1), values[: count + 1])
            places = keys & np.uint64((1 << BITMAP_BITS) - 1)
            known = self.frequent[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1) > 0
            inside &= known[:-1] & known[1:]
        return np.flatnonzero(inside)

    def spill(self, keep: int = 0) -> Iterator[pa.RecordBatch]:
        """Take out the largest tables until at most ``keep`` phrases are left, as one sorted run."""
        out = []
        for place in sorted(self.tables, key=lambda k: len(self.tables[k]), reverse=True):
            if self.phrases <= keep:
                break
            out.append(self.tables.pop(place))
            self.phrases -= len(out[-1])
        if not out:
            return
        phrases = np.concatenate([np.fromiter(table, np.int64, len(table)) for table in out])
        counts = np.concatenate([np.fromiter(table.values(), np.int64, len(table)) for table in out])
        words = [phrases >> ID_BITS * k & (1 << ID_BITS) - 1 for k in reversed(range(self.size))]
        names = pa.array(self.words.names, pa.string())
        order = pc.sort_indices(names).to_numpy()
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        run = np.argsort(pack([rank[w] for w in words]))
        for start in range(0, len(run), 50_000):
            rows = run[start : start + 50_000]
            phrase = pc.binary_join_element_wise(*(names.take(pa.array(w[rows])) for w in words), " ")
            yield pa.record_batch([pa.repeat(self.language, len(rows)), phrase, pa.array(counts[rows])], ["lang", "phrase", "a"])


def pack(words: list[np.ndarray]) -> np.ndarray:
    return reduce(lambda phrase, word: phrase << ID_BITS | word, words)


def turn(key: np.ndarray) -> np.ndarray:
    return key << np.uint64(TURN) | key >> np.uint64(64 - TURN)


def count_in_task(batches: Iterator[pa.RecordBatch], size: int, frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Sorted runs of phrase counts of texts by ``lang``; words in ``text`` are parted by spaces and pieces end in ``\\n``."""
    tries: dict[str, PhraseTrie] = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            tokens = pc.split_pattern(pc.replace_substring(texts, "\n", " \n "), " ").flatten()
            tokens = tokens.filter(pc.not_equal(tokens, ""))
            for start in range(0, len(tokens), SLICE_TOKENS):
                if language not in tries:
                    tries[language] = PhraseTrie(language, size, frequent)
                # A slice reaches into the next one, where its last phrases end.
                tries[language].add(tokens.slice(start, SLICE_TOKENS + size - 1))
                yield from make_room(tries)
    for trie in tries.values():
        yield from trie.spill()


def make_room(tries: dict[str, PhraseTrie]) -> Iterator[pa.RecordBatch]:
    while sum(len(t.words) for t in tries.values()) > MOST_WORDS:
        yield from tries.pop(max(tries, key=lambda language: len(tries[language].words))).spill()
    while sum(t.phrases for t in tries.values()) > MOST_PHRASES:
        fullest = max(tries.values(), key=lambda t: t.phrases)
        yield from fullest.spill(fullest.phrases // 2)


def phrase_counts(texts: DataFrame, size: int, shorter: DataFrame | None) -> DataFrame:
    """``lang``, ``phrase`` and its occurrences ``a``, for phrases of ``size`` words.

    Phrases with a part that is not in ``shorter``, the frequent phrases with one word less, may be missing.
    """
    frequent = None if shorter is None else texts.sparkSession.sparkContext.broadcast(phrase_bitmap(shorter))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_in_task(batches, size, frequent and frequent.value)

    # A run names a phrase once, so there is little to add up before the exchange.
    return texts.mapInArrow(run, "lang string, phrase string, a long").repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def phrase_bitmap(phrases: DataFrame) -> np.ndarray:
    """A bitmap of 2 ** BITMAP_BITS places, with the places of all ``phrases`` set."""

    def longer(key: Column, word: Column) -> Column:
        turned = F.shiftleft(key, TURN).bitwiseOR(F.shiftrightunsigned(key, 64 - TURN))
        return turned.bitwiseXOR(F.xxhash64(F.concat_ws(" ", "lang", word)))

    key = F.aggregate(F.split("phrase", " "), F.lit(0).cast("long"), longer)
    places = phrases.select(key.bitwiseAND(F.lit((1 << BITMAP_BITS) - 1)).alias("place"))
    bits = places.groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
    found = bits.toArrow()
    bitmap = np.zeros(1 << BITMAP_BITS - 6, np.uint64)
    bitmap[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def frequent_phrases(docs: DataFrame, longest: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words with at least ``min_count`` occurrences, and each language's words ``n``."""
    text = F.translate("text", ascii_uppercase + "\t" + PIECE_ENDS, ascii_lowercase + " " + "\n" * len(PIECE_ENDS))
    texts = docs.where("text <> ''").select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.concat(text, F.lit("\n")).alias("text"))
    words = write_table(phrase_counts(texts, 1, None), "word-counts")
    found = [words.where(F.col("a") >= min_count)]
    for size in range(2, longest + 1):
        found.append(write_table(phrase_counts(texts, size, found[-1]).where(F.col("a") >= min_count), "frequent-phrases"))
    return reduce(DataFrame.union, found), words.groupBy("lang").agg(F.sum("a").alias("n"))


def part(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, longest: int = 3, min_count: int = 10, top: int = 2000, inside_percent: int = 50) -> DataFrame:
    """Each language's best phrases of 2 to ``longest`` words, from the columns ``lang`` and ``text`` of ``docs``.

    A phrase occurs within a piece of text between punctuation marks or line
    ends, A-Z count as a-z, and a null ``lang`` is ``und``.  Columns: ``lang``,
    ``rank``, ``phrase``, its occurrences ``a``, those of its two parts ``l``
    and ``r``, the language's words ``n`` and ``score``, which is a million
    times ``a * a / (l * r)`` for the cut into two parts where that is smallest.
    A phrase is left out if one longer phrase around it has at least
    ``inside_percent`` of its occurrences.  Null and empty texts have no phrases.
    """
    if not 2 <= longest <= LONGEST:
        raise ValueError(f"phrases have 2 to {LONGEST} words")
    frequent, totals = frequent_phrases(docs, longest, min_count)
    words = F.split("phrase", " ")
    phrases = frequent.select("*", words.alias("words")).where(F.size("words") > 1)

    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.col("words"), 1, F.col("k")).alias("first"), part(F.col("words"), F.col("k") + 1, F.size("words")).alias("rest"))
    cuts = cuts.join(frequent.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
    cuts = cuts.join(frequent.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
    exact = F.expr("(cast(a as decimal(20)) * a * 1000000BD) div (cast(l as decimal(20)) * r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut"))

    inner = [part(F.col("words"), start, size) for size in range(2, longest) for start in range(1, longest - size + 2)]
    around = frequent.limit(0).select("lang", "phrase", F.col("a").alias("most"))
    if inner:
        within = phrases.where(F.size("words") > 2).select("lang", F.col("phrase").alias("whole"), F.explode(F.array_distinct(F.array(*inner))).alias("phrase"), "a")
        around = within.where("phrase <> whole and instr(phrase, ' ') > 0").groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    free = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("most") < inside_percent * F.col("a"), F.lit(True)))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = free.select("*", F.row_number().over(best).cast("long").alias("rank")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def run_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 best phrases of two or three words of every language of ``documents``."""
    return collocations(read(spark, root, "documents"))

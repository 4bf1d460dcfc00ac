"""Spelling variants of words: which words differ by one letter, and which of them is the usual form.

A word's letters, with repeats, are seen as a binary vector (one place for the
first ``e``, one for the second).  One inserted, deleted or replaced letter
changes at most two places.  The alphabet is therefore partitioned into
``len(GROUPS)`` groups, of which two changes leave all but two untouched, and a
word gets one signature for every choice of the groups that stay.  Two near
words always share a signature; since one edit also leaves the words' first or
last half in place, the signatures carry that half as well, which keeps apart
the many words that merely use the same letters.  Words meet through an
equi-join on the signatures, and every pair is verified by its edit distance
inside the join.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ioclake.tables import write_table

# Letters of European languages, roughly from frequent to rare, dealt out so that the groups weigh about the same.
FREQUENT_FIRST = "entaiorshuldcgbmfpwvykqxzj"
GROUPS = [FREQUENT_FIRST[k::8] + FREQUENT_FIRST[7 - k :: 8] for k in range(4)]
CHANGED_GROUPS = 2


def count_words(texts: DataFrame, pattern: str, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts of the column ``text``.

    Words are the longest matches of ``pattern`` with A-Z lower-cased; shorter
    or rarer ones are left out.  Null and empty texts have no words.
    """
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = texts.select(F.explode(F.regexp_extract_all(lowered, F.lit(pattern), F.lit(0))).alias("word"))
    counts = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def with_signatures(words: DataFrame) -> DataFrame:
    """A row for each word and (shorter, half, letters): what two words share when one edit turns one into the other.

    ``shorter`` is the length of the shorter word of such a pair: the word's own or one less.
    """
    # Each step is a projection of its own, so that no part is worked out again for every signature.
    sorted_letters = F.array_join(F.array_sort(F.split("word", "")), "")
    d = words.select("word", "n", sorted_letters.alias("sorted"), F.char_length("word").alias("length"))
    others = [f"[^{g}]" for g in GROUPS[:-1]] + [f"[{''.join(GROUPS[:-1])}]"]
    parts = [f"part{k}" for k in range(len(GROUPS))]
    d = d.select("word", "n", "length", *(F.regexp_replace("sorted", o, "").alias(p) for o, p in zip(others, parts, strict=True)))
    kept = [F.concat_ws("|", F.lit(k), *chosen) for k, chosen in enumerate(combinations(parts, len(parts) - CHANGED_GROUPS))]
    halves = []
    for shorter in (F.col("length"), F.col("length") - 1):
        half = F.floor(shorter / 2).cast("int")
        for end in (F.concat(F.lit("<"), F.left("word", half)), F.concat(F.lit(">"), F.right("word", half))):
            halves.append(F.struct(shorter.alias("shorter"), end.alias("half")))
    d = d.select("word", "n", F.array(*kept).alias("kept"), F.explode(F.array(*halves)).alias("end"))
    return d.select("word", "n", "end.*", F.explode("kept").alias("letters"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words (``word``, ``near``) at an edit distance of one, in both directions, with ``near_n``."""
    keyed = with_signatures(words)
    left, right = keyed.alias("a"), keyed.alias("b")
    same = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in ("shorter", "half", "letters")]
    verified = F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1
    shortest = F.least(F.char_length("a.word"), F.char_length("b.word")) == F.col("a.shorter")
    pairs = left.join(right, [*same, F.col("a.word") < F.col("b.word"), shortest, verified])
    pairs = write_table(pairs.select(F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct(), "near-words")
    return pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))


def spelling_variants(words: DataFrame, dominance: int = 2) -> DataFrame:
    """The usual form of every word of ``words`` (``word``, ``n``; one row for each word).

    A word's ``form`` is its near word with the largest ``n`` (of several, the
    smallest in code-point order) if that is at least ``dominance`` times the
    word's own ``n``, else null.  ``root`` is reached from the word by following
    forms to the last one.  ``n_near`` counts the near words.  A null or empty
    word has no row.
    """
    if dominance < 2:
        raise ValueError("forms must be at least twice as frequent, or they could run in a circle")
    words = write_table(words.select("word", "n").where("word <> ''"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = F.col("best.near_n") >= dominance * F.col("n")
    columns = [F.when(is_form, F.col(f"best.{c}")).alias(name) for c, name in (("near", "form"), ("near_n", "form_n"))]
    found = write_table(words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *columns), "word-forms")
    roots = follow_forms(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def follow_forms(steps: DataFrame) -> DataFrame:
    """The last word reached from every ``word`` of ``steps`` through its ``root``.

    Every round doubles the way that has been followed.  Forms at least double
    in frequency, so a way has at most 63 steps and six rounds end it.
    """
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = write_table(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        steps = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return steps

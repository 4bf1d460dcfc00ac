"""Exact copies, spelling variants and collocations against plain Python versions.  All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ioclake.llm import collocations, exact_copies, spelling_variants

LOWER = {k: k + 32 for k in range(65, 91)}
ODD = [
    None, "", " \n\t ", "one", "One", "ONE", "É", "é", "a b. a b! a b", "word " * 5000, "x" * 100_000, "one\ttwo  three,,four\x0bfive", "日本語 日本語 🎉", " a b\x1c",
]


def frame(spark, texts, **columns):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return docs.withColumns({k: F.lit(v) for k, v in columns.items()})


def test_one_copy_of_each_text_stays(spark, monkeypatch):
    random.seed(1)
    texts = [*ODD, *["hot text"] * 300, *(f"Text {random.randrange(50)}" for _ in range(200)), *(f"text {k}" for k in range(50))]
    groups = defaultdict(list)
    for k, t in enumerate(texts):
        groups[hashlib.sha256((t or "").translate(LOWER).encode()).hexdigest()].append(k)
    expected = {(k, max(ids), len(ids), k == max(ids), digest) for digest, ids in groups.items() for k in ids}
    docs = frame(spark, texts, keep_id="clash", text_sha256="clash", _row="clash", group_size=0)
    for share in (0.01, 0.5, 0.001):
        monkeypatch.setattr(exact_copies, "FREQUENT_SHARE", share)
        assert {tuple(r) for r in exact_copies.exact_copies(docs.repartition(5)).collect()} == expected
    assert exact_copies.exact_copies(docs.where("false")).count() == 0


def test_repeated_ids_keep_one_row(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "A"), (None, "a"), (None, "b")], "doc_id long, text string")
    rows = [tuple(r)[:4] for r in exact_copies.exact_copies(docs).collect()]
    assert sorted(rows, key=str) == [(1, 1, 3, False), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True)]


def test_exact_copies_equal_sql(spark, small):
    found = exact_copies.run_exact_copies(spark, small)
    with duckdb.connect() as db:
        db.execute(f"create view documents as from '{small}/documents.parquet'")
        assert sorted(map(tuple, found.collect())) == sorted(db.execute(exact_copies.EXACT_COPIES_SQL).fetchall())


def near(a, b):
    """One inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else len(b) == len(a) + 1 and a[k:] == b[k + 1 :])


def usual_forms(words):
    form = {}
    for w, n in words.items():
        others = [(-m, v) for v, m in words.items() if near(w, v)]
        most, best = min(others, default=(0, None))
        form[w] = (len(others), best if others and -most >= 2 * n else None)
    for w, (n_near, f) in form.items():
        root = w
        while form[root][1]:
            root = form[root][1]
        yield w, words[w], n_near, f, words.get(f), root


def test_every_variant_is_found(spark):
    random.seed(2)
    words = {}
    for length in (1, 2, 3, 5, 8, 12):
        for _ in range(12):
            word = "".join(random.choices("abczàßé日", k=length))
            for _ in range(8):
                words[word] = random.choice((1, 2, 3, 7, 20, 100, 2**40))
                k = random.randrange(len(word) + 1)
                word = word[:k] + random.choice(("", "a", "z", "é", "日🎉"[random.randrange(2)])) + word[k + random.randrange(2) :] or "a"
    words |= {"anagram": 5, "managra": 5, "a" * 3000: 9, "a" * 2999: 4}
    table = spark.createDataFrame([(w, n, "clash") for w, n in words.items()] + [(None, 3, ""), ("", 3, "")], "word string, n long, near string")
    found = spelling_variants.spelling_variants(table).select("word", "n", "n_near", "form", "form_n", "root")
    assert {tuple(r) for r in found.collect()} == set(usual_forms(words))
    assert spelling_variants.spelling_variants(table.where("false")).count() == 0


def test_words_of_texts(spark):
    texts = [*ODD, "Naïve naïve NAïVE, cafés_cafés", "cafés", "four four four"]
    words = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    found = spelling_variants.count_words(frame(spark, texts, word="clash", n=1), "[A-Za-zÀ-ÿ]+")
    assert {tuple(r) for r in found.collect()} == {(w, n) for w, n in words.items() if len(w) >= 5 and n >= 3}


def plain_collocations(rows, longest, min_count, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            if len(p) < 2 or a < min_count:
                continue
            cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            longer = (q for q, b in f.items() if b >= min_count and len(q) > len(p) and 100 * b >= 50 * a)
            if not any(q[i : i + len(p)] == p for q in longer for i in range(len(q) - len(p) + 1)):
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(c for p, c in f.items() if len(p) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n, -score


@pytest.mark.parametrize("longest", [2, 3])
def test_collocations_equal_plain_counts(spark, monkeypatch, longest):
    random.seed(3)
    vocabulary = [*"abcdefgh", "É", "日本", "🎉", "x-y", " "]
    texts = [*ODD]
    for _ in range(300):
        words = random.choices(vocabulary, weights=[1 / (k + 1) for k in range(len(vocabulary))], k=random.randrange(60))
        texts.append("".join(w + random.choice((" ", " ", "\t", "  ", ". ", ",", "\n")) for w in words) + random.choice(("new york city", "New York", "")))
    rows = [(random.choice((None, "und", "xx", "yy")), t) for t in texts]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, text string, phrase string").withColumn("a", F.lit(1))
    expected = set(plain_collocations(rows, longest, 4, 40))
    assert {tuple(r) for r in collocations.collocations(docs, longest, 4, 40).collect()} == expected
    assert collocations.collocations(docs.where("false")).count() == 0


def test_full_tries_spill_without_loss(monkeypatch):
    random.seed(4)
    rows = [(random.choice("xy"), " ".join(f"w{int(random.paretovariate(0.6)) % 500}" for _ in range(random.randrange(400)))) for _ in range(60)]
    ended = [(lang, text + "\n") for lang, text in rows]
    batches = [pa.record_batch([*map(pa.array, zip(*ended[k : k + 5], strict=True))], ["lang", "text"]) for k in range(0, 60, 5)]
    for words, phrases in ((100_000, 900), (300, 100_000)):
        for name, value in (("MOST_PHRASES", phrases), ("MOST_WORDS", words), ("TABLE_PHRASES", 20), ("SLICE_TOKENS", 170)):
            monkeypatch.setattr(collocations, name, value)
        for size in (1, 2, 3):
            whole, merged = Counter(), Counter()
            for lang, text in rows:
                w = text.split()
                whole.update((lang, " ".join(w[k : k + size])) for k in range(len(w) - size + 1))
            for run in collocations.count_in_task(iter(batches), size, None):
                found = list(zip(*run.to_pydict().values(), strict=True))
                assert [p.split() for _, p, _ in found] == sorted(p.split() for _, p, _ in found)
                for lang, phrase, count in found:
                    merged[lang, phrase] += count
            assert merged == whole


def test_rare_parts_rule_a_phrase_out(spark):
    shorter = spark.createDataFrame([("x", "a b"), ("x", "b c"), ("y", "é 🎉")], "lang string, phrase string")
    bitmap = collocations.phrase_bitmap(shorter)
    for lang, text, n in (("x", "a b c d \n a b c", 2), ("y", "a b c", 0), ("x", "b c a b \n c", 0)):
        trie = collocations.PhraseTrie(lang, 3, bitmap)
        trie.add(pa.array(text.split(" ")))
        assert sum(sum(t.values()) for t in trie.tables.values()) == n

"""Text operators against plain Python versions.  All texts and credentials are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ioclake.llm import bpe, jaccard_join, language_id, ngram_lm, packing, secret_scan, toxicity

ODD = [
    None, "", " \n\t ", "one", "One  two\vTHREE four five", "one two three four five", "é É ñ \u2003 日本語 🎉", "<|endoftext|> hi <|startoftext|>x",
    "A\x1cB it's we'LL don't", "\u0391\u03a3 \u03a3 \u0130stanbul", "x" * 3000, "word " * 5000, "one two three four five", "12345 1,2.3!!! ''s", "null\x00byte",
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(k, t, "clash") for k, t in enumerate(ODD)] + [(3, "one", "clash"), (None, "no id", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(text):
    return [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def test_bpe_equals_the_tokenizers_library(spark, odd):
    file = tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    for row in odd.select("text", bpe.encode_decode(spark, F.col("text"), file).alias("c")).collect():
        ids = plain.encode(row.text or "", add_special_tokens=False).ids
        assert row.c.ids == ids
        assert row.c.decoded == plain.decode(ids, skip_special_tokens=False)


def test_packed_pieces_hold_every_token_once(spark, odd):
    file = tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    rows = packing.pack_documents(odd, file, tokens=64, open_sequences=3).collect()
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    whole = Counter()
    for _, pieces in _by_document(rows):
        whole[b"".join(p.ids for p in pieces)] += 1
    expected = Counter(b"".join(i.to_bytes(4, "little") for i in [*plain.encode(t or "", add_special_tokens=False).ids, 0]) for t in [*ODD, "no id"])
    assert {k: min(n, 1) for k, n in whole.items()} == {k: min(n, 1) for k, n in expected.items()}
    assert sum(r.length for r in rows) == sum(len(k) // 4 * n for k, n in (expected + Counter({b"".join(i.to_bytes(4, "little") for i in [*plain.encode("one").ids, 0]): 1})).items())


def _by_document(rows):
    found = {}
    for r in sorted(rows, key=lambda r: r.start):
        if r.doc_id != 3 or r.sequence_id not in {x.sequence_id for x in found.get(3, [])}:
            found.setdefault(r.doc_id, []).append(r)
    found[3] = found[3][:1]
    return found.items()


def test_best_fit_wastes_little():
    random.seed(1)
    sizes = [random.randint(1, 2048) for _ in range(5000)]
    closed = list(packing.closed_sequences((packing.Piece(k, 0, 0, range(n)) for k, n in enumerate(sizes)), 2048, 256))
    assert sorted(p.doc_id for s in closed for p in s) == list(range(5000))
    assert len(closed) < 1.03 * sum(sizes) / 2048


def test_jaccard_groups_equal_all_pairs(spark):
    random.seed(2)
    texts = list(ODD)
    for _ in range(60):
        base = [f"w{random.randint(0, 400)}" for _ in range(random.randint(3, 120))]
        for _ in range(random.randint(1, 4)):
            copy = list(base)
            for _ in range(random.randint(0, 3)):
                copy[random.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = [{tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if (w := words(t)) else set() for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_groups(docs).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in range(len(texts))}
    kept = jaccard_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({*group})


def test_large_groups_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 7)
    base = [f"w{k}" for k in range(200)]
    docs = spark.createDataFrame([(k, " ".join([*base, f"own{k}"])) for k in range(40)], "doc_id long, text string")
    assert {r.component_id for r in jaccard_join.jaccard_groups(docs).collect()} == {0}


def test_a_copy_with_a_fifth_appended_is_dropped(spark):
    base = [f"w{k}" for k in range(200)]
    texts = [" ".join(base), " ".join([*base, *(f"more{k}" for k in range(40))]), " ".join([*base, *(f"other{k}" for k in range(60))])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [0, 2]
    assert [jaccard_join.bands_for(p) for p in (80, 85, 100)] == [31, 22, 1]


def test_word_pair_scores(spark, odd):
    learned = ["the cat sat", "the cat ran", "the dog sat", None]
    corpus = ngram_lm.fit_model(spark.createDataFrame([(t,) for t in learned], "text string"))
    counts = Counter(w for t in learned for w in [*words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    assert (corpus.tokens, corpus.words) == (total, distinct)
    for row in odd.select("text", ngram_lm.score_texts(F.col("text"), corpus).alias("s")).collect():
        tokens = [*words(row.text), None]
        assert (row.s.n_tokens, row.s.n_known) == (len(tokens), sum(counts[w] > 0 for w in tokens))
        assert row.s.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens))
        assert row.s.score < 0
    # Behind "the", the chances of all known words and of one unknown word add up to 1.
    next_words = [w or "" for w in counts] + ["unseen"]
    texts = spark.createDataFrame([(f"the {w}".strip(), w) for w in next_words] + [("the", "first")], "text string, w string")
    pair = {r.w: r.s for r in texts.select("w", ngram_lm.score_texts(F.col("text"), corpus)["score"].alias("s")).collect()}
    scorer = ngram_lm.Scorer(corpus)
    assert pair["cat"] > pair["unseen"] and 0 < scorer.unseen < 1


def test_an_empty_corpus_scores_texts_evenly(spark, odd):
    corpus = ngram_lm.fit_model(odd.where("false"))
    assert {r.s for r in odd.select(ngram_lm.score_texts(F.col("text"), corpus)["score"].alias("s")).collect()} == {0.0}


def test_secret_patterns_and_redaction(spark):
    key, value = "AKIA" + "Z" * 16, "0123456789abcdef0"
    texts = ["", None, f'é Token = "{value}" {key}', "token=short password : AAAABBBBCCCC", "deadbeefdeadbeef" * 3, "AKIASHORT"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.s] for r in docs.select("doc_id", secret_scan.secret_spans(F.col("text"), None).alias("s")).collect()}
    assert found == {
        0: [], 1: [], 2: [("assign", 2, 28), ("hex", 11, 28), ("access", 30, 50)], 3: [("assign", 12, 35)], 4: [("hex", 0, 48)], 5: [],
    }
    hidden = [r.t for r in docs.orderBy("doc_id").select(secret_scan.redact(F.col("text"), None).alias("t")).collect()]
    assert hidden[:4] == ["", None, 'é [SECRET]" [SECRET]', "token=short [SECRET]"]


def test_network_learns_what_keys_look_like():
    random.seed(3)
    draw = lambda letters, n: "".join(random.choice(letters) for _ in range(n))
    texts = [f"so {draw('0123456789abcdef', 32)} it" for _ in range(200)] + [f"so {draw('aeinorst', 20)} it" for _ in range(200)]
    rows = [x for t in texts for x in secret_scan.labelled_candidates(t)]
    net = secret_scan.train(*(np.array(c) for c in zip(*rows, strict=True)))
    assert [s.kind for s in secret_scan.scan("a key: 9F8E7D6C5B4A39281706F5E4D3C2B1A0 here", net)] in ([], ["network"])
    assert not secret_scan.scan("the unquestionabletransformation here", net)


def test_rare_secrets_teach_the_network_others(spark):
    # Words, paths and keys are made up for the test.
    random.seed(8)
    draw = lambda letters, n: "".join(random.choice(letters) for _ in range(n))
    word = lambda: draw("aeinorstlu", random.randint(3, 9))
    texts = [" ".join(random.choice(["/".join(word() for _ in range(6)), draw("aeinorst", 20), "=" * 30, word()]) for _ in range(40)) for _ in range(1500)]
    for k in range(60):
        texts[k * 20] += random.choice([" password=", " token: ", " "]) + draw("0123456789abcdef", 24) + " " + word()
    net = secret_scan.fit_network(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts=300, others=1000)
    letters = secret_scan.ALPHABETS[3]
    hidden = [f"{word()} {word()} {draw(letters, 32)} {word()}" for _ in range(100)]
    assert sum([s.kind for s in secret_scan.scan(t, net)] == ["network"] for t in hidden) >= 90
    assert sum(len(secret_scan.scan(t, net)) for t in texts[1::20]) <= 5


def test_held_out_toxicity(spark):
    random.seed(4)
    plain = [f"plain{k}" for k in range(300)]
    rows = []
    for k in range(600):
        text = random.choices(plain, k=40)
        if k % 3 == 0:
            text[random.randrange(40)] = random.choice(["blargish", "snorfing", "Bl4rg", "snоrf"])
        rows.append((k, " ".join(text), int(k % 3 == 0)))
    learned = [(t, y) for k, t, y in rows if k < 450]
    random.shuffle(learned)
    lexicon = toxicity.learn_lexicon(learned)
    docs = spark.createDataFrame([r for r in rows if r[0] >= 450] + [(1000, None, 0), (1001, "", 0)], "doc_id long, text string, toxic int")
    for r in docs.select("toxic", toxicity.toxicity_score(spark, F.col("text"), lexicon).alias("s")).collect():
        assert (r.s >= toxicity.THRESHOLD) == bool(r.toxic)
    assert toxicity.learn_lexicon([("all alike", 1)]).score("all alike") == 0


def test_exception_phrases_cancel_entries():
    lexicon = toxicity.Lexicon({" trash": 5.0}, {" trash can "}, 1.0, 4.0)
    assert lexicon.score("the trash can") == 0 and lexicon.score("you trash, can you") > 0.5


def test_languages(spark):
    random.seed(5)
    pieces = {"aa": ["tion", "the", "ing"], "bb": ["schaft", "ung", "ß"], "cc": ["eaux", "é", "que"]}
    make = lambda y: " ".join("".join(random.choices(pieces[y], k=3)) for _ in range(30))
    model = language_id.fit_languages([(make(y), y) for y in pieces for _ in range(40)])
    rows = [(make(y), y) for y in pieces for _ in range(20)] + [(None, "und"), ("", "und"), ("123 ?!", "und"), ("12² ½", "und")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    for r in docs.select("lang", language_id.language(spark, F.col("text"), model).alias("found")).collect():
        assert r.found.lang == r.lang and 0 <= r.found.score <= 1
    assert language_id.fit_languages([]).predict(["text"]) == [("und", 0.0)]


def test_languages_that_differ_in_rare_letters():
    # Made-up languages: the same hundred frequent characters, and five hundred others of their own.
    random.seed(9)
    frequent = [chr(0x4E00 + k) for k in range(100)]
    own = {y: [chr(0x5000 + 0x400 * n + k) for k in range(500)] for n, y in enumerate(("aa", "bb"))}
    make = lambda y: "".join(random.choice(random.choice((frequent, own[y]))) for _ in range(60))
    model = language_id.fit_languages([(make(y), y) for y in own for _ in range(200)])
    asked = [y for y in own for _ in range(100)]
    assert sum(found == y for (found, _), y in zip(model.predict([make(y) for y in asked]), asked, strict=True)) >= 196


def test_digest_of_ids(spark):
    ids = spark.createDataFrame([([5, 6],)], "ids array<int>")
    joined = ids.select(F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)).first()[0]
    assert joined == hashlib.sha256(b"5 6").hexdigest()

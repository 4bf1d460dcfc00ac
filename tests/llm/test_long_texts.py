"""Texts of many megabytes, made up for the tests, take time in proportion to their length."""

import os
import random
import time

from tokenizers import Tokenizer

from ioclake.llm import packing, secret_scan, toxicity


def test_long_white_space_has_the_same_tokens():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(file, encoding="utf-8") as f:
        encoding = packing.byte_level_encoding(f.read())
    plain = Tokenizer.from_file(file)
    space = " \n\t " * 30_000
    for text in (space, f"a{space}b", f"{space} b  c{space}", f"{space}<|endoftext|>{space}\x1c", f"it's{space}'s"):
        assert packing.encode(encoding, text).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(packing.encode(encoding, " " * 2_000_000 + "x")) > 0


def test_overlaps_equal_all_pairs():
    random.seed(1)
    draw = lambda n: [(s, s + random.randint(1, 9)) for s in (random.randrange(60) for _ in range(n))]
    for size in range(12):
        spans, found = draw(20), [secret_scan.Span(*x, "hex") for x in draw(size)]
        expected = [(s, e) for s, e in spans if not any(f.start < e and s < f.end for f in found)]
        assert secret_scan.untouched(spans, found) == expected


def test_long_lists_of_findings_take_seconds():
    hashes = "\n".join(f"{k:032x}" for k in range(100_000))
    began = time.monotonic()
    assert len(secret_scan.scan(hashes, None)) == 100_000
    assert len(secret_scan.untouched(secret_scan.runs_of(hashes), secret_scan.scan(hashes, None))) == 0
    lexicon = toxicity.Lexicon({" trash": 5.0}, {" trash can "}, 1.0, 4.0)
    assert lexicon.density("the trash can " * 200_000) == 0 < lexicon.density("the trash can " * 200_000 + "trash")
    assert time.monotonic() - began < 60

"""License notices against a plain scan of every block. All texts are made up for the tests."""

import math
import random
import re

from pyspark.sql import functions as F

from fxstar.llm import licenses

WORD = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")
SCHEMA = "doc_id long, text string, label string, word string"


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, share=0.9):
    words, places, base = split(text), [], set()
    for phrase, label in licenses.PHRASES.items():
        run = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(run)] == run]
        places, base = places + at, base | ({label} if at else set())
    notices = [(label, split(t)) for label, t in licenses.NOTICES]
    step, labels, score = max(len(t) for _, t in notices), set(base), 1.0 if base else 0.0
    for i in range(0, len(words), step):
        block = set(words[i:i + 2 * step])
        for label, notice in notices:
            held = len(block & set(notice))
            if held >= math.ceil(share * len(set(notice))):
                labels, score = labels | {label}, max(score, held / len(set(notice)))
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score)


def test_labels_match_a_scan_of_every_block(spark):
    rng = random.Random(8)
    common = "the of and use software free license licensed under gnu mit cc by general public 4 0".split()
    filler = lambda n: " ".join(rng.choice(common + ["é", "ünder", "x1"]) for _ in range(n))
    texts = [None, "", " .,;\n", "MIT", "mit-license MIT\nLICENSE mit license", "permit license", "CC-BY", "cc by cc by", "Mİt license", "cc by " * 4000]
    for _, notice in licenses.NOTICES:
        words = notice.split()
        for lost in range(4):
            kept = [w for i, w in enumerate(words) if i not in rng.sample(range(len(words)), lost)]
            rng.shuffle(kept)
            texts += ["\n".join(words[lost:]), filler(rng.randrange(90)) + " " + "  ".join(kept) + "\n" + filler(rng.randrange(90))]
    texts += [texts[-1]] * 30
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    found = {r.doc_id: tuple(r)[1:] for r in licenses.scan(docs, ["doc_id"]).collect()}
    assert found == {i: expected(t) for i, t in enumerate(texts)}


def test_no_texts(spark):
    assert licenses.scan(spark.createDataFrame([], SCHEMA), ["doc_id", "label"]).collect() == []


def test_a_notice_is_found_across_line_breaks(spark):
    text = "Own words.\nPermission is hereby granted, free of charge, to any\nperson obtaining a copy of this\nsoftware and associated documentation files"
    row = licenses.scan(spark.createDataFrame([(1, text, "", "")], SCHEMA), ["doc_id"]).first()
    assert (row.base_labels, row.labels, row.score) == ("", "mit", 1.0)

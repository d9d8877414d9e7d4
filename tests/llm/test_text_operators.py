"""The text operators against plain Python versions, on small rows that include odd ones.
All texts here are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fxstar.llm import (byte_passages, decontamination, frames, hosts, lines, mixing, near_duplicates, pages, quality, toxicity,
                        word_passages)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, key string, size string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    base = [prose(150) for _ in range(4)]
    texts = [None, "", " \n\t", "One two", "one TWO", "é", *base, base[0]]
    for _ in range(40):
        words = rng.choice(base).split()
        for _ in range(rng.randrange(1, 4)):
            words[rng.randrange(len(words))] = "new" + str(rng.randrange(50))
        texts.append("  ".join(words) + "\n")
    texts += [prose(30) + "\n" + base[1] + "\n" + prose(30), (prose(9) + " ") * 30, "ab " * 400, prose(5000)]
    return [(i, t, rng.choice(["en", None]), rng.choice(["a", "b", None]), "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[a]] == root[a] for a in root):
            break
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: (len(sets[i]), root[i], root[i] == i) for i in sets} == {
        i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (1, text + " "), (None, text), (None, "own words"), (None, "own words"),
                                  (2, None), (3, None)], "doc_id long, text string")
    kept = frames.keep_rows(docs, near_duplicates.near_duplicates(docs).where("key = keeper"), once=True).collect()
    assert sorted((r.doc_id or 0, (r.text or "").strip()) for r in kept) == [(0, "own words"), (1, text), (2, ""), (3, "")]


def test_training_mix_drops_copies_from_80_percent_on(spark):
    words = [f"w{i}" for i in range(104)]
    near, far = words[:94] + [f"n{i}" for i in range(10)], words[:90] + [f"f{i}" for i in range(14)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(far))], "doc_id long, text string")
    # Of 100 shingles each, 90 and 86 are shared with the first: overlaps of 0.82 and 0.75.
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3]


def test_word_passages_match_brute_force(docs, rows):
    first, want = {}, {}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) < i:
                gone.update(range(k, k + 50))
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert want == {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in word_passages.remove_passages(docs).collect()}


def test_byte_passages_match_brute_force(docs, rows):
    seen, want = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(c for c, g in zip(data, gone) if not g))
    assert want == {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in byte_passages.remove_passages(docs).collect()}


def test_quality_counts_and_base_rules(docs, rows):
    for r in quality.judge(docs, ["doc_id"]).collect():
        words = WORD.findall(rows[r.doc_id][1] or "")
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.base_failed == (len(words) < 20 or 100 * r.n_repeat_words > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_mix_meets_targets(docs):
    mixed = mixing.mix(docs, ["doc_id"])
    by_source = mixed.join(docs.select("doc_id", "source"), "doc_id").groupBy("source", "source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert abs(sum(r.target for r in by_source) - sum(r.source_size for r in by_source)) < 1
    assert all(abs(r.taken - r.target) <= 2 for r in by_source)
    assert mixed.where("taken > 3 * size").isEmpty() and mixed.count() == docs.count()


def test_edited_benchmark_items_are_found(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards quietly brew a potion"
    near = item.replace("quick", "quikc").replace("seven", "sevn").upper()
    docs = spark.createDataFrame([(1, "x " + item), (2, near + " y"), (3, item[:40]), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = {r.doc_id: [tuple(x) for x in r["items"]] for r in decontamination.find_items(docs, items, ["doc_id"]).collect()}
    assert found == {1: [(7, 0)], 2: [(7, 3)], 3: [], 4: []}


def test_short_benchmark_items_are_found_as_they_are(spark):
    docs = spark.createDataFrame([(1, "So: two plus  TWO?"), (2, "two plus twofold"), (3, "two plus twp"), (4, "two plus twos, two plus two")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, "Two plus two"), (8, " ")], "item_id long, text string")
    found = {r.doc_id: [tuple(x) for x in r["items"]] for r in decontamination.find_items(docs, items, ["doc_id"]).collect()}
    assert found == {1: [(7, 0)], 2: [], 3: [], 4: [(7, 0)]}


def test_myers_distance_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, 12))) for _ in range(2))
        row = list(range(len(a) + 1))
        best = row[-1]
        for c in b:
            new = [0]
            for i, x in enumerate(a):
                new.append(min(new[i] + 1, row[i + 1] + 1, row[i] + (x != c)))
            row, best = new, min(best, new[-1])
        assert decontamination.best_distance(a, b) == best


def test_repeated_lines_go_from_later_documents(spark):
    shared = "these ten words stand in both of the documents here\nand so does this one"
    docs = spark.createDataFrame([(1, f"first own line\n{shared}\nend"), (2, f"other own line\n{shared}\nlast"), (3, "end"), (4, None), (5, "")],
                                 "doc_id long, text string")
    left = {r.doc_id: r.text for r in lines.remove_repeats(docs).collect()}
    assert left == {1: f"first own line\n{shared}\nend", 2: "other own line\nlast", 3: "end", 4: None, 5: ""}


def test_short_lines_known_from_several_documents_go_as_a_passage(spark):
    one, two = "these six words make a line", "and six more make the next"
    docs = spark.createDataFrame([(1, f"a\n{one}\nb"), (2, f"c\n{two}\nd"), (3, f"e\n{one}\n{two}\nf"), (4, f"g\n{one}\n{two}\nh")],
                                 "doc_id long, text string")
    left = {r.doc_id: r.text for r in lines.remove_repeats(docs).collect()}
    assert left == {1: f"a\n{one}\nb", 2: f"c\n{two}\nd", 3: f"e\n{one}\n{two}\nf", 4: "g\nh"}


def test_passages_that_either_document_repeats_go(spark):
    passage = "these six words make a line\nand six more make the next"
    docs = spark.createDataFrame([(1, f"a\n{passage}\nb\n{passage}\nc"), (2, f"d\n{passage}\ne"), (3, f"f\n{passage}\ng\n{passage}\nh")],
                                 "doc_id long, text string")
    left = {r.doc_id: r.text for r in lines.remove_repeats(docs).collect()}
    assert left == {1: f"a\n{passage}\nb\n{passage}\nc", 2: "d\ne", 3: "f\ng\nh"}


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [" ".join(f"v{i}" for _ in range(rng.choice([1, 3, 4, 6, 11]))) for i in range(12)]
    texts = [[rng.choice(vocabulary) for _ in range(rng.randrange(1, 14))] for _ in range(60)]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        blocks = [(k, m) for k in range(len(text)) for m in range(k + 1, len(text) + 1) if len(" ".join(text[k:m]).split()) >= 10]
        gone = {x for k, m in blocks if tuple(text[k:m]) in seen for x in range(k, m)}
        seen.update(tuple(text[k:m]) for k, m in blocks)
        want[i] = "\n".join(x for k, x in enumerate(text) if k not in gone)
    docs = spark.createDataFrame([(i, "\n".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    assert want == {r.doc_id: r.text for r in lines.remove_repeats(docs).collect()}


def test_main_text_of_pages():
    page = """<html><head><title>t</title></head><body><header>Site</header><nav><a href=x>Menu</a></nav><article><h1>Head &amp; tail</h1>
        <p>First,  with <b>bold</b> text<br>and more<p>Second</p><div class="comments"><p>Nice, nice, nice</p></div></article>
        <div class="ad">Buy</div><script>var a = "</p>";</script><footer>End</footer>"""
    assert pages.main_text(page) == "Head & tail\nFirst, with bold text and more\nSecond"
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<nav>only</nav>") == ""


def test_main_text_of_pages_built_of_sections():
    long = "".join(f"<p>Paragraph {i}, with some words, and some more</p>" for i in range(10))
    page = f"""<body><div class="nav"><a href=x>Menu</a></div><div><a href=a>One</a> <a href=b>Two</a></div><h1>Title</h1><div><div>{long}</div></div>
        <h2>Second part</h2><div><p>Short, see <a href=c>this</a></p></div>Loose text<section><p>End</p></section><div class="footer">Foot</div></body>"""
    assert pages.main_text(page).split("\n") == ["Title", *(f"Paragraph {i}, with some words, and some more" for i in range(10)),
                                                 "Second part", "Short, see this", "Loose text", "End"]


def test_host_rules_and_reputation(spark):
    labelled = spark.createDataFrame([("http://bad.site.org/x", 1)] * 40 + [("http://good.site.net/x", 0)] * 40, "url string, bad int")
    urls = ["http://BAD.site.org/1", "http://good.site.net/2", "http://a.b.com/en/3", "nothing", None, "http://new.other.net"]
    crawled = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge(crawled, labelled, {"com/": "allow", "b.com/en/": "block"}).collect()}
    assert found == {0: ("bad.site.org", "/1", None, "block"), 1: ("good.site.net", "/2", None, "allow"), 2: ("a.b.com", "/en/3", "b.com/en/", "block"),
                     3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("new.other.net", "", None, "allow")}


def test_severity_on_held_out_texts(spark):
    rng = random.Random(2)
    def text(toxic):
        words = [f"w{rng.randrange(400)}" for _ in range(60)]
        for _ in range(rng.randrange(2, 12) if toxic else 0):
            words.insert(rng.randrange(60), rng.choice(["nastyone", "nastytwo", "nastythree"]))
        return " ".join(words)
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(1200)] + [(5000, None, 0), (5001, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.where("doc_id < 800 or doc_id >= 5000").select("doc_id", "toxic"))
    held = toxicity.score(table, model).join(table.select("doc_id", F.col("toxic").alias("label")), "doc_id").where("doc_id between 800 and 1199")
    assert held.where("toxic = (label = 1)").count() >= 392


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for run in (near_duplicates.near_duplicates, word_passages.remove_passages, byte_passages.remove_passages, lines.remove_repeats,
                lambda d: quality.judge(d, ["doc_id"]), lambda d: mixing.mix(d, ["doc_id"])):
        assert run(none).collect() == []

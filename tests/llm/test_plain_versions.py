"""Quality counts, source targets, benchmark search and host rules against plain Python
versions. All rows are made up for the tests."""

import random
import re

import pytest

from fxstar.llm import decontamination, hosts, mixing, quality


def test_quality_counts_match_plain_counts(spark):
    rng = random.Random(4)
    marks = ["#", "a*b", "$5", "<p>", "é|", "~", "plain", "x", "y"]
    texts = [None, "", "\n\n"] + ["\n".join(" ".join(rng.choice(marks[:rng.randrange(2, 10)]) for _ in range(rng.randrange(0, 7)))
                                         for _ in range(rng.randrange(1, 12))) for _ in range(80)]
    want = {}
    for i, text in enumerate(texts):
        text = text or ""
        words, lines, repeated, places = re.findall(r"[^\x20\x09-\x0D]+", text), text.split("\n"), set(), {}
        for k in range(len(words) - 7):
            places.setdefault(tuple(words[k:k + 8]), []).append(k)
        for starts in places.values():
            if len(starts) > 1:
                repeated.update(k + j for k in starts for j in range(8))
        want[i] = (len(re.findall(r"[#*$%&|<>]", text)), sum(bool(x.strip(" \t\r\v\f")) and x in lines[:k] for k, x in enumerate(lines)), len(repeated))
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert want == {r.doc_id: (r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality.judge(docs, ["doc_id"]).collect()}


def test_quality_limits_follow_the_source(spark):
    rng = random.Random(6)
    def text(symbols):
        words = [f"w{rng.randrange(900)}" for _ in range(100)]
        return " ".join([*words, *["%&$#"] * symbols])
    rows = [(i, text(0), "en", "prose") for i in range(200)] + [(i, text(25 + i % 5), "en", "code") for i in range(200, 400)]
    # The same odd text stands out among prose only. Its symbols are spread, so that no window of words repeats.
    odd = " ".join(f"w{i}%&$#" if i % 4 == 0 else f"w{i}" for i in range(110))
    docs = spark.createDataFrame([(i, re.sub(r"(%&\$#)", lambda m: f"{m[1]}{rng.randrange(99)}", t), lang, source) for i, t, lang, source in rows]
                                 + [(900, odd, "en", "prose"), (901, odd, "en", "code")], "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in quality.judge(docs, ["doc_id"]).collect()}
    assert not found[900].base_failed and not found[900].kept and found[901].kept


def test_source_targets_match_repeated_sharing(spark):
    sizes = {"B": 900, "a": 400, "b": 5, "c": 60, "é": 300, None: 12}
    docs = spark.createDataFrame([(i, " ".join(["w"] * (size // 3 + (size % 3 if part == 0 else 0))), source)
                                  for i, (source, size, part) in enumerate((s, n, p) for s, n in sizes.items() for p in range(3))],
                                 "doc_id long, text string, source string")
    weights = dict(zip(sizes, (1, 2, 3, 1, 2, 3)))
    full: set = set()
    while True:
        share = (sum(sizes.values()) - sum(3 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        over = {s for s in sizes if s not in full and share * weights[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    assert full
    want = {s: 3 * sizes[s] if s in full else share * weights[s] for s in sizes}
    rows = mixing.mix(docs, ["doc_id", "source"]).collect()
    assert {r.source: r.source_size for r in rows} == sizes
    assert {r.source: r.target for r in rows} == pytest.approx(want)
    for source, target in want.items():
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= 2


def fewest_edits(item, text):
    """Fewest edits that turn ``item`` into any part of ``text``."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for i, x in enumerate(item):
            new.append(min(new[i] + 1, row[i + 1] + 1, row[i] + (x != c)))
        row, best = new, min(best, new[-1])
    return best


def test_benchmark_search_matches_all_alignments(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choice("abcd") for _ in range(rng.randrange(2, 8))) for _ in range(n))
    items, texts = [prose(12) for _ in range(8)], []
    for _ in range(60):
        item = list(rng.choice(items))
        for _ in range(rng.randrange(0, 6)):
            at = rng.randrange(1, len(item) - 1)
            item[at:at + rng.randrange(2)] = rng.choice(["", "a", "b"])
        texts.append(f"{prose(8)} {' '.join(''.join(item).split())} {prose(8)}")
    want = {i: [(k, d) for k, item in enumerate(items) if (d := fewest_edits(item, text)) <= int(len(item) * 0.05)] for i, text in enumerate(texts)}
    assert 10 < sum(map(bool, want.values())) < 60
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), ["doc_id"])
    assert want == {r.doc_id: [tuple(x) for x in r["items"]] for r in found.collect()}


def test_longest_host_rule_wins(spark):
    rng = random.Random(9)
    rules = {"com/": "allow", "x.com/en/": "block", "www.x.com/en/": "allow", "net/es/": "block", "x.net/": "allow"}
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(['', 'www.', 'WWW.', 'a.b.', 'not'])}{rng.choice(['x.com', 'x.net', 'com', 'xcom', 'y.org'])}"
            f"{rng.choice(['', '/', '/en', '/en/', '/en/1?/es/', '/es/#a', '?/en/', '/EN/'])}" for _ in range(200)]
    want = {}
    for i, url in enumerate(urls):
        host, path = re.match(r".*?://([^/?#]*)([^?#]*)", url).groups()
        host = host.lower()
        fits = [r for r in rules if f".{host}".endswith("." + r[:r.index("/")]) and path.startswith(r[r.index("/"):])]
        rule = max(fits, key=len, default=None)
        want[i] = (host, path, rule, rules.get(rule, "allow"))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([("http://good.org/", 0)] * 20, "url string, bad int")
    assert want == {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge(pages, labelled, rules).collect()}

"""Near duplicates among texts that fill in one template. All texts are made up for the tests."""

import random

from fxstar.llm import near_duplicates as nd


def filled_in(n):
    """Texts of 200 words with 12 places for one of four words each."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(200)]
    texts = []
    for _ in range(n):
        text = list(words)
        for slot in range(12):
            text[8 + 16 * slot] = f"s{slot}{rng.randrange(4)}"
        texts.append(" ".join(text))
    return texts


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_only_pairs_that_can_be_near_are_confirmed(spark, monkeypatch):
    texts, confirmed, confirm = filled_in(300), [], nd._confirm

    def counted(pairs, *rest):
        confirmed.append(pairs.count())
        return confirm(pairs, *rest)

    monkeypatch.setattr(nd, "_confirm", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in nd.near_duplicates(docs).collect()}
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    links = [(i, j) for i in range(len(texts)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    for _ in texts:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    assert found == dict(enumerate(root))
    assert sum(confirmed) <= len(texts) + 2 * len(links)

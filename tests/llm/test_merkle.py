"""The Merkle manifest against a plain recursive version. All rows are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fxstar.llm import merkle

SCHEMA = "doc_id long, lang string, text string, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def record(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_and_siblings(nodes):
    """The root above ``nodes``, and each one's siblings as (before, after) texts."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
    root, above = root_and_siblings([sha("".join(r)) for r in runs])
    sides = lambda run, k: ("".join(run[:k]), "".join(run[k + 1:]))
    return root, [[sides(run, k), *above[i]] for i, run in enumerate(runs) for k in range(len(run))]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, lang, text, _ in rows:
        groups[lang].append((doc_id is not None, doc_id or 0, record(doc_id, lang, text)))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = [root_and_siblings([leaf for *_, leaf in sorted(groups[n])]) for n in names]
    root, above = root_and_siblings([subroot for subroot, _ in trees])
    return sorted((leaf, subroot, root, sha("".join(b + a for b, a in own + above[i])))
                  for i, (n, (subroot, steps)) in enumerate(zip(names, trees))
                  for (*_, leaf), own in zip(sorted(groups[n]), steps))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    odd = [(1, None, None, "x"), (2, "", "", "x"), (3, "é", "long " * 5000, None), (None, "en", "no id", "x"), (None, "en", "no id", "x")]
    return odd + [(rng.randrange(90), "en", f"text {rng.randrange(3)}", "x") for _ in range(131)] + [(i, "de", "t", "x") for i in range(65)]


def digests(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return docs.select("doc_id", "lang", merkle.record_digest(F.col("doc_id"), F.col("lang"), F.col("text")).alias("leaf"))


def test_manifest_matches_a_recursive_tree(spark, rows):
    found = merkle.manifest(digests(spark, rows)).withColumn("folded", merkle.folded_root("leaf", "steps"))
    found = found.select("leaf", "subroot", "root", merkle.proof_digest("steps"), "folded").collect()
    assert sorted(tuple(r)[:4] for r in found) == expected(rows)
    assert all(r.folded == r.root for r in found)


@pytest.mark.parametrize("n", [0, 1, 2, 3, 64])
def test_small_trees(spark, n):
    rows = [(i, "en", str(i), "") for i in range(n)]
    found = merkle.manifest(digests(spark, rows)).select("leaf", "subroot", "root", merkle.proof_digest("steps")).collect()
    assert sorted(map(tuple, found)) == (expected(rows) if rows else [])


def test_a_changed_document_leads_elsewhere(spark, rows):
    received = merkle.manifest(digests(spark, rows)).withColumn("received", F.when(F.col("doc_id") == 7, F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    wrong = received.where(merkle.folded_root("received", "steps") != F.col("root")).select("doc_id").distinct().collect()
    assert [r.doc_id for r in wrong] == [7]

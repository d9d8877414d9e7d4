"""Near-duplicate documents by an indexed Hamming join of MinHash signatures.

A document is the set of its five-word shingles. Its signature has ``CHUNKS * CHUNK``
places, each 16 bits of one minimum hash, and two documents differ in few places if their
sets overlap much. If they differ in at most ``MAX_DISTANCE`` places, then by the
pigeonhole principle some chunk differs in at most one. Each chunk is therefore looked up
once for each place it may differ in, with that place left out, which finds every pair
within that distance. Fewer than one pair in a million is missed at an overlap of 0.85, and
about two in 100,000 at 0.8.

Pairs are never all listed. Documents with equal sets count as one. Each is first compared
with the earliest document it shares a key with. Then follow up to ``ROUNDS`` rounds in which
every key names another of its documents, and all others under it that are still apart from that one
are held against it; of all such pairs that lead from one component to another, the nearest
is confirmed. So large groups of copies grow together before any pairs are listed. Those that remain
apart from others under the same key are compared with these only if they share one of their rarest shingles, or
if the overlap can be large enough without a rare one, and if their sketches are near enough. With all shingles
in order of frequency, sets that overlap enough share one among the first of each: as many as a set can lack
in the other, and one more. A sketch has ``SKETCH``
bits, and each shingle turns one of them over. So two sketches never differ in more bits than the sets
do in shingles, and pairs beyond the distance that the overlap allows go without a look at
their texts. That matters where many texts fill in one template. Links are confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstar.llm.components import components
from fxstar.llm.frames import keyed, map_arrow, pin, sized
from fxstar.llm.text import Texts, mix, ragged, segment_ids, slices, span_hashes, window_hashes

SHINGLE = 5
CHUNKS, CHUNK = 8, 5
MAX_DISTANCE = 2 * CHUNKS - 1
#: A shingle is rare if at most so many of the sets still to be compared have it.
RARE = 32
#: Most rounds in which components are joined through one document of each key.
ROUNDS = 4
#: A round that links fewer than one in so many of the sets still apart is the last.
WORTH = 100
#: Bits of a sketch, a multiple of 64.
SKETCH = 1024

_random = np.random.default_rng(7)
_XORS = _random.integers(1, 2**63, CHUNKS * CHUNK, dtype=np.uint64)
_FACTORS = _random.integers(1, 2**63, CHUNKS * CHUNK, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, and the offsets at which each text's begin. A
    text of fewer than five words has its whole word sequence as its one shingle."""
    texts.lower().find_words()
    words, counts = texts.word_hashes(), texts.n_words
    of_word = segment_ids(counts)
    hashes = window_hashes(words, SHINGLE)
    inside = of_word[:len(hashes)] == of_word[SHINGLE - 1:] if len(hashes) else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    hashes = np.concatenate([hashes[inside], span_hashes(words, texts.word_offsets[short], texts.word_offsets[short + 1])])
    of = np.concatenate([of_word[:len(inside)][inside], short])
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    return hashes[first], np.searchsorted(of[first], np.arange(len(texts) + 1))


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The places of the signatures of all sets, none of them empty: one row per place."""
    places = np.empty((CHUNKS * CHUNK, len(starts)), np.uint64)
    for i, (xor, factor) in enumerate(zip(_XORS, _FACTORS)):
        places[i] = mix(np.minimum.reduceat((hashes ^ xor) * factor, starts)) & np.uint64(0xFFFF)
    return places


def lookup_keys(places: np.ndarray) -> np.ndarray:
    """The keys of each signature: one per chunk and place left out."""
    keys = np.empty_like(places)
    for i in range(len(places)):
        key = np.full(places.shape[1], i + 1, np.uint64)
        for j in range(i // CHUNK * CHUNK, i // CHUNK * CHUNK + CHUNK):
            if j != i:
                key = mix(key ^ (places[j] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        keys[i] = key
    return keys.T


def _describe(docs: DataFrame) -> DataFrame:
    """``set_id`` (equal for equal sets, null for empty ones), ``n_shingles`` and ``keys``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            hashes, offsets = shingle_sets(texts)
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            keys = lookup_keys(signatures(hashes, offsets[:-1][full])) if len(full) else np.zeros((0, 1), np.uint64)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(11)))])
            ids = mix(sums[offsets[1:]] - sums[offsets[:-1]] + sizes.astype(np.uint64))
            starts = np.concatenate([[0], np.cumsum(sizes > 0)]) * CHUNKS * CHUNK
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-1], pa.array(ids.view(np.int64), mask=sizes == 0), pa.array(sizes, pa.int64()),
                 ragged(keys.ravel().view(np.int64), starts, pa.int64())], ["key", "doc_id", "set_id", "n_shingles", "keys"])
    return map_arrow(docs.select("key", "doc_id", "text"), run,
                     "key long, doc_id long, set_id long, n_shingles long, keys array<long>")


def _confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) whose full sets overlap by ``percent`` or more."""
    side = lambda x: texts.select(F.col("set_id").alias(x), F.col("text").alias(f"text_{x}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts_a in slices(batches, "text_a"):
            (a, at_a), (b, at_b) = shingle_sets(texts_a), shingle_sets(Texts(rows.column(3)))
            good = []
            for i in range(rows.num_rows):
                x, y = a[at_a[i]:at_a[i + 1]], b[at_b[i]:at_b[i + 1]]
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays(rows.columns[:2], ["a", "b"]).filter(pa.array(good))

    return map_arrow(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b"), run, "a long, b long")


def _rare_shingles(texts: DataFrame, percent: int) -> DataFrame:
    """For each of these sets (``set_id``, ``root``, ``n``, ``text``) with any, ``rare``, the number of its shingles that at most
    ``RARE`` of the sets have, and ``first``, those of them that a set with enough overlap can have as the rarest in common."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in slices(batches):
            hashes, offsets = shingle_sets(part)
            yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(segment_ids(np.diff(offsets)))),
                                              pa.array(hashes.view(np.int64))], ["set_id", "shingle"])
    shingles = map_arrow(texts.select("set_id", "text"), run, "set_id long, shingle long")
    rare = shingles.join(shingles.groupBy("shingle").agg(F.count("*").alias("sets")).where(F.col("sets") <= RARE), "shingle")
    lacking = F.floor(F.col("n") * (100 - percent) / 100).cast("int")
    return (rare.groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("rarest"))
            .join(texts.select("set_id", "root", "n"), "set_id")
            .select("set_id", "root", "n", F.size("rarest").alias("rare"),
                    F.filter(F.slice("rarest", F.lit(1), lacking + 1), lambda s: s["sets"] > 1)["shingle"].alias("first")))


def _sketches(texts: DataFrame) -> DataFrame:
    """``set_id``, ``sketch``, which tells for each bit whether an odd number of shingles falls on it, and
    ``tag``, one bit of each place of the signature: few differ if the sets overlap much."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in slices(batches):
            hashes, offsets = shingle_sets(part)
            bits, words = mix(hashes + np.uint64(5)) % np.uint64(SKETCH), SKETCH // 64
            sketch = np.zeros(len(part) * words, np.uint64)
            at = segment_ids(np.diff(offsets)) * words + (bits >> np.uint64(6)).astype(np.int64)
            np.bitwise_xor.at(sketch, at, np.uint64(1) << (bits & np.uint64(63)))
            tags = np.zeros(len(part), np.uint64)
            for i, place in enumerate(signatures(hashes, offsets[:-1]) if len(part) else []):
                tags |= (place & np.uint64(1)) << np.uint64(i)
            yield pa.RecordBatch.from_arrays([rows.column(0), ragged(sketch.view(np.int64), np.arange(len(part) + 1) * words, pa.int64()),
                                              pa.array(tags.view(np.int64))], ["set_id", "sketch", "tag"])
    return map_arrow(texts.select("set_id", "text"), run, "set_id long, sketch array<long>, tag long")


def _distance() -> Column:
    """In how many bits the sketches of sets a and b differ."""
    return sum(F.bit_count(F.get("a.sketch", F.lit(i)).bitwiseXOR(F.get("b.sketch", F.lit(i)))) for i in range(SKETCH // 64))


def _near(percent: int) -> Column:
    """Whether the sketches of sets a and b are as near as sets with that overlap must be."""
    return (100 + percent) * _distance() <= (100 - percent) * (F.col("a.n") + F.col("b.n"))


def _apart(keys: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows of ``keys`` under whose key more than one component meets, with the ``root`` of each set's."""
    placed = (keys.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("root", F.coalesce("root", "set_id")))
    split = placed.groupBy("lookup").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return placed.join(split.select("lookup"), "lookup")


def _bridges(apart: DataFrame, sketches: DataFrame, percent: int, number: int) -> DataFrame:
    """For every two components that meet in a set and the one that its key names in this round,
    the pair (a, b) with the nearest tags, if their sketches are near enough."""
    named = apart.groupBy("lookup").agg(F.min_by(F.struct("set_id", "root", "tag"), F.xxhash64("set_id", "lookup", F.lit(number))).alias("named"))
    distance = F.bit_count(F.col("tag").bitwiseXOR(F.col("named.tag")))
    met = (apart.join(named, "lookup").where("root != named.root")
           .groupBy(F.least("root", "named.root"), F.greatest("root", "named.root"))
           .agg(F.min(F.struct(distance.alias("distance"), F.col("set_id").alias("a"), F.col("named.set_id").alias("b"))).alias("pair")))
    return (met.join(sketches.alias("a"), F.col("a.set_id") == F.col("pair.a")).join(sketches.alias("b"), F.col("b.set_id") == F.col("pair.b"))
            .where(_near(percent)).select("pair.a", "pair.b"))


def _room(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (size_a + size_b - shared)


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles``,
    ``component_id``, ``kept``, ``key``, a hash of id and text, and ``keeper``, the key of
    the one document that stands for the component also where ids repeat or are null.

    Documents are linked if their sets overlap by ``percent`` or more of their union, and
    share a component if links lead from one to the other; its id is its smallest
    ``doc_id``, which is the one kept. Texts without words, null ones included, are
    linked with nothing. A row with a null id is kept only where its component has no id.
    """
    docs = keyed(docs)
    described = pin(_describe(docs))
    sets = (described.where("set_id is not null").groupBy("set_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"),
                 F.first("n_shingles").alias("n"), F.first("keys").alias("keys")))
    keys = pin(sets.select("set_id", "n", F.col("first").alias("place"), F.explode("keys").alias("lookup"))
               .groupBy("lookup").agg(F.min(F.struct("place", "set_id")).alias("leader"), F.count("*").alias("rows")).where("rows > 1")
               .join(sets.select("set_id", "n", F.col("first.key").alias("key"), F.explode("keys").alias("lookup")), "lookup")
               .select("lookup", "set_id", "n", "key", F.col("leader.set_id").alias("leader")))

    found = keys.groupBy("set_id").agg(F.min("key").alias("key"))
    texts = pin(docs.join(found, "key").select("set_id", "text").dropDuplicates(["set_id"]))
    stars = (keys.where("set_id != leader").groupBy("set_id", "leader").agg(F.count("*").alias("common"))
             .groupBy("set_id").agg(F.max_by("leader", F.struct("common", "leader")).alias("leader")))
    links = pin(_confirm(stars.select(F.col("set_id").alias("a"), F.col("leader").alias("b")), texts, percent))

    roots = components(links)
    apart = pin(_apart(keys.select("lookup", "set_id", "n"), roots))
    sizes = apart.groupBy("set_id").agg(F.first("n").alias("n"))
    sketches = pin(_sketches(texts.join(sizes, "set_id")).join(sizes, "set_id"))
    n_apart = sketches.count()
    few = lambda df: sized(df, n_apart * CHUNKS * CHUNK)
    apart = few(apart.join(sketches.select("set_id", "tag"), "set_id"))
    for number in range(ROUNDS):
        bridges = pin(_confirm(few(_bridges(apart, sketches, percent, number)), texts, percent))
        links, linked = roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(bridges), bridges.count()
        if WORTH * linked < n_apart:
            break
        roots = components(links)
        apart = pin(few(_apart(apart.drop("root"), roots)))
    members = apart.groupBy("set_id").agg(F.first("root").alias("root"), F.first("n").alias("n"))
    sketches = sketches.select("set_id", "sketch")
    rare = pin(_rare_shingles(texts.join(members, "set_id"), percent))
    shared = F.col("n") - F.coalesce("rare", F.lit(0))
    common = few(apart.join(rare.select("set_id", "rare"), "set_id", "left")
                 .select("lookup", "set_id", "root", "n", shared.alias("shared")).join(sketches, "set_id"))
    rare = few(rare.select("set_id", "root", "n", F.explode("first").alias("shingle")).join(sketches, "set_id"))
    different = (F.col("a.root") != F.col("b.root")) & (F.col("a.set_id") < F.col("b.set_id"))
    pair = [F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")]
    rest = (common.alias("a").join(common.alias("b"), (F.col("a.lookup") == F.col("b.lookup")) & different
                                   & _room(F.least("a.shared", "b.shared"), F.col("a.n"), F.col("b.n"), percent) & _near(percent)).select(*pair)
            .unionByName(rare.alias("a").join(rare.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & different
                                              & _room(F.least("a.n", "b.n"), F.col("a.n"), F.col("b.n"), percent) & _near(percent)).select(*pair)).distinct())
    more = pin(_confirm(few(rest), texts, percent))
    if linked or not more.isEmpty():
        roots = components(links.unionByName(more))

    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    classes = (described.where("set_id is not null").groupBy("set_id").agg(F.min(place).alias("least"))
               .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id")))
    least = classes.groupBy("root").agg(F.min("least").alias("first"))
    ids = classes.join(least, "root").select("set_id", F.col("first.doc_id").alias("component_id"), F.col("first.key").alias("keeper"))
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (described.join(ids, "set_id", "left").select("doc_id", "n_shingles", component.alias("component_id"), "key",
                                                        F.coalesce("keeper", "key").alias("keeper"))
            .withColumn("kept", F.col("component_id").isNull() | F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
            .select("doc_id", "n_shingles", "component_id", "kept", "key", "keeper"))

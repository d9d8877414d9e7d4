"""Toxicity as an ordered severity, by cumulative-link regression on words.

One weight per word feature is shared by all thresholds between grades: the chance that a
text's grade exceeds k is ``sigmoid(score - threshold[k])``. The expected severity is the
sum of these chances. An L1 penalty leaves few words with a weight, so long clean texts
don't add up to a high score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstar.llm.frames import map_arrow
from fxstar.llm.text import Texts, segment_ids, slices, span_hashes

#: Most labelled documents that a model is fitted to. They are chosen by a hash of their id.
MAX_LABELLED = 8_000
FEATURE_BITS = 20
STEM_BYTES = (4, 5, 6, 7)
#: Hits of marked words from which a toxic text has the second and the third grade.
GRADE_HITS = (3, 8)

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:128] = [ord(chr(c).lower()) if chr(c).isalnum() else 0x20 for c in range(128)]


def word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, feature and number of hits of every feature, in order of text. Features are words
    and the beginnings of longer words, as in many languages one stem has many endings."""
    texts.data = _PLAIN[texts.data]
    texts.find_words()
    of, codes = segment_ids(texts.n_words).astype(np.uint64) << np.uint64(FEATURE_BITS), texts.codes()
    found = [of | (span_hashes(codes, texts.starts, texts.ends) >> np.uint64(64 - FEATURE_BITS))]
    for size in STEM_BYTES:
        long = texts.ends - texts.starts > size
        starts = texts.starts[long]
        found.append(of[long] | (span_hashes(codes, starts, starts + size) >> np.uint64(64 - FEATURE_BITS)))
    pairs, hits = np.unique(np.concatenate(found), return_counts=True)
    return (pairs >> np.uint64(FEATURE_BITS)).astype(np.int64), (pairs & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64), hits


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """For each text, the chance that its grade exceeds 0, 1 and so on."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def fit(of: np.ndarray, feature: np.ndarray, hits: np.ndarray, grades: np.ndarray,
        penalty: float = 0.03, rounds: int = 150, least_texts: int = 5) -> SeverityModel:
    """Fit by proximal gradient steps with a step size per weight. The penalty falls with the
    root of the number of texts, as do chance differences between words. Without any texts, the
    model finds nothing toxic."""
    if not len(grades):
        return SeverityModel(np.zeros(1 << FEATURE_BITS), np.full(1, np.inf))
    common = np.bincount(feature, minlength=1 << FEATURE_BITS)[feature] >= least_texts
    of, value = of[common], np.log1p(hits[common])
    used, feature = np.unique(feature[common], return_inverse=True)
    n, top = len(grades), max(1, int(grades.max(initial=0)))
    penalty /= max(1, n) ** 0.5
    above = grades[:, None] > np.arange(top)[None, :]
    rate = (above.sum(0) + 0.5) / (n + 1)
    thresholds, weights = np.log((1 - rate) / rate), np.zeros(len(used))
    seen, seen_t = np.full(len(weights), 1e-8), np.full(top, 1e-8)
    for _ in range(rounds):
        chance = _sigmoid(np.bincount(of, weights[feature] * value, n)[:, None] - thresholds[None, :])
        edge = np.hstack([np.ones((n, 1)), chance, np.zeros((n, 1))])
        rows = np.arange(n)
        own = np.maximum(edge[rows, grades] - edge[rows, grades + 1], 1e-9)
        slope = edge * (1 - edge)
        # Derivative of -log(own) by the score, and by the thresholds on either side.
        by_score = -(slope[rows, grades] - slope[rows, grades + 1]) / own / n
        by_threshold = np.zeros(top)
        for k in range(top):
            by_threshold[k] = ((slope[:, k + 1] / own)[grades == k + 1].sum() - (slope[:, k + 1] / own)[grades == k].sum()) / n
        gradient = np.bincount(feature, by_score[of] * value, len(weights))
        seen, seen_t = seen + gradient ** 2, seen_t + by_threshold ** 2
        step = 0.5 / np.sqrt(seen)
        moved = weights - step * gradient
        weights = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        thresholds = np.maximum.accumulate(thresholds - 0.5 / np.sqrt(seen_t) * by_threshold)
    spread = np.zeros(1 << FEATURE_BITS)
    spread[used] = weights
    return SeverityModel(spread, thresholds)


def grade(of: np.ndarray, feature: np.ndarray, hits: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Severity grades 0 to 3 from labels that only tell toxic texts from others: a toxic
    text's grade rises with its hits of words that are rare in other texts."""
    inside = np.bincount(feature, toxic[of], 1 << FEATURE_BITS)
    outside = np.bincount(feature, 1 - toxic[of], 1 << FEATURE_BITS)
    marked = (inside >= 5) & (inside / max(1, toxic.sum()) > 20 * (outside + 1) / max(1, (1 - toxic).sum()))
    found = np.bincount(of, hits * marked[feature], len(toxic))
    return np.where(toxic > 0, 1 + sum((found >= x).astype(int) for x in GRADE_HITS), 0)


def train(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit to the texts of at most ``MAX_LABELLED`` documents in ``labels`` (``doc_id``, ``toxic``)."""
    chosen = (labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").alias("_id"), F.col("toxic").cast("double").alias("toxic"))
              .orderBy(F.xxhash64("_id"), "_id", "toxic").limit(MAX_LABELLED))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            of, feature, hits = word_features(texts)
            bounds = pa.array(np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*rows.columns[:2], *(pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (feature, hits))],
                                             ["doc_id", "toxic", "features", "hits"])

    labelled = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", "toxic", "text"))
    rows = map_arrow(labelled, run, "doc_id long, toxic double, features array<int>, hits array<int>").toArrow().sort_by("doc_id")
    features, hits = rows["features"].combine_chunks(), rows["hits"].combine_chunks()
    of = segment_ids(np.diff(features.offsets.to_numpy())) if len(rows) else np.zeros(0, np.int64)
    feature, hits, toxic = features.flatten().to_numpy(), hits.flatten().to_numpy(), rows["toxic"].to_numpy()
    return fit(of, feature, hits, grade(of, feature, hits, toxic))


def score(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, expected ``severity``, and ``toxic``: whether a grade above 0 is more likely
    than not. Texts without words, null ones included, are scored on the thresholds alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            of, feature, hits = word_features(texts)
            chances = shared.value.chances(np.bincount(of, shared.value.weights[feature] * np.log1p(hits), len(texts)))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(chances.sum(1)), pa.array(chances[:, 0] > 0.5)],
                                             ["doc_id", "severity", "toxic"])
    return map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, "doc_id long, severity double, toxic boolean")

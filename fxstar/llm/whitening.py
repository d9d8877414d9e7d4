"""Whitening of embeddings: each vector's place along the leading components of all vectors, scaled
so that these places are uncorrelated and vary by 1.

Entries are first rounded down to steps of 1/256, so that counts, sums and deviations are exact.
The components are those of the distinct vectors, so copies don't weigh more than one. Their
covariance is summed up in parallel from centred vectors; only a matrix of the size of one
vector's entries squared reaches the driver, whatever the number of vectors.

Vectors that are null or hold null, NaN or infinite entries are left out. A vector shorter than
the longest counts as if it ended in zeros. Components along which the vectors don't vary are left
out too, so a single distinct vector, or none, gives no rows.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstar.llm.eigen import leading_components
from fxstar.llm.frames import map_arrow, pin

STEPS = 256


def whole_steps(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """The usable rows, with ``x``: their entries in steps of 1/256, all of one length."""
    entries = F.transform(F.col(f"`{vector}`"), lambda c: c.cast("double"))
    finite = F.forall("_c", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    usable = rows.withColumn("_c", entries).where(F.coalesce(finite, F.lit(False)))
    longest = usable.agg(F.max(F.size("_c"))).first()[0] or 0
    padded = F.concat(F.transform("_c", lambda c: F.floor(c * STEPS)), F.array_repeat(F.lit(0).cast("long"), longest - F.size("_c")))
    return usable.withColumn("x", padded).drop("_c")


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(batches, mean, directions):
    """The sum of products of centred vectors, seen along ``directions``; one row per matrix row."""
    total = 0.0
    for batch in batches:
        if batch.num_rows:
            centred = (_matrix(batch.column(0)) - mean) @ directions.T if directions is not None else _matrix(batch.column(0)) - mean
            total = total + centred.T @ centred
    if isinstance(total, np.ndarray):
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
                                         ["line", "sums"])


def _add_up(batches):
    """Add the arrays of each line, holding one array per line at a time."""
    totals = {}
    for batch in batches:
        for line, sums in zip(batch.column(0).to_pylist(), _matrix(batch.column(1)) if batch.num_rows else []):
            totals[line] = totals.get(line, 0.0) + sums
    if totals:
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array(list(totals.values()), pa.list_(pa.float64()))],
                                         ["line", "sums"])


def covariance(fit: DataFrame, mean: np.ndarray, n: int, directions: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the vectors ``x``, or of their places along ``directions``."""
    schema = "line int, sums array<double>"
    parts = map_arrow(fit.select("x"), partial(_products, mean=mean, directions=directions), schema)
    lines = map_arrow(parts.repartition("line"), _add_up, schema).orderBy("line").collect()
    return np.array([r.sums for r in lines]) / n


def _project(batches, n, sums, shared):
    """Each row once per component, with its deviation and its whitened place."""
    directions, = shared.value
    mean, spread = np.array([s / n for s in sums]), sum(s * s for s in sums)
    widest = max(map(abs, sums))
    for batch in batches:
        if not batch.num_rows:
            continue
        x = _matrix(batch.column(batch.schema.get_field_index("x")))
        largest = max(int(x.max(initial=0)), -int(x.min(initial=0)))
        exact = np.int64 if largest * max(widest, largest) * len(sums) < 1 << 62 else object
        x, s = x.astype(exact), np.array(sums, exact)
        squares, crossed = (x * x).sum(axis=1).tolist(), (x * s).sum(axis=1).tolist()
        deviation = [n * n * a - 2 * n * b + spread for a, b in zip(squares, crossed)]
        places = (x.astype(float) - mean) @ directions.T
        rows = np.repeat(np.arange(len(x)), len(directions))
        out = batch.take(pa.array(rows)).drop_columns(["x"])
        yield pa.RecordBatch.from_arrays(
            [*out.columns, pa.array(np.tile(np.arange(1, len(directions) + 1), len(x)), pa.int32()),
             pa.array([str(d) for d in deviation], pa.string()).take(pa.array(rows)), pa.array(places.ravel())],
            [*out.schema.names, "component", "deviation", "whitened"])


def whiten(rows: DataFrame, keys: list[str], vector: str = "embedding", components: int = 4) -> DataFrame:
    """For each usable row and component: ``keys``, component (1 has the largest variance), n
    (distinct vectors), deviation (squared distance from their sum, in n-ths of a step: a whole
    number), whitened, explained (the component's share of all variance) and identity_error (how
    far the covariance of the whitened vectors is from the identity matrix, the same in each row)."""
    spark = rows.sparkSession
    steps = whole_steps(rows, vector)
    fit = pin(steps.select("x").distinct())
    n = fit.count()
    sums = [int(r[1]) for r in fit.select(F.posexplode("x").alias("at", "step")).groupBy("at")
            .agg(F.sum(F.col("step").cast("decimal(19,0)"))).orderBy("at").collect()]
    values, directions, total = np.zeros(0), np.zeros((0, 0)), 1.0
    if sums:
        mean = np.array([s / n for s in sums])
        matrix = covariance(fit, mean, n)
        total = float(np.trace(matrix))
        values, directions = leading_components(matrix, components)
        varied = values > len(sums) * np.finfo(float).eps * max(total, 1e-300)
        values, directions = values[varied], directions[varied] / np.sqrt(values[varied])[:, None]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys).schema)
    schema = f"{fields}, component int, deviation string, whitened double"
    if not len(values):
        error, placed = 0.0, spark.createDataFrame([], schema)
    else:
        error = float(np.abs(covariance(fit, mean, n, directions) - np.eye(len(values))).max())
        shared = spark.sparkContext.broadcast((directions,))
        placed = map_arrow(steps.select(*keys, "x"), partial(_project, n=n, sums=sums, shared=shared), schema)
    share = F.get(F.lit([float(v) / total for v in values]).cast("array<double>"), F.col("component") - 1)
    return placed.select(*keys, "component", F.lit(n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
                         "whitened", share.alias("explained"), F.lit(error).alias("identity_error"))

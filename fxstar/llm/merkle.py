"""A Merkle manifest of a dataset: one digest per document, one tree per language, and a tree over
the languages' roots. A document and its proof are enough to tell whether it is still the one that
the root was computed from.

Leaves are ranked within their tree, and every node carries the interval of leaf ranks that it
covers. The nodes whose interval contains a leaf are its ancestors, and the part of a parent's
interval that its child on the way to the leaf does not cover is that child's sibling. Trees are
handled in bands of a few levels: each join looks for ancestors among the nodes of one band above
the same stretch of leaves, so it compares a leaf with at most 63 nodes, however large the tree.

Empty texts have digests like any others. Null values count as ``-``. Rows that are equal are
leaves of their own, next to each other. Without documents there are no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstar.llm.frames import pin
from fxstar.operators.keys import dense_positions

#: Levels of a tree that one join covers.
BAND = 6
#: Runs of 2**RUN rows meet their tree's totals together.
RUN = 12
_NO_STEPS = "array<struct<level:int,before:string,after:string>>"


def record_digest(*columns: Column) -> Column:
    """SHA-256 of the values: each as its UTF-8 length, a colon and the value, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each tree from 0 (``lo``), and add the tree's number of ``leaves``. Rows meet
    their tree's totals by tree and run of places, so a tree of any size is spread over many tasks."""
    rows = rows.withColumn("_copy", F.monotonically_increasing_id())
    placed = dense_positions(rows, ["tree", *order, "_copy"], rank_col="_place").drop("_copy")
    trees = placed.groupBy("tree").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("leaves"))
    runs = F.sequence(F.shiftright("_first", RUN), F.shiftright(F.col("_first") + F.col("leaves") - 1, RUN))
    placed = placed.withColumn("_run", F.shiftright("_place", RUN)).join(trees.withColumn("_run", F.explode(runs)), ["tree", "_run"])
    return placed.withColumn("lo", F.col("_place") - F.col("_first")).drop("_place", "_first", "_run")


def _subtrees(nodes: DataFrame, low: int) -> DataFrame:
    """The next levels above ``nodes`` of level ``low``: a row per stretch of 64 nodes, with the
    ``parents`` above them (their intervals and their children's digests) and the ``top`` digest."""
    stretches = nodes.groupBy("tree", "leaves", F.shiftright("lo", low + BAND).alias("stretch")).agg(
        F.array_sort(F.collect_list(F.struct("lo", "digest"))).alias("nodes"))
    rows = stretches.withColumn("_0", F.col("nodes.digest")).drop("nodes")
    for k in range(BAND):
        below, level = F.col(f"_{k}"), low + k + 1
        start = lambda j: F.shiftleft("stretch", low + BAND) + F.shiftleft(j.cast("long"), level)
        pairs = F.transform(F.sequence(F.lit(0), F.floor((F.size(below) - 1) / 2).cast("int")), lambda j: F.struct(
            F.lit(level).alias("level"), start(j).alias("lo"), (F.least(start(j) + (1 << level), F.col("leaves")) - 1).alias("hi"),
            (start(j) + (1 << (level - 1))).alias("middle"), F.get(below, 2 * j).alias("left"),
            F.coalesce(F.get(below, 2 * j + 1), F.lit("")).alias("right")))
        rows = rows.withColumn(f"_p{k}", F.when(F.col("leaves") > 1 << (level - 1), pairs)).withColumn(
            f"_{k + 1}", F.coalesce(F.transform(f"_p{k}", lambda p: F.sha2(F.concat(p["left"], p["right"]), 256)), below))
    parents = F.flatten(F.array_compact(F.array(*(f"_p{k}" for k in range(BAND)))))
    return rows.select("tree", "leaves", "stretch", parents.alias("parents"), F.get(F.col(f"_{BAND}"), F.lit(0)).alias("top"))


def _grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The bands of all trees from the leaves up, and the root of each tree."""
    largest = leaves.agg(F.max("leaves")).first()[0] or 0
    bands, roots, nodes = [], None, leaves
    while True:
        low = BAND * len(bands)
        bands.append(pin(_subtrees(nodes, low)))
        tops = bands[-1].select("tree", "leaves", F.shiftleft("stretch", low + BAND).alias("lo"), F.col("top").alias("digest"))
        ended = tops.where(F.col("leaves") <= 1 << (low + BAND))
        roots = ended if roots is None else roots.unionByName(ended)
        nodes = tops.where(F.col("leaves") > 1 << (low + BAND))
        if largest <= 1 << (low + BAND):
            return bands, roots.select("tree", "digest")


def _with_steps(leaves: DataFrame, bands: list[DataFrame], above: DataFrame) -> DataFrame:
    """Add ``steps``, the siblings from each leaf to the root of all, level by level, and the other
    columns of ``above``, which holds the steps above the root of each ``tree``."""
    carried = [c for c in above.columns if c not in ("tree", "steps")]
    over = None
    for number in reversed(range(len(bands))):
        low, band = BAND * number, bands[number]
        ends = band.where(F.col("leaves") <= 1 << (low + BAND)).select("tree", "stretch").join(above, "tree")
        over = ends if over is None else ends.unionByName(over)
        nodes = leaves if not number else bands[number - 1].where(F.col("leaves") > 1 << low).select(
            "tree", F.shiftleft("stretch", low).alias("lo"))
        nodes = nodes.withColumn("stretch", F.shiftright("lo", low + BAND))
        parents = band.select(F.col("tree").alias("_tree"), F.col("stretch").alias("_stretch"), F.inline("parents").alias(
            "_level", "_lo", "_hi", "_middle", "_left", "_right"))
        inside = F.col("lo").between(F.col("_lo"), F.col("_hi"))
        on_right = F.col("lo") >= F.col("_middle")
        step = F.struct(F.col("_level").alias("level"), F.when(on_right, F.col("_left")).otherwise("").alias("before"),
                        F.when(on_right, "").otherwise(F.col("_right")).alias("after"))
        found = nodes.join(parents, (F.col("tree") == F.col("_tree")) & (F.col("stretch") == F.col("_stretch")) & inside, "left")
        found = found.groupBy(*nodes.columns).agg(F.array_sort(F.collect_list(F.when(F.col("_level").isNotNull(), step))).alias("_own"))
        found = found.join(over, ["tree", "stretch"]).withColumn("steps", F.concat("_own", "steps")).drop("_own", "stretch")
        if number:
            over = found.select("tree", F.shiftright("lo", low).alias("stretch"), "steps", *carried)
    return found


def manifest(docs: DataFrame, digest: str = "leaf", group: str = "lang", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` with ``subroot`` (the root of the row's ``group``), ``root`` (that of the
    dataset) and ``steps`` (the row's siblings on the way up).

    Leaves are the digests in column ``digest``, in order of ``key`` within a group; groups come in
    order of their names' bytes, null first. Carry small columns only: all are sorted.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    rows = pin(docs.select(name.alias("tree"), F.col(f"`{key}`").alias("_key"), F.col(f"`{digest}`").alias("digest"),
                           F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")))
    leaves = _ranked(rows, ["_key", "digest"])
    bands, subroots = _grow(leaves)
    groups = _ranked(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("_name"), "digest"), ["_name"])
    top_bands, root = _grow(groups)
    over = _with_steps(groups, top_bands, root.select("tree", F.col("digest").alias("root"), F.array().cast(_NO_STEPS).alias("steps")))
    over = over.select(F.col("_name").alias("tree"), F.col("digest").alias("subroot"), "root", "steps")
    return _with_steps(leaves, bands, pin(over)).select("_row.*", "subroot", "root", "steps")


def proof_digest(steps: Column | str) -> Column:
    """SHA-256 of the siblings' digests, from the leaf's to the one below the root."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(leaf: Column | str, steps: Column | str) -> Column:
    """The root that ``leaf`` leads to; it equals the manifest's if the document is unchanged."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, start, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))

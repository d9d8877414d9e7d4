"""Fact loading and fact-table reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxstar.functions.dates import date_from_key, date_key, ts_ntz
from fxstar.operators.keys import assign_keys
from fxstar.operators.scd2 import is_current
from fxstar.schemas import FACT_COLUMNS

MEASURES = ["price_usd", "fx_rate", "price_local", "volume", "local_currency", "rating",
            "pipeline_version"]
#: Order in which new sale ids are handed out; date first keeps a load's ids
#: grouped by the partition they are written to.
SALE_ORDER = ["date_key", "product_key", *MEASURES]


def _fact_columns(joined: DataFrame, run_ts) -> DataFrame:
    return joined.select("product_id",
        "product_key", date_key("date").alias("date_key"),
        F.col("price_usd").cast("decimal(18,4)").alias("price_usd"),
        F.col("fx_rate").cast("decimal(18,6)").alias("fx_rate"),
        F.col("price_local").cast("decimal(18,2)").alias("price_local"),
        F.col("volume").cast("decimal(18,2)").alias("volume"),
        "local_currency", "rating", ts_ntz(run_ts).alias("loaded_at"), "pipeline_version")


def fact_load(staged: DataFrame, merged_dim: DataFrame, run_ts, start_after: int) -> DataFrame:
    """One fact per staged row for each current version of its product after the
    merge (normally one); rows whose product has none are dropped. Measures come
    from the staged row; sale ids follow ``start_after``."""
    current = merged_dim.filter(is_current()).select("product_id", "product_key")
    joined = staged.join(current, "product_id", "inner")
    facts = _fact_columns(joined, run_ts).drop("product_id")
    return assign_keys(facts, "sale_id", SALE_ORDER, start_after).select(*FACT_COLUMNS)


def version_lookup(staged: DataFrame, versions: DataFrame) -> DataFrame:
    """(product_id, date, product_key) for each day on which a version is valid, from valid_from
    (NULL: always) to valid_to (NULL: no end), within the product's staged dates.

    Versions are laid out day by day, so staged rows meet theirs by an equi-join on
    product_id and date, and no date is ever compared with other versions of its product. That
    also spreads a heavily quoted product over its dates. Adaptive execution broadcasts
    the lookup if it turns out small, and splits any hot product and date.
    """
    span = staged.groupBy("product_id").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    low, high = F.greatest("valid_from", "_first"), F.least("valid_to", "_last")
    return versions.join(span, "product_id").select(
        "product_id", F.explode(F.when(low <= high, F.sequence(low, high))).alias("date"), "product_key")


def priced_days(days: DataFrame, versions: DataFrame) -> DataFrame:
    """(product_id, date, price_usd, fact_category) for the ``days`` of a product on which a version is
    valid: the category is that of the version, of several the one that opened last.

    ``days`` has one row per product and date. Versions travel to their product's days as one row each
    and are laid out day by day there, so that one shuffle by product serves all steps, and those
    that go on by product."""
    first, last = (f(F.when(F.col("_price").isNotNull(), F.col("date"))).over(Window.partitionBy("product_id")) for f in (F.min, F.max))
    rows = days.select("product_id", "date", F.struct("price_usd").alias("_price")).unionByName(
        versions.select("product_id", F.struct("valid_from", "product_key", "category", "valid_to").alias("_version")),
        allowMissingColumns=True).repartition("product_id").withColumns({"_first": first, "_last": last})
    low, high = F.greatest("_version.valid_from", "_first"), F.least("_version.valid_to", "_last")
    valid = F.when(F.col("_first").isNotNull() & (low <= high), F.sequence(low, high))
    return (rows.withColumn("date", F.explode(F.when(F.col("_version").isNull(), F.array("date")).otherwise(valid)))
                .groupBy("product_id", "date").agg(F.max("_price").alias("_price"), F.max("_version").alias("_version"))
                .filter(F.col("_price").isNotNull() & F.col("_version").isNotNull())
                .select("product_id", "date", "_price.price_usd", F.col("_version.category").alias("fact_category")))


def fact_backfill(staged_all: DataFrame, dim: DataFrame, run_ts, start_after: int,
                  keep_product_id: bool = False, days: DataFrame | None = None) -> DataFrame:
    """Facts for every staged row, each tied to the version valid on the row's own
    date: valid_from <= date <= valid_to, an open valid_to meaning no end.

    ``days`` may name a smaller table with the same products and dates as ``staged_all``, to
    look versions up for."""
    versions = dim.select("product_id", "product_key", "valid_from", "valid_to")
    lookup = version_lookup(staged_all if days is None else days, versions)
    joined = staged_all.join(lookup, ["product_id", "date"], "inner")
    facts = _fact_columns(joined, run_ts)
    if not keep_product_id:
        facts = facts.drop("product_id")
    keyed = assign_keys(facts, "sale_id", SALE_ORDER, start_after)
    return keyed.select(*FACT_COLUMNS, *(["product_id"] if keep_product_id else []))


def orphan_facts(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts whose product key matches no dimension row, current or not."""
    return facts.join(dim.select("product_key"), "product_key", "left_anti").select(*facts.columns)


def fact_detail(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Each fact with the attributes of the dimension version it points to."""
    versions = dim.select("product_key", "product_id", "name", "category", "is_current")
    joined = facts.join(versions, "product_key", "inner")
    return joined.select("sale_id", date_from_key("date_key").alias("date"), "product_id", "name",
                         "category", "is_current", "price_usd", "fx_rate", "price_local",
                         "local_currency", "loaded_at")


def with_first_load(facts: DataFrame) -> DataFrame:
    """Add ``_first``: when a fact of the same content (all but its id and load time, NULLs equal)
    was first loaded."""
    content = [c for c in facts.columns if c not in ("sale_id", "loaded_at", "_n")]
    firsts = (facts.groupBy(*content).agg(F.min("loaded_at").alias("_first"))
                   .select(*[F.col(c).alias(f"_f_{c}") for c in content], "_first"))
    joined = facts.alias("b").join(firsts, [F.col(f"b.{c}").eqNullSafe(F.col(f"_f_{c}")) for c in content])
    return joined.select("b.*", "_first")


def rerun_duplicates(facts: DataFrame) -> DataFrame:
    """Per load batch (date_key, loaded_at): its facts, and how many repeat a fact
    that an earlier batch of the same date already loaded (NULLs equal).

    Identical facts collapse in a partial aggregate first, so a heavily
    repeated fact costs one row per partition, not one per copy.
    """
    counted = facts.groupBy(*[c for c in facts.columns if c != "sale_id"]).agg(F.count(F.lit(1)).alias("_n"))
    return with_first_load(counted).groupBy("date_key", "loaded_at").agg(
        F.sum("_n").cast("bigint").alias("facts"),
        F.coalesce(F.sum(F.when(F.col("loaded_at") > F.col("_first"), F.col("_n"))),
                   F.lit(0)).cast("bigint").alias("repeated"))

"""Type 2 slowly changing dimension maintenance.

A current version *differs* from a staged product when its name or category
is unequal or its base price moved by more than the tolerance (0.01, strict,
compared as decimals against the stored version). A comparison with NULL
shows no difference. Differing versions close the day before the run date;
every staged product left without a current version gets a new one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstar.functions.dates import date_lit, ts_ntz
from fxstar.operators.keys import assign_keys, max_key
from fxstar.schemas import DIM_COLUMNS

#: Largest price move, in USD, that is not a change.
PRICE_TOLERANCE = Decimal("0.01")
_LONG_MAX = 9223372036854775807


def is_current(col: str = "is_current") -> Column:
    """True for current rows; a NULL flag is neither current nor historical."""
    return F.coalesce(F.col(col) == 1, F.lit(False))


def differs(old_name: Column, old_category: Column, old_price: Column,
            new_name: Column, new_category: Column, new_price: Column,
            tolerance: Decimal = PRICE_TOLERANCE) -> Column:
    """Tracked attributes changed; NULL comparisons count as no change."""
    return F.coalesce((old_name != new_name) | (old_category != new_category)
                      | (F.abs(old_price - new_price) > F.lit(tolerance)), F.lit(False))


def same_version(old_name: Column, old_category: Column, old_price: Column,
                 new_name: Column, new_category: Column, new_price: Column,
                 tolerance: Decimal = PRICE_TOLERANCE) -> Column:
    """Equal name and category and a price within tolerance; NULL counts as unequal."""
    return F.coalesce((old_name == new_name) & (old_category == new_category)
                      & (F.abs(old_price - new_price) <= F.lit(tolerance)), F.lit(False))


def _epoch_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, time-zone free."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def representatives(staged: DataFrame, keys: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """One staged row per key: the latest ``landed_at``, then the larger price,
    then the smaller name, then the smaller category.

    Expressed as a ``min`` over an ordering struct, so map-side partial
    aggregation reduces a heavily re-quoted product to one row per partition
    before the shuffle -- no task ever sees all of a hot key's rows.
    """
    landed = F.col("landed_at")
    pick = F.struct(
        landed.isNull().alias("o1"), (-_epoch_micros(landed)).alias("o2"),
        F.col("price_usd").isNull().alias("o3"), (-F.col("price_usd")).alias("o4"),
        F.col("name").isNull().alias("o5"), F.col("name").alias("name"),
        F.col("category").isNull().alias("o7"), F.col("category").alias("category"),
        F.col("price_usd").alias("price_usd"), landed.alias("landed_at"))
    return (staged.groupBy(*keys).agg(F.min(pick).alias("_r"))
                  .select(*keys, "_r.name", "_r.category", "_r.price_usd", "_r.landed_at"))


def _staged_reps(staged: DataFrame) -> DataFrame:
    return representatives(staged).select(
        "product_id", F.col("name").alias("r_name"), F.col("category").alias("r_category"),
        F.col("price_usd").alias("r_price"), F.lit(True).alias("r_staged"))


def _compare_current(dim: DataFrame, reps: DataFrame) -> DataFrame:
    cur = dim.filter(is_current())
    joined = cur.join(reps, "product_id", "left")
    return joined.withColumn("_chg", F.coalesce(F.col("r_staged"), F.lit(False)) & differs(
        F.col("name"), F.col("category"), F.col("base_price"),
        F.col("r_name"), F.col("r_category"), F.col("r_price")))


def _close(df: DataFrame, flag: str, run_date, run_ts) -> DataFrame:
    closing = F.col(flag)
    return df.withColumns({
        "valid_to": F.when(closing, F.date_sub(date_lit(run_date), 1)).otherwise(F.col("valid_to")),
        "is_current": F.when(closing, F.lit(0).cast("smallint")).otherwise(F.col("is_current")),
        "updated_at": F.when(closing, ts_ntz(run_ts)).otherwise(F.col("updated_at")),
    })


def new_versions(opening: DataFrame, run_date, run_ts, start_after: int,
                 name: str = "name", category: str = "category", price: str = "price_usd") -> DataFrame:
    """Version rows for ``opening`` (product_id plus attributes), keyed after ``start_after``
    in (valid_from, product_id) order."""
    rows = opening.select(
        "product_id", F.col(name).alias("name"), F.col(category).alias("category"),
        F.col(price).cast("decimal(18,4)").alias("base_price"),
        date_lit(run_date).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.lit(1).cast("smallint").alias("is_current"),
        ts_ntz(run_ts).alias("created_at"), ts_ntz(run_ts).alias("updated_at"))
    order = ["valid_from", "product_id", "name", "category", "base_price"]
    return assign_keys(rows, "product_key", order, start_after).select(*DIM_COLUMNS)


def scd2_merge(dim: DataFrame, staged: DataFrame, run_date, run_ts,
               start_after: int | None = None) -> DataFrame:
    """The whole dimension after merging one day's staged rows.

    New product keys are unique and above every existing key (or above
    ``start_after`` when given).
    """
    reps = _staged_reps(staged)
    compared = _compare_current(dim, reps)
    kept_current = compared.filter(~F.col("_chg")).select("product_id")
    updated = _close(compared, "_chg", run_date, run_ts).select(*DIM_COLUMNS)
    untouched = dim.filter(~is_current()).select(*DIM_COLUMNS)
    opening = reps.join(kept_current, "product_id", "left_anti")
    start = max_key(dim, "product_key") if start_after is None else start_after
    opened = new_versions(opening, run_date, run_ts, start, "r_name", "r_category", "r_price")
    return untouched.unionByName(updated).unionByName(opened)


def changed_versions(dim: DataFrame, staged: DataFrame) -> DataFrame:
    """Current versions the day's representatives differ from, and which attributes differ."""
    reps = _staged_reps(staged)
    compared = _compare_current(dim, reps).filter(F.col("_chg"))
    return compared.select(
        "product_key", "product_id", "name", "category", "base_price", "valid_from",
        F.col("r_name").alias("new_name"), F.col("r_category").alias("new_category"),
        F.col("r_price").cast("decimal(18,4)").alias("new_price"),
        F.coalesce(F.col("name") != F.col("r_name"), F.lit(False)).alias("name_changed"),
        F.coalesce(F.col("category") != F.col("r_category"), F.lit(False)).alias("category_changed"),
        F.coalesce(F.abs(F.col("base_price") - F.col("r_price")) > F.lit(PRICE_TOLERANCE),
                   F.lit(False)).alias("price_changed"))


def versions_to_open(dim: DataFrame, staged: DataFrame) -> DataFrame:
    """Staged products the merge would open a version for, as "new" or "changed"."""
    reps = _staged_reps(staged)
    compared = _compare_current(dim, reps)
    per_product = compared.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_chg")).alias("_closed"))
    joined = reps.join(per_product, "product_id", "left")
    opening = joined.filter(F.col("_n").isNull() | (F.col("_n") == F.col("_closed")))
    return opening.select(
        "product_id", F.col("r_name").alias("name"), F.col("r_category").alias("category"),
        F.col("r_price").cast("decimal(18,4)").alias("price_usd"),
        F.when(F.col("_n").isNull(), F.lit("new")).otherwise(F.lit("changed")).alias("reason"))


class MultipleCurrentVersions(ValueError):
    """A merge would leave a product with more than one current version."""


def scd2_merge_distinct(dim: DataFrame, staged: DataFrame, run_date, run_ts,
                        start_after: int | None = None) -> DataFrame:
    """Merge variant: close versions that any staged row differs from, then open
    one version per distinct staged tuple with no equal remaining current
    version. Fails, before anything is written, when any product, touched or not,
    would then have more than one current version."""
    tuples = staged.select("product_id", "name", "category",
                           F.col("price_usd").cast("decimal(18,4)").alias("price_usd")).distinct()
    cur = dim.filter(is_current())
    t = tuples.select("product_id", F.col("name").alias("s_name"),
                      F.col("category").alias("s_category"), F.col("price_usd").alias("s_price"))
    closing = cur.join(t, on=[cur["product_id"] == t["product_id"], differs(
        cur["name"], cur["category"], cur["base_price"],
        t["s_name"], t["s_category"], t["s_price"])], how="left_semi")
    flagged = cur.join(closing.select("product_key", F.lit(True).alias("_chg")), "product_key", "left") \
                 .withColumn("_chg", F.coalesce(F.col("_chg"), F.lit(False)))
    remaining = flagged.filter(~F.col("_chg")).select(
        F.col("product_id").alias("c_id"), F.col("name").alias("c_name"),
        F.col("category").alias("c_category"), F.col("base_price").alias("c_price"))
    opening = tuples.join(remaining, on=[tuples["product_id"] == remaining["c_id"], same_version(
        remaining["c_name"], remaining["c_category"], remaining["c_price"],
        tuples["name"], tuples["category"], tuples["price_usd"])], how="left_anti")
    start = max_key(dim, "product_key") if start_after is None else start_after
    opened = new_versions(opening, run_date, run_ts, start)
    updated = _close(flagged, "_chg", run_date, run_ts).select(*DIM_COLUMNS)
    untouched = dim.filter(~is_current()).select(*DIM_COLUMNS)
    result = untouched.unionByName(updated).unionByName(opened)
    crowded = (result.filter(is_current()).groupBy("product_id").count().filter(F.col("count") > 1))
    if not crowded.isEmpty():
        example = crowded.first()["product_id"]
        raise MultipleCurrentVersions(
            f"merge would leave more than one current version, e.g. for {example!r}")
    return result

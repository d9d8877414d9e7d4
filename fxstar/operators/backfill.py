"""Multi-day loads in one job: the staged history, the backfilled dimension
and the versions it opens.

Merging day after day is sequential only within a product, so the backfill
groups each product's daily representatives (one row per product and date,
so a product's history is bounded by the number of dates, however often it is
re-quoted) and folds them in date order with ``aggregate``. The fold starts
from the product's current versions and compares each day with the version
current at that point, so small moves add up until they pass the tolerance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstar.functions.dates import ts_ntz
from fxstar.functions.numeric import round_half_even
from fxstar.operators.cleaning import clean
from fxstar.operators.keys import assign_keys, max_key
from fxstar.operators.pricing import (DEFAULT_CURRENCY, FALLBACK_RATE, PIPELINE_VERSION,
                                      cleaned_local_rates, extras_for_join, select_local_rates,
                                      stamp_metadata)
from fxstar.operators.scd2 import PRICE_TOLERANCE, is_current, representatives
from fxstar.operators.staging import staged_rows
from fxstar.schemas import CONSOLIDATED_COLUMNS, DIM_COLUMNS

#: What makes one row a day and product.
DAILY = ("product_id", "date")
_OBS = "struct<date:date,name:string,category:string,price:decimal(18,4)>"
_DAY = "struct<at:int,name:string,category:string,price:decimal(18,4),date:date>"
_INIT = ("struct<product_key:bigint,name:string,category:string,price:decimal(18,4),"
         "closed_on:date>")


def consolidated_history(products: DataFrame, fx: DataFrame, extras: DataFrame,
                         currency: str = DEFAULT_CURRENCY, run_ts=None,
                         lookups_clean: bool = False) -> DataFrame:
    """Consolidated rows of every dated product row, each as that date's daily run
    would consolidate it: the day's local rates (1.0 when the day has none) and
    the day's extras. Cleaning a day's rows equals cleaning all rows and keeping
    that day, because the date is part of every compared row."""
    p = clean(products, by=DAILY).filter(F.col("date").isNotNull())
    if lookups_clean:
        rates, extras_c = select_local_rates(fx, currency), extras
    else:
        rates, extras_c = cleaned_local_rates(fx, currency), clean(extras)
    rates = rates.filter(F.col("date").isNotNull())
    e = extras_for_join(extras_c, p.columns).filter(F.col("date_extra").isNotNull())
    joined = p.join(F.broadcast(rates), "date", "left").withColumn(
        "fx_rate", F.coalesce(F.col("fx_rate"), F.lit(FALLBACK_RATE)))
    joined = joined.join(e, [joined["product_id"] == e["product_id"],
                             joined["date"] == e["date_extra"]], "left").drop(e["product_id"])
    priced = joined.withColumns({
        "price_local": round_half_even(F.col("price_usd") * F.col("fx_rate"), 2),
        "local_currency": F.lit(currency)}).transform(lambda d: stamp_metadata(d, run_ts))
    return priced.select(*[c for c in CONSOLIDATED_COLUMNS if c in priced.columns])


def staged_history(products: DataFrame, fx: DataFrame, extras: DataFrame,
                   currency: str = DEFAULT_CURRENCY, run_ts=None,
                   lookups_clean: bool = False) -> DataFrame:
    """Rows each date's staging load would write, for every date at once."""
    return staged_rows(consolidated_history(products, fx, extras, currency, run_ts,
                                            lookups_clean), run_ts)


def _differs(a_name: Column, a_cat: Column, a_price: Column, o: Column) -> Column:
    return F.coalesce((a_name != o["name"]) | (a_cat != o["category"])
                      | (F.abs(a_price - o["price"]) > F.lit(PRICE_TOLERANCE)), F.lit(False))


def _step(acc: Column, o: Column) -> Column:
    """One day of the merge for one product. Opened versions are kept as positions in its days."""
    reclosed = F.transform(acc["init"], lambda v: F.when(
        v["closed_on"].isNull() & _differs(v["name"], v["category"], v["price"], o),
        v.withField("closed_on", o["date"])).otherwise(v))
    all_closed = F.forall(reclosed, lambda v: v["closed_on"].isNotNull())
    opening = lambda init: F.struct(init.alias("init"), o.alias("last"), F.array_append(acc["opened"], o["at"]).alias("opened"))
    waiting = F.struct(reclosed.alias("init"), acc["last"].alias("last"), acc["opened"].alias("opened"))
    last = acc["last"]
    return F.when(last.isNull(), F.when(all_closed, opening(reclosed)).otherwise(waiting)) \
        .when(_differs(last["name"], last["category"], last["price"], o), opening(acc["init"])).otherwise(acc)


def fold_history(dim: DataFrame, reps: DataFrame) -> DataFrame:
    """Per product: initial current versions (``init``) with the date each closes on, and the
    versions opened (``opened``), in date order, with the date of the next one."""
    obs = reps.groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct(
        "date", "name", "category", F.col("price_usd").cast("decimal(18,4)").alias("price")))
        .cast(f"array<{_OBS}>")).alias("obs"))
    init = dim.filter(is_current()).groupBy("product_id").agg(F.collect_list(F.struct(
        "product_key", "name", "category", F.col("base_price").alias("price"),
        F.lit(None).cast("date").alias("closed_on"))).cast(f"array<{_INIT}>").alias("init"))
    joined = obs.join(init, "product_id", "left")
    days = F.transform("obs", lambda o, i: F.struct(i.alias("at"), o["name"].alias("name"), o["category"].alias("category"),
                                                    o["price"].alias("price"), o["date"].alias("date")))
    zero = F.struct(
        F.coalesce(F.col("init"), F.array().cast(f"array<{_INIT}>")).alias("init"),
        F.lit(None).cast(_DAY).alias("last"), F.array().cast("array<int>").alias("opened"))
    folded = joined.select("product_id", "obs", F.aggregate(days, zero, _step).alias("s"))
    opened = F.transform("s.opened", lambda at, i: F.struct(
        F.get("obs", at).alias("o"), F.get("obs", F.get("s.opened", i + 1))["date"].alias("next_from")))
    return folded.select("product_id", "s.init", opened.alias("opened"))


def _stamper(run_ts, stamp):
    """``stamp`` maps a merge date to that day's run time; default: ``run_ts`` always."""
    if stamp is not None:
        return stamp
    fixed = ts_ntz(run_ts)
    return lambda _day: fixed


def daily_representatives(staged_all: DataFrame) -> DataFrame:
    """The row that counts for each product and date."""
    return representatives(staged_all.filter(F.col("date").isNotNull()), DAILY)


def backfill_changes(dim: DataFrame, reps: DataFrame, run_ts, stamp=None):
    """The fold's outcome without keys: (closes, opened).

    ``closes`` holds (product_key, closed_on) of the initial current versions
    the history closes; ``opened`` the versions it opens, with validity and
    current flag. Rows are stamped with ``run_ts``, or with ``stamp(date)`` of
    the merge date that opened or last changed them. ``reps`` are the
    :func:`daily_representatives` of the staged rows.
    """
    at = _stamper(run_ts, stamp)
    folded = fold_history(dim, reps).checkpoint(eager=True)
    closes = (folded.select(F.explode("init").alias("v"))
                    .filter(F.col("v.closed_on").isNotNull())
                    .select(F.col("v.product_key").alias("product_key"),
                            F.col("v.closed_on").alias("closed_on")))
    exploded = folded.select("product_id", F.inline("opened"))
    next_from = F.col("next_from")
    has_next = next_from.isNotNull()
    opened = exploded.select(
        "product_id", F.col("o.name").alias("name"), F.col("o.category").alias("category"),
        F.col("o.price").alias("base_price"), F.col("o.date").alias("valid_from"),
        F.date_sub(next_from, 1).alias("valid_to"),
        F.when(has_next, F.lit(0)).otherwise(F.lit(1)).cast("smallint").alias("is_current"),
        at(F.col("o.date")).alias("created_at"),
        F.when(has_next, at(next_from)).otherwise(at(F.col("o.date"))).alias("updated_at"))
    return closes, opened


def apply_closes(dim: DataFrame, closes: DataFrame, run_ts, stamp=None) -> DataFrame:
    """The dimension's own rows with the closes applied (valid_to = day before)."""
    at = _stamper(run_ts, stamp)
    cur = dim.filter(is_current()).join(closes, "product_key", "left")
    closing = F.col("closed_on").isNotNull()
    updated = cur.withColumns({
        "valid_to": F.when(closing, F.date_sub("closed_on", 1)).otherwise(F.col("valid_to")),
        "is_current": F.when(closing, F.lit(0).cast("smallint")).otherwise(F.col("is_current")),
        "updated_at": F.when(closing, at(F.col("closed_on"))).otherwise(F.col("updated_at")),
    }).select(*DIM_COLUMNS)
    return dim.filter(~is_current()).select(*DIM_COLUMNS).unionByName(updated)


def scd2_backfill(dim: DataFrame, staged_all: DataFrame, run_ts,
                  start_after: int | None = None) -> DataFrame:
    """The dimension that merging every staged date in ascending order would give,
    computed in one job. Opened and closed rows carry ``run_ts``; new keys are
    numbered in (valid_from, product_id) order, as day-by-day merges number them."""
    return backfilled_from(dim, daily_representatives(staged_all), run_ts, start_after)


def backfilled_from(dim: DataFrame, reps: DataFrame, run_ts, start_after: int | None = None) -> DataFrame:
    """As :func:`scd2_backfill`, from the staged rows' :func:`daily_representatives`."""
    closes, opened = backfill_changes(dim, reps, run_ts)
    start = max_key(dim, "product_key") if start_after is None else start_after
    keyed = assign_keys(opened, "product_key", ["valid_from", "product_id"], start).select(*DIM_COLUMNS)
    return apply_closes(dim, closes, run_ts).unionByName(keyed)


def versions_opened_per_day(backfilled: DataFrame, dim: DataFrame) -> DataFrame:
    """Versions a backfill opened per valid_from date, split into new products
    (no earlier row of the product anywhere) and changes."""
    opened = backfilled.join(dim.select("product_key"), "product_key", "left_anti")
    firsts = (opened.join(dim.select("product_id"), "product_id", "left_anti")
                    .groupBy("product_id").agg(F.min("valid_from").alias("valid_from"))
                    .groupBy("valid_from").agg(F.count(F.lit(1)).alias("new_products")))
    per_day = opened.groupBy("valid_from").agg(F.count(F.lit(1)).cast("bigint").alias("opened"))
    return (per_day.join(firsts, "valid_from", "left")
                   .select("valid_from", "opened",
                           F.coalesce("new_products", F.lit(0)).cast("bigint").alias("new_products"))
                   .withColumn("changed", F.col("opened") - F.col("new_products")))


def dimension_changes(dim: DataFrame, backfilled: DataFrame, staged_all: DataFrame) -> DataFrame:
    """What changed on each date on which the backfill closed versions of a product: the
    attributes that differ from any closed version, with the values of the latest one closed
    and those of the date's representative."""
    return changes_from(dim, backfilled, daily_representatives(staged_all))


def changes_from(dim: DataFrame, backfilled: DataFrame, reps: DataFrame) -> DataFrame:
    """As :func:`dimension_changes`, from the staged rows' :func:`daily_representatives`."""
    historic = backfilled.filter(~is_current()).select(*DIM_COLUMNS)
    opened = F.coalesce(F.col("product_key") > max_key(dim, "product_key"), F.lit(False))
    # Versions the backfill opened are none of the given ones; only the others need comparing with these.
    closed = (historic.filter(opened).unionByName(historic.filter(~opened).exceptAll(dim.select(*DIM_COLUMNS)))
              .withColumn("change_date", F.date_add("valid_to", 1)))
    new = reps.select(
        "product_id", F.col("date").alias("change_date"), F.col("name").alias("new_name"),
        F.col("category").alias("new_category"), F.col("price_usd").cast("decimal(18,4)").alias("new_price"))
    changed = lambda differs: F.max(F.coalesce(differs, F.lit(False)))
    latest = F.struct("valid_from", "product_key")
    return (closed.join(new, ["product_id", "change_date"])
            .groupBy("product_id", "change_date", "new_name", "new_category", "new_price")
            .agg(changed(F.col("name") != F.col("new_name")).alias("name_changed"),
                 changed(F.col("category") != F.col("new_category")).alias("category_changed"),
                 changed(F.abs(F.col("base_price") - F.col("new_price")) > F.lit(PRICE_TOLERANCE)).alias("price_changed"),
                 F.max_by("name", latest).alias("old_name"), F.max_by("category", latest).alias("old_category"),
                 F.max_by("base_price", latest).alias("old_price"))
            .select("product_id", "change_date", "name_changed", "category_changed", "price_changed",
                    "old_name", "new_name", "old_category", "new_category", "old_price", "new_price"))


def max_sale_id(facts: DataFrame) -> int:
    return max_key(facts, "sale_id")


__all__ = ["consolidated_history", "staged_history", "scd2_backfill", "fold_history",
           "versions_opened_per_day", "max_sale_id", "PIPELINE_VERSION"]

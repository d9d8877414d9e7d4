"""Local-currency rates and the consolidation of products, rates and extras."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstar.functions.dates import as_datetime, date_lit, ts_ntz
from fxstar.functions.numeric import round_half_even
from fxstar.operators.cleaning import FILL_TEXT, clean, fill
from fxstar.schemas import CONSOLIDATED_COLUMNS

PIPELINE_VERSION = "1.0"
DEFAULT_CURRENCY = "ARS"
FALLBACK_RATE = 1.0


def select_local_rates(fx_clean: DataFrame, currency: str) -> DataFrame:
    """Cleaned fx rows quoted exactly in ``currency`` (case and spaces matter),
    whatever their base, as (date, fx_rate)."""
    return (fx_clean.filter(F.col("quote_currency") == F.lit(currency))
                    .select("date", "fx_rate"))


def cleaned_local_rates(fx: DataFrame, currency: str) -> DataFrame:
    """Cleaned fx rows quoted in ``currency``, filtering the raw feed first.

    Filtering on a column value commutes with whole-row dedup, and filling
    never changes a non-NULL code, so the currency filter can run on the raw
    scan, where Parquet statistics can skip row groups.
    """
    if currency == FILL_TEXT:
        return select_local_rates(clean(fx), currency)
    return select_local_rates(clean(fx.filter(F.col("quote_currency") == F.lit(currency))),
                              currency)


def local_rates(fx_clean: DataFrame, currency: str, run_date,
                rates: DataFrame | None = None) -> DataFrame:
    """Local rates, or the single fallback row (run_date, 1.0) when the
    currency is wholly absent. Stays lazy: the fallback is a one-row aggregate
    filtered to nothing when rates exist."""
    rates = select_local_rates(fx_clean, currency) if rates is None else rates
    fallback = (rates.agg(F.count(F.lit(1)).alias("n"))
                     .filter(F.col("n") == 0)
                     .select(date_lit(run_date).alias("date"),
                             F.lit(FALLBACK_RATE).alias("fx_rate")))
    return rates.unionByName(fallback)


def with_local_price(df: DataFrame, currency: str = DEFAULT_CURRENCY,
                     price_col: str = "price_usd", rate_col: str = "fx_rate") -> DataFrame:
    """Add ``price_local`` (price times rate, to 2 places, halves to even) and
    ``local_currency``. When either input column is absent, add neither."""
    if price_col not in df.columns or rate_col not in df.columns:
        return df
    product = F.col(price_col) * F.col(rate_col)
    return df.withColumns({
        "price_local": round_half_even(product, 2),
        "local_currency": F.lit(currency),
    })


def stamp_metadata(df: DataFrame, run_ts) -> DataFrame:
    """Processing time in whole seconds and the pipeline version."""
    stamp = as_datetime(run_ts).replace(microsecond=0)
    return df.withColumns({"processed_at": ts_ntz(stamp),
                           "pipeline_version": F.lit(PIPELINE_VERSION)})


def order_columns(df: DataFrame, leading: list[str] = CONSOLIDATED_COLUMNS) -> DataFrame:
    """Main columns first where present, then the rest in their existing order."""
    head = [c for c in leading if c in df.columns]
    return df.select(*head, *[c for c in df.columns if c not in head])


def extras_for_join(extras_clean: DataFrame, product_columns: list[str]) -> DataFrame:
    """Rename extras columns that clash with product columns to ``<name>_extra``."""
    renames = {c: f"{c}_extra" for c in extras_clean.columns
               if c != "product_id" and c in product_columns}
    return extras_clean.withColumnsRenamed(renames) if renames else extras_clean


def consolidate(products: DataFrame, fx: DataFrame, extras: DataFrame,
                currency: str = DEFAULT_CURRENCY, run_date: dt.date | None = None,
                run_ts: dt.datetime | None = None, extras_on_date: bool = False,
                lookups_clean: bool = False, products_unique: bool = False) -> DataFrame:
    """Cleaned products joined to the local rate of their date and to their extras.

    Each product row joins every local rate of its date (none gives a NULL
    rate, two bases give two rows), then every extras row with the same
    product id -- whatever its date, unless ``extras_on_date`` also requires
    equal dates. NULLs made by the joins are not filled. ``lookups_clean`` says that
    ``fx`` and ``extras`` are cleaned already: cleaning them again would merge rows
    that filling made equal. ``products_unique`` says that ``products`` holds no NaN, no repeated
    and no all-NULL rows, so that they need only be filled, not shuffled to find repeats.
    """
    run_ts = as_datetime(run_ts) if run_ts is not None else dt.datetime.now()
    run_date = run_date if run_date is not None else run_ts.date()
    by = tuple(c for c in ("product_id", "date") if c in products.columns)
    p = fill(products) if products_unique else clean(products, by=by)
    if "date" not in p.columns:
        p = p.withColumn("date", date_lit(run_date))
    own = None if lookups_clean else cleaned_local_rates(fx, currency)
    rates = local_rates(fx, currency, run_date, rates=own)
    e = extras_for_join(extras if lookups_clean else clean(extras), p.columns)
    if extras_on_date:
        e = e.filter(F.col("date_extra").isNotNull())
    joined = p.join(F.broadcast(rates), on="date", how="left")
    if extras_on_date:
        cond = [joined["product_id"] == e["product_id"], joined["date"] == e["date_extra"]]
        joined = joined.join(e, on=cond, how="left").drop(e["product_id"])
    else:
        joined = joined.join(e, on="product_id", how="left")
    out = joined.transform(lambda d: with_local_price(d, currency)).transform(
        lambda d: stamp_metadata(d, run_ts))
    return order_columns(out)

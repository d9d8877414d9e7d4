"""Table-level jobs: each reads the landed tables from a data folder, runs one
operator with its default parameters and returns the result.

Defaults: local currency ARS; run_date is the first date on which all three
feeds have rows and run_ts midnight after it (see
:func:`fxstar.plans.params.default_params`).
Jobs that write take a fresh folder under the session's warehouse root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstar.functions.dates import midnight_after
from fxstar.operators import backfill, cleaning, facts, pricing, quality, reports, scd2, staging
from fxstar.operators.keys import max_key
from fxstar.plans.params import RunParams, default_params
from fxstar.schemas import DIM_COLUMNS, FACT_COLUMNS
from fxstar.session import new_output_dir
from fxstar.sources.feeds import Feeds, first_feed_date, read_feeds, read_table

#: Price columns summarised by the statistics reports.
PRICE_COLUMNS = ["price_usd", "price_local"]


def _consolidated(spark: SparkSession, data_dir: str, extras_on_date: bool = False):
    feeds = read_feeds(spark, data_dir)
    p = default_params(feeds)
    return pricing.consolidate(feeds.products, feeds.fx, feeds.extras, p.currency, p.run_date,
                               p.run_ts, extras_on_date=extras_on_date), p


def day_staged(feeds: Feeds, p: RunParams) -> DataFrame:
    """Rows the staging load of ``p.run_date`` writes, from that day's feed rows."""
    day = feeds.on_date(p.run_date)
    consolidated = pricing.consolidate(day.products, day.fx, day.extras, p.currency,
                                       p.run_date, p.run_ts)
    return staging.staged_rows(consolidated, p.run_ts)


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned price feed."""
    return cleaning.clean(read_table(spark, data_dir, "price_quotes"))


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, duplicates and empty rows removed, and rows out, per feed."""
    return cleaning.cleaning_counts(read_feeds(spark, data_dir).named())


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct dates and rows per date of each feed as landed."""
    return reports.source_coverage(read_feeds(spark, data_dir).named())


def available_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dates of each feed, with first, last and count."""
    return reports.available_dates(read_feeds(spark, data_dir).named())


def local_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ARS rate table the price conversion uses."""
    feeds = read_feeds(spark, data_dir)
    p = default_params(feeds)
    return pricing.local_rates(feeds.fx, p.currency, p.run_date,
                               rates=pricing.cleaned_local_rates(feeds.fx, p.currency))


def local_rate_coverage(spark: SparkSession, data_dir: str,
                        currency: str = pricing.DEFAULT_CURRENCY) -> DataFrame:
    """Per product date: rows as landed and local rates the conversion will find."""
    feeds = read_feeds(spark, data_dir)
    rows = (feeds.products.filter(F.col("date").isNotNull()).groupBy("date")
                  .agg(F.count(F.lit(1)).cast("bigint").alias("product_rows")))
    rates = (pricing.cleaned_local_rates(feeds.fx, currency).groupBy("date")
                    .agg(F.count(F.lit(1)).cast("bigint").alias("local_rates")))
    joined = rows.join(rates, "date", "left").withColumn(
        "local_rates", F.coalesce("local_rates", F.lit(0)).cast("bigint"))
    return joined.withColumn("status", F.when(F.col("local_rates") == 0, "missing")
                             .when(F.col("local_rates") == 1, "single").otherwise("multiple"))


def consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each product costs in ARS on each day, with its extras."""
    return _consolidated(spark, data_dir)[0]


def consolidate_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """As consolidate, with extras matched on product and date."""
    return _consolidated(spark, data_dir, extras_on_date=True)[0]


def price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, min, max, mean and exact median of the consolidated price columns."""
    return reports.column_stats(consolidate(spark, data_dir), PRICE_COLUMNS)


def price_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As price_stats, with an approximate median."""
    return reports.column_stats(consolidate(spark, data_dir), PRICE_COLUMNS, approx_median=True)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated rows per category, largest first."""
    return reports.category_counts(consolidate(spark, data_dir))


def staging_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated rows that do not fit staging, with the rule broken."""
    return staging.staging_violations(consolidate(spark, data_dir))


def staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the consolidated rows, quarantine misfits, overwrite staging."""
    consolidated, p = _consolidated(spark, data_dir)
    out = new_output_dir(spark, "staging")
    return staging.staging_load(consolidated, p.run_ts, f"{out}/staging_consolidated",
                                f"{out}/quarantine/staging_consolidated")


def raw_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the three raw feeds as typed staging tables."""
    feeds = read_feeds(spark, data_dir)
    p = default_params(feeds)
    return staging.raw_staging_load(feeds.named(), p.run_ts, new_output_dir(spark, "raw-staging"))


def transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate, write the consolidated table and return its summary."""
    from fxstar.plans.daily import write_transform
    consolidated, p = _consolidated(spark, data_dir)
    return write_transform(consolidated, p.run_ts, new_output_dir(spark, "transform"))


def current_products(spark: SparkSession, data_dir: str, historical: bool = False) -> DataFrame:
    """Current versions of the product dimension (historical ones with the switch)."""
    dim = read_table(spark, data_dir, "product_versions")
    return dim.filter(F.col("is_current") == (0 if historical else 1))


def versions_as_of(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Versions valid on ``as_of``; by default the day before the price feed starts,
    the last day the existing warehouse covers."""
    dim = read_table(spark, data_dir, "product_versions")
    if as_of is None:
        as_of = first_feed_date(read_table(spark, data_dir, "price_quotes")) - dt.timedelta(days=1)
    day = F.lit(str(as_of)).cast("date")
    return dim.filter((F.col("valid_from") <= day)
                      & (F.col("valid_to").isNull() | (day <= F.col("valid_to"))))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts pointing to no dimension row."""
    return facts.orphan_facts(read_table(spark, data_dir, "price_facts"),
                              read_table(spark, data_dir, "product_versions"))


def fact_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts with the attributes of their dimension version."""
    return facts.fact_detail(read_table(spark, data_dir, "price_facts"),
                             read_table(spark, data_dir, "product_versions"))


def rerun_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches that repeat facts an earlier batch loaded for the same date."""
    return facts.rerun_duplicates(read_table(spark, data_dir, "price_facts"))


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, required-column and one-current violations of the given tables."""
    return quality.constraint_check(read_table(spark, data_dir, "product_versions"),
                                    read_table(spark, data_dir, "price_facts"),
                                    "product_versions", "price_facts")


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current versions, historical versions and facts of the given tables."""
    p = default_params(read_feeds(spark, data_dir))
    return reports.warehouse_audit(read_table(spark, data_dir, "product_versions"),
                                   read_table(spark, data_dir, "price_facts"), p.run_ts)


def _merge_inputs(spark: SparkSession, data_dir: str):
    feeds = read_feeds(spark, data_dir)
    p = default_params(feeds)
    return read_table(spark, data_dir, "product_versions"), day_staged(feeds, p), p


def _write_dimension(before: DataFrame, after: DataFrame, name: str) -> DataFrame:
    """Write a merged dimension as a fresh snapshot, unless it breaks rules that ``before`` kept."""
    spark = before.sparkSession
    after = after.checkpoint(eager=True)
    quality.require_valid_load(before, after)
    out = new_output_dir(spark, name)
    after.write.parquet(out)
    return spark.read.parquet(out)


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the default run day into the dimension; written as a fresh snapshot."""
    dim, staged, p = _merge_inputs(spark, data_dir)
    return _write_dimension(dim, scd2.scd2_merge(dim, staged, p.run_date, p.run_ts), "dim-snapshot")


def scd2_merge_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct-tuple merge variant; fails when it would leave two current versions."""
    dim, staged, p = _merge_inputs(spark, data_dir)
    return _write_dimension(dim, scd2.scd2_merge_distinct(dim, staged, p.run_date, p.run_ts), "dim-snapshot")


def changed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current versions the default run day changes, and which attributes differ."""
    dim, staged, _ = _merge_inputs(spark, data_dir)
    return scd2.changed_versions(dim, staged)


def versions_to_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged products the default run day's merge opens a version for."""
    dim, staged, _ = _merge_inputs(spark, data_dir)
    return scd2.versions_to_open(dim, staged)


def fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the default run day, appended to a date-partitioned fact table."""
    from fxstar.plans.warehouse import append_facts, read_fact_table
    dim, staged, p = _merge_inputs(spark, data_dir)
    merged = scd2.scd2_merge(dim, staged, p.run_date, p.run_ts).checkpoint(eager=True)
    base = read_table(spark, data_dir, "price_facts")
    new = facts.fact_load(staged, merged, p.run_ts, max_key(base, "sale_id"))
    quality.require_valid_load(dim, merged, new)
    out = new_output_dir(spark, "fact-sales")
    append_facts(new, out, batch_id=p.run_date.isoformat())
    return read_fact_table(spark, out).filter(F.col("batch_id") == p.run_date.isoformat()) \
                .select(*FACT_COLUMNS)


def _backfill(spark: SparkSession, data_dir: str):
    feeds = read_feeds(spark, data_dir)
    p = default_params(feeds)
    dim = read_table(spark, data_dir, "product_versions")
    staged_all = backfill.staged_history(feeds.products, feeds.fx, feeds.extras, p.currency, p.run_ts)
    return dim, staged_all, p


def _pinned_days(staged_all: DataFrame) -> DataFrame:
    """The row that counts for each product and date, kept for the steps that read it again. It is
    taken while staging still has each product's date in one place, before anything is stored."""
    return backfill.daily_representatives(staged_all).checkpoint(eager=True)


def scd2_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension after merging every feed date in order, in one job; written
    as one snapshot."""
    dim, staged_all, p = _backfill(spark, data_dir)
    return _write_dimension(dim, backfill.scd2_backfill(dim, staged_all, p.run_ts), "dim-backfill")


def fact_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of every feed date, each tied to the version valid on its date."""
    from fxstar.plans.warehouse import append_facts, read_fact_table
    dim, staged_all, p = _backfill(spark, data_dir)
    reps = _pinned_days(staged_all)
    bf = backfill.backfilled_from(dim, reps, p.run_ts).checkpoint(eager=True)
    base = read_table(spark, data_dir, "price_facts")
    new = facts.fact_backfill(staged_all, bf, p.run_ts, max_key(base, "sale_id"), days=reps)
    quality.require_valid_load(dim, bf, new)
    out = new_output_dir(spark, "backfill")
    bf.write.parquet(f"{out}/dim_product")
    append_facts(new, f"{out}/fact_sales", batch_id="backfill", in_date_order=True)
    return read_fact_table(spark, f"{out}/fact_sales").select(*FACT_COLUMNS)


def versions_opened_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions the backfill opens per date, new products versus changes."""
    dim, staged_all, p = _backfill(spark, data_dir)
    bf = backfill.scd2_backfill(dim, staged_all, p.run_ts).checkpoint(eager=True)
    return backfill.versions_opened_per_day(bf, dim)


def dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes that the backfill changed per product and date, with old and new values."""
    dim, staged_all, p = _backfill(spark, data_dir)
    reps = _pinned_days(staged_all)
    return backfill.changes_from(dim, backfill.backfilled_from(dim, reps, p.run_ts).checkpoint(eager=True), reps)


def _warehouse(spark: SparkSession, data_dir: str, name: str):
    from fxstar.plans.daily import Warehouse
    feeds = read_feeds(spark, data_dir)
    wh = Warehouse(new_output_dir(spark, name), read_table(spark, data_dir, "product_versions"),
                   read_table(spark, data_dir, "price_facts"))
    return feeds, wh


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default run day end to end against a copy-on-write warehouse that
    starts from the given dimension and facts; returns the audit row."""
    from fxstar.plans.daily import daily_run as run
    feeds, wh = _warehouse(spark, data_dir, "warehouse")
    return run(feeds, wh, default_params(feeds)).audit


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per stage of the default run day's daily run."""
    from fxstar.plans.daily import run_report as report
    feeds, wh = _warehouse(spark, data_dir, "warehouse")
    return report(feeds, wh, default_params(feeds))


def daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily run over every date of the price feed, in order."""
    from fxstar.plans.daily import daily_replay as replay
    feeds, wh = _warehouse(spark, data_dir, "replay")
    return replay(feeds, wh)


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_payloads")


def monthly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening, highest, lowest and closing price of each product and month."""
    return reports.monthly_candles(consolidate(spark, data_dir))


def _daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's price per date on which it has facts, with the category of the facts' version."""
    dim, staged_all, p = _backfill(spark, data_dir)
    reps = _pinned_days(staged_all)
    return facts.priced_days(reps, backfill.backfilled_from(dim, reps, p.run_ts))


def price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's largest day-over-day price move, over the dates it has facts for."""
    return reports.price_moves(_daily_prices(spark, data_dir))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price index per category, each product in the category it had that day."""
    return reports.category_index(_daily_prices(spark, data_dir).withColumnRenamed("fact_category", "category"))


def _backfilled_warehouse(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Dimension as a backfill leaves it, the given facts and the new ones, which are pinned with
    their sale ids."""
    dim, staged_all, p = _backfill(spark, data_dir)
    reps = _pinned_days(staged_all)
    bf = backfill.backfilled_from(dim, reps, p.run_ts).checkpoint(eager=True)
    base = read_table(spark, data_dir, "price_facts")
    new = facts.fact_backfill(staged_all, bf, p.run_ts, max_key(base, "sale_id"), days=reps)
    return bf, base.select(*FACT_COLUMNS), new


def _write_warehouse(dim: DataFrame, fact_rows: DataFrame, out: str, in_date_order: DataFrame | None = None) -> None:
    """Write both tables; facts ``in_date_order`` become a batch of their own, written where they are."""
    from fxstar.plans.warehouse import append_facts
    dim.select(*DIM_COLUMNS).write.parquet(f"{out}/dim_product")
    append_facts(fact_rows.select(*FACT_COLUMNS), f"{out}/fact_sales", batch_id="all")
    if in_date_order is not None:
        append_facts(in_date_order.select(*FACT_COLUMNS), f"{out}/fact_sales", batch_id="backfill", in_date_order=True)


def _with_fact_counts(dim: DataFrame, fact_rows: DataFrame) -> DataFrame:
    counts = fact_rows.groupBy("product_key").agg(F.count(F.lit(1)).alias("facts"))
    return dim.join(counts, "product_key", "left").withColumn("facts", F.coalesce("facts", F.lit(0)).cast("bigint"))


def warehouse_rollback(spark: SparkSession, data_dir: str, undo_from: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    """Undo every load from ``undo_from`` on, in fresh copies of the backfilled tables; returns the
    remaining versions with their number of facts."""
    from fxstar.operators.history import rolled_back
    dim, *fact_rows = _backfilled_warehouse(spark, data_dir)
    left = rolled_back(dim, undo_from)
    given, new = (f.filter(F.col("date_key") < int(undo_from.strftime("%Y%m%d"))) for f in fact_rows)
    _write_warehouse(left, given, new_output_dir(spark, "rollback"), in_date_order=new)
    return _with_fact_counts(left, given.unionByName(new)).select(
        "product_id", "name", "category", "base_price", "valid_from", "valid_to", "is_current", "facts")


def dimension_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge neighbouring versions that only missing values or spelling set apart, in fresh copies of
    the backfilled tables; returns the merged versions with their number of facts."""
    from fxstar.operators.history import compacted, compaction_groups
    dim, given, new = _backfilled_warehouse(spark, data_dir)
    grouped = compaction_groups(dim).checkpoint(eager=True)
    merged = compacted(grouped).checkpoint(eager=True)
    keys = grouped.join(merged.select(F.col("product_id").alias("_id"), F.col("group").alias("_group"), F.col("product_key").alias("_key")),
                        F.col("product_id").eqNullSafe(F.col("_id")) & (F.col("group") == F.col("_group"))) \
                  .filter(F.col("product_key") != F.col("_key")).select("product_key", "_key")
    tied = given.unionByName(new).join(keys, "product_key", "left").withColumn("product_key", F.coalesce("_key", "product_key"))
    _write_warehouse(merged, tied, new_output_dir(spark, "compact"))
    return _with_fact_counts(merged, tied).select("product_id", "name", "category", "base_price", "valid_from", "valid_to",
                                                  "is_current", "versions", "facts")


def retire_delisted(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Close the backfilled dimension's current versions of products the feed has stopped listing;
    returns the versions closed."""
    from fxstar.operators.history import retired
    dim, staged_all, p = _backfill(spark, data_dir)
    after = retired(backfill.scd2_backfill(dim, staged_all, p.run_ts), clean_feed(spark, data_dir), p.run_ts, days).checkpoint(eager=True)
    after.select(*DIM_COLUMNS).write.parquet(new_output_dir(spark, "retired"))
    return after.filter("closed").select("product_id", "name", "category", "base_price", "valid_from", "valid_to")


def payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses with their parsed rate maps."""
    from fxstar.sources import payloads
    return payloads.payload_scan(_payloads(spark, data_dir))


def payload_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome and rate count of every landed response (reporting mode)."""
    from fxstar.sources import payloads
    return payloads.payload_triage(_payloads(spark, data_dir))


def products_from_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products priced from every usable rates response, one day each."""
    from fxstar.sources import payloads
    return payloads.products_from_rates(_payloads(spark, data_dir))


def fx_from_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange rates from every usable rates response, one day each."""
    from fxstar.sources import payloads
    return payloads.fx_from_rates(_payloads(spark, data_dir))


def extras_from_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extras rows from the first ten entries of each nested rates object."""
    from fxstar.sources import payloads
    return payloads.extras_from_rates(_payloads(spark, data_dir))


def extract_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write products, fx and extras from the responses; report their coverage."""
    from fxstar.sources import payloads
    return payloads.extract_all(_payloads(spark, data_dir), new_output_dir(spark, "extract"))


def file_pattern(path: str) -> str:
    from fxstar.streaming.batches import file_pattern as pattern
    return pattern(path)


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    out = new_output_dir(spark, name)
    return out, f"{out}/_checkpoint"


def rates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses into fx rows, quarantining responses that are not ok."""
    from fxstar.streaming.rates import rates_stream as run
    out, ckpt = _stream_dirs(spark, "rates-stream")
    return run(spark, file_pattern(f"{data_dir}/rate_payloads.parquet"), out, ckpt)


def consolidate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the price feed through consolidation with fx and extras as lookups."""
    from fxstar.streaming.consolidate import consolidate_stream as run
    feeds = read_feeds(spark, data_dir)
    p = default_params(feeds)
    out, ckpt = _stream_dirs(spark, "consolidate-stream")
    return run(spark, file_pattern(f"{data_dir}/price_quotes.parquet"), feeds.fx, feeds.extras, out, ckpt,
               p.currency, p.run_date, p.run_ts)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the price feed into the dimension and facts; returns the final dimension."""
    from fxstar.streaming.incremental import incremental_load as run
    feeds = read_feeds(spark, data_dir)
    out, ckpt = _stream_dirs(spark, "incremental")
    state = run(spark, file_pattern(f"{data_dir}/price_quotes.parquet"),
                read_table(spark, data_dir, "product_versions"),
                read_table(spark, data_dir, "price_facts"), feeds.fx, feeds.extras, out, ckpt)
    return state.final_dimension()


def fact_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts that late price rows tie to another product version, per landing date."""
    from fxstar.streaming.restatements import fact_restatements as run
    feeds = read_feeds(spark, data_dir)
    out, ckpt = _stream_dirs(spark, "restatements")
    return run(spark, file_pattern(f"{data_dir}/price_quotes.parquet"), read_table(spark, data_dir, "product_versions"),
               feeds.fx, feeds.extras, out, ckpt)


def warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staging, dimension and fact tables, load the feeds and the existing
    warehouse into them, and report what each column holds."""
    from fxstar.plans.ddl import warehouse_tables as create
    feeds = read_feeds(spark, data_dir)
    return create(feeds, read_table(spark, data_dir, "product_versions"), read_table(spark, data_dir, "price_facts"),
                  new_output_dir(spark, "tables"), default_params(feeds).run_ts)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the whole warehouse from the landed responses, as of the day after the last one."""
    from fxstar.plans.build import warehouse_build as build
    payloads = _payloads(spark, data_dir)
    last = payloads.agg(F.max(F.to_date("fetched_at"))).first()[0]
    return build(payloads, new_output_dir(spark, "build"), midnight_after(last or dt.date.min))


def warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the given dimension and facts into fresh copies; returns what changed."""
    from fxstar.plans.repair import warehouse_repair as repair
    p = default_params(read_feeds(spark, data_dir))
    return repair(read_table(spark, data_dir, "product_versions"), read_table(spark, data_dir, "price_facts"),
                  new_output_dir(spark, "repair"), p.run_ts)


def rates_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates of the landed responses beside those of the FX feed, per date and currency."""
    from fxstar.sources import payloads
    return payloads.rates_reconcile(_payloads(spark, data_dir), read_table(spark, data_dir, "fx_quotes"))

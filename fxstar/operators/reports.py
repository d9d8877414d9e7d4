"""Summary reports over feeds, the consolidated table and the warehouse."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxstar.functions.dates import ts_ntz
from fxstar.functions.numeric import nan_to_null
from fxstar.operators.cleaning import FILL_TEXT
from fxstar.operators.keys import dense_positions
from fxstar.session import checkpoint_root

AUDIT_MESSAGE = "SCD2 transformation completed"


def source_coverage(feeds: dict[str, DataFrame], date_col: str = "date") -> DataFrame:
    """Rows, distinct dates and rows per date (rounded down, 0 without dates) per feed."""
    rows = [df.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_distinct(F.col(date_col)).alias("dates"))
              .select(F.lit(name).alias("source"), F.col("rows").cast("bigint").alias("rows"),
                      F.col("dates").cast("bigint").alias("dates"))
            for name, df in feeds.items()]
    out = reduce(DataFrame.unionByName, rows)
    return out.withColumn("rows_per_date", F.when(F.col("dates") == 0, F.lit(0).cast("bigint"))
                          .otherwise(F.floor(F.col("rows") / F.col("dates")).cast("bigint")))


def available_dates(feeds: dict[str, DataFrame], date_col: str = "date") -> DataFrame:
    """Sorted distinct dates per feed with the first, the last and their count.

    Distinct dates are found with a partial aggregate first, so only one row
    per feed and date reaches the final collection.
    """
    rows = []
    for name, df in feeds.items():
        days = df.select(F.col(date_col).alias("d")).filter(F.col("d").isNotNull()).distinct()
        rows.append(days.agg(F.sort_array(F.collect_list("d")).alias("dates"))
                        .select(F.lit(name).alias("source"), "dates"))
    out = reduce(DataFrame.unionByName, rows)
    return out.select(
        "source",
        F.element_at("dates", 1).alias("first_date"),
        F.element_at("dates", -1).alias("last_date"),
        F.size("dates").cast("bigint").alias("n_dates"),
        "dates",
    ).withColumn("first_date", F.when(F.col("n_dates") > 0, F.col("first_date"))) \
     .withColumn("last_date", F.when(F.col("n_dates") > 0, F.col("last_date")))


def stacked_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, v) for every non-NULL value of the columns, NaN as NULL, in
    one scan of ``df``, pinned so that every statistic reads the same values."""
    stacked = (df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c)).cast("double").alias("v"))
        for c in columns])).alias("x"))
        .select("x.column_name", "x.v").filter(F.col("v").isNotNull()))
    checkpoint_root(df.sparkSession)
    return stacked.checkpoint(eager=True)


def exact_medians(stacked: DataFrame, counts: dict[str, int]) -> DataFrame:
    """Exact median per column of stacked values (mean of the two middle values
    for even counts), as (column_name, median). ``counts`` holds each column's
    number of values.

    Equal values are counted first, so a value that most rows share costs one row.
    The distinct values are sorted by range, pinned once, and the running totals of
    whole partitions tell which few hold the middle ranks; only those are searched.
    """
    spark = stacked.sparkSession
    order = ["column_name", "v"]
    values = (stacked.groupBy(*order).agg(F.count(F.lit(1)).alias("n"))
              .repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint(eager=True))
    sizes = sorted(values.groupBy("part").agg(F.sum("n")).collect())
    before = dict(zip([p for p, _ in sizes], accumulate([0, *(n for _, n in sizes)])))
    middles, offset = [], 0
    for name in sorted(counts):
        if counts[name]:
            middles += [(name, offset + (counts[name] + 1) // 2), (name, offset + counts[name] // 2 + 1)]
        offset += counts[name]
    if not middles:
        return spark.createDataFrame([], "column_name string, median double")
    picked = []
    for name, rank in middles:
        part = max(p for p, n in before.items() if n < rank)
        upto = F.sum("n").over(Window.partitionBy("part").orderBy(*order)) + before[part]
        picked.append(values.filter(F.col("part") == part).withColumn("upto", upto).filter(F.col("upto") >= rank)
                      .agg(F.min_by("v", "upto").alias("v")).select(F.lit(name).alias("column_name"), "v"))
    return reduce(DataFrame.unionByName, picked).groupBy("column_name").agg(F.avg("v").alias("median"))


def column_stats(df: DataFrame, columns: list[str], approx_median: bool = False,
                 relative_error: float = 0.001) -> DataFrame:
    """n, min, max, mean and median of each column, NaN counting as NULL; all
    NULL (n = 0) for a column without values.

    The values are stacked once and every statistic reads them. ``approx_median`` swaps the exact median for
    ``percentile_approx`` with the given relative rank error.
    """
    stacked = stacked_values(df, columns)
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n"), F.min("v").alias("min"),
            F.max("v").alias("max"), F.avg("v").alias("mean")]
    if approx_median:
        accuracy = max(1, int(round(1.0 / relative_error)))
        aggs.append(F.percentile_approx("v", 0.5, accuracy).alias("median"))
    stats = stacked.groupBy("column_name").agg(*aggs)
    if not approx_median:
        stats = stats.checkpoint(eager=True)
        counts = {r.column_name: int(r.n) for r in stats.select("column_name", "n").collect()}
        stats = stats.join(F.broadcast(exact_medians(stacked, counts)), "column_name", "left")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = F.broadcast(names).join(stats, "column_name", "left")
    return out.select(
        "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "min", "max",
        "mean", "median")


def category_counts(df: DataFrame, col: str = "category") -> DataFrame:
    """Rows per non-NULL category, ranked by count descending then category by code point."""
    counts = (df.filter(F.col(col).isNotNull()).groupBy(col)
                .agg(F.count(F.lit(1)).cast("bigint").alias("n")))
    ranked = dense_positions(counts, [F.col("n").desc(), F.col(col).asc()], rank_col="rank")
    return ranked.select(F.col(col).alias("category"), "n", F.col("rank").cast("int"))


def warehouse_audit(dim: DataFrame, facts: DataFrame, run_ts, fact_offset: int = 0) -> DataFrame:
    """Current versions, historical versions and facts in one row."""
    d = dim.agg(F.count_if(F.col("is_current") == 1).cast("bigint").alias("current_versions"),
                F.count_if(F.col("is_current") == 0).cast("bigint").alias("historical_versions"))
    f = facts.agg((F.count(F.lit(1)) + F.lit(fact_offset)).cast("bigint").alias("total_facts"))
    return d.crossJoin(f).select(F.lit(AUDIT_MESSAGE).alias("message"), "current_versions",
                                 "historical_versions", "total_facts",
                                 ts_ntz(run_ts).alias("run_at"))


def monthly_candles(consolidated: DataFrame) -> DataFrame:
    """Opening, highest, lowest and closing price of each product and month, in USD and in
    the local currency. Rows without a date or a positive price don't count; a row counts
    for the local prices only if it has a positive rate."""
    rows = consolidated.filter(F.col("date").isNotNull() & (F.col("price_usd") > 0))
    local = F.when(F.col("fx_rate") > 0, F.col("price_local"))

    def candle(price: Column, name: str) -> list[Column]:
        landed = F.coalesce(F.col("landed_at"), F.lit("0001-01-01").cast("timestamp_ntz"))
        first = F.when(price.isNotNull(), F.struct("date", landed.alias("landed"), (-price).alias("lower")))
        last = F.when(price.isNotNull(), F.struct("date", landed.alias("landed"), price.alias("price")))
        return [(-F.min(first)["lower"]).alias(f"open_{name}"), F.max(price).alias(f"high_{name}"),
                F.min(price).alias(f"low_{name}"), F.max(last)["price"].alias(f"close_{name}")]

    return (rows.groupBy("product_id", F.trunc("date", "month").alias("month"))
                .agg(F.count_distinct("date").alias("days"), *candle(F.col("price_usd"), "usd"),
                     *candle(local, "local")))


def price_moves(daily: DataFrame) -> DataFrame:
    """Each product's largest price move between two successive dates, the earliest of equal
    ones. ``daily`` has one ``price_usd`` per product and date; prices of 0 are left out."""
    before = Window.partitionBy("product_id").orderBy("date")
    moves = (daily.filter((F.col("price_usd") > 0) & F.col("date").isNotNull())
                  .select("product_id", "date", F.lag("date").over(before).alias("previous_date"), "price_usd",
                          F.lag("price_usd").over(before).alias("previous_price"))
                  .filter(F.col("previous_date").isNotNull())
                  .withColumn("price_move", (F.col("price_usd") - F.col("previous_price")).cast("decimal(19,4)")))
    largest = F.max_by(F.struct("date", "previous_date", "price_usd", "previous_price", "price_move"),
                       F.struct(F.abs("price_move"), -F.unix_date("date")))
    return moves.groupBy("product_id").agg(largest.alias("m")).select("product_id", "m.*")


def category_index(daily: DataFrame) -> DataFrame:
    """A price index per category, 100 on its first date. ``daily`` has one ``price_usd`` and
    ``category`` per product and date.

    Each date moves the index by the geometric mean of its products' prices against their
    previous ones in the same category; a date without any leaves it as it is."""
    category = F.lower(F.trim("category"))
    prices = daily.withColumn("category", category).filter(
        (F.col("price_usd") > 0) & F.col("date").isNotNull() & (F.col("category") != FILL_TEXT.lower()) & (F.col("product_id") != FILL_TEXT))
    price = F.col("price_usd").cast("double")
    moved = prices.withColumn("move", F.log(price / F.lag(price).over(Window.partitionBy("product_id", "category").orderBy("date"))))
    days = moved.groupBy("category", "date").agg(F.count(F.lit(1)).alias("products"), F.coalesce(F.avg("move"), F.lit(0.0)).alias("move"))
    so_far = Window.partitionBy("category").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("category", "date", "products", (100 * F.exp(F.sum("move").over(so_far))).alias("price_index"))

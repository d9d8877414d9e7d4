"""Scan the landed feeds and warehouse tables with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstar import schemas
from fxstar.session import join_path

#: Table names inside a data folder, and the schema each is read with.
TABLES = {
    "price_quotes": schemas.PRICE_QUOTES,
    "fx_quotes": schemas.FX_QUOTES,
    "product_extras": schemas.PRODUCT_EXTRAS,
    "rate_payloads": schemas.RATE_PAYLOADS,
    "product_versions": schemas.DIM_PRODUCT,
    "price_facts": schemas.FACT_SALES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(join_path(data_dir, f"{name}.parquet"))


@dataclass(frozen=True)
class Feeds:
    """The three daily feeds: product prices, exchange rates and product extras."""

    products: DataFrame
    fx: DataFrame
    extras: DataFrame

    def on_date(self, run_date) -> "Feeds":
        """Only the rows dated ``run_date``; the date filter reaches the Parquet scan."""
        day = F.lit(run_date).cast("date")
        return Feeds(self.products.filter(F.col("date") == day),
                     self.fx.filter(F.col("date") == day),
                     self.extras.filter(F.col("date") == day))

    def named(self) -> dict[str, DataFrame]:
        """Feeds under their report names."""
        return {"products": self.products, "fx": self.fx, "extras": self.extras}


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds(read_table(spark, data_dir, "price_quotes"),
                 read_table(spark, data_dir, "fx_quotes"),
                 read_table(spark, data_dir, "product_extras"))


def first_full_date(feeds: "Feeds"):
    """Earliest date on which all three feeds have rows (NULL dates never count);
    the earliest price date when there is none."""
    tagged = [df.select("date", F.lit(i).alias("_feed")).filter(F.col("date").isNotNull())
              for i, df in enumerate((feeds.products, feeds.fx, feeds.extras))]
    union = tagged[0].unionByName(tagged[1]).unionByName(tagged[2])
    per_day = union.groupBy("date").agg(F.count_distinct("_feed").alias("_n"))
    full = per_day.agg(F.min(F.when(F.col("_n") == 3, F.col("date")))).first()[0]
    return full if full is not None else first_feed_date(feeds.products)


def first_feed_date(products: DataFrame):
    """Earliest non-NULL observation date of the price feed (one small aggregate)."""
    return products.agg(F.min("date")).first()[0]


def feed_date_range(products: DataFrame):
    row = products.agg(F.min("date"), F.max("date")).first()
    return row[0], row[1]

"""Feed cleaning: NaN to NULL, whole-row dedup, empty-row removal, then fills.

The order matters and is kept: rows that become equal only through filling
all survive, because dedup runs before the fills.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILL_TEXT = "N/A"


def _is_fractional(dtype) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def _is_numeric(dtype) -> bool:
    return isinstance(dtype, T.NumericType)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column."""
    fixes = {f.name: F.when(F.isnan(f.name), F.lit(None).cast(f.dataType)).otherwise(F.col(f.name))
             for f in df.schema.fields if _is_fractional(f.dataType)}
    return df.withColumns(fixes) if fixes else df


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates (NULLs compare equal)."""
    return df.dropDuplicates()


def drop_duplicates_by(df: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """As :func:`drop_duplicate_rows`, with the rows shuffled by the columns ``by`` to compare them,
    so that steps which then group or join by these need not shuffle them again.

    Later steps see missing text filled, so it is filled in these columns before the shuffle; a flag
    keeps such rows apart from those that hold the same text."""
    flags = {f"_no_{c}": F.col(c).isNull() for c in by}
    return (df.withColumns(flags).transform(fill_text, columns=by)
              .repartition(*by).dropDuplicates().drop(*flags))


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Remove rows whose every column is NULL."""
    return df.na.drop(how="all")


def fill_numeric(df: DataFrame) -> DataFrame:
    """Missing numbers become 0 in every numeric column."""
    fixes = {f.name: F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType))
             for f in df.schema.fields if _is_numeric(f.dataType)}
    return df.withColumns(fixes) if fixes else df


def fill_text(df: DataFrame, value: str = FILL_TEXT, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Missing text becomes ``N/A`` in every string column, or in those of ``columns``."""
    fixes = {f.name: F.coalesce(F.col(f.name), F.lit(value)) for f in df.schema.fields
             if isinstance(f.dataType, T.StringType) and (columns is None or f.name in columns)}
    return df.withColumns(fixes) if fixes else df


def clean(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """NaN to NULL, dedup, drop all-NULL rows, fill numbers with 0 and text with N/A. For ``by``
    see :func:`drop_duplicates_by`."""
    return (df.transform(nan_as_null)
              .transform(drop_empty_rows)
              .transform(lambda d: drop_duplicates_by(d, by) if by else drop_duplicate_rows(d))
              .transform(fill))


def fill(df: DataFrame) -> DataFrame:
    """The last step of :func:`clean` alone, for rows that have been through the others."""
    return df.transform(fill_numeric).transform(fill_text)


def all_null(df: DataFrame) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in df.columns])


def cleaning_count_row(df: DataFrame, source: str) -> DataFrame:
    """One row of cleaning counts for one feed, from one grouped pass.

    Grouping by every column with map-side partial aggregation collapses
    repeated rows before the shuffle, so a heavily repeated row costs no more
    than a distinct one.
    """
    grouped = (df.transform(nan_as_null)
                 .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
                 .withColumn("_empty", all_null(df)))
    return grouped.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.count(F.lit(1)).cast("bigint").alias("_distinct"),
        F.count_if(F.col("_empty")).cast("bigint").alias("empty_removed"),
    ).select(
        F.lit(source).alias("source"),
        "rows_in",
        (F.col("rows_in") - F.col("_distinct")).alias("duplicates_removed"),
        "empty_removed",
        (F.col("_distinct") - F.col("empty_removed")).alias("rows_out"),
    )


def cleaning_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows in, duplicates removed, empty rows removed and rows out, per feed."""
    rows = [cleaning_count_row(df, name) for name, df in feeds.items()]
    return reduce(DataFrame.unionByName, rows)

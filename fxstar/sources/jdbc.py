"""Loading the staging table into an external relational database over JDBC.

The load replaces the table's contents: with ``truncate`` the existing table
(and its grants and indexes) is kept and emptied, then rows are inserted in
batches of ``batch_size``. Each Spark partition opens one connection, so
``num_partitions`` caps the load placed on the database.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

#: Rows per INSERT batch.
DEFAULT_BATCH_SIZE = 1000


@dataclass(frozen=True)
class JdbcTarget:
    """Where to load: JDBC url, table, credentials and driver class."""

    url: str
    table: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    extra: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, "dbtable": self.table, **self.extra}
        for key, value in (("user", self.user), ("password", self.password),
                           ("driver", self.driver)):
            if value is not None:
                opts[key] = value
        return opts


def jdbc_sink(df: DataFrame, target: JdbcTarget, batch_size: int = DEFAULT_BATCH_SIZE,
              num_partitions: int | None = None) -> int:
    """Replace the target table's rows with ``df`` and return the rows written."""
    out = df.coalesce(num_partitions) if num_partitions else df
    (out.write.format("jdbc").options(**target.options())
        .option("batchsize", str(batch_size)).option("truncate", "true")
        .option("isolationLevel", "READ_COMMITTED")
        .mode("overwrite").save())
    return read_jdbc(df.sparkSession, target).count()


def read_jdbc(spark: SparkSession, target: JdbcTarget) -> DataFrame:
    """The target table read back."""
    return spark.read.format("jdbc").options(**target.options()).load()

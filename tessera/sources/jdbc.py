"""Move tables to and from a relational database over JDBC.

Reads are split into parallel range queries on a numeric column; writes
are batched per partition.  The connection comes from arguments, or from
the standard ``PGHOST``/``PGPORT``/``PGDATABASE``/``PGUSER``/``PGPASSWORD``
variables for PostgreSQL.  The JDBC driver jar must be on the classpath.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def postgres_url_from_env() -> tuple[str, dict[str, str]]:
    """A PostgreSQL JDBC url and properties from the ``PG*`` variables."""
    host = os.environ.get("PGHOST", "localhost")
    port = os.environ.get("PGPORT", "5432")
    db = os.environ.get("PGDATABASE", "postgres")
    props = {"driver": "org.postgresql.Driver"}
    if "PGUSER" in os.environ:
        props["user"] = os.environ["PGUSER"]
    if "PGPASSWORD" in os.environ:
        props["password"] = os.environ["PGPASSWORD"]
    return f"jdbc:postgresql://{host}:{port}/{db}", props


class JdbcTable:
    """One database table reachable over JDBC."""

    def __init__(self, url: str, table: str, properties: dict[str, str] | None = None):
        self.url = url
        self.table = table
        self.properties = dict(properties or {})

    def read(self, spark: SparkSession, partition_column: str | None = None,
             num_partitions: int = 8) -> DataFrame:
        """The table as a DataFrame, read in ``num_partitions`` ranges of ``partition_column``."""
        if partition_column is None:
            return spark.read.jdbc(self.url, self.table, properties=self.properties)
        bounds = (spark.read.jdbc(self.url, f"(SELECT min({partition_column}) AS lo, "
                                            f"max({partition_column}) AS hi FROM {self.table}) b",
                                  properties=self.properties)
                  .select(F.col("lo").cast("long"), F.col("hi").cast("long")).first())
        if bounds is None or bounds.lo is None:
            return spark.read.jdbc(self.url, self.table, properties=self.properties)
        return spark.read.jdbc(self.url, self.table, column=partition_column,
                               lowerBound=bounds.lo, upperBound=bounds.hi + 1,
                               numPartitions=num_partitions, properties=self.properties)

    def write(self, df: DataFrame, mode: str = "append", batch_size: int = 10000) -> None:
        """Write ``df`` into the table with batched inserts per partition."""
        props = dict(self.properties, batchsize=str(batch_size))
        df.write.jdbc(self.url, self.table, mode=mode, properties=props)

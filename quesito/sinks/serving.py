"""The relational serving table and how rows get into it.

A serving target is either a table in a relational database reached over
JDBC, or a Parquet table (for lake-side serving and for tests).  Both offer
the same four operations: create with bounded text columns, append, replace
(empty while keeping the definition, then load) and read.

JDBC loads use Spark's JDBC writer: batched inserts, a bounded number of
writer tasks (``coalesce``, which caps concurrent connections without a
shuffle), and by default one transaction per task so a retried task does not
insert its rows twice.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quesito.sinks.files import append_partitions, overwrite_partitions
from quesito.spec import SERVING_WIDTHS, SURVEY


#: An encrypted connection or none; every setting can be overridden by the caller's properties.
ENCRYPTED = {"ssl": "true", "sslmode": "require"}


def column_types(widths: Mapping[str, int] = SERVING_WIDTHS) -> str:
    """``createTableColumnTypes`` text: bounded VARCHAR for each text column."""
    return ", ".join(f"{c} VARCHAR({n})" for c, n in widths.items())


def jdbc_options(url: str, table: str, properties: Mapping[str, str] | None = None,
                 batch_size: int = 20_000, isolation: str = "READ_COMMITTED",
                 extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """Writer options for a JDBC load; credentials come from ``properties``, never from code.

    Connections are encrypted unless ``properties`` say otherwise.
    """
    opts = {**ENCRYPTED, "url": url, "dbtable": table, "batchsize": str(int(batch_size)),
            "isolationLevel": isolation}
    opts.update({k: str(v) for k, v in (properties or {}).items()})
    opts.update({k: str(v) for k, v in (extra or {}).items()})
    return opts


def jdbc_append(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                batch_size: int = 20_000, writers: int = 8, isolation: str = "READ_COMMITTED") -> None:
    """Insert all rows of ``df`` in batches from at most ``writers`` tasks (no deduplication)."""
    (df.coalesce(writers).write.format("jdbc")
     .options(**jdbc_options(url, table, properties, batch_size, isolation))
     .mode("append").save())


def jdbc_reload(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                batch_size: int = 20_000, writers: int = 8, isolation: str = "READ_COMMITTED") -> None:
    """Empty the table (TRUNCATE, keeping its column types) and load ``df``."""
    (df.coalesce(writers).write.format("jdbc")
     .options(**jdbc_options(url, table, properties, batch_size, isolation, {"truncate": "true"}))
     .mode("overwrite").save())


def jdbc_create_typed(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                      widths: Mapping[str, int] = SERVING_WIDTHS) -> None:
    """Create the table with bounded text columns if it does not exist (inserts no rows)."""
    (df.limit(0).write.format("jdbc")
     .options(**jdbc_options(url, table, properties, extra={"createTableColumnTypes": column_types(widths)}))
     .mode("append").save())


@dataclass
class JdbcTarget:
    """A serving table in a relational database."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 20_000
    writers: int = 8
    isolation: str = "READ_COMMITTED"
    widths: Mapping[str, int] = field(default_factory=lambda: dict(SERVING_WIDTHS))

    def create(self, df: DataFrame) -> None:
        jdbc_create_typed(df, self.url, self.table, self.properties, self.widths)

    def append(self, df: DataFrame) -> None:
        jdbc_append(df, self.url, self.table, self.properties, self.batch_size, self.writers, self.isolation)

    def replace(self, df: DataFrame) -> None:
        jdbc_reload(df, self.url, self.table, self.properties, self.batch_size, self.writers, self.isolation)

    read_partitions: int | None = None

    def read_options(self) -> dict[str, str]:
        """Reader options; with ``read_partitions`` the read is split by month ranges.

        Spark then opens one connection per range (rows with NULL month go to
        the first), instead of reading the whole table through one task.
        """
        opts = {**ENCRYPTED, "url": self.url, "dbtable": self.table, **self.properties}
        if self.read_partitions:
            opts.update(partitionColumn="mes", lowerBound="1", upperBound="13",
                        numPartitions=str(int(self.read_partitions)))
        return opts

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format("jdbc").options(**self.read_options()).load()


@dataclass
class ParquetTarget:
    """A serving table kept as Parquet files with a fixed schema, one folder for each survey period."""

    path: str
    schema: T.StructType = field(default_factory=SURVEY.serving_schema)
    period: tuple[str, str] = ("ano", "mes")

    def exists(self, spark: SparkSession) -> bool:
        try:
            spark.read.schema(self.schema).parquet(self.path).limit(0).collect()
        except AnalysisException:  # the folder does not exist yet
            return False
        return True

    def create(self, df: DataFrame) -> None:
        spark = df.sparkSession
        if not self.exists(spark):
            spark.createDataFrame([], self.schema).write.partitionBy(*self.period).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        append_partitions(df.select(*self.schema.names), self.path, self.period)

    def replace(self, df: DataFrame) -> None:
        """Replace the contents; ``df`` must not read this table (stage it first)."""
        (df.select(*self.schema.names).hint("rebalance", *[F.col(c) for c in self.period]).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy(*self.period).parquet(self.path))

    def replace_periods(self, df: DataFrame, periods: DataFrame) -> None:
        """Replace the rows of every period in ``periods`` by those of ``df``; files of other periods stay as they are.

        ``df`` must not read this table.  A period without rows in ``df`` ends
        empty.  Repeating the call leaves the same table.
        """
        spark = df.sparkSession
        overwrite_partitions(df.select(*self.schema.names), self.path, self.period)
        filled = df.select(*self.period).distinct()
        same = [periods[c].eqNullSafe(filled[c]) for c in self.period]
        emptied = periods.select(*self.period).distinct().join(filled, same, "left_anti").collect()  # survey months
        nothing = spark.createDataFrame([], T.StructType([f for f in self.schema if f.name not in self.period]))
        for row in emptied:
            folders = [f"{c}={'__HIVE_DEFAULT_PARTITION__' if row[c] is None else row[c]}" for c in self.period]
            nothing.write.mode("overwrite").parquet("/".join([self.path.rstrip("/"), *folders]))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path).select(*self.schema.names)

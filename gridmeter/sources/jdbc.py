"""Reading the legacy tables from, and publishing results to, a SQL database over JDBC.

Reads are split on the numeric ``id`` column into ``num_partitions`` ranges
so that executors read in parallel; the range bounds come from one
``min``/``max`` query.  Column types are forced to the declared schema with
``customSchema`` so the jobs see the same types as from Parquet.  The JDBC
driver jar for the database must be on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridmeter.schemas import TABLE_SCHEMAS
from gridmeter.sources.tables import Tables


def custom_schema(schema: T.StructType) -> str:
    """The ``customSchema`` option text of a declared schema."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def read_options(
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 64,
    partition_column: str = "id",
) -> dict[str, str]:
    """Reader options for one table, range-partitioned when ``bounds`` are known."""
    opts = {"url": url, "dbtable": table, "fetchsize": "10000", **(properties or {})}
    schema = TABLE_SCHEMAS.get(table)
    if schema is not None:
        opts["customSchema"] = custom_schema(schema)
    if bounds is not None and bounds[0] is not None:
        lo, hi = bounds
        opts.update(
            {
                "partitionColumn": partition_column,
                "lowerBound": str(lo),
                "upperBound": str(hi + 1),
                "numPartitions": str(max(1, min(num_partitions, hi - lo + 1))),
            }
        )
    return opts


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 64,
    partition_column: str = "id",
) -> DataFrame:
    """Read a table in parallel ranges of ``partition_column``."""
    base = {"url": url, **(properties or {})}
    query = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) bounds"
    row = spark.read.format("jdbc").options(**base, dbtable=query).load().first()
    bounds = (row["lo"], row["hi"]) if row is not None else None
    opts = read_options(url, table, properties, bounds, num_partitions, partition_column)
    return spark.read.format("jdbc").options(**opts).load()


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, mode: str = "append") -> None:
    """Write a result to a database table in batches from every partition."""
    opts = {"url": url, "dbtable": table, "batchsize": "10000", **(properties or {})}
    df.write.format("jdbc").options(**opts).mode(mode).save()


class JdbcTables(Tables):
    """The legacy tables read from a database instead of a folder of Parquet files."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None, num_partitions: int = 64):
        super().__init__(spark, url)
        self.url = url
        self.properties = properties or {}
        self.num_partitions = num_partitions

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            column = "file_id" if name.startswith("upload_") else "id"
            self._frames[name] = read_table(self.spark, self.url, name, self.properties, self.num_partitions, column)
        return self._frames[name]

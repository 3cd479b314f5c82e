"""Table loading with declared schemas.

Every table is read from ``<data_dir>/<name>.parquet`` with the schema
declared in :mod:`gridmeter.schemas`, so a wrongly typed file fails loudly
instead of being re-typed by inference.  Column pruning and filter pushdown
reach the Parquet scan because the frames stay lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmeter.schemas import TABLE_SCHEMAS


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder with its declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class Tables:
    """The tables of one data folder, read lazily and once per name.

    ``row_bound(name)`` is the row count of a stored table.  Counting a
    Parquet table reads only footers, so it is cheap; it is the proven upper
    bound used to decide whether a dimension derived from that table may be
    broadcast (see :func:`gridmeter.functions.joins.lookup_join`).
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}
        self._bounds: dict[str, int] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = load_table(self.spark, self.data_dir, name)
        return self._frames[name]

    @property
    def units(self) -> DataFrame:
        """The legacy unit register (plants and substations)."""
        return self["plant_units"]

    @property
    def users(self) -> DataFrame:
        """The legacy customer register."""
        return self["registered_users"]

    @property
    def readings(self) -> DataFrame:
        """The legacy meter readings."""
        return self["meter_readings"]

    @property
    def upload_files(self) -> DataFrame:
        """Upload requests."""
        return self["upload_files"]

    @property
    def upload_lines(self) -> DataFrame:
        """Raw lines of the uploaded files."""
        return self["upload_lines"]

    def row_bound(self, name: str) -> int:
        """Row count of a stored table, counted once (from Parquet footers)."""
        if name not in self._bounds:
            self._bounds[name] = self[name].count()
        return self._bounds[name]

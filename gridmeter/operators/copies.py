"""Measurements that the store holds more than once, and the energy they add.

A delivery that is repeated, or a file that is uploaded again, brings rows equal
to others in everything but their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.operators.store_reports import STORED_MEASUREMENTS_SQL

#: What makes two measurements copies of one; null equals null here.
VALUES = ("plant_name", "maeling_type", "sender_name", "timi", "gildi_kwh", "customer_name")
_GROUP = ("plant_name", "year", "month", "maeling_type")


def double_counted_energy(stored: DataFrame) -> DataFrame:
    """Plants, months and types with copies: energy as stored, what copies add, and the total without them.

    Most rows are unique, so hashes of the six values are counted first and
    only rows whose hash occurs again are compared as they are.
    """
    rows = stored.select(*VALUES, "year", F.month("timi").cast("int").alias("month"), F.xxhash64(*VALUES).alias("hash"))
    again = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    copies = (
        rows.join(again, "hash", "left_semi")
        .groupBy(*VALUES, "year", "month")
        .agg((F.count(F.lit(1)) - 1).alias("extra"))
        .where("extra > 0")
        .groupBy(*_GROUP)
        .agg(F.sum("extra").alias("repeated_rows"), F.sum(F.col("extra") * F.col("gildi_kwh")).alias("repeated_kwh"))
    )
    totals = rows.groupBy(*_GROUP).agg(F.sum("gildi_kwh").alias("stored_kwh"))
    # Plants, times and types are never null in the store.
    return totals.join(copies, list(_GROUP)).select(
        F.col("plant_name").alias("power_plant_source"),
        "year",
        "month",
        F.col("maeling_type").alias("measurement_type"),
        "stored_kwh",
        "repeated_rows",
        "repeated_kwh",
        (F.col("stored_kwh") - F.col("repeated_kwh")).alias("corrected_kwh"),
    )


# DuckDB SQL stating what double_counted_energy returns for a store that holds
# the whole migration and every upload.
DOUBLE_COUNTED_ENERGY_SQL = f"""
WITH each AS (
  SELECT plant_name, maeling_type, sender_name, timi, gildi_kwh, customer_name, count(*) AS n
  FROM ({STORED_MEASUREMENTS_SQL}) GROUP BY ALL
)
SELECT plant_name AS power_plant_source, CAST(year(timi) AS INTEGER) AS year, CAST(month(timi) AS INTEGER) AS month,
       maeling_type AS measurement_type, sum(n * gildi_kwh) AS stored_kwh, CAST(sum(n - 1) AS BIGINT) AS repeated_rows,
       sum((n - 1) * gildi_kwh) AS repeated_kwh, sum(gildi_kwh) AS corrected_kwh
FROM each GROUP BY ALL HAVING sum(n - 1) > 0"""

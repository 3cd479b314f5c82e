"""The monthly energy reports.

Three reports exist, each for the legacy readings and for the normalised
store: energy per plant, month and measurement type (flow); withdrawn energy
per plant, month and customer (usage); and average monthly loss ratios per
plant, built on per plant-month totals of production, feed-in and withdrawal
(losses).  One implementation serves both data generations: an adapter first
names the columns ``plant, kind, timi, kwh, customer``.

All aggregation is a hash aggregate with map-side partial sums, so a plant
holding a large share of the readings costs no more than its row count.  The
time filter is applied to the scan (closed range, or a half-open range for
whole years) so it reaches Parquet as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmeter.functions.timerange import (
    DEFAULT_FROM,
    DEFAULT_TO,
    as_timestamp,
    checked_range,
    closed_range,
    year_span,
)
from gridmeter.schemas import FEED_IN, PRODUCTION, WITHDRAWAL


def legacy_named(readings: DataFrame) -> DataFrame:
    """Legacy readings under the report column names."""
    return readings.select(
        F.col("eining_heiti").alias("plant"),
        F.col("tegund_maelingar").alias("kind"),
        F.col("timi"),
        F.col("gildi_kwh").alias("kwh"),
        F.col("notandi_heiti").alias("customer"),
    )


def _text(name: str, collation: str | None) -> Column:
    """A text sort key, optionally under a collation such as ``"is"`` (Icelandic order)."""
    return F.collate(F.col(name), collation) if collation else F.col(name)


def _year(c: str = "timi") -> Column:
    return F.year(F.col(c)).cast("int")


def _month(c: str = "timi") -> Column:
    return F.month(F.col(c)).cast("int")


def _flow(named: DataFrame, type_column: str, collation: str | None = None) -> DataFrame:
    return (
        named.groupBy(
            F.col("plant").alias("power_plant_source"),
            _year().alias("year"),
            _month().alias("month"),
            F.col("kind").alias(type_column),
        )
        .agg(F.sum("kwh").cast("double").alias("total_kwh"))
        .orderBy(
            _text("power_plant_source", collation).asc_nulls_last(),
            F.col("month").asc_nulls_last(),
            F.col("total_kwh").desc_nulls_first(),
            F.col("year").asc_nulls_last(),
            F.col(type_column).asc_nulls_last(),
        )
    )


def energy_flow(named: DataFrame, from_ts=DEFAULT_FROM, to_ts=DEFAULT_TO, collation: str | None = None) -> DataFrame:
    """Energy per plant, month and measurement type over a closed range.

    Rows are ordered by plant, month and total (descending), with nulls
    last on ascending and first on descending keys; ``collation`` orders
    plant names by a collation (for example ``"is"``) instead of code points.
    """
    return _flow(named.where(closed_range("timi", from_ts, to_ts)), "measurement_type", collation)


def energy_flow_for_year(named: DataFrame, year_value: int = 2025) -> DataFrame:
    """The flow report for one calendar year (its type column keeps its own name)."""
    year_value = int(year_value)
    return _flow(named.where(year_span("timi", year_value, year_value)), "test_measurement_type")


def _usage(named: DataFrame, collation: str | None = None) -> DataFrame:
    return (
        named.where((F.col("kind") == F.lit(WITHDRAWAL)) & F.col("customer").isNotNull())
        .groupBy(
            F.col("plant").alias("power_plant_source"),
            _year().alias("year"),
            _month().alias("month"),
            F.col("customer").alias("customer_name"),
        )
        .agg(F.sum("kwh").cast("double").alias("total_kwh"))
        .orderBy(
            _text("power_plant_source", collation).asc_nulls_last(),
            F.col("month").asc_nulls_last(),
            _text("customer_name", collation).asc_nulls_last(),
            F.col("year").asc_nulls_last(),
        )
    )


def company_usage(named: DataFrame, from_ts=DEFAULT_FROM, to_ts=DEFAULT_TO, collation: str | None = None) -> DataFrame:
    """Withdrawn energy per plant, month and customer over a closed range."""
    return _usage(named.where(closed_range("timi", from_ts, to_ts)), collation)


def company_usage_for_year(named: DataFrame, year_value: int = 2025) -> DataFrame:
    """The usage report for one calendar year."""
    year_value = int(year_value)
    return _usage(named.where(year_span("timi", year_value, year_value)))


def _typed_sum(kind: str) -> Column:
    # Rows of another type add 0, so they still form the group; a null kWh of
    # the matching type adds nothing.
    return F.sum(F.when(F.col("kind") == F.lit(kind), F.col("kwh")).otherwise(F.lit(0.0)))


def plant_losses(named: DataFrame) -> DataFrame:
    """Per plant and month: total production, feed-in and withdrawal.

    No time filter: readings without a time form one group per plant with
    null year and month.
    """
    return named.groupBy(
        F.col("plant").alias("power_plant_source"),
        _year().alias("year"),
        _month().alias("month"),
    ).agg(
        _typed_sum(PRODUCTION).cast("double").alias("total_production"),
        _typed_sum(FEED_IN).cast("double").alias("total_substation_input"),
        _typed_sum(WITHDRAWAL).cast("double").alias("total_withdrawal"),
    )


def _ratio(minus: str) -> Column:
    p = F.col("total_production")
    return (p - F.col(minus)) / F.nullif(p, F.lit(0.0))


def with_loss_ratios(losses: DataFrame) -> DataFrame:
    """Add the monthly plant-to-substation and whole-system loss ratios."""
    return losses.withColumn(
        "plant_to_substation_loss_ratio", _ratio("total_substation_input")
    ).withColumn("total_system_loss_ratio", _ratio("total_withdrawal"))


def _years(from_ts, to_ts) -> tuple[int, int]:
    lo, hi = checked_range(from_ts, to_ts)
    return lo.year, hi.year


def losses_in_years(named: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Plant-month totals of the whole calendar years ``first_year..last_year``.

    The year filter is applied to the readings before aggregating, which
    gives the same groups as filtering the aggregate and lets the scan skip
    everything outside the years.
    """
    return plant_losses(named.where(year_span("timi", first_year, last_year)))


def average_loss_ratios(losses: DataFrame, collation: str | None = None) -> DataFrame:
    """Plain (unweighted) mean of the defined monthly ratios per plant."""
    return (
        with_loss_ratios(losses)
        .groupBy("power_plant_source")
        .agg(
            F.avg("plant_to_substation_loss_ratio").alias("plant_to_substation_loss_ratio"),
            F.avg("total_system_loss_ratio").alias("total_system_loss_ratio"),
        )
        .orderBy(_text("power_plant_source", collation).asc_nulls_last())
    )


def loss_ratios(named: DataFrame, from_ts=DEFAULT_FROM, to_ts=DEFAULT_TO, collation: str | None = None) -> DataFrame:
    """Average monthly loss ratios over the whole years of ``from_ts..to_ts``."""
    y0, y1 = _years(from_ts, to_ts)
    return average_loss_ratios(losses_in_years(named, y0, y1), collation)


def loss_ratios_for_year(named: DataFrame, year_value: int = 2025) -> DataFrame:
    """Average monthly loss ratios over one calendar year."""
    year_value = int(year_value)
    return average_loss_ratios(losses_in_years(named, year_value, year_value))


def loss_ratio_series(named: DataFrame, from_ts=DEFAULT_FROM, to_ts=DEFAULT_TO) -> DataFrame:
    """Per plant-month totals and both ratios over the whole years of the range."""
    y0, y1 = _years(from_ts, to_ts)
    return with_loss_ratios(losses_in_years(named, y0, y1)).orderBy(
        F.col("power_plant_source").asc_nulls_last(), "year", "month"
    )


def browse(
    readings: DataFrame,
    from_ts="2025-01-01 00:00:00",
    to_ts="2025-01-02 00:00:00",
    eining: str | None = None,
    tegund: str | None = None,
    limit: int = 1000,
    offset: int = 0,
) -> DataFrame:
    """One page of legacy readings in a closed time range, ordered by time then id.

    Empty or missing unit / type arguments mean no filter.  The plan is a
    top-k (``TakeOrderedAndProject``) over the pushed-down range, so only
    ``offset + limit`` rows per task travel to the final merge.
    """
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    cond = closed_range("timi", from_ts, to_ts)
    if eining:
        cond = cond & (F.col("eining_heiti") == F.lit(eining))
    if tegund:
        cond = cond & (F.col("tegund_maelingar") == F.lit(tegund))
    return (
        readings.where(cond)
        .select(
            "id",
            "eining_heiti",
            "tegund_maelingar",
            "sendandi_maelingar",
            "timi",
            "gildi_kwh",
            "notandi_heiti",
        )
        .orderBy("timi", "id")
        .offset(offset)
        .limit(limit)
    )


__all__ = [
    "as_timestamp",
    "average_loss_ratios",
    "browse",
    "company_usage",
    "company_usage_for_year",
    "energy_flow",
    "energy_flow_for_year",
    "legacy_named",
    "loss_ratio_series",
    "loss_ratios",
    "loss_ratios_for_year",
    "losses_in_years",
    "plant_losses",
    "with_loss_ratios",
]


# DuckDB SQL stating what each legacy report returns at its default
# parameters, over views named after the tables; tests compare the jobs
# with it.
MONTHLY_ENERGY_FLOW_SQL = """
SELECT eining_heiti AS power_plant_source,
       CAST(EXTRACT(year FROM timi) AS INTEGER) AS year,
       CAST(EXTRACT(month FROM timi) AS INTEGER) AS month,
       tegund_maelingar AS measurement_type,
       CAST(SUM(gildi_kwh) AS DOUBLE) AS total_kwh
FROM meter_readings
WHERE timi BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00'
GROUP BY 1, 2, 3, 4
ORDER BY 1, 3, 5 DESC
"""

MONTHLY_COMPANY_USAGE_SQL = """
SELECT eining_heiti AS power_plant_source,
       CAST(EXTRACT(year FROM timi) AS INTEGER) AS year,
       CAST(EXTRACT(month FROM timi) AS INTEGER) AS month,
       notandi_heiti AS customer_name,
       CAST(SUM(gildi_kwh) AS DOUBLE) AS total_kwh
FROM meter_readings
WHERE timi BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00'
  AND tegund_maelingar = 'Úttekt'
  AND notandi_heiti IS NOT NULL
GROUP BY 1, 2, 3, 4
ORDER BY 1, 3, 4
"""

MONTHLY_PLANT_LOSSES_SQL = """
SELECT eining_heiti AS power_plant_source,
       CAST(EXTRACT(year FROM timi) AS INTEGER) AS year,
       CAST(EXTRACT(month FROM timi) AS INTEGER) AS month,
       CAST(SUM(CASE WHEN tegund_maelingar = 'Framleiðsla' THEN gildi_kwh ELSE 0 END) AS DOUBLE) AS total_production,
       CAST(SUM(CASE WHEN tegund_maelingar = 'Innmötun' THEN gildi_kwh ELSE 0 END) AS DOUBLE) AS total_substation_input,
       CAST(SUM(CASE WHEN tegund_maelingar = 'Úttekt' THEN gildi_kwh ELSE 0 END) AS DOUBLE) AS total_withdrawal
FROM meter_readings
GROUP BY 1, 2, 3
"""

MONTHLY_PLANT_LOSS_RATIOS_SQL = """
WITH losses AS (
  SELECT eining_heiti AS plant,
         EXTRACT(year FROM timi) AS y,
         SUM(CASE WHEN tegund_maelingar = 'Framleiðsla' THEN gildi_kwh ELSE 0 END) AS p,
         SUM(CASE WHEN tegund_maelingar = 'Innmötun' THEN gildi_kwh ELSE 0 END) AS f,
         SUM(CASE WHEN tegund_maelingar = 'Úttekt' THEN gildi_kwh ELSE 0 END) AS w
  FROM meter_readings
  GROUP BY 1, 2, EXTRACT(month FROM timi)
)
SELECT plant AS power_plant_source,
       AVG(CAST(p - f AS DOUBLE) / NULLIF(CAST(p AS DOUBLE), 0)) AS plant_to_substation_loss_ratio,
       AVG(CAST(p - w AS DOUBLE) / NULLIF(CAST(p AS DOUBLE), 0)) AS total_system_loss_ratio
FROM losses
WHERE y BETWEEN 2025 AND 2026
GROUP BY 1
ORDER BY 1
"""

FLOW_BY_CALENDAR_YEAR_SQL = """
SELECT eining_heiti AS power_plant_source,
       CAST(EXTRACT(year FROM timi) AS INTEGER) AS year,
       CAST(EXTRACT(month FROM timi) AS INTEGER) AS month,
       tegund_maelingar AS test_measurement_type,
       CAST(SUM(gildi_kwh) AS DOUBLE) AS total_kwh
FROM meter_readings
WHERE EXTRACT(year FROM timi) = 2025
GROUP BY 1, 2, 3, 4
ORDER BY 1, 3, 5 DESC
"""

USAGE_BY_CALENDAR_YEAR_SQL = """
SELECT eining_heiti AS power_plant_source,
       CAST(EXTRACT(year FROM timi) AS INTEGER) AS year,
       CAST(EXTRACT(month FROM timi) AS INTEGER) AS month,
       notandi_heiti AS customer_name,
       CAST(SUM(gildi_kwh) AS DOUBLE) AS total_kwh
FROM meter_readings
WHERE EXTRACT(year FROM timi) = 2025
  AND tegund_maelingar = 'Úttekt'
  AND notandi_heiti IS NOT NULL
GROUP BY 1, 2, 3, 4
ORDER BY 1, 3, 4
"""

LOSS_BY_CALENDAR_YEAR_SQL = """
WITH losses AS (
  SELECT eining_heiti AS plant,
         EXTRACT(year FROM timi) AS y,
         SUM(CASE WHEN tegund_maelingar = 'Framleiðsla' THEN gildi_kwh ELSE 0 END) AS p,
         SUM(CASE WHEN tegund_maelingar = 'Innmötun' THEN gildi_kwh ELSE 0 END) AS f,
         SUM(CASE WHEN tegund_maelingar = 'Úttekt' THEN gildi_kwh ELSE 0 END) AS w
  FROM meter_readings
  GROUP BY 1, 2, EXTRACT(month FROM timi)
)
SELECT plant AS power_plant_source,
       AVG(CAST(p - f AS DOUBLE) / NULLIF(CAST(p AS DOUBLE), 0)) AS plant_to_substation_loss_ratio,
       AVG(CAST(p - w AS DOUBLE) / NULLIF(CAST(p AS DOUBLE), 0)) AS total_system_loss_ratio
FROM losses
WHERE y = 2025
GROUP BY 1
ORDER BY 1
"""

MONTHLY_PLANT_LOSS_RATIO_SERIES_SQL = """
WITH losses AS (
  SELECT eining_heiti AS power_plant_source,
         CAST(EXTRACT(year FROM timi) AS INTEGER) AS year,
         CAST(EXTRACT(month FROM timi) AS INTEGER) AS month,
         CAST(SUM(CASE WHEN tegund_maelingar = 'Framleiðsla' THEN gildi_kwh ELSE 0 END) AS DOUBLE) AS total_production,
         CAST(SUM(CASE WHEN tegund_maelingar = 'Innmötun' THEN gildi_kwh ELSE 0 END) AS DOUBLE) AS total_substation_input,
         CAST(SUM(CASE WHEN tegund_maelingar = 'Úttekt' THEN gildi_kwh ELSE 0 END) AS DOUBLE) AS total_withdrawal
  FROM meter_readings
  GROUP BY 1, 2, 3
)
SELECT *,
       (total_production - total_substation_input) / NULLIF(total_production, 0) AS plant_to_substation_loss_ratio,
       (total_production - total_withdrawal) / NULLIF(total_production, 0) AS total_system_loss_ratio
FROM losses
WHERE year BETWEEN 2025 AND 2026
"""

MEASUREMENT_BROWSE_SQL = """
SELECT id, eining_heiti, tegund_maelingar, sendandi_maelingar, timi, gildi_kwh, notandi_heiti
FROM meter_readings
WHERE timi BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-01-02 00:00:00'
ORDER BY timi, id
LIMIT 1000 OFFSET 0
"""

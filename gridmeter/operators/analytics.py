"""Reading analytics: lateness, approximate distinct customers and quantiles, anomaly scores.

All of them are aggregates with map-side partial state (HyperLogLog++
registers, quantile sketches) or bucketed prefix scans, so a plant holding a
large share of the readings is combined before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.functions.prefix import running_max_before
from gridmeter.schemas import WITHDRAWAL

# Registers of the distinct-count sketch, as a power of two: a standard error under 2%.
SKETCH_BITS = 12
# Rank accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _seconds(delay) -> float:
    return delay.total_seconds() if isinstance(delay, dt.timedelta) else float(delay)


def late_readings(readings: DataFrame, max_delay=dt.timedelta(hours=24)) -> DataFrame:
    """Readings older by more than ``max_delay`` than the newest earlier-arrived reading.

    ``max_delay`` is a ``timedelta`` or a number of seconds.
    Arrival order is id order.  ``newest_before`` is the largest time among
    readings with a smaller id, found with a bucketed prefix maximum.
    """
    r = readings.where(F.col("timi").isNotNull()).select("id", "eining_heiti", "timi")
    # Readings without a time still arrive; they carry no time to compare with.
    with_prior = running_max_before(r, "id", "timi", "newest_before")
    # Wall-clock difference of two timestamp_ntz values: an interval, so no
    # session time zone (and no daylight-saving gap) is involved.
    interval = F.col("newest_before") - F.col("timi")
    lateness = (interval.cast("interval second").cast("decimal(20,6)") * F.lit(1_000_000)).cast("bigint")
    seconds = F.floor(lateness / F.lit(1_000_000)).cast("bigint")
    limit_us = int(round(_seconds(max_delay) * 1_000_000))
    return with_prior.where(lateness > F.lit(limit_us)).select(
        "id", "eining_heiti", "timi", "newest_before", seconds.alias("lateness_seconds")
    )


def approx_customers_per_plant_month(readings: DataFrame) -> DataFrame:
    """Estimated distinct withdrawal customers per plant and month.

    The sketch stays small for small groups.  Names are hashed first, since it
    would ignore an empty one.
    """
    w = readings.where(
        (F.col("tegund_maelingar") == F.lit(WITHDRAWAL))
        & F.col("notandi_heiti").isNotNull()
        & F.col("timi").isNotNull()
    )
    return w.groupBy(
        F.col("eining_heiti").alias("power_plant_source"),
        F.year("timi").cast("int").alias("year"),
        F.month("timi").cast("int").alias("month"),
    ).agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("notandi_heiti"), SKETCH_BITS)).cast("double").alias("customers"))


def approx_reading_quantiles(readings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 95th percentile of kWh per plant and type."""
    q = F.percentile_approx("gildi_kwh", [0.5, 0.95], accuracy)
    return (
        readings.where(F.col("gildi_kwh").isNotNull())
        .groupBy("eining_heiti", "tegund_maelingar")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select(
            "eining_heiti",
            "tegund_maelingar",
            "readings",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p95"),
        )
    )


# Robust z-score scale: the interquartile range of a normal sample divided
# by this constant estimates its standard deviation.
IQR_TO_SIGMA = 1.349
# A reading this many decades (about 63 times) above its group's median is
# taken as written in the wrong unit (Wh for kWh): correct readings rarely
# exceed 30 times the median, readings 1000 times too large sit near 1000.
SCALE_DECADES = 1.8
# Robust z-score above which a reading is an outlier.
OUTLIER_Z = 6.0


def reading_anomaly_scores(readings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Score every reading with a kWh value against its plant and type.

    Per (plant, type), one aggregate with a quantile sketch gives the
    quartiles and median.  Per reading:
    ``robust_z = (kwh - median) / (IQR / 1.349)`` (null when the IQR is 0),
    ``log10_ratio = log10(|kwh| / |median|)`` to catch mis-scaled meters,
    and a ``flag``: ``negative``, ``scaled`` (more than 1.8 decades above the
    median), ``outlier`` (|robust_z| > 6) or ``normal``.  The statistics
    have one row per (plant, type) and are joined back once; adaptive
    execution broadcasts them when their measured size is small, else the
    join is a shuffle join with skew splitting.
    """
    keys = ["eining_heiti", "tegund_maelingar"]
    r = readings.where(F.col("gildi_kwh").isNotNull()).select("id", *keys, "timi", "gildi_kwh")
    stats = r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("group_readings"),
        F.percentile_approx("gildi_kwh", [0.25, 0.5, 0.75], accuracy).alias("q"),
    ).select(
        *keys,
        "group_readings",
        F.col("q")[1].alias("median_kwh"),
        (F.col("q")[2] - F.col("q")[0]).alias("iqr_kwh"),
    )
    scored = r.join(stats, keys)
    sigma = F.col("iqr_kwh") / F.lit(IQR_TO_SIGMA)
    z = (F.col("gildi_kwh") - F.col("median_kwh")) / F.nullif(sigma, F.lit(0.0))
    ratio = F.when(
        (F.col("gildi_kwh") != 0) & (F.col("median_kwh") != 0),
        F.log10(F.abs(F.col("gildi_kwh")) / F.abs(F.col("median_kwh"))),
    )
    flag = (
        F.when(F.col("gildi_kwh") < 0, F.lit("negative"))
        .when(ratio > F.lit(SCALE_DECADES), F.lit("scaled"))
        .when(F.abs(z) > F.lit(OUTLIER_Z), F.lit("outlier"))
        .otherwise(F.lit("normal"))
    )
    return scored.select(
        "id",
        *keys,
        "timi",
        "gildi_kwh",
        "group_readings",
        "median_kwh",
        "iqr_kwh",
        z.alias("robust_z"),
        ratio.alias("log10_ratio"),
        flag.alias("flag"),
    )


# DuckDB SQL stating what late_readings returns at its default delay, over
# a view named after the table; tests compare the job with it.
LATE_READINGS_SQL = """
WITH r AS (
  SELECT id, eining_heiti, timi,
         max(timi) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM meter_readings WHERE timi IS NOT NULL
)
SELECT id, eining_heiti, timi, newest_before,
       CAST(floor((epoch_us(newest_before) - epoch_us(timi)) / 1000000) AS BIGINT) AS lateness_seconds
FROM r
WHERE epoch_us(newest_before) - epoch_us(timi) > 86400000000
"""

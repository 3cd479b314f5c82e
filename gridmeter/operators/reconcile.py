"""Legacy-versus-normalised report reconciliation.

Both reports are small aggregates, so the comparison is a full outer join of
the two on the report key; only keys whose totals differ are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmeter.operators import measurements, reports


def _differ_relative(a: Column, b: Column, tolerance: float) -> Column:
    both_null = a.isNull() & b.isNull()
    one_null = a.isNull() | b.isNull()
    scale = F.greatest(F.abs(a), F.abs(b))
    return ~both_null & (one_null | (F.abs(a - b) > F.lit(tolerance) * scale))


def _differ_absolute(a: Column, b: Column, tolerance: float) -> Column:
    both_null = a.isNull() & b.isNull()
    one_null = a.isNull() | b.isNull()
    return ~both_null & (one_null | (F.abs(a - b) > F.lit(tolerance)))


def reconcile_totals(
    legacy: DataFrame,
    normalized: DataFrame,
    keys: list[str],
    tolerance: float = 1e-9,
) -> DataFrame:
    """Keys whose ``total_kwh`` differs between the two reports.

    Totals are equal when both are null or they differ by at most
    ``tolerance`` of the larger magnitude.  ``diff_kwh`` takes a missing or
    null side as 0.
    """
    left = legacy.select(*keys, F.col("total_kwh").alias("legacy_kwh"))
    right = normalized.select(*keys, F.col("total_kwh").alias("normalized_kwh"))
    joined = left.join(right, on=[left[k].eqNullSafe(right[k]) for k in keys], how="full")
    key_cols = [F.coalesce(left[k], right[k]).alias(k) for k in keys]
    a, b = F.col("legacy_kwh"), F.col("normalized_kwh")
    return joined.select(*key_cols, a, b).where(_differ_relative(a, b, tolerance)).select(
        *keys,
        "legacy_kwh",
        "normalized_kwh",
        (F.coalesce(a, F.lit(0.0)) - F.coalesce(b, F.lit(0.0))).alias("diff_kwh"),
    )


def reconcile_ratios(legacy: DataFrame, normalized: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Plants whose average loss ratios differ by more than ``tolerance`` (absolute)."""
    left = legacy.select(
        "power_plant_source",
        F.col("plant_to_substation_loss_ratio").alias("legacy_r1"),
        F.col("total_system_loss_ratio").alias("legacy_r2"),
    )
    right = normalized.select(
        "power_plant_source",
        F.col("plant_to_substation_loss_ratio").alias("normalized_r1"),
        F.col("total_system_loss_ratio").alias("normalized_r2"),
    )
    joined = left.join(right, "power_plant_source", "full")
    differs = _differ_absolute(F.col("legacy_r1"), F.col("normalized_r1"), tolerance) | _differ_absolute(
        F.col("legacy_r2"), F.col("normalized_r2"), tolerance
    )
    return joined.where(differs).select(
        "power_plant_source", "legacy_r1", "normalized_r1", "legacy_r2", "normalized_r2"
    )


def _totals_sql(legacy_sql: str, normalized_sql: str, keys: list[str]) -> str:
    on = " AND ".join(f"l.{k} = n.{k}" for k in keys)
    key_cols = ", ".join(f"coalesce(l.{k}, n.{k}) AS {k}" for k in keys)
    return f"""
WITH l AS ({legacy_sql}), n AS ({normalized_sql})
SELECT {key_cols}, l.total_kwh AS legacy_kwh, n.total_kwh AS normalized_kwh,
       coalesce(l.total_kwh, 0) - coalesce(n.total_kwh, 0) AS diff_kwh
FROM l FULL OUTER JOIN n ON {on}
WHERE NOT (l.total_kwh IS NULL AND n.total_kwh IS NULL)
  AND (l.total_kwh IS NULL OR n.total_kwh IS NULL
       OR abs(l.total_kwh - n.total_kwh) > 1e-9 * greatest(abs(l.total_kwh), abs(n.total_kwh)))
"""


def _ratios_sql(legacy_sql: str, normalized_sql: str) -> str:
    def differ(a: str, b: str) -> str:
        return f"(NOT ({a} IS NULL AND {b} IS NULL) AND ({a} IS NULL OR {b} IS NULL OR abs({a} - {b}) > 1e-9))"

    return f"""
WITH l AS ({legacy_sql}), n AS ({normalized_sql})
SELECT coalesce(l.power_plant_source, n.power_plant_source) AS power_plant_source,
       l.plant_to_substation_loss_ratio AS legacy_r1, n.plant_to_substation_loss_ratio AS normalized_r1,
       l.total_system_loss_ratio AS legacy_r2, n.total_system_loss_ratio AS normalized_r2
FROM l FULL OUTER JOIN n ON l.power_plant_source = n.power_plant_source
WHERE {differ('l.plant_to_substation_loss_ratio', 'n.plant_to_substation_loss_ratio')}
   OR {differ('l.total_system_loss_ratio', 'n.total_system_loss_ratio')}
"""


# DuckDB SQL stating what the reconciliations return at their default
# ranges, composed from the statements of the two reports they compare.
FLOW_RECONCILIATION_SQL = _totals_sql(
    reports.MONTHLY_ENERGY_FLOW_SQL,
    measurements.MONTHLY_ENERGY_FLOW_NORMALIZED_SQL,
    ["power_plant_source", "year", "month", "measurement_type"],
)
USAGE_RECONCILIATION_SQL = _totals_sql(
    reports.MONTHLY_COMPANY_USAGE_SQL,
    measurements.MONTHLY_COMPANY_USAGE_NORMALIZED_SQL,
    ["power_plant_source", "year", "month", "customer_name"],
)
LOSS_RATIO_RECONCILIATION_SQL = _ratios_sql(
    reports.MONTHLY_PLANT_LOSS_RATIOS_SQL, measurements.MONTHLY_PLANT_LOSS_RATIOS_NORMALIZED_SQL
)

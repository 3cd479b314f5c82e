"""Station link chains: follow each station's single outgoing link to the end.

Stations form a graph with at most one outgoing link per node.  Chains are
resolved by pointer jumping: every round joins the frontier with itself so
that each station's pointer skips twice as far, which needs about log2 of
the longest chain rounds instead of one round per hop.  A station whose
pointer has not reached a station without link after enough rounds to cover
every station is on a loop or leads into one.  Each round is checkpointed
to the session's checkpoint folder, so lineage stays short and a lost
executor recomputes one round only.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.functions.joins import maybe_broadcast
from gridmeter.functions.lineage import materialize_required
from gridmeter.operators import entities, measurements, reports


def link_chains(stations: DataFrame, links: DataFrame, row_bound: int | None = None) -> DataFrame:
    """Root, hop count and loop flag of every station.

    ``stations`` has ``unit_id``; ``links`` has ``unit_id, linked_unit_id``
    (at most one per station, never to itself).  Result: ``unit_id,
    root_unit_id, hops, in_cycle``; root and hops are null on loops.
    """
    state = (
        stations.select("unit_id")
        .join(links.select("unit_id", "linked_unit_id"), "unit_id", "left")
        .select(
            "unit_id",
            F.coalesce(F.col("linked_unit_id"), F.col("unit_id")).alias("ptr"),
            F.when(F.col("linked_unit_id").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("hops"),
            F.col("linked_unit_id").isNull().alias("done"),
        )
    )
    state = materialize_required(state)
    n = state.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2))) + 1)
    for _ in range(rounds):
        active = state.where(~F.col("done")).count()
        if active == 0:
            break
        nxt = state.select(
            F.col("unit_id").alias("v"),
            F.col("ptr").alias("v_ptr"),
            F.col("hops").alias("v_hops"),
            F.col("done").alias("v_done"),
        )
        joined = state.join(maybe_broadcast(nxt, row_bound), F.col("ptr") == F.col("v"), "left")
        moving = ~F.col("done")
        state = joined.select(
            "unit_id",
            F.when(moving, F.col("v_ptr")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(moving, F.col("hops") + F.col("v_hops")).otherwise(F.col("hops")).alias("hops"),
            F.when(moving, F.col("v_done")).otherwise(F.col("done")).alias("done"),
        )
        state = materialize_required(state)
    return state.select(
        "unit_id",
        F.when(F.col("done"), F.col("ptr")).alias("root_unit_id"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"),
        (~F.col("done")).alias("in_cycle"),
    )


def branch_losses(base: DataFrame, chains: DataFrame, stations: DataFrame, row_bound: int | None = None) -> DataFrame:
    """Monthly energy and loss ratios of all plants below each top station.

    ``base`` holds the base measurements, ``chains`` what ``link_chains`` gives.
    Plants on loops, or leading into one, form a branch without a root.  Energy
    is added up per plant before it is rolled up, so a branch that holds most
    readings moves only one row per plant and month.
    """
    per_plant = reports.plant_losses(
        base.select(
            F.col("plant_unit_id").alias("plant"), F.col("maeling_type").alias("kind"), "timi", F.col("gildi_kwh").alias("kwh")
        )
    ).withColumnRenamed("power_plant_source", "unit_id")
    roots = chains.join(
        maybe_broadcast(stations.select(F.col("unit_id").alias("root_unit_id"), F.col("heiti").alias("root_name")), row_bound),
        "root_unit_id",
        "left",
    )
    branches = per_plant.join(maybe_broadcast(roots, row_bound), "unit_id").groupBy("root_unit_id", "root_name", "year", "month")
    energy = ("total_production", "total_substation_input", "total_withdrawal")
    return reports.with_loss_ratios(branches.agg(*[F.sum(c).alias(c) for c in energy]))


def branch_losses_sql(chains_sql: str, stations_sql: str, base_sql: str) -> str:
    """DuckDB SQL stating what ``branch_losses`` returns."""
    return f"""
WITH totals AS (
  SELECT c.root_unit_id, s.heiti AS root_name, CAST(year(b.timi) AS INTEGER) AS year, CAST(month(b.timi) AS INTEGER) AS month,
         coalesce(sum(b.gildi_kwh) FILTER (WHERE b.maeling_type = 'Framleiðsla'), 0) AS p,
         coalesce(sum(b.gildi_kwh) FILTER (WHERE b.maeling_type = 'Innmötun'), 0) AS i,
         coalesce(sum(b.gildi_kwh) FILTER (WHERE b.maeling_type = 'Úttekt'), 0) AS w
  FROM ({base_sql}) b
  JOIN ({chains_sql}) c ON c.unit_id = b.plant_unit_id
  LEFT JOIN ({stations_sql}) s ON s.unit_id = c.root_unit_id
  GROUP BY ALL
)
SELECT root_unit_id, root_name, year, month, p, i, w, (p - i) / nullif(p, 0), (p - w) / nullif(p, 0) FROM totals"""


def link_chains_sql(stations_sql: str, links_sql: str) -> str:
    """DuckDB SQL stating what ``link_chains`` returns, walking links one hop at a time.

    ``stations_sql`` and ``links_sql`` are statements returning the accepted
    stations (``unit_id``) and their links (``unit_id, linked_unit_id``).
    """
    return f"""
WITH RECURSIVE st AS ({stations_sql}),
lk AS ({links_sql}),
walk(start_id, cur, hops) AS (
  SELECT unit_id, unit_id, 0 FROM st
  UNION ALL
  SELECT w.start_id, l.linked_unit_id, w.hops + 1
  FROM walk w JOIN lk l ON l.unit_id = w.cur
  WHERE w.hops < (SELECT count(*) FROM st)
),
ends AS (
  SELECT w.start_id, w.cur, w.hops FROM walk w
  WHERE w.cur NOT IN (SELECT unit_id FROM lk)
)
SELECT st.unit_id,
       e.cur AS root_unit_id,
       CAST(e.hops AS INTEGER) AS hops,
       e.cur IS NULL AS in_cycle
FROM st LEFT JOIN ends e ON e.start_id = st.unit_id
"""


# DuckDB SQL of station_link_chains over the legacy tables: the chain walk
# over the accepted stations and their links.
STATION_LINK_CHAINS_SQL = link_chains_sql(entities.STATIONS_SQL, entities.STATION_LINKS_SQL)

GRID_BRANCH_LOSSES_SQL = branch_losses_sql(STATION_LINK_CHAINS_SQL, entities.STATIONS_SQL, measurements.MEASUREMENTS_BASE_SQL)

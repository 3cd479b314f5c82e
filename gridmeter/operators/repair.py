"""Readings that were lost to a name's spelling, and the names they mean.

Two names are alike when only letter case, white space at either end or the
encoding of accents tells them apart.  A name that the store doesn't know
becomes the one it is alike to; if there are several, it stays as it is.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmeter.functions.joins import lookup_join
from gridmeter.operators import measurements
from gridmeter.schemas import MEASUREMENT_TYPES, PRODUCTION

#: A reading can only rise in this order.
STATUSES = ("refused", "base_only", "ok")


def alike(name: str) -> str:
    """What all names alike to ``name`` have in common."""
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", name.strip()).casefold())


def alike_key(column: str) -> Column:
    """``alike`` of a column, computed in batches; null for null."""

    @F.pandas_udf(T.StringType())
    def key(names: pd.Series) -> pd.Series:
        return names.map(alike, na_action="ignore")

    return key(F.col(column))


def _known_names(names: DataFrame) -> DataFrame:
    """For each key that fits one distinct name: that name."""
    keyed = names.select("heiti", alike_key("heiti").alias("key"), (F.col("station_id").isNotNull()).alias("station"), "is_owner")

    def only(which: str) -> Column:
        return F.when(F.count_if(which) == 1, F.min(F.when(F.col(which), F.col("heiti"))))

    return keyed.groupBy("key").agg(only("station").alias("station"), only("is_owner").alias("owner"))


def repaired_readings(readings: DataFrame, names: DataFrame, names_bound: int | None = None) -> DataFrame:
    """``readings`` with names and types replaced by the ones they are alike to.

    ``names`` is the directory of stations and owners.  Production is sent by
    owners, everything else by stations.  Nulls stay null.
    """
    columns = ("eining_heiti", "tegund_maelingar", "sendandi_maelingar", "notandi_heiti")
    known = _known_names(names)
    found = readings.select("*", *[alike_key(c).alias(f"{c}_key") for c in columns])
    for column in ("eining_heiti", "sendandi_maelingar", "notandi_heiti"):
        fitting = known.select(
            F.col("key").alias(f"{column}_key"), F.col("station").alias(f"{column}_station"), F.col("owner").alias(f"{column}_owner")
        )
        found = lookup_join(found, fitting, f"{column}_key", "left", names_bound)
    kind = F.col("tegund_maelingar")
    for word in MEASUREMENT_TYPES:
        kind = F.when(F.col("tegund_maelingar_key") == F.lit(alike(word)), F.lit(word)).otherwise(kind)
    # A name that is known byte for byte is either the only one that fits, or one of several and stays.
    sender = F.when(kind == F.lit(PRODUCTION), F.col("sendandi_maelingar_owner")).otherwise(F.col("sendandi_maelingar_station"))
    return found.withColumns(
        {
            "eining_heiti": F.coalesce("eining_heiti_station", "eining_heiti"),
            "sendandi_maelingar": F.coalesce(sender, "sendandi_maelingar"),
            "notandi_heiti": F.coalesce("notandi_heiti_owner", "notandi_heiti"),
            "tegund_maelingar": kind,
        }
    ).select(readings.columns)


def risen_readings(readings: DataFrame, names: DataFrame, names_bound: int | None = None) -> DataFrame:
    """Classified readings whose status rises once their names are repaired, with their ``old_status``."""
    repaired = measurements.classify_by_names(repaired_readings(readings, names, names_bound), names, names_bound)
    rank = F.array(*map(F.lit, STATUSES))
    old = readings.select("id", "old_status")
    risen = F.array_position(rank, F.col("status")) > F.array_position(rank, F.col("old_status"))
    return repaired.join(old, "id").where(risen)


# DuckDB SQL stating which readings rise, and to what.
_ALIKE = "nfc_normalize(lower(nfc_normalize(trim({0}, E' \\t\\r\\n\\f\\v'))))"
MIGRATION_REPAIR_SQL = f"""
WITH {measurements.NAME_DIRECTORY_CTE},
old AS ({measurements.MEASUREMENT_MIGRATION_STATUS_SQL}),
stations_alike AS (
  SELECT {_ALIKE.format("heiti")} AS key, min(heiti) AS name FROM station_names GROUP BY key HAVING count(*) = 1
),
owners_alike AS (
  SELECT {_ALIKE.format("heiti")} AS key, min(heiti) AS name FROM owner_names GROUP BY key HAVING count(*) = 1
),
typed_alike AS (
  SELECT r.*, coalesce(t.word, r.tegund_maelingar) AS word
  FROM meter_readings r
  LEFT JOIN (VALUES ('Framleiðsla'), ('Innmötun'), ('Úttekt')) t (word)
    ON {_ALIKE.format("t.word")} = {_ALIKE.format("r.tegund_maelingar")}
),
repaired AS (
  SELECT r.id, coalesce(p.name, r.eining_heiti) AS eining_heiti, r.word AS tegund_maelingar,
         coalesce(CASE WHEN r.word = 'Framleiðsla' THEN o.name ELSE s.name END, r.sendandi_maelingar) AS sendandi_maelingar,
         r.timi, r.gildi_kwh, coalesce(c.name, r.notandi_heiti) AS notandi_heiti
  FROM typed_alike r
  LEFT JOIN stations_alike p ON p.key = {_ALIKE.format("r.eining_heiti")}
  LEFT JOIN stations_alike s ON s.key = {_ALIKE.format("r.sendandi_maelingar")}
  LEFT JOIN owners_alike o ON o.key = {_ALIKE.format("r.sendandi_maelingar")}
  LEFT JOIN owners_alike c ON c.key = {_ALIKE.format("r.notandi_heiti")}
),
new AS ({measurements.MEASUREMENT_MIGRATION_STATUS_SQL.replace("meter_readings", "repaired")})
SELECT n.id, o.status AS old_status, n.status AS new_status, r.eining_heiti AS plant_name, n.kind,
       r.sendandi_maelingar AS sender_name, r.notandi_heiti AS customer_name
FROM new n JOIN old o ON o.id = n.id JOIN repaired r ON r.id = n.id
WHERE list_position(['refused', 'base_only', 'ok'], n.status) > list_position(['refused', 'base_only', 'ok'], o.status)"""

"""Measurement phase of the legacy-to-normalised migration.

Every legacy reading is classified in one pass: three lookups against a
name directory built from the accepted stations and the owner names give
its plant, its sender (a station or an owner) and its customer.  The
directory has one row per name, so a duplicated station name never
multiplies readings; it is broadcast when its proven bound (rows of both
registers) is small, otherwise the lookups are shuffle joins that adaptive
execution splits for hot plants.

The status of a reading decides what is written:

* ``ok``: a base row and its subtype row (withdrawal, feed-in or production);
* ``base_only``: a base row without subtype (unknown sender or type word);
* ``refused``: nothing but a quarantine row with the reason.

Base table, subtype tables, wide view, orphan audit and the normalised
reports are all projections of the one classified frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmeter.functions.joins import lookup_join, shared_dimension
from gridmeter.functions.text import char_length, strip_ws
from gridmeter.operators.entities import owner_names, station_directory
from gridmeter.schemas import (
    FEED_IN,
    KIND_PLANT,
    KIND_SUBSTATION,
    MEASUREMENT_TYPES,
    NAME_MAX,
    PRODUCTION,
    TYPE_MAX,
    WITHDRAWAL,
)


def name_directory(units: DataFrame, users: DataFrame) -> DataFrame:
    """One row per station or owner name of the registers (see ``_directory``); owners have no ids yet."""
    owners = (
        owner_names(units, users)
        .where(char_length("heiti") <= NAME_MAX)
        .select("heiti", F.lit(None).cast("bigint").alias("owner_id"), F.lit(True).alias("is_owner"))
    )
    return _directory(station_directory(units), owners)


def stored_directory(stations: DataFrame, owners: DataFrame) -> DataFrame:
    """One row per station or owner name of the written station and owner tables, with the owners' ids."""
    named = stations.groupBy("heiti").agg(
        F.min("unit_id").alias("station_id"), F.min_by("kind", "unit_id").alias("station_kind")
    )
    return _directory(named, owners.select("heiti", F.col("id").alias("owner_id"), F.lit(True).alias("is_owner")))


def _directory(stations: DataFrame, owners: DataFrame) -> DataFrame:
    """``heiti, station_id, station_kind, is_owner, owner_id``, one row per name."""
    return stations.join(owners, "heiti", "full").select(
        "heiti",
        "station_id",
        "station_kind",
        F.coalesce(F.col("is_owner"), F.lit(False)).alias("is_owner"),
        "owner_id",
    )


def _status(rules: list[tuple[Column, str, str | None]], default: tuple[str, str | None]) -> tuple[Column, Column]:
    status = F.lit(default[0])
    reason = F.lit(default[1]).cast("string")
    for cond, st, rs in reversed(rules):
        status = F.when(cond, F.lit(st)).otherwise(status)
        reason = F.when(cond, F.lit(rs).cast("string")).otherwise(reason)
    return status, reason


def resolve_names(rows: DataFrame, directory: DataFrame, directory_bound: int | None = None) -> DataFrame:
    """Add the name lookups of a reading or upload record.

    Byte-exact, untrimmed lookups of ``eining_heiti`` (plant),
    ``sendandi_maelingar`` (sender: station or owner) and ``notandi_heiti``
    (customer: owner) against the name directory, which is built once for
    the three lookups.  Adds ``plant_unit_id, plant_kind, sender_unit_id,
    sender_kind, sender_is_owner, sender_owner_id, customer_is_owner,
    customer_owner_id``.
    """
    directory = shared_dimension(directory, directory_bound)
    plants = directory.where(F.col("station_id").isNotNull()).select(
        F.col("heiti").alias("eining_heiti"),
        F.col("station_id").alias("plant_unit_id"),
        F.col("station_kind").alias("plant_kind"),
    )
    senders = directory.select(
        F.col("heiti").alias("sendandi_maelingar"),
        F.col("station_id").alias("sender_unit_id"),
        F.col("station_kind").alias("sender_kind"),
        F.col("is_owner").alias("sender_is_owner"),
        F.col("owner_id").alias("sender_owner_id"),
    )
    customers = directory.where("is_owner").select(
        F.col("heiti").alias("notandi_heiti"),
        F.lit(True).alias("customer_is_owner"),
        F.col("owner_id").alias("customer_owner_id"),
    )
    r = lookup_join(rows, plants, "eining_heiti", "left", directory_bound)
    r = lookup_join(r, senders, "sendandi_maelingar", "left", directory_bound)
    return lookup_join(r, customers, "notandi_heiti", "left", directory_bound)


def classify_readings(
    readings: DataFrame,
    units: DataFrame,
    users: DataFrame,
    directory_bound: int | None = None,
) -> DataFrame:
    """Every legacy reading with its resolved ids, trimmed kind, status and reason, by the raw registers."""
    return classify_by_names(readings, name_directory(units, users), directory_bound)


def classify_by_names(readings: DataFrame, directory: DataFrame, directory_bound: int | None = None) -> DataFrame:
    """Every legacy reading with its resolved ids, trimmed kind, status and reason, by a name directory."""
    r = readings.select(
        "id",
        "eining_heiti",
        "tegund_maelingar",
        "sendandi_maelingar",
        "timi",
        "gildi_kwh",
        "notandi_heiti",
        F.coalesce(strip_ws("tegund_maelingar"), F.lit("")).alias("kind"),
    )
    r = resolve_names(r, directory, directory_bound)

    kind = F.col("kind")
    no_sender_station = F.col("sender_unit_id").isNull()
    sender_not_sub = F.coalesce(F.col("sender_kind"), F.lit("")) != F.lit(KIND_SUBSTATION)
    customer_unknown = F.col("customer_is_owner").isNull()
    sender_owner = F.coalesce(F.col("sender_is_owner"), F.lit(False))
    is_w, is_f, is_p = kind == F.lit(WITHDRAWAL), kind == F.lit(FEED_IN), kind == F.lit(PRODUCTION)
    status, reason = _status(
        [
            (F.col("plant_unit_id").isNull(), "refused", "unknown_plant"),
            (F.coalesce(F.col("plant_kind"), F.lit("")) != F.lit(KIND_PLANT), "refused", "not_a_plant"),
            (F.col("timi").isNull(), "refused", "time_null"),
            (F.col("gildi_kwh").isNull(), "refused", "kwh_null"),
            (char_length(kind) > TYPE_MAX, "refused", "type_length"),
            (is_w & no_sender_station, "base_only", None),
            (is_w & sender_not_sub, "refused", "sender_not_substation"),
            (is_w & customer_unknown, "refused", "customer_unknown"),
            (is_w, "ok", None),
            (is_f & no_sender_station, "base_only", None),
            (is_f & sender_not_sub, "refused", "sender_not_substation"),
            (is_f, "ok", None),
            (is_p & sender_owner, "ok", None),
        ],
        ("base_only", None),
    )
    return r.select(
        "id",
        "eining_heiti",
        "tegund_maelingar",
        "kind",
        "sendandi_maelingar",
        "timi",
        "gildi_kwh",
        "notandi_heiti",
        "plant_unit_id",
        "sender_unit_id",
        "sender_owner_id",
        "customer_owner_id",
        status.alias("status"),
        reason.alias("reason"),
    )


def migration_status(classified: DataFrame) -> DataFrame:
    """``id, kind, status, reason`` of every reading."""
    return classified.select("id", "kind", "status", "reason")


def loaded_readings(classified: DataFrame) -> DataFrame:
    """Readings that get a base row."""
    return classified.where(F.col("status").isin("ok", "base_only"))


def base_measurements(classified: DataFrame) -> DataFrame:
    """The base measurement table: every reading that is loaded."""
    return loaded_readings(classified).select(
        "id",
        "plant_unit_id",
        F.col("eining_heiti").alias("plant_name"),
        "timi",
        "gildi_kwh",
        F.col("kind").alias("maeling_type"),
    )


def _ok(classified: DataFrame, kind: str) -> DataFrame:
    return classified.where((F.col("status") == F.lit("ok")) & (F.col("kind") == F.lit(kind)))


def withdrawals(classified: DataFrame) -> DataFrame:
    """Withdrawal subtype rows: sending substation and customer (an owner)."""
    return _ok(classified, WITHDRAWAL).select(
        "id",
        "sender_unit_id",
        F.col("sendandi_maelingar").alias("sender_name"),
        F.col("notandi_heiti").alias("customer_name"),
    )


def feed_ins(classified: DataFrame) -> DataFrame:
    """Feed-in subtype rows: the receiving substation."""
    return _ok(classified, FEED_IN).select(
        "id",
        "sender_unit_id",
        F.col("sendandi_maelingar").alias("sender_name"),
    )


def productions(classified: DataFrame) -> DataFrame:
    """Production subtype rows: the reporting owner."""
    return _ok(classified, PRODUCTION).select("id", F.col("sendandi_maelingar").alias("owner_name"))


def refused_readings(classified: DataFrame) -> DataFrame:
    """The measurement quarantine: refused readings with their reason."""
    return classified.where(F.col("status") == F.lit("refused")).select(
        "id",
        "eining_heiti",
        "tegund_maelingar",
        "sendandi_maelingar",
        "timi",
        "gildi_kwh",
        "notandi_heiti",
        "reason",
    )


def _subtype() -> Column:
    ok = F.col("status") == F.lit("ok")
    kind = F.col("kind")
    return (
        F.when(ok & (kind == F.lit(WITHDRAWAL)), F.lit("withdrawal"))
        .when(ok & (kind == F.lit(FEED_IN)), F.lit("feed_in"))
        .when(ok & (kind == F.lit(PRODUCTION)), F.lit("production"))
    )


def measurements_wide(classified: DataFrame) -> DataFrame:
    """Each base measurement with its subtype, sender name and customer name."""
    sub = _subtype()
    return loaded_readings(classified).select(
        "id",
        F.col("eining_heiti").alias("plant_name"),
        "timi",
        "gildi_kwh",
        F.col("kind").alias("maeling_type"),
        sub.alias("subtype"),
        F.when(sub.isNotNull(), F.col("sendandi_maelingar")).alias("sender_name"),
        F.when(sub == F.lit("withdrawal"), F.col("notandi_heiti")).alias("customer_name"),
    )


def all_measurements(classified: DataFrame) -> DataFrame:
    """The all-measurements view: plant name, time, kWh and type of every base row."""
    return loaded_readings(classified).select(
        F.col("eining_heiti").alias("heiti"),
        "timi",
        "gildi_kwh",
        F.col("kind").alias("maeling_type"),
    )


def orphan_measurements(classified: DataFrame) -> DataFrame:
    """Base rows without subtype and why: an unknown type word or an unknown sender."""
    return classified.where(F.col("status") == F.lit("base_only")).select(
        "id",
        "kind",
        F.when(F.col("kind").isin(PRODUCTION, FEED_IN, WITHDRAWAL), F.lit("unknown_sender"))
        .otherwise(F.lit("unknown_type"))
        .alias("cause"),
    )


def normalized_named(classified: DataFrame) -> DataFrame:
    """Base rows under the report column names; customers only on withdrawal subtype rows."""
    return loaded_readings(classified).select(
        F.col("eining_heiti").alias("plant"),
        F.col("kind").alias("kind"),
        "timi",
        F.col("gildi_kwh").alias("kwh"),
        F.when(_subtype() == F.lit("withdrawal"), F.col("notandi_heiti")).alias("customer"),
    )


def substation_monthly_flow(classified: DataFrame) -> DataFrame:
    """Per substation and month: feed-in received and withdrawal sent on.

    Built from the migrated feed-in and withdrawal rows (their sender is a
    substation).  ``net_kwh`` is feed-in minus withdrawal, the energy the
    substation passed on or lost; ``readings`` counts both kinds.
    """
    rows = classified.where(
        (F.col("status") == F.lit("ok")) & F.col("kind").isin(FEED_IN, WITHDRAWAL)
    )
    feed = F.when(F.col("kind") == F.lit(FEED_IN), F.col("gildi_kwh")).otherwise(F.lit(0.0))
    taken = F.when(F.col("kind") == F.lit(WITHDRAWAL), F.col("gildi_kwh")).otherwise(F.lit(0.0))
    return (
        rows.groupBy(
            F.col("sender_unit_id").alias("substation_unit_id"),
            F.year("timi").cast("int").alias("year"),
            F.month("timi").cast("int").alias("month"),
        )
        .agg(
            F.min("sendandi_maelingar").alias("substation_name"),
            F.sum(feed).alias("feed_in_kwh"),
            F.sum(taken).alias("withdrawal_kwh"),
            F.count(F.lit(1)).alias("readings"),
        )
        .withColumn("net_kwh", F.col("feed_in_kwh") - F.col("withdrawal_kwh"))
        .select(
            "substation_unit_id",
            "substation_name",
            "year",
            "month",
            "feed_in_kwh",
            "withdrawal_kwh",
            "net_kwh",
            "readings",
        )
    )


def substation_loss_ratios(classified: DataFrame) -> DataFrame:
    """Per substation and month, the share of the fed-in energy that is not withdrawn from it."""
    fed, taken = F.col("feed_in_kwh"), F.col("withdrawal_kwh")
    return substation_monthly_flow(classified).select(
        "substation_unit_id",
        "substation_name",
        "year",
        "month",
        fed.alias("total_feed_in"),
        taken.alias("total_withdrawal"),
        ((fed - taken) / F.nullif(fed, F.lit(0.0))).alias("loss_ratio"),
    )


def owner_monthly_production(classified: DataFrame) -> DataFrame:
    """Energy of the production rows per reporting owner and month."""
    return (
        _ok(classified, PRODUCTION)
        .groupBy(
            F.col("sendandi_maelingar").alias("owner_name"),
            F.year("timi").cast("int").alias("year"),
            F.month("timi").cast("int").alias("month"),
        )
        .agg(F.sum("gildi_kwh").alias("total_kwh"))
    )


def missing_periods(base: DataFrame) -> DataFrame:
    """Runs of whole months in which a plant has no measurement of one of the three types.

    Only months between a plant's first and last measurement count.  Readings
    shrink to one row per plant, type and month before anything is compared.
    """
    month = F.trunc(F.col("timi").cast("date"), "month")
    kinds = F.collect_set(F.when(F.col("maeling_type").isin(*MEASUREMENT_TYPES), F.col("maeling_type")))
    months = base.groupBy("plant_unit_id", "plant_name", month.alias("month")).agg(kinds.alias("kinds"))
    # A plant has some hundred months at most, so a plant is never too much for one task.
    plants = months.groupBy("plant_unit_id", "plant_name").agg(
        F.min("month").alias("first"), F.max("month").alias("last"), F.collect_list(F.struct("month", "kinds")).alias("held")
    )
    each = plants.select("*", F.explode(F.array(*map(F.lit, MEASUREMENT_TYPES))).alias("measurement_type"))
    present = F.transform(
        F.filter("held", lambda m: F.array_contains(m["kinds"], F.col("measurement_type"))), lambda m: m["month"]
    )
    # The months around each gap: those with a measurement, and the ones just outside the span.
    edges = F.array_sort(F.concat(F.array(F.add_months("first", -1), F.add_months("last", 1)), present))
    gaps = each.withColumn("edges", edges).select(
        "plant_unit_id",
        "plant_name",
        "measurement_type",
        F.explode(F.arrays_zip(F.col("edges").alias("before"), F.slice("edges", 2, F.size("edges")).alias("after"))).alias("gap"),
    )
    first, last = F.add_months("gap.before", 1), F.add_months("gap.after", -1)
    length = F.months_between(last, first).cast("int") + 1
    return gaps.where(first <= last).select(
        "plant_unit_id", "plant_name", "measurement_type", first.alias("first_month"), last.alias("last_month"), length.alias("months")
    )


# DuckDB SQL stating what the measurement-phase jobs return, over views
# named after the tables; tests compare the jobs with it.
NAME_DIRECTORY_CTE = """
owner_names AS (
  SELECT DISTINCT eigandi AS heiti
  FROM (SELECT eigandi FROM plant_units UNION ALL SELECT eigandi FROM registered_users)
  WHERE eigandi IS NOT NULL AND length(eigandi) <= 100
),
accepted AS (
  SELECT * FROM plant_units
  WHERE length(heiti) <= 100 AND tegund_stod IS NOT NULL AND length(tegund_stod) <= 100
    AND eigandi IN (SELECT heiti FROM owner_names)
    AND ar_uppsett BETWEEN 1 AND 9999
    AND try(make_date(ar_uppsett, coalesce(nullif(manudir_uppsett, 0), 1), coalesce(nullif(dagur_uppsett, 0), 1))) IS NOT NULL
    AND x_hnit IS NOT NULL AND y_hnit IS NOT NULL
),
station_names AS (SELECT heiti, min(id) AS sid, arg_min(tegund, id) AS skind FROM accepted GROUP BY heiti)"""

_CLASSIFIED_CTE = NAME_DIRECTORY_CTE + """,
typed AS (
  SELECT r.*, coalesce(trim(r.tegund_maelingar, E' \\t\\r\\n'), '') AS kind,
         p.sid AS plant_id, p.skind AS plant_kind, s.sid AS sender_id, s.skind AS sender_kind,
         r.sendandi_maelingar IN (SELECT heiti FROM owner_names) AS sender_owner,
         r.notandi_heiti IN (SELECT heiti FROM owner_names) AS customer_owner
  FROM meter_readings r
  LEFT JOIN station_names p ON p.heiti = r.eining_heiti
  LEFT JOIN station_names s ON s.heiti = r.sendandi_maelingar
),
classified AS (
  SELECT *,
    CASE WHEN plant_id IS NULL THEN 'unknown_plant'
         WHEN plant_kind <> 'virkjun' THEN 'not_a_plant'
         WHEN timi IS NULL THEN 'time_null'
         WHEN gildi_kwh IS NULL THEN 'kwh_null'
         WHEN length(kind) > 50 THEN 'type_length'
         WHEN kind IN ('Úttekt', 'Innmötun') AND sender_id IS NOT NULL AND sender_kind <> 'stod' THEN 'sender_not_substation'
         WHEN kind = 'Úttekt' AND sender_id IS NOT NULL AND coalesce(customer_owner, false) = false THEN 'customer_unknown'
    END AS reason,
    CASE WHEN kind = 'Úttekt' AND sender_id IS NOT NULL THEN 'withdrawal'
         WHEN kind = 'Innmötun' AND sender_id IS NOT NULL THEN 'feed_in'
         WHEN kind = 'Framleiðsla' AND sender_owner THEN 'production'
    END AS sub
  FROM typed
),
statused AS (
  SELECT *, CASE WHEN reason IS NOT NULL THEN 'refused' WHEN sub IS NOT NULL THEN 'ok' ELSE 'base_only' END AS status
  FROM classified
)"""

MEASUREMENT_MIGRATION_STATUS_SQL = "WITH" + _CLASSIFIED_CTE + "\nSELECT id, kind, status, reason FROM statused"

MEASUREMENTS_BASE_SQL = (
    "WITH" + _CLASSIFIED_CTE
    + """
SELECT id, plant_id AS plant_unit_id, eining_heiti AS plant_name, timi, gildi_kwh, kind AS maeling_type
FROM statused WHERE status <> 'refused'"""
)

WITHDRAWALS_SQL = (
    "WITH" + _CLASSIFIED_CTE
    + """
SELECT id, sender_id AS sender_unit_id, sendandi_maelingar AS sender_name, notandi_heiti AS customer_name
FROM statused WHERE status = 'ok' AND kind = 'Úttekt'"""
)

FEED_INS_SQL = (
    "WITH" + _CLASSIFIED_CTE
    + """
SELECT id, sender_id AS sender_unit_id, sendandi_maelingar AS sender_name
FROM statused WHERE status = 'ok' AND kind = 'Innmötun'"""
)

PRODUCTIONS_SQL = (
    "WITH" + _CLASSIFIED_CTE
    + "\nSELECT id, sendandi_maelingar AS owner_name FROM statused WHERE status = 'ok' AND kind = 'Framleiðsla'"
)

MEASUREMENTS_WIDE_SQL = (
    "WITH" + _CLASSIFIED_CTE
    + """
SELECT id, eining_heiti AS plant_name, timi, gildi_kwh, kind AS maeling_type,
       CASE WHEN status = 'ok' THEN sub END AS subtype,
       CASE WHEN status = 'ok' THEN sendandi_maelingar END AS sender_name,
       CASE WHEN status = 'ok' AND sub = 'withdrawal' THEN notandi_heiti END AS customer_name
FROM statused WHERE status <> 'refused'"""
)

ALL_MEASUREMENTS_SQL = (
    "WITH" + _CLASSIFIED_CTE
    + "\nSELECT eining_heiti AS heiti, timi, gildi_kwh, kind AS maeling_type FROM statused WHERE status <> 'refused'"
)

ORPHAN_MEASUREMENTS_SQL = (
    "WITH" + _CLASSIFIED_CTE
    + """
SELECT id, kind,
       CASE WHEN kind IN ('Framleiðsla', 'Innmötun', 'Úttekt') THEN 'unknown_sender' ELSE 'unknown_type' END AS cause
FROM statused WHERE status = 'base_only'"""
)

MONTHLY_ENERGY_FLOW_NORMALIZED_SQL = (
    "WITH" + _CLASSIFIED_CTE
    + """
SELECT eining_heiti AS power_plant_source,
       CAST(EXTRACT(year FROM timi) AS INTEGER) AS year,
       CAST(EXTRACT(month FROM timi) AS INTEGER) AS month,
       kind AS measurement_type,
       CAST(SUM(gildi_kwh) AS DOUBLE) AS total_kwh
FROM statused
WHERE status <> 'refused'
  AND timi BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00'
GROUP BY 1, 2, 3, 4"""
)

MONTHLY_COMPANY_USAGE_NORMALIZED_SQL = (
    "WITH" + _CLASSIFIED_CTE
    + """
SELECT eining_heiti AS power_plant_source,
       CAST(EXTRACT(year FROM timi) AS INTEGER) AS year,
       CAST(EXTRACT(month FROM timi) AS INTEGER) AS month,
       notandi_heiti AS customer_name,
       CAST(SUM(gildi_kwh) AS DOUBLE) AS total_kwh
FROM statused
WHERE status = 'ok' AND kind = 'Úttekt'
  AND timi BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00'
GROUP BY 1, 2, 3, 4"""
)

MONTHLY_PLANT_LOSSES_NORMALIZED_SQL = (
    "WITH" + _CLASSIFIED_CTE
    + """
SELECT eining_heiti AS power_plant_source,
       CAST(EXTRACT(year FROM timi) AS INTEGER) AS year,
       CAST(EXTRACT(month FROM timi) AS INTEGER) AS month,
       CAST(SUM(CASE WHEN kind = 'Framleiðsla' THEN gildi_kwh ELSE 0 END) AS DOUBLE) AS total_production,
       CAST(SUM(CASE WHEN kind = 'Innmötun' THEN gildi_kwh ELSE 0 END) AS DOUBLE) AS total_substation_input,
       CAST(SUM(CASE WHEN kind = 'Úttekt' THEN gildi_kwh ELSE 0 END) AS DOUBLE) AS total_withdrawal
FROM statused WHERE status <> 'refused'
GROUP BY 1, 2, 3"""
)

MONTHLY_PLANT_LOSS_RATIOS_NORMALIZED_SQL = (
    "WITH" + _CLASSIFIED_CTE
    + """,
losses AS (
  SELECT eining_heiti AS plant, EXTRACT(year FROM timi) AS y,
         SUM(CASE WHEN kind = 'Framleiðsla' THEN gildi_kwh ELSE 0 END) AS p,
         SUM(CASE WHEN kind = 'Innmötun' THEN gildi_kwh ELSE 0 END) AS f,
         SUM(CASE WHEN kind = 'Úttekt' THEN gildi_kwh ELSE 0 END) AS w
  FROM statused WHERE status <> 'refused'
  GROUP BY 1, 2, EXTRACT(month FROM timi)
)
SELECT plant AS power_plant_source,
       AVG((p - f) / NULLIF(p, 0)) AS plant_to_substation_loss_ratio,
       AVG((p - w) / NULLIF(p, 0)) AS total_system_loss_ratio
FROM losses WHERE y BETWEEN 2025 AND 2026
GROUP BY 1"""
)

SUBSTATION_MONTHLY_FLOW_SQL = (
    "WITH" + _CLASSIFIED_CTE
    + """
SELECT sender_id AS substation_unit_id, min(sendandi_maelingar) AS substation_name,
       CAST(EXTRACT(year FROM timi) AS INTEGER) AS year,
       CAST(EXTRACT(month FROM timi) AS INTEGER) AS month,
       CAST(SUM(CASE WHEN kind = 'Innmötun' THEN gildi_kwh ELSE 0 END) AS DOUBLE) AS feed_in_kwh,
       CAST(SUM(CASE WHEN kind = 'Úttekt' THEN gildi_kwh ELSE 0 END) AS DOUBLE) AS withdrawal_kwh,
       CAST(SUM(CASE WHEN kind = 'Innmötun' THEN gildi_kwh ELSE -gildi_kwh END) AS DOUBLE) AS net_kwh,
       count(*) AS readings
FROM statused WHERE status = 'ok' AND kind IN ('Innmötun', 'Úttekt')
GROUP BY 1, 3, 4"""
)

SUBSTATION_LOSS_RATIO_SQL = f"""
SELECT substation_unit_id, substation_name, year, month, feed_in_kwh AS total_feed_in, withdrawal_kwh AS total_withdrawal,
       (feed_in_kwh - withdrawal_kwh) / nullif(feed_in_kwh, 0) AS loss_ratio
FROM ({SUBSTATION_MONTHLY_FLOW_SQL})"""

OWNER_MONTHLY_PRODUCTION_SQL = f"""
SELECT p.owner_name, CAST(year(b.timi) AS INTEGER) AS year, CAST(month(b.timi) AS INTEGER) AS month, sum(b.gildi_kwh) AS total_kwh
FROM ({PRODUCTIONS_SQL}) p JOIN ({MEASUREMENTS_BASE_SQL}) b ON b.id = p.id
GROUP BY ALL"""

MISSING_MEASUREMENT_PERIODS_SQL = f"""
WITH base AS ({MEASUREMENTS_BASE_SQL}),
spans AS (
  SELECT plant_unit_id, plant_name, date_trunc('month', min(timi)) AS first, date_trunc('month', max(timi)) AS last
  FROM base GROUP BY ALL
),
wanted AS (
  SELECT s.plant_unit_id, s.plant_name, k.kind, unnest(generate_series(s.first, s.last, INTERVAL 1 MONTH)) AS month
  FROM spans s, (VALUES ('Framleiðsla'), ('Innmötun'), ('Úttekt')) k (kind)
),
missing AS (
  SELECT *, year(month) * 12 + month(month)
            - row_number() OVER (PARTITION BY plant_unit_id, kind ORDER BY month) AS run
  FROM wanted w
  WHERE NOT EXISTS (FROM base b WHERE b.plant_unit_id = w.plant_unit_id AND b.maeling_type = w.kind
                                      AND date_trunc('month', b.timi) = w.month)
)
SELECT plant_unit_id, plant_name, kind AS measurement_type, CAST(min(month) AS DATE) AS first_month,
       CAST(max(month) AS DATE) AS last_month, CAST(count(*) AS INTEGER) AS months
FROM missing GROUP BY plant_unit_id, plant_name, kind, run"""

"""Data-quality checks of the legacy tables against the normalised store's rules.

The normalised store enforces uniqueness, not-null, foreign-key, no-self-link
and length rules at write time; here each rule is a set-based job that lists
the legacy rows breaking it.  Checks over the readings run in one pass per
check: several findings of one row are emitted with ``explode`` over an
array of candidate findings, so the large table is scanned once, and name
lookups go through a one-row-per-name directory (broadcast when its bound is
small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmeter.functions.joins import lookup_join, shared_dimension
from gridmeter.functions.text import char_length, strip_ws
from gridmeter.schemas import (
    FEED_IN,
    ID_NUMBER_MAX,
    KIND_MAX,
    KIND_PLANT,
    KIND_SUBSTATION,
    NAME_MAX,
    PRODUCTION,
    TYPE_MAX,
    WITHDRAWAL,
)


def _explode_findings(df: DataFrame, findings: list[Column]) -> DataFrame:
    """One output row per non-null struct in ``findings``."""
    return df.select(F.explode(F.filter(F.array(*findings), lambda x: x.isNotNull())).alias("f")).select("f.*")


# ------------------------------------------------------------------ unique


def violations_unique(users: DataFrame) -> DataFrame:
    """Customer names and registration numbers held by two or more legacy rows."""

    def rule(name: str, column: str) -> DataFrame:
        return (
            users.groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("row_count") >= 2)
            .select(F.lit(name).alias("rule"), "value", "row_count", "ids")
        )

    return rule("customer_name", "heiti").unionByName(rule("customer_id_number", "kennitala"))


# ---------------------------------------------------------------- not null

NOT_NULL_COLUMNS = {
    "plant_units": ("tegund_stod", "eigandi", "ar_uppsett", "x_hnit", "y_hnit"),
    "registered_users": ("ar_stofnad", "x_hnit", "y_hnit"),
    "meter_readings": ("timi", "gildi_kwh"),
}


def _nulls(df: DataFrame, source: str, columns) -> DataFrame:
    findings = [
        F.when(
            F.col(c).isNull(),
            F.struct(F.lit(source).alias("source"), F.lit(c).alias("column_name"), F.col("id").alias("id")),
        )
        for c in columns
    ]
    return _explode_findings(df, findings)


def violations_not_null(units: DataFrame, users: DataFrame, readings: DataFrame) -> DataFrame:
    """Values that are null where the normalised store requires one."""
    return (
        _nulls(units, "plant_units", NOT_NULL_COLUMNS["plant_units"])
        .unionByName(_nulls(users, "registered_users", NOT_NULL_COLUMNS["registered_users"]))
        .unionByName(_nulls(readings, "meter_readings", NOT_NULL_COLUMNS["meter_readings"]))
    )


# ----------------------------------------------------------------- length

LENGTH_LIMITS = {
    "plant_units": (("heiti", NAME_MAX), ("tegund_stod", KIND_MAX), ("eigandi", NAME_MAX)),
    "registered_users": (("heiti", NAME_MAX), ("eigandi", NAME_MAX), ("kennitala", ID_NUMBER_MAX)),
    "meter_readings": (("tegund_maelingar", TYPE_MAX),),
}


def _lengths(df: DataFrame, source: str, limits, stripped: bool = False) -> DataFrame:
    findings = []
    for column, limit in limits:
        n = char_length(strip_ws(column) if stripped else F.col(column))
        findings.append(
            F.when(
                n > limit,
                F.struct(
                    F.lit(source).alias("source"),
                    F.lit(column).alias("column_name"),
                    F.col("id").alias("id"),
                    n.cast("int").alias("length"),
                ),
            )
        )
    return _explode_findings(df, findings)


def violations_length(units: DataFrame, users: DataFrame, readings: DataFrame) -> DataFrame:
    """Text values longer than the column limits, measured in characters."""
    return (
        _lengths(units, "plant_units", LENGTH_LIMITS["plant_units"])
        .unionByName(_lengths(users, "registered_users", LENGTH_LIMITS["registered_users"]))
        .unionByName(_lengths(readings, "meter_readings", LENGTH_LIMITS["meter_readings"], stripped=True))
    )


# ------------------------------------------------------------- foreign keys


def legacy_name_directory(units: DataFrame, users: DataFrame) -> DataFrame:
    """Per name in the legacy registers: is it a plant, a substation, any unit, an owner.

    Raw registers, no acceptance rules: ``heiti, is_plant, is_substation,
    is_unit, is_owner``.
    """
    unit_names = units.groupBy("heiti").agg(
        F.max((F.col("tegund") == F.lit(KIND_PLANT)).cast("int")).cast("boolean").alias("is_plant"),
        F.max((F.col("tegund") == F.lit(KIND_SUBSTATION)).cast("int")).cast("boolean").alias("is_substation"),
    )
    owner_rows = (
        units.select(F.col("eigandi").alias("heiti"))
        .unionByName(users.select(F.col("eigandi").alias("heiti")))
        .where(F.col("heiti").isNotNull())
        .distinct()
        .select("heiti", F.lit(True).alias("is_owner"))
    )
    return unit_names.join(owner_rows, "heiti", "full").select(
        "heiti",
        F.coalesce("is_plant", F.lit(False)).alias("is_plant"),
        F.coalesce("is_substation", F.lit(False)).alias("is_substation"),
        F.col("is_plant").isNotNull().alias("is_unit"),
        F.coalesce("is_owner", F.lit(False)).alias("is_owner"),
    )


def violations_fk(
    units: DataFrame,
    users: DataFrame,
    readings: DataFrame,
    directory_bound: int | None = None,
) -> DataFrame:
    """Name references that point to nothing of the right kind."""
    names = shared_dimension(legacy_name_directory(units, users), directory_bound)
    plant = names.select(F.col("heiti").alias("eining_heiti"), F.col("is_plant").alias("p_plant"))
    sender = names.select(
        F.col("heiti").alias("sendandi_maelingar"),
        F.col("is_substation").alias("s_sub"),
        F.col("is_owner").alias("s_owner"),
    )
    customer = names.where("is_owner").select(F.col("heiti").alias("notandi_heiti"), F.lit(True).alias("c_owner"))
    r = readings.select(
        "id", "eining_heiti", "sendandi_maelingar", "notandi_heiti", strip_ws("tegund_maelingar").alias("kind")
    )
    r = lookup_join(r, plant, "eining_heiti", "left", directory_bound)
    r = lookup_join(r, sender, "sendandi_maelingar", "left", directory_bound)
    r = lookup_join(r, customer, "notandi_heiti", "left", directory_bound)

    def finding(cond: Column, rule: str, value: Column) -> Column:
        return F.when(
            cond,
            F.struct(
                F.lit(rule).alias("rule"),
                F.col("id").alias("id"),
                F.lit("meter_readings").alias("source"),
                value.cast("string").alias("value"),
            ),
        )

    kind = F.col("kind")
    readings_fk = _explode_findings(
        r,
        [
            finding(~F.coalesce(F.col("p_plant"), F.lit(False)), "reading_plant", F.col("eining_heiti")),
            finding(
                kind.isin(WITHDRAWAL, FEED_IN) & ~F.coalesce(F.col("s_sub"), F.lit(False)),
                "reading_sender_station",
                F.col("sendandi_maelingar"),
            ),
            finding(
                (kind == F.lit(PRODUCTION)) & ~F.coalesce(F.col("s_owner"), F.lit(False)),
                "reading_sender_owner",
                F.col("sendandi_maelingar"),
            ),
            finding(
                (kind == F.lit(WITHDRAWAL)) & F.col("c_owner").isNull(),
                "reading_customer",
                F.col("notandi_heiti"),
            ),
        ],
    )
    unit_names = units.select(F.col("heiti").alias("tengd_stod")).distinct().select(
        "tengd_stod", F.lit(True).alias("exists")
    )
    links = lookup_join(
        units.where(F.col("tengd_stod").isNotNull()).select("id", "tengd_stod"),
        unit_names,
        "tengd_stod",
        "left",
        directory_bound,
    )
    units_fk = links.where(F.col("exists").isNull()).select(
        F.lit("unit_link").alias("rule"),
        "id",
        F.lit("plant_units").alias("source"),
        F.col("tengd_stod").alias("value"),
    )
    return readings_fk.unionByName(units_fk)


# -------------------------------------------------------------- self links


def violations_check(units: DataFrame, unit_bound: int | None = None) -> DataFrame:
    """Units whose link resolves (smallest id of that name) to the unit itself."""
    first = units.groupBy(F.col("heiti").alias("tengd_stod")).agg(F.min("id").alias("target_id"))
    linked = lookup_join(
        units.where(F.col("tengd_stod").isNotNull()).select("id", "heiti", "tengd_stod"),
        first,
        "tengd_stod",
        "inner",
        unit_bound,
    )
    return linked.where(F.col("target_id") == F.col("id")).select("id", "heiti", "tengd_stod")


# --------------------------------------------------------------- duplicates


def duplicate_station_names(units: DataFrame) -> DataFrame:
    """Unit names held by two or more units, with the unit lookups choose."""
    return (
        units.groupBy("heiti")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.array_sort(F.collect_list("id")).alias("unit_ids"),
            F.array_sort(F.collect_set("tegund")).alias("kinds"),
            F.min("id").alias("resolved_id"),
        )
        .where(F.col("units") >= 2)
    )


READING_VALUE_COLUMNS = (
    "eining_heiti",
    "tegund_maelingar",
    "sendandi_maelingar",
    "timi",
    "gildi_kwh",
    "notandi_heiti",
)


def repeated_readings(readings: DataFrame) -> DataFrame:
    """Groups of readings equal in every column but the id (null equals null).

    Two passes keep the big shuffle narrow: first a 64-bit hash of the six
    value columns (nulls hash distinctly from any value) is counted, which
    shuffles one long per partial group; then only rows whose hash repeats
    are grouped exactly on the six columns, so a hash collision can never
    merge different readings.  Grouping keys treat nulls as equal, which is
    the rule here.  The id list of a group is part of the result.
    """
    h = F.xxhash64(*[F.col(c) for c in READING_VALUE_COLUMNS]).alias("value_hash")
    hashed = readings.select("id", *READING_VALUE_COLUMNS, h)
    repeated_hashes = (
        hashed.groupBy("value_hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("value_hash")
    )
    candidates = hashed.join(repeated_hashes, "value_hash", "left_semi")
    counted = candidates.groupBy(*READING_VALUE_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("id").alias("first_id"),
        F.array_sort(F.collect_list("id")).alias("ids"),
    )
    return counted.where(F.col("copies") >= 2).select(
        "first_id",
        *READING_VALUE_COLUMNS,
        "copies",
        F.slice("ids", 2, F.col("copies").cast("int") - 1).alias("later_ids"),
    )


# ------------------------------------------------------------------ summary


def quality_summary(
    unique: DataFrame,
    not_null: DataFrame,
    fk: DataFrame,
    check: DataFrame,
    length: DataFrame,
    duplicates: DataFrame,
    repeated: DataFrame,
) -> DataFrame:
    """Finding counts per check and detail over all quality checks."""

    def counts(df: DataFrame, check_name: str, detail: Column) -> DataFrame:
        return df.groupBy(detail.alias("detail")).agg(F.count(F.lit(1)).alias("findings")).select(
            F.lit(check_name).alias("check_name"), "detail", "findings"
        )

    dotted = F.concat_ws(".", F.col("source"), F.col("column_name"))
    parts = [
        counts(unique, "violations_unique", F.col("rule")),
        counts(not_null, "violations_not_null", dotted),
        counts(fk, "violations_fk", F.col("rule")),
        counts(check, "violations_check", F.lit("")),
        counts(length, "violations_length", dotted),
        counts(duplicates, "duplicate_station_names", F.lit("")),
        counts(repeated, "repeated_readings", F.lit("")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB SQL stating what the quality checks return, over views named after
# the tables; tests compare the jobs with it.
VIOLATIONS_UNIQUE_SQL = """
SELECT 'customer_name' AS rule, heiti AS value, count(*) AS row_count, list_sort(list(id)) AS ids
FROM registered_users GROUP BY heiti HAVING count(*) >= 2
UNION ALL
SELECT 'customer_id_number', kennitala, count(*), list_sort(list(id))
FROM registered_users GROUP BY kennitala HAVING count(*) >= 2
"""

VIOLATIONS_NOT_NULL_SQL = """
SELECT 'plant_units' AS source, c AS column_name, id FROM (
  SELECT id, 'tegund_stod' AS c FROM plant_units WHERE tegund_stod IS NULL
  UNION ALL SELECT id, 'eigandi' FROM plant_units WHERE eigandi IS NULL
  UNION ALL SELECT id, 'ar_uppsett' FROM plant_units WHERE ar_uppsett IS NULL
  UNION ALL SELECT id, 'x_hnit' FROM plant_units WHERE x_hnit IS NULL
  UNION ALL SELECT id, 'y_hnit' FROM plant_units WHERE y_hnit IS NULL)
UNION ALL
SELECT 'registered_users', c, id FROM (
  SELECT id, 'ar_stofnad' AS c FROM registered_users WHERE ar_stofnad IS NULL
  UNION ALL SELECT id, 'x_hnit' FROM registered_users WHERE x_hnit IS NULL
  UNION ALL SELECT id, 'y_hnit' FROM registered_users WHERE y_hnit IS NULL)
UNION ALL
SELECT 'meter_readings', c, id FROM (
  SELECT id, 'timi' AS c FROM meter_readings WHERE timi IS NULL
  UNION ALL SELECT id, 'gildi_kwh' FROM meter_readings WHERE gildi_kwh IS NULL)
"""

VIOLATIONS_FK_SQL = """
WITH owner_names AS (
  SELECT eigandi AS heiti FROM plant_units WHERE eigandi IS NOT NULL
  UNION SELECT eigandi FROM registered_users WHERE eigandi IS NOT NULL
),
r AS (SELECT *, trim(tegund_maelingar, E' \\t\\r\\n') AS kind FROM meter_readings)
SELECT 'reading_plant' AS rule, id, 'meter_readings' AS source, eining_heiti AS value FROM r
WHERE eining_heiti NOT IN (SELECT heiti FROM plant_units WHERE tegund = 'virkjun')
UNION ALL
SELECT 'reading_sender_station', id, 'meter_readings', sendandi_maelingar FROM r
WHERE kind IN ('Úttekt', 'Innmötun') AND sendandi_maelingar NOT IN (SELECT heiti FROM plant_units WHERE tegund = 'stod')
UNION ALL
SELECT 'reading_sender_owner', id, 'meter_readings', sendandi_maelingar FROM r
WHERE kind = 'Framleiðsla' AND sendandi_maelingar NOT IN (SELECT heiti FROM owner_names)
UNION ALL
SELECT 'reading_customer', id, 'meter_readings', notandi_heiti FROM r
WHERE kind = 'Úttekt' AND (notandi_heiti IS NULL OR notandi_heiti NOT IN (SELECT heiti FROM owner_names))
UNION ALL
SELECT 'unit_link', id, 'plant_units', tengd_stod FROM plant_units
WHERE tengd_stod IS NOT NULL AND tengd_stod NOT IN (SELECT heiti FROM plant_units)
"""

VIOLATIONS_CHECK_SQL = """
SELECT u.id, u.heiti, u.tengd_stod
FROM plant_units u
JOIN (SELECT heiti, min(id) AS first_id FROM plant_units GROUP BY heiti) t ON t.heiti = u.tengd_stod
WHERE t.first_id = u.id
"""

VIOLATIONS_LENGTH_SQL = """
SELECT 'plant_units' AS source, 'heiti' AS column_name, id, CAST(length(heiti) AS INTEGER) AS length FROM plant_units WHERE length(heiti) > 100
UNION ALL SELECT 'plant_units', 'tegund_stod', id, length(tegund_stod) FROM plant_units WHERE length(tegund_stod) > 100
UNION ALL SELECT 'plant_units', 'eigandi', id, length(eigandi) FROM plant_units WHERE length(eigandi) > 100
UNION ALL SELECT 'registered_users', 'heiti', id, length(heiti) FROM registered_users WHERE length(heiti) > 100
UNION ALL SELECT 'registered_users', 'eigandi', id, length(eigandi) FROM registered_users WHERE length(eigandi) > 100
UNION ALL SELECT 'registered_users', 'kennitala', id, length(kennitala) FROM registered_users WHERE length(kennitala) > 10
UNION ALL SELECT 'meter_readings', 'tegund_maelingar', id, length(trim(tegund_maelingar, E' \\t\\r\\n'))
  FROM meter_readings WHERE length(trim(tegund_maelingar, E' \\t\\r\\n')) > 50
"""

DUPLICATE_STATION_NAMES_SQL = """
SELECT heiti, count(*) AS units, list_sort(list(id)) AS unit_ids, list_sort(list(DISTINCT tegund)) AS kinds, min(id) AS resolved_id
FROM plant_units GROUP BY heiti HAVING count(*) >= 2
"""

REPEATED_READINGS_SQL = """
SELECT min(id) AS first_id, eining_heiti, tegund_maelingar, sendandi_maelingar, timi, gildi_kwh, notandi_heiti,
       count(*) AS copies, list_sort(list(id))[2:] AS later_ids
FROM meter_readings
GROUP BY eining_heiti, tegund_maelingar, sendandi_maelingar, timi, gildi_kwh, notandi_heiti
HAVING count(*) >= 2
"""

QUALITY_SUMMARY_SQL = (
    "WITH unique_v AS (" + VIOLATIONS_UNIQUE_SQL + "), not_null_v AS (" + VIOLATIONS_NOT_NULL_SQL
    + "), fk_v AS (" + VIOLATIONS_FK_SQL + "), check_v AS (" + VIOLATIONS_CHECK_SQL
    + "), length_v AS (" + VIOLATIONS_LENGTH_SQL + "), dup_v AS (" + DUPLICATE_STATION_NAMES_SQL
    + "), rep_v AS (" + REPEATED_READINGS_SQL + """)
SELECT 'violations_unique' AS check_name, rule AS detail, count(*) AS findings FROM unique_v GROUP BY rule
UNION ALL SELECT 'violations_not_null', source || '.' || column_name, count(*) FROM not_null_v GROUP BY 2
UNION ALL SELECT 'violations_fk', rule, count(*) FROM fk_v GROUP BY rule
UNION ALL SELECT 'violations_check', '', count(*) FROM check_v HAVING count(*) > 0
UNION ALL SELECT 'violations_length', source || '.' || column_name, count(*) FROM length_v GROUP BY 2
UNION ALL SELECT 'duplicate_station_names', '', count(*) FROM dup_v HAVING count(*) > 0
UNION ALL SELECT 'repeated_readings', '', count(*) FROM rep_v HAVING count(*) > 0
"""
)
